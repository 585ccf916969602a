-- 2024 category actuals against category targets, with shortfalls and their shares.
with lines as (
    select l.branch_id, date_trunc('month', l.sold_at)::date as month, p.category,
           l.gross_amount * (1 - least(coalesce(l.discount_rate, 0), 1)) as net
    from pos_lines l left join products p on p.product_id = l.product_id
    where l.sold_at >= timestamp '2024-01-01' and l.sold_at < timestamp '2025-01-01'
    qualify row_number() over (partition by l.branch_id, l.receipt_id, l.line_no order by l.ingested_at desc) = 1
),
targets as (
    select branch_id, date_trunc('month', month)::date as month, category, target_amount
    from sales_targets where category is not null
    qualify row_number() over (partition by branch_id, date_trunc('month', month), category order by set_at desc, month desc) = 1
),
t24 as (select * from targets where month >= date '2024-01-01' and month < date '2025-01-01'),
actual as (
    select branch_id, month, category, sum(net) as actual from lines
    where (branch_id, month) in (select (branch_id, month) from t24)
    group by all
),
j as (
    select coalesce(a.branch_id, t.branch_id) as branch_id, coalesce(a.month, t.month) as month,
           case when t.branch_id is not null then t.category else a.category end as category,
           coalesce(a.actual, 0) as actual, t.target_amount
    from actual a full join t24 t on a.branch_id = t.branch_id and a.month = t.month and a.category is not distinct from t.category
),
s as (select *, coalesce(greatest(target_amount - actual, 0), 0) as shortfall from j)
select branch_id, month, category, actual::decimal(38,4) as actual, target_amount, shortfall::decimal(38,4) as shortfall,
       case when sum(shortfall) over (partition by branch_id, month) = 0 then null
            else shortfall::double / (sum(shortfall) over (partition by branch_id, month))::double end as shortfall_share
from s
