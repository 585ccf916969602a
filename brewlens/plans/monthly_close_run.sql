-- December 2024 close: per branch, actual against the current whole-branch target.
with lines as (
    select branch_id, gross_amount * (1 - least(coalesce(discount_rate, 0), 1)) as net
    from pos_lines
    where sold_at >= timestamp '2024-12-01' and sold_at < timestamp '2025-01-01'
    qualify row_number() over (partition by branch_id, receipt_id, line_no order by ingested_at desc) = 1
),
actual as (select branch_id, sum(net) as actual from lines group by branch_id),
target as (
    select branch_id, target_amount from sales_targets
    where category is null and date_trunc('month', month) = date '2024-12-01'
    qualify row_number() over (partition by branch_id order by set_at desc, month desc) = 1
),
j as (
    select coalesce(a.branch_id, t.branch_id) as branch_id, coalesce(a.actual, 0) as actual, t.target_amount
    from actual a full join target t on t.branch_id = a.branch_id
)
select branch_id, date '2024-12-01' as month, actual::decimal(38,4) as actual, target_amount,
       case when target_amount is null or target_amount = 0 then null else actual::double / target_amount::double end as attainment,
       case when target_amount is null or target_amount = 0 then 'no_target' when actual >= target_amount then 'met' else 'missed' end as status
from j
