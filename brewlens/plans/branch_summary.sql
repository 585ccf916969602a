-- 2024 revenue, units, receipts, buyers, trading days and average ticket per branch.
with lines as (
    select *, gross_amount * (1 - least(coalesce(discount_rate, 0), 1)) as net
    from pos_lines
    where sold_at >= timestamp '2024-01-01' and sold_at < timestamp '2025-01-01'
    qualify row_number() over (partition by branch_id, receipt_id, line_no order by ingested_at desc) = 1
),
agg as (
    select branch_id, sum(net) as revenue, sum(quantity) as units, count(distinct receipt_id) as receipts,
           count(distinct member_id) as buyers, count(distinct sold_at::date) as sale_days
    from lines group by branch_id
)
select b.branch_id, coalesce(a.revenue, 0)::decimal(38,4) as revenue, coalesce(a.units, 0)::bigint as units,
       coalesce(a.receipts, 0)::bigint as receipts, coalesce(a.buyers, 0)::bigint as buyers,
       coalesce(a.sale_days, 0)::bigint as sale_days,
       a.revenue::double / nullif(a.receipts, 0)::double as avg_ticket
from branches b left join agg a on a.branch_id = b.branch_id
