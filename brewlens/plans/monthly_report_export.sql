-- Branch-month revenue report.
with lines as (
    select * from pos_lines
    where sold_at >= timestamp '2023-01-01' and sold_at < timestamp '2025-01-01'
    qualify row_number() over (partition by branch_id, receipt_id, line_no order by ingested_at desc) = 1
)
select date_trunc('month', sold_at)::date as month, branch_id,
       sum(gross_amount * (1 - least(coalesce(discount_rate, 0), 1)))::decimal(38,4) as revenue,
       count(distinct receipt_id)::bigint as receipts, sum(quantity)::bigint as units
from lines group by all
