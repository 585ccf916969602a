-- Clean line table after merging every arrival day: latest accepted row per line.
with acc as (
    select * from pos_lines
    where sold_at >= timestamp '2023-01-01' and sold_at < timestamp '2025-01-01'
      and product_id in (select product_id from products)
    qualify row_number() over (partition by branch_id, receipt_id, line_no order by ingested_at desc) = 1
)
select branch_id, receipt_id, line_no, member_id, product_id, sold_at, quantity, gross_amount, discount_rate, ingested_at,
       sold_at::date as sale_date, date_trunc('month', sold_at)::date as month,
       (gross_amount * (1 - least(coalesce(discount_rate, 0), 1)))::decimal(38,4) as net_amount
from acc
