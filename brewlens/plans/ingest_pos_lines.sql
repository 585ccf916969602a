-- Clean POS lines: the current row of every line, minus rows out of span or of unknown products.
with cur as (
    select * from pos_lines
    qualify row_number() over (partition by branch_id, receipt_id, line_no order by ingested_at desc) = 1
)
select receipt_id, line_no, branch_id, terminal_id, member_id, product_id, sold_at, quantity, unit_price, gross_amount,
       discount_rate, channel, payment_type, modifiers, ingested_at, sold_at::date as sale_date,
       date_trunc('month', sold_at)::date as month,
       (gross_amount * (1 - least(coalesce(discount_rate, 0), 1)))::decimal(38,4) as net_amount
from cur
where sold_at >= timestamp '2023-01-01' and sold_at < timestamp '2025-01-01'
  and product_id in (select product_id from products)
