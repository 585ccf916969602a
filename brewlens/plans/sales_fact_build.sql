-- Sales fact: current lines of 2023-2024 with branch, product and current member attributes.
with lines as (
    select * from pos_lines
    where sold_at >= timestamp '2023-01-01' and sold_at < timestamp '2025-01-01'
    qualify row_number() over (partition by branch_id, receipt_id, line_no order by ingested_at desc) = 1
),
m as (select * from members qualify row_number() over (partition by member_id order by updated_at desc) = 1)
select l.branch_id, l.receipt_id, l.line_no, l.member_id, l.product_id, l.sold_at, l.sold_at::date as sale_date,
       date_trunc('month', l.sold_at)::date as month, hour(l.sold_at)::int as hour, l.quantity, l.gross_amount,
       (l.gross_amount * (1 - least(coalesce(l.discount_rate, 0), 1)))::decimal(38,4) as net_amount, l.channel,
       k.market_name, k.region, p.category, p.product_name, m.segment, m.tier
from lines l
left join branches b on b.branch_id = l.branch_id
left join markets k on k.market_id = b.market_id
left join products p on p.product_id = l.product_id
left join m on m.member_id = l.member_id
