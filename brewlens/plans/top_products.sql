-- Five best-selling products by 2024 revenue per branch.
with lines as (
    select branch_id, product_id, gross_amount * (1 - least(coalesce(discount_rate, 0), 1)) as net
    from pos_lines
    where sold_at >= timestamp '2024-01-01' and sold_at < timestamp '2025-01-01'
    qualify row_number() over (partition by branch_id, receipt_id, line_no order by ingested_at desc) = 1
),
per as (
    select branch_id, product_id, sum(net) as revenue,
           case when sum(sum(net)) over (partition by branch_id) = 0 then null
                else sum(net)::double / (sum(sum(net)) over (partition by branch_id))::double end as share,
           row_number() over (partition by branch_id order by sum(net) desc, product_id) as position
    from lines group by branch_id, product_id
)
select branch_id, position::int as position, product_id, revenue::decimal(38,4) as revenue, share
from per where position <= 5
