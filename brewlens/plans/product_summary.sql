-- 2024 revenue, gross, units, receipts, realised price and effective discount per menu product.
with lines as (
    select *, gross_amount * (1 - least(coalesce(discount_rate, 0), 1)) as net
    from pos_lines
    where sold_at >= timestamp '2024-01-01' and sold_at < timestamp '2025-01-01'
    qualify row_number() over (partition by branch_id, receipt_id, line_no order by ingested_at desc) = 1
),
per as (
    select product_id, sum(net) as revenue, sum(gross_amount) as gross, sum(quantity) as units,
           count(distinct (branch_id, receipt_id)) as receipts
    from lines group by product_id
)
select p.product_id, coalesce(revenue, 0)::decimal(38,4) as revenue, coalesce(gross, 0)::decimal(38,2) as gross,
       coalesce(units, 0)::bigint as units, coalesce(receipts, 0)::bigint as receipts,
       revenue::double / nullif(units, 0)::double as realised_price,
       1.0 - revenue::double / nullif(gross, 0)::double as effective_discount
from products p left join per on per.product_id = p.product_id
