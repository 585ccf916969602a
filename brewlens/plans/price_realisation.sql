-- Average price per unit charged against the list price, per product and month.
with lines as (
    select * from pos_lines
    where sold_at >= timestamp '2023-01-01' and sold_at < timestamp '2025-01-01'
    qualify row_number() over (partition by branch_id, receipt_id, line_no order by ingested_at desc) = 1
),
per as (
    select product_id, date_trunc('month', sold_at)::date as month, sum(quantity) as units, sum(gross_amount) as gross,
           count(*) filter (where unit_price = 0) as zero_price_lines
    from lines where quantity > 0 group by all
)
select per.product_id, month, units::bigint as units, gross::double / nullif(units, 0)::double as avg_unit_price, p.list_price,
       case when p.list_price = 0 then null else (gross::double / nullif(units, 0)::double) / p.list_price::double end as price_index,
       zero_price_lines::bigint as zero_price_lines
from per join products p on p.product_id = per.product_id
