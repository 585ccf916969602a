-- Products selling at least 1% of the chain's units per day.
with lines as (
    select * from pos_lines
    where sold_at >= timestamp '2023-01-01' and sold_at < timestamp '2025-01-01'
    qualify row_number() over (partition by branch_id, receipt_id, line_no order by ingested_at desc) = 1
),
per as (select sold_at::date as sale_date, product_id, sum(quantity) as units from lines where quantity > 0 group by all)
select sale_date, product_id, units::bigint as units_est from per
qualify units::double >= 0.01 * (sum(units) over (partition by sale_date))::double
