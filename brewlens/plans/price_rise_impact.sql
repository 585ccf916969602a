-- Units before and after the price rise of March 2024, corrected for the same weeks a year earlier.
with lines as (
    select * from (
        select *, sold_at::date as sale_date, gross_amount * (1 - least(coalesce(discount_rate, 0), 1)) as net
        from pos_lines
        qualify row_number() over (partition by branch_id, receipt_id, line_no order by ingested_at desc) = 1
    ) where quantity > 0
),
steady as (
    select l.* from lines l join branches b on b.branch_id = l.branch_id
    where b.opened_on <= date '2023-01-06' and (b.closed_on is null or b.closed_on >= date '2024-04-26')
),
per as (
    select product_id,
           sum(quantity) filter (where sale_date >= date '2024-01-05' and sale_date < date '2024-03-01') as b,
           sum(quantity) filter (where sale_date >= date '2024-03-01' and sale_date < date '2024-04-26') as a,
           sum(quantity) filter (where sale_date >= date '2023-01-06' and sale_date < date '2023-03-03') as b_ly,
           sum(quantity) filter (where sale_date >= date '2023-03-03' and sale_date < date '2023-04-28') as a_ly,
           sum(gross_amount) filter (where sale_date >= date '2024-01-05' and sale_date < date '2024-03-01') as gross_b,
           sum(gross_amount) filter (where sale_date >= date '2024-03-01' and sale_date < date '2024-04-26') as gross_a
    from steady group by product_id
),
changes as (
    select product_id, b, a, b_ly, a_ly, (gross_a::double / a) / nullif(gross_b::double / b, 0) - 1 as price_change,
           (a::double / b) / (a_ly::double / b_ly) - 1 as units_effect
    from per join products using (product_id)
    where b > 0 and a > 0 and b_ly > 0 and a_ly > 0
)
select product_id, b::bigint as units_before, a::bigint as units_after, b_ly::bigint as units_before_ly, a_ly::bigint as units_after_ly,
       price_change, units_effect, units_effect / nullif(price_change, 0) as elasticity
from changes
