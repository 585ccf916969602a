-- Daily revenue by category and month of year over 2023-2024 and its seasonal index.
with lines as (
    select p.category, l.sold_at, l.gross_amount * (1 - least(coalesce(l.discount_rate, 0), 1)) as net
    from pos_lines l left join products p on p.product_id = l.product_id
    where l.sold_at >= timestamp '2023-01-01' and l.sold_at < timestamp '2025-01-01'
    qualify row_number() over (partition by l.branch_id, l.receipt_id, l.line_no order by l.ingested_at desc) = 1
),
moy as (select category, month(sold_at) as m, sum(net) as revenue from lines group by all),
cats as (select category, sum(revenue) as total from moy group by category),
days as (
    select month(d) as m, count(*) as days from range(date '2023-01-01', date '2025-01-01', interval 1 day) t(d) group by all
),
g as (
    select c.category, k as m, c.total, d.days, coalesce(moy.revenue, 0) as revenue
    from cats c cross join range(1, 13) t(k)
    join days d on d.m = k
    left join moy on moy.category is not distinct from c.category and moy.m = k
)
select category, m::int as month_of_year, revenue::double / days::double as daily_revenue,
       (revenue::double / days::double) / nullif(total::double / 731.0, 0) as seasonal_index
from g
