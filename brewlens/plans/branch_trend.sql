-- Monthly revenue per branch on the full 2023-2024 calendar with growth and a 3-month mean.
with lines as (
    select branch_id, date_trunc('month', sold_at)::date as month,
           gross_amount * (1 - least(coalesce(discount_rate, 0), 1)) as net
    from pos_lines
    where sold_at >= timestamp '2023-01-01' and sold_at < timestamp '2025-01-01'
    qualify row_number() over (partition by branch_id, receipt_id, line_no order by ingested_at desc) = 1
),
monthly as (select branch_id, month, sum(net) as revenue from lines group by all),
grid as (
    select b.branch_id, m::date as month
    from branches b, range(date '2023-01-01', date '2025-01-01', interval 1 month) t(m)
),
g as (
    select g.branch_id, g.month, coalesce(m.revenue, 0) as revenue
    from grid g left join monthly m on m.branch_id = g.branch_id and m.month = g.month
)
select branch_id, month, revenue::decimal(38,4) as revenue,
       case when lag(revenue, 1) over w = 0 then null else revenue::double / (lag(revenue, 1) over w)::double - 1 end as mom_growth,
       case when lag(revenue, 12) over w = 0 then null else revenue::double / (lag(revenue, 12) over w)::double - 1 end as yoy_growth,
       case when count(*) over (w rows between 2 preceding and current row) = 3
            then (sum(revenue) over (w rows between 2 preceding and current row))::double / 3.0 end as mean_3m
from g
window w as (partition by branch_id order by month)
