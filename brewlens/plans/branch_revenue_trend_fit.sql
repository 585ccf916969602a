-- Least-squares trend of each branch's monthly revenue over 2023-2024.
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
    where m::date >= date_trunc('month', b.opened_on) and (b.closed_on is null or last_day(m::date) < b.closed_on)
),
pts as (
    select g.branch_id, (year(g.month) * 12 + month(g.month) - (2023 * 12 + 1))::bigint as t, coalesce(m.revenue, 0) as y
    from grid g left join monthly m on m.branch_id = g.branch_id and m.month = g.month
),
s as (
    select branch_id, count(*) as n, sum(t) as sx, sum(t * t) as sxx, sum(y) as sy, sum(y * t) as sxy,
           sum(y::double * y::double) as syy, min(y) = max(y) as flat
    from pts group by branch_id
),
f as (
    select branch_id, n, n::double * sxy::double - sx::double * sy::double as cov,
           n::double * sxx::double - sx::double * sx::double as varx,
           n::double * syy - sy::double * sy::double as vary, flat, sx::double as sx, sy::double as sy
    from s
)
select branch_id, n::int as months,
       (sy - (case when varx <> 0 then cov / varx end) * sx) / n::double as intercept,
       case when varx <> 0 then cov / varx end as slope,
       case when varx <> 0 and not flat then (cov * cov) / (varx * vary) end as r2
from f where n >= 6
