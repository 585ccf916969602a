-- Year-on-year monthly growth of 2024 over 2023 across comparable branches.
with lines as (
    select branch_id, date_trunc('month', sold_at)::date as month,
           gross_amount * (1 - least(coalesce(discount_rate, 0), 1)) as net
    from pos_lines
    where sold_at >= timestamp '2023-01-01' and sold_at < timestamp '2025-01-01'
    qualify row_number() over (partition by branch_id, receipt_id, line_no order by ingested_at desc) = 1
),
monthly as (select branch_id, month, sum(net) as revenue from lines group by all),
comp as (
    select b.branch_id, b.market_id, m::date as month,
           coalesce(c.revenue, 0) as cur, coalesce(p.revenue, 0) as pri
    from branches b
    cross join range(date '2024-01-01', date '2025-01-01', interval 1 month) t(m)
    left join monthly c on c.branch_id = b.branch_id and c.month = m::date
    left join monthly p on p.branch_id = b.branch_id and p.month = (m - interval 12 month)::date
    where b.opened_on <= (m - interval 12 month)::date and (b.closed_on is null or b.closed_on > last_day(m::date))
),
agg as (
    select 'market' as scope, market_id, month, count(*) as n, sum(pri) as pri, sum(cur) as cur from comp group by market_id, month
    union all
    select 'chain', null, month, count(*), sum(pri), sum(cur) from comp group by month
)
select scope, market_id::bigint as market_id, month, n::bigint as comparable_branches, pri::decimal(38,4) as revenue_prior,
       cur::decimal(38,4) as revenue_current, case when pri = 0 then null else cur::double / pri::double - 1 end as growth
from agg
