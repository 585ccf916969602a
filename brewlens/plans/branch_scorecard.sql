-- One 2024 row per branch: revenue, growth, target hits, revisit rate and rank in market.
with lines as (
    select *, date_trunc('month', sold_at)::date as month, gross_amount * (1 - least(coalesce(discount_rate, 0), 1)) as net
    from pos_lines
    where sold_at >= timestamp '2023-01-01' and sold_at < timestamp '2025-01-01'
    qualify row_number() over (partition by branch_id, receipt_id, line_no order by ingested_at desc) = 1
),
rev as (
    select branch_id, sum(net) filter (where sold_at >= timestamp '2024-01-01') as cur,
           sum(net) filter (where sold_at < timestamp '2024-01-01') as pri
    from lines group by branch_id
),
monthly as (select branch_id, month, sum(net) as net from lines where sold_at >= timestamp '2024-01-01' group by all),
targets as (
    select branch_id, date_trunc('month', month)::date as month, target_amount
    from sales_targets where category is null
    qualify row_number() over (partition by branch_id, date_trunc('month', month) order by set_at desc, month desc) = 1
),
hits as (
    select t.branch_id, count(*) as targeted, count(*) filter (where coalesce(m.net, 0) >= t.target_amount) as met
    from targets t left join monthly m on m.branch_id = t.branch_id and m.month = t.month
    where t.month >= date '2024-01-01' and t.month < date '2025-01-01' and t.target_amount > 0
    group by t.branch_id
),
md as (
    select branch_id, member_id, count(distinct sold_at::date) as d from lines
    where sold_at >= timestamp '2024-01-01' and member_id is not null group by all
),
rv as (select branch_id, (count(*) filter (where d >= 2))::double / count(*)::double as revisit_rate from md group by branch_id),
j as (
    select b.branch_id, b.market_id, coalesce(rev.cur, 0) as cur, coalesce(rev.pri, 0) as pri,
           coalesce(hits.targeted, 0) as targeted, coalesce(hits.met, 0) as met, rv.revisit_rate
    from branches b left join rev on rev.branch_id = b.branch_id left join hits on hits.branch_id = b.branch_id
    left join rv on rv.branch_id = b.branch_id
)
select branch_id, cur::decimal(38,4) as revenue_2024, case when pri = 0 then null else cur::double / pri::double - 1 end as growth,
       targeted::bigint as months_targeted, met::bigint as months_met, met::double / nullif(targeted, 0)::double as hit_rate,
       revisit_rate, (rank() over (partition by market_id order by cur desc))::int as rank_in_market
from j
