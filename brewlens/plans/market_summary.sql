-- Per market for 2024: open branches, revenue, ticket, growth on 2023 and revisit rate.
with lines as (
    select l.*, b.market_id, l.gross_amount * (1 - least(coalesce(l.discount_rate, 0), 1)) as net
    from pos_lines l join branches b on b.branch_id = l.branch_id
    where l.sold_at >= timestamp '2023-01-01' and l.sold_at < timestamp '2025-01-01'
    qualify row_number() over (partition by l.branch_id, l.receipt_id, l.line_no order by l.ingested_at desc) = 1
),
fig as (
    select market_id, sum(net) filter (where sold_at >= timestamp '2024-01-01') as rev,
           sum(net) filter (where sold_at < timestamp '2024-01-01') as prior,
           count(distinct (branch_id, receipt_id)) filter (where sold_at >= timestamp '2024-01-01') as receipts
    from lines group by market_id
),
md as (
    select market_id, member_id, count(distinct sold_at::date) as d from lines
    where sold_at >= timestamp '2024-01-01' and member_id is not null group by all
),
rv as (select market_id, (count(*) filter (where d >= 2))::double / count(*)::double as revisit_rate from md group by market_id),
ob as (
    select market_id, count(*) as branches from branches
    where opened_on <= date '2024-12-31' and (closed_on is null or closed_on > date '2024-12-31') group by market_id
)
select m.market_id, coalesce(ob.branches, 0)::bigint as branches, coalesce(fig.rev, 0)::decimal(38,4) as revenue,
       coalesce(fig.rev, 0)::double / nullif(ob.branches, 0)::double as revenue_per_branch,
       coalesce(fig.rev, 0)::double / nullif(fig.receipts, 0)::double as avg_ticket,
       case when coalesce(fig.prior, 0) = 0 then null else coalesce(fig.rev, 0)::double / fig.prior::double - 1 end as growth,
       rv.revisit_rate
from markets m left join ob on ob.market_id = m.market_id left join fig on fig.market_id = m.market_id
left join rv on rv.market_id = m.market_id
