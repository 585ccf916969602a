-- Expansion brief: score, rank, members per 100,000 and top launch product per category.
with score as (
    with summary as (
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
    ),
    sc as (
        select market_id,
               case when revenue_per_branch is null or max(revenue_per_branch) over () = min(revenue_per_branch) over () then 0.5
                    else (revenue_per_branch - min(revenue_per_branch) over ()) / (max(revenue_per_branch) over () - min(revenue_per_branch) over ()) end as s_revenue_per_branch,
               case when growth is null or max(growth) over () = min(growth) over () then 0.5
                    else (growth - min(growth) over ()) / (max(growth) over () - min(growth) over ()) end as s_growth,
               case when revisit_rate is null or max(revisit_rate) over () = min(revisit_rate) over () then 0.5
                    else (revisit_rate - min(revisit_rate) over ()) / (max(revisit_rate) over () - min(revisit_rate) over ()) end as s_revisit_rate
        from summary
    ),
    scored as (
        select *, round(0.5 * s_revenue_per_branch + 0.25 * s_growth + 0.25 * s_revisit_rate, 6) as score from sc
    )
    select market_id, s_revenue_per_branch, s_growth, s_revisit_rate, score, (rank() over (order by score desc))::int as rank
    from scored
),
pen as (
    with m as (select * from members qualify row_number() over (partition by member_id order by updated_at desc) = 1),
    mem as (
        select b.market_id, count(*) as members from m join branches b on b.branch_id = m.home_branch_id group by all
    ),
    lines as (
        select branch_id, member_id from pos_lines
        where sold_at >= timestamp '2024-01-01' and sold_at < timestamp '2025-01-01' and member_id is not null
        qualify row_number() over (partition by branch_id, receipt_id, line_no order by ingested_at desc) = 1
    ),
    buy as (select b.market_id, count(distinct l.member_id) as buyers from lines l join branches b using (branch_id) group by all),
    ob as (
        select market_id, count(*) as branches from branches
        where opened_on <= date '2024-12-31' and (closed_on is null or closed_on > date '2024-12-31') group by market_id
    )
    select k.market_id, coalesce(members, 0)::bigint as members, coalesce(buyers, 0)::bigint as buyers_2024,
           coalesce(branches, 0)::bigint as branches,
           (coalesce(members, 0) * 100000)::double / nullif(k.population, 0)::double as members_per_100k,
           (coalesce(branches, 0) * 100000)::double / nullif(k.population, 0)::double as branches_per_100k,
           k.cafes_per_10k,
           coalesce(branches, 0)::double / nullif(k.cafes_per_10k * k.population::double / 10000.0, 0) as branch_share_of_cafes
    from markets k left join mem on mem.market_id = k.market_id left join buy on buy.market_id = k.market_id
    left join ob on ob.market_id = k.market_id
),
launch as (
    with lines as (
        select l.branch_id, l.product_id, b.market_id, l.gross_amount * (1 - least(coalesce(l.discount_rate, 0), 1)) as net
        from pos_lines l join branches b on b.branch_id = l.branch_id
        where l.sold_at >= timestamp '2024-01-01' and l.sold_at < timestamp '2025-01-01' and b.market_id is not null
        qualify row_number() over (partition by l.branch_id, l.receipt_id, l.line_no order by l.ingested_at desc) = 1
    ),
    selling as (select market_id, count(distinct branch_id) as n from lines group by all),
    per as (
        select l.market_id, p.category, l.product_id, sum(net) as revenue, count(distinct l.branch_id) as branches
        from lines l join products p on p.product_id = l.product_id group by all
    ),
    wide as (
        select per.*, branches::double / selling.n::double as coverage from per join selling using (market_id)
        where branches::double / selling.n::double >= 0.5
    ),
    r as (select *, row_number() over (partition by market_id, category order by revenue desc, product_id) as position from wide)
    select market_id, category, position::int as position, product_id, revenue::decimal(38,4) as revenue, coverage
    from r where position <= 1
)
select launch.market_id, score.rank, score.score, pen.members_per_100k, launch.category, launch.product_id as top_product_id
from launch join score on score.market_id = launch.market_id join pen on pen.market_id = launch.market_id
