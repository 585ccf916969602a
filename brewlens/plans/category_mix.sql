-- Category share of 2024 branch revenue and its index against the chain-wide share.
with lines as (
    select l.branch_id, p.category, l.gross_amount * (1 - least(coalesce(l.discount_rate, 0), 1)) as net
    from pos_lines l left join products p on p.product_id = l.product_id
    where l.sold_at >= timestamp '2024-01-01' and l.sold_at < timestamp '2025-01-01'
    qualify row_number() over (partition by l.branch_id, l.receipt_id, l.line_no order by l.ingested_at desc) = 1
),
bc as (
    select branch_id, category, sum(net) as revenue from lines group by all
),
bs as (
    select *, case when sum(revenue) over (partition by branch_id) = 0 then null
                   else revenue::double / (sum(revenue) over (partition by branch_id))::double end as share
    from bc
),
cat as (
    select category, case when sum(sum(revenue)) over () = 0 then null
                          else sum(revenue)::double / (sum(sum(revenue)) over ())::double end as chain_share
    from bc group by category
)
select bs.branch_id, bs.category, bs.revenue::decimal(38,4) as revenue, bs.share,
       bs.share / nullif(cat.chain_share, 0) as index
from bs left join cat on cat.category is not distinct from bs.category
