-- Starter menu: top three products per market and category among widely sold ones.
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
from r where position <= 3
