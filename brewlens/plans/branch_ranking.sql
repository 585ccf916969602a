-- Rank of each branch's 2024 revenue within its market.
with lines as (
    select branch_id, gross_amount * (1 - least(coalesce(discount_rate, 0), 1)) as net
    from pos_lines
    where sold_at >= timestamp '2024-01-01' and sold_at < timestamp '2025-01-01'
    qualify row_number() over (partition by branch_id, receipt_id, line_no order by ingested_at desc) = 1
),
rev as (
    select b.branch_id, b.market_id, coalesce((select sum(net) from lines l where l.branch_id = b.branch_id), 0) as revenue
    from branches b
)
select branch_id, market_id, revenue::decimal(38,4) as revenue,
       (rank() over (partition by market_id order by revenue desc))::int as rank_in_market,
       count(*) over (partition by market_id) as branches_in_market,
       case when sum(revenue) over (partition by market_id) = 0 then null
            else revenue::double / (sum(revenue) over (partition by market_id))::double end as market_share,
       case when sum(revenue) over (partition by market_id) = 0 then null
            else (revenue * count(*) over (partition by market_id))::double / (sum(revenue) over (partition by market_id))::double end as ratio_to_mean
from rev
