-- 2024 revenue, receipts and buyers at branch, market, region and chain level.
with lines as (
    select l.*, b.market_id, m.region, l.gross_amount * (1 - least(coalesce(l.discount_rate, 0), 1)) as net
    from pos_lines l
    left join branches b on b.branch_id = l.branch_id
    left join markets m on m.market_id = b.market_id
    where l.sold_at >= timestamp '2024-01-01' and l.sold_at < timestamp '2025-01-01'
    qualify row_number() over (partition by l.branch_id, l.receipt_id, l.line_no order by l.ingested_at desc) = 1
)
select case grouping(region, market_id, branch_id) when 0 then 'branch' when 1 then 'market' when 3 then 'region' else 'total' end as level,
       region, market_id, branch_id, sum(net)::decimal(38,4) as revenue,
       count(distinct (branch_id, receipt_id))::bigint as receipts, count(distinct member_id)::bigint as buyers
from lines
group by rollup (region, market_id, branch_id)
