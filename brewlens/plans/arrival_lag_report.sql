-- Arrival lag of every exported row per branch and sale date.
with r as (
    select branch_id, sold_at::date as sale_date,
           floor((epoch_us(ingested_at) - epoch_us(sold_at)) / 1000000)::bigint as lag
    from pos_lines
    where sold_at >= timestamp '2023-01-01' and sold_at < timestamp '2025-01-01'
),
c as (
    select *, cume_dist() over (partition by branch_id, sale_date order by lag) as cd from r
)
select branch_id, sale_date, count(*)::bigint as rows, min(lag) filter (where cd >= 0.5) as median_lag_s, max(lag) as max_lag_s,
       count(*) filter (where lag > 86400)::bigint as late_rows,
       (count(*) filter (where lag > 86400))::double / count(*)::double as late_share
from c group by all
