-- 2024 receipts per branch by line count, with mean, median and 90th percentile of receipt net.
with lines as (
    select *, gross_amount * (1 - least(coalesce(discount_rate, 0), 1)) as net
    from pos_lines
    where sold_at >= timestamp '2024-01-01' and sold_at < timestamp '2025-01-01'
    qualify row_number() over (partition by branch_id, receipt_id, line_no order by ingested_at desc) = 1
),
r as (select branch_id, receipt_id, count(*) as n, sum(net) as net from lines group by all)
select branch_id, count(*)::bigint as receipts, count(*) filter (where n = 1)::bigint as one_line,
       count(*) filter (where n = 2)::bigint as two_lines, count(*) filter (where n >= 3)::bigint as three_plus,
       sum(net)::double / count(*)::double as mean_ticket, quantile_cont(net::double, 0.5) as median_ticket,
       quantile_cont(net::double, 0.9) as p90_ticket
from r group by branch_id
