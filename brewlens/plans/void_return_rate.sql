-- Voids, returns and zero-price sales per branch and month.
with lines as (
    select * from pos_lines
    where sold_at >= timestamp '2023-01-01' and sold_at < timestamp '2025-01-01'
    qualify row_number() over (partition by branch_id, receipt_id, line_no order by ingested_at desc) = 1
)
select branch_id, date_trunc('month', sold_at)::date as month, count(*)::bigint as lines,
       count(*) filter (where quantity = 0)::bigint as void_lines, count(*) filter (where quantity < 0)::bigint as return_lines,
       (-coalesce(sum(gross_amount) filter (where quantity < 0), 0))::decimal(38,2) as return_amount,
       count(*) filter (where unit_price = 0 and quantity > 0)::bigint as zero_price_lines,
       (count(*) filter (where quantity <= 0))::double / count(*)::double as void_return_share
from lines group by all
