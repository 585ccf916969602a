-- One row per receipt, the base for basket work.
with lines as (
    select *, gross_amount * (1 - least(coalesce(discount_rate, 0), 1)) as net
    from pos_lines
    where sold_at >= timestamp '2023-01-01' and sold_at < timestamp '2025-01-01'
    qualify row_number() over (partition by branch_id, receipt_id, line_no order by ingested_at desc) = 1
)
select branch_id, receipt_id, min(sold_at) as sold_at, min(member_id) as member_id, arg_min(channel, line_no) as channel,
       count(*)::bigint as lines, count(distinct product_id)::bigint as distinct_products, sum(quantity)::bigint as units,
       sum(gross_amount)::decimal(38,2) as gross, sum(net)::decimal(38,4) as net
from lines group by all
