-- Receipts, revenue and revenue share per branch, month and channel.
with lines as (
    select *, gross_amount * (1 - least(coalesce(discount_rate, 0), 1)) as net
    from pos_lines
    where sold_at >= timestamp '2023-01-01' and sold_at < timestamp '2025-01-01'
    qualify row_number() over (partition by branch_id, receipt_id, line_no order by ingested_at desc) = 1
),
per as (
    select branch_id, date_trunc('month', sold_at)::date as month, channel, count(distinct receipt_id) as receipts, sum(net) as revenue
    from lines group by all
)
select branch_id, month, channel, receipts::bigint as receipts, revenue::decimal(38,4) as revenue,
       case when sum(revenue) over (partition by branch_id, month) = 0 then null
            else revenue::double / (sum(revenue) over (partition by branch_id, month))::double end as share
from per
