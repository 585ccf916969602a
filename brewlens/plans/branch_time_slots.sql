-- 2024 revenue and receipts per branch, weekday (Monday = 0) and hour, with the peak slot.
with lines as (
    select branch_id, receipt_id, sold_at, gross_amount * (1 - least(coalesce(discount_rate, 0), 1)) as net
    from pos_lines
    where sold_at >= timestamp '2024-01-01' and sold_at < timestamp '2025-01-01'
    qualify row_number() over (partition by branch_id, receipt_id, line_no order by ingested_at desc) = 1
),
slots as (
    select branch_id, (isodow(sold_at) - 1)::int as weekday, hour(sold_at)::int as hour,
           sum(net) as revenue, count(distinct receipt_id) as receipts
    from lines group by all
)
select branch_id, weekday, hour, revenue::decimal(38,4) as revenue, receipts,
       case when sum(revenue) over (partition by branch_id) = 0 then null
            else revenue::double / (sum(revenue) over (partition by branch_id))::double end as share,
       row_number() over (partition by branch_id order by revenue desc, weekday, hour) = 1 as is_peak
from slots
