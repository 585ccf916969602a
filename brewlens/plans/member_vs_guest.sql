-- 2024 member against guest revenue per branch.
with lines as (
    select *, gross_amount * (1 - least(coalesce(discount_rate, 0), 1)) as net
    from pos_lines
    where sold_at >= timestamp '2024-01-01' and sold_at < timestamp '2025-01-01'
    qualify row_number() over (partition by branch_id, receipt_id, line_no order by ingested_at desc) = 1
),
per as (
    select branch_id, case when member_id is null then 'guest' else 'member' end as buyer_type,
           sum(net) as revenue, count(distinct receipt_id) as receipts
    from lines group by all
)
select branch_id, buyer_type, revenue::decimal(38,4) as revenue, receipts::bigint as receipts,
       revenue::double / nullif(receipts, 0)::double as avg_ticket,
       case when sum(revenue) over (partition by branch_id) = 0 then null
            else revenue::double / (sum(revenue) over (partition by branch_id))::double end as share
from per
