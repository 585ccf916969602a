-- Visit history: one row per member and visit day.
with lines as (
    select *, gross_amount * (1 - least(coalesce(discount_rate, 0), 1)) as net
    from pos_lines
    where sold_at >= timestamp '2023-01-01' and sold_at < timestamp '2025-01-01' and member_id is not null
    qualify row_number() over (partition by branch_id, receipt_id, line_no order by ingested_at desc) = 1
),
v as (
    select member_id, sold_at::date as sale_date, sum(net) as revenue, count(distinct (branch_id, receipt_id)) as receipts
    from lines group by all
)
select member_id, sale_date, revenue::decimal(38,4) as revenue, receipts::bigint as receipts,
       row_number() over (partition by member_id order by sale_date) as visit_no,
       (sale_date - lag(sale_date) over (partition by member_id order by sale_date))::bigint as gap_days
from v
