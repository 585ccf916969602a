-- Activity status of every member at 2024-12-31.
with lines as (
    select member_id, sold_at::date as d
    from pos_lines
    where sold_at >= timestamp '2023-01-01' and sold_at < timestamp '2025-01-01' and member_id is not null
    qualify row_number() over (partition by branch_id, receipt_id, line_no order by ingested_at desc) = 1
),
last as (select member_id, max(d) as last_visit from lines group by member_id),
m as (select distinct member_id from members)
select m.member_id, last_visit, (date '2024-12-31' - last_visit)::bigint as days_since,
       case when last_visit is null then 'never_purchased' when date '2024-12-31' - last_visit <= 90 then 'active'
            when date '2024-12-31' - last_visit <= 365 then 'at_risk' else 'lapsed' end as status
from m left join last on last.member_id = m.member_id
