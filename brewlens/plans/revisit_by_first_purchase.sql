-- 90-day return rate by category bought on the first visit.
with lines as (
    select l.member_id, l.sold_at::date as d, p.category
    from pos_lines l left join products p on p.product_id = l.product_id
    where l.sold_at >= timestamp '2023-01-01' and l.sold_at < timestamp '2025-01-01' and l.member_id is not null
    qualify row_number() over (partition by l.branch_id, l.receipt_id, l.line_no order by l.ingested_at desc) = 1
),
v as (select distinct member_id, d from lines),
n as (select member_id, d, row_number() over (partition by member_id order by d) as k from v),
fs as (
    select member_id, min(d) as first, max(d) filter (where k = 2) as second from n where k <= 2 group by member_id
),
el as (
    select member_id, first, coalesce(second is not null and second - first <= 90, false) as returned
    from fs where first + 90 <= date '2024-12-31'
),
mc as (select distinct el.member_id, l.category, el.returned from el join lines l on l.member_id = el.member_id and l.d = el.first)
select category, count(*)::bigint as eligible, count(*) filter (where returned)::bigint as returned,
       (count(*) filter (where returned))::double / count(*)::double as rate
from mc group by category
