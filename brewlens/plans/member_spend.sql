-- 2024 spend per member segment.
with m as (select * from members qualify row_number() over (partition by member_id order by updated_at desc) = 1),
lines as (
    select *, gross_amount * (1 - least(coalesce(discount_rate, 0), 1)) as net
    from pos_lines
    where sold_at >= timestamp '2024-01-01' and sold_at < timestamp '2025-01-01' and member_id is not null
    qualify row_number() over (partition by branch_id, receipt_id, line_no order by ingested_at desc) = 1
),
s as (
    select m.segment, count(distinct l.member_id) as buyers, count(distinct (l.member_id, l.sold_at::date)) as visits,
           count(distinct (l.branch_id, l.receipt_id)) as receipts, sum(l.net) as revenue
    from lines l join m on m.member_id = l.member_id group by m.segment
),
b as (select segment, count(*) as members from m group by segment)
select b.segment, b.members::bigint as members, coalesce(s.buyers, 0)::bigint as buyers, coalesce(s.visits, 0)::bigint as visits,
       coalesce(s.receipts, 0)::bigint as receipts, coalesce(s.revenue, 0)::decimal(38,4) as revenue,
       coalesce(s.revenue, 0)::double / nullif(b.members, 0)::double as revenue_per_member,
       s.visits::double / nullif(s.buyers, 0)::double as visits_per_buyer,
       s.revenue::double / nullif(s.receipts, 0)::double as avg_ticket
from b left join s on s.segment is not distinct from b.segment
