-- Visits at the registered home branch against elsewhere, per member.
with lines as (
    select member_id, branch_id, sold_at::date as d
    from pos_lines
    where sold_at >= timestamp '2023-01-01' and sold_at < timestamp '2025-01-01' and member_id is not null
    qualify row_number() over (partition by branch_id, receipt_id, line_no order by ingested_at desc) = 1
),
bv as (select distinct member_id, branch_id, d from lines),
m as (select * from members qualify row_number() over (partition by member_id order by updated_at desc) = 1)
select m.member_id, m.home_branch_id, count(*)::bigint as branch_visits,
       case when m.home_branch_id is null then null else count(*) filter (where bv.branch_id = m.home_branch_id) end::bigint as home_visits,
       count(distinct bv.branch_id)::bigint as branches_used,
       case when m.home_branch_id is null then null
            else (count(*) filter (where bv.branch_id = m.home_branch_id))::double / count(*)::double end as home_share
from bv join m on m.member_id = bv.member_id
group by m.member_id, m.home_branch_id
