-- Share of 2024 buyers who visited on two or more days, chain-wide and per branch.
with lines as (
    select branch_id, member_id, sold_at::date as d
    from pos_lines
    where sold_at >= timestamp '2024-01-01' and sold_at < timestamp '2025-01-01' and member_id is not null
    qualify row_number() over (partition by branch_id, receipt_id, line_no order by ingested_at desc) = 1
),
chain as (select member_id, count(distinct d) as n from lines group by member_id),
branch as (select branch_id, member_id, count(distinct d) as n from lines group by all)
select 'chain' as scope, null::bigint as branch_id, count(*)::bigint as buyers, count(*) filter (where n >= 2)::bigint as returning,
       (count(*) filter (where n >= 2))::double / nullif(count(*), 0)::double as rate
from chain
union all
select 'branch', branch_id, count(*), count(*) filter (where n >= 2),
       (count(*) filter (where n >= 2))::double / nullif(count(*), 0)::double
from branch group by branch_id
