-- Members per (first recorded tier, current tier).
with v as (select distinct member_id, updated_at, tier from members),
p as (select member_id, arg_min(tier, updated_at) as from_tier, arg_max(tier, updated_at) as to_tier from v group by member_id)
select from_tier, to_tier, count(*)::bigint as members, from_tier is distinct from to_tier as moved from p group by all
