-- Member profile history with validity intervals.
with v as (
    select * from members
    qualify row_number() over (partition by member_id, updated_at order by updated_at) = 1
)
select member_id, tier, home_branch_id, segment, updated_at as valid_from,
       lead(updated_at) over (partition by member_id order by updated_at) as valid_to,
       lead(updated_at) over (partition by member_id order by updated_at) is null as is_current
from v
