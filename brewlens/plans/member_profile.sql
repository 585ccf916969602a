-- Member count and share per segment and tier.
with m as (select * from members qualify row_number() over (partition by member_id order by updated_at desc) = 1)
select segment, tier, count(*)::bigint as members, count(*)::double / (sum(count(*)) over ())::double as share
from m group by all
