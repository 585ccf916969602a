-- Branch dimension with market attributes and status at the end of 2024.
select b.branch_id, b.branch_name, b.format, b.market_id, k.market_name, k.region, k.metro_tier, b.opened_on, b.closed_on,
       (b.opened_on <= date '2024-12-31' and (b.closed_on is null or b.closed_on > date '2024-12-31')) as open_at_end,
       greatest(least(coalesce(b.closed_on, date '2025-01-01'), date '2025-01-01') - greatest(b.opened_on, date '2023-01-01'), 0)::bigint as open_days
from branches b left join markets k on k.market_id = b.market_id
