-- The market of every branch, from its id or else its typed city and state.
with place as (
    select market_id, regexp_replace(trim(regexp_replace(lower(market_name), ' +', ' ', 'g'), ' '), '^(saint|st\.?)( |$)', 'st\2') as city,
           trim(regexp_replace(lower(state), ' +', ' ', 'g'), ' ') as state
    from markets
),
branch as (
    select branch_id, (select m.market_id from markets m where m.market_id = b.market_id) as market_id,
           regexp_replace(trim(regexp_replace(lower(city), ' +', ' ', 'g'), ' '), '^(saint|st\.?)( |$)', 'st\2') as city,
           trim(regexp_replace(lower(state), ' +', ' ', 'g'), ' ') as state
    from branches b
),
found as (
    select b.branch_id, b.market_id, (select case when count(*) = 1 then min(p.market_id) end from place p where p.city = b.city and p.state = b.state) as city_market_id
    from branch b
)
select branch_id, market_id, city_market_id, coalesce(market_id, city_market_id) as final_market_id,
       case when market_id = city_market_id then 'confirmed' when market_id is not null and city_market_id is not null then 'conflict'
            when city_market_id is not null then 'found' when market_id is not null then 'unconfirmed' else 'unresolved' end as status
from found
