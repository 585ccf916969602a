-- Current member table: latest profile version per member and its number of versions.
with v as (select member_id, count(distinct updated_at) as versions from members group by member_id),
m as (select * from members qualify row_number() over (partition by member_id order by updated_at desc) = 1)
select m.*, v.versions from m join v using (member_id)
