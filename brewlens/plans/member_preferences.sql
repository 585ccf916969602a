-- Top three categories per segment by affinity (segment penetration over all-buyer penetration).
with lines as (
    select l.member_id, p.category
    from pos_lines l join products p on p.product_id = l.product_id
    where l.sold_at >= timestamp '2024-01-01' and l.sold_at < timestamp '2025-01-01' and l.member_id is not null
    qualify row_number() over (partition by l.branch_id, l.receipt_id, l.line_no order by l.ingested_at desc) = 1
),
m as (select * from members qualify row_number() over (partition by member_id order by updated_at desc) = 1),
mc as (select distinct lines.member_id, category, m.segment from lines left join m on m.member_id = lines.member_id
       where category is not null),
gc as (select segment, category, count(*) as n_gc from mc group by all),
g as (select segment, count(distinct member_id) as n_g from mc group by all),
c as (select category, count(*) as n_c from mc group by all),
n as (select count(distinct member_id) as n from mc),
s as (
    select gc.segment, gc.category, n_gc::double / n_g::double as penetration,
           (n_gc::double / n_g::double) / (n_c::double / n.n::double) as affinity
    from gc join g on g.segment is not distinct from gc.segment join c on c.category = gc.category cross join n
),
r as (select *, row_number() over (partition by segment order by affinity desc, category) as position from s)
select segment, position::int as position, category, penetration, affinity from r where position <= 3
