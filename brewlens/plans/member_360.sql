-- One CRM row per member.
with lines as (
    select l.member_id, l.sold_at::date as d, p.category, l.gross_amount * (1 - least(coalesce(l.discount_rate, 0), 1)) as net
    from pos_lines l left join products p on p.product_id = l.product_id
    where l.sold_at >= timestamp '2023-01-01' and l.sold_at < timestamp '2025-01-01' and l.member_id is not null
    qualify row_number() over (partition by l.branch_id, l.receipt_id, l.line_no order by l.ingested_at desc) = 1
),
m as (select * from members qualify row_number() over (partition by member_id order by updated_at desc) = 1),
act as (select member_id, count(distinct d) as visits, sum(net) as revenue, max(d) as last_visit from lines group by member_id),
cat as (
    select member_id, category from lines where category is not null group by member_id, category
    qualify row_number() over (partition by member_id order by sum(net) desc, category) = 1
)
select m.member_id, m.segment, m.tier, coalesce(visits, 0)::bigint as visits, coalesce(revenue, 0)::decimal(38,4) as revenue,
       last_visit,
       case when last_visit is null then 'never_purchased' when date '2024-12-31' - last_visit <= 90 then 'active'
            when date '2024-12-31' - last_visit <= 365 then 'at_risk' else 'lapsed' end as status,
       cat.category as top_category
from m left join act on act.member_id = m.member_id left join cat on cat.member_id = m.member_id
