-- Revenue of a new branch's neighbours in the 90 days around its opening, against the rest of the chain.
with lines as (
    select * from (
        select *, sold_at::date as sale_date, gross_amount * (1 - least(coalesce(discount_rate, 0), 1)) as net
        from pos_lines
        qualify row_number() over (partition by branch_id, receipt_id, line_no order by ingested_at desc) = 1
    )
),
new as (
    select branch_id, market_id, opened_on as o from branches
    where opened_on between date '2023-04-01' and date '2024-10-03' and market_id is not null
),
steady as (
    select n.branch_id as new_id, n.o, b.branch_id, coalesce(b.market_id = n.market_id, false) as near
    from new n join branches b on b.opened_on <= n.o - 90 and (b.closed_on is null or b.closed_on >= n.o + 90)
),
daily as (select branch_id, sale_date, sum(net) as net from lines group by all),
sums as (
    select s.new_id, coalesce(sum(net) filter (where near and sale_date < o), 0) as near_before, coalesce(sum(net) filter (where near and sale_date >= o), 0) as near_after,
           coalesce(sum(net) filter (where not near and sale_date < o), 0) as far_before, coalesce(sum(net) filter (where not near and sale_date >= o), 0) as far_after
    from steady s join daily d on d.branch_id = s.branch_id and d.sale_date >= s.o - 90 and d.sale_date < s.o + 90
    group by s.new_id
),
moved as (
    select n.branch_id as new_id, count(distinct a.member_id) as members
    from new n join lines a on a.branch_id = n.branch_id and a.sale_date >= n.o and a.sale_date < n.o + 90
    where a.member_id in (
        select e.member_id from lines e join steady s on s.branch_id = e.branch_id and s.near
        where s.new_id = n.branch_id and e.sale_date >= n.o - 90 and e.sale_date < n.o
    )
    group by n.branch_id
),
figures as (
    select n.branch_id, (select count(*) from steady s where s.new_id = n.branch_id and s.near) as neighbours,
           coalesce(near_before, 0) as near_before, coalesce(near_after, 0) as near_after,
           near_after::double / nullif(near_before, 0)::double - 1 as change, far_after::double / nullif(far_before, 0)::double - 1 as other_change,
           coalesce(m.members, 0) as members
    from new n left join sums s on s.new_id = n.branch_id left join moved m on m.new_id = n.branch_id
)
select branch_id, neighbours::bigint as neighbours, near_before::decimal(38,4) as revenue_before, near_after::decimal(38,4) as revenue_after,
       change, other_change, change - other_change as impact, members::bigint as moved_members
from figures
