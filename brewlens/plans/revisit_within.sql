-- Early returns: eligible members and those whose second visit came within 7, 30, 90 days.
with lines as (
    select member_id, sold_at::date as d
    from pos_lines
    where sold_at >= timestamp '2023-01-01' and sold_at < timestamp '2025-01-01' and member_id is not null
    qualify row_number() over (partition by branch_id, receipt_id, line_no order by ingested_at desc) = 1
),
v as (select distinct member_id, d from lines),
n as (select member_id, d, row_number() over (partition by member_id order by d) as k from v),
fs as (select member_id, min(d) as first, max(d) filter (where k = 2) as second from n where k <= 2 group by member_id),
h as (select unnest([7, 30, 90]) as horizon_days)
select h.horizon_days::int as horizon_days,
       count(fs.member_id) filter (where fs.first + h.horizon_days <= date '2024-12-31')::bigint as eligible,
       count(fs.member_id) filter (where fs.first + h.horizon_days <= date '2024-12-31' and fs.second is not null
                                   and fs.second - fs.first <= h.horizon_days)::bigint as returned,
       (count(fs.member_id) filter (where fs.first + h.horizon_days <= date '2024-12-31' and fs.second is not null
                                    and fs.second - fs.first <= h.horizon_days))::double
         / nullif(count(fs.member_id) filter (where fs.first + h.horizon_days <= date '2024-12-31'), 0)::double as rate
from h cross join fs
group by h.horizon_days
