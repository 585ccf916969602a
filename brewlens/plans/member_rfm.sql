-- Recency, frequency and monetary scores with exact discrete quintile cut points.
with lines as (
    select member_id, sold_at::date as d, gross_amount * (1 - least(coalesce(discount_rate, 0), 1)) as net
    from pos_lines
    where sold_at >= timestamp '2023-01-01' and sold_at < timestamp '2025-01-01' and member_id is not null
    qualify row_number() over (partition by branch_id, receipt_id, line_no order by ingested_at desc) = 1
),
m as (
    select member_id, (date '2024-12-31' - max(d))::bigint as r, count(distinct d)::bigint as f, sum(net) as mv
    from lines group by member_id
),
cd as (
    select *, cume_dist() over (order by r) as cr, cume_dist() over (order by f) as cf, cume_dist() over (order by mv) as cm from m
),
cuts as (
    select min(r) filter (where cr >= 0.2) as r1, min(r) filter (where cr >= 0.4) as r2, min(r) filter (where cr >= 0.6) as r3,
           min(r) filter (where cr >= 0.8) as r4,
           min(f) filter (where cf >= 0.2) as f1, min(f) filter (where cf >= 0.4) as f2, min(f) filter (where cf >= 0.6) as f3,
           min(f) filter (where cf >= 0.8) as f4,
           min(mv) filter (where cm >= 0.2) as m1, min(mv) filter (where cm >= 0.4) as m2, min(mv) filter (where cm >= 0.6) as m3,
           min(mv) filter (where cm >= 0.8) as m4
    from cd
)
select member_id, r as recency_days, f as frequency, mv::decimal(38,4) as monetary,
       (5 - ((r1 < r)::int + (r2 < r)::int + (r3 < r)::int + (r4 < r)::int))::int as r_score,
       (1 + ((f1 < f)::int + (f2 < f)::int + (f3 < f)::int + (f4 < f)::int))::int as f_score,
       (1 + ((m1 < mv)::int + (m2 < mv)::int + (m3 < mv)::int + (m4 < mv)::int))::int as m_score
from m cross join cuts
