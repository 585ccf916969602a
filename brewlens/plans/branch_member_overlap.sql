-- Branch pairs sharing at least five 2024 member buyers.
with bm as (
    select distinct branch_id, member_id from (
        select * from pos_lines
        where sold_at >= timestamp '2024-01-01' and sold_at < timestamp '2025-01-01' and member_id is not null
        qualify row_number() over (partition by branch_id, receipt_id, line_no order by ingested_at desc) = 1
    )
),
buyers as (select branch_id, count(*) as n from bm group by branch_id),
pairs as (
    select a.branch_id as branch_a, b.branch_id as branch_b, count(*) as shared
    from bm a join bm b on a.member_id = b.member_id and a.branch_id < b.branch_id
    group by all having count(*) >= 5
)
select branch_a, branch_b, shared::bigint as shared, ba.n::bigint as buyers_a, bb.n::bigint as buyers_b,
       shared::double / (ba.n + bb.n - shared)::double as jaccard
from pairs join buyers ba on ba.branch_id = branch_a join buyers bb on bb.branch_id = branch_b
