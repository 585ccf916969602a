-- Category pairs on the same 2024 receipt: count, support, confidences and lift.
with lines as (
    select l.branch_id, l.receipt_id, p.category
    from pos_lines l left join products p on p.product_id = l.product_id
    where l.sold_at >= timestamp '2024-01-01' and l.sold_at < timestamp '2025-01-01'
    qualify row_number() over (partition by l.branch_id, l.receipt_id, l.line_no order by l.ingested_at desc) = 1
),
n as (select count(distinct (branch_id, receipt_id)) as n from lines),
items as (select distinct branch_id, receipt_id, category as item from lines where category is not null),
singles as (select item, count(*) as n_x from items group by item),
pairs as (
    select a.item as item_a, b.item as item_b, count(*) as n_ab
    from items a join items b on a.branch_id = b.branch_id and a.receipt_id = b.receipt_id and a.item < b.item
    group by all having count(*) >= 2
)
select item_a, item_b, n_ab, n_ab::double / n.n::double as support,
       n_ab::double / sa.n_x::double as confidence_ab, n_ab::double / sb.n_x::double as confidence_ba,
       (n_ab::double * n.n::double) / (sa.n_x::double * sb.n_x::double) as lift
from pairs join singles sa on sa.item = item_a join singles sb on sb.item = item_b cross join n
