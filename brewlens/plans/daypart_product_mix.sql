-- Category share of 2024 revenue per daypart.
with lines as (
    select l.sold_at, l.quantity, p.category, l.gross_amount * (1 - least(coalesce(l.discount_rate, 0), 1)) as net
    from pos_lines l left join products p on p.product_id = l.product_id
    where l.sold_at >= timestamp '2024-01-01' and l.sold_at < timestamp '2025-01-01'
    qualify row_number() over (partition by l.branch_id, l.receipt_id, l.line_no order by l.ingested_at desc) = 1
),
per as (
    select case when hour(sold_at) between 5 and 10 then 'morning' when hour(sold_at) between 11 and 13 then 'midday'
                when hour(sold_at) between 14 and 16 then 'afternoon' when hour(sold_at) between 17 and 21 then 'evening'
                else 'night' end as daypart,
           category, sum(net) as revenue, sum(quantity) as units
    from lines group by all
)
select daypart, category, revenue::decimal(38,4) as revenue, units::bigint as units,
       case when sum(revenue) over (partition by daypart) = 0 then null
            else revenue::double / (sum(revenue) over (partition by daypart))::double end as share
from per
