-- Weekly sales over the first eight weeks of each product launched in the span.
with launched as (
    select product_id, launched_on from products where launched_on between date '2023-01-01' and date '2024-11-05'
),
lines as (
    select *, gross_amount * (1 - least(coalesce(discount_rate, 0), 1)) as net
    from pos_lines
    qualify row_number() over (partition by branch_id, receipt_id, line_no order by ingested_at desc) = 1
),
wk as (
    select l.*, floor((l.sold_at::date - n.launched_on) / 7)::int + 1 as week
    from lines l join launched n on n.product_id = l.product_id
    where l.sold_at::date >= n.launched_on
),
per as (
    select product_id, week, sum(net) as revenue, sum(quantity) as units, count(distinct member_id) as buyers,
           count(distinct branch_id) as branches_selling
    from wk where week <= 8 group by all
)
select n.product_id, k::int as week, coalesce(revenue, 0)::decimal(38,4) as revenue, coalesce(units, 0)::bigint as units,
       coalesce(buyers, 0)::bigint as buyers, coalesce(branches_selling, 0)::bigint as branches_selling
from launched n cross join range(1, 9) t(k)
left join per on per.product_id = n.product_id and per.week = k
