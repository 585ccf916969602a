-- One row per menu product: 2024 revenue, growth, ABC class, category share and buyers.
with lines as (
    select *, gross_amount * (1 - least(coalesce(discount_rate, 0), 1)) as net
    from pos_lines
    where sold_at >= timestamp '2023-01-01' and sold_at < timestamp '2025-01-01'
    qualify row_number() over (partition by branch_id, receipt_id, line_no order by ingested_at desc) = 1
),
per as (
    select product_id, sum(net) filter (where sold_at >= timestamp '2024-01-01') as cur,
           sum(net) filter (where sold_at < timestamp '2024-01-01') as pri,
           count(distinct member_id) filter (where sold_at >= timestamp '2024-01-01') as buyers
    from lines group by product_id
),
p as (
    select p.product_id, p.category, coalesce(cur, 0) as revenue, coalesce(pri, 0) as pri, coalesce(buyers, 0) as buyers
    from products p left join per on per.product_id = p.product_id
),
s as (
    select *, case when sum(revenue) over () = 0 then null else
              coalesce(sum(revenue) over (order by revenue desc, product_id rows between unbounded preceding and 1 preceding), 0)::double
              / (sum(revenue) over ())::double end as prior_share,
           sum(revenue) over (partition by category) as cat_total
    from p
)
select product_id, category, revenue::decimal(38,4) as revenue_2024,
       case when pri = 0 then null else revenue::double / pri::double - 1 end as growth,
       case when prior_share is null or prior_share < 0.8 then 'A' when prior_share < 0.95 then 'B' else 'C' end as abc_class,
       case when cat_total = 0 then null else revenue::double / cat_total::double end as category_share,
       buyers::bigint as buyers_2024
from s
