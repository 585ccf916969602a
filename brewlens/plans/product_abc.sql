-- ABC class of each menu product by cumulative share of 2024 revenue.
with lines as (
    select product_id, gross_amount * (1 - least(coalesce(discount_rate, 0), 1)) as net
    from pos_lines
    where sold_at >= timestamp '2024-01-01' and sold_at < timestamp '2025-01-01'
    qualify row_number() over (partition by branch_id, receipt_id, line_no order by ingested_at desc) = 1
),
rev as (
    select p.product_id, coalesce((select sum(net) from lines l where l.product_id = p.product_id), 0) as revenue
    from products p
),
s as (
    select product_id, revenue,
           case when sum(revenue) over () = 0 then null else
           coalesce(sum(revenue) over (order by revenue desc, product_id rows between unbounded preceding and 1 preceding), 0)::double
             / (sum(revenue) over ())::double end as prior_share
    from rev
)
select product_id, revenue::decimal(38,4) as revenue, prior_share,
       case when prior_share is null or prior_share < 0.8 then 'A' when prior_share < 0.95 then 'B' else 'C' end as class
from s
