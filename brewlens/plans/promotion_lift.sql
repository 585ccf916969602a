-- Sales of promoted products on promoted days against the same weekday one to four weeks earlier.
with lines as (
    select * from (
        select *, sold_at::date as sale_date, gross_amount * (1 - least(coalesce(discount_rate, 0), 1)) as net
        from pos_lines
        qualify row_number() over (partition by branch_id, receipt_id, line_no order by ingested_at desc) = 1
    ) where sold_at >= timestamp '2023-01-01' and sold_at < timestamp '2025-01-01'
),
covered as (
    select distinct promotion_id, branch_id, product_id, d::date as day
    from promotions, unnest(range(starts_on, ends_on + interval 1 day, interval 1 day)) t(d)
),
pairs as (
    select c.promotion_id, c.branch_id, c.product_id, c.day, (c.day - (7 * w)::int)::date as earlier
    from covered c, range(1, 5) r(w)
    where exists (select 1 from lines l where l.branch_id = c.branch_id and l.sale_date = c.day)
      and exists (select 1 from lines l where l.branch_id = c.branch_id and l.sale_date = (c.day - (7 * w)::int)::date)
      and exists (select 1 from products p where p.product_id = c.product_id and p.launched_on <= (c.day - (7 * w)::int)::date)
      and not exists (select 1 from covered o where o.branch_id = c.branch_id and o.product_id = c.product_id and o.day = (c.day - (7 * w)::int)::date)
),
sold as (select branch_id, product_id, sale_date as day, sum(net) as net, sum(quantity) as units from lines group by all),
days as (
    select p.promotion_id, p.branch_id, p.product_id, p.day, avg(coalesce(s.net, 0)::double) as base_net, avg(coalesce(s.units, 0)::double) as base_units
    from pairs p left join sold s on s.branch_id = p.branch_id and s.product_id = p.product_id and s.day = p.earlier
    group by all
),
total as (
    select d.promotion_id, d.product_id, count(*) as branch_days, coalesce(sum(s.net), 0) as revenue, coalesce(sum(s.units), 0) as units,
           sum(base_net) as base_revenue, sum(d.base_units) as base_units
    from days d left join sold s on s.branch_id = d.branch_id and s.product_id = d.product_id and s.day = d.day
    group by all
)
select promotion_id, product_id, branch_days, revenue::decimal(38,4) as revenue, units::bigint as units, base_revenue, base_units,
       revenue::double / nullif(base_revenue, 0) - 1 as revenue_lift, units::double / nullif(base_units, 0) - 1 as units_lift
from total
