-- Day-by-day month-to-date revenue against the prorated 2024 whole-branch target.
with lines as (
    select branch_id, sold_at::date as d, gross_amount * (1 - least(coalesce(discount_rate, 0), 1)) as net
    from pos_lines
    where sold_at >= timestamp '2024-01-01' and sold_at < timestamp '2025-01-01'
    qualify row_number() over (partition by branch_id, receipt_id, line_no order by ingested_at desc) = 1
),
daily as (select branch_id, d, sum(net) as revenue from lines group by all),
targets as (
    select branch_id, date_trunc('month', month)::date as month, target_amount
    from sales_targets where category is null
    qualify row_number() over (partition by branch_id, date_trunc('month', month) order by set_at desc, month desc) = 1
),
grid as (
    select t.branch_id, t.month, t.target_amount, d::date as d
    from targets t, range(t.month, last_day(t.month) + 1, interval 1 day) r(d)
    where t.month >= date '2024-01-01' and t.month < date '2025-01-01' and t.target_amount > 0
),
g as (
    select g.*, sum(coalesce(daily.revenue, 0)) over (partition by g.branch_id, g.month order by g.d rows between unbounded preceding and current row) as mtd
    from grid g left join daily on daily.branch_id = g.branch_id and daily.d = g.d
)
select branch_id, d as sale_date, mtd::decimal(38,4) as mtd_revenue, target_amount,
       target_amount::double * day(d)::double / day(last_day(d))::double as prorated_target,
       mtd::double / nullif(target_amount::double * day(d)::double / day(last_day(d))::double, 0) as pace,
       mtd >= target_amount as target_reached
from g
