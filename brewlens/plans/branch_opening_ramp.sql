-- Revenue of branches opened in 2023-2024 by 30-day period since opening.
with new as (
    select branch_id, opened_on from branches where opened_on between date '2023-01-01' and date '2024-12-31'
),
lines as (
    select branch_id, receipt_id, sold_at::date as sale_date, gross_amount * (1 - least(coalesce(discount_rate, 0), 1)) as net
    from pos_lines
    where sold_at >= timestamp '2023-01-01' and sold_at < timestamp '2025-01-01'
    qualify row_number() over (partition by branch_id, receipt_id, line_no order by ingested_at desc) = 1
),
ramp as (
    select l.branch_id, floor((l.sale_date - n.opened_on) / 30)::int as months_open,
           sum(net) as revenue, count(distinct receipt_id) as receipts
    from lines l join new n on n.branch_id = l.branch_id
    where l.sale_date >= n.opened_on
    group by all
),
grid as (
    select n.branch_id, n.opened_on, k::int as months_open
    from new n, range(0, floor((date '2024-12-31' - n.opened_on) / 30)::bigint + 1) t(k)
)
select g.branch_id, g.months_open, coalesce(r.revenue, 0)::decimal(38,4) as revenue,
       coalesce(r.receipts, 0)::bigint as receipts,
       least(30, (date '2024-12-31' - (g.opened_on + g.months_open * 30)) + 1)::int as days
from grid g left join ramp r on r.branch_id = g.branch_id and r.months_open = g.months_open
