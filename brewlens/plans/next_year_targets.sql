-- Proposed 2025 whole-branch targets: 105% of the same 2024 month, rounded to cents.
with lines as (
    select branch_id, date_trunc('month', sold_at)::date as month, gross_amount * (1 - least(coalesce(discount_rate, 0), 1)) as net
    from pos_lines
    where sold_at >= timestamp '2024-01-01' and sold_at < timestamp '2025-01-01'
    qualify row_number() over (partition by branch_id, receipt_id, line_no order by ingested_at desc) = 1
),
monthly as (select branch_id, month, sum(net) as base from lines group by all),
grid as (
    select b.branch_id, m::date as month from branches b, range(date '2025-01-01', date '2026-01-01', interval 1 month) t(m)
    where b.opened_on <= date '2024-12-31' and (b.closed_on is null or b.closed_on > date '2024-12-31')
)
select g.branch_id, g.month, null::varchar as category, coalesce(m.base, 0)::decimal(38,4) as base,
       round(coalesce(m.base, 0) * 1.05, 2)::decimal(14,2) as proposed_target
from grid g left join monthly m on m.branch_id = g.branch_id and m.month = (g.month - interval 12 month)::date
