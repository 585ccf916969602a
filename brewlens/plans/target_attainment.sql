-- Monthly 2024 revenue per branch against the latest whole-branch target upload.
with lines as (
    select branch_id, date_trunc('month', sold_at)::date as month,
           gross_amount * (1 - least(coalesce(discount_rate, 0), 1)) as net
    from pos_lines
    where sold_at >= timestamp '2024-01-01' and sold_at < timestamp '2025-01-01'
    qualify row_number() over (partition by branch_id, receipt_id, line_no order by ingested_at desc) = 1
),
actual as (
    select branch_id, month, sum(net) as actual from lines group by branch_id, month
),
targets as (
    select branch_id, date_trunc('month', month)::date as month, target_amount
    from sales_targets
    where category is null
    qualify row_number() over (partition by branch_id, date_trunc('month', month) order by set_at desc, month desc) = 1
),
joined as (
    select coalesce(a.branch_id, t.branch_id) as branch_id, coalesce(a.month, t.month) as month,
           coalesce(a.actual, 0) as actual, t.target_amount
    from actual a
    full join (select * from targets where month >= date '2024-01-01' and month < date '2025-01-01') t
      on a.branch_id = t.branch_id and a.month = t.month
)
select branch_id, month, actual::decimal(38,4) as actual, target_amount,
       case when target_amount is null or target_amount = 0 then null else actual - target_amount end::decimal(38,4) as gap,
       case when target_amount is null or target_amount = 0 then null else actual::double / target_amount::double end as attainment,
       case when target_amount is null or target_amount = 0 then 'no_target'
            when actual >= target_amount then 'met' else 'missed' end as status
from joined
