-- Hit rate and longest met and missed runs per branch over 2023-2024.
with lines as (
    select branch_id, date_trunc('month', sold_at)::date as month, gross_amount * (1 - least(coalesce(discount_rate, 0), 1)) as net
    from pos_lines
    where sold_at >= timestamp '2023-01-01' and sold_at < timestamp '2025-01-01'
    qualify row_number() over (partition by branch_id, receipt_id, line_no order by ingested_at desc) = 1
),
actual as (select branch_id, month, sum(net) as actual from lines group by all),
targets as (
    select branch_id, date_trunc('month', month)::date as month, target_amount
    from sales_targets where category is null
    qualify row_number() over (partition by branch_id, date_trunc('month', month) order by set_at desc, month desc) = 1
),
st as (
    select coalesce(a.branch_id, t.branch_id) as branch_id, coalesce(a.month, t.month) as month,
           case when t.target_amount is null or t.target_amount = 0 then 'no_target'
                when coalesce(a.actual, 0) >= t.target_amount then 'met' else 'missed' end as status
    from actual a
    full join (select * from targets where month >= date '2023-01-01' and month < date '2025-01-01') t
      on a.branch_id = t.branch_id and a.month = t.month
),
runs as (
    select branch_id, status, (year(month) * 12 + month(month)) - row_number() over (partition by branch_id, status order by month) as island
    from st where status in ('met', 'missed')
),
lens as (select branch_id, status, island, count(*) as run from runs group by all)
select branch_id, sum(run)::bigint as target_months, coalesce(sum(run) filter (where status = 'met'), 0)::bigint as met_months,
       coalesce(sum(run) filter (where status = 'met'), 0)::double / sum(run)::double as hit_rate,
       coalesce(max(run) filter (where status = 'met'), 0)::bigint as longest_met_run,
       coalesce(max(run) filter (where status = 'missed'), 0)::bigint as longest_missed_run
from lens group by branch_id
