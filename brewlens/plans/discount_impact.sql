-- Discounts and free reward items given away per branch and month.
with lines as (
    select branch_id, date_trunc('month', sold_at)::date as month, gross_amount,
           least(coalesce(discount_rate, 0), 1) as d
    from pos_lines
    where sold_at >= timestamp '2023-01-01' and sold_at < timestamp '2025-01-01'
    qualify row_number() over (partition by branch_id, receipt_id, line_no order by ingested_at desc) = 1
)
select branch_id, month, sum(gross_amount)::decimal(38,2) as gross, sum(gross_amount * d)::decimal(38,4) as discount_given,
       coalesce(sum(case when d = 1 then gross_amount * d end), 0)::decimal(38,4) as reward_given,
       count(*) filter (where d > 0) as discounted_lines,
       sum(gross_amount * d)::double / nullif(sum(gross_amount), 0)::double as discount_rate_eff
from lines group by all
