-- Days of 2024 on which a branch sold far less or more than on the eight same weekdays before.
with lines as (
    select * from (
        select *, sold_at::date as sale_date, gross_amount * (1 - least(coalesce(discount_rate, 0), 1)) as net
        from pos_lines
        qualify row_number() over (partition by branch_id, receipt_id, line_no order by ingested_at desc) = 1
    )
),
daily as (select branch_id, sale_date, sum(net) as net from lines group by all),
checked as (
    select b.branch_id, d::date as sale_date
    from branches b, range(date '2024-01-01', date '2025-01-01', interval 1 day) t(d)
    where b.opened_on <= d::date - 56 and (b.closed_on is null or b.closed_on > d::date)
),
compared as (
    select c.branch_id, c.sale_date, min(coalesce(e.net, 0)) as lowest, max(coalesce(e.net, 0)) as highest
    from checked c cross join range(1, 9) r(w) left join daily e on e.branch_id = c.branch_id and e.sale_date = (c.sale_date - (7 * w)::int)::date
    group by all
),
judged as (
    select c.branch_id, c.sale_date, coalesce(d.net, 0) as revenue, lowest, highest,
           case when d.net is null then case when lowest > 0 then 'no_sales' end
                when d.net * 2 < lowest then 'low' when d.net > highest * 2 then 'high' end as alert
    from compared c left join daily d on d.branch_id = c.branch_id and d.sale_date = c.sale_date
)
select branch_id, sale_date, revenue::decimal(38,4) as revenue, lowest::decimal(38,4) as lowest, highest::decimal(38,4) as highest, alert
from judged where alert is not null
