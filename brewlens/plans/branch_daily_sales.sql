-- Daily revenue and receipts per branch for every open day and every day with sales.
with lines as (
    select branch_id, receipt_id, sold_at::date as sale_date, gross_amount * (1 - least(coalesce(discount_rate, 0), 1)) as net
    from pos_lines
    where sold_at >= timestamp '2023-01-01' and sold_at < timestamp '2025-01-01'
    qualify row_number() over (partition by branch_id, receipt_id, line_no order by ingested_at desc) = 1
),
daily as (select branch_id, sale_date, sum(net) as revenue, count(distinct receipt_id) as receipts from lines group by all),
cal as (
    select b.branch_id, d::date as sale_date
    from branches b, range(date '2023-01-01', date '2025-01-01', interval 1 day) t(d)
    where b.opened_on <= d::date and (b.closed_on is null or b.closed_on > d::date)
),
days as (
    select coalesce(c.branch_id, d.branch_id) as branch_id, coalesce(c.sale_date, d.sale_date) as sale_date,
           d.revenue, d.receipts
    from cal c full join daily d on c.branch_id = d.branch_id and c.sale_date = d.sale_date
)
select d.branch_id, d.sale_date, coalesce(d.revenue, 0)::decimal(38,4) as revenue, coalesce(d.receipts, 0)::bigint as receipts,
       (b.opened_on <= d.sale_date and (b.closed_on is null or b.closed_on > d.sale_date)) as open_flag
from days d join branches b on b.branch_id = d.branch_id
