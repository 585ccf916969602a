-- Receipts with a coffee drink that also carry a bakery or food item, per branch and part of the day.
with lines as (
    select * from (
        select *, sold_at::date as sale_date, gross_amount * (1 - least(coalesce(discount_rate, 0), 1)) as net
        from pos_lines
        qualify row_number() over (partition by branch_id, receipt_id, line_no order by ingested_at desc) = 1
    ) where sold_at >= timestamp '2024-01-01' and sold_at < timestamp '2025-01-01'
),
receipts as (
    select l.branch_id, l.receipt_id, hour(min(l.sold_at)) as h,
           coalesce(bool_or(p.category in ('espresso', 'brewed_coffee', 'cold_drinks')), false) as coffee,
           coalesce(bool_or(p.category in ('bakery', 'food')), false) as food
    from lines l left join products p on p.product_id = l.product_id
    where l.quantity > 0
    group by l.branch_id, l.receipt_id
)
select branch_id,
       case when h between 5 and 10 then 'morning' when h between 11 and 13 then 'midday' when h between 14 and 16 then 'afternoon'
            when h between 17 and 21 then 'evening' else 'night' end as daypart,
       count(*)::bigint as coffee_receipts, count(*) filter (where food)::bigint as attached_receipts,
       count(*) filter (where food)::double / count(*) as attach_rate
from receipts where coffee group by 1, 2
