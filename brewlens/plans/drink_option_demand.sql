-- How many lines ask for each drink option, per month and category.
with lines as (
    select * from (
        select *, sold_at::date as sale_date, gross_amount * (1 - least(coalesce(discount_rate, 0), 1)) as net
        from pos_lines
        qualify row_number() over (partition by branch_id, receipt_id, line_no order by ingested_at desc) = 1
    ) where sold_at >= timestamp '2023-01-01' and sold_at < timestamp '2025-01-01'
),
sold as (
    select row_number() over () as id, date_trunc('month', l.sale_date)::date as month, p.category, l.modifiers
    from lines l left join products p on p.product_id = l.product_id
    where l.quantity > 0
),
asked as (
    select distinct id, month, category, trim(regexp_replace(lower(part), ' +', ' ', 'g'), ' ') as option
    from sold, unnest(string_split(modifiers, ',')) t(part)
    where not lower(ltrim(modifiers, ' ')) like 'note:%'
),
total as (select month, category, count(*) as n from sold group by all)
select a.month, a.category, a.option, count(*)::bigint as lines, count(*)::double / any_value(t.n) as share
from asked a join total t on t.month = a.month and t.category is not distinct from a.category
where a.option <> ''
group by a.month, a.category, a.option
