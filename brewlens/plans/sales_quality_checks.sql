-- Raw POS rows failing each data-quality check.
with d as (select distinct * from pos_lines),
checks as (
    select 'exact_repeat' as "check", (select count(*) from pos_lines) - (select count(*) from d) as bad_rows
    union all select 'superseded', (select count(*) from (select ingested_at < max(ingested_at) over (partition by branch_id, receipt_id, line_no) as old from d) where old)
    union all select 'out_of_span', count(*) filter (where not (sold_at >= timestamp '2023-01-01' and sold_at < timestamp '2025-01-01')) from pos_lines
    union all select 'unknown_branch', count(*) filter (where branch_id not in (select branch_id from branches)) from pos_lines
    union all select 'unknown_product', count(*) filter (where product_id not in (select product_id from products)) from pos_lines
    union all select 'unknown_member', count(*) filter (where member_id is not null and member_id not in (select member_id from members)) from pos_lines
    union all select 'nonpositive_quantity', count(*) filter (where quantity <= 0) from pos_lines
    union all select 'null_discount', count(*) filter (where discount_rate is null) from pos_lines
    union all select 'discount_above_one', count(*) filter (where discount_rate > 1) from pos_lines
    union all select 'late_arrival', count(*) filter (where ingested_at > sold_at + interval 24 hour) from pos_lines
    union all select 'arrived_before_sale', count(*) filter (where ingested_at < sold_at) from pos_lines
)
select "check", bad_rows::bigint as bad_rows from checks
