-- Consenting members who have gone quiet, with a branch and a product to invite them back with.
with lines as (
    select * from (
        select *, sold_at::date as sale_date, gross_amount * (1 - least(coalesce(discount_rate, 0), 1)) as net
        from pos_lines
        qualify row_number() over (partition by branch_id, receipt_id, line_no order by ingested_at desc) = 1
    ) where sold_at >= timestamp '2023-01-01' and sold_at < timestamp '2025-01-01'
),
member as (
    select distinct member_id, email_hash, marketing_opt_in from members
    qualify row_number() over (partition by member_id order by updated_at desc) = 1
),
quiet as (
    select m.member_id, m.email_hash, max(l.sale_date) as last_visit
    from member m join lines l on l.member_id = m.member_id
    where m.marketing_opt_in group by all
    having date '2024-12-31' - max(l.sale_date) between 91 and 365
),
visits as (
    select l.member_id, l.branch_id, count(distinct l.sale_date) as n
    from lines l join branches b on b.branch_id = l.branch_id
    where b.opened_on <= date '2024-12-31' and (b.closed_on is null or b.closed_on > date '2024-12-31') group by all
),
bought as (
    select l.member_id, l.product_id, count(distinct (l.branch_id, l.receipt_id)) as n
    from lines l join products p on p.product_id = l.product_id
    where l.quantity > 0 and p.launched_on <= date '2024-12-31' and (p.retired_on is null or p.retired_on > date '2024-12-31') group by all
)
select q.member_id, q.email_hash, q.last_visit,
       (select v.branch_id from visits v where v.member_id = q.member_id order by n desc, branch_id limit 1) as branch_id,
       (select b.product_id from bought b where b.member_id = q.member_id order by n desc, product_id limit 1) as product_id
from quiet q
