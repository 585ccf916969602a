-- Current targets: latest upload per branch, month and category.
with t as (select *, date_trunc('month', month)::date as m from sales_targets),
u as (select branch_id, m, category, count(distinct set_at) as uploads from t group by all),
cur as (
    select * from t
    qualify row_number() over (partition by branch_id, m, category order by set_at desc, month desc) = 1
)
select cur.branch_id, cur.m as month, cur.category, cur.target_amount, cur.set_at, u.uploads
from cur join u on u.branch_id = cur.branch_id and u.m = cur.m and u.category is not distinct from cur.category
