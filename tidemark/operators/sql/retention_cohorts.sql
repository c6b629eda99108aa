-- Monthly buyer retention by the month of each buyer's first completed order.
with o as (
  select distinct lower(customer_email) as buyer, date_trunc('month', order_date) as month
  from {{completed_orders}} as c where customer_email is not null and order_date is not null),
f as (select buyer, min(month) as cohort_month from o group by buyer),
s as (select cohort_month, count(*) as cohort_size from f group by cohort_month),
a as (select f.cohort_month, o.month, count(*) as active_buyers
      from o join f on o.buyer = f.buyer group by f.cohort_month, o.month)
select cast(a.cohort_month as date) as cohort_month,
       cast(date_diff('month', a.cohort_month, a.month) as integer) as months_since,
       s.cohort_size, a.active_buyers,
       cast(round(cast(a.active_buyers / s.cohort_size as decimal(38,10)), 4) as double) as retention
from a join s on a.cohort_month = s.cohort_month
