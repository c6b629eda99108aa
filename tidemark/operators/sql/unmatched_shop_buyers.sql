-- Buyers whose lower-cased email matches no CRM email.
select lower(customer_email) as email_lower, count(distinct order_id) as orders,
       cast(sum(total_amount) as decimal(22,2)) as revenue,
       min(order_date) as first_order_date, max(order_date) as last_order_date
from {{completed_orders}} as o
where customer_email is not null
  and lower(customer_email) not in (select lower(email) from {{stg_crm_customers}} as c where email is not null)
group by lower(customer_email)
