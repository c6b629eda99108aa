-- CRM customers whose email matches several distinct shop spellings.
with s as (select lower(customer_email) as k, count(distinct customer_email) as spellings
           from {{completed_orders}} as o where customer_email is not null
           group by lower(customer_email) having count(distinct customer_email) > 1)
select c.customer_id, s.spellings from {{stg_crm_customers}} as c join s on lower(c.email) = s.k
