-- Per campaign: responding customers, and those completing an order within 30 days of a response.
with r as (
  select distinct json_extract_string(record_value, '$.customer_id') as customer_id,
         json_extract_string(record_value, '$.campaign_id') as campaign_id,
         cast(coalesce(try_cast(json_extract_string(record_value, '$.responded_at') as timestamp),
                       case when json_type(record_value, '$.responded_at') in ('BIGINT', 'UBIGINT')
                            then make_timestamp(try_cast(json_extract_string(record_value, '$.responded_at') as bigint)) end) as date) as day
  from raw_crm_campaign_responses),
c as (select customer_id, lower(email) as email_key from {{stg_crm_customers}} as s
      where email is not null and customer_id is not null),
o as (select distinct lower(customer_email) as email_key, order_date
      from {{completed_orders}} as x where customer_email is not null and order_date is not null),
x as (
  select r.campaign_id, r.customer_id,
         exists (select 1 from o where o.email_key = c.email_key
                 and o.order_date between r.day and r.day + 30) as converted
  from r left join c on r.customer_id = c.customer_id),
p as (select campaign_id, customer_id, max(cast(converted as integer)) as converted
      from x group by campaign_id, customer_id)
select campaign_id, count(*) as responders, cast(sum(converted) as bigint) as converters,
       case when count(*) > 0
            then cast(round(cast(sum(converted) / count(*) as decimal(38,10)), 4) as double)
            else 0 end as conversion_rate
from p group by campaign_id
