-- Completed-order revenue credited to the campaigns that touched each order within 30 days.
with newest as (
  select json_extract_string(record_value, '$.response_id') as response_id,
         json_extract_string(record_value, '$.customer_id') as customer_id,
         json_extract_string(record_value, '$.campaign_id') as campaign_id,
         coalesce(try_cast(json_extract_string(record_value, '$.responded_at') as timestamp),
                  case when json_type(record_value, '$.responded_at') in ('BIGINT', 'UBIGINT')
                       then make_timestamp(try_cast(json_extract_string(record_value, '$.responded_at') as bigint)) end) as at,
         json_extract_string(record_value, '$.__deleted') as gone,
         row_number() over (partition by json_extract_string(record_value, '$.response_id')
           order by loaded_at desc, kafka_partition desc, kafka_offset desc) as rn
  from raw_crm_campaign_responses),
touches as (
  select o.order_id, r.campaign_id,
         row_number() over (partition by o.order_id order by r.at desc, try_cast(r.response_id as hugeint) desc) as place,
         count(*) over (partition by o.order_id) as n
  from newest as r join {{stg_crm_customers}} as c on r.customer_id = c.customer_id
  join {{completed_orders}} as o on lower(o.customer_email) = lower(c.email)
   and cast(r.at as date) between o.order_date - 30 and o.order_date
  where r.rn = 1 and r.gone is distinct from 'true' and r.campaign_id is not null)
select t.campaign_id, count(distinct coalesce(o.order_id, '')) as orders,
       cast(sum(case when coalesce(t.place, 1) = 1 then coalesce(o.total_amount, 0) else 0 end) as decimal(22,2)) as last_touch_revenue,
       sum(cast(coalesce(o.total_amount, 0) as double) / coalesce(t.n, 1)) as linear_revenue
from {{completed_orders}} as o left join touches as t on o.order_id = t.order_id
group by t.campaign_id
