-- Per-customer response count, distinct campaigns and latest response, all raw rows.
with r as (
  select json_extract_string(record_value, '$.customer_id') as customer_id,
         json_extract_string(record_value, '$.campaign_id') as campaign_id,
         coalesce(try_cast(json_extract_string(record_value, '$.responded_at') as timestamp),
                  case when json_type(record_value, '$.responded_at') in ('BIGINT', 'UBIGINT')
                       then make_timestamp(try_cast(json_extract_string(record_value, '$.responded_at') as bigint)) end) as responded_at
  from raw_crm_campaign_responses)
select customer_id, count(*) as campaign_responses, count(distinct campaign_id) as campaigns_engaged,
       max(responded_at) as last_campaign_response
from r group by customer_id
