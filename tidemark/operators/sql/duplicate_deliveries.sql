-- Broker messages stored in more than one raw row.
with r as (
  select kafka_topic, kafka_partition, kafka_offset, loaded_at, record_key, record_value from raw_crm_customers
  union all select kafka_topic, kafka_partition, kafka_offset, loaded_at, record_key, record_value from raw_crm_campaign_responses
  union all select kafka_topic, kafka_partition, kafka_offset, loaded_at, record_key, record_value from raw_ecom_orders
  union all select kafka_topic, kafka_partition, kafka_offset, loaded_at, record_key, record_value from raw_ecom_order_items
  union all select kafka_topic, kafka_partition, kafka_offset, loaded_at, record_key, record_value from raw_ga_sessions
  union all select kafka_topic, kafka_partition, kafka_offset, loaded_at, record_key, record_value from raw_google_ads
  union all select kafka_topic, kafka_partition, kafka_offset, loaded_at, record_key, record_value from raw_fb_ads)
select kafka_topic, kafka_partition, kafka_offset, count(*) as copies,
       count(distinct loaded_at) as distinct_loads, min(loaded_at) as first_loaded_at,
       max(loaded_at) as last_loaded_at,
       count(distinct (record_key, record_value)) = 1 as same_payload
from r group by kafka_topic, kafka_partition, kafka_offset having count(*) > 1
