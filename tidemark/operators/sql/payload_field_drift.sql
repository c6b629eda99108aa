-- Top-level payload fields a topic carries that its record layout does not expect.
with k as (
  select kafka_topic, loaded_at, unnest(json_keys(record_value)) as field, 'raw_crm_customers' as t
  from raw_crm_customers
  union all select kafka_topic, loaded_at, unnest(json_keys(record_value)), 'raw_crm_campaign_responses' from raw_crm_campaign_responses
  union all select kafka_topic, loaded_at, unnest(json_keys(record_value)), 'raw_ecom_orders' from raw_ecom_orders
  union all select kafka_topic, loaded_at, unnest(json_keys(record_value)), 'raw_ecom_order_items' from raw_ecom_order_items
  union all select kafka_topic, loaded_at, unnest(json_keys(record_value)), 'raw_ga_sessions' from raw_ga_sessions
  union all select kafka_topic, loaded_at, unnest(json_keys(record_value)), 'raw_google_ads' from raw_google_ads
  union all select kafka_topic, loaded_at, unnest(json_keys(record_value)), 'raw_fb_ads' from raw_fb_ads),
e(t, field) as (
  select 'raw_crm_customers', unnest(['customer_id', 'email', 'first_name', 'last_name', 'company', 'industry', 'segment', 'lifecycle_stage', 'lead_source', 'created_at', 'updated_at', '__deleted'])
  union all select 'raw_crm_campaign_responses', unnest(['response_id', 'customer_id', 'campaign_id', 'response_type', 'responded_at', '__deleted'])
  union all select 'raw_ecom_orders', unnest(['order_id', 'customer_email', 'order_date', 'status', 'total_amount', 'discount_amount', 'shipping_amount', 'payment_method', 'channel', 'updated_at', '__deleted'])
  union all select 'raw_ecom_order_items', unnest(['order_item_id', 'order_id', 'product_id', 'quantity', 'unit_price', 'discount', '__deleted'])
  union all select 'raw_ga_sessions', unnest(['date', 'source', 'medium', 'campaign', 'sessions', 'users', 'new_users', 'pageviews', 'bounce_rate', 'avg_session_duration', 'goal_completions', 'extracted_at'])
  union all select 'raw_google_ads', unnest(['date', 'campaign_id', 'campaign_name', 'ad_group_id', 'ad_group_name', 'impressions', 'clicks', 'cost_micros', 'conversions', 'conversion_value', 'extracted_at'])
  union all select 'raw_fb_ads', unnest(['date', 'campaign_id', 'campaign_name', 'adset_id', 'adset_name', 'impressions', 'clicks', 'spend', 'actions', 'action_values', 'reach', 'frequency', 'extracted_at']))
select kafka_topic, field, count(*) as rows, min(loaded_at) as first_loaded_at
from k where not exists (select 1 from e where e.t = k.t and e.field = k.field)
group by kafka_topic, field
