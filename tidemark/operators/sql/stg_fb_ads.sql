-- Typed social-ads rows: spend as cost, actions as conversions; every copy kept.
select
  cast(try_strptime(json_extract_string(record_value, '$.date'), '%Y-%m-%d') as date) as ad_date,
  json_extract_string(record_value, '$.campaign_id') as campaign_id,
  json_extract_string(record_value, '$.campaign_name') as campaign_name,
  json_extract_string(record_value, '$.adset_id') as adset_id,
  json_extract_string(record_value, '$.adset_name') as adset_name,
  try_cast(json_extract_string(record_value, '$.impressions') as bigint) as impressions,
  try_cast(json_extract_string(record_value, '$.clicks') as bigint) as clicks,
  try_cast(json_extract_string(record_value, '$.spend') as decimal(12,2)) as cost,
  try_cast(json_extract_string(record_value, '$.actions') as bigint) as conversions,
  try_cast(json_extract_string(record_value, '$.action_values') as double) as conversion_value,
  try_cast(json_extract_string(record_value, '$.reach') as bigint) as reach,
  try_cast(json_extract_string(record_value, '$.frequency') as double) as frequency,
  'facebook_ads' as platform,
  loaded_at
from raw_fb_ads
