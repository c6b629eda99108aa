-- Ad report rows fetched more than once whose metrics changed between fetches.
with r as (
  select 'google_ads' as platform, json_extract_string(record_value, '$.date') as ad_date,
         json_extract_string(record_value, '$.campaign_id') as campaign_id,
         json_extract_string(record_value, '$.ad_group_id') as ad_set_id,
         json_extract_string(record_value, '$.extracted_at') as fetched,
         (cast(json_extract(record_value, '$.impressions') as varchar),
          cast(json_extract(record_value, '$.clicks') as varchar),
          cast(json_extract(record_value, '$.cost_micros') as varchar),
          cast(json_extract(record_value, '$.conversions') as varchar)) as version,
         try_cast(json_extract_string(record_value, '$.conversions') as double) as conversions
  from raw_google_ads
  union all
  select 'facebook_ads', json_extract_string(record_value, '$.date'),
         json_extract_string(record_value, '$.campaign_id'),
         json_extract_string(record_value, '$.adset_id'),
         json_extract_string(record_value, '$.extracted_at'),
         (cast(json_extract(record_value, '$.impressions') as varchar),
          cast(json_extract(record_value, '$.clicks') as varchar),
          cast(json_extract(record_value, '$.spend') as varchar),
          cast(json_extract(record_value, '$.actions') as varchar)),
         try_cast(json_extract_string(record_value, '$.actions') as double)
  from raw_fb_ads)
select platform, ad_date, campaign_id, ad_set_id, count(distinct fetched) as fetches,
       count(distinct version) as versions, min(conversions) as min_conversions,
       max(conversions) as max_conversions
from r group by platform, ad_date, campaign_id, ad_set_id
having count(distinct version) > 1
