-- Search and social rows in one shape, duplicates kept (before ratios).
select ad_date, campaign_id, campaign_name, ad_group_id as ad_set_id, ad_group_name as ad_set_name,
       impressions, clicks, cost, cast(conversions as double) as conversions, conversion_value,
       cast(null as bigint) as reach, cast(null as double) as frequency, platform, loaded_at
from {{stg_google_ads}} as g
union all
select ad_date, campaign_id, campaign_name, adset_id, adset_name, impressions, clicks, cost,
       cast(conversions as double), conversion_value, reach, frequency, platform, loaded_at
from {{stg_fb_ads}} as f
