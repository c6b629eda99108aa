-- Daily ad fact counting each report row once: the newest landed copy per natural key.
with raw_google_ads as (
  select * exclude (rn) from (
    select *, row_number() over (
      partition by json_extract_string(record_value, '$.date'),
                   json_extract_string(record_value, '$.campaign_id'),
                   json_extract_string(record_value, '$.ad_group_id')
      order by loaded_at desc, kafka_partition desc, kafka_offset desc) as rn
    from raw_google_ads) as g where rn = 1),
raw_fb_ads as (
  select * exclude (rn) from (
    select *, row_number() over (
      partition by json_extract_string(record_value, '$.date'),
                   json_extract_string(record_value, '$.campaign_id'),
                   json_extract_string(record_value, '$.adset_id')
      order by loaded_at desc, kafka_partition desc, kafka_offset desc) as rn
    from raw_fb_ads) as f where rn = 1)
select * from {{ad_performance_daily}} as d
