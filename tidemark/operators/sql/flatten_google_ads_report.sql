-- One search-ads ad-group-day record per result row.
with b as (
  select run_id, window_start, window_end, extracted_at,
         unnest(from_json(body, '[{"results": [{"segments": {"date": "VARCHAR"}, "campaign": {"id": "VARCHAR", "name": "VARCHAR"}, "adGroup": {"id": "VARCHAR", "name": "VARCHAR"}, "metrics": {"impressions": "VARCHAR", "clicks": "VARCHAR", "costMicros": "VARCHAR", "conversions": "VARCHAR", "conversionsValue": "VARCHAR"}}]}]')) as batch
  from {{counted_responses}} as c where source = 'google_ads'),
r as (select run_id, window_start, window_end, extracted_at, unnest(batch.results) as x from b)
select run_id, x.segments.date as date, x.campaign.id as campaign_id, x.campaign.name as campaign_name,
       x.adGroup.id as ad_group_id, x.adGroup.name as ad_group_name,
       try_cast(x.metrics.impressions as bigint) as impressions,
       try_cast(x.metrics.clicks as bigint) as clicks,
       try_cast(x.metrics.costMicros as bigint) as cost_micros,
       try_cast(x.metrics.conversions as double) as conversions,
       try_cast(x.metrics.conversionsValue as double) as conversion_value,
       extracted_at
from r
where (case when regexp_full_match(x.segments.date, '[0-9]{8}') then cast(try_strptime(x.segments.date, '%Y%m%d') as date)
            when regexp_full_match(x.segments.date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') then cast(try_strptime(x.segments.date, '%Y-%m-%d') as date) end)
      between cast(window_start as date) and cast(window_end as date)
