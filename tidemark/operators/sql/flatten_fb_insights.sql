-- One social-ads ad-set-day record per data row over all pages of a run.
with d as (
  select run_id, window_start, window_end, extracted_at,
         unnest(from_json(json_extract(body, '$.data'), '[{"date_start": "VARCHAR", "campaign_id": "VARCHAR", "campaign_name": "VARCHAR", "adset_id": "VARCHAR", "adset_name": "VARCHAR", "impressions": "VARCHAR", "clicks": "VARCHAR", "spend": "VARCHAR", "reach": "VARCHAR", "frequency": "VARCHAR", "actions": [{"action_type": "VARCHAR", "value": "VARCHAR"}], "action_values": [{"action_type": "VARCHAR", "value": "VARCHAR"}]}]')) as x
  from {{counted_responses}} as c where source = 'facebook_ads')
select run_id, x.date_start as date, x.campaign_id, x.campaign_name, x.adset_id, x.adset_name,
       try_cast(x.impressions as bigint) as impressions, try_cast(x.clicks as bigint) as clicks,
       try_cast(x.spend as double) as spend,
       cast(coalesce(list_sum(list_transform(list_filter(x.actions, lambda a: a.action_type = 'offsite_conversion'),
                                             lambda a: coalesce(try_cast(a.value as bigint), 0))), 0) as bigint) as actions,
       cast(coalesce(list_sum(list_transform(list_filter(x.action_values, lambda a: a.action_type = 'offsite_conversion'),
                                             lambda a: coalesce(try_cast(a.value as double), 0))), 0) as double) as action_values,
       coalesce(try_cast(x.reach as bigint), 0) as reach,
       coalesce(try_cast(x.frequency as double), 0) as frequency,
       extracted_at
from d
where (case when regexp_full_match(x.date_start, '[0-9]{8}') then cast(try_strptime(x.date_start, '%Y%m%d') as date)
            when regexp_full_match(x.date_start, '[0-9]{4}-[0-9]{2}-[0-9]{2}') then cast(try_strptime(x.date_start, '%Y-%m-%d') as date) end)
      between cast(window_start as date) and cast(window_end as date)
