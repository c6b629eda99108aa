-- One analytics session record per report row, by dimension and metric position.
with r as (
  select run_id, window_start, window_end, extracted_at,
         unnest(from_json(json_extract(body, '$.rows'),
                '[{"dimensionValues": [{"value": "VARCHAR"}], "metricValues": [{"value": "VARCHAR"}]}]')) as row
  from {{counted_responses}} as c where source = 'google_analytics'),
f as (
  select run_id, window_start, window_end, extracted_at,
         row.dimensionValues[1].value as date, row.dimensionValues[2].value as source,
         row.dimensionValues[3].value as medium,
         nullif(row.dimensionValues[4].value, '(not set)') as campaign,
         try_cast(row.metricValues[1].value as integer) as sessions,
         try_cast(row.metricValues[2].value as integer) as users,
         try_cast(row.metricValues[3].value as integer) as new_users,
         try_cast(row.metricValues[4].value as integer) as pageviews,
         try_cast(row.metricValues[5].value as double) as bounce_rate,
         try_cast(row.metricValues[6].value as double) as avg_session_duration,
         try_cast(row.metricValues[7].value as integer) as goal_completions
  from r)
select run_id, date, source, medium, campaign, sessions, users, new_users, pageviews,
       bounce_rate, avg_session_duration, goal_completions, extracted_at
from f
where (case when regexp_full_match(date, '[0-9]{8}') then cast(try_strptime(date, '%Y%m%d') as date)
            when regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') then cast(try_strptime(date, '%Y-%m-%d') as date) end)
      between cast(window_start as date) and cast(window_end as date)
