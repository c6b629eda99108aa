-- Typed analytics session rows; every landed copy kept.
select
  case when regexp_full_match(json_extract_string(record_value, '$.date'), '[0-9]{8}')
       then cast(try_strptime(json_extract_string(record_value, '$.date'), '%Y%m%d') as date)
       when regexp_full_match(json_extract_string(record_value, '$.date'), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
       then cast(try_strptime(json_extract_string(record_value, '$.date'), '%Y-%m-%d') as date) end as session_date,
  json_extract_string(record_value, '$.source') as source,
  json_extract_string(record_value, '$.medium') as medium,
  json_extract_string(record_value, '$.campaign') as campaign,
  try_cast(json_extract_string(record_value, '$.sessions') as bigint) as sessions,
  try_cast(json_extract_string(record_value, '$.users') as bigint) as users,
  try_cast(json_extract_string(record_value, '$.new_users') as bigint) as new_users,
  try_cast(json_extract_string(record_value, '$.pageviews') as bigint) as pageviews,
  try_cast(json_extract_string(record_value, '$.bounce_rate') as double) as bounce_rate,
  try_cast(json_extract_string(record_value, '$.avg_session_duration') as double) as avg_session_duration,
  try_cast(json_extract_string(record_value, '$.goal_completions') as bigint) as goal_completions,
  loaded_at
from raw_ga_sessions
