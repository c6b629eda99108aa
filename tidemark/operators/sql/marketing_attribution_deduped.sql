-- Channel rollup counting each analytics report row once, from its newest landed copy.
with raw_ga_sessions as (
  select * exclude (rn) from (
    select *, row_number() over (
      partition by json_extract_string(record_value, '$.date'),
                   json_extract_string(record_value, '$.source'),
                   json_extract_string(record_value, '$.medium'),
                   json_extract_string(record_value, '$.campaign')
      order by loaded_at desc, kafka_partition desc, kafka_offset desc) as rn
    from raw_ga_sessions) as s where rn = 1)
select * from {{marketing_attribution}} as m
