-- Every landed CRM customer row, typed, with its delete flag and envelope order.
select
  json_extract_string(record_value, '$.customer_id') as customer_id,
  json_extract_string(record_value, '$.email') as email,
  json_extract_string(record_value, '$.first_name') as first_name,
  json_extract_string(record_value, '$.last_name') as last_name,
  json_extract_string(record_value, '$.company') as company,
  json_extract_string(record_value, '$.industry') as industry,
  json_extract_string(record_value, '$.segment') as segment,
  json_extract_string(record_value, '$.lifecycle_stage') as lifecycle_stage,
  json_extract_string(record_value, '$.lead_source') as lead_source,
  coalesce(try_cast(json_extract_string(record_value, '$.created_at') as timestamp),
           case when json_type(record_value, '$.created_at') in ('BIGINT', 'UBIGINT')
                then make_timestamp(try_cast(json_extract_string(record_value, '$.created_at') as bigint)) end) as created_at,
  coalesce(try_cast(json_extract_string(record_value, '$.updated_at') as timestamp),
           case when json_type(record_value, '$.updated_at') in ('BIGINT', 'UBIGINT')
                then make_timestamp(try_cast(json_extract_string(record_value, '$.updated_at') as bigint)) end) as updated_at,
  json_extract_string(record_value, '$.__deleted') as _deleted,
  loaded_at, kafka_partition, kafka_offset
from raw_crm_customers
