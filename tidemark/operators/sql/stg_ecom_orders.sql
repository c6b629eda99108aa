-- Current state of each shop order: its newest landed row, deletes kept.
with v as (
  select
    json_extract_string(record_value, '$.order_id') as order_id,
    json_extract_string(record_value, '$.customer_email') as customer_email,
    case when json_type(record_value, '$.order_date') = 'VARCHAR' then
           case when regexp_full_match(json_extract_string(record_value, '$.order_date'), '[0-9]{8}')
                then cast(try_strptime(json_extract_string(record_value, '$.order_date'), '%Y%m%d') as date)
                when regexp_full_match(json_extract_string(record_value, '$.order_date'), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                then cast(try_strptime(json_extract_string(record_value, '$.order_date'), '%Y-%m-%d') as date) end
         when json_type(record_value, '$.order_date') in ('BIGINT', 'UBIGINT')
         then date '1970-01-01' + try_cast(json_extract_string(record_value, '$.order_date') as integer) end as order_date,
    json_extract_string(record_value, '$.status') as status,
    try_cast(json_extract_string(record_value, '$.total_amount') as decimal(12,2)) as total_amount,
    try_cast(json_extract_string(record_value, '$.discount_amount') as decimal(12,2)) as discount_amount,
    try_cast(json_extract_string(record_value, '$.shipping_amount') as decimal(12,2)) as shipping_amount,
    json_extract_string(record_value, '$.payment_method') as payment_method,
    json_extract_string(record_value, '$.channel') as channel,
    loaded_at, kafka_partition, kafka_offset
  from raw_ecom_orders)
select order_id, customer_email, order_date, status, total_amount, discount_amount,
       shipping_amount, payment_method, channel, loaded_at
from (select *, row_number() over (partition by order_id
        order by loaded_at desc, kafka_partition desc, kafka_offset desc) as rn from v) as t
where rn = 1
