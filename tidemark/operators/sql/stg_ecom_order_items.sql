-- Current state of each order line, with its line total rounded to cents.
with v as (
  select
    json_extract_string(record_value, '$.order_item_id') as order_item_id,
    json_extract_string(record_value, '$.order_id') as order_id,
    json_extract_string(record_value, '$.product_id') as product_id,
    try_cast(json_extract_string(record_value, '$.quantity') as bigint) as quantity,
    try_cast(json_extract_string(record_value, '$.unit_price') as decimal(12,2)) as unit_price,
    try_cast(json_extract_string(record_value, '$.discount') as decimal(6,4)) as discount,
    loaded_at, kafka_partition, kafka_offset
  from raw_ecom_order_items)
select order_item_id, order_id, product_id, quantity, unit_price, discount, loaded_at,
       try_cast(unit_price * cast(quantity as decimal(20,0)) * (1 - coalesce(discount, 0)) as decimal(12,2)) as line_total
from (select *, row_number() over (partition by order_item_id
        order by loaded_at desc, kafka_partition desc, kafka_offset desc) as rn from v) as t
where rn = 1
