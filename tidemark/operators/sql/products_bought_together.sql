-- Product pairs in the same completed order, from its current lines, with lift.
with newest as (
  select json_extract_string(record_value, '$.order_id') as order_id,
         json_extract_string(record_value, '$.product_id') as product_id,
         json_extract_string(record_value, '$.__deleted') as gone,
         row_number() over (partition by json_extract_string(record_value, '$.order_item_id')
           order by loaded_at desc, kafka_partition desc, kafka_offset desc) as rn
  from raw_ecom_order_items),
held as (
  select distinct n.order_id, n.product_id
  from newest as n join {{completed_orders}} as o on n.order_id = o.order_id
  where n.rn = 1 and n.gone is distinct from 'true' and n.product_id is not null),
sizes as (select product_id, count(*) as orders from held group by product_id)
select a.product_id as product_a, b.product_id as product_b, count(*) as orders_both,
       x.orders as orders_a, y.orders as orders_b,
       cast(count(*) as double) * (select count(distinct order_id) from held) / (x.orders * y.orders) as lift
from held as a join held as b on a.order_id = b.order_id and a.product_id < b.product_id
join sizes as x on x.product_id = a.product_id join sizes as y on y.product_id = b.product_id
group by a.product_id, b.product_id, x.orders, y.orders
