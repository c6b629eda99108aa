-- Revenue, lines, units and revenue share per product over completed orders' current lines.
with newest as (
  select json_extract_string(record_value, '$.order_item_id') as order_item_id,
         json_extract_string(record_value, '$.__deleted') as gone,
         row_number() over (partition by json_extract_string(record_value, '$.order_item_id')
           order by loaded_at desc, kafka_partition desc, kafka_offset desc) as rn
  from raw_ecom_order_items),
lines as (
  select i.* from {{stg_ecom_order_items}} as i join {{completed_orders}} as o on i.order_id = o.order_id
  where not exists (select 1 from newest as n where n.rn = 1 and n.gone = 'true'
                    and n.order_item_id is not distinct from i.order_item_id)),
total as (select sum(line_total) as t from lines)
select product_id, cast(sum(line_total) as decimal(22,2)) as revenue, count(*) as lines,
       cast(sum(quantity) as bigint) as units, count(distinct order_id) as orders,
       case when (select t from total) > 0
            then cast(round(cast(sum(line_total) / (select t from total) as decimal(38,10)), 6) as double)
            else 0 end as revenue_share
from lines group by product_id
