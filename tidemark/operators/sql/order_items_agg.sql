-- Per-order line totals, line count and distinct products.
select order_id, sum(line_total) as items_total, count(*) as item_count,
       count(distinct product_id) as unique_products
from {{stg_ecom_order_items}} as i
group by order_id
