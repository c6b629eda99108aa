-- Per-email lifetime purchase metrics from completed orders and their items.
select o.customer_email, count(distinct o.order_id) as total_orders,
       cast(sum(o.total_amount) as decimal(22,2)) as lifetime_revenue,
       cast(sum(o.total_amount) as double) / count(o.total_amount) as avg_order_value,
       min(o.order_date) as first_order_date, max(o.order_date) as last_order_date,
       cast(date_diff('day', min(o.order_date), max(o.order_date)) as integer) as customer_lifespan_days,
       cast(sum(i.item_count) as bigint) as total_items_purchased,
       cast(sum(i.unique_products) as bigint) as total_unique_products,
       coalesce(array_to_string(list_sort(list_distinct(list(o.channel))), ', '), '') as purchase_channels,
       coalesce(array_to_string(list_sort(list_distinct(list(o.payment_method))), ', '), '') as payment_methods
from {{completed_orders}} as o
left join {{order_items_agg}} as i on o.order_id = i.order_id
group by o.customer_email
