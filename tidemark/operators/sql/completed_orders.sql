-- Orders whose current status is exactly 'completed'.
select * from {{stg_ecom_orders}} as o where status = 'completed'
