-- Landed change rows per hour of load time.
select date_trunc('hour', loaded_at) as hour_start, count(*) as change_rows
from (select loaded_at from raw_crm_customers union all select loaded_at from raw_crm_campaign_responses
      union all select loaded_at from raw_ecom_orders union all select loaded_at from raw_ecom_order_items) as t
group by 1
