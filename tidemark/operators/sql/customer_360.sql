-- The customer profile as of 2024-07-01.
with s as (select * from {{customer_order_summary}} as z),
c as (select * from {{stg_crm_customers}} as x),
r as (select * from {{campaign_response_agg}} as y),
j as (
  select c.*, s.total_orders, s.lifetime_revenue, s.avg_order_value, s.first_order_date,
         s.last_order_date, s.customer_lifespan_days, s.total_items_purchased, s.purchase_channels,
         r.campaign_responses, r.campaigns_engaged, r.last_campaign_response
  from c left join s on lower(c.email) = lower(s.customer_email)
  left join r on c.customer_id = r.customer_id)
select customer_id, email, first_name, last_name, first_name || ' ' || last_name as full_name,
       company, industry, segment as crm_segment, lifecycle_stage, lead_source,
       created_at as customer_since,
       cast(date_diff('day', cast(created_at as date), date '2024-07-01') as integer) as tenure_days,
       coalesce(total_orders, 0) as total_orders,
       cast(coalesce(lifetime_revenue, 0) as decimal(22,2)) as lifetime_revenue,
       coalesce(avg_order_value, 0) as avg_order_value,
       first_order_date, last_order_date, customer_lifespan_days, total_items_purchased,
       purchase_channels, coalesce(campaign_responses, 0) as campaign_responses,
       coalesce(campaigns_engaged, 0) as campaigns_engaged, last_campaign_response,
       case when coalesce(lifetime_revenue, 0) >= 5000 then 'platinum'
            when coalesce(lifetime_revenue, 0) >= 1000 then 'gold'
            when coalesce(lifetime_revenue, 0) >= 250 then 'silver'
            when coalesce(lifetime_revenue, 0) > 0 then 'bronze' else 'prospect' end as value_tier,
       case when last_order_date is null then 'never_purchased'
            when last_order_date >= date '2024-07-01' - 30 then 'active'
            when last_order_date >= date '2024-07-01' - 90 then 'cooling'
            when last_order_date >= date '2024-07-01' - 180 then 'at_risk'
            else 'churned' end as engagement_status,
       case when coalesce(campaign_responses, 0) >= 5 then 'highly_engaged'
            when coalesce(campaign_responses, 0) >= 2 then 'engaged'
            when coalesce(campaign_responses, 0) >= 1 then 'responsive'
            else 'unresponsive' end as campaign_engagement_level,
       cast(floor(0.5 + least(100, 5 * coalesce(total_orders, 0)
                        + least(coalesce(lifetime_revenue, 0) / 100, 30)
                        + 3 * coalesce(campaign_responses, 0)
                        + case when last_order_date >= date '2024-07-01' - 30 then 20 else 0 end)) as integer)
         as customer_health_score
from j
