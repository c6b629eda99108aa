-- Values outside the declared ranges.
select 'customer_360' as model, 'customer_health_score' as "column",
       cast(customer_health_score as bigint) as value, count(*) as rows
from {{customer_360}} as a
where customer_health_score < 0 or customer_health_score > 100
group by customer_health_score
union all
select 'ad_performance_daily', 'impressions', impressions, count(*) from {{ad_performance_daily}} as b
where impressions < 0 group by impressions
