-- Customers and mean health score per value tier.
select value_tier, count(*) as customers, avg(customer_health_score) as avg_health_score
from {{customer_360}} as p group by value_tier
