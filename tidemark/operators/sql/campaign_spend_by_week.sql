-- Weekly spend, delivery and return per platform and campaign name (weeks start Monday).
select cast(date_trunc('week', ad_date) as date) as week_start, platform, campaign_name,
       cast(sum(cost) as decimal(32,2)) as spend, cast(sum(impressions) as bigint) as impressions,
       cast(sum(clicks) as bigint) as clicks, sum(conversions) as conversions,
       sum(conversion_value) as conversion_value,
       case when sum(cost) > 0
            then cast(round(cast(sum(conversion_value) / sum(cost) as decimal(38,10)), 2) as double)
            else 0 end as roas
from {{ad_performance_daily}} as d
group by 1, 2, 3
