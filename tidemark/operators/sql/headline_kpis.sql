-- Customer count, month-to-date spend and blended ROAS as of 2024-06-30.
select (select count(distinct customer_id) from {{customer_360}} as p) as customers,
       (select cast(coalesce(sum(cost), 0) as decimal(22,2)) from {{ad_performance_daily}} as d
         where ad_date between date '2024-06-01' and date '2024-06-30') as mtd_spend,
       (select case when sum(cost) > 0
                    then cast(round(cast(sum(conversion_value) / sum(cost) as decimal(38,10)), 2) as double)
                    else 0 end from {{ad_performance_daily}} as d2) as blended_roas
