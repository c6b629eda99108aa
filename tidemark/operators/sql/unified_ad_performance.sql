-- Unified rows with per-row guarded ratios (quotient to 10 places, then rounded).
select ad_date, campaign_id, campaign_name, ad_set_id, ad_set_name, impressions, clicks, cost,
       conversions, conversion_value, reach, frequency, platform,
       case when impressions > 0 then cast(round(cast(clicks / impressions * 100 as decimal(38,10)), 4) as double) else 0 end as ctr,
       case when clicks > 0 then cast(round(cast(cost / clicks as decimal(38,10)), 2) as double) else 0 end as cpc,
       case when impressions > 0 then cast(round(cast(cost / impressions * 1000 as decimal(38,10)), 2) as double) else 0 end as cpm,
       case when conversions > 0 then cast(round(cast(cost / conversions as decimal(38,10)), 2) as double) else 0 end as cpa,
       case when cost > 0 then cast(round(cast(conversion_value / cost as decimal(38,10)), 2) as double) else 0 end as roas
from {{unified_rows}} as u
