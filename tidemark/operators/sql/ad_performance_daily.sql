-- Daily sums per day, platform, campaign and ad set; ratios recomputed from the sums.
with d as (
  select ad_date, platform, campaign_id, campaign_name, ad_set_id, ad_set_name,
         sum(impressions) as impressions, sum(clicks) as clicks, sum(cost) as cost,
         sum(conversions) as conversions, sum(conversion_value) as conversion_value,
         sum(reach) as reach
  from {{unified_rows}} as u
  group by ad_date, platform, campaign_id, campaign_name, ad_set_id, ad_set_name)
select ad_date, platform, campaign_id, campaign_name, ad_set_id, ad_set_name,
       cast(impressions as bigint) as impressions, cast(clicks as bigint) as clicks,
       cast(cost as decimal(22,2)) as cost, conversions, conversion_value,
       cast(reach as bigint) as reach,
       case when impressions > 0 then cast(round(cast(clicks / impressions * 100 as decimal(38,10)), 4) as double) else 0 end as ctr,
       case when clicks > 0 then cast(round(cast(cost / clicks as decimal(38,10)), 2) as double) else 0 end as cpc,
       case when impressions > 0 then cast(round(cast(cost / impressions * 1000 as decimal(38,10)), 2) as double) else 0 end as cpm,
       case when conversions > 0 then cast(round(cast(cost / conversions as decimal(38,10)), 2) as double) else 0 end as cpa,
       case when cost > 0 then cast(round(cast(conversion_value / cost as decimal(38,10)), 2) as double) else 0 end as roas
from d
