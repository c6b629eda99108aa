-- Daily fact keys held by more than one daily row.
select ad_date, platform, campaign_id, ad_set_id, count(*) as rows,
       count(distinct (campaign_name, ad_set_name)) as names
from {{ad_performance_daily}} as d
group by ad_date, platform, campaign_id, ad_set_id
having count(*) > 1
