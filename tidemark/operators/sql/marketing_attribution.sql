-- Daily traffic-channel rollup with channel group and guarded ratios.
with a as (
  select session_date, source, medium, campaign,
         sum(sessions) as sessions, sum(users) as users, sum(new_users) as new_users,
         sum(pageviews) as pageviews, avg(bounce_rate) as avg_bounce_rate,
         avg(avg_session_duration) as avg_session_duration, sum(goal_completions) as conversions
  from {{stg_ga_sessions}} as s
  group by session_date, source, medium, campaign)
select session_date, source, medium, campaign,
       case when medium in ('cpc', 'ppc') then 'paid_search'
            when medium = 'paid_social' or source in ('facebook', 'instagram', 'linkedin') then 'paid_social'
            when medium = 'email' then 'email'
            when medium = 'organic' then 'organic_search'
            when medium = 'social' then 'organic_social'
            when medium = 'referral' then 'referral'
            when source = '(direct)' then 'direct'
            else 'other' end as channel_group,
       cast(sessions as bigint) as sessions, cast(users as bigint) as users,
       cast(new_users as bigint) as new_users, cast(pageviews as bigint) as pageviews,
       avg_bounce_rate, avg_session_duration, cast(conversions as bigint) as conversions,
       case when sessions > 0 then cast(round(cast(conversions / sessions * 100 as decimal(38,10)), 4) as double) else 0 end as conversion_rate,
       case when users > 0 then cast(round(cast(sessions / users as decimal(38,10)), 2) as double) else 0 end as sessions_per_user,
       case when sessions > 0 then cast(round(cast(pageviews / sessions as decimal(38,10)), 2) as double) else 0 end as pages_per_session
from a
