-- Days inside each extraction run's window for which a source returned no rows.
with runs as (select distinct source, run_id, window_start, window_end from api_responses),
expected as (
  select source, run_id,
         cast(unnest(generate_series(cast(window_start as date), cast(window_end as date), interval 1 day)) as date) as missing_date
  from runs),
present as (
  select 'google_analytics' as source, run_id, cast(try_strptime(date, '%Y%m%d') as date) as d
  from {{flatten_ga_report}} as a
  union all select 'google_ads', run_id, cast(try_strptime(date, '%Y-%m-%d') as date) from {{flatten_google_ads_report}} as b
  union all select 'facebook_ads', run_id, cast(try_strptime(date, '%Y-%m-%d') as date) from {{flatten_fb_insights}} as c)
select e.source, e.run_id, e.missing_date from expected as e
where not exists (select 1 from present as p
                  where p.source = e.source and p.run_id = e.run_id and p.d = e.missing_date)
