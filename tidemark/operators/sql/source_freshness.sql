-- Age of the newest landed CRM customer row at 2024-07-01 00:00.
select max(loaded_at) as max_loaded_at,
       cast(floor(date_diff('microsecond', max(loaded_at), timestamp '2024-07-01 00:00:00') / 60000000.0) as bigint) as age_minutes,
       case when max(loaded_at) is null then 'error'
            when date_diff('microsecond', max(loaded_at), timestamp '2024-07-01 00:00:00') > 6 * 3600000000 then 'error'
            when date_diff('microsecond', max(loaded_at), timestamp '2024-07-01 00:00:00') > 3600000000 then 'warn'
            else 'pass' end as status
from raw_crm_customers
