-- Current CRM customers, without keys whose newest row is a delete.
select customer_id, email, first_name, last_name, company, industry, segment,
       lifecycle_stage, lead_source, created_at, updated_at, loaded_at
from (select *, row_number() over (partition by customer_id
        order by loaded_at desc, kafka_partition desc, kafka_offset desc) as rn
      from {{crm_customer_versions}} as v) as t
where rn = 1 and coalesce(_deleted = 'true', false) = false
