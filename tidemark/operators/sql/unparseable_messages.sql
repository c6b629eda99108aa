-- Messages on routed topics whose present value is not UTF-8 JSON text.
select topic, "partition", "offset", cast(octet_length(value) as integer) as value_bytes
from topic_messages
where topic in ('crm.public.customers', 'crm.public.contacts', 'crm.public.campaigns',
                'crm.public.campaign_responses', 'ecommerce.ecommerce_source.orders',
                'ecommerce.ecommerce_source.order_items', 'ecommerce.ecommerce_source.products',
                'ecommerce.ecommerce_source.page_views', 'marketing.ga_sessions',
                'marketing.google_ads', 'marketing.fb_ads')
  and value is not null
  and coalesce(json_valid(try(decode(value))), false) = false
