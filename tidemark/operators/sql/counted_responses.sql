-- Successful saved responses, newest save per run, source and page, with the run's first fetch.
select *, min(fetched_at) over (partition by source, run_id) as extracted_at
from (select *, row_number() over (partition by run_id, source, page
        order by fetched_at desc, response_id desc) as rn
      from api_responses where http_status = 200) as r
where rn = 1
