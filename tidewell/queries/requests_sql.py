"""DuckDB reference SQL for the request log queries."""

FETCH_ERROR_TRIAGE = """
select distinct request_id,
       case when regexp_matches(lower(message), 'too many requests|429|rate limit') then 'rate_limit'
            when regexp_matches(lower(message), 'bad request|400|not found|404|unauthorized|401') then 'client_error'
            else 'other' end as error_kind,
       error_kind <> 'client_error' and attempt < 2 as retry,
       case when retry then (30 * 2 ** attempt)::int end as wait_seconds
from fetch_log where message is not null
"""

FETCH_RUN_OUTCOMES = """
select run_id, source, count(*) as requests, count(*) filter (attempt > 0) as retries,
       count(distinct identifier) filter (message is null) as succeeded,
       count(distinct identifier) - succeeded as failed,
       min(requested_at) as started_at, max(requested_at) as ended_at
from (select distinct * from fetch_log) group by run_id, source
"""

RATE_LIMIT_AUDIT = """
with loads as (
    select source, requested_at,
           count(*) over (partition by source order by epoch_us(requested_at)
                          range if(source = 'eia', 3600000000, 60000000) - 1 preceding) as request_load
    from (select distinct * from fetch_log)
)
select source, requested_at::date as request_date, count(*) as requests, max(request_load) as peak_load,
       count(*) filter (request_load > case source when 'fred' then 120 when 'eia' then 5000 else 60 end) as over_limit
from loads group by all
"""
