"""DuckDB reference SQL for the final state of the streaming sink tables."""

from tidewell.queries.common_sql import date_text, number
from tidewell.queries.files_sql import DATA_LINES, IS_COMPLETE_WORKBOOK
from tidewell.queries.stores_sql import OPTIONS_VOLUME_MONTH_REFRESH

STREAM_NEW_FILE_INGEST = f"""
with {DATA_LINES}, named as (
    select *, if(list_contains(header, 'symbol'), 'symbol', 'series_id') as symbol_name,
           if(list_contains(header, 'value'), 'value', 'close') as value_name
    from data_lines join landed_csv using (drop_id)
    where ends_with(lower(file_name), '.csv') and not starts_with(file_name, '.')
), parsed as (
    select drop_id, line_no, lower(source) as source, {date_text("fields[list_position(header, 'date')]")} as date,
           fields[list_position(header, symbol_name)] as symbol,
           coalesce(fields[list_position(header, 'metric')], value_name) as metric,
           {number("fields[list_position(header, value_name)]")} as value
    from named
)
select * from parsed where date is not null and symbol is not null and value is not null
"""

STREAM_WORKBOOK_ARRIVALS = f"""
select file_id, f.source, file_name, created_at, count(distinct sheet_id) as sheets, count(val) as filled_cells
from stored_files f left join workbook_sheets using (file_id) left join sheet_cells using (sheet_id)
where {IS_COMPLETE_WORKBOOK} group by all
"""

STREAM_MONTH_REFRESH = f"""
select report_year, report_month, metric, page_id, count(*) as row_count, sum(value) as total
from ({OPTIONS_VOLUME_MONTH_REFRESH}) group by all
"""

STREAM_OBSERVATION_UPSERT = """
select * from econ_observations where not isnan(value)
qualify row_number() over (partition by series_id, date order by fetched_at desc) = 1
"""

STREAM_FETCH_ERROR_WINDOWS = """
select source, date_trunc('hour', requested_at) as hour_start, count(*) as requests, count(message) as errors,
       count(*) filter (regexp_matches(lower(message), 'too many requests|429|rate limit')) as rate_limited
from (select distinct * from fetch_log) group by all
"""
