"""DuckDB reference SQL for the expected contents of each data store after its query runs."""

from tidewell.queries.collection_sql import OPTIONS_VOLUME_COLLECT
from tidewell.queries.common_sql import nan_to_null_sql

SNAPSHOT_ARCHIVE_WRITE = """
select *, snapshot_id = max(snapshot_id) over (partition by source) as is_latest from (
    select source, strftime(snapshot_at, '%Y%m%d_%H%M%S') as snapshot_id, count(*) as row_count,
           coalesce(min(date) || ' to ' || max(date), 'Unknown') as date_range
    from snapshot_rows group by all
)
"""

WAREHOUSE_FACT_LOAD = f"""
select date, symbol, value, source, {nan_to_null_sql("volume")} as volume, {nan_to_null_sql("open")} as open, {nan_to_null_sql("high")} as high,
       {nan_to_null_sql("low")} as low
from snapshot_rows where date is not null and not isnan(value)
"""

WAREHOUSE_SYMBOLS_LOAD = """
select symbol, source, coalesce(description, '') as description, coalesce(label_y, '') as unit from symbol_catalog
where symbol is not null and source is not null
"""

OBSERVATION_MERGE = """
with target as (
    select symbol, date, max(value) as previous_value from snapshot_rows
    where source = 'fred' and snapshot_at = (select max(snapshot_at) from snapshot_rows where source = 'fred')
      and date is not null and not isnan(value) group by all
), changes as (
    select series_id as symbol, date, arg_max(value, fetched_at) as pulled from econ_observations
    where not isnan(value) group by all
)
select symbol, date, coalesce(pulled, previous_value) as value, previous_value,
       case when previous_value is null then 'inserted' when pulled is null then 'kept'
            when pulled = previous_value then 'unchanged' else 'updated' end as action
from target full join changes using (symbol, date)
"""

OPTIONS_VOLUME_MONTH_REFRESH = f"""
select report_year, report_month, page_id, date, symbol, metric, value
from ({OPTIONS_VOLUME_COLLECT}) join volume_pages using (page_id)
qualify rank() over (partition by report_year, report_month order by fetched_at desc, page_id desc) = 1
"""

LAKE_LAYERS_RUN = """
with clean as (
    select source, symbol, metric, date, first(value order by snapshot_at desc, value desc) as value
    from snapshot_rows where date is not null and isfinite(value) group by source, symbol, metric, date
), placed as (
    select *, row_number() over series as place, count(*) over (partition by source, symbol, metric) as points,
           value - lag(value) over series as change, least(greatest(place, 7), points - 6) as centre,
           if(place >= 12, avg(value) over (series rows 11 preceding), null) as moving_average
    from clean window series as (partition by source, symbol, metric order by date)
), around as (
    select p.source, p.symbol, p.metric, p.date, p.place - p.centre as here, q.place - p.centre as there, q.value
    from placed p join placed q using (source, symbol, metric)
    where p.points >= 13 and q.place between p.centre - 6 and p.centre + 6
), fitted as (
    -- Over 13 points, 1, x and x * x - 14 are orthogonal, and their squares add up to 13, 182 and 2002.
    select source, symbol, metric, date,
           sum(value * (1 / 13 + here * there / 182 + (here * here - 14) * (there * there - 14) / 2002)) as smoothed
    from around group by all
)
select source, symbol, metric, date, value, change, moving_average, smoothed
from placed left join fitted using (source, symbol, metric, date)
"""

LAKE_CSV_EXPORT = rf"""
select if(regexp_full_match(source, '[^._/\\:][^/\\:]*'), source, '0x' || hex(source))
           || strftime(date, '/%Y/%Y_%m.csv') as month_file,
       date, symbol, metric, {nan_to_null_sql("value")} as value
from snapshot_rows qualify snapshot_at = max(snapshot_at) over (partition by source) and date is not null
"""
