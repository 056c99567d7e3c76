"""DuckDB reference SQL for the data lake queries."""

from tidewell.queries.common_sql import nan_to_null_sql

_HAS_DATE_AND_VALUE = "date is not null and not isnan(value)"

SERIES_COVERAGE = """
select symbol, min(date) as start_date, max(date) as end_date, count(*) as data_points
    from snapshot_rows group by symbol
"""

SYMBOLS_PER_SOURCE = """
select source, count(distinct symbol) as symbol_count, count(*) as total_rows from snapshot_rows
group by source order by source
"""

LATEST_VALUE_PER_SYMBOL = f"""
select symbol, date as latest_date, value as latest_value from snapshot_rows where {_HAS_DATE_AND_VALUE}
qualify row_number() over (partition by symbol order by date desc, snapshot_at desc, value desc) = 1 order by symbol
"""

DISTINCT_SERIES = """
select source, symbol, list(distinct metric order by metric) as metrics, count(distinct metric)::int as metric_count
from snapshot_rows group by all
"""

NEWEST_ROWS_PREVIEW = f"""
select source,
       row_number() over (partition by source order by date desc, snapshot_at desc, symbol, metric, value)::int
              as place,
       date, snapshot_at, symbol, metric, value
from snapshot_rows where {_HAS_DATE_AND_VALUE} qualify place <= 10
"""

NULL_PROFILE = f"""
select source, column_name, count(*) as row_count, count(*) filter (missing) as null_count,
       100 * null_count / row_count as null_pct
from (
    select source, unnest(['symbol', 'metric', 'date', 'value', 'volume', 'open', 'high', 'low']) as column_name,
           unnest([symbol is null, metric is null, date is null]
                  || [{nan_to_null_sql("figure")} is null for figure in [value, volume, open, high, low]]) as missing
    from snapshot_rows
) group by source, column_name
"""

METRIC_STATISTICS = """
select source, metric, count(finite) as value_count, coalesce(sum(finite), 0) as value_sum, avg(finite) as value_mean,
       min(finite) as value_min, max(finite) as value_max, round(avg(finite), 2) as mean_rounded
from (select source, metric, if(isfinite(value), value, null) as finite from snapshot_rows) group by all
"""

MONTHLY_RECORD_COUNTS = """
select source, date_trunc('month', date)::date as month_start, count(*) as records from snapshot_rows
where date is not null group by all
"""

LATEST_SNAPSHOT_READ = "select * from snapshot_rows qualify snapshot_at = max(snapshot_at) over (partition by source)"

SNAPSHOT_DIFF = f"""
with ranked as (select *, dense_rank() over (partition by source order by snapshot_at desc) as place
    from snapshot_rows),
points as (select source, symbol, metric, date, place, max(value) as value from ranked where {_HAS_DATE_AND_VALUE} group by all)
select source, symbol, metric, date,
       case when o.value is null then 'added' when n.value is null then 'removed' else 'revised' end as change_type,
       o.value as old_value, n.value as new_value
from (from points where place = 2) o full join (from points where place = 1) n using (source, symbol, metric, date)
where o.value is distinct from n.value
"""

REVISION_HISTORY = f"""
with points as (
    select source, symbol, metric, date, snapshot_at, max(value) as value
    from snapshot_rows where {_HAS_DATE_AND_VALUE} group by all
), changes as (
    select * from points
    qualify value is distinct from lag(value) over (partition by source, symbol, metric, date order by snapshot_at)
)
select source, symbol, metric, date, (row_number() over history)::int as version, value, snapshot_at as valid_from,
       lead(snapshot_at) over history as valid_to
from changes window history as (partition by source, symbol, metric, date order by snapshot_at)
"""

DUPLICATE_KEY_REPORT = f"""
select source, snapshot_at, symbol, metric, date, count(*) as copies, min({nan_to_null_sql("value")}) as min_value,
       max({nan_to_null_sql("value")}) as max_value, count(distinct {nan_to_null_sql("value")}) > 1 as conflicting
from snapshot_rows where date is not null group by all having count(*) > 1
"""

LAKE_AS_KNOWN_AT = f"""
select source, symbol, metric, date, value, snapshot_at from snapshot_rows
where {_HAS_DATE_AND_VALUE} and snapshot_at <= timestamp '2025-05-01'
qualify row_number() over (partition by source, symbol, metric, date order by snapshot_at desc, value desc) = 1
"""

SOURCE_DATE_BOUNDS = """
select source, count(*) as row_count, min(date) as first_date, max(date) as last_date from snapshot_rows group by source
"""
