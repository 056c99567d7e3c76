"""DuckDB reference SQL for the catalog queries."""

from tidewell.queries.collection_sql import (
    ECON_SERIES_COLLECT,
    ISO_START,
    PRICE_BARS_COLLECT,
)
from tidewell.queries.common_sql import AS_OF, date_text

_LAKE_SOURCE = "if(lower(source) = 'bkr', 'baker', lower(source))"

CATALOG_PREPARE = f"""
with entries as (
    select symbol, {_LAKE_SOURCE} as source, date_series_start as written, {date_text("date_series_start")} as parsed
    from symbol_catalog where symbol is not null and source is not null
)
select symbol, source,
       case when written is not null then coalesce(parsed::varchar, written)
            when source = 'yahoo' then '1990-01-01'
            when source in ('baker', 'sp500', 'usda') then '2000-01-01'
            when source = 'finra' then '2010-01-01' else '1900-01-01' end as date_series_start,
       case when written is null then 'default' when parsed is null then 'unreadable' else 'parsed' end as start_origin
from entries
"""

FETCH_PLAN = f"""
with entries as (
    select lower(source) as source, symbol, {ISO_START} as first_day from symbol_catalog
    where source is null or lower(source) not in ('bkr', 'finra', 'sp500', 'occ', 'usda')
)
select source, symbol,
       case when source is null or source not in ('yahoo', 'fred', 'eia') then 'unknown_source'
            when symbol is null then 'no_symbol' when first_day is null then 'bad_start' else 'planned' end as status,
       if(status = 'planned', first_day, null) as start_date, if(status = 'planned', {AS_OF}, null) as end_date
from entries
"""

CATALOG_STATISTICS = """
select source, count(*) as entries, (select count(*) from symbol_catalog) as total_entries,
       'date_series_start,date_series_end' as date_columns
from symbol_catalog where source is not null group by source
"""

CATALOG_RANGE_CHECK = f"""
with ranges as (
    select symbol, source, {date_text("date_series_start")} as start_date, {date_text("date_series_end")} as end_date
    from symbol_catalog
)
select *, case when start_date is null or end_date is null then 'unreadable'
               when start_date > end_date then 'reversed' else 'ok' end as status,
       coalesce(start_date::varchar, 'Unknown') || ' to ' || coalesce(end_date::varchar, 'Unknown') as range_text
from ranges
"""

SERIES_CALENDAR = f"""
with days as (
    select symbol, case when lower(source) = 'yahoo' then 'D' when lower(source) in ('fred', 'eia') then 'M'
                        else 'Y' end as frequency,
           unnest(generate_series(start_date, end_date, interval 1 day))::date as date
    from ({CATALOG_RANGE_CHECK}) where symbol is not null and status = 'ok'
)
select distinct * from days
where frequency = 'D' or (date = last_day(date) and (frequency = 'M' or month(date) = 12))
"""

SERIES_WITHOUT_DATA = f"""
with listed as (
    select lower(source) as source, symbol, min({ISO_START}) as start_date from symbol_catalog
    where symbol is not null and lower(source) in ('fred', 'yahoo') group by all
), answered as (
    select 'fred' as source, series_id as symbol from ({ECON_SERIES_COLLECT})
    union select 'yahoo', symbol from ({PRICE_BARS_COLLECT})
)
select * from listed anti join answered using (source, symbol) where start_date is not null
"""

CATALOG_LAKE_RECONCILIATION = f"""
with both_sides as (
    select {_LAKE_SOURCE} as source, symbol, null::date as date, false as is_stored from symbol_catalog
    where source is not null and symbol is not null
    union all select source, symbol, date, true from snapshot_rows
)
select source, symbol,
       case when bool_and(is_stored) then 'lake_only' when bool_or(is_stored) then 'both'
            else 'catalog_only' end as status,
       count(*) filter (is_stored) as row_count, min(date) as first_date, max(date) as last_date
from both_sides group by all
"""
