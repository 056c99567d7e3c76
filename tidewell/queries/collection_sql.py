"""DuckDB reference SQL for the collection queries."""

from tidewell.queries.common_sql import (
    AS_OF,
    date_text,
    parse_date_sql,
    number,
    posexplode_sql,
    nan_to_null_sql,
    serial,
    trim_sql,
)
from tidewell.queries.pages_sql import TABLE_ROWS
from tidewell.queries.sheets_sql import CELLS, YEAR_COLUMNS

ISO_START = parse_date_sql("date_series_start", "%Y-%m-%d")


def _select_catalog_rows(
    subquery: str, source: str, id_col: str, start: str = ISO_START
) -> str:
    """Build SQL selecting the ``subquery`` rows that match each ``source`` catalog entry's symbol and date range."""
    return f"""
    select r.* from ({subquery}) r
    join (select symbol, {start} as first_day from symbol_catalog where lower(source) = '{source}') c
      on c.symbol = r.{id_col} and r.date between c.first_day and {AS_OF}
    """


_OBSERVATIONS = "select date, series_id, value, fetched_at from econ_observations where not isnan(value)"

_BARS = f"""
select * from (
    select date::date as date, symbol, {nan_to_null_sql("open")} as open, {nan_to_null_sql("high")} as high, {nan_to_null_sql("low")} as low,
           {nan_to_null_sql("close")} as close, volume, {nan_to_null_sql("dividends")} as dividends, fetched_at
    from price_bars
) where coalesce(open, high, low, close, volume, dividends) is not null
"""

_ENERGY_RECORDS = f"""
with names as (
    select response_id, col_no, lower(field.name) as name, field.dtype as dtype
    from (select response_id, {posexplode_sql("header", "field", "col_no")} from energy_responses)
), date_cols as (
    select response_id, first(col_no order by name <> 'date', col_no) as date_col from names
    where regexp_matches(name, 'date|time|period') group by all
), chosen as (
    select response_id, date_col,
           coalesce(min(col_no) filter (name = 'value'),
                    min(col_no) filter (dtype in ('float', 'int') and name is distinct from 'series_id'),
                    min(col_no)) as value_col
    from names join date_cols using (response_id) where col_no <> date_col group by all
), parsed as (
    select response_id, {parse_date_sql(trim_sql("record[date_col + 1]"), "%Y-%m-%d", "%Y-%m", "%Y")} as date, series_id,
           {number("record[value_col + 1]")} as value
    from (select response_id, series_id, unnest(records) as record from energy_responses)
    join chosen using (response_id)
)
select * from parsed where date is not null and value is not null
"""

ECON_SERIES_COLLECT = _select_catalog_rows(_OBSERVATIONS, "fred", "series_id")
PRICE_BARS_COLLECT = _select_catalog_rows(_BARS, "yahoo", "symbol")
ENERGY_SERIES_COLLECT = _select_catalog_rows(_ENERGY_RECORDS, "eia", "series_id")

RIG_COUNTS_COLLECT = f"""
with {CELLS}, own as (select * from cells where source = 'baker' and sheet_name = 'US Oil & Gas Split'),
date_cols as (select sheet_id, min(col_no) as date_col
    from own where row_no = 6 and val in ('Date', 'date') group by all),
days as (
    select sheet_id, row_no, coalesce({serial("number")}, {date_text("val")}) as date
    from own join date_cols using (sheet_id) where col_no = date_col
), series as (
    select sheet_id, col_no, 'BKR_' || val as symbol from own join date_cols using (sheet_id)
    where row_no = 6 and col_no <> date_col and not contains(val, '%')
)
select file_id, date, symbol, 'rig_count' as metric, number as value
from own join series using (sheet_id, col_no) left join days using (sheet_id, row_no)
where row_no > 6 and number is not null
"""

MARGIN_STATISTICS_COLLECT = f"""
with {CELLS}, layouts as (
    select sheet_id, list(col_no) filter (row_no = 0 and val = 'Year-Month') as month_cols from cells
    where source = 'finra' and sheet_no = 0 group by all having max(col_no) = 3 and len(month_cols) = 1
), own as (select * from cells join layouts using (sheet_id) where row_no > 0),
months as (select sheet_id, row_no, last_day({parse_date_sql(trim_sql("val"), "%Y-%m")}) as date
    from own where col_no = month_cols[1])
select file_id, date,
       ['FINRA_Margin_Debt', 'FINRA_Free_Credit_Cash', 'FINRA_Free_Credit_Margin']
           [col_no + (col_no < month_cols[1])::int] as symbol,
       'value' as metric, number as value
from own left join months using (sheet_id, row_no) where col_no <> month_cols[1] and number is not null
"""

INDEX_EARNINGS_COLLECT = f"""
with {CELLS}, own as (
    select * from cells
    left join (select sheet_id, row_no, {date_text("val")} as date from cells where col_no = 0) using (sheet_id, row_no)
    where source = 'sp500'
), quarterly as (
    select * from own where sheet_name = 'QUARTERLY DATA' qualify max(col_no) over (partition by sheet_id) = 8
), actuals as (
    select * from own where sheet_name = 'ESTIMATES&PEs'
    qualify row_no > min(row_no) filter (row_no > 0 and col_no = 0 and val = 'ACTUALS') over (partition by sheet_id)
), estimates as (
    select *, dense_rank() over (partition by sheet_id order by col_no) as place,
           count(distinct col_no) over (partition by sheet_id) as width
    from actuals where date is not null and col_no > 0
), named as (
    select file_id, sheet_name, date, number,
           ['op_earnings_per_share', 'ar_earnings_per_share', 'cash_dividends_per_share', 'sales_per_share',
            'book_value_per_share', 'capex_per_share'][col_no] as metric
    from quarterly where row_no >= 6 and col_no between 1 and 6
    union all
    select file_id, sheet_name, date, number,
           ['op_earnings_per_share', 'ar_earnings_per_share', 'op_earnings_pe', 'ar_earnings_pe',
            'op_earnings_ttm', 'ar_earnings_ttm'][place - 1]
    from estimates where width <= 7 and place > 1
)
select file_id, sheet_name, date, 'SP500_' || metric as symbol, metric, number as value from named
where number is not null order by date desc nulls last
"""

FARM_INCOME_COLLECT = rf"""
with {CELLS}, {YEAR_COLUMNS}, metric_rows as (
    select sheet_id, min(row_no) as row_no from cells
    where col_no = 0 and regexp_matches(val, '(?i)net[\s\pZ]+farm[\s\pZ]+income') group by all
)
select file_id, date, 'USDA_NET_FARM_INCOME' as symbol, 'value' as metric, number as value
from cells join metric_rows using (sheet_id, row_no) join years using (sheet_id, col_no)
where sheet_name = 'Sheet1' and number is not null
"""

OPTIONS_VOLUME_COLLECT = f"""
with {TABLE_ROWS}, days as (
    select *, texts[1] as label, {parse_date_sql("texts[1] || '/' || report_year", "%m/%d/%Y")} as date
    from table_rows join volume_pages using (page_id)
    where table_count >= 2 and report_month between 1 and 12 and report_year * 100 + report_month between 200801
      and 202506
), figures as (
    select page_id, date,
           unnest(['OCC_Options_Equity_Volume', 'OCC_Options_Index_Volume', 'OCC_Options_Debt_Volume',
                   'OCC_Futures_Total_Volume', 'OCC_Total_Volume', 'OCC_Futures_Equity_Volume',
                   'OCC_Futures_Index_Volume']) as metric,
           unnest([o.texts[2], o.texts[3], o.texts[4], o.texts[5], o.texts[6], f.texts[2], f.texts[3]]) as figure
    from (from days where table_no = 0) o full join (from days where table_no = 1) f using (page_id, label, date)
    where date is not null
)
select page_id, date, 'OCC' as symbol, metric, {number("replace(figure, ',', '')")} as value from figures
"""

_WORKBOOK_ROWS = f"""
select 'baker' as source, * from ({RIG_COUNTS_COLLECT})
union all by name select 'finra' as source, * from ({MARGIN_STATISTICS_COLLECT})
union all by name select 'sp500' as source, * from ({INDEX_EARNINGS_COLLECT})
union all by name select 'usda' as source, * from ({FARM_INCOME_COLLECT})
"""

WORKBOOK_HISTORY_MERGE = f"""
select r.source, symbol, date, first(value order by created_at desc, file_id desc, value desc) as value,
       first(file_id order by created_at desc, file_id desc) as file_id, count(distinct file_id) as workbooks
from ({_WORKBOOK_ROWS}) r join stored_files using (file_id) where date is not null group by r.source, symbol, date
"""

COMBINE_SOURCES_LONG = f"""
select date, symbol, value, source, metric, volume::double as volume, open, high, low from (
    {_WORKBOOK_ROWS}
    union all by name select 'yahoo' as source, 'close' as metric, close as value, * from ({PRICE_BARS_COLLECT})
    union all by name select 'fred' as source, 'value' as metric, series_id as symbol, * from ({ECON_SERIES_COLLECT})
    union all by name select 'eia' as source, 'value' as metric, series_id as symbol, * from ({ENERGY_SERIES_COLLECT})
    union all by name select 'occ' as source, * from ({OPTIONS_VOLUME_COLLECT})
)
"""

_ALL_SOURCES_JOIN = f"""
(select unnest(['yahoo', 'fred', 'eia', 'baker', 'finra', 'sp500', 'usda', 'occ']) as source)
left join ({COMBINE_SOURCES_LONG}) using (source)
"""

COLLECTED_TABLE_SIZES = f"""
select source, count(metric) = 0 as is_empty, count(metric) as row_count,
       if(source = 'yahoo', 6, 2) * nullif(count(metric), 0)
           - count(date) - count(value) - count(volume) - count(open) - count(high) - count(low) as null_fields
from {_ALL_SOURCES_JOIN} group by source
"""

RAW_COLLECTION_RUN = f"""
select source, if(count(metric) > 0, 'ok', 'empty') as status, if(count(metric) > 0, '20250704_060000', null)
           as snapshot_id,
       count(metric) as row_count, min(date) as first_date, max(date) as last_date
from {_ALL_SOURCES_JOIN} group by source
"""

COLLECTION_SELECTED_SOURCES = f"""
with saved as (
    select 'yahoo' as source, symbol, date from ({PRICE_BARS_COLLECT})
    union all select 'fred', series_id, date from ({ECON_SERIES_COLLECT})
), entries as (
    select lower(source) as source, symbol, {ISO_START} as first_day from symbol_catalog
    where lower(source) in ('yahoo', 'fred')
), outcomes as (
    select source, exists (from saved s where s.source = e.source and s.symbol = e.symbol and date >= first_day) as ok
    from entries e
)
select source, count(*) as catalog_rows, count(*) filter (ok) as succeeded, count(*) filter (not ok) as failed,
       (select count(*) from saved s where s.source = o.source) as row_count,
       (select min(date) from saved s where s.source = o.source) as first_date,
       (select max(date) from saved s where s.source = o.source) as last_date
from outcomes o group by source
"""

_RUN_START = "date '1950-01-01'"

COLLECT_AND_LOAD_RUN = f"""
with facts as (
    select 'yahoo' as source, symbol from ({_select_catalog_rows(_BARS, "yahoo", "symbol", _RUN_START)}) where close is not null
    union all select 'fred', series_id from ({_select_catalog_rows(_OBSERVATIONS, "fred", "series_id", _RUN_START)})
    union all select 'eia', series_id from ({_select_catalog_rows(_ENERGY_RECORDS, "eia", "series_id", _RUN_START)})
)
select source, count(distinct symbol) as symbol_count, count(*) as row_count from facts group by source
union all select 'TOTAL', null, count(*) from facts
"""
