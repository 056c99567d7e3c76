"""DuckDB reference SQL for the worksheet queries."""

from tidewell.queries.common_sql import date_text, number, serial, trim_sql

CELLS = f"""
cells as (
    select *, {number("val")} as number,
           case when source = 'baker' then 6 when sheet_name = 'QUARTERLY DATA' then 5 else 0 end as header_row
    from sheet_cells join workbook_sheets using (sheet_id) where val is not null
)"""

YEAR_COLUMNS = rf"""
year_rows as (
    select sheet_id, row_no, min(col_no) as first_col from cells
    where source = 'usda' and col_no > 0 and regexp_full_match({trim_sql("val")}, '(19|20)\d\d[A-Z]?')
    group by sheet_id, row_no having count(*) > 3 qualify row_no = min(row_no) over (partition by sheet_id)
), years as (
    select sheet_id, col_no, row_no as year_row, regexp_extract(val, '\b(19|20)\d\d[A-Z]?\b') as token,
           make_date(try_cast(token[:4] as int), 1, 1) as date
    from cells join year_rows using (sheet_id, row_no)
    where col_no >= first_col and not contains(lower(val), 'change') and token <> ''
)"""

FARM_INDICATORS_LONG = f"""
with {CELLS}, {YEAR_COLUMNS}
select sheet_id, row_no, col_no, label, date, ends_with(token, 'F') as is_forecast, number as value
from cells join years using (sheet_id, col_no)
join (select sheet_id, row_no, {trim_sql("val")} as label from cells where col_no = 0) using (sheet_id, row_no)
where row_no > year_row and number is not null
"""

SHEET_TO_RECORDS = f"""
with {CELLS}, columns as (select sheet_id, unnest(range(max(col_no) + 1)) as col_no from cells group by sheet_id),
data_rows as (select distinct sheet_id, row_no from cells where row_no > header_row),
headers as (select sheet_id, col_no, val as name from cells where row_no = header_row)
select sheet_id, row_no, list(coalesce(name, 'Unnamed: ' || col_no) order by col_no) as names,
       list(val order by col_no) as cells
from data_rows join columns using (sheet_id) left join headers using (sheet_id, col_no)
left join cells using (sheet_id, row_no, col_no) group by all
"""

SHEET_COLUMN_DETECTION = f"""
with {CELLS}, columns as (
    select h.sheet_id, h.col_no, h.val as column_name, count(d.val) > 0
      and count(d.number) = count(d.val) as is_numeric,
           min(d.number) as low, max(d.number) as high
    from (from cells where row_no = header_row) h
    left join (from cells where row_no > header_row) d using (sheet_id, col_no)
    group by all
)
select sheet_id, col_no, column_name, is_numeric, if(is_numeric, low, null) as min_value,
       if(is_numeric, high, null) as max_value,
       case when regexp_matches(lower(column_name), 'date|time|year|month') then 'name'
            when is_numeric and low >= 1 and high <= 50000 then 'range' end as date_reason
from columns
"""

SHEET_STANDARDIZE = rf"""
with {CELLS}, columns as (
    select *, replace(regexp_replace(regexp_replace({trim_sql("column_name")}, '[ -]', '_', 'g'), '[()\[\]]', '', 'g'),
                      '%', 'pct') as name
    from ({SHEET_COLUMN_DETECTION})
)
select sheet_id, row_no, col_no, if(name = 'date' or starts_with(name, 'WB_'), name, 'WB_' || name) as column_name,
       coalesce(case when is_numeric and (regexp_matches(lower(name), 'date|time|year|month')
                                          or min_value >= 1 and max_value <= 50000) then {serial("number")}
                     when name = 'date' then {date_text("val")} end::varchar, val) as val
from cells join columns using (sheet_id, col_no) where row_no > header_row
"""

SHEET_DATES_STANDARDIZE = f"""
with readings as (
    select sheet_id, row_no, {date_text("val")} as from_text, {serial(number("val"))} as from_serial
    from sheet_cells where col_no = 0 and val is not null
)
select sheet_id, row_no, coalesce(from_text, from_serial) as date,
       case when from_text is not null then 'text' when from_serial is not null then 'serial'
            else 'unreadable' end as read_as
from readings
"""
