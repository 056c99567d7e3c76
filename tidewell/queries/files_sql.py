"""DuckDB reference SQL for the file queries."""

from tidewell.queries.common_sql import date_text, number, posexplode_sql

_LINES = r"string_split_regex(body, '\r?\n')"
_FIELDS = """[
    nullif(if(starts_with(field, '"'), replace(field[2:-2], '""', '"'), field), '')
    for field in regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)
]"""

DATA_LINES = f"""
split_lines as (
    select drop_id, line_no, {_FIELDS} as fields
    from (select drop_id, {posexplode_sql(f"[text for text in {_LINES} if text <> '']", "line", "line_no")} from landed_csv)
), data_lines as (
    select * from split_lines join (select drop_id, fields as header from split_lines where line_no = 0) using (drop_id)
    where line_no > 0
)"""

IS_COMPLETE_WORKBOOK = r"regexp_matches(lower(file_name), '\.xls[xb]?$') and not starts_with(file_name, '.')"

NEWEST_WORKBOOK_PER_SOURCE = f"""
select source, file_id, file_name, if(source = 'sp500', modified_at, created_at) as file_time from stored_files
where {IS_COMPLETE_WORKBOOK} and (source <> 'sp500' or ends_with(file_name, '.xlsx'))
qualify row_number() over (partition by source order by file_time desc, file_id desc) = 1
"""

WORKBOOK_FILE_INVENTORY = r"""
select file_id, source, file_name, regexp_extract(lower(file_name), '\.xls[xb]?$') as extension, size_bytes,
       size_bytes / 1048576 as size_mb, created_at, modified_at
from stored_files where extension <> ''
"""

SNAPSHOT_FILE_COUNTS = """
select source, count(*) as all_files, count(*) filter (ends_with(file_name, '.parquet')) as parquet_files,
       coalesce(sum(size_bytes) filter (ends_with(file_name, '.parquet')), 0)::bigint as parquet_bytes
from stored_files group by source
"""

EXPIRED_FILES = r"""
select file_id, source, file_name, regexp_extract(lower(file_name[2:]), '\.[^.]*$') as extension, size_bytes,
       (date_diff('microsecond', created_at, timestamp '2025-07-04') // 86400000000)::int as age_days
from stored_files
where created_at < timestamp '2025-06-27' and extension in ('.xlsx', '.xls', '.xlsb', '.tmp', '.crdownload')
"""

CSV_TO_CELLS = f"""
select drop_id, row_no, col_no, val from (
    select drop_id, row_no, {posexplode_sql(_FIELDS, "val", "col_no")}
    from (select drop_id, {posexplode_sql(_LINES, "line", "row_no")} from landed_csv)
) where val is not null
"""

SOURCE_SCHEMA_VALIDATION = f"""
with {DATA_LINES}, files as (
    select drop_id, lower(source) as source,
           case when lower(source) = 'yahoo' then ['date', 'symbol', 'open', 'high', 'low', 'close', 'volume']
                when lower(source) in ('fred', 'eia') then ['date', 'series_id', 'value']
                when lower(source) in ('baker', 'finra', 'sp500', 'usda', 'occ')
                     then ['date', 'symbol', 'metric', 'value']
           end as required
    from landed_csv
), checked as (
    select *, list_position(header, name) as place, fields[place] as text
    from (select *, unnest(coalesce(required, [''])) as name from files left join data_lines using (drop_id))
)
select drop_id,
       case when count(line_no) = 0 then 'empty'
            when count(required) = 0 then 'unknown_source'
            when bool_or(place is null) then 'missing_columns'
            when bool_or(name in ('open', 'high', 'low', 'close', 'volume', 'value') and source <> 'occ'
                         and text is not null and {number("text")} is null) then 'not_numeric'
            when bool_or(name = 'date' and text is not null and {date_text("text")} is null) then 'bad_dates'
            else 'ok' end as verdict,
       count(distinct line_no) as row_count,
       if(verdict in ('empty', 'unknown_source', 'missing_columns'), null, count(*) - count(text)) as null_fields
from checked group by drop_id
"""
