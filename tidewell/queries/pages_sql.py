"""DuckDB reference SQL for the web page queries."""

from tidewell.queries.common_sql import (
    VISIBLE_HTML,
    decode_entities_sql,
    posexplode_sql,
    plain_text_sql,
    trim_sql,
    visible_text_sql,
)


def _extract_tags(html_expr: str, tag: str, group: int = 2) -> str:
    return rf"regexp_extract_all({html_expr}, '(?s)<{tag}(\s[^>]*)?>(.*?)</{tag}>', {group})"


def _extract_attribute(name: str) -> str:
    return decode_entities_sql(
        rf"""regexp_extract_all(link, '^<a[^>]*\s{name}="([^"]*)"', 1)[1]"""
    )


def _percent_decode(text_expr: str) -> str:
    tokens_expr = f"regexp_extract_all({text_expr}, '(?s)(%[0-9a-fA-F][0-9a-fA-F])+|.')"
    return f"array_to_string([if(length(piece) > 1, url_decode(piece), piece) for piece in {tokens_expr}], '')"


_TABLE_CELLS = f"""
page_tables as (
    select page_id, len(found) as table_count, {posexplode_sql("found[:2]", "markup", "table_no")}
    from (select page_id, {_extract_tags(VISIBLE_HTML, "table")} as found from volume_pages)
), table_cells as (
    select page_id, table_count, table_no, row_no, {posexplode_sql(_extract_tags("line", "t[dh]"), "cell", "col_no")}
    from (select *, {posexplode_sql(_extract_tags("markup", "tr"), "line", "row_no")} from page_tables)
)"""

TABLE_ROWS = f"""
{_TABLE_CELLS}, table_rows as (
    select page_id, table_count, table_no, row_no, list({trim_sql(plain_text_sql("cell"))} order by col_no) as texts
    from table_cells group by all
)"""

_LINKS = f"""
links as (
    select page_id, link_no, {visible_text_sql("link")} as link_text, {_extract_attribute("href")} as href,
           {_extract_attribute("class")} as classes
    from (select page_id, {posexplode_sql(_extract_tags(VISIBLE_HTML, "a", 0), "link", "link_no")} from download_pages)
)"""

HTML_TABLE_CELLS = f"""
with {_TABLE_CELLS} select page_id, table_no, row_no, col_no, nullif({visible_text_sql("cell")}, '') as val from table_cells
"""

OPTIONS_VOLUME_TOTALS_CHECK = rf"""
with {TABLE_ROWS}, figures as (
    select page_id, row_no, texts[1] as label, col_no, replace(texts[col_no + 1], ',', '') as digits,
           if(regexp_full_match(digits, '\d{{1,15}}'), try_cast(digits as bigint), null) as figure
    from (select *, unnest([1, 2, 3, 4, 5]) as col_no from table_rows where table_no = 0)
)
select page_id, col_no, coalesce(sum(figure) filter (regexp_full_match(label, '\d\d?/\d\d?')), 0)::bigint as daily_sum,
       first(figure order by row_no) filter (label = 'Total') as stated_total,
       coalesce(daily_sum = stated_total, false) as agrees
from figures group by page_id, col_no having bool_or(label = 'Total')
"""

MONTH_FETCH_PLAN = """
select year(due)::int as report_year, month(due)::int as report_month, strftime(due, '%Y/%Y_%m.csv') as month_file,
       count(page_id) as captures, max(fetched_at) as last_fetched_at
from generate_series(date '2008-01-01', date '2025-06-30', interval 1 month) months(due)
left join volume_pages p on p.report_year = year(due) and p.report_month = month(due) and html is not null
group by due
"""

LINKS_BY_TEXT = f"""
with {_LINKS}
select *, contains(link_text, 'Rig Count') as exact_case from links where contains(lower(link_text), 'rig count')
"""

LINK_FILE_NAMES = f"""
with {_LINKS}, addresses as (
    select href, count(*) as links,
           string_split(regexp_replace(href, '(?s)^([a-zA-Z][a-zA-Z0-9+.-]*:)?(//[^/?#]*)?([^?#]*).*', '\\3'), '/')[-1]
               as segment
    from links where href is not null group by href
), named as (select *, {_percent_decode("segment")} as name from addresses)
select href, if(contains(name, '.'), name, 'downloaded_file') as file_name, links from named
"""

ACCESS_DENIED_PAGES = """
with captured as (
    select 'download' as page_kind, page_id, html from download_pages
    union all select 'volume', page_id, html from volume_pages
), searched as (
    select *, [phrase for phrase in ['access denied', 'forbidden', '403 forbidden',
                                     'access to this resource on the server is denied',
                                     'you don''t have permission to access']
               if contains(lower(html), phrase)][1] as phrase
    from captured
)
select page_kind, page_id, phrase is not null as denied, phrase,
       coalesce(regexp_matches(html, 'Access Denied|Forbidden'), false) as denied_exact
from searched
"""
