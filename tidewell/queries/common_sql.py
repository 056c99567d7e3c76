"""DuckDB SQL fragments shared by the reference queries."""

AS_OF = "date '2025-06-30'"

_YEAR = r"(?:[1-9]\d{3}|0[1-9]\d\d|00[1-9]\d|000[1-9])"


def trim_sql(expr: str) -> str:
    return f"trim({expr}, ' ' || chr(9) || chr(10) || chr(13))"


def number(expr: str) -> str:
    pattern = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"
    return f"case when regexp_full_match({trim_sql(expr)}, '{pattern}') then try_cast({trim_sql(expr)} as double) end"


def parse_date_sql(expr: str, *formats: str) -> str:
    """Build SQL that parses ``expr`` with the first matching ``strptime`` format. The year must have four digits."""
    parse_exprs = []
    for fmt in formats:
        pattern = fmt.replace("%Y", _YEAR)
        for directive in ("%m", "%d", "%H", "%M", "%S"):
            pattern = pattern.replace(directive, r"\d\d?")
        parse_exprs.append(
            f"case when regexp_full_match({expr}, '{pattern}') then try_strptime({expr}, '{fmt}') end"
        )
    return f"coalesce({', '.join(parse_exprs)})::date"


def date_text(expr: str) -> str:
    return parse_date_sql(
        trim_sql(expr),
        "%Y-%m-%d",
        "%Y/%m/%d",
        "%m/%d/%Y",
        "%d/%m/%Y",
        "%Y-%m-%d %H:%M:%S",
    )


def serial(expr: str) -> str:
    return f"case when {expr} between 1 and 2958465 then date '1899-12-30' + floor({expr})::int end"


def nan_to_null_sql(expr: str) -> str:
    return f"if(isnan({expr}), null, {expr})"


def decode_entities_sql(expr: str) -> str:
    """Build SQL that decodes the entities a browser emits when serialising HTML."""
    for entity, code_point in (
        ("nbsp", 160),
        ("lt", 60),
        ("gt", 62),
        ("quot", 34),
        ("amp", 38),
    ):
        expr = f"replace({expr}, '&{entity};', chr({code_point}))"
    return expr


def plain_text_sql(html_expr: str) -> str:
    return decode_entities_sql(f"regexp_replace({html_expr}, '<[^>]*>', '', 'g')")


def visible_text_sql(html_expr: str) -> str:
    return rf"trim(regexp_replace({plain_text_sql(html_expr)}, '[\s\xa0]+', ' ', 'g'))"


def posexplode_sql(array_expr: str, item_alias: str, pos_alias: str) -> str:
    """Build select-list expressions that unnest ``array_expr`` with zero-based positions."""
    return f"unnest({array_expr}) as {item_alias}, generate_subscripts({array_expr}, 1)::int - 1 as {pos_alias}"


VISIBLE_HTML = "regexp_replace(html, '(?s)<!--.*?-->|<script.*?</script>', '', 'g')"

POINTS = """
points as (
    select series_id, date, arg_max(value, fetched_at) as value
    from econ_observations where isfinite(value) group by all
)"""

DAILY_BARS = """
bars as (
    select symbol, b.date::date as date, open, high, low, close, volume from price_bars b
    where isfinite(close) and close > 0
    qualify row_number() over (partition by symbol, b.date::date order by fetched_at desc, b.date desc) = 1
)"""
