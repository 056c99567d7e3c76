"""DuckDB reference SQL for the market queries."""

from tidewell.queries.common_sql import AS_OF, DAILY_BARS, POINTS, nan_to_null_sql

WIDE_TO_LONG_STANDARD = """
select * from (
    select date::date as date, symbol, 'PX_' || unnest(['open', 'high', 'low', 'close', 'volume', 'dividends'])
           as metric,
           unnest([open, high, low, close, volume, dividends]) as value, fetched_at
    from price_bars
) where not isnan(value)
"""

MISSING_BUSINESS_DAYS = """
with covered as (select distinct symbol, date::date as day from price_bars where not isnan(close) and isodow(date) < 6),
spans as (select *, lead(day) over (partition by symbol order by day) as next_day from covered),
skipped as (select symbol, day, unnest(range(day + 1, next_day, interval 1 day))::date as missing from spans)
select symbol, min(missing) as gap_start, max(missing) as gap_end, count(*)::int as missing_days from skipped
where isodow(missing) < 6 group by symbol, day
"""

MONTHLY_PRICE_BARS = f"""
with {DAILY_BARS}
select symbol, last_day(date) as month_end, first(open order by date) filter (not isnan(open)) as open,
       max({nan_to_null_sql("high")}) as high, min({nan_to_null_sql("low")}) as low, last(close order by date) as close,
       sum(volume)::bigint as volume, count(*)::int as trading_days
from bars group by all
"""

BARS_WITH_RATE_AS_OF = f"""
with {DAILY_BARS}, {POINTS}
select symbol, bars.date, close, rates.date as rate_date, value as rate
from bars asof left join (from points where series_id = 'POLRATE1D') rates on bars.date >= rates.date
"""

BENCHMARK_CORRELATION = f"""
with {DAILY_BARS}, changes as (
    select symbol, date, lag(date) over by_day as previous_date, close / lag(close) over by_day - 1 as change from bars
    window by_day as (partition by symbol order by date)
)
select own.symbol, count(*) as pairs,
       if(count(distinct own.change) > 1 and count(distinct market.change) > 1, corr(own.change, market.change), null)
           as correlation,
       if(count(distinct market.change) > 1, regr_slope(own.change, market.change), null) as beta
from changes own join changes market using (date, previous_date)
where market.symbol = '^BROADMKT' and own.symbol <> '^BROADMKT' group by own.symbol having count(*) >= 20
"""

FUND_DRAWDOWN_REPORT = f"""
with {DAILY_BARS}, days as (
    select symbol, date, close, max(close) over (partition by symbol order by date) as peak, 1 - close / peak as fall
    from bars where date <= {AS_OF}
), spans as (
    select symbol, min(date) as first_date, max(date) as last_date,
           arg_max(close, date) / arg_min(close, date) - 1 as total_return, max(fall) as max_drawdown,
           first(date order by fall desc, date) filter (fall > 0) as trough_date,
           first(peak order by fall desc, date) as top
    from days group by symbol
)
select symbol, first_date, last_date, total_return, max_drawdown,
       (select max(date) from days d where d.symbol = s.symbol and date < trough_date and close = top) as peak_date,
       trough_date,
       (select min(date) from days d where d.symbol = s.symbol and date > trough_date and close >= top) as recovered_on,
       (select max(float_expense_ratio) from symbol_catalog c where c.symbol = s.symbol and lower(source) = 'yahoo'
            and isfinite(float_expense_ratio) and float_expense_ratio >= 0) as expense_ratio
from spans s
"""
