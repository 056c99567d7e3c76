"""DuckDB reference SQL for the economic series queries."""

from tidewell.queries.common_sql import AS_OF, POINTS

SERIES_SLICE = """
select date, series_id, value, fetched_at from econ_observations
where series_id = 'POLRATE1D' and date between date '2015-01-01' and date '2025-05-30' and not isnan(value)
"""

SERIES_PROBE = f"""
with pull as (
    select distinct * from econ_observations where series_id = 'POLRATE1D' qualify fetched_at = max(fetched_at) over ()
)
select date, series_id, value, count(*) over () as row_count, min(date) over () as first_date,
       max(date) over () as last_date
from pull where date between {AS_OF} - 30 and {AS_OF} and not isnan(value) order by date limit 5
"""

BUSINESS_DAY_OFFSETS = """
select series_id, date, weekdays[1] as plus_0, weekdays[2] as plus_1, weekdays[11] as plus_10 from (
    select distinct series_id, date, [date + ahead::int for ahead in range(20) if isodow(date + ahead::int) < 6]
           as weekdays
    from econ_observations
)
"""

TRAILING_MONTH_SUMMARY = f"""
with {POINTS}, periods(period, first_day, final_day) as (
    values ('previous_month', date '2025-05-01', date '2025-05-31'), ('last_1_month', date '2025-05-30', {AS_OF}),
           ('last_3_months', date '2025-03-30', {AS_OF})
)
select series_id, period, count(*) as points, min(value) as min_value, max(value) as max_value, avg(value) as mean_value
from points join periods on date between first_day and final_day group by all
"""

STALE_SERIES = f"""
with {POINTS}, gaps as (
    select *, date - lag(date) over (partition by series_id order by date) as gap from points where date <= {AS_OF}
)
select series_id, max(date) as last_date, ({AS_OF} - max(date))::int as age_days,
       (list(gap order by gap nulls last))[(count(gap) + 1) // 2]::int as usual_gap_days,
       age_days > 3 * usual_gap_days as is_stale
from gaps group by series_id
"""

MONTH_END_PANEL = f"""
with {POINTS}, months as (
    select series_id, last_day(unnest(generate_series(date_trunc('month', min(date)), {AS_OF}, interval 1 month)))
           as month_end
    from points group by series_id
)
select m.series_id, month_end, date as observed_on, value
from months m asof join points p on m.series_id = p.series_id and month_end >= date
"""

QUARTER_END_VALUES = f"""
with {POINTS}, quarters as (
    select *, unnest([1, 2, 3, 4]) as quarter_no from (select distinct series_id, year(date) as year_no from points)
)
select q.series_id, last_day(make_date(year_no, quarter_no * 3, 1)) as quarter_end, count(date) as points,
       arg_max(value, date) as end_value, min(value) as low_value, max(value) as high_value
from quarters q left join points p on p.series_id = q.series_id and year(date) = year_no and quarter(date) = quarter_no
group by all
"""

YEAR_OVER_YEAR_CHANGE = f"""
with {POINTS}, months as (
    select series_id, date_trunc('month', date)::date as month_start, arg_max(value, date) as value
    from points group by all
)
select m.*, y.value as year_ago_value, 100 * (m.value - y.value) / nullif(abs(y.value), 0) as change_pct
from months m left join months y on y.series_id = m.series_id and y.month_start = m.month_start - interval 1 year
"""

SERIES_TREND_FIT = f"""
with {POINTS}, timed as (
    select *, (date - max(date) over (partition by series_id)) / 365.25 as years_back from points where date <= {AS_OF}
)
select series_id, count(*) as points, regr_slope(value, years_back) as slope_per_year,
       regr_intercept(value, years_back) as fitted_last, regr_r2(value, years_back) as r_squared
from timed group by series_id having count(*) >= 12 and count(distinct value) > 1
"""

OUTLIER_CLIPPING = f"""
with recursive {POINTS}, passes as (
    select *, 0 as pass_no, false as removed from points
    union all
    select series_id, date, value, pass_no + 1,
           abs(value - avg(value) over series) > 3.9 * stddev_pop(value) over series
               and min(value) over series < max(value) over series
    from (from passes qualify bool_or(removed or pass_no = 0) over (partition by series_id))
    where not removed window series as (partition by series_id)
)
select series_id, date, value, pass_no as removed_in from passes where removed
"""

RENAMED_SERIES_GROUPS = f"""
with recursive {POINTS}, stretches as (
    select series_id, list(date) over twelve as days, list(value) over twelve as figures from points
    window twelve as (partition by series_id order by date rows 11 preceding)
    qualify len(days) = 12 and list_unique(figures) >= 6
), links as (
    select distinct a.series_id, b.series_id as other from stretches a join stretches b using (days, figures)
    where a.series_id <> b.series_id
), reached as (
    from links union select reached.series_id, links.other from reached join links on links.series_id = reached.other
)
select series_id, min(other) as group_id, count(*) as group_size from reached group by series_id
"""
