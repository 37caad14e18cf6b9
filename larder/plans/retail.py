"""Monthly retail turnover: bronze lines, clean turnover, the gold summary,
and the analyses built on them.

Windows partition by series (state, industry). After the bronze step a
series holds at most one row per requested code combination and month, so a
window partition is bounded by the calendar, not by the data volume.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larder.codes import INDUSTRIES, STATE_NAMES, STATES
from larder.functions.codes import decode
from larder.functions.numbers import exact, exact_sum, pct_change, ratio_pct, to_measure
from larder.functions.periods import is_valid_month, month_number, parse_month, utc_instant, utc_wall_clock
from larder.operators.windows import calendar_change, calendar_mean, period_change, rolling_mean
from larder.plans.observations import (
    current_lines,
    merged_values,
    restatements,
    slice_series,
    with_reasons,
)
from larder.sources.observations import RETAIL_COLUMNS, read_landed_lines
from larder.sources.tables import TableStore

# The standard request: current-price turnover (M1), headline industries,
# seasonally adjusted (20), the eight states, monthly, from 2010-01.
RETAIL_REQUEST = {
    "MEASURE": ["M1"],
    "INDUSTRY": ["20", "41", "42", "43", "44", "45"],
    "TSEST": ["20"],
    "REGION": ["1", "2", "3", "4", "5", "6", "7", "8"],
    "FREQ": ["M"],
}
RETAIL_START = "2010-01"
OBSERVATION_KEY = ["MEASURE", "INDUSTRY", "TSEST", "REGION", "FREQ", "TIME_PERIOD"]
SERIES_KEY = ["MEASURE", "INDUSTRY", "TSEST", "REGION"]

BRONZE_RULES = {
    "valid_obs_value": "OBS_VALUE IS NOT NULL",
    "valid_time_period": "TIME_PERIOD IS NOT NULL",
    "valid_region": "REGION IS NOT NULL",
}
TURNOVER_RULES = {
    "valid_state": "state IS NOT NULL",
    "valid_industry": "industry IS NOT NULL",
    "valid_turnover": "turnover_millions IS NOT NULL AND turnover_millions >= 0",
}
BRONZE_COMMENT = "Monthly retail turnover lines as landed, requested series only, current line per observation"
TURNOVER_COMMENT = "Monthly retail turnover by state and industry, decoded and typed"
SUMMARY_COMMENT = "Monthly retail turnover with trailing 3- and 12-row means and growth against 12 rows earlier"


# ---------------------------------------------------------------- datasets

def retail_bronze(lines: DataFrame, request: dict = RETAIL_REQUEST, start_period: str = RETAIL_START) -> DataFrame:
    """Requested series from ``start_period`` on, one current line per
    observation, every column kept as landed."""
    return current_lines(slice_series(lines, request, start_period), OBSERVATION_KEY)


def retail_turnover(bronze: DataFrame, states: dict = STATES, industries: dict = INDUSTRIES, keep: Sequence[str | Column] = ()) -> DataFrame:
    """Decode codes to names, the period to a month date, the value to a
    double (null when not a finite number), plus year and quarter. The columns
    ``keep`` stay in front of them."""
    month = parse_month(F.col("TIME_PERIOD"))
    return bronze.select(
        *keep,
        decode(F.col("REGION"), states).alias("state"),
        decode(F.col("INDUSTRY"), industries).alias("industry"),
        month.alias("month"),
        to_measure(F.col("OBS_VALUE")).alias("turnover_millions"),
        F.year(month).alias("year"),
        F.quarter(month).alias("quarter"),
    )


SERIES = ["state", "industry"]


def retail_summary(turnover: DataFrame) -> DataFrame:
    """Add trailing 3- and 12-row means and growth against 12 rows earlier.

    Rows, not months, are counted, within each (state, industry) ordered by
    month then value, nulls first. All three share one sort and window."""
    order = [F.col("month"), F.col("turnover_millions")]
    value, decimal = F.col("turnover_millions"), F.col("exact_millions")
    return turnover.withColumn("exact_millions", exact(value)).select(
        *turnover.columns,
        rolling_mean(value, SERIES, order, 3, decimal).alias("turnover_3m_avg"),
        rolling_mean(value, SERIES, order, 12, decimal).alias("turnover_12m_avg"),
        period_change(value, SERIES, order, 12).alias("yoy_growth_pct"),
    )


def retail_summary_calendar(turnover: DataFrame) -> DataFrame:
    """Rolling 3- and 12-month means and growth against exactly 12 calendar
    months earlier, so a missing month never shifts the comparison."""
    n = month_number(F.col("month"))
    value, decimal = F.col("turnover_millions"), F.col("exact_millions")
    return turnover.withColumn("exact_millions", exact(value)).select(
        *turnover.columns,
        calendar_mean(value, SERIES, n, 3, decimal).alias("avg_3m"),
        calendar_mean(value, SERIES, n, 12, decimal).alias("avg_12m"),
        calendar_change(value, SERIES, n, 12).alias("yoy_pct"),
    )


# ---------------------------------------------------------------- analyses of turnover

def _dated(turnover: DataFrame) -> DataFrame:
    return turnover.filter(F.col("state").isNotNull() & F.col("industry").isNotNull() & F.col("month").isNotNull())


def retail_quarterly_turnover(turnover: DataFrame) -> DataFrame:
    """Quarterly totals per state and industry with the months behind them."""
    value = F.col("turnover_millions")
    out = _dated(turnover).groupBy("state", "industry", "year", "quarter").agg(
        exact_sum(value).alias("total_millions"),
        F.count_distinct(F.when(value.isNotNull(), F.col("month"))).alias("months"),
    )
    return out.select(
        "state", "industry", "year", "quarter", "total_millions",
        F.col("months").cast("bigint"), (F.col("months") == 3).alias("complete"),
    )


def retail_state_month_turnover(turnover: DataFrame) -> DataFrame:
    """Monthly totals over the states per industry, with the number of states
    that have a value."""
    value = F.col("turnover_millions")
    return turnover.filter(F.col("month").isNotNull()).groupBy("industry", "month").agg(
        exact_sum(value).alias("total_millions"),
        F.count_distinct(F.when(value.isNotNull(), F.col("state"))).alias("states"),
    )


def retail_annual_turnover(turnover: DataFrame) -> DataFrame:
    """Calendar-year totals per state and industry, month coverage, and
    change against the previous year when both years are complete."""
    value = F.col("turnover_millions")
    years = _dated(turnover).groupBy("state", "industry", "year").agg(
        exact_sum(value).alias("total_millions"),
        F.count_distinct(F.when(value.isNotNull(), F.col("month"))).alias("months"),
    )
    w = Window.partitionBy("state", "industry").orderBy("year").rangeBetween(-1, -1)
    prior = F.max("total_millions").over(w)
    prior_months = F.max("months").over(w)
    change = F.when(
        (F.col("months") == 12) & (prior_months == 12), pct_change(F.col("total_millions"), prior)
    )
    return years.select(
        "state", "industry", "year",
        "total_millions",
        F.col("months").cast("bigint"),
        change.alias("change_pct"),
    )


def retail_state_share(turnover: DataFrame, states: list[str] = STATE_NAMES) -> DataFrame:
    """Each state's share of the eight states' turnover per industry and month."""
    rows = turnover.filter(
        F.col("state").isin(states) & F.col("month").isNotNull() & F.col("turnover_millions").isNotNull()
    )
    per_state = rows.groupBy("industry", "month", "state").agg(
        exact_sum(F.col("turnover_millions")).alias("t")
    )
    w = Window.partitionBy("industry", "month")
    all_states = exact_sum(F.col("t"), w)
    return per_state.select(
        "industry", "month", "state",
        F.col("t").cast("double").alias("state_total"),
        all_states.cast("double").alias("all_states"),
        ratio_pct(F.col("t").cast("double"), all_states.cast("double")).alias("share_pct"),
        F.count(F.lit(1)).over(w).alias("states"),
    )


def retail_industry_mix(turnover: DataFrame) -> DataFrame:
    """Each industry's share of its state's total turnover per month."""
    rows = _dated(turnover).filter(F.col("turnover_millions").isNotNull())
    per_industry = rows.groupBy("state", "month", "industry").agg(
        exact_sum(F.col("turnover_millions")).alias("t")
    )
    w = Window.partitionBy("state", "month")
    state_total = exact_sum(F.col("t"), w)
    return per_industry.select(
        "state", "month", "industry",
        F.col("t").cast("double").alias("industry_total"),
        state_total.cast("double").alias("state_total"),
        ratio_pct(F.col("t").cast("double"), state_total.cast("double")).alias("share_pct"),
        F.count(F.lit(1)).over(w).alias("industries"),
    )


def retail_growth_leaders(summary: DataFrame, top: int = 3) -> DataFrame:
    """Top states by year-over-year growth per industry and month; ties go to
    the alphabetically first state. A state's repeated rows use its best."""
    best = (
        summary.filter(
            F.col("month").isNotNull() & F.col("state").isNotNull()
            & F.col("industry").isNotNull() & F.col("yoy_growth_pct").isNotNull()
        )
        .groupBy("industry", "month", "state")
        .agg(F.max("yoy_growth_pct").alias("yoy_growth_pct"))
    )
    w = Window.partitionBy("industry", "month").orderBy(F.col("yoy_growth_pct").desc(), F.col("state").asc())
    ranked = best.withColumn("rank", F.row_number().over(w))
    return ranked.filter(F.col("rank") <= top).select("industry", "month", "rank", "state", "yoy_growth_pct")


# ---------------------------------------------------------------- analyses of landed lines

def retail_series_coverage(lines: DataFrame) -> DataFrame:
    """Per landed series: first and last valid month, months present, missing
    months inside the span, and lines that cannot be used."""
    month = parse_month(F.col("TIME_PERIOD"))
    bad = ~is_valid_month(F.col("TIME_PERIOD")) | to_measure(F.col("OBS_VALUE")).isNull()
    out = lines.groupBy(*SERIES_KEY).agg(
        F.min(month).alias("first_month"),
        F.max(month).alias("last_month"),
        F.count_distinct(month).alias("months"),
        F.count_if(bad).alias("bad_lines"),
    )
    span = month_number(F.col("last_month")) - month_number(F.col("first_month")) + 1
    return out.select(
        *SERIES_KEY, "first_month", "last_month",
        F.col("months").cast("bigint"),
        (span - F.col("months")).cast("bigint").alias("gaps"),
        F.col("bad_lines").cast("bigint"),
    )


def retail_late_lines(lines: DataFrame, limit_months: int = 3) -> DataFrame:
    """Per release file, lines that landed ``limit_months`` + 1 or more months
    after their period (by UTC landing month)."""
    valid = lines.filter(is_valid_month(F.col("TIME_PERIOD")))
    landed = utc_wall_clock(F.col("landed_at"))
    late_by = (F.year(landed) * 12 + F.month(landed) - 1) - month_number(parse_month(F.col("TIME_PERIOD")))
    late = valid.select("source_file", "TIME_PERIOD", late_by.alias("late_by")).filter(
        F.col("late_by") >= limit_months + 1
    )
    return late.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("late_lines"),
        F.min("TIME_PERIOD").alias("oldest_period"),
        F.max("late_by").cast("bigint").alias("max_months_late"),
    )


def active_series_approx(lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct series reporting each month (HyperLogLog++,
    combined map-side) and the exact line count."""
    usable = lines.filter(is_valid_month(F.col("TIME_PERIOD")) & to_measure(F.col("OBS_VALUE")).isNotNull())
    return usable.groupBy("TIME_PERIOD").agg(
        F.approx_count_distinct(F.struct(*SERIES_KEY), rsd).cast("bigint").alias("series"),
        F.count(F.lit(1)).alias("lines"),
    )


def retail_as_of(lines: DataFrame, as_of: str = "2024-01-01 00:00:00") -> DataFrame:
    """Observations as known at ``as_of`` (UTC): the current line among those
    landed by then, per series and period."""
    keys = ["MEASURE", "INDUSTRY", "TSEST", "REGION", "TIME_PERIOD"]
    known = lines.filter(
        F.col("REGION").isNotNull() & F.col("TIME_PERIOD").isNotNull()
        & (F.col("landed_at") <= utc_instant(as_of))
    )
    best = known.groupBy(*keys).agg(F.max(F.struct("landed_at", "OBS_VALUE")).alias("b"))
    return best.select(*keys, F.col("b.OBS_VALUE").alias("OBS_VALUE"), F.col("b.landed_at").alias("landed_at"))


def observation_revisions(lines: DataFrame) -> DataFrame:
    """Retail observations restated after first landing."""
    return restatements(lines, ["MEASURE", "INDUSTRY", "TSEST", "REGION", "TIME_PERIOD"])


def retail_quarantine(lines: DataFrame) -> DataFrame:
    """Every line with the reasons it cannot become a clean observation."""
    value = to_measure(F.col("OBS_VALUE"))
    return with_reasons(lines, [
        ("null_region", F.col("REGION").isNull()),
        ("bad_period", ~is_valid_month(F.col("TIME_PERIOD"))),
        ("bad_value", value.isNull()),
        ("negative_value", F.coalesce(value < 0, F.lit(False))),
    ])


QUARANTINE_COLUMNS = ["REGION", "INDUSTRY", "TSEST", "MEASURE", "TIME_PERIOD", "OBS_VALUE", "source_file", "landed_at", "reasons"]


def retail_merged(lines: DataFrame) -> DataFrame:
    """Current values of all series as the release-by-release merge leaves them."""
    return merged_values(lines, OBSERVATION_KEY)


def seasonal_factors(merged: DataFrame) -> DataFrame:
    """Original (TSEST 10) over seasonally adjusted (TSEST 20) current-price
    turnover per industry, region and month."""
    value = to_measure(F.col("OBS_VALUE"))
    usable = merged.filter(
        (F.col("MEASURE") == "M1") & is_valid_month(F.col("TIME_PERIOD")) & value.isNotNull()
        & F.col("TSEST").isin("10", "20")
    ).select("INDUSTRY", "REGION", "TIME_PERIOD", "TSEST", value.alias("v"))
    pair = usable.groupBy("INDUSTRY", "REGION", "TIME_PERIOD").agg(
        F.max(F.when(F.col("TSEST") == "10", F.col("v"))).alias("original"),
        F.max(F.when(F.col("TSEST") == "20", F.col("v"))).alias("adjusted"),
    )
    return pair.filter(F.col("original").isNotNull() & F.col("adjusted").isNotNull()).select(
        "INDUSTRY", "REGION", "TIME_PERIOD", "original", "adjusted",
        F.when(F.col("adjusted") != 0, F.col("original") / F.col("adjusted")).alias("factor"),
    )


def turnover_quantiles_approx(merged: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles and 90th percentile of current values per
    industry; each is an input value whose rank is within ``n / accuracy``
    of the exact rank."""
    value = to_measure(F.col("OBS_VALUE"))
    usable = merged.select("INDUSTRY", value.alias("v")).filter(F.col("v").isNotNull())
    q = F.percentile_approx("v", [0.25, 0.5, 0.75, 0.9], accuracy)
    out = usable.groupBy("INDUSTRY").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return out.select(
        "INDUSTRY", "n",
        *[F.col("q")[i].alias(name) for i, name in enumerate(["p25", "p50", "p75", "p90"])],
    )


# ---------------------------------------------------------------- jobs over a table folder

def retail_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed retail lines, every column as text."""
    return read_landed_lines(spark, f"{tables_dir.rstrip('/')}/retail_obs.parquet", columns=RETAIL_COLUMNS)


def current_values(lines: DataFrame) -> DataFrame:
    """Bronze reduced to what the silver step reads. The picked value is the
    same as in full bronze (ties on time and value pick equal values), but
    the other columns never enter the sort and shuffle."""
    return retail_bronze(lines.select(*OBSERVATION_KEY, "landed_at", "OBS_VALUE"))


def turnover_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return retail_turnover(current_values(retail_lines(spark, tables_dir)))


def retail_bronze_ingest_job(spark: SparkSession, tables_dir: str, store: TableStore | None = None) -> DataFrame:
    """Store the bronze retail table with a comment, counting its rules."""
    store = store or TableStore.for_job(spark, "retail_bronze_ingest")
    return store.save(
        retail_bronze(retail_lines(spark, tables_dir)), "retail_bronze", BRONZE_COMMENT, BRONZE_RULES,
        dataset="retail_bronze_ingest",
    )


def save_turnover(store: TableStore, bronze: DataFrame) -> DataFrame:
    return store.save(retail_turnover(bronze), "retail_turnover", TURNOVER_COMMENT, TURNOVER_RULES)


def save_summary(store: TableStore, turnover: DataFrame) -> DataFrame:
    return store.save(retail_summary(turnover), "retail_summary", SUMMARY_COMMENT)


def retail_turnover_job(spark: SparkSession, tables_dir: str, store: TableStore | None = None) -> DataFrame:
    """Store the silver turnover table, counting its rules."""
    store = store or TableStore.for_job(spark, "retail_turnover")
    return save_turnover(store, current_values(retail_lines(spark, tables_dir)))


def retail_summary_job(spark: SparkSession, tables_dir: str, store: TableStore | None = None) -> DataFrame:
    """Refresh the stored gold summary."""
    store = store or TableStore.for_job(spark, "retail_summary")
    return save_summary(store, turnover_from_tables(spark, tables_dir))


def retail_summary_calendar_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return retail_summary_calendar(turnover_from_tables(spark, tables_dir))


def retail_quarterly_turnover_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return retail_quarterly_turnover(turnover_from_tables(spark, tables_dir))


def retail_state_month_turnover_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return retail_state_month_turnover(turnover_from_tables(spark, tables_dir))


def retail_annual_turnover_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return retail_annual_turnover(turnover_from_tables(spark, tables_dir))


def retail_state_share_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return retail_state_share(turnover_from_tables(spark, tables_dir))


def retail_industry_mix_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return retail_industry_mix(turnover_from_tables(spark, tables_dir))


def retail_growth_leaders_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return retail_growth_leaders(retail_summary(turnover_from_tables(spark, tables_dir)))


def retail_series_coverage_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return retail_series_coverage(retail_lines(spark, tables_dir))


def retail_late_lines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return retail_late_lines(retail_lines(spark, tables_dir))


def active_series_approx_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return active_series_approx(retail_lines(spark, tables_dir))


def retail_as_of_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return retail_as_of(retail_lines(spark, tables_dir))


def observation_revisions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return observation_revisions(retail_lines(spark, tables_dir))


def seasonal_factors_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return seasonal_factors(retail_merged(retail_lines(spark, tables_dir)))


def turnover_quantiles_approx_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return turnover_quantiles_approx(retail_merged(retail_lines(spark, tables_dir)))


def retail_obs_quarantine_job(spark: SparkSession, tables_dir: str, store: TableStore | None = None) -> DataFrame:
    """Write the quarantine table and the clean lines table; return the quarantine."""
    store = store or TableStore.for_job(spark, "retail_obs_quarantine")
    checked = retail_quarantine(retail_lines(spark, tables_dir))
    clean = checked.filter(F.size("reasons") == 0).drop("reasons")
    store.save(clean, "retail_obs_clean", "Retail lines that become clean observations")
    return store.save(
        checked.filter(F.size("reasons") > 0).select(*QUARANTINE_COLUMNS),
        "retail_obs_quarantine", "Retail lines that cannot become clean observations, with every reason",
    )


def retail_obs_merge_job(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Merge every landed release into a current-values table, resuming from
    the progress kept in ``folder`` when given."""
    from larder.session import work_dir
    from larder.streaming.merge import ReleaseMerge

    folder = folder or work_dir(spark, "retail_obs_merge")
    # Stopped after two batches and taken up again, as after a failure.
    ReleaseMerge(spark, folder, OBSERVATION_KEY).run(retail_lines(spark, tables_dir), max_batches=2)
    merge = ReleaseMerge(spark, folder, OBSERVATION_KEY)
    merge.run(retail_lines(spark, tables_dir))
    return merge.current()
