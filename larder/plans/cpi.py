"""Quarterly consumer price index: bronze lines, the clean index, yearly
inflation, and the analyses built on them.

Windows partition by (state, index_category); after the bronze step each
holds at most one row per quarter and requested code combination."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.codes import CPI_INDEXES, STATE_NAMES, STATES
from larder.functions.codes import decode
from larder.functions.numbers import exact_gap, to_measure
from larder.functions.periods import is_valid_quarter, quarter_number
from larder.operators.windows import calendar_change, period_change
from larder.plans.observations import current_lines, merged_values, restatements, slice_series, with_reasons
from larder.sources.observations import CPI_COLUMNS, read_landed_lines
from larder.sources.tables import TableStore

# The standard request: index numbers (MEASURE 1) of the all-groups and food
# indexes, original series (10), the eight states, quarterly, from 2010-Q1.
CPI_REQUEST = {
    "MEASURE": ["1"],
    "INDEX": ["10001", "20001"],
    "TSEST": ["10"],
    "REGION": ["1", "2", "3", "4", "5", "6", "7", "8"],
    "FREQ": ["Q"],
}
CPI_START = "2010-Q1"
OBSERVATION_KEY = ["MEASURE", "INDEX", "TSEST", "REGION", "FREQ", "TIME_PERIOD"]

BRONZE_RULES = {
    "valid_obs_value": "OBS_VALUE IS NOT NULL",
    "valid_time_period": "TIME_PERIOD IS NOT NULL",
}
INDEX_RULES = {
    "valid_state": "state IS NOT NULL",
    "valid_cpi": "cpi_index IS NOT NULL AND cpi_index > 0",
}
BRONZE_COMMENT = "Quarterly CPI lines as landed, requested series only, current line per observation"
INDEX_COMMENT = "Quarterly CPI by state and index category, decoded and typed"
INFLATION_COMMENT = "Quarterly CPI with change against four rows earlier"

FOOD = "Food and non-alcoholic beverages"
ALL_GROUPS = "All groups CPI"


def cpi_bronze(lines: DataFrame, request: dict = CPI_REQUEST, start_period: str = CPI_START) -> DataFrame:
    """Requested series from ``start_period`` on, one current line per observation."""
    return current_lines(slice_series(lines, request, start_period), OBSERVATION_KEY)


def food_price_index(bronze: DataFrame, states: dict = STATES, indexes: dict = CPI_INDEXES) -> DataFrame:
    """Decode codes to names; the quarter text is kept; the value as a double."""
    return bronze.select(
        decode(F.col("REGION"), states).alias("state"),
        decode(F.col("INDEX"), indexes).alias("index_category"),
        F.col("TIME_PERIOD").alias("quarter"),
        to_measure(F.col("OBS_VALUE")).alias("cpi_index"),
    )


SERIES = ["state", "index_category"]


def food_inflation_yoy(index: DataFrame) -> DataFrame:
    """Change against four rows earlier per (state, index_category), ordered
    by quarter text then value, nulls first. Rows, not quarters, count."""
    value = F.col("cpi_index")
    return index.select("*", period_change(value, SERIES, [F.col("quarter"), value], 4).alias("yoy_change_pct"))


def food_inflation_calendar(index: DataFrame) -> DataFrame:
    """Change against the same quarter one year earlier, by calendar."""
    return index.select("*", calendar_change(F.col("cpi_index"), SERIES, quarter_number(F.col("quarter")), 4).alias("yoy_pct"))


def cpi_quarter_change(index: DataFrame) -> DataFrame:
    """Change against the preceding calendar quarter, valid quarters only."""
    change = calendar_change(F.col("cpi_index"), SERIES, quarter_number(F.col("quarter")), 1)
    return index.select("*", change.alias("qoq_pct")).filter(is_valid_quarter(F.col("quarter")))


def inflation_state_spread(inflation: DataFrame, states: list[str] = STATE_NAMES) -> DataFrame:
    """Spread of yearly inflation across the states per category and quarter,
    naming the highest and lowest state (ties to the first name)."""
    rows = inflation.filter(F.col("state").isin(states) & F.col("yoy_change_pct").isNotNull())
    pct, state = F.col("yoy_change_pct"), F.col("state")
    out = rows.groupBy("index_category", "quarter").agg(
        F.count_distinct(state).alias("states"),
        F.max(pct).alias("max_pct"),
        F.min(pct).alias("min_pct"),
        # Greatest change, then smallest name: the max of (pct, -name) via a
        # min over (-pct, name).
        F.min(F.struct((-pct).alias("k"), state.alias("s"))).alias("top"),
        F.min(F.struct(pct.alias("k"), state.alias("s"))).alias("bottom"),
    )
    return out.select(
        "index_category", "quarter", F.col("states").cast("bigint"), "max_pct", "min_pct",
        exact_gap(F.col("max_pct"), F.col("min_pct")).alias("spread_pct"),
        F.col("top.s").alias("top_state"),
        F.col("bottom.s").alias("bottom_state"),
    )


def food_vs_headline_inflation(inflation: DataFrame) -> DataFrame:
    """Food minus all-groups yearly inflation per state and quarter, where
    each category has exactly one row with a change."""
    rows = inflation.filter(
        F.col("index_category").isin(FOOD, ALL_GROUPS) & F.col("yoy_change_pct").isNotNull()
    )
    cat, pct = F.col("index_category"), F.col("yoy_change_pct")
    out = rows.groupBy("state", "quarter").agg(
        F.count_if(cat == FOOD).alias("n_food"),
        F.count_if(cat == ALL_GROUPS).alias("n_all"),
        F.max(F.when(cat == FOOD, pct)).alias("food_yoy"),
        F.max(F.when(cat == ALL_GROUPS, pct)).alias("all_yoy"),
    )
    return out.filter((F.col("n_food") == 1) & (F.col("n_all") == 1)).select(
        "state", "quarter", "food_yoy", "all_yoy",
        exact_gap(F.col("food_yoy"), F.col("all_yoy")).alias("gap_pct"),
    )


def cpi_series_coverage(lines: DataFrame) -> DataFrame:
    """Per landed CPI series (INDEX, REGION): first and last valid quarter,
    quarters present, missing quarters inside the span, unusable lines."""
    qn = quarter_number(F.col("TIME_PERIOD"))
    bad = ~is_valid_quarter(F.col("TIME_PERIOD")) | to_measure(F.col("OBS_VALUE")).isNull()
    out = lines.groupBy("INDEX", "REGION").agg(
        F.min(F.when(qn.isNotNull(), F.struct(qn.alias("n"), F.col("TIME_PERIOD").alias("q")))).alias("first"),
        F.max(F.when(qn.isNotNull(), F.struct(qn.alias("n"), F.col("TIME_PERIOD").alias("q")))).alias("last"),
        F.count_distinct(qn).alias("quarters"),
        F.count_if(bad).alias("bad_lines"),
    )
    return out.select(
        "INDEX", "REGION", F.col("first.q").alias("first_quarter"), F.col("last.q").alias("last_quarter"),
        F.col("quarters").cast("bigint"),
        (F.col("last.n") - F.col("first.n") + 1 - F.col("quarters")).cast("bigint").alias("gaps"),
        F.col("bad_lines").cast("bigint"),
    )


def cpi_observation_revisions(lines: DataFrame) -> DataFrame:
    """CPI observations restated after first landing."""
    return restatements(lines, ["INDEX", "REGION", "TIME_PERIOD"])


def cpi_quarantine(lines: DataFrame) -> DataFrame:
    """Every line with the reasons it cannot become a clean index value."""
    value = to_measure(F.col("OBS_VALUE"))
    return with_reasons(lines, [
        ("null_region", F.col("REGION").isNull()),
        ("bad_period", ~is_valid_quarter(F.col("TIME_PERIOD"))),
        ("bad_value", value.isNull()),
        ("non_positive_value", F.coalesce(value <= 0, F.lit(False))),
    ])


QUARANTINE_COLUMNS = ["REGION", "INDEX", "TIME_PERIOD", "OBS_VALUE", "source_file", "landed_at", "reasons"]


def cpi_merged(lines: DataFrame) -> DataFrame:
    return merged_values(lines, OBSERVATION_KEY)


# ---------------------------------------------------------------- jobs over a table folder

def cpi_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed CPI lines, every column as text."""
    return read_landed_lines(spark, f"{tables_dir.rstrip('/')}/cpi_obs.parquet", columns=CPI_COLUMNS)


def current_values(lines: DataFrame) -> DataFrame:
    """Bronze reduced to what the silver step reads (same picked values)."""
    return cpi_bronze(lines.select(*OBSERVATION_KEY, "landed_at", "OBS_VALUE"))


def index_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return food_price_index(current_values(cpi_lines(spark, tables_dir)))


def cpi_bronze_ingest_job(spark: SparkSession, tables_dir: str, store: TableStore | None = None) -> DataFrame:
    store = store or TableStore.for_job(spark, "cpi_bronze_ingest")
    return store.save(
        cpi_bronze(cpi_lines(spark, tables_dir)), "cpi_bronze", BRONZE_COMMENT, BRONZE_RULES,
        dataset="cpi_bronze_ingest",
    )


def save_index(store: TableStore, bronze: DataFrame) -> DataFrame:
    return store.save(food_price_index(bronze), "food_price_index", INDEX_COMMENT, INDEX_RULES)


def save_inflation(store: TableStore, index: DataFrame) -> DataFrame:
    return store.save(food_inflation_yoy(index), "food_inflation_yoy", INFLATION_COMMENT)


def food_price_index_job(spark: SparkSession, tables_dir: str, store: TableStore | None = None) -> DataFrame:
    """Store the silver index table, counting its rules."""
    store = store or TableStore.for_job(spark, "food_price_index")
    return save_index(store, current_values(cpi_lines(spark, tables_dir)))


def food_inflation_yoy_job(spark: SparkSession, tables_dir: str, store: TableStore | None = None) -> DataFrame:
    """Refresh the stored gold inflation table."""
    store = store or TableStore.for_job(spark, "food_inflation_yoy")
    return save_inflation(store, index_from_tables(spark, tables_dir))


def food_inflation_calendar_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return food_inflation_calendar(index_from_tables(spark, tables_dir))


def cpi_quarter_change_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cpi_quarter_change(index_from_tables(spark, tables_dir))


def inflation_state_spread_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return inflation_state_spread(food_inflation_yoy(index_from_tables(spark, tables_dir)))


def food_vs_headline_inflation_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return food_vs_headline_inflation(food_inflation_yoy(index_from_tables(spark, tables_dir)))


def cpi_series_coverage_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cpi_series_coverage(cpi_lines(spark, tables_dir))


def cpi_observation_revisions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cpi_observation_revisions(cpi_lines(spark, tables_dir))


def cpi_obs_quarantine_job(spark: SparkSession, tables_dir: str, store: TableStore | None = None) -> DataFrame:
    store = store or TableStore.for_job(spark, "cpi_obs_quarantine")
    checked = cpi_quarantine(cpi_lines(spark, tables_dir))
    store.save(checked.filter(F.size("reasons") == 0).drop("reasons"), "cpi_obs_clean", "CPI lines that become clean index values")
    return store.save(
        checked.filter(F.size("reasons") > 0).select(*QUARANTINE_COLUMNS),
        "cpi_obs_quarantine", "CPI lines that cannot become clean index values, with every reason",
    )


def cpi_obs_merge_job(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Merge every landed CPI release into a current-values table."""
    from larder.session import work_dir
    from larder.streaming.merge import ReleaseMerge

    folder = folder or work_dir(spark, "cpi_obs_merge")
    # Stopped after two batches and taken up again, as after a failure.
    ReleaseMerge(spark, folder, OBSERVATION_KEY).run(cpi_lines(spark, tables_dir), max_batches=2)
    merge = ReleaseMerge(spark, folder, OBSERVATION_KEY)
    merge.run(cpi_lines(spark, tables_dir))
    return merge.current()
