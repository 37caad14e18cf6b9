"""Building blocks of the DuckDB statements that state what the queries
return. Tests run them over the same raw tables, registered as views under
their table names, and compare the results with the Spark jobs.

Rounding half away from zero on the exact value is done in integers: values
are scaled by 10^6 into HUGEINT, so no floating-point error can move a tie.
"""

from __future__ import annotations

from larder.codes import CPI_INDEXES, INDUSTRIES, STATES
from larder.functions.numbers import NUMBER_PATTERN
from larder.functions.periods import MONTH_PATTERN, QUARTER_PATTERN

# DuckDB's regexp_full_match needs no anchors.
NUMBER, MONTH, QUARTER = (
    pattern.removeprefix("^").removesuffix(r"\z") for pattern in (NUMBER_PATTERN, MONTH_PATTERN, QUARTER_PATTERN)
)

STATE_NAMES_SQL = ", ".join(f"'{v}'" for v in STATES.values())


def quoted(values) -> str:
    return ", ".join(f"'{v}'" for v in values)


def decode_sql(col: str, mapping: dict) -> str:
    cases = " ".join(f"WHEN '{k}' THEN '{v}'" for k, v in mapping.items())
    return f"COALESCE(CASE {col} {cases} END, {col})"


def measure_sql(col: str) -> str:
    """Text trimmed and read as a finite double, else NULL."""
    t = f"trim({col})"
    return (
        f"(CASE WHEN regexp_full_match({t}, '{NUMBER}') AND isfinite(TRY_CAST({t} AS DOUBLE)) "
        f"THEN TRY_CAST({t} AS DOUBLE) END)"
    )


def valid_month_sql(col: str) -> str:
    return f"COALESCE(regexp_full_match({col}, '{MONTH}'), false)"


def valid_quarter_sql(col: str) -> str:
    return f"COALESCE(regexp_full_match({col}, '{QUARTER}'), false)"


def month_sql(col: str) -> str:
    return (
        f"(CASE WHEN {valid_month_sql(col)} THEN make_date(CAST(substr({col}, 1, 4) AS INTEGER), "
        f"CAST(substr({col}, 6, 2) AS INTEGER), 1) END)"
    )


def scaled_sql(col: str) -> str:
    """A double as an integer number of millionths."""
    return f"CAST(CAST({col} AS DECIMAL(24,6)) * 1000000 AS HUGEINT)"


def _round_ratio(num: str, den: str) -> str:
    """round(num / den) half away from zero, for HUGEINT num and den > 0 or < 0."""
    return (
        f"((CASE WHEN ({num} < 0) <> ({den} < 0) THEN -1 ELSE 1 END) * "
        f"((2 * abs({num}) + abs({den})) // (2 * abs({den}))))"
    )


def pct_change_sql(cur: str, prev: str) -> str:
    """(cur - prev) / prev * 100 rounded half away from zero to 2 places."""
    c, p = scaled_sql(cur), scaled_sql(prev)
    n = f"(({c} - {p}) * 10000)"
    return f"(CASE WHEN {cur} IS NOT NULL AND {prev} IS NOT NULL AND {prev} <> 0 THEN {_round_ratio(n, p)} / 100.0 END)"


def mean_sql(col: str, over: str) -> str:
    """Windowed mean of non-null values rounded half away from zero to 2 places."""
    s = f"SUM({scaled_sql(col)}) OVER {over}"
    n = f"(COUNT({col}) OVER {over} * 10000)"
    return f"(CASE WHEN COUNT({col}) OVER {over} > 0 THEN {_round_ratio(s, n)} / 100.0 END)"


def mean_agg_sql(col: str) -> str:
    """Aggregate mean of non-null values rounded half away from zero to 2 places."""
    s = f"SUM({scaled_sql(col)})"
    n = f"(COUNT({col}) * 10000)"
    return f"(CASE WHEN COUNT({col}) > 0 THEN {_round_ratio(s, n)} / 100.0 END)"


def round2_diff_sql(a: str, b: str) -> str:
    """a - b rounded half away from zero to 2 places."""
    d = f"({scaled_sql(a)} - {scaled_sql(b)})"
    return f"({_round_ratio(d, '10000')} / 100.0)"


RETAIL_BRONZE_CTE = f"""
retail_bronze AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY MEASURE, INDUSTRY, TSEST, REGION, FREQ, TIME_PERIOD
      ORDER BY landed_at DESC, OBS_VALUE DESC NULLS LAST, DATAFLOW DESC NULLS LAST, UNIT_MEASURE DESC NULLS LAST,
               UNIT_MULT DESC NULLS LAST, OBS_STATUS DESC NULLS LAST, OBS_COMMENT DESC NULLS LAST,
               source_file DESC NULLS LAST) AS rn
    FROM retail_obs
    WHERE MEASURE = 'M1' AND INDUSTRY IN ({quoted(INDUSTRIES)}) AND TSEST = '20'
      AND REGION IN ({quoted(STATES)}) AND FREQ = 'M' AND TIME_PERIOD >= '2010-01')
  WHERE rn = 1)"""

RETAIL_TURNOVER_CTE = f"""
retail_turnover AS (
  SELECT {decode_sql('REGION', STATES)} AS state,
         {decode_sql('INDUSTRY', INDUSTRIES)} AS industry,
         {month_sql('TIME_PERIOD')} AS month,
         {measure_sql('OBS_VALUE')} AS turnover_millions,
         CAST(year({month_sql('TIME_PERIOD')}) AS INTEGER) AS year,
         CAST(quarter({month_sql('TIME_PERIOD')}) AS INTEGER) AS quarter
  FROM retail_bronze)"""

CPI_BRONZE_CTE = f"""
cpi_bronze AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY MEASURE, "INDEX", TSEST, REGION, FREQ, TIME_PERIOD
      ORDER BY landed_at DESC, OBS_VALUE DESC NULLS LAST, DATAFLOW DESC NULLS LAST, UNIT_MEASURE DESC NULLS LAST,
               OBS_STATUS DESC NULLS LAST, source_file DESC NULLS LAST) AS rn
    FROM cpi_obs
    WHERE MEASURE = '1' AND "INDEX" IN ({quoted(CPI_INDEXES)}) AND TSEST = '10'
      AND REGION IN ({quoted(STATES)}) AND FREQ = 'Q' AND TIME_PERIOD >= '2010-Q1')
  WHERE rn = 1)"""

FOOD_PRICE_INDEX_CTE = f"""
food_price_index AS (
  SELECT {decode_sql('REGION', STATES)} AS state,
         {decode_sql('"INDEX"', CPI_INDEXES)} AS index_category,
         TIME_PERIOD AS quarter,
         {measure_sql('OBS_VALUE')} AS cpi_index
  FROM cpi_bronze)"""

FOOD_INFLATION_CTE = f"""
food_inflation_yoy AS (
  SELECT *, {pct_change_sql('cpi_index', 'prev')} AS yoy_change_pct FROM (
    SELECT *, lag(cpi_index, 4) OVER (PARTITION BY state, index_category
                                      ORDER BY quarter NULLS FIRST, cpi_index NULLS FIRST) AS prev
    FROM food_price_index))"""
