"""Windows over series that are too long for one task.

A window puts all rows of a series into one task. Here a series is cut into ranges,
each range also gets the rows before it that its windows reach back to, and the
windows run within ranges. Results are those of windows over whole series. For
series that fit into a task, plain windows are cheaper.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larder.operators.windows import series_order

RANGE, COPIED = "__range", "__copied"
#: Adds window columns to rows whose series have the given key columns.
AddWindows = Callable[[DataFrame, list[str]], DataFrame]


def over_row_ranges(rows: DataFrame, keys: list[str], order: list[Column], span: Column, before: int, add: AddWindows) -> DataFrame:
    """``add`` applied to ranges, for windows that reach back ``before`` rows.

    ``span`` names the range of a row and must never fall in the order of the
    series, such as the month of an ordering date. ``rows`` is read twice, gives the
    same rows each time and has no map columns. Ranges pass on their last ``before``
    rows only, so short or missing ones don't matter."""
    ranges = [*keys, RANGE]
    cut = rows.withColumn(RANGE, span)
    backwards = Window.partitionBy(*ranges).orderBy(*[o.desc_nulls_last() for o in order])
    last = cut.withColumn("__place", F.row_number().over(backwards)).filter(F.col("__place") <= before)
    row = F.struct(*[F.col(f"`{c}`") for c in rows.columns])
    tails = last.groupBy(*ranges).agg(F.sort_array(F.collect_list(F.struct("__place", row.alias("row"))), asc=False).alias("__tail"))
    # The last rows of `before` ranges are at least `before` rows, if there are as many.
    earlier = F.flatten(F.collect_list("__tail").over(series_order(keys, [F.col(RANGE)]).rowsBetween(-before, -1)))
    copies = (
        tails.select(RANGE, earlier.alias("__earlier"))
        .select(RANGE, F.explode(F.slice("__earlier", F.greatest(F.size("__earlier") - before + 1, F.lit(1)), before)).alias("__copy"))
        .select("__copy.row.*", RANGE, F.lit(True).alias(COPIED))
    )
    return add(cut.withColumn(COPIED, F.lit(False)).unionByName(copies), ranges).filter(~F.col(COPIED)).drop(RANGE, COPIED)


def over_period_ranges(rows: DataFrame, keys: list[str], period: Column, width: int, before: int, add: AddWindows) -> DataFrame:
    """``add`` applied to ranges of ``width`` periods, for windows that reach back
    ``before`` periods. ``period`` is a whole number; rows without one form a range."""
    own = F.floor(period / width)
    reached = F.sequence(own, F.floor((period + before) / width))
    dealt = rows.withColumn(COPIED, own).withColumn(RANGE, F.explode(F.coalesce(reached, F.array(F.lit(None).cast("long")))))
    return add(dealt, [*keys, RANGE]).filter(F.col(RANGE).eqNullSafe(F.col(COPIED))).drop(RANGE, COPIED)
