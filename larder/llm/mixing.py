"""Mixing sources to target weights by weighted sampling without replacement.

Every source gets a target number of words. A source takes all its documents
as many whole times as the target allows; the rest of the target is filled by
Efraimidis-Spirakis sampling: each document draws an exponential key, divided
by its quality weight, and documents are taken in the order of their keys until
their summed sizes reach the budget.

A source can hold a large share of all rows, so no task ever sorts a whole one:
the keys are cut into ranges of about ``BIN_ROWS`` documents, sizes are summed
by range, and only within a range are documents sorted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larder.llm.storage import keyed_rows, stored
from larder.sources.raw import raw_table

BIN_ROWS = 10_000
MAX_EPOCHS = 3
#: Quality weights lie between this and 1, which bounds how uneven ranges get.
MIN_QUALITY = 0.1
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text.cast("string"), F.lit(WORD)), F.lit(0)).cast("long")


def mean_length_quality(text: Column, size: Column) -> Column:
    """1 for texts whose words have a usual mean length (3 to 10 characters),
    falling to ``MIN_QUALITY`` the further the mean lies outside."""
    mean = F.char_length(text.cast("string")) / F.greatest(size, F.lit(1)) - 1
    usual = F.least(mean / 3, F.lit(10.0) / F.greatest(mean, F.lit(1.0)), F.lit(1.0))
    return F.greatest(F.coalesce(usual, F.lit(MIN_QUALITY)), F.lit(MIN_QUALITY))


def cycled_weights(docs: DataFrame, weights: tuple[float, ...]) -> DataFrame:
    """A weight for each source: ``weights`` in turn over the sources in code
    point order, null last. Only the list of sources is sorted in one task."""
    order = Window.orderBy(F.col("source").asc_nulls_last())
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    return docs.select("source").distinct().select(
        "source", F.element_at(cycle, ((F.row_number().over(order) - 1) % len(weights) + 1).cast("int")).alias("weight")
    )


def _source_key(source: Column) -> Column:
    """A join key that isn't null for the null source."""
    return F.coalesce(F.concat(F.lit("="), source.cast("string")), F.lit(""))


def source_targets(sizes: DataFrame) -> DataFrame:
    """Add ``target`` to one row per source (``source_size``, ``weight``).

    The sources share the sum of all sizes by weight. No target exceeds
    ``MAX_EPOCHS`` times its source's size; what such sources leave is shared
    among the others by weight, until none is above."""
    cap = F.col("source_size") * float(MAX_EPOCHS)
    # Sources reach their cap in the order of cap / weight. If all before a
    # source are capped, `level` words per unit of weight are left from it on.
    before = Window.orderBy("ratio", "source_key").rowsBetween(Window.unboundedPreceding, -1)
    after = Window.orderBy("ratio", "source_key").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    whole = Window.partitionBy()
    levels = sizes.withColumn("ratio", cap / F.col("weight")).withColumn(
        "level",
        (F.sum("source_size").over(whole) - F.coalesce(F.sum(cap).over(before), F.lit(0.0))) / F.sum("weight").over(after),
    )
    level = F.max(F.when(F.col("level") <= F.col("ratio") * (1 + 1e-12), F.col("level"))).over(whole)
    return levels.withColumn("target", F.least(cap, level * F.col("weight"))).drop("ratio", "level")


def mix(
    rows: DataFrame, weights: DataFrame, doc_id: Column, source: Column, text: Column, seed: int = 0
) -> DataFrame:
    """How often the mix takes each row of ``rows`` (see ``keyed_rows``).

    ``weights`` has a positive ``weight`` for every ``source``. Returns ``key``,
    ``doc_id``, ``size`` (words), ``source_size``, ``target`` (words, of the
    source) and ``copies``. The order of sampling depends on content and
    ``seed`` alone, so reruns agree. A source misses its target by at most half
    the size of one document. Documents without words are never taken."""
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), doc_id, text), 11) + 0.5) / float(2**53)
    sized = stored(
        rows.select("key", doc_id.alias("doc_id"), _source_key(source).alias("source_key"), text.alias("text"),
                    word_count(text).alias("size"), uniform.alias("uniform"))
        .select("key", "doc_id", "source_key", "size",
                (-F.log("uniform") / mean_length_quality(F.col("text"), F.col("size"))).alias("draw")),
        "mixing",
    )
    sources = sized.groupBy("source_key").agg(F.sum("size").alias("source_size"), F.count("*").alias("docs"))
    targets = stored(
        source_targets(sources.join(weights.select(_source_key(F.col("source")).alias("source_key"), "weight"), "source_key")),
        "mixing",
    )
    # A monotone map of the draws to (0, 1) under which no range gets more
    # than 1 / MIN_QUALITY times its share of the rows.
    place = 1 - F.exp(-F.col("draw") * MIN_QUALITY)
    binned = sized.join(targets, "source_key").withColumn(
        "bin", F.floor(place * F.ceil(F.col("docs") / BIN_ROWS))
    )
    earlier = Window.partitionBy("source_key").orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    bins = binned.groupBy("source_key", "bin").agg(F.sum("size").alias("bin_size")).select(
        "source_key", "bin", F.coalesce(F.sum("bin_size").over(earlier), F.lit(0)).alias("bin_start")
    )
    within = Window.partitionBy("source_key", "bin").orderBy("draw", "key").rowsBetween(Window.unboundedPreceding, -1)
    epochs = F.coalesce(F.floor(F.col("target") / F.nullif("source_size", F.lit(0))), F.lit(0))
    start = F.col("bin_start") + F.coalesce(F.sum("size").over(within), F.lit(0))
    return (
        binned.join(bins, ["source_key", "bin"])
        .withColumn("start", start)
        .withColumn("epochs", epochs)
        .withColumn("rest", F.col("target") - F.col("epochs") * F.col("source_size"))
        .select(
            "key", "doc_id", "size", "source_size", "target",
            F.when(F.col("size") == 0, F.lit(0))
            .otherwise(F.col("epochs") + (F.col("start") + F.col("size") / 2 <= F.col("rest")).cast("int"))
            .cast("int").alias("copies"),
        )
    )


def mixed_documents(docs: DataFrame, weights: DataFrame) -> DataFrame:
    """``docs`` as the mix takes them: each row as often as it is taken."""
    rows = keyed_rows(docs, "mixing")
    takes = mix(rows, weights, F.col("doc.doc_id"), F.col("doc.source"), F.col("doc.text"))
    return (
        rows.join(takes.filter("copies > 0").select("key", "copies"), "key")
        .select("doc", F.explode(F.array_repeat(F.lit(0), F.col("copies"))))
        .select("doc.*")
    )


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A mix of all documents whose sources weigh 5, 2 and 1 in turn: per
    document its size, the size and target of its source, and the words taken."""
    docs = raw_table(spark, tables_dir, "documents").select("doc_id", "source", "text")
    takes = mix(
        keyed_rows(docs, "mixing"), cycled_weights(docs, (5, 2, 1)),
        F.col("doc.doc_id"), F.col("doc.source"), F.col("doc.text"),
    )
    return takes.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
