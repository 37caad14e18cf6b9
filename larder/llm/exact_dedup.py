"""Exact deduplication by deterministic block naming.

Each text is cut into blocks of ``BLOCK_BYTES``. The distinct blocks of the
whole corpus are sorted and numbered; a document is then a sequence of numbers.
Adjacent numbers are paired, the distinct pairs are numbered in turn, and so on
until one number is left. Two texts get the same length and number exactly when
they are equal, byte for byte: numbers stand for sorted distinct content, not
for hashes of it.

Blocks travel to their number under a 128-bit fingerprint instead of their
content. Every run proves on its own blocks that no two share a fingerprint,
and changes the fingerprint's seed if they do.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm.storage import keyed_rows, lower_ascii, stored
from larder.sources.raw import raw_table

BLOCK_BYTES = 4096


def _blocks(text: Column) -> Column:
    """The blocks of a text in order; an empty text is one empty block."""
    count = F.greatest(F.ceil(F.octet_length(text) / BLOCK_BYTES), F.lit(1)).cast("int")
    # The one-element array binds the text once for all of its blocks.
    return F.flatten(F.transform(
        F.array(F.struct(text.cast("binary").alias("bytes"), count.alias("count"))),
        lambda whole: F.transform(
            F.sequence(F.lit(0), whole["count"] - 1),
            lambda i: F.substring(whole["bytes"], i * BLOCK_BYTES + 1, F.lit(BLOCK_BYTES)),
        ),
    ))


def _fingerprint(block: Column, seed: int) -> Column:
    return F.struct(
        F.xxhash64(F.lit(2 * seed), block).alias("a"), F.xxhash64(F.lit(2 * seed + 1), block).alias("b")
    )


def _numbered(distinct: DataFrame, order: list[str], keep: list[str], job: str) -> DataFrame:
    """Distinct rows in sorted order with a unique ``name`` each, stored, so
    that every later use sees the same numbers."""
    return stored(distinct.sortWithinPartitions(*order).select(*keep, F.monotonically_increasing_id().alias("name")), job)


def _block_names(texts: DataFrame, job: str) -> tuple[DataFrame, int]:
    """The name of each distinct block by fingerprint, and the seed in use."""
    seed = 0
    while True:
        blocks = (
            texts.select(F.explode(_blocks(F.col("text"))).alias("block"))
            .select(_fingerprint(F.col("block"), seed).alias("print"), "block")
            .distinct()
        )
        names = _numbered(blocks, ["block"], ["print"], job)
        if names.groupBy("print").count().filter("count > 1").isEmpty():
            return names, seed
        seed += 1


def name_texts(rows: DataFrame, text: Column, keep: dict[str, Column], job: str = "exact_dedup") -> DataFrame:
    """One row per row of ``rows`` (see ``keyed_rows``): ``key``, the columns
    ``keep``, and ``n_bytes`` and ``name``, which are equal for two rows
    exactly when ``text`` is. A null text counts as empty."""
    text = F.coalesce(text.cast("string"), F.lit(""))
    names, seed = _block_names(rows.select(text.alias("text")), job)
    base = stored(
        rows.select("key", text.alias("text"), *[c.alias(n) for n, c in keep.items()]).select(
            F.monotonically_increasing_id().alias("number"), "key", *keep,
            F.octet_length("text").cast("long").alias("n_bytes"),
            F.transform(_blocks(F.col("text")), lambda b: _fingerprint(b, seed)).alias("prints"),
        ),
        job,
    )
    parts = (
        base.select("number", F.size("prints").alias("parts"), F.posexplode("prints").alias("pos", "print"))
        .join(names, "print")
        .select("number", "parts", "pos", "name")
    )
    finished, most = [], base.agg(F.max(F.size("prints"))).first()[0] or 1
    while most > 1:
        parts = stored(parts, job)
        finished.append(parts.filter("parts = 1"))
        pairs = stored(
            parts.filter("parts > 1").groupBy("number", "parts", F.floor(F.col("pos") / 2).cast("int").alias("pos")).agg(
                F.max(F.when(F.col("pos") % 2 == 0, F.col("name"))).alias("left"),
                F.coalesce(F.max(F.when(F.col("pos") % 2 == 1, F.col("name"))), F.lit(-1)).alias("right"),
            ),
            job,
        )
        pair_names = _numbered(pairs.select("left", "right").distinct(), ["left", "right"], ["left", "right"], job)
        parts = pairs.join(pair_names, ["left", "right"]).select(
            "number", F.ceil(F.col("parts") / 2).cast("int").alias("parts"), "pos", "name"
        )
        most = (most + 1) // 2
    finished.append(parts)
    named = reduce(DataFrame.unionByName, finished).select("number", "name")
    return base.drop("prints").join(named, "number")


def copy_groups(rows: DataFrame, text: Column, doc_id: Column, keep: dict[str, Column] | None = None) -> DataFrame:
    """For each row: ``key``, ``doc_id``, the columns ``keep``, ``keep_id``
    (the largest doc_id among equal texts), ``group_size`` and ``kept``.

    Exactly one row of a group is kept, also when its largest doc_id occurs
    twice or is null (nulls count as smallest)."""
    named = stored(name_texts(rows, text, {"doc_id": doc_id, **(keep or {})}), "exact_dedup")
    groups = named.groupBy("n_bytes", "name").agg(
        F.max(F.struct("doc_id", "number")).alias("winner"), F.count("*").alias("group_size")
    )
    return named.join(groups, ["n_bytes", "name"]).select(
        "key", "doc_id", *(keep or {}), F.col("winner.doc_id").alias("keep_id"), "group_size",
        (F.col("number") == F.col("winner.number")).alias("kept"),
    )


def drop_copies(docs: DataFrame) -> DataFrame:
    """``docs`` without rows whose text equals, but for the case of A-Z, that
    of a row with a larger doc_id. All columns stay as they are."""
    rows = keyed_rows(docs, "exact_dedup")
    groups = copy_groups(rows, lower_ascii(F.col("doc.text")), F.col("doc.doc_id"))
    return rows.join(groups.filter("NOT kept").select("key"), "key", "left_anti").select("doc.*")


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the document that stays for its text: doc_id,
    keep_id, group_size, kept and the SHA-256 of the text in lower case (A-Z)."""
    rows = keyed_rows(raw_table(spark, tables_dir, "documents").select("doc_id", "text"), "exact_dedup")
    text = lower_ascii(F.col("doc.text"))
    groups = copy_groups(rows, text, F.col("doc.doc_id"), {"text_sha256": F.sha2(text.cast("binary"), 256)})
    return groups.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")
