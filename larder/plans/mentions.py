"""Companies named in recall notices, looked up in the list of all of them.

A name is looked up by its rarest word, in a join with the words of the notices,
so the work depends on how often names occur and not on how many there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.plans.recalls import bronze_from_tables, recall_latest_notice
from larder.session import checkpoint_root

LETTER = r"[\p{L}\p{Nd}]"
#: Runs of letters and digits, and single other characters; every name has one.
WORDS = rf"{LETTER}+|[^\p{{L}}\p{{Nd}}\s]"


def title_owner(title: Column) -> Column:
    """The company before the first dash of a title that has white space on both
    sides, or null."""
    owner = F.regexp_replace(F.regexp_extract(title, r"(?sU)\A(.*?)\s[-–]\s", 1), r"(?U)\A\s+|\s+\z", "")
    return F.nullif(owner, F.lit(""))


def _words(text: Column) -> Column:
    return F.array_distinct(F.regexp_extract_all(text, F.lit(WORDS), F.lit(0)))


def names_in(text: Column, name: Column) -> Column:
    """Whether ``name`` occurs in ``text`` with no letter or digit next to it."""
    quoted = F.concat(F.lit(r"\Q"), F.replace(name, F.lit(r"\E"), F.lit(r"\E\\E\Q")), F.lit(r"\E"))
    return F.coalesce(F.regexp_like(text, F.concat(F.lit(f"(?<!{LETTER})"), quoted, F.lit(f"(?!{LETTER})"))), F.lit(False))


def name_mentions(texts: DataFrame, names: DataFrame, key: str, fields: list[str]) -> DataFrame:
    """Which ``names`` (distinct, column ``name``) occur in the text columns ``fields``
    of ``texts``, whose ``key`` is unique: ``key``, ``name`` and, for each field,
    ``in_<field>``. Null texts hold no names."""
    words = texts.select(key, F.explode(_words(F.concat_ws("\n", *fields))).alias("word"))
    name_words = names.select("name", F.explode(_words(F.col("name"))).alias("word"))
    frequency = words.join(name_words.select("word").distinct(), "word").groupBy("word").count()
    # A name with a word that no text has can't occur.
    rarest = name_words.join(frequency, "word", "left").groupBy("name").agg(
        F.min(F.struct(F.coalesce("count", F.lit(0)).alias("count"), "word")).alias("rarest")
    ).filter("rarest.count > 0").select("name", F.col("rarest.word").alias("word"))
    found = words.join(rarest, "word").select(key, "name").join(texts.select(key, *fields), key)
    checked = found.select(key, "name", *[names_in(F.col(field), F.col("name")).alias(f"in_{field}") for field in fields])
    return checked.filter(" OR ".join(f"in_{field}" for field in fields))


def recall_company_mentions(notices: DataFrame) -> DataFrame:
    """Every company that recalls something and is named in a notice (``url``,
    ``title``, ``full_text``), with whether the title names it and whether the notice
    is its own."""
    checkpoint_root(notices.sparkSession)
    notices = notices.select("url", "title", "full_text", title_owner(F.col("title")).alias("owner")).checkpoint()
    names = notices.filter("owner IS NOT NULL").select(F.col("owner").alias("name")).distinct()
    found = name_mentions(notices, names, "url", ["title", "full_text"])
    return found.join(notices.select("url", "owner"), "url").select(
        "url", F.col("name").alias("company"), "in_title", F.coalesce(F.col("name") == F.col("owner"), F.lit(False)).alias("own")
    )


def recall_company_mentions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return recall_company_mentions(recall_latest_notice(bronze_from_tables(spark, tables_dir)))
