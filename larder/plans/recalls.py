"""Recall notices: bronze records from landed JSON files, structured notices,
and the counts built on them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larder.functions.periods import utc_wall_clock
from larder.functions.text import (
    basename,
    labelled_line,
    parse_iso_date,
    tag_states,
    title_company,
    title_product,
)
from larder.operators.long_series import over_row_ranges
from larder.operators.windows import series_order
from larder.sources.raw import raw_table
from larder.sources.records import RECORD_FIELDS, is_record_name, parse_record, records_from_files
from larder.sources.tables import TableStore

BRONZE_RULES = {
    "valid_url": "url IS NOT NULL",
    "has_content": "full_text IS NOT NULL AND length(full_text) > 0",
}
RECALL_RULES = {"valid_date": "recall_date IS NOT NULL"}
BRONZE_COMMENT = "Recall notice records read from landed JSON files, with their source file"
RECALLS_COMMENT = "Recall notices with date, company, product and affected states"
BRONZE_COLUMNS = RECORD_FIELDS + ["source_file"]

EM_DASH = "—"
MANIFEST_NAME = "_manifest.json"


def recall_bronze(files: DataFrame) -> DataFrame:
    """Bronze records with ``landed_at``: one per readable file with a url."""
    return records_from_files(files)


def food_recalls(bronze: DataFrame) -> DataFrame:
    """Structure notices: date, company and product from the title, the text,
    the URL and the states the text mentions."""
    return bronze.select(
        parse_iso_date(F.col("publication_date")).alias("recall_date"),
        title_company(F.col("title")).alias("company"),
        title_product(F.col("title")).alias("product_name"),
        F.col("title").alias("recall_title"),
        F.col("full_text").alias("description"),
        F.col("url").alias("source_url"),
        tag_states(F.col("full_text")).alias("affected_states"),
    )


def recall_latest_notice(bronze: DataFrame) -> DataFrame:
    """One record per url: the most recently landed file (ties to the greatest
    path), with the number of landed copies."""
    latest = F.max(F.struct("landed_at", "source_file", "title", "full_text", "publication_date", "error"))
    out = bronze.groupBy("url").agg(latest.alias("b"), F.count(F.lit(1)).alias("copies"))
    return out.select(
        "url", *[F.col(f"b.{c}").alias(c) for c in ["title", "full_text", "publication_date", "error", "source_file", "landed_at"]],
        "copies",
    )


def latest_recall_facts(bronze: DataFrame) -> DataFrame:
    """Date, company and states of the most recently landed copy of each notice
    (as ``recall_latest_notice`` picks it), with ``landed_at``. They are read
    from each copy first, so that no notice text is shuffled."""
    facts = F.struct(
        "landed_at", "source_file",
        parse_iso_date(F.col("publication_date")).alias("recall_date"),
        title_company(F.col("title")).alias("company"),
        tag_states(F.col("full_text")).alias("affected_states"),
    )
    latest = bronze.select("url", facts.alias("facts")).groupBy("url").agg(F.max("facts").alias("latest"))
    return latest.select(F.col("url").alias("source_url"), "latest.*").drop("source_file")


def recall_notice_changes(bronze: DataFrame) -> DataFrame:
    """Notices landed more than once, and whether their content changed."""
    out = bronze.groupBy("url").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min(F.struct("landed_at", "source_file")).alias("f"),
        F.max(F.struct("landed_at", "source_file")).alias("l"),
        F.count_distinct(F.struct("title", "full_text", "publication_date")).alias("texts"),
    )
    return out.filter(F.col("copies") >= 2).select(
        "url", "copies", F.col("f.source_file").alias("first_file"), F.col("l.source_file").alias("last_file"),
        (F.col("texts") > 1).alias("text_changed"),
    )


def recall_state_tags(recalls: DataFrame) -> DataFrame:
    """One row per notice and state it mentions."""
    tagged = recalls.filter(F.col("affected_states") != "")
    return tagged.select("source_url", "recall_date", F.explode(F.split("affected_states", ", ")).alias("state"))


def recalls_by_month(recalls: DataFrame) -> DataFrame:
    """Notices per publication month (null dates form their own row)."""
    company = F.col("company")
    return recalls.groupBy(F.trunc("recall_date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("notices"),
        F.count_if(F.col("affected_states") != "").alias("with_states"),
        F.count_distinct(F.when(company != "", company)).alias("companies"),
    )


def recalls_by_state_month(tags: DataFrame) -> DataFrame:
    """Distinct notices mentioning each state per publication month."""
    dated = tags.filter(F.col("recall_date").isNotNull())
    return dated.groupBy("state", F.trunc("recall_date", "month").alias("month")).agg(
        F.count_distinct("source_url").alias("notices")
    )


def recall_company_counts(recalls: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` companies with most notices (ties by name, code point order),
    with first and latest recall dates. The limit is a top-k report, planned
    as a per-partition top-k and a merge of ``k`` rows per partition."""
    company = F.col("company")
    counts = recalls.filter(company.isNotNull() & (company != "")).groupBy("company").agg(
        F.count(F.lit(1)).alias("notices"),
        F.min("recall_date").alias("first_date"),
        F.max("recall_date").alias("last_date"),
    )
    top = counts.orderBy(F.col("notices").desc(), F.col("company").asc()).limit(k)
    w = Window.orderBy(F.col("notices").desc(), F.col("company").asc())
    return top.select(F.row_number().over(w).alias("rank"), "company", "notices", "first_date", "last_date")


def recall_company_pace(recalls: DataFrame) -> DataFrame:
    """How fast a company's recalls follow each other: per dated notice the days since
    the company's notice before it, and the days its last five notices took (null
    for its first four). Notices of one day count in the order of their urls. A few
    companies have a large share of all notices, so their series are cut by month."""
    dated = recalls.filter((F.col("company") != "") & F.col("recall_date").isNotNull()).select("company", "source_url", "recall_date")
    order = [F.col("recall_date"), F.col("source_url")]

    def add(rows: DataFrame, keys: list[str]) -> DataFrame:
        earlier = lambda n: F.lag("recall_date", n).over(series_order(keys, order))
        return rows.withColumns({
            "previous_date": earlier(1),
            "days_since_previous": F.datediff("recall_date", earlier(1)),
            "days_for_last_five": F.datediff("recall_date", earlier(4)),
        })

    return over_row_ranges(dated, ["company"], order, F.trunc("recall_date", "month"), 4, add)


def recall_landing_lag(facts: DataFrame) -> DataFrame:
    """How long after publication notices land: per publication month, the
    notices with a date and the fewest, mean and most days from the
    publication date to the landing day (UTC) of the latest landed copy."""
    landed_day = F.to_date(utc_wall_clock(F.col("landed_at")))
    dated = facts.select("recall_date", landed_day.alias("landed_day")).filter(F.col("recall_date").isNotNull())
    lag = F.datediff("landed_day", "recall_date")
    return dated.groupBy(F.trunc("recall_date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("notices"),
        F.min(lag).alias("min_lag_days"),
        F.round(F.avg(lag).cast("decimal(20,6)"), 2).cast("double").alias("avg_lag_days"),
        F.max(lag).alias("max_lag_days"),
    )


def recall_company_distinct_approx(recalls: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Notices and approximate distinct companies per publication year."""
    company = F.col("company")
    rows = recalls.filter(F.col("recall_date").isNotNull() & company.isNotNull() & (company != ""))
    return rows.groupBy(F.year("recall_date").alias("year")).agg(
        F.count(F.lit(1)).alias("notices"),
        F.approx_count_distinct(company, rsd).cast("bigint").alias("companies"),
    )


def recall_hazard_extract(recalls: DataFrame) -> DataFrame:
    """The stated problem and food safety hazard lines of each notice."""
    text = F.col("description")
    return recalls.select(
        "source_url", "recall_title",
        labelled_line(text, "Problem:").alias("problem"),
        labelled_line(text, "Food safety hazard:").alias("hazard"),
    )


def recall_title_split_audit(recalls: DataFrame) -> DataFrame:
    """Titles counted by how the company/product split worked."""
    company, product, title = F.col("company"), F.col("product_name"), F.col("recall_title")
    outcome = (
        F.when(title.isNull(), "null_title")
        .when((company == "") & (product == ""), "no_split")
        .when(product == "", "company_only")
        .when(company == "", "product_only")
        .otherwise("split")
    )
    return recalls.groupBy(outcome.alias("outcome")).agg(
        F.count(F.lit(1)).alias("titles"),
        F.count_if(title.contains(EM_DASH)).alias("em_dash"),
        F.count_if(title.rlike(r"^\s")).alias("leading_space"),
    )


def recall_file_quarantine(files: DataFrame) -> DataFrame:
    """Landed files that yield no record, with the first reason that applies;
    manifests ('_' names) are not listed."""
    name = basename(F.col("path"))
    record = parse_record(F.col("content"))
    reason = (
        F.when(~name.endswith(".json"), "not_json_name")
        .when(record.isNull(), "malformed")
        .when(record["url"].isNull(), "missing_url")
    )
    listed = files.filter(~name.startswith("_"))
    return listed.select("path", "length", reason.alias("reason")).filter(F.col("reason").isNotNull())


def crawl_manifest_check(files: DataFrame) -> DataFrame:
    """Per crawl folder, the notices and errors that its manifest reports
    against the notice files that are there. ``missing`` is negative when more
    files landed than were reported."""
    path, name, content = F.col("path"), basename(F.col("path")), F.col("content")
    manifest = F.when((name == MANIFEST_NAME) & parse_record(content).isNotNull(), F.try_parse_json(content))

    def reported(field: str) -> Column:
        value = F.try_variant_get(manifest, f"$.{field}", "variant")
        return F.max(F.when(F.schema_of_variant(value) == "BIGINT", F.try_variant_get(manifest, f"$.{field}", "bigint")))

    notice = is_record_name(path)
    folder = F.substring(path, F.lit(1), F.greatest(F.length(path) - F.length(name) - 1, F.lit(0)))
    return files.groupBy(folder.alias("folder")).agg(
        reported("total_recalls").alias("reported"),
        F.count_if(notice).alias("landed"),
        reported("errors").alias("reported_errors"),
        F.count_if(notice & parse_record(content)["error"].isNotNull()).alias("landed_errors"),
    ).select("folder", "reported", "landed", (F.col("reported") - F.col("landed")).alias("missing"), "reported_errors", "landed_errors")


# ---------------------------------------------------------------- jobs over a table folder

def recall_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return raw_table(spark, tables_dir, "recall_files")


def bronze_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return recall_bronze(recall_files(spark, tables_dir))


def latest_recalls_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Date, company and states of each notice, one row per url."""
    return latest_recall_facts(bronze_from_tables(spark, tables_dir))


def recall_bronze_ingest_job(spark: SparkSession, tables_dir: str, store: TableStore | None = None) -> DataFrame:
    store = store or TableStore.for_job(spark, "recall_bronze_ingest")
    bronze = bronze_from_tables(spark, tables_dir).select(*BRONZE_COLUMNS)
    return store.save(bronze, "recall_bronze", BRONZE_COMMENT, BRONZE_RULES, dataset="recall_bronze_ingest")


def save_recalls(store: TableStore, bronze: DataFrame) -> DataFrame:
    return store.save(food_recalls(bronze), "food_recalls", RECALLS_COMMENT, RECALL_RULES)


def food_recalls_job(spark: SparkSession, tables_dir: str, store: TableStore | None = None) -> DataFrame:
    """Store the silver recall notices, counting their rule."""
    store = store or TableStore.for_job(spark, "food_recalls")
    return save_recalls(store, bronze_from_tables(spark, tables_dir))


def recall_latest_notice_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return recall_latest_notice(bronze_from_tables(spark, tables_dir))


def recall_notice_changes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return recall_notice_changes(bronze_from_tables(spark, tables_dir))


def recall_state_tags_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return recall_state_tags(food_recalls(bronze_from_tables(spark, tables_dir)))


def recalls_by_month_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return recalls_by_month(latest_recalls_from_tables(spark, tables_dir))


def recalls_by_state_month_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return recalls_by_state_month(recall_state_tags(latest_recalls_from_tables(spark, tables_dir)))


def recall_company_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return recall_company_counts(latest_recalls_from_tables(spark, tables_dir))


def recall_company_pace_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return recall_company_pace(latest_recalls_from_tables(spark, tables_dir))


def recall_landing_lag_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return recall_landing_lag(latest_recalls_from_tables(spark, tables_dir))


def recall_company_distinct_approx_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return recall_company_distinct_approx(food_recalls(bronze_from_tables(spark, tables_dir)))


def recall_hazard_extract_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return recall_hazard_extract(food_recalls(bronze_from_tables(spark, tables_dir)))


def recall_title_split_audit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return recall_title_split_audit(food_recalls(bronze_from_tables(spark, tables_dir)))


def recall_file_quarantine_job(spark: SparkSession, tables_dir: str, store: TableStore | None = None) -> DataFrame:
    store = store or TableStore.for_job(spark, "recall_file_quarantine")
    return store.save(
        recall_file_quarantine(recall_files(spark, tables_dir)),
        "recall_file_quarantine", "Landed recall files that yield no usable record, with the reason",
    )


def crawl_manifest_check_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return crawl_manifest_check(recall_files(spark, tables_dir))
