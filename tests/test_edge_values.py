"""Inputs at the edges of what the tables may hold, with results written by hand."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from larder.functions.numbers import exact_mean, exact_sum, pct_change, to_measure
from larder.functions.periods import is_valid_month
from larder.functions.text import labelled_line, title_company, title_product
from larder.operators.html import page_detail, page_links
from larder.plans.retail import OBSERVATION_KEY
from larder.sources.records import parse_record
from larder.streaming.merge import ReleaseMerge


def one(spark, column):
    return spark.range(1).select(column).first()[0]


@pytest.mark.parametrize("values, total, mean", [([1.0, 1e19], 1e19, 5e18), ([1.0049999999], 1.0049999999, 1.0), ([0.1, 0.2], 0.3, 0.15), ([None], None, None)])
def test_no_value_is_dropped_or_cut(spark, values, total, mean):
    rows = spark.createDataFrame([(v,) for v in values], "v double")
    assert tuple(rows.select(exact_sum(F.col("v")), exact_mean(F.col("v"))).first()) == (total, mean)


def test_change_is_rounded_from_the_whole_value(spark):
    assert one(spark, pct_change(F.lit(100.0049999999), F.lit(100.0))) == 0.0


@pytest.mark.parametrize("title, company, product", [
    ("Acme - ", "Acme", ""), (" - Figs", "", "Figs"), ("Acme - Figs\nlarge", "Acme", "Figs\nlarge"),
    ("-Figs", "", "Figs"), ("Acme – Figs - dried", "Acme", "Figs - dried"), ("Acme — Figs", "", ""), (None, None, None),
])
def test_titles_split_at_the_first_dash(spark, title, company, product):
    text = F.lit(title).cast("string")
    assert (one(spark, title_company(text)), one(spark, title_product(text))) == (company, product)


@pytest.mark.parametrize("content, url", [
    ('{"url":"a"}', "a"), (' {"url":"a"}\n', "a"), ('{"url":"a"} {"url":"b"}', None), ('{"url":"a"},{"url":"b"}', None), ('{"url":"a"} junk }', None), ("{", None),
])
def test_only_one_whole_json_object_is_a_record(spark, content, url):
    assert one(spark, parse_record(F.lit(content))["url"]) == url


def test_texts_end_where_they_end(spark):
    assert one(spark, is_valid_month(F.lit("2024-01\n"))) is False
    assert one(spark, to_measure(F.lit("5\n"))) is None
    assert one(spark, labelled_line(F.lit("Problem: Glass \nmore"), "Problem:")) == "Glass"


def test_unknown_marked_sections_hide_nothing():
    assert page_links("<a href=x>1</a><![foo bar]><a href=y>2</a>") == (["x", "y"], ["1", "2"])
    assert page_detail("<main>A<![foo bar]><p>B</p><time>2024-01-01</time></main>") == ("A\nB\n2024-01-01", "2024-01-01")


def test_merge_does_not_depend_on_batches(spark, tmp_path):
    columns = [*OBSERVATION_KEY, "OBS_VALUE", "OBS_STATUS", "source_file"]
    rows = [
        ("M1", "20", "20", "1", "M", period, str(value), None, f"file{n}", dt.datetime(2024, 1, n + 1))
        for n in range(4) for period, value in (("", n // 2), ("2024-01", 5), (f"202{n}-02", n))
    ]
    lines = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in columns) + ", landed_at timestamp")
    found = []
    for size in (1, 3, 50):
        merge = ReleaseMerge(spark, str(tmp_path / str(size)), OBSERVATION_KEY)
        merge.run(lines, releases_per_batch=size, max_batches=1)
        ReleaseMerge(spark, str(tmp_path / str(size)), OBSERVATION_KEY).run(lines, releases_per_batch=size)
        found.append(sorted(map(str, merge.current().collect())))
    assert found[0] == found[1] == found[2] and len(found[0]) == 6
    empty = merge.current().filter("TIME_PERIOD = ''").first()
    assert (empty.OBS_VALUE, empty.revisions) == ("1", 1)
