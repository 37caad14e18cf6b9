"""Fetching URLs as rows of a DataFrame.

Two transports give the same output columns (``status``, ``content``,
``error``): ``fetch_http`` requests each URL from the executors, the number
of partitions bounding concurrency; ``fetch_from_responses`` matches URLs to
a table of captured responses, for replays and tests. A failed request is a
row with an ``error``, never an exception.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _fetch_batches(url_col: str, timeout: float, as_text: bool, delay: float):
    def fetch(batches):
        import time
        import urllib.error
        import urllib.request

        for pdf in batches:
            fetched, status, ctype, content, error = [], [], [], [], []
            for url in pdf[url_col]:
                if delay:
                    time.sleep(delay)
                fetched.append(time.time_ns() // 1000)
                try:
                    with urllib.request.urlopen(url, timeout=timeout) as resp:
                        body = resp.read()
                        status.append(getattr(resp, "status", None) or 200)
                        ctype.append(resp.headers.get_content_type() if resp.headers else None)
                        content.append(body.decode("utf-8", "replace") if as_text else body)
                        error.append(None)
                except urllib.error.HTTPError as exc:
                    status.append(exc.code)
                    ctype.append(exc.headers.get_content_type() if exc.headers else None)
                    content.append(None)
                    error.append(f"HTTP {exc.code}: {exc.reason}")
                except Exception as exc:
                    status.append(None)
                    ctype.append(None)
                    content.append(None)
                    error.append(f"{type(exc).__name__}: {exc}")
            yield pdf.assign(
                fetched_at=pd.Series(fetched, dtype="int64"),
                status=pd.Series(status, dtype="Int32"),
                content_type=ctype, content=content, error=error,
            )

    return fetch


def in_lanes(df: DataFrame, url: str, host: str, per_host: int, partitions: int) -> DataFrame:
    """Deal URLs to ``partitions`` so that those of one host lie in at most
    ``per_host`` of them. A slow host holds up its own lanes only."""
    lane = F.pmod(F.xxhash64(url), F.lit(per_host))
    return df.repartition(partitions, F.col(host), lane)


def fetch_http(df: DataFrame, url: str = "url", timeout: float = 60.0, parallelism: int = 10,
               as_text: bool = True, delay: float = 0.0, host: str | None = None, per_host: int = 10) -> DataFrame:
    """Fetch every row's URL once (redirects followed, ``timeout`` seconds,
    optional ``delay`` seconds before each request). ``parallelism``
    partitions fetch at the same time across the cluster. With ``host``, a column
    that names each URL's host, a host's URLs are dealt to at most ``per_host`` of
    them (see ``in_lanes``), so that it never gets more requests at once. Adds
    ``fetched_at``, ``status``, ``content_type``, ``content`` and ``error``.
    Store the result before using it twice, because Spark may recompute a
    stage and requests are not idempotent."""
    payload = T.StringType() if as_text else T.BinaryType()
    schema = T.StructType(df.schema.fields + [
        T.StructField("fetched_at", T.LongType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("content_type", T.StringType()),
        T.StructField("content", payload),
        T.StructField("error", T.StringType()),
    ])
    dealt = df.repartition(parallelism) if host is None else in_lanes(df, url, host, per_host, parallelism)
    fetched = dealt.mapInPandas(_fetch_batches(url, timeout, as_text, delay), schema)
    return fetched.withColumn("fetched_at", F.timestamp_micros("fetched_at"))


def fetch_from_responses(df: DataFrame, responses: DataFrame, url: str = "url", body: str = "body") -> DataFrame:
    """Answer each row's URL from captured responses (``url``, ``status``,
    ``body``). No row: no response. Status other than 200 or a null body:
    a failed fetch with an error text."""
    answered = responses.select(
        F.col("url").alias("__url"), F.col("status").alias("status"), F.col(body).alias("content")
    )
    joined = df.join(answered, df[url] == answered["__url"], "left").drop("__url")
    error = (
        F.when(F.col("status").isNull(), F.lit("no response"))
        .when(F.col("status") != 200, F.concat(F.lit("HTTP "), F.col("status").cast("string")))
        .when(F.col("content").isNull(), F.lit("empty response"))
    )
    return joined.withColumn("error", error)
