"""Loading the publisher's monthly and quarterly CSV files into bronze."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.plans import cpi, retail
from larder.sources.observations import CPI_COLUMNS, RETAIL_COLUMNS, read_sdmx_csv
from larder.sources.tables import TableStore


def load_observation_files(store: TableStore, retail_files: str, cpi_files: str, received: DataFrame | None = None) -> DataFrame:
    """Read both feeds' CSV files and store ``retail_bronze`` and
    ``cpi_bronze``, counting their rules. ``received`` is the log of delivered
    files (see ``read_sdmx_csv``). Returns the current line of each observation
    of both feeds."""
    monthly = store.save(
        retail.retail_bronze(read_sdmx_csv(store.spark, retail_files, RETAIL_COLUMNS, received)),
        "retail_bronze", retail.BRONZE_COMMENT, retail.BRONZE_RULES,
    )
    quarterly = store.save(
        cpi.cpi_bronze(read_sdmx_csv(store.spark, cpi_files, CPI_COLUMNS, received)), "cpi_bronze", cpi.BRONZE_COMMENT, cpi.BRONZE_RULES
    )
    shared = ["REGION", "TIME_PERIOD", "OBS_VALUE", "source_file", "landed_at"]
    return monthly.select(F.lit("retail").alias("feed"), F.col("INDUSTRY").alias("category"), *shared).unionByName(
        quarterly.select(F.lit("cpi").alias("feed"), F.col("INDEX").alias("category"), *shared)
    )
