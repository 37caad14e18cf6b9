"""Datasets and analyses. Each module offers functions of DataFrames (the
logic) and ``*_job(spark, tables_dir)`` functions that read the raw tables
from a folder and run the logic end to end."""
