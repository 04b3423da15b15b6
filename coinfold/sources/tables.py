"""Readers for the landed tables, always with their explicit schema."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from coinfold.schemas import TABLE_SCHEMAS


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under ``root`` (a folder of ``<name>.parquet``)."""
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one landed table with its fixed schema.

    Column selection and filters applied later are pushed into the Parquet
    scan by the optimizer, so callers never need to pre-select columns here.
    """
    schema = TABLE_SCHEMAS[name]
    return spark.read.schema(schema).parquet(table_path(root, name))
