"""Sinks: keyed upserts, group replacement and per-document file output.

Plain Parquet has no MERGE, so an upsert is written as a DataFrame plan
(anti join plus union) and materialised by rewriting only the partitions the
update touches.  The merged partitions are first staged under the session's
checkpoint folder and only then swapped in, so a lost executor or a failed
job never leaves a half-written table behind.
"""

from __future__ import annotations

import os
import shutil
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coinfold.session import materialize, work_path


def upsert(stored: DataFrame, updates: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of ``stored`` whose key is absent from ``updates``, plus all updates.

    A stored row whose key the update carries is replaced whole, NULLs
    included; other stored rows stay and new keys are added.  Applying the
    same update twice gives the same table.  ``updates`` must be unique on
    ``keys``.
    """
    kept = stored.join(updates.select(*keys), on=keys, how="left_anti")
    return kept.unionByName(updates.select(*stored.columns), allowMissingColumns=False)


def replace_groups(stored: DataFrame, updates: DataFrame, group_keys: list[str]) -> DataFrame:
    """Replace every stored row of a group the update carries (delete, then insert)."""
    kept = stored.join(updates.select(*group_keys).distinct(), on=group_keys, how="left_anti")
    return kept.unionByName(updates.select(*stored.columns))


def _is_local(path: str) -> bool:
    return "://" not in path or path.startswith("file:")


def write_partitioned_upsert(spark: SparkSession, updates: DataFrame, table_dir: str,
                             keys: list[str], partition_col: str,
                             replace_groups_of: list[str] | None = None) -> DataFrame:
    """Upsert ``updates`` into the Parquet table at ``table_dir``.

    Only partitions (values of ``partition_col``) present in the update are
    read, merged and rewritten; the merge is staged in a fresh folder under
    the checkpoint root and then written with dynamic partition overwrite.
    With ``replace_groups_of`` every stored row of a group the update
    carries is replaced (a rerun of a group replaces all its rows) instead
    of matching row keys.  Returns the table as read back.
    """
    if table_exists(spark, table_dir):
        updates = materialize(updates)
        stored = spark.read.parquet(table_dir)
        touched = updates.select(partition_col).distinct()
        stored_touched = stored.join(touched, partition_col, "left_semi")
        if replace_groups_of:
            merged = replace_groups(stored_touched, updates.select(*stored.columns),
                                    replace_groups_of)
        else:
            merged = upsert(stored_touched, updates.select(*stored.columns), keys)
    else:
        merged = updates
    stage = work_path(spark, "upsert-stage")
    # A small partition gets one writer and one file, a large one several.
    (merged.hint("rebalance", F.col(partition_col)).write.mode("overwrite").partitionBy(partition_col)
     .parquet(stage))
    (spark.read.parquet(stage).write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_col).parquet(table_dir))
    if _is_local(stage):
        shutil.rmtree(stage.replace("file:", ""), ignore_errors=True)
    return spark.read.parquet(table_dir)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, in any store that Spark can reach."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    store = target.getFileSystem(spark._jsc.hadoopConfiguration())
    return bool(store.exists(target) and store.getFileStatus(target).isDirectory())


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether a table was written at ``path``: a folder with something but hidden files."""
    if not is_folder(spark, path):
        return False
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = target.getFileSystem(spark._jsc.hadoopConfiguration()).listStatus(target)
    return any(not f.getPath().getName().startswith(("_", ".")) for f in files)


def write_documents(docs: DataFrame, root: str, folder_col: str, name_col: str,
                    body_col: str) -> None:
    """Write one text file per row at ``root/<folder>/<name>``.

    Files are written from the executors with the Arrow file system layer, so
    the data never passes through the driver.  Names are deterministic, so a
    retried task rewrites the same files.
    """
    schema = "written long"

    def _write(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyarrow import fs as pafs

        filesystem, base = pafs.FileSystem.from_uri(root if "://" in root else
                                                    "file://" + os.path.abspath(root))
        made: set[str] = set()
        for pdf in batches:
            n = 0
            for folder, name, body in zip(pdf[folder_col], pdf[name_col], pdf[body_col]):
                d = f"{base}/{folder}"
                if d not in made:
                    filesystem.create_dir(d, recursive=True)
                    made.add(d)
                with filesystem.open_output_stream(f"{d}/{name}") as out:
                    out.write(body.encode("utf-8"))
                n += 1
            yield pd.DataFrame({"written": [n]})

    (docs.select(F.col(folder_col).cast("string").alias(folder_col), name_col, body_col)
         .mapInPandas(_write, schema).agg(F.sum("written")).collect())


