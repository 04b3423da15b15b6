"""Session helpers: building a local session and finding the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "coinfold") -> SparkSession:
    """Create (or reuse) a session with the settings the jobs are written for.

    AQE stays on so shuffle partition counts and skewed joins are re-planned
    at run time; the UI is off because jobs run unattended.
    """
    spark = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    On a cluster that setting points at storage every executor and a restarted
    driver can reach; jobs keep checkpoints, staging copies and stream state
    under it.  A local session may leave it unset and then gets a fresh local
    folder; on a cluster that is an error, as executors would not share it.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        current = sc.getCheckpointDir()
        if current:
            root = os.path.dirname(current.rstrip("/"))
        elif sc.master.startswith("local[") or sc.master == "local":
            root = tempfile.mkdtemp(prefix="coinfold-ckpt-")
        else:
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    if root.startswith("file:"):
        root = root[len("file:"):]
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root


def work_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the checkpoint root for one job's output."""
    return os.path.join(checkpoint_root(spark), "coinfold", f"{name}-{uuid.uuid4().hex[:12]}")


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (once per Spark context).

    Grouped-map and pandas UDF functions refer to this package's modules, so
    executors need it on their path.  The driver zips the package and registers it
    with ``addPyFile``, which sends it to every executor, also to later ones.
    """
    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    import shutil
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    target = tempfile.mkdtemp(prefix="coinfold-package-")
    archive = shutil.make_archive(os.path.join(target, "coinfold"), "zip",
                                  root_dir=os.path.dirname(pkg_dir), base_dir="coinfold")
    sc.addPyFile(archive)
    _SHIPPED.add(app)


def materialize(df):
    """Write ``df`` to the checkpoint folder and continue from the written copy.

    Used at stage boundaries of multi-step jobs (selected features, fitted
    models, labelled rows): later steps read the small written result
    instead of replaying the whole lineage, and a lost executor costs only
    the current stage.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
