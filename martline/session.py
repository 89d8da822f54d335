"""Where jobs put intermediate and output data.

Jobs never invent machine-local paths: every scratch location lives under the
shared folder the cluster names in `spark.checkpoint.dir`. Only a local-mode
session without that setting (a laptop or a unit test) gets a fresh temporary
folder, which then also becomes its checkpoint directory.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and scratch tables of this session."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="run-")
        spark.sparkContext.setCheckpointDir(root)
    elif spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the shared root for one run of `name`."""
    safe = re.sub(r"[^A-Za-z0-9_]+", "_", name)
    return f"{shared_root(spark)}/martline/{safe}-{uuid.uuid4().hex[:12]}"


def fresh_database(spark: SparkSession, name: str) -> str:
    """Create a new catalog database stored in its own scratch folder; returns its name."""
    safe = re.sub(r"[^A-Za-z0-9_]+", "_", name).lower()
    db = f"{safe}_{uuid.uuid4().hex[:10]}"
    spark.sql(f"CREATE DATABASE {db} LOCATION '{work_dir(spark, db)}'")
    return db


def materialize(df: DataFrame) -> DataFrame:
    """Cut lineage by writing `df` to the shared checkpoint folder (reliable, not local)."""
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)


def load(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One table of a folder of Parquet tables, `<root>/<name>.parquet`."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")
