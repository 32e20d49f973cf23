"""Session-level helpers: shared work folders and table access.

Jobs that write intermediate or output datasets put them under the shared folder the
cluster names in ``spark.checkpoint.dir``.  When a session leaves that setting unset
(a local session, a test), a folder beside the session's warehouse is used instead and
registered as the checkpoint folder, so ``DataFrame.checkpoint()`` works as well.  On a
cluster that folder may be local to one machine, so the setting is required there.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder for job output: ``spark.checkpoint.dir``, set from the warehouse if unset."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if master != "local" and not master.startswith("local["):
            raise ValueError("set spark.checkpoint.dir to a folder that all machines of the cluster share")
        warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        root = f"{warehouse}/_strata_checkpoints"
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, job: str) -> str:
    """A fresh, unique folder under the shared root for one run of ``job``."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{shared_root(spark)}/strata/{job}/{stamp}-{uuid.uuid4().hex[:10]}"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")

