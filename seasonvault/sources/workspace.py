"""Where jobs put their layers when the caller names no folder.

On a cluster the shared folder is the one the session names as its checkpoint
directory (``spark.checkpoint.dir`` or ``SparkContext.setCheckpointDir``), so
every executor can reach what a job writes. Only when the session names none
and runs on one machine (a ``local`` master, as in tests) is a fresh local folder
created and registered as the checkpoint directory. Executors of a cluster do not
share local folders, so there a session without one is refused.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from seasonvault.sources.layers import Lake


def shared_folder(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; on one machine, a fresh local one if unset.

    Raises RuntimeError for a cluster session that names no ``spark.checkpoint.dir``.
    """
    try:
        sc = spark.sparkContext
    except Exception:
        sc = None
    if sc is not None:
        current = sc.getCheckpointDir()
        if current:
            return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured
    if sc is None or not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach; jobs write there"
        )
    local = tempfile.mkdtemp(prefix="seasonvault-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir() or local


def fresh_lake(spark: SparkSession, name: str = "lake") -> Lake:
    """A new, empty lake root inside the session's shared folder."""
    return Lake(f"{shared_folder(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}")


def settled(df: DataFrame, name: str = "step") -> DataFrame:
    """``df`` written once to the session's shared folder and read back.

    The result no longer depends on what computed it, so several jobs can read it and
    a lost executor costs one file read instead of a recomputation.
    """
    spark = df.sparkSession
    path = f"{shared_folder(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
