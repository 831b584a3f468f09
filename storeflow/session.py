"""Where jobs keep the files they write.

Jobs that write intermediate or published tables need a folder every
executor can reach. On a cluster that is the shared folder named by
``spark.checkpoint.dir``; the same folder backs ``DataFrame.checkpoint()``
when a long lineage has to be cut. A machine-local folder is used only when
the session runs in local mode and names no checkpoint folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """Return the session's shared checkpoint folder.

    Reads ``spark.checkpoint.dir`` (or the folder set on the SparkContext).
    When neither is set and the master is local, a private folder is created
    and registered; on a cluster a missing setting is an error, because a
    machine-local folder would not be visible to the executors.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    sc = spark.sparkContext
    if not root:
        root = sc.getCheckpointDir()
    if root:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    root = tempfile.mkdtemp(prefix="storeflow-")
    sc.setCheckpointDir(root)
    return root


def workspace(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the checkpoint root for one job run."""
    return f"{checkpoint_root(spark)}/storeflow/{name}-{uuid.uuid4().hex[:12]}"


def local_path(uri: str) -> str:
    """Strip a ``file:`` scheme so a path can be handed to a local library."""
    if uri.startswith("file://"):
        return uri[len("file://"):]
    if uri.startswith("file:"):
        return uri[len("file:"):]
    return uri


def checkpointed(df: DataFrame, name: str = "stage", **options) -> DataFrame:
    """``df`` computed once, written under the shared checkpoint folder and read back.

    ``options`` are those of Spark's Parquet writer, such as ``compression``.

    Cuts the lineage like ``DataFrame.checkpoint()``, but the plan runs a
    single time (a reliable RDD checkpoint computes its input twice unless
    it is cached first), and the stored copy survives lost executors.
    """
    path = workspace(df.sparkSession, name)
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.parquet(path)
