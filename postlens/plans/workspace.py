"""Where jobs put intermediate and side outputs.

Everything goes under the cluster's shared checkpoint folder
(``spark.checkpoint.dir``), never a machine-local temporary folder, so files
survive the loss of any executor and every node sees them.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder.

    Where none is set, a session that runs on one machine gets a new temporary
    folder; on a cluster this raises, since executors could not share one.
    """
    root = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local") or master.startswith("local-cluster"):
            raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
        root = tempfile.mkdtemp(prefix="postlens-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def materialise(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared folder and read back.

    Unlike ``checkpoint()`` this computes the rows only once, and unlike a cache
    it survives lost executors.
    """
    path = fresh_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, not yet existing folder path for one run's output named ``name``."""
    return f"{checkpoint_root(spark)}/postlens/{name}-{uuid.uuid4().hex[:12]}"


def fresh_table_name(name: str, database: str = "default") -> str:
    """A new qualified table name ``database.name_<random>``."""
    return f"{database}.{name}_{uuid.uuid4().hex[:12]}"
