"""Where jobs keep their working files.

Jobs that must cut lineage, keep streaming checkpoints, archive pages or
publish versioned tables write under the cluster's shared checkpoint folder
(``spark.checkpoint.dir``), read from the session.  Only a local session with
no folder configured gets a fresh private folder of its own.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set up for a local session when unset."""
    try:
        sc = spark.sparkContext
    except Exception:
        sc = None
    root = (sc.getCheckpointDir() if sc is not None else None) or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    master = sc.master if sc is not None else spark.conf.get("spark.master", "")
    if sc is None or not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="dalens-checkpoints-"))
    return sc.getCheckpointDir().rstrip("/")


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/{purpose}/{uuid.uuid4().hex}"


def lasting_folder(spark: SparkSession, purpose: str, source: str) -> str:
    """A folder that stays the same for one purpose and one source of data, so that jobs can resume.

    It lies in the configured ``spark.checkpoint.dir`` itself, which outlives the session.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    root = configured.rstrip("/") if configured else checkpoint_root(spark)
    return f"{root}/{purpose}/{hashlib.sha256(source.rstrip('/').encode()).hexdigest()[:16]}"


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once as Parquet under the checkpoint root and read it back.

    Cuts the lineage (a lost executor re-reads the written files rather than
    recomputing the plan) and computes the plan only once, which a reliable
    ``checkpoint()`` does not guarantee.
    """
    path = scratch_folder(df.sparkSession, purpose)
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def read_if_present(spark: SparkSession, path: str, text_columns: list[str] | None = None) -> DataFrame | None:
    """The Parquet table at ``path``, or None when nothing was written there yet.

    Only a missing path counts as "nothing"; an unreadable table fails.  Partition
    columns named in ``text_columns`` stay text even if all their values look like numbers.
    """
    try:
        found = spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise
    schema = T.StructType([T.StructField(f.name, T.StringType()) if f.name in (text_columns or []) else f for f in found.schema])
    return spark.read.schema(schema).parquet(path)
