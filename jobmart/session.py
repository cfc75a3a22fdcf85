"""Session helpers: the shared work folder and lineage cuts.

Jobs that write intermediate tables, stream checkpoints or exports put them
under the folder that the cluster names in ``spark.checkpoint.dir``, so every
executor and a restarted driver can reach them. Each run takes a fresh,
uniquely named subfolder; nothing here deletes anything.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


class WorkDirUnset(RuntimeError):
    """Raised when the session names no shared checkpoint folder."""


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``."""
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        try:
            path = spark.sparkContext.getCheckpointDir()
        except Exception:
            path = None
    if not path:
        raise WorkDirUnset(
            "set spark.checkpoint.dir to a folder every executor can reach"
        )
    return path.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared work folder, unique to this call."""
    return f"{shared_dir(spark)}/jobmart/{name}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Write ``df`` as a Parquet table in the shared folder and return a plan that reads it.

    The written table survives the loss of executors (unlike a local
    checkpoint), costs one job (an RDD checkpoint computes its input twice
    unless cached), and gives the optimizer real file sizes for later join
    decisions.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, "stage")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def is_missing_path(err: AnalysisException) -> bool:
    return err.getCondition() == "PATH_NOT_FOUND"


def read_parquet_if_present(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame | None:
    """The Parquet table at ``path``, or None when nothing is there yet.

    Any other failure (a corrupt file, a schema that does not fit) is raised,
    so a damaged table is never mistaken for an empty one.
    """
    reader = spark.read.schema(schema) if schema is not None else spark.read
    try:
        return reader.parquet(path)
    except AnalysisException as err:
        if is_missing_path(err):
            return None
        raise
