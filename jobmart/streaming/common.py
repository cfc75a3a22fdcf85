"""Stream sources, the foreachBatch runner and batch-partitioned state tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from jobmart import schemas
from jobmart.session import read_parquet_if_present
from jobmart.sources.tables import table_path

BATCH_COLUMN = "batch_id"
MONITOR_INTERVAL = "10 seconds"


def table_pattern(root: str, name: str) -> str:
    """A path pattern for one table of an input folder, stored as a file or as a folder of part files.

    Streams refuse the plain path of a single file and take a pattern for either.
    """
    path = table_path(root, name)
    return f"{path[:-1]}[{path[-1]}]"


def file_stream(
    spark: SparkSession, folder: str, schema: StructType, max_files_per_trigger: int | None = None
) -> DataFrame:
    """All Parquet files landing under ``folder`` (at any depth) as a stream with a declared schema."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def new_files(spark: SparkSession, folder: str, name: str = "*", max_files_per_trigger: int | None = None) -> DataFrame:
    """Files called ``name`` (a pattern) as they land under ``folder``, by time of arrival: (path, arrived).

    ``path`` is as in ``_metadata.file_path``. Contents are not read. A file that is
    delivered again under its name is not new.
    """
    schema = "path string, modificationTime timestamp, length long, content binary"
    reader = spark.readStream.format("binaryFile").schema(schema).option("recursiveFileLookup", "true")
    reader = reader.option("pathGlobFilter", name).option("maxFileAge", "3650d")  # late files count too
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    found = reader.load(folder)
    return found.select(F.col("_metadata.file_path").alias("path"), F.col("modificationTime").alias("arrived"))


def postings_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    return file_stream(spark, folder, schemas.POSTINGS_RAW, max_files_per_trigger)


def run_foreach_batch(
    stream: DataFrame,
    process: Callable[[DataFrame, int], None],
    checkpoint: str,
    trigger: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start ``process(batch, batch_id)`` over ``stream``.

    ``trigger=None`` processes what is available and stops; otherwise it is a
    processing-time interval such as '10 seconds'.
    """
    writer = (
        stream.writeStream.foreachBatch(process)
        .outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if trigger is None else writer.trigger(processingTime=trigger)
    return writer.start()


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an available-now query and surface its failure, if any."""
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise err


def read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    return read_parquet_if_present(spark, path)


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Replace batch ``batch_id``'s partition of the table at ``path``."""
    df.write.mode("overwrite").parquet(f"{path}/{BATCH_COLUMN}={batch_id}")
