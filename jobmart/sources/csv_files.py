"""CSV files: typed reads of header CSVs and exact-text CSV exports.

Reading follows the conventions of the landing files: a header row,
fields quoted with ``"`` and quotes doubled inside them, newlines allowed
inside quoted fields. Fields are read as text and converted by name; absent
columns come back all-null, and unparseable values become null instead of
failing the job. Integer columns accept float-formatted whole numbers such as
``12.0``.

Landing files change their layout over time, so ``read_csv_files`` groups files
by their header line and reads each group under its own column names.
``read_csv_text`` is for files or folders that all have one header.

Writing keeps text exact: leading and trailing spaces are not trimmed,
quotes are doubled, and zone-less timestamps are written as
``yyyy-MM-dd HH:mm:ss``.

A multi-line CSV file is read by one task, so large inputs should arrive as
many files.
"""

from __future__ import annotations

import csv
import re
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ByteType,
    DataType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
)

from jobmart import schemas
from jobmart.session import cut_lineage

# Field texts that a pandas-style reader treats as missing: the default
# ``na_values`` of pandas.read_csv, plus the empty field.
PANDAS_NULL_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)

# Only the empty field is missing: for files this library wrote itself.
EMPTY_IS_NULL = ("",)

NTZ_FORMAT = "yyyy-MM-dd HH:mm:ss"

_INTEGRAL = (ByteType, ShortType, IntegerType, LongType)


def convert_text(text: Column, dtype: DataType) -> Column:
    """Text to ``dtype``; text that does not parse gives null."""
    if isinstance(dtype, _INTEGRAL):
        # Through decimal, so '12.0' is 12 and ids beyond 2^53 stay exact.
        d = text.try_cast("decimal(38,6)")
        return F.when(d == F.floor(d), d).try_cast(dtype)
    if dtype.typeName() == "double" or dtype.typeName() == "float":
        v = text.try_cast(dtype)
        return F.when(~F.isnan(v), v)
    return text.try_cast(dtype)


def read_csv_text(spark: SparkSession, path: str) -> DataFrame:
    """Every field of a header CSV file or folder as text, under the header's names, which all its files share."""
    return _text_fields(spark.read, path)


def _text_fields(reader: DataFrameReader, path: str) -> DataFrame:
    return (
        reader.option("header", True)
        .option("multiLine", True)
        .option("escape", '"')
        .option("inferSchema", False)
        .option("mode", "PERMISSIVE")
        .csv(path)
    )


def conform(
    df: DataFrame, schema: StructType, null_tokens=PANDAS_NULL_TOKENS, keep: dict[str, Column] | None = None
) -> DataFrame:
    """Select ``schema``'s columns by name from text columns, converting types.

    A column missing from ``df`` comes back all-null; extra columns are
    dropped. ``keep`` adds columns by name.
    """
    present = set(df.columns)
    cols = []
    for f in schema.fields:
        if f.name in present:
            raw = F.col(f"`{f.name}`")
            text = F.when(~raw.isin(list(null_tokens)), raw) if null_tokens else raw
            cols.append(convert_text(text, f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return df.select(*cols, *[c.alias(name) for name, c in (keep or {}).items()])


def require_columns(df: DataFrame, names: list[str]) -> DataFrame:
    """Select ``names`` strictly: a missing column is an error."""
    missing = [n for n in names if n not in df.columns]
    if missing:
        raise ValueError(f"missing columns: {missing}")
    return df.select(*names)


def read_csv_typed(
    spark: SparkSession, path: str, schema: StructType, null_tokens=PANDAS_NULL_TOKENS
) -> DataFrame:
    """A header CSV file or folder read into ``schema`` by column name."""
    return conform(read_csv_text(spark, path), schema, null_tokens)


@dataclass(frozen=True)
class Layout:
    """Files that share a header line, by the path that Spark's ``_metadata`` gives them."""

    header: str
    paths: list[str]

    def columns(self) -> list[str]:
        """The header's names, each once: blank and repeated ones (in any case) get a place number."""
        names, seen = [], set()
        for place, name in enumerate(next(csv.reader([self.header.removeprefix("\ufeff")]), [])):
            if not name or name.lower() in seen:
                name = f"{name}__{place}"
            seen.add(name.lower())
            names.append(name)
        return names


def csv_layouts(files: DataFrameReader, folder: str, only: Iterable[str] | None = None) -> list[Layout]:
    """The layouts among the CSV files of ``folder``, or of those whose paths are in ``only``.

    A header is a file's first line. This reads the files' lines without parsing
    them; a split of a file gives at most one row. Files without a line have no layout.
    """
    path = F.col("_metadata.file_path")
    starts = files.text(folder).where(F.col("_metadata.file_block_start") == 0)
    if only is not None:
        starts = starts.where(path.isin(list(only)))
    # One task reads the start of a file from top to bottom, so the first value it meets is the first line.
    headers = starts.groupBy(path.alias("path")).agg(F.first("value").alias("header"))
    groups = headers.groupBy("header").agg(F.sort_array(F.collect_list("path")).alias("paths"))
    return [Layout(*row) for row in groups.orderBy("header").collect()]


def path_below(folder: str, path: Column | None = None) -> Column:
    """A ``_metadata`` path, by default that of a row's file, without escapes and relative to ``folder``."""
    root = F.lit("/" + re.sub(r"^[A-Za-z][\w.+-]*:(//[^/]*)?", "", folder).strip("/") + "/")
    escaped = F.col("_metadata.file_path") if path is None else path
    path = F.url_decode(F.replace(escaped, F.lit("+"), F.lit("%2B")))
    place = F.instr(path, root)
    return F.when(place > 0, F.substr(path, place + F.length(root))).otherwise(path)


def read_csv_files(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    name: str = "*.csv",
    null_tokens=PANDAS_NULL_TOKENS,
    keep: dict[str, Column] | None = None,
    only: Iterable[str] | None = None,
) -> DataFrame:
    """Records of all CSV files called ``name`` (a pattern) at any depth, each file read by its own header.

    Every value stands in the column that its file's header names. Columns that
    a file lacks are null in its rows; columns not in ``schema`` are ignored.
    ``keep`` adds columns, which may use ``_metadata``. ``only`` limits the read
    to files with these ``_metadata`` paths. Files with one layout are one scan.
    """
    files = spark.read.option("recursiveFileLookup", True).option("pathGlobFilter", name)
    layouts = csv_layouts(files, folder, only)
    found = None
    for layout in layouts:
        fields = StructType([StructField(x, StringType()) for x in layout.columns()])
        rows = _text_fields(files.schema(fields), folder)
        if only is not None or len(layouts) > 1:
            rows = rows.where(F.col("_metadata.file_path").isin(layout.paths))
        typed = conform(rows, schema, null_tokens, keep)
        found = typed if found is None else found.unionByName(typed)
    if found is None:
        empty = StructType([*schema.fields, *(StructField(x, StringType()) for x in keep or {})])
        found = spark.createDataFrame([], empty)
    return found


def read_csv_landing(
    spark: SparkSession,
    folder: str,
    name: str = "postings.csv",
    only: Iterable[str] | None = None,
    arrival: Column | None = None,
) -> DataFrame:
    """Posting lines of all landing files called ``name`` (a pattern) at any depth under ``folder``.

    ``src_file`` is a file's path below ``folder`` and ``src_row`` grows with the
    lines of a file, which one task reads from top to bottom. All lines count as
    arriving now, so their source order is that of paths, then lines, unless
    ``arrival`` gives another time. The lines are written to the shared folder at
    once, as another scan might number them anew. ``only`` is as in ``read_csv_files``.
    """
    places = ("src_file", "src_row", "ingested_at")
    given = StructType([f for f in schemas.POSTINGS_RAW.fields if f.name not in places])
    arrived = F.current_timestamp() if arrival is None else arrival
    keep = {"src_file": path_below(folder), "ingested_at": arrived}
    lines = read_csv_files(spark, folder, given, name, keep=keep, only=only)
    numbered = lines.withColumn("src_row", F.monotonically_increasing_id())
    return cut_lineage(numbered.select([F.col(f.name).cast(f.dataType) for f in schemas.POSTINGS_RAW.fields]))


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as a header CSV folder at ``path``, replacing an earlier export."""
    (
        df.write.mode("overwrite")
        .option("header", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("timestampNTZFormat", NTZ_FORMAT)
        .option("dateFormat", "yyyy-MM-dd")
        .csv(path)
    )
