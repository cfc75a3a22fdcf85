"""The warehouse: Parquet tables loaded insert-only, with an audit log.

Layout under one folder::

    DimCompany/  DimSalaries/  DimDates/  FactJobPostings/  ETLLog/
    FactLineage/  FactKeys/  LandingFiles/  LoadJournal/  TableFolders/

A load builds the star from the inputs and inserts only what is new: facts
whose job_id is not stored, companies that are not stored, and the salary and
date rows of the new facts. Surrogate keys continue above those of earlier
loads. New rows are staged in the shared work folder and checked first; on a
violation nothing is written. Checks and key numbering read the new rows and
the stored companies they refer to, never whole stored tables. The jobs that are
stored are looked up in FactKeys, which keeps a folder per range of job_id: a load
reads only the ranges that its jobs fall in.

Loads leave files of their own. ``compact`` merges a table's files into a new
folder and then names that folder in TableFolders. Whoever reads meanwhile still
finds all rows in the old one, which stays until somebody removes it; later loads
append to the new one.

A staged load is entered in the journal before its first append, with its audit
entries, and marked as done after its last. When a load stopped in between,
the next one first appends what is missing of it, so tables, landing files and
audit entries end up as if it had never stopped. Staged rows must be kept until
their load is done.

One writer at a time is assumed; Parquet has no multi-table transaction.
"""

from __future__ import annotations

import datetime as dt
import logging
import time
import uuid
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from jobmart import schemas
from jobmart.functions import dates
from jobmart.operators.checks import foreign_key_violations, primary_key_violations
from jobmart.plans.star import (
    COMPANY_ATTRIBUTES,
    DATE_COLUMNS,
    SALARY_COLUMNS,
    STAR_CTES_SQL,
    Star,
)
from jobmart.session import cut_lineage, new_run_dir, read_parquet_if_present
from jobmart.sources import tables
from jobmart.sources.listing import list_files

log = logging.getLogger(__name__)

AUDIT_TABLE = "ETLLog"
LINEAGE_TABLE = "FactLineage"
JOURNAL_TABLE = "LoadJournal"
KEYS_TABLE = "FactKeys"
FILES_TABLE = "LandingFiles"
FOLDERS_TABLE = "TableFolders"
#: Tables beside the star.
OWN_TABLES = {
    AUDIT_TABLE: schemas.AUDIT_LOG,
    LINEAGE_TABLE: schemas.FACT_LINEAGE,
    JOURNAL_TABLE: schemas.LOAD_JOURNAL,
    KEYS_TABLE: schemas.FACT_KEYS,
    FILES_TABLE: schemas.LANDING_FILES,
    FOLDERS_TABLE: schemas.TABLE_FOLDERS,
}
#: Consecutive values of job_id that share a folder of FactKeys.
KEYS_PER_RANGE = 1_000_000
#: Merged files get about the first size; a table is merged when several files are below the second.
FILE_BYTES, SMALL_FILE_BYTES = 128 << 20, 32 << 20
AUDIT_ACTION = "INSERT"
AUDIT_TIME_FORMAT = "%Y-%m-%d %H:%M:%S"
DAILY_RUN_AT = "09:00"


class LoadRejected(RuntimeError):
    """The new rows break a key rule; nothing was written."""


def utc_clock() -> str:
    return dt.datetime.now(dt.timezone.utc).strftime(AUDIT_TIME_FORMAT)


def audit_description(n: F.Column, table: F.Column) -> F.Column:
    return F.format_string("Appended %d new rows into %s", n, table)


class Warehouse:
    """The warehouse tables under one folder.

    An instance remembers where its tables are; ``refresh`` looks again, which a
    reader needs only to see rows loaded after a table was merged.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._folders: dict[str, str] | None = None

    def refresh(self) -> "Warehouse":
        rows = read_parquet_if_present(self.spark, f"{self.path}/{FOLDERS_TABLE}", schemas.TABLE_FOLDERS)
        self._folders = {}
        if rows is not None:  # a row for each time that a table was written anew
            latest = rows.groupBy("table_name").agg(F.max_by("folder", "version").alias("folder"))
            self._folders = {r.table_name: r.folder for r in latest.collect()}
        return self

    def table_path(self, name: str) -> str:
        if self._folders is None:
            self.refresh()
        return f"{self.path}/{self._folders.get(name, name)}"

    def schema(self, name: str) -> StructType:
        return OWN_TABLES.get(name) or schemas.STAR_TABLES[name]

    def create_tables(self, audit_log: DataFrame | None = None) -> "Warehouse":
        """Create every missing table empty; an existing table is left as it is.

        ``audit_log`` seeds a new audit table with earlier entries.
        """
        for name in [*schemas.STAR_TABLES, AUDIT_TABLE, LINEAGE_TABLE, JOURNAL_TABLE]:
            rows = self.spark.createDataFrame([], self.schema(name))
            if name == AUDIT_TABLE and audit_log is not None:
                rows = conform(audit_log, self.schema(name))
            rows.write.mode("ignore").parquet(self.table_path(name))
        return self

    def read(self, name: str) -> DataFrame:
        """A stored table; a table not created yet reads as empty."""
        df = read_parquet_if_present(self.spark, self.table_path(name), self.schema(name))
        return df if df is not None else self.spark.createDataFrame([], self.schema(name))

    def star(self) -> dict[str, DataFrame]:
        """The stored fact and dimensions by table name."""
        return {name: self.read(name) for name in schemas.STAR_TABLES}

    def append(self, name: str, rows: DataFrame) -> None:
        self._write(name, rows, self.table_path(name))

    def _write(self, name: str, rows: DataFrame, path: str) -> None:
        rows = conform(rows, self.schema(name))
        if name == KEYS_TABLE:  # a file per range and load, unless a range is large
            rows.hint("rebalance", "key_range").write.mode("append").partitionBy("key_range").parquet(path)
        else:
            rows.write.mode("append").parquet(path)

    def replace(self, name: str, rows: DataFrame) -> None:
        """Write a table anew. Readers find the old rows until all new ones are there."""
        folder = f"{name}-{uuid.uuid4().hex[:12]}"
        self._write(name, rows, f"{self.path}/{folder}")
        version = self.read(FOLDERS_TABLE).select(F.max("version")).first()[0] or 0
        self.append(FOLDERS_TABLE, self.spark.createDataFrame([(version + 1, name, folder)], schemas.TABLE_FOLDERS))
        self.refresh()

    def key_folders(self) -> DataFrame:
        """FactKeys, made from the stored facts where a warehouse doesn't have it yet."""
        self.table_path(KEYS_TABLE)
        if KEYS_TABLE not in self._folders:
            self.replace(KEYS_TABLE, with_key_range(self.read("FactJobPostings").select("job_id").distinct()))
        return self.read(KEYS_TABLE)

    def stored_jobs(self, jobs: DataFrame) -> DataFrame:
        """The job_id of stored facts, from the ranges that those of ``jobs`` fall in only.

        The driver gets the number of each range, of which there are as many as folders.
        """
        keys = self.key_folders()
        ranges = with_key_range(jobs.select("job_id")).select("key_range").distinct().collect()
        return keys.where(F.col("key_range").isin([r.key_range for r in ranges])).select("job_id")

    def compact(self, names: Iterable[str] = (*schemas.STAR_TABLES, LINEAGE_TABLE)) -> dict[str, tuple[int, int]]:
        """Merge the small files of tables; return each table's number of files before and after.

        Afterwards at most one file of a table is small. The audit log stays as
        it is, as monitors follow its folder.
        """
        counts = {name: self._compact(name) for name in names}
        if any(after < before for before, after in counts.values()):
            self.key_folders()
            self.replace(KEYS_TABLE, self.read(KEYS_TABLE))
        return counts

    def _compact(self, name: str) -> tuple[int, int]:
        before, size, small = self._files(name)
        n_files, parts = before, max(1, size // FILE_BYTES)
        while small > 1:  # again if the rows took much less room in large files
            self.replace(name, self.read(name).repartition(parts))
            n_files, size, small = self._files(name)
            parts = max(1, min(parts // 2, size // FILE_BYTES))
        return before, n_files

    def _files(self, name: str) -> tuple[int, int, int]:
        """Number of data files, their bytes, and how many are small."""
        if read_parquet_if_present(self.spark, self.table_path(name), self.schema(name)) is None:
            return 0, 0, 0
        return tuple(
            list_files(self.spark, self.table_path(name))
            .agg(
                F.count(F.lit(1)),
                F.coalesce(F.sum("size_bytes"), F.lit(0)),
                F.count_if(F.col("size_bytes") < SMALL_FILE_BYTES),
            )
            .first()
        )


def with_key_range(jobs: DataFrame) -> DataFrame:
    return jobs.withColumn("key_range", F.floor(F.col("job_id") / F.lit(KEYS_PER_RANGE)).cast("bigint"))


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def star_rows(facts: DataFrame, companies: DataFrame, first_key: int) -> dict[str, DataFrame]:
    """The rows of a staged load by table name, in the order in which they are appended.

    ``facts`` are keyed fact rows (one per job, with ``row_key`` and the salary
    and listing attributes of that row); surrogate keys start after ``first_key``.
    """
    keyed = facts.withColumn("__key", F.col("row_key") + F.lit(first_key).cast("bigint"))
    parts = dates.listing_columns("listed_time")
    return {
        "DimCompany": companies,
        "DimSalaries": keyed.select(F.col("__key").alias("salary_id"), *SALARY_COLUMNS),
        "DimDates": keyed.select(F.col("__key").alias("date_id"), *[parts[c].alias(c) for c in DATE_COLUMNS]),
        LINEAGE_TABLE: keyed.select("job_id", "src_file"),
        KEYS_TABLE: with_key_range(keyed.select("job_id")),
        "FactJobPostings": keyed.withColumns({"salary_id": F.col("__key"), "date_id": F.col("__key")}),
    }


def violations(
    facts: DataFrame, companies: DataFrame, stored_companies: DataFrame, stored_repeats: bool = False
) -> DataFrame:
    """(rule, key_value, n_rows) where the new rows, with the stored companies they refer to, break a key.

    With ``stored_repeats`` a company that was stored several times before is no violation.
    """
    repeated = [
        rows.groupBy(F.col(key).alias("key_value")).agg(F.count(F.lit(1)).alias("n_rows")).where("n_rows > 1").select(
            F.lit(f"{key} repeats").alias("rule"), "key_value", "n_rows"
        )
        for rows, key in ((facts, "job_id"), (facts, "row_key"), (companies, "company_id"))
    ]
    referenced = facts.select("company_id").distinct()
    known = companies.select("company_id").unionByName(
        stored_companies.select("company_id").join(referenced, "company_id", "left_semi")
    )
    matches = known.groupBy("company_id").agg(F.count(F.lit(1)).alias("n_rows"))
    unresolved = (
        referenced.join(matches, "company_id", "left")
        .select(F.col("company_id").alias("key_value"), F.coalesce("n_rows", F.lit(0)).alias("n_rows"))
        .where("n_rows = 0" if stored_repeats else "n_rows != 1")
        .select(F.lit("company_id is not one company").alias("rule"), "key_value", "n_rows")
    )
    return repeated[0].unionByName(repeated[1]).unionByName(repeated[2]).unionByName(unresolved)


def audit_entries(facts: DataFrame, companies: DataFrame, existing: DataFrame, when: str, by_file: bool) -> DataFrame:
    """An INSERT entry per table that gains rows, in load order, ids after the stored maximum.

    With ``by_file`` each landing file has its own entries, in order of arrival.
    """
    file = ["ingested_at", "src_file"] if by_file else []
    count = F.count(F.lit(1)).cast("bigint").alias("rows_appended")
    with_fact = F.posexplode(F.array(*(F.lit(x) for x in schemas.STAR_TABLES if x != "DimCompany")))
    gained = (
        companies.groupBy(*file).agg(count).select(*file, F.lit(-1).alias("pos"), F.lit("DimCompany").alias("table_name"), "rows_appended")
    ).unionByName(facts.groupBy(*file).agg(count).select(*file, with_fact.alias("pos", "table_name"), "rows_appended"))
    start = F.lit(existing.select(F.max("id")).first()[0] or 0).cast("bigint")
    # Four rows for each landing file at most: numbering them in one task is bounded.
    place = F.row_number().over(Window.orderBy(*file, "pos"))
    return gained.where("rows_appended > 0").select(
        (start + place).alias("id"),
        F.lit(when).alias("timestamp"),
        "table_name",
        F.lit(AUDIT_ACTION).alias("action"),
        audit_description(F.col("rows_appended"), F.col("table_name")).alias("description"),
        "rows_appended",
    )


def append_staged(wh: Warehouse, path: str, first_key: int, again: bool = False) -> None:
    """Append a staged load to the warehouse; ``again`` leaves out what an earlier attempt has appended."""
    read = wh.spark.read.parquet
    rows = star_rows(read(f"{path}/facts"), read(f"{path}/companies"), first_key) | {AUDIT_TABLE: read(f"{path}/log")}
    files = read_parquet_if_present(wh.spark, f"{path}/files")
    if files is not None:
        rows[FILES_TABLE] = files
    keys = {AUDIT_TABLE: "id", LINEAGE_TABLE: "job_id", KEYS_TABLE: "job_id", FILES_TABLE: "src_file"} | schemas.PRIMARY_KEYS
    for name, new in rows.items():
        if again:
            new = cut_lineage(conform(new, wh.schema(name)).join(wh.read(name).select(keys[name]), keys[name], "left_anti"))
        wh.append(name, new)


def finish_interrupted(wh: Warehouse) -> int:
    """Complete the load that stopped between its appends, if any; return the highest surrogate key in use."""
    journal = wh.read(JOURNAL_TABLE)
    open_loads = journal.groupBy("path", "first_key", "top_key").agg(F.max("done").alias("done")).where("NOT done")
    for load in open_loads.collect():  # one at most, as each load starts here
        append_staged(wh, load.path, load.first_key, again=True)
        wh.append(JOURNAL_TABLE, wh.spark.createDataFrame([(load.path, load.first_key, load.top_key, True)], schemas.LOAD_JOURNAL))
    top = journal.select(F.max("top_key")).first()[0]
    if top is None:  # a warehouse that was filled before it had a journal; its facts may lack dimension rows
        used = [("DimSalaries", "salary_id"), ("DimDates", "date_id"), ("FactJobPostings", "salary_id"), ("FactJobPostings", "date_id")]
        top = max(wh.read(name).select(F.max(key)).first()[0] or 0 for name, key in used)
    return top


def gains_by_file(records: DataFrame, facts: DataFrame, companies: DataFrame) -> DataFrame:
    """LandingFiles rows: per file of ``records`` (src_file, n_records), the new facts and companies it gave."""
    found = records
    for rows, gain in ((facts, "jobs_appended"), (companies, "companies_appended")):
        found = found.join(rows.groupBy("src_file").agg(F.count(F.lit(1)).alias(gain)), "src_file", "left")
    return found.na.fill(0, ["jobs_appended", "companies_appended"])


def load_rows(
    facts: DataFrame,
    companies: DataFrame,
    wh: Warehouse,
    clock: Callable[[], str] = utc_clock,
    by_file: bool = False,
    records: DataFrame | None = None,
    stored_repeats: bool = False,
) -> dict[str, int]:
    """Insert what is new among ``facts`` and ``companies``, then log it.

    Returns rows appended per star table. Raises ``LoadRejected`` before any
    append when keys clash. ``records`` (src_file, n_records) lists the landing
    files of the load; each is reported once in LandingFiles, by the load that
    brings it first. ``stored_repeats`` is as in ``violations``.
    """
    spark, path = wh.spark, new_run_dir(wh.spark, "load")
    wh.refresh()
    first_key = finish_interrupted(wh)
    facts.drop(*COMPANY_ATTRIBUTES, "src_row").write.parquet(f"{path}/facts")
    found = spark.read.parquet(f"{path}/facts")
    stored = wh.stored_jobs(found)
    if not stored.isEmpty():  # else all facts are new, and staged already
        path = new_run_dir(spark, "load")
        found.join(stored, "job_id", "left_anti").write.parquet(f"{path}/facts")
    companies.join(wh.read("DimCompany"), "company_id", "left_anti").write.parquet(f"{path}/companies")
    new_facts, new_companies = spark.read.parquet(f"{path}/facts"), spark.read.parquet(f"{path}/companies")
    examples = violations(new_facts, new_companies, wh.read("DimCompany"), stored_repeats).limit(10).collect()
    if examples:
        raise LoadRejected(f"key violations, nothing written: {examples}")
    entries = audit_entries(new_facts, new_companies, wh.read(AUDIT_TABLE), clock(), by_file)
    entries.write.parquet(f"{path}/log")
    gained = spark.read.parquet(f"{path}/log").groupBy("table_name").agg(F.sum("rows_appended")).collect()
    counts = dict.fromkeys(schemas.STAR_TABLES, 0) | {name: n for name, n in gained}
    new_files = False
    if records is not None:
        reported = gains_by_file(records, new_facts, new_companies)
        reported.join(wh.read(FILES_TABLE).select("src_file"), "src_file", "left_anti").write.parquet(f"{path}/files")
        new_files = not spark.read.parquet(f"{path}/files").isEmpty()
    if gained or new_files:
        top_key = first_key + (new_facts.select(F.max("row_key")).first()[0] or 0)
        wh.append(JOURNAL_TABLE, spark.createDataFrame([(path, first_key, top_key, False)], schemas.LOAD_JOURNAL))
        append_staged(wh, path, first_key)
        wh.append(JOURNAL_TABLE, spark.createDataFrame([(path, first_key, top_key, True)], schemas.LOAD_JOURNAL))
    log.info("load appended %s", counts)
    return counts


def load_star(
    star: Star, wh: Warehouse, clock: Callable[[], str] = utc_clock, stored_repeats: bool = False
) -> DataFrame:
    """Load the star built from ``star``'s inputs. Returns (table_name, rows_appended)."""
    facts, companies = star.fact_rows(keyed=True), star.company_rows(keyed=False)
    counts = load_rows(facts, companies, wh, clock, stored_repeats=stored_repeats)
    return wh.spark.createDataFrame(
        [(name, int(n)) for name, n in counts.items()], "table_name string, rows_appended bigint"
    )


def next_run_at(now: dt.datetime, at: str = DAILY_RUN_AT) -> dt.datetime:
    """The first time of day ``at`` ('HH:MM', same zone as ``now``) strictly after ``now``."""
    hour, minute = (int(x) for x in at.split(":"))
    nxt = now.replace(hour=hour, minute=minute, second=0, microsecond=0)
    return nxt if nxt > now else nxt + dt.timedelta(days=1)


def run_daily(job: Callable[[], object], at: str = DAILY_RUN_AT, runs: int | None = None) -> None:
    """Run ``job`` every day at ``at`` (UTC, 'HH:MM'); ``runs`` bounds the number of runs."""
    done = 0
    while runs is None or done < runs:
        now = dt.datetime.now(dt.timezone.utc)
        time.sleep((next_run_at(now, at) - now).total_seconds())
        job()
        done += 1


def counts_by_file(lines: DataFrame) -> DataFrame:
    """Per job and landing file, the number of typed lines and the counts of the last one."""
    order = F.struct("src_row")
    return (
        lines.where(F.col("job_id").isNotNull())
        .groupBy("job_id", "ingested_at", "src_file")
        .agg(
            F.max_by(F.struct("views", "applies"), order).alias("last"),
            F.count(F.lit(1)).cast("bigint").alias("n_lines"),
        )
        .select("job_id", "ingested_at", "src_file", "last.views", "last.applies", "n_lines")
    )


def merge_counts(stored: DataFrame | None, lines: DataFrame) -> DataFrame:
    """Counts by job and file after merging typed lines: a file's lines replace what it gave before.

    A batch holds all lines of its files. Merging files one by one, in any
    order or again, gives the same table as merging them at once.
    """
    new = counts_by_file(lines)
    if stored is None:
        return new
    key = ["job_id", "src_file"]
    return stored.join(new.select(key), key, "left_anti").unionByName(new)


def latest_counts(by_file: DataFrame) -> DataFrame:
    """Each job's newest counts, its number of lines, and the files of its first and latest lines."""
    order = F.struct("ingested_at", "src_file")
    return by_file.groupBy("job_id").agg(
        F.max_by(F.struct("views", "applies"), order).alias("last"),
        F.sum("n_lines").alias("n_lines"),
        F.min_by("src_file", order).alias("first_src_file"),
        F.max_by("src_file", order).alias("last_src_file"),
    ).select("job_id", "last.views", "last.applies", "n_lines", "first_src_file", "last_src_file")


class VersionedTable:
    """A Parquet table kept as numbered versions, each in a folder of its own.

    Each upsert reads the newest version and writes the next one, so a reader
    never sees a half-written table and earlier versions stay readable. A
    version counts once it is in the list ``<path>/versions``, which follows
    its complete write; what a crashed write leaves is never read. One writer
    at a time is assumed.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _versions(self) -> DataFrame:
        listed = read_parquet_if_present(self.spark, f"{self.path}/versions", schemas.VERSIONS)
        return listed if listed is not None else self.spark.createDataFrame([], schemas.VERSIONS)

    def latest_version(self) -> int | None:
        return self._versions().select(F.max("version")).first()[0]

    def read(self, version: int | None = None) -> DataFrame | None:
        """A version, by default the newest; None while there is none."""
        listed = self._versions().where(F.lit(version).isNull() | (F.col("version") == F.lit(version)))
        found = listed.orderBy(F.desc("version")).first()
        return self.spark.read.parquet(f"{self.path}/{found.folder}") if found else None

    def write_next(self, rows: DataFrame) -> int:
        version, folder = (self.latest_version() or 0) + 1, f"rows-{uuid.uuid4().hex[:12]}"
        rows.write.parquet(f"{self.path}/{folder}")
        self.spark.createDataFrame([(version, folder)], schemas.VERSIONS).write.mode("append").parquet(f"{self.path}/versions")
        return version


def upsert_latest_counts(table: VersionedTable, lines: DataFrame) -> DataFrame:
    """Merge whole landing files of typed lines into ``table`` and return every job's latest counts."""
    return latest_counts(table.read(table.write_next(merge_counts(table.read(), lines))))


# -- registered jobs ------------------------------------------------------------------


def run_etl(spark: SparkSession, root: str) -> DataFrame:
    """Load the star built from the inputs into a new warehouse; report rows added."""
    wh = Warehouse(spark, new_run_dir(spark, "warehouse"))
    return load_star(Star.from_root(spark, root), wh)


def audit_log(spark: SparkSession, root: str) -> DataFrame:
    """Entries that a first load appends after the existing audit log's entries."""
    wh = Warehouse(spark, new_run_dir(spark, "warehouse"))
    wh.create_tables(audit_log=tables.read_etl_log(spark, root))
    before = wh.read(AUDIT_TABLE).select(F.max("id")).first()[0] or 0
    load_star(Star.from_root(spark, root), wh)
    return wh.read(AUDIT_TABLE).where(F.col("id") > F.lit(before))


def check_primary_key(spark: SparkSession, root: str) -> DataFrame:
    s = Star.from_root(spark, root).with_stored_keys()
    return primary_key_violations(
        {
            "DimCompany": (s.dim_company_distinct, "company_id"),
            "DimSalaries": (s.dim_salaries, "salary_id"),
            "DimDates": (s.dim_dates, "date_id"),
            "FactJobPostings": (s.fact, "job_id"),
        },
        rows=s.enriched.count(),  # no table has more than the joined rows
    )


def check_foreign_key(spark: SparkSession, root: str) -> DataFrame:
    s = Star.from_root(spark, root).with_stored_keys()
    return foreign_key_violations(
        s.fact,
        {
            "company_id": (s.company_rows(keyed=True), "company_id"),
            "salary_id": (s.dim_salaries, "salary_id"),
            "date_id": (s.dim_dates, "date_id"),
        },
    )


def unreferenced_rows(dim: DataFrame, key: str, fact: DataFrame, fk: str, table_name: str) -> DataFrame:
    """(table_name, n_rows, n_referenced, n_orphans) of one dimension against the fact."""
    used = fact.where(F.col(fk).isNotNull()).select(F.col(fk).alias("__k")).distinct()
    flagged = dim.join(used, F.col(key) == F.col("__k"), "left").select(F.col("__k").isNotNull().alias("__used"))
    return flagged.agg(
        F.count(F.lit(1)).cast("bigint").alias("n_rows"),
        F.sum(F.col("__used").cast("bigint")).cast("bigint").alias("n_referenced"),
    ).select(
        F.lit(table_name).alias("table_name"),
        "n_rows",
        F.coalesce("n_referenced", F.lit(0)).cast("bigint").alias("n_referenced"),
        (F.col("n_rows") - F.coalesce("n_referenced", F.lit(0))).cast("bigint").alias("n_orphans"),
    )


def dimension_orphans(spark: SparkSession, root: str) -> DataFrame:
    """Rows of each dimension, as built from the inputs, that no fact references.

    The salary and date dimensions keep one row per joined posting row, so
    repeated jobs, extra industry rows and dropped lines leave rows behind;
    this sizes what a clean-up of stored dimensions would remove.
    """
    s = Star.from_root(spark, root).with_stored_keys()
    fact = s.fact
    parts = [
        unreferenced_rows(s.dim_company, "company_id", fact, "company_id", "DimCompany"),
        unreferenced_rows(s.dim_salaries, "salary_id", fact, "salary_id", "DimSalaries"),
        unreferenced_rows(s.dim_dates, "date_id", fact, "date_id", "DimDates"),
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def latest_posting_counts(spark: SparkSession, root: str) -> DataFrame:
    """Merge the inputs' newest counts into a new table keyed by job_id and return it."""
    table = VersionedTable(spark, f"{new_run_dir(spark, 'latest_counts')}/table")
    return upsert_latest_counts(table, Star.from_root(spark, root).typed)


# -- DuckDB statements, used to test the Spark plans ------------------------------------

RUN_ETL_SQL = STAR_CTES_SQL + """
SELECT 'DimCompany' AS table_name, (SELECT COUNT(*) FROM dim_company) AS rows_appended
UNION ALL SELECT 'DimSalaries', (SELECT COUNT(*) FROM fact)
UNION ALL SELECT 'DimDates', (SELECT COUNT(*) FROM fact)
UNION ALL SELECT 'FactJobPostings', (SELECT COUNT(*) FROM fact)
"""

CHECK_PRIMARY_KEY_SQL = STAR_CTES_SQL + """
SELECT 'DimCompany' AS table_name, company_id AS key_value, COUNT(*) AS n_rows FROM dim_company_distinct
GROUP BY company_id HAVING COUNT(*) > 1 OR company_id IS NULL
UNION ALL SELECT 'DimSalaries', salary_id, COUNT(*) FROM dim_salaries GROUP BY salary_id
HAVING COUNT(*) > 1 OR salary_id IS NULL
UNION ALL SELECT 'DimDates', date_id, COUNT(*) FROM dim_dates GROUP BY date_id
HAVING COUNT(*) > 1 OR date_id IS NULL
UNION ALL SELECT 'FactJobPostings', job_id, COUNT(*) FROM fact GROUP BY job_id
HAVING COUNT(*) > 1 OR job_id IS NULL
"""

DIMENSION_ORPHANS_SQL = STAR_CTES_SQL + """
SELECT 'DimCompany' AS table_name, COUNT(*) AS n_rows,
       COUNT(*) FILTER (WHERE company_id IN (SELECT company_id FROM fact)) AS n_referenced,
       COUNT(*) FILTER (WHERE company_id NOT IN (SELECT company_id FROM fact)) AS n_orphans
FROM dim_company
UNION ALL
SELECT 'DimSalaries', COUNT(*), COUNT(*) FILTER (WHERE salary_id IN (SELECT salary_id FROM fact)),
       COUNT(*) FILTER (WHERE salary_id NOT IN (SELECT salary_id FROM fact))
FROM dim_salaries
UNION ALL
SELECT 'DimDates', COUNT(*), COUNT(*) FILTER (WHERE date_id IN (SELECT date_id FROM fact)),
       COUNT(*) FILTER (WHERE date_id NOT IN (SELECT date_id FROM fact))
FROM dim_dates
"""

CHECK_FOREIGN_KEY_SQL = STAR_CTES_SQL + """
SELECT 'company_id' AS fk_column, job_id, company_id AS key_value FROM fact
WHERE company_id IS NOT NULL AND company_id NOT IN (SELECT company_id FROM dim_company)
UNION ALL SELECT 'salary_id', job_id, salary_id FROM fact
WHERE salary_id IS NOT NULL AND salary_id NOT IN (SELECT salary_id FROM dim_salaries)
UNION ALL SELECT 'date_id', job_id, date_id FROM fact
WHERE date_id IS NOT NULL AND date_id NOT IN (SELECT date_id FROM dim_dates)
"""

LATEST_POSTING_COUNTS_SQL = STAR_CTES_SQL + """
SELECT l.job_id, l.views, l.applies, l.n_lines, f.src_file AS first_src_file, l.src_file AS last_src_file
FROM (
  SELECT job_id, views, applies, src_file, COUNT(*) OVER (PARTITION BY job_id) AS n_lines,
         row_number() OVER (PARTITION BY job_id ORDER BY ingested_at DESC, src_file DESC, src_row DESC) AS rn
  FROM typed WHERE job_id IS NOT NULL
) l
JOIN (
  SELECT job_id, src_file,
         row_number() OVER (PARTITION BY job_id ORDER BY ingested_at, src_file, src_row) AS rn
  FROM typed WHERE job_id IS NOT NULL
) f ON l.job_id = f.job_id AND f.rn = 1
WHERE l.rn = 1
"""
