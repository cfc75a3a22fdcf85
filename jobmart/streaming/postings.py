"""Streaming jobs over landing posting lines.

* ``first_lines`` + ``FirstLineOfJob`` pass on each job's first line in
  source order, once; the seen jobs live in Spark's state store.
* ``CompanyEngagement`` keeps running totals per company from those lines.
* ``postings_per_day_queries`` count lines and distinct jobs per UTC listing
  day with Spark's streaming state (``dropDuplicates`` then ``groupBy``).
* ``LateLineQuarantine`` counts lines per listing day and diverts lines that
  arrive after their day has closed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobmart import schemas
from jobmart.functions.counts import parse_count
from jobmart.functions.dates import MS_PER_DAY, epoch_millis, epoch_ms_to_date
from jobmart.operators.ordering import first_per_key
from jobmart.plans.star import source_order
from jobmart.plans.warehouse import VersionedTable
from jobmart.session import new_run_dir
from jobmart.streaming.common import (
    BATCH_COLUMN,
    postings_stream,
    read_or_none,
    run_foreach_batch,
    run_to_end,
    table_pattern,
    write_batch,
)

LINE_COLUMNS = [f.name for f in schemas.POSTINGS_RAW.fields]
DEFAULT_LATENESS_DAYS = 7


FIRST_LINE_COLUMNS = [c for c in LINE_COLUMNS if c != "job_id"]


def first_lines(stream: DataFrame) -> DataFrame:
    """Per job, its first line so far in source order, kept in Spark's streaming state.

    ``__seen`` is the micro-batch's own timestamp, so ``__first_seen`` and
    ``__last_seen`` tell, for each job an update-mode batch touches, whether
    this batch is the first to see it. Files arrive in source order, so a
    job's first line never changes after its first batch. Work per batch
    grows with the batch, not with the number of jobs seen before.
    """
    order = F.struct("ingested_at", "src_file", "src_row")
    lines = stream.where(F.col("job_id").isNotNull()).withColumn("__seen", F.current_timestamp())
    return lines.groupBy("job_id").agg(
        F.min_by(F.struct(*FIRST_LINE_COLUMNS), order).alias("__first"),
        F.min("__seen").alias("__first_seen"),
        F.max("__seen").alias("__last_seen"),
    )


class FirstLineOfJob:
    """foreachBatch step over ``first_lines`` updates: write each job's first line once.

    A batch writes the jobs it is the first to see to its own partition of
    the output table, replacing that partition on a replay. The previous
    batch's partition is also checked, which keeps a job from being written
    twice even if two consecutive batches carried the same timestamp.
    """

    def __init__(self, out_dir: str):
        self.out_dir = out_dir

    def emit(self, updates: DataFrame, batch_id: int) -> DataFrame:
        spark = updates.sparkSession
        fresh = updates.where(F.col("__first_seen") == F.col("__last_seen")).select("job_id", "__first.*")
        previous = read_or_none(spark, f"{self.out_dir}/{BATCH_COLUMN}={batch_id - 1}")
        if previous is not None:
            fresh = fresh.join(previous.select("job_id"), "job_id", "left_anti")
        write_batch(fresh, self.out_dir, batch_id)
        return spark.read.parquet(f"{self.out_dir}/{BATCH_COLUMN}={batch_id}")

    def __call__(self, updates: DataFrame, batch_id: int) -> None:
        self.emit(updates, batch_id)

    def start(self, stream: DataFrame, checkpoint: str, trigger: str | None = None):
        return run_foreach_batch(first_lines(stream), self, checkpoint, trigger, "update")

    def result(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(self.out_dir).drop(BATCH_COLUMN)


class CompanyEngagement:
    """foreachBatch step: per-company totals of jobs, views and applications from first lines."""

    def __init__(self, out_dir: str):
        self.first = FirstLineOfJob(f"{out_dir}/first_lines")
        self.deltas = f"{out_dir}/deltas"

    def __call__(self, updates: DataFrame, batch_id: int) -> None:
        fresh = self.first.emit(updates, batch_id)
        delta = (
            fresh.where(F.col("company_id").isNotNull())
            .groupBy("company_id")
            .agg(
                F.count(F.lit(1)).cast("bigint").alias("n_jobs"),
                F.sum(F.coalesce(parse_count("views"), F.lit(0))).cast("bigint").alias("total_views"),
                F.sum(F.coalesce(parse_count("applies"), F.lit(0))).cast("bigint").alias("total_applications"),
            )
        )
        write_batch(delta, self.deltas, batch_id)

    def start(self, stream: DataFrame, checkpoint: str, trigger: str | None = None):
        return run_foreach_batch(first_lines(stream), self, checkpoint, trigger, "update")

    def result(self, spark: SparkSession) -> DataFrame:
        deltas = read_or_none(spark, self.deltas)
        if deltas is None:
            return spark.createDataFrame([], "company_id bigint, n_jobs bigint, total_views bigint, total_applications bigint")
        return deltas.groupBy("company_id").agg(
            *[F.sum(c).cast("bigint").alias(c) for c in ("n_jobs", "total_views", "total_applications")]
        )


def with_listing_date(lines: DataFrame) -> DataFrame:
    return lines.where(F.col("listed_time").isNotNull()).withColumn(
        "listing_date", epoch_ms_to_date("listed_time")
    )


def lines_per_day(lines: DataFrame) -> DataFrame:
    return with_listing_date(lines).groupBy("listing_date").agg(F.count(F.lit(1)).cast("bigint").alias("n_lines"))


def jobs_per_day(lines: DataFrame) -> DataFrame:
    """Distinct jobs per day: the (day, job) pairs seen are Spark's streaming state."""
    pairs = with_listing_date(lines.where(F.col("job_id").isNotNull())).select("listing_date", "job_id")
    return pairs.dropDuplicates(["listing_date", "job_id"]).groupBy("listing_date").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_jobs")
    )


def keep_latest(path: str):
    """foreachBatch step for complete-mode aggregates: the newest version of the table at ``path`` is the latest result.

    A reader during a refresh finds the version before it.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        VersionedTable(batch.sparkSession, path).write_next(batch)

    return write


class LateLineQuarantine:
    """foreachBatch step: per-day counts with a lateness bound.

    A listing day closes ``lateness_days`` after it ends, on the arrival
    clock (``ingested_at``). Lines arriving after their day closed, and lines
    without a listing time, are written to the quarantine table with a
    reason; the others are counted in their day. The rule depends only on the
    line, so the split is the same however files are grouped into batches.
    """

    def __init__(self, out_dir: str, lateness_days: int = DEFAULT_LATENESS_DAYS):
        self.counts = f"{out_dir}/counts"
        self.quarantine = f"{out_dir}/quarantine"
        self.lateness_ms = lateness_days * MS_PER_DAY

    def split(self, lines: DataFrame) -> DataFrame:
        lt = F.col("listed_time")
        day_end = (lt - F.pmod(lt, F.lit(MS_PER_DAY))) + F.lit(MS_PER_DAY)
        reason = (
            F.when(lt.isNull(), F.lit("null_listed_time"))
            .when(epoch_millis("ingested_at") > day_end + F.lit(self.lateness_ms), F.lit("late"))
        )
        return lines.withColumn("reason", reason).withColumn(
            "listing_date", F.when(lt.isNotNull(), epoch_ms_to_date(lt))
        )

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        tagged = self.split(batch)
        write_batch(
            tagged.where(F.col("reason").isNotNull()).select("src_row", "reason", "job_id", "src_file", "listing_date"),
            self.quarantine,
            batch_id,
        )
        counts = (
            tagged.where(F.col("listing_date").isNotNull())
            .groupBy("listing_date")
            .agg(
                F.sum(F.when(F.col("reason").isNull(), 1).otherwise(0)).cast("bigint").alias("n_lines"),
                F.sum(F.when(F.col("reason") == "late", 1).otherwise(0)).cast("bigint").alias("n_late"),
            )
        )
        write_batch(counts, self.counts, batch_id)

    def result(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(self.counts).groupBy("listing_date").agg(
            F.sum("n_lines").cast("bigint").alias("n_lines"), F.sum("n_late").cast("bigint").alias("n_late")
        )


# -- registered jobs: stream the postings table of ``root`` through to its end ------------


def _stream(spark: SparkSession, root: str) -> DataFrame:
    return postings_stream(spark, table_pattern(root, "postings"))


def stream_dedupe_jobs(spark: SparkSession, root: str) -> DataFrame:
    run = new_run_dir(spark, "stream_dedupe")
    step = FirstLineOfJob(f"{run}/first_lines")
    run_to_end(step.start(_stream(spark, root), f"{run}/checkpoint"))
    return step.result(spark).select("job_id", "src_row", "src_file", "ingested_at")


def stream_company_engagement(spark: SparkSession, root: str) -> DataFrame:
    run = new_run_dir(spark, "stream_engagement")
    step = CompanyEngagement(f"{run}/state")
    run_to_end(step.start(_stream(spark, root), f"{run}/checkpoint"))
    return step.result(spark)


def postings_per_day_queries(spark: SparkSession, lines: DataFrame, out_dir: str, trigger: str | None = None):
    """Start the two counting queries; their latest results land in ``out_dir``."""
    return [
        run_foreach_batch(lines_per_day(lines), keep_latest(f"{out_dir}/lines"), f"{out_dir}/checkpoint_lines", trigger, "complete"),
        run_foreach_batch(jobs_per_day(lines), keep_latest(f"{out_dir}/jobs"), f"{out_dir}/checkpoint_jobs", trigger, "complete"),
    ]


def read_postings_per_day(spark: SparkSession, out_dir: str) -> DataFrame:
    lines, jobs = (
        VersionedTable(spark, f"{out_dir}/{name}").read() or spark.createDataFrame([], f"listing_date date, n_{name} bigint")
        for name in ("lines", "jobs")
    )
    return lines.join(jobs, "listing_date", "left").select(
        "listing_date", "n_lines", F.coalesce("n_jobs", F.lit(0)).cast("bigint").alias("n_jobs")
    )


def stream_postings_per_day(spark: SparkSession, root: str) -> DataFrame:
    run = new_run_dir(spark, "stream_per_day")
    for q in postings_per_day_queries(spark, _stream(spark, root), run):
        run_to_end(q)
    return read_postings_per_day(spark, run)


def stream_late_row_quarantine(spark: SparkSession, root: str) -> DataFrame:
    run = new_run_dir(spark, "stream_quarantine")
    step = LateLineQuarantine(f"{run}/state")
    run_to_end(run_foreach_batch(_stream(spark, root), step, f"{run}/checkpoint"))
    return step.result(spark)


# -- DuckDB statements of the final results, used to test the streaming jobs -------------------

STREAM_DEDUPE_JOBS_SQL = """
SELECT job_id, src_row, src_file, ingested_at FROM (
  SELECT *, row_number() OVER (PARTITION BY job_id ORDER BY ingested_at, src_file, src_row) AS rn
  FROM postings WHERE job_id IS NOT NULL) WHERE rn = 1
"""

STREAM_COMPANY_ENGAGEMENT_SQL = r"""
SELECT company_id, COUNT(*) AS n_jobs,
  CAST(SUM(COALESCE(CASE WHEN regexp_full_match(views, '[0-9]+(\.0)?')
    THEN TRY_CAST(regexp_replace(views, '\.0$', '') AS BIGINT) END, 0)) AS BIGINT) AS total_views,
  CAST(SUM(COALESCE(CASE WHEN regexp_full_match(applies, '[0-9]+(\.0)?')
    THEN TRY_CAST(regexp_replace(applies, '\.0$', '') AS BIGINT) END, 0)) AS BIGINT) AS total_applications
FROM (
  SELECT *, row_number() OVER (PARTITION BY job_id ORDER BY ingested_at, src_file, src_row) AS rn
  FROM postings WHERE job_id IS NOT NULL) WHERE rn = 1 AND company_id IS NOT NULL
GROUP BY company_id
"""

STREAM_POSTINGS_PER_DAY_SQL = """
SELECT CAST(make_timestamp(CAST(floor(listed_time / 86400000) AS BIGINT) * 86400000000) AS DATE) AS listing_date,
       COUNT(*) AS n_lines, COUNT(DISTINCT job_id) AS n_jobs
FROM postings WHERE listed_time IS NOT NULL GROUP BY 1
"""
