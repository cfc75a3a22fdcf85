"""Declared schemas of the input tables and of the warehouse tables."""

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)


def _schema(*fields: tuple) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# Raw posting lines as they land. Counts arrive as scraped text; the free-text
# columns (title, location, URL, description) are not declared, so the reader
# never materialises them.
POSTINGS_RAW = _schema(
    ("job_id", LongType()),
    ("company_id", LongType()),
    ("views", StringType()),
    ("applies", StringType()),
    ("remote_allowed", IntegerType()),
    ("max_salary", DoubleType()),
    ("min_salary", DoubleType()),
    ("med_salary", DoubleType()),
    ("pay_period", StringType()),
    ("currency", StringType()),
    ("compensation_type", StringType()),
    ("company_name", StringType()),
    ("listed_time", LongType()),
    ("application_type", StringType()),
    ("formatted_work_type", StringType()),
    ("sponsored", IntegerType()),
    ("src_file", StringType()),
    ("src_row", LongType()),
    ("ingested_at", TimestampType()),
)

COMPANIES = _schema(
    ("company_id", LongType()),
    ("name", StringType()),
    ("company_size", StringType()),
)

COMPANY_INDUSTRIES = _schema(
    ("company_id", LongType()),
    ("industry", StringType()),
)

DATASET_FILES = _schema(
    ("path", StringType()),
    ("size_bytes", LongType()),
    ("modified_at", TimestampType()),
)

ETL_LOG = _schema(
    ("id", LongType()),
    ("timestamp", StringType()),
    ("table_name", StringType()),
    ("action", StringType()),
    ("description", StringType()),
    ("rows_appended", LongType()),
)

# Posting lines after count coercion, in the column order used downstream.
TYPED_POSTINGS = _schema(
    ("src_row", LongType()),
    ("job_id", LongType()),
    ("company_id", LongType()),
    ("views", LongType()),
    ("applies", LongType()),
    ("remote_allowed", IntegerType()),
    ("max_salary", DoubleType()),
    ("min_salary", DoubleType()),
    ("med_salary", DoubleType()),
    ("pay_period", StringType()),
    ("currency", StringType()),
    ("compensation_type", StringType()),
    ("company_name", StringType()),
    ("listed_time", LongType()),
    ("application_type", StringType()),
    ("formatted_work_type", StringType()),
    ("sponsored", IntegerType()),
    ("src_file", StringType()),
    ("ingested_at", TimestampType()),
)

DIM_COMPANY = _schema(
    ("company_id", LongType()),
    ("company_name", StringType()),
    ("company_size", StringType()),
    ("industry", StringType()),
)

DIM_SALARIES = _schema(
    ("salary_id", LongType()),
    ("min_salary", DoubleType()),
    ("med_salary", DoubleType()),
    ("max_salary", DoubleType()),
    ("pay_period", StringType()),
    ("currency", StringType()),
    ("compensation_type", StringType()),
)

DIM_DATES = _schema(
    ("date_id", LongType()),
    ("listed_time", TimestampNTZType()),
    ("Time", StringType()),
    ("Date", DateType()),
    ("Month", IntegerType()),
    ("Quarter", IntegerType()),
    ("Year", IntegerType()),
)

FACT_JOB_POSTINGS = _schema(
    ("job_id", LongType()),
    ("company_id", LongType()),
    ("views", LongType()),
    ("applies", LongType()),
    ("remote_allowed", IntegerType()),
    ("salary_id", LongType()),
    ("apply_rate", DoubleType()),
    ("salary_variation", DoubleType()),
    ("date_id", LongType()),
    ("sponsored", IntegerType()),
    ("application_type", StringType()),
    ("formatted_work_type", StringType()),
)

# The audit log as the load writes it; rows_appended repeats the count that
# the description spells out, so monitors need not parse text.
AUDIT_LOG = ETL_LOG

# The landing file that each stored job was loaded from.
FACT_LINEAGE = _schema(("job_id", LongType()), ("src_file", StringType()))

# The job_id of every stored fact, laid out in folders by ranges of job_id, so
# that a load reads only the ranges that its jobs fall in.
FACT_KEYS = _schema(("job_id", LongType()), ("key_range", LongType()))

# What each landing file gave: one row per file, also when it added nothing.
LANDING_FILES = _schema(
    ("src_file", StringType()), ("n_records", LongType()), ("jobs_appended", LongType()), ("companies_appended", LongType())
)

# The folder of a warehouse table since each time it was written anew.
TABLE_FOLDERS = _schema(("version", LongType()), ("table_name", StringType()), ("folder", StringType()))

# The complete versions of a versioned table and their folders.
VERSIONS = _schema(("version", LongType()), ("folder", StringType()))

# A row when a load is staged at ``path`` and one when it is done. Its surrogate
# keys follow ``first_key`` and reach ``top_key``.
LOAD_JOURNAL = _schema(
    ("path", StringType()), ("first_key", LongType()), ("top_key", LongType()), ("done", BooleanType())
)

# The denormalised snapshot: the fact joined to its three dimensions.
SNAPSHOT = _schema(
    ("job_id", LongType()),
    ("company_id", LongType()),
    ("company_name", StringType()),
    ("company_size", StringType()),
    ("industry", StringType()),
    ("views", LongType()),
    ("applies", LongType()),
    ("remote_allowed", IntegerType()),
    ("application_type", StringType()),
    ("formatted_work_type", StringType()),
    ("sponsored", IntegerType()),
    ("salary_id", LongType()),
    ("min_salary", DoubleType()),
    ("med_salary", DoubleType()),
    ("max_salary", DoubleType()),
    ("pay_period", StringType()),
    ("currency", StringType()),
    ("compensation_type", StringType()),
    ("salary_variation", DoubleType()),
    ("apply_rate", DoubleType()),
    ("date_id", LongType()),
    ("listed_time", TimestampNTZType()),
    ("Time", StringType()),
    ("Date", DateType()),
    ("Month", IntegerType()),
    ("Quarter", IntegerType()),
    ("Year", IntegerType()),
)

# Warehouse table names and their schemas, dimensions before the fact: the
# order in which a load appends them.
STAR_TABLES = {
    "DimCompany": DIM_COMPANY,
    "DimSalaries": DIM_SALARIES,
    "DimDates": DIM_DATES,
    "FactJobPostings": FACT_JOB_POSTINGS,
}

PRIMARY_KEYS = {
    "DimCompany": "company_id",
    "DimSalaries": "salary_id",
    "DimDates": "date_id",
    "FactJobPostings": "job_id",
}

# Fact column -> dimension table it references.
FOREIGN_KEYS = {
    "company_id": "DimCompany",
    "salary_id": "DimSalaries",
    "date_id": "DimDates",
}

__all__ = [
    "AUDIT_LOG",
    "COMPANIES",
    "COMPANY_INDUSTRIES",
    "DATASET_FILES",
    "DIM_COMPANY",
    "DIM_DATES",
    "DIM_SALARIES",
    "ETL_LOG",
    "FACT_JOB_POSTINGS",
    "FOREIGN_KEYS",
    "POSTINGS_RAW",
    "PRIMARY_KEYS",
    "SNAPSHOT",
    "STAR_TABLES",
    "TYPED_POSTINGS",
]
