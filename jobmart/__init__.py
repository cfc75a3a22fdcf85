"""jobmart: a job-postings data warehouse built on Spark.

Raw posting lines and two company lookups become a star schema (a postings
fact with company, salary and date dimensions), which is loaded insert-only
with key checks and an audit log, reported on, exported as a denormalised
snapshot and summarised into chart datasets. Everything runs as DataFrame /
Spark SQL / Structured Streaming plans; there are no Python UDFs on the data
path.
"""

__version__ = "0.1.0"
