"""Company ids linked through shared posting names.

Two company ids are linked when lines of both carry the same name key (the
name trimmed of surrounding white space and lower-cased); clusters are the
connected components of these links. Useful to find one employer posting
under several ids, or unrelated employers that share a name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobmart.operators.components import components
from jobmart.sources import tables

_WS = r"[\s\p{Z}]"


def name_key(c: str) -> F.Column:
    return F.lower(F.regexp_replace(F.col(c), rf"^{_WS}+|{_WS}+\z", ""))


def name_clusters(postings: DataFrame) -> DataFrame:
    edges = postings.where(F.col("company_id").isNotNull() & F.col("company_name").isNotNull()).select(
        "company_id", name_key("company_name").alias("name_key")
    )
    return components(edges, "company_id", "name_key").select(
        "company_id", F.col("component").alias("cluster_id"), F.col("component_size").alias("cluster_size")
    )


def company_name_clusters(spark: SparkSession, root: str) -> DataFrame:
    return name_clusters(tables.read_postings(spark, root))


COMPANY_NAME_CLUSTERS_SQL = r"""
WITH RECURSIVE edges AS (
  SELECT DISTINCT company_id, lower(regexp_replace(company_name, '^\s+|\s+$', '', 'g')) AS k
  FROM postings WHERE company_id IS NOT NULL AND company_name IS NOT NULL
),
links AS (SELECT DISTINCT a.company_id AS src, b.company_id AS dst FROM edges a JOIN edges b ON a.k = b.k),
reach(src, dst) AS (
  SELECT src, dst FROM links
  UNION
  SELECT r.src, l.dst FROM reach r JOIN links l ON r.dst = l.src
)
SELECT src AS company_id, MIN(dst) AS cluster_id, COUNT(DISTINCT dst) AS cluster_size FROM reach GROUP BY src
"""
