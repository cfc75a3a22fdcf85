"""Prepare a corpus for training: filter, remove near-duplicates, mask secrets, and pack.

Each stage is a function of (spark, docs, folder of input tables) and keeps the
columns of documents, except for the last, which returns packed sequences.
Every stage's result is written to the shared folder and read again, so lost
executors repeat one stage's lost tasks and never the whole pipeline. Extra
columns pass through; a null or empty text counts as a text without words; a
stage without documents returns none.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobmart.llm import packing, quality_classifier, quality_rules, secret_scan, simhash
from jobmart.llm.corpus import read_corpus, vocabulary
from jobmart.session import cut_lineage, new_run_dir


def keep_good_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the quality classifier predicts to be good. It learns from the labels that aren't held out."""
    labels = read_corpus(spark, root, "labels").where(~quality_classifier.held_out(F.col("doc_id")))
    model = quality_classifier.fit(docs, labels)
    return docs.where(quality_classifier.quality_score(F.col("text"), model) >= quality_classifier.THRESHOLD)


def keep_by_rules(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that break none of the quality rules."""
    lang = "lang" if "lang" in docs.columns else None
    rows = docs.select(F.struct("*").alias("row"), "text", *filter(None, [lang]))
    return quality_rules.apply_rules(rows, doc_id="row", lang=lang).where("kept").select("doc_id.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One row of each near-duplicate group: the one with the smallest doc_id, or any one if none has a doc_id.

    Rows may repeat or share a doc_id, so they are numbered, and written with
    their numbers, as these could differ when computed again.
    """
    rows = cut_lineage(docs.select(F.struct("*").alias("row"), F.monotonically_increasing_id().alias("number")))
    key = F.struct(F.col("row.doc_id").isNull().alias("unnamed"), "row.doc_id", "number")
    groups = simhash.near_duplicates(rows.select(key.alias("key"), "row.text"), doc_id="key")
    copies = groups.where("doc_id.number != component_id.number").select("doc_id.number")
    return rows.join(copies, "number", "left_anti").select("row.*")


def mask_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, with their secrets masked and n_chars counted anew where that changed the text."""
    rows = docs.select(F.struct("*").alias("row"), "text")
    found = secret_scan.find_secrets(rows, doc_id="row").select(
        F.col("doc_id").alias("row"), secret_scan.masked().alias("text"), (F.size("spans") > 0).alias("changed")
    )
    new = {"text": F.col("text"), "n_chars": F.length("text")}
    kept = {x: F.col("row")[x] for x in docs.columns}
    return found.select(
        *(
            F.when(F.col("changed"), new[x]).otherwise(kept[x]).cast(kind).alias(x) if x in new else kept[x].alias(x)
            for x, kind in docs.dtypes
        )
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token sequences of up to 1024 ids, none of which crosses documents."""
    return packing.pack(docs, vocabulary("byte_bpe_50k.json"))


STAGES = [
    ("quality classifier", keep_good_quality),
    ("quality rules", keep_by_rules),
    ("near-duplicates", drop_near_duplicates),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the packed sequences."""
    docs = read_corpus(spark, root)
    for name, stage in STAGES:
        path = new_run_dir(spark, f"corpus-{name.replace(' ', '-')}")
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
