"""A training corpus from a documents table, stage by stage.

Quality rules drop junk, near-duplicate groups keep one document each, documents that hold a
benchmark item go, domains are brought to their target shares, and what is left is packed into
rows of token ids.  Every stage's result is written to the shared folder and read again, so a
later stage never recomputes an earlier one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.llm import decontamination, mixing, near_duplicates, packing, quality
from tablekit.session import new_output_path


def _key() -> Column:
    """``doc_id``, or for rows without one a number of 2**62 or more made from the text."""
    return F.coalesce("doc_id", F.xxhash64("text").bitwiseAND(F.lit(2**62 - 1)) + F.lit(2**62))


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality.quality_verdicts(docs).where("kept").select(*docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group.

    Of rows that share an id, the one with the longest text stands for it (of equally long ones
    the last in the order of text and other columns).  Rows without an id are documents of their
    own, one per distinct text; in a group with others, a document with an id is kept.
    """
    others = [c for c in docs.columns if c != "text"]
    row = F.struct(F.length("text").alias("_length"), "text", *others)
    path = new_output_path(spark, "one_row_per_id")
    # Chosen before grouping: a row that is passed over must not decide what its id is a copy of.
    docs.groupBy(_key().alias("_key")).agg(F.max(row).alias("_row")).select("_key", "_row.*").write.parquet(path)
    rows = spark.read.parquet(path)
    kept = near_duplicates.near_duplicate_groups(rows, "_key").where("kept").select("_key")
    return rows.join(kept, "_key", "left_semi").select(*docs.columns)


def free_of_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    keyed = docs.withColumn("_key", _key())
    found = decontamination.benchmark_matches(keyed, benchmark, "_key").select(F.col("doc_id").alias("_key")).distinct()
    return keyed.join(found, "_key", "left_anti").select(*docs.columns)


def mixed_to_targets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated or thinned out until domains have their target shares."""
    labelled = mixing.domain_labels(spark.read.parquet(f"{sf_dir}/labels.parquet"))
    scored = mixing.domain_posteriors(docs.withColumn("_key", _key()), labelled, list(mixing.TARGETS))
    return mixing.repeat_by_rate(mixing.document_rates(scored, mixing.TARGETS), "_key").select(*docs.columns)


def packed_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents in binary rows of 2048."""
    return packing.pack_documents(docs, binary=True)


STAGES = [
    ("quality_rules", good_documents),
    ("near_duplicates", one_of_each_group),
    ("decontamination", free_of_benchmarks),
    ("mixing", mixed_to_targets),
    ("packing", packed_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the packed rows."""
    folder = new_output_path(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
