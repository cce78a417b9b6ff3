"""From raw documents to packed training sequences.

Each stage takes the documents its predecessor kept and decides on whole texts.
All stages but the last return documents with the columns they came with.
Documents are known by their id, so rows without one are left out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkpulse.llm.common import prepare, store
from linkpulse.llm.contamination import find_contamination
from linkpulse.llm.near_copies import group_near_copies
from linkpulse.llm.packing import pack_sequences
from linkpulse.llm.quality import score_quality
from linkpulse.llm.queries import END_ID, table, tokenizer_file
from linkpulse.llm.repeated_lines import drop_repeated_lines


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality model does not reject."""
    scored = score_quality(docs, table(spark, sf_dir, "labels"))
    return docs.join(scored.where("predicted = 1").select("doc_id"), "doc_id", "left_semi")


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without lines that many of them share; those left without any text go."""
    others = tuple(c for c in docs.columns if c not in ("doc_id", "text", "n_chars"))
    cleaned = drop_repeated_lines(docs, carried=others).where("n_dropped < n_lines")
    new = {"doc_id": F.col("doc_id"), "text": F.col("text"), "n_chars": F.length("text").cast("bigint")}
    return cleaned.select(*[new[c].alias(c) if c in new else F.col("carried")[c].alias(c) for c in docs.columns])


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every group of near copies; repeated rows of it stay once."""
    kept = store(group_near_copies(docs).where("kept").groupBy("doc_id").agg(F.count("*").alias("copies")), "kept-ids")
    once = docs.join(kept.where("copies = 1"), "doc_id", "left_semi")
    # Only rows that repeat an id are shuffled to drop the surplus.
    again = docs.join(kept.where("copies > 1"), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return once.unionByName(again)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that do not repeat benchmark passages."""
    found = find_contamination(docs, table(spark, sf_dir, "benchmark"))
    return docs.join(found.where("contaminated").select("doc_id"), "doc_id", "left_anti")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents, placed in training sequences."""
    return pack_sequences(docs, tokenizer_file(), END_ID)


STAGES = [
    ("quality", keep_good),
    ("line dedup", drop_shared_lines),
    ("near dedup", keep_one_of_near_copies),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder; each stage's result is stored."""
    docs = table(prepare(spark), sf_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
