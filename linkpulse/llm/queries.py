"""Jobs over the text tables of a data folder; each returns one DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkpulse.llm import (
    contamination, importance, language, main_text, near_copies, neighbours, packing, quality, repeated_lines, secrets, toxicity,
    url_rules,
)
from linkpulse.llm.common import prepare

# End-of-document id put after every text.
END_ID = 2
# Sections of the crawl that are taken or left out: host, path, verdict.
URL_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One table of the data folder."""
    return prepare(spark).read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file() -> str:
    """The word tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every crawled page and its length in code points."""
    found = main_text.extract_main_text(table(spark, data_dir, "pages"))
    return found.withColumn("n_chars", F.length("text").cast("bigint"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected severity of toxic language in every document."""
    documents = table(spark, data_dir, "documents")
    model = toxicity.fit_severity(documents, table(spark, data_dir, "labels"))
    return toxicity.score_toxicity(documents, model)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learned from labelled pairs."""
    return quality.score_quality(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of every document lies in sequences of 4,096 tokens."""
    packed = packing.pack_sequences(table(spark, data_dir, "documents"), tokenizer_file(), END_ID)
    return packing.piece_digests(packed)


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line counts and a digest of every document after shared lines are dropped."""
    kept = repeated_lines.drop_repeated_lines(table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages found in every document."""
    found = contamination.find_contamination(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"), "contaminated",
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten nearest embeddings of every hundredth one."""
    vectors = table(spark, data_dir, "embeddings")
    return neighbours.nearest_neighbours(vectors, vectors.where("vec_id % 100 = 0"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the crawl rules allow each page's address."""
    return url_rules.judge_urls(table(spark, data_dir, "pages"), url_rules.rule_table(spark, URL_RULES))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of secrets in every document."""
    documents = table(spark, data_dir, "documents")
    ratios = secrets.log_ratios(secrets.transition_counts(documents))
    found = secrets.find_secrets(documents, ratios)
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint")
    place = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    base = F.filter("spans", lambda s: s["kind"] != "markov")
    return found.select(
        "doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"), count("hex").alias("n_hex"),
        F.sha2(place(base).cast("binary"), 256).alias("base_sha256"), place(F.col("spans")).alias("spans"),
    )


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near copies among the documents, by four-word shingles."""
    return near_copies.group_near_copies(table(spark, data_dir, "documents"), words_each=4)


def benchmark_like_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twentieth of the documents drawn for reading most like the benchmark."""
    return importance.resample_towards(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from those that state theirs."""
    return language.identify_languages(table(spark, data_dir, "documents"))
