"""From raw documents to training tokens: filter, de-duplicate, decontaminate, mask secrets, tokenise.

Every stage takes ``(spark, docs, tables_dir)``, works on all documents that the stage before it kept, and returns the
columns of ``docs``; the last one returns token ids. ``run`` writes each stage's result as Parquet to the shared folder
before the next one reads it, so a lost executor never repeats an earlier stage.

A doc_id names one document: rows that share it are kept or removed together, and rows without one are only removed by the
quality stage. Null and empty texts pass through every stage like other short texts; no documents give an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evpulse.llm.common import checkpointed, read_table
from evpulse.llm.decontaminate import WINDOW_WORDS, contamination
from evpulse.llm.pieces import default_model, encode_texts
from evpulse.llm.quality import quality_scores, train_quality
from evpulse.llm.secrets import mask_secrets
from evpulse.llm.simhash import simhash_groups
from evpulse.session import run_dir

#: Ids of removed documents that may be broadcast; more are removed by a shuffled join.
BROADCAST_IDS = 500_000
#: Benchmark items shorter than a full window may be common words; they count against a document from this share of its words.
SHORT_ITEMS_SHARE = 0.5


def without(docs: DataFrame, removed: DataFrame) -> DataFrame:
    """``docs`` without the doc_ids in ``removed``; documents without an id stay."""
    removed = checkpointed(removed.select("doc_id").distinct())
    return docs.join(F.broadcast(removed) if removed.count() <= BROADCAST_IDS else removed, "doc_id", "left_anti").select(*docs.columns)


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Removes documents that the quality classifier rejects."""
    scored = quality_scores(docs, train_quality(docs, read_table(spark, tables_dir, "labels")))
    return scored.where("predicted = 1").select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of every SimHash near-duplicate group."""
    return without(docs, simhash_groups(docs).where("doc_id <> component_id"))


def remove_benchmark_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Removes documents that repeat a full window of a benchmark passage, or that consist largely of shorter items."""
    found = contamination(docs, read_table(spark, tables_dir, "benchmark"), longest="longest")
    largely = F.col("n_hit") >= SHORT_ITEMS_SHARE * F.col("n_words")
    return without(docs, found.where(F.col("contaminated") & ((F.col("longest") >= WINDOW_WORDS) | largely)))


def hide_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Masks secrets inside the texts; all documents stay."""
    return mask_secrets(docs)


def to_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document, with hashes of the ids and of their decoded text."""
    return encode_texts(docs, default_model())


STAGES = [
    ("quality", keep_good),
    ("near-duplicates", keep_one_of_each_group),
    ("decontamination", remove_benchmark_text),
    ("secrets", hide_secrets),
    ("tokens", to_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applies all stages to the documents and returns the token table."""
    docs, folder = read_table(spark, tables_dir, "documents"), run_dir(spark, "corpus")
    for number, (name, stage) in enumerate(STAGES):
        path = f"{folder}/{number}-{name}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
