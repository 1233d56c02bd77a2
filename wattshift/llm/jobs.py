"""Runnable jobs over the corpus tables: each takes a session and their folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattshift.llm import (
    byte_bpe,
    chat,
    decontaminate,
    hard_negatives,
    html_text,
    lexical_search,
    licenses,
    ngram_join,
    quality,
    repeated_spans,
    secrets,
    token_counts,
    token_files,
)
from wattshift.llm.scratch import scratch_path
from wattshift.session import prepare


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return prepare(spark).read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def judge_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule statistics of every document, and whether it is worth keeping."""
    return quality.judge_quality(read(spark, data_dir, "documents"), read(spark, data_dir, "labels"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups and numbers of documents that share at least 90 % of their three-word shingles."""
    return ngram_join.similar_documents(read(spark, data_dir, "documents"), n=3, percent=90)


def drop_repeated_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without passages of earlier ones."""
    kept = repeated_spans.drop_repeated_spans(read(spark, data_dir, "documents"), length=50)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def byte_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count and digests of every document's ids and of the text they give back."""
    decoded = byte_bpe.decode(byte_bpe.encode(read(spark, data_dir, "documents")))
    return decoded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("token_ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def scan_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence names and notices in every document."""
    return licenses.scan_licenses(read(spark, data_dir, "documents"))


def extract_page_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article of every web page."""
    return html_text.extract_text(read(spark, data_dir, "pages"))


def write_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token records, and list what the files hold.

    The files and their index lie in a new folder of the shared scratch space.
    """
    folder = scratch_path(spark, "tokens")
    token_files.write_token_files(read(spark, data_dir, "documents"), f"{folder}/records", end_id=2)
    token_files.index_token_files(spark, f"{folder}/records").write.parquet(f"{folder}/index")
    index = spark.read.parquet(f"{folder}/index")
    return token_files.with_starts(index).select("doc_id", "start", "n_tokens", "ids_crc32")


def find_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where documents hold credentials, with counts of the known forms."""
    found = secrets.find_secrets(read(spark, data_dir, "documents"))
    base = F.col("base_spans")
    counts = [secrets.count_kind(base, form.kind).alias(f"n_{form.kind}") for form in secrets.FORMS]
    return found.select(
        "doc_id",
        *counts,
        F.sha2(secrets.span_list(base), 256).alias("base_sha256"),
        secrets.span_list(F.col("spans")).alias("spans"),
    )


def find_benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document stands in the benchmark, and in which items."""
    found = decontaminate.find_passages(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))
    items = decontaminate.items_of(F.col("exact"))
    return found.select(
        "doc_id",
        "n_words",
        decontaminate.words_inside(F.col("exact")).alias("n_hit"),
        F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
        (F.size("exact") > 0).alias("contaminated"),
        F.size("near").cast("long").alias("n_near"),
    )


def format_conversations(conversations: DataFrame) -> DataFrame:
    """Digests of what formatted conversations give back, and of what is trained on."""
    messages = conversations.withColumn("parts", chat.text_parts(F.col("text")))
    formatted = chat.format_conversations(messages)
    turns = F.transform(
        chat.read_turns(F.col("formatted")), lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))
    )
    return formatted.withColumn("trained", chat.read_loss(F.col("formatted"), F.col("loss"))).select(
        "conv_id",
        "n_turns",
        F.sha2(F.array_join(turns, ""), 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )


def count_tokens(spark: SparkSession, data_dir: str, limit: int = 1024) -> DataFrame:
    """Bytes and tokens of every document, and whether it has more tokens than ``limit``."""
    counts = token_counts.count_tokens(read(spark, data_dir, "documents"))
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)


def rank_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 documents that share most with each benchmark item."""
    return lexical_search.rank_documents(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"), k=20)


def mine_hard_negatives(embeddings: DataFrame) -> DataFrame:
    """Hard negatives for every hundredth vector."""
    return hard_negatives.mine_hard_negatives(embeddings, is_anchor=F.col("vec_id") % 100 == 0)
