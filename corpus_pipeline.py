"""From raw documents to token ids, in five stages.

Each stage takes the session, the documents that the stage before it kept, and the
folder of the input tables. It returns documents with the same columns, the last
one their encoding. ``run`` writes the documents after each stage and reads them
again, so a stage that fails is repeated alone.

Verdicts on documents are matched by ``doc_id``. A document without one can't be
told from others without one, so the first stage leaves it out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattshift.llm import byte_bpe, decontaminate, ngram_join, quality, secrets
from wattshift.llm.jobs import read
from wattshift.llm.scratch import broadcast_if_small, saved


def _keep(docs: DataFrame, verdicts: DataFrame, is_kept: Column) -> DataFrame:
    """The documents whose verdict is to stay. Verdicts are written first, so that the
    filter doesn't compute them again."""
    kept = saved(verdicts.select("doc_id", is_kept.alias("is_kept")), "verdicts").where("is_kept").select("doc_id")
    return docs.join(broadcast_if_small(kept, 16), "doc_id", "left_semi")


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that the quality rules reject."""
    return _keep(docs, quality.judge_quality(docs, read(spark, sf_dir, "labels")), F.col("kept"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of documents that share 80 % of their five-word shingles, keep the one with the
    smallest id."""
    groups = ngram_join.similar_documents(docs, n=5, percent=80, count_links=False)
    return _keep(docs, groups, F.col("doc_id") == F.col("component_id"))


def drop_benchmark_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that hold ten words in a row of a benchmark item."""
    found = decontaminate.find_passages(docs, read(spark, sf_dir, "benchmark"))
    return _keep(docs, found, F.size("exact") == 0)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put a mask in the place of credentials; ``n_chars`` follows the text."""
    # The row itself takes the place of its id, so that masks need no join to find it.
    rows = docs.select(F.struct(*docs.columns).alias("doc_id"), "text")
    found = saved(secrets.find_secrets(rows).select("doc_id", "spans"), "secrets")
    found = found.toDF("_row", "_spans")
    given = {name: found["_row"].getField(name) for name in docs.columns}
    has_secrets = F.size(found["_spans"]) > 0
    text = F.when(has_secrets, secrets.mask_spans(given["text"], found["_spans"])).otherwise(given["text"])
    changed = {"text": text}
    if "n_chars" in given:
        changed["n_chars"] = F.when(has_secrets, F.length(text).cast("long")).otherwise(given["n_chars"])
    return found.select(*[column.alias(name) for name, column in (given | changed).items()])


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, and the number of bytes they decode to."""
    decoded = byte_bpe.decode(byte_bpe.encode(docs))
    return decoded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        "token_ids",
        F.octet_length("decoded").cast("long").alias("n_bytes"),
    )


STAGES = [
    ("quality rules", keep_good_documents),
    ("n-gram Jaccard join", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_documents),
    ("secret scans", mask_secrets),
    ("byte-level BPE encoding and decoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-").lower())
    return docs
