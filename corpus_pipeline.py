"""A training corpus from a table of documents, in five stages.

Toxic documents go, then lines that recur across documents, then near
duplicates; the rest is mixed by source and encoded.  Each stage's result is
written as Parquet to the shared checkpoint folder and read again by the next.
Spark may read files in any order, so the mixed order is kept in the columns
``slot`` and ``offset`` of the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartvec.llm import bpe, jobs
from cartvec.llm.common import stored
from cartvec.llm.mixing import mix_sources
from cartvec.llm.near_duplicates import near_duplicates
from cartvec.llm.templates import drop_recurring_lines
from cartvec.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that score below 0.5."""
    score = jobs.documents_toxicity_model(spark, sf_dir).score("text")
    return docs.withColumn("_score", score).where("_score < 0.5").drop("_score")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without recurring lines; those of which nothing remains go, unless they were blank before."""
    out = drop_recurring_lines(docs).where("_lines_dropped = 0 or trim(text) != ''").drop("_lines_dropped")
    return out.withColumn("n_chars", F.length("text").cast("long"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates; rows without an id are kept."""
    gone = stored(near_duplicates(docs).where("not kept").select("doc_id"), "near-duplicate-ids")
    return docs.join(gone, "doc_id", "left_anti")


def mix_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents with their place, ``slot`` and ``offset``, in an order that mixes the sources to their weights."""
    return mix_sources(docs).withColumnsRenamed({"_slot": "slot", "_offset": "offset"})


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in mixed order, with their place, token ids (little-endian unsigned 32-bit integers) and token count."""
    encoded = docs.orderBy("slot", "offset").withColumn("_ids", bpe.encode(spark, "text", bpe.read_vocabulary(spark)))
    return encoded.select("slot", "offset", "doc_id", "lang", "source", "_ids.ids", "_ids.n_tokens")


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", drop_near_duplicates),
    ("mixing", mix_by_source),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
