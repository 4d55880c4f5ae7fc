"""The corpus operators applied to the tables of a folder, with production parameters."""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartvec.llm import bpe, spot_signatures
from cartvec.llm.kd_sharding import shard_by_bytes
from cartvec.llm.mixing import mix_sources
from cartvec.llm.near_duplicates import near_duplicates
from cartvec.llm.pivot_search import nearest_neighbours
from cartvec.llm.pseudonyms import pseudonymise
from cartvec.llm.secret_ledger import scan_versions
from cartvec.llm.templates import drop_recurring_lines
from cartvec.llm.toxicity import ToxicityModel, fit_toxicity
from cartvec.llm.url_aliases import judge_pages
from cartvec.session import work_dir
from cartvec.sources.tables import read_table

SHARDS = 40
PSEUDONYM_KEY = "spark.cartvec.pseudonymKey"
URL_RULES = [
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
]


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's shard of 40 with nearly equal bytes, and its place there."""
    rows = shard_by_bytes(read_table(spark, tables_dir, "documents"), shards=SHARDS)
    return rows.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), F.col("shard").cast("int").alias("shard"), "slot", F.lit(None).cast("int").alias("grown_shard"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's group of near duplicates, and whether it stays as the group's one document."""
    return near_duplicates(read_table(spark, tables_dir, "documents"))


def encode_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts and digests of every document's token ids and of the text decoded from them."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return docs.select("doc_id", bpe.round_trip_digests(spark, "text", bpe.read_vocabulary(spark)).alias("d")).select("doc_id", "d.*")


def held_out() -> Column:
    """Whether a document belongs to the fifth that no model learns from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def documents_toxicity_model(spark: SparkSession, tables_dir: str, examples: int = 50_000) -> ToxicityModel:
    """The toxicity model of labelled documents that are not held out, a random choice of at most ``examples``."""
    labels = read_table(spark, tables_dir, "labels").select("doc_id", "toxic").where(~held_out() & F.col("toxic").isNotNull())
    chosen = labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(examples)
    return fit_toxicity(read_table(spark, tables_dir, "documents").select("doc_id", "text").join(F.broadcast(chosen), "doc_id"))


def score_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's toxicity score; labels of held-out documents are never read for it."""
    model = documents_toxicity_model(spark, tables_dir)
    docs = read_table(spark, tables_dir, "documents")
    scored = docs.select("doc_id", held_out().alias("held_out"), model.score("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def pseudonymise_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with personal values replaced by pseudonyms of the same format.

    The secret key is the session's setting ``spark.cartvec.pseudonymKey``.  A
    session without one gets a random key, so its pseudonyms are linked with
    each other but not with those of other sessions.
    """
    if not spark.conf.get(PSEUDONYM_KEY, ""):
        spark.conf.set(PSEUDONYM_KEY, secrets.token_hex(32))
    out = pseudonymise(read_table(spark, tables_dir, "documents"), spark.conf.get(PSEUDONYM_KEY))
    return out.select("doc_id", "text", F.col("_replaced").alias("n_replaced"))


def fingerprint_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy, whose second half comes from the next document."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return spot_signatures.compare_edits(docs, spot_signatures.common_words(docs))


def judge_page_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page's allow or block verdict, with the rule that gave it."""
    return judge_pages(read_table(spark, tables_dir, "pages"), URL_RULES)


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.where("vec_id % 100 = 0"))


def drop_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines that recur across documents, and how many it lost."""
    out = drop_recurring_lines(read_table(spark, tables_dir, "documents"))
    return out.select("doc_id", "text", F.col("_lines_dropped").alias("lines_dropped"))


def mix_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place in a reading order that mixes the sources to their weights."""
    rows = mix_sources(read_table(spark, tables_dir, "documents").select("doc_id", "source"))
    return rows.select("doc_id", "source", F.col("_slot").alias("slot"), F.col("_offset").alias("offset"))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's secrets, from a ledger that starts empty: counts of the basic kinds, and all spans as text."""
    found = scan_versions(read_table(spark, tables_dir, "documents"), work_dir(spark, "secret-ledger"), path="doc_id")
    of_kind = lambda *kinds: F.filter("spans", lambda s: s["kind"].isin(*kinds))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    counts = [F.size(of_kind(kind)).cast("long").alias(f"n_{kind}") for kind in ("assign", "access", "hex")]
    digest = F.sha2(listed(of_kind("assign", "access", "hex")).cast("binary"), 256)
    return found.select("doc_id", *counts, digest.alias("base_sha256"), listed(F.col("spans")).alias("spans"))
