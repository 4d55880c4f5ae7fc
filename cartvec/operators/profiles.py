"""Data-quality profiles of the landed tables, messages and saved vectors.

The recommender trusts its inputs; these operators measure where that trust
fails: conflicting records per id, reused transaction ids, purchases of
unknown users or products, late and undecodable messages, and saved vectors
that no longer match the model.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartvec.functions.json import decode_payload
from cartvec.functions.vectors import all_finite, l2_norm
from cartvec.operators.clean import clean_transactions
from cartvec.operators.embeddings import pool_token_vectors, vector_size, vector_table
from cartvec.schemas import PURCHASE_KEY, TOPIC_SCHEMAS, TRANSACTIONS


def purchase_log_profile(purchases: DataFrame) -> DataFrame:
    """One row: rows, complete_rows, distinct_purchases, buyers, products.

    A purchase is complete when its four identifying fields are non-null, and
    distinct complete purchases are exactly the rows of the cleaned table, so
    they, their buyers and their products are counted there.
    """
    complete = F.lit(True)
    for c in PURCHASE_KEY:
        complete = complete & F.col(c).isNotNull()
    landed = purchases.agg(F.count(F.lit(1)).alias("rows"), F.count(F.when(complete, 1)).alias("complete_rows"))
    kept = clean_transactions(purchases).agg(
        F.count(F.lit(1)).alias("distinct_purchases"),
        F.countDistinct("user_id").alias("buyers"),
        F.countDistinct("product_id").alias("products"),
    )
    return landed.crossJoin(kept)


def conflicting_versions(clean: DataFrame, key: str, distinct_of: str | None = None) -> DataFrame:
    """Ids with at least two clean versions: (key, versions[, distinct_<col>s])."""
    aggs = [F.count(F.lit(1)).alias("versions")]
    if distinct_of:
        aggs.append(F.countDistinct(distinct_of).alias(f"distinct_{distinct_of}s"))
    return clean.groupBy(key).agg(*aggs).where(F.col("versions") >= 2)


def reused_transaction_ids(clean: DataFrame) -> DataFrame:
    """Transaction ids carried by at least two clean purchases: (transaction_id, purchases, users)."""
    return (
        clean.groupBy("transaction_id")
        .agg(F.count(F.lit(1)).alias("purchases"), F.countDistinct("user_id").alias("users"))
        .where(F.col("purchases") >= 2)
    )


def orphan_purchases(clean: DataFrame, products: DataFrame, users: DataFrame) -> DataFrame:
    """Clean purchases whose product or user has no record at all, with missing =
    'product', 'user' or 'both'.  Record ids are de-duplicated before the joins,
    so repeated records never multiply purchases."""
    known_products = products.where(F.col("product_id").isNotNull()).select("product_id").distinct().withColumn("_p", F.lit(True))
    known_users = users.where(F.col("user_id").isNotNull()).select("user_id").distinct().withColumn("_u", F.lit(True))
    flagged = clean.join(known_products, "product_id", "left").join(known_users, "user_id", "left")
    missing = (
        F.when(F.col("_p").isNull() & F.col("_u").isNull(), "both")
        .when(F.col("_p").isNull(), "product")
        .when(F.col("_u").isNull(), "user")
    )
    return flagged.select(*PURCHASE_KEY, missing.alias("missing")).where(F.col("missing").isNotNull())


def _parsed_by_topic(messages: DataFrame, schemas: dict, keep: list[str]) -> DataFrame:
    """Messages with one struct column per topic, parsed only for that topic's messages.

    The parse is projected once; later expressions read the projected
    struct, so each message is parsed exactly once.
    """
    text = F.col("value").cast("string")
    return messages.select(
        *keep, *[F.when(F.col("topic") == topic, decode_payload(text, schema)).alias(f"_{_slug(topic)}") for topic, schema in schemas.items()]
    )


def decode_topics(messages: DataFrame, schemas: dict | None = None) -> DataFrame:
    """Decode every message with its topic's schema into one wide table.

    One JSON parse per message: only the branch of the message's own topic is
    evaluated.  Columns of other topics' schemas are null; a topic without a
    schema gives an all-null row.
    """
    schemas = schemas or TOPIC_SCHEMAS
    columns: dict[str, list[Column]] = {}
    types: dict[str, object] = {}
    for topic, schema in schemas.items():
        for f in schema.fields:
            columns.setdefault(f.name, []).append(F.col(f"_{_slug(topic)}").getField(f.name))
            types.setdefault(f.name, f.dataType)
    staged = _parsed_by_topic(messages, schemas, ["topic", "partition", "offset"])
    return staged.select(
        "topic",
        "partition",
        "offset",
        *[(F.coalesce(*cols) if len(cols) > 1 else cols[0]).cast(types[name]).alias(name) for name, cols in columns.items()],
    )


def _slug(topic: str) -> str:
    return "".join(ch if ch.isalnum() else "_" for ch in topic)


def message_decode_report(messages: DataFrame, schemas: dict | None = None) -> DataFrame:
    """Per topic: messages, complete, partial and unreadable decodes."""
    schemas = schemas or TOPIC_SCHEMAS
    staged = _parsed_by_topic(messages, schemas, ["topic"])
    complete = F.lit(False)
    unreadable = F.lit(True)
    for topic, schema in schemas.items():
        payload = F.col(f"_{_slug(topic)}")
        is_topic = F.col("topic") == topic
        complete = F.when(is_topic, _complete_struct(payload, schema)).otherwise(complete)
        unreadable = F.when(is_topic, _unreadable_struct(payload, schema)).otherwise(unreadable)
    flags = staged.select("topic", complete.alias("_complete"), unreadable.alias("_unreadable"))
    return flags.groupBy("topic").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count(F.when(F.col("_complete"), 1)).alias("complete"),
        F.count(F.when(~F.col("_complete") & ~F.col("_unreadable"), 1)).alias("partial"),
        F.count(F.when(F.col("_unreadable"), 1)).alias("unreadable"),
    )


def _complete_struct(payload: Column, schema) -> Column:
    cond = payload.isNotNull()
    for f in schema.fields:
        c = payload.getField(f.name)
        cond = cond & c.isNotNull()
        if isinstance(f.dataType, (T.FloatType, T.DoubleType)):
            cond = cond & ~F.isnan(c)
    return cond


def _unreadable_struct(payload: Column, schema) -> Column:
    cond = F.lit(True)
    for f in schema.fields:
        cond = cond & payload.getField(f.name).isNull()
    return payload.isNull() | cond


EVENT_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"


def event_time(text: Column) -> Column:
    """A 'yyyy-MM-dd HH:mm:ss' UTC text as a timestamp; null when not in exactly that form."""
    parsed = F.try_to_timestamp(F.concat(text, F.lit("Z")), F.lit("yyyy-MM-dd HH:mm:ssX"))
    return F.when(text.rlike(EVENT_TIME_PATTERN), parsed)


def late_messages(messages: DataFrame, threshold_seconds: int = 3600, schema=TRANSACTIONS) -> DataFrame:
    """Messages whose own timestamp lies more than ``threshold_seconds`` before the broker time.

    (partition, offset, event_time, broker_time, lateness_seconds), lateness
    rounded down to whole seconds; messages without a well-formed timestamp are skipped.
    """
    payload = decode_payload(F.col("value"), schema)
    texts = messages.select("partition", "offset", F.col("timestamp").alias("broker_time"), payload.getField("timestamp").alias("_text"))
    staged = texts.select("partition", "offset", event_time(F.col("_text")).alias("event_time"), "broker_time").where(
        F.col("event_time").isNotNull()
    )
    micros = F.unix_micros("broker_time") - F.unix_micros("event_time")
    lateness = F.floor(micros / F.lit(1_000_000)).cast("bigint")
    return staged.select("partition", "offset", "event_time", "broker_time", lateness.alias("lateness_seconds")).where(
        F.col("lateness_seconds") > threshold_seconds
    )


def user_vocabulary_coverage(clean: DataFrame, vectors: DataFrame) -> DataFrame:
    """Per purchaser: purchases, known_purchases (tokens with a vector), distinct_products."""
    words = vector_table(vectors).groupBy(F.col("word").alias("token")).agg(F.count(F.lit(1)).alias("_vectors"))
    tokens = clean.select("user_id", F.col("product_id").cast("string").alias("token"))
    # Most users buy a product once, so counting pairs before the shuffle would only fill the
    # memory of its tasks.  Rows are dealt out first, and users are then counted from pairs.
    pairs = tokens.repartition("user_id", "token").groupBy("user_id", "token").agg(F.count(F.lit(1)).alias("_n"))
    flagged = pairs.join(words, "token", "left")
    return flagged.groupBy("user_id").agg(
        F.sum(F.col("_n") * F.coalesce("_vectors", F.lit(1))).alias("purchases"),
        F.coalesce(F.sum(F.col("_n") * F.col("_vectors")), F.lit(0)).alias("known_purchases"),
        F.count("token").alias("distinct_products"),
    )


def model_vector_check(vectors: DataFrame, products: DataFrame) -> DataFrame:
    """Per model word: dims, finite, norm, in_catalog."""
    catalog = (
        products.where(F.col("product_id").isNotNull())
        .select(F.col("product_id").cast("string").alias("word"))
        .distinct()
        .withColumn("in_catalog", F.lit(True))
    )
    checked = vectors.select(
        F.col("word"),
        F.size("vector").cast("int").alias("dims"),
        all_finite("vector").alias("finite"),
        l2_norm("vector").alias("norm"),
    )
    return checked.join(catalog, "word", "left").select(
        "word", "dims", "finite", "norm", F.coalesce(F.col("in_catalog"), F.lit(False)).alias("in_catalog")
    )


def saved_vectors_consistency(saved: DataFrame, vectors: DataFrame, tolerance: float = 1e-6) -> DataFrame:
    """Per stored user: whether the stored vector equals the mean of the model's
    vectors over the stored history (unknown tokens counted), within ``tolerance``."""
    table = vector_table(vectors)
    dims = vector_size(table)
    tokens = saved.select("user_id", F.explode("products").alias("token"))
    recomputed = pool_token_vectors(tokens, table, "user_id", dims).select("user_id", F.col("user_vector").alias("_expected"))
    joined = saved.select("user_id", "user_vector").join(recomputed, "user_id", "left")
    expected = F.coalesce(F.col("_expected"), F.array_repeat(F.lit(0.0), dims))
    same = (F.size("user_vector") == F.size(expected)) & F.forall(
        F.zip_with("user_vector", expected, lambda a, b: F.abs(a - b) <= F.lit(tolerance)), lambda ok: F.coalesce(ok, F.lit(False))
    )
    return joined.select("user_id", F.coalesce(same, F.lit(False)).alias("consistent"))


def popular_products(clean: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most purchased products: (rank, product_id as text, purchases, buyers).

    Ranked by clean purchases, then distinct buyers, then product id as text.
    A partial aggregate per product followed by a distributed top-k; the
    limit is the report.
    """
    counts = clean.groupBy("product_id").agg(F.count(F.lit(1)).alias("purchases"), F.countDistinct("user_id").alias("buyers"))
    token = F.col("product_id").cast("string")
    top = counts.select(token.alias("product_id"), "purchases", "buyers").orderBy(
        F.col("purchases").desc(), F.col("buyers").desc(), F.col("product_id").asc()
    ).limit(k)
    ranked = Window.orderBy(F.col("purchases").desc(), F.col("buyers").desc(), F.col("product_id").asc())
    return top.select(F.row_number().over(ranked).cast("int").alias("rank"), "product_id", "purchases", "buyers")


def one_record_per_product(clean_products: DataFrame) -> DataFrame:
    """(product_id, name, category): one clean version per product, the smallest (name, category)."""
    return clean_products.groupBy("product_id").agg(F.min(F.struct("name", "category")).alias("_d")).select(
        "product_id", F.col("_d.name").alias("name"), F.col("_d.category").alias("category")
    )


def category_affinity(clean: DataFrame, clean_products: DataFrame) -> DataFrame:
    """Per purchaser and category: purchases in the category and their share of
    the user's purchases of catalogued products.  Purchases of products without
    a clean record are left out of both counts."""
    categories = one_record_per_product(clean_products).select("product_id", "category")
    counted = clean.join(categories, "product_id").groupBy("user_id", "category").agg(F.count(F.lit(1)).alias("purchases"))
    per_user = Window.partitionBy("user_id")
    return counted.select("user_id", "category", "purchases", (F.col("purchases") / F.sum("purchases").over(per_user)).alias("share"))
