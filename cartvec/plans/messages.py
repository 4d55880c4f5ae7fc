"""Jobs over raw broker messages: decoding, decode quality, lateness and publishing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartvec.functions.json import decode_payload, encode
from cartvec.operators import profiles as P
from cartvec.schemas import PRODUCTS, PRODUCTS_TOPIC, TRANSACTIONS, TRANSACTIONS_TOPIC, USERS, USERS_TOPIC
from cartvec.session import work_dir
from cartvec.sources import topics
from cartvec.sources.tables import read_table, table_path


def decode_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every message of the three topics decoded with its topic's schema, as one wide table."""
    return P.decode_topics(read_table(spark, tables_dir, "topic_messages"))


def message_decode_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic: how many messages decode completely, partially or not at all."""
    return P.message_decode_report(read_table(spark, tables_dir, "topic_messages"))


def late_message_report(spark: SparkSession, tables_dir: str, threshold_seconds: int = 3600) -> DataFrame:
    """Purchase messages whose own timestamp is more than an hour older than the broker time."""
    messages = read_table(spark, tables_dir, "topic_messages").where(F.col("topic") == TRANSACTIONS_TOPIC)
    return P.late_messages(messages, threshold_seconds)


def publish_rows(spark: SparkSession, rows: DataFrame, columns: list[str], topic: str, archive: str) -> DataFrame:
    """Encode rows as compact JSON messages, append them to a topic archive, and
    return the archived (topic, value) pairs as text."""
    messages = topics.as_messages(encode(rows, columns), topic)
    topics.append_to_archive(messages, archive)
    return topics.read_archive(spark, archive, topic).select("topic", F.col("value").cast("string").alias("value"))


def _publish(spark: SparkSession, tables_dir: str, table: str, schema, topic: str) -> DataFrame:
    archive = f"{work_dir(spark, 'publish')}/archive"
    rows = read_table(spark, tables_dir, table)
    return publish_rows(spark, rows, [f.name for f in schema.fields], topic, archive)


def publish_purchase_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed purchase row as one JSON message on the purchases topic."""
    return _publish(spark, tables_dir, "purchase_log", TRANSACTIONS, TRANSACTIONS_TOPIC)


def publish_user_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed user row as one JSON message on the users topic."""
    return _publish(spark, tables_dir, "user_records", USERS, USERS_TOPIC)


def publish_product_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed product row as one JSON message on the products topic."""
    return _publish(spark, tables_dir, "product_records", PRODUCTS, PRODUCTS_TOPIC)


def uniform_messages(records: DataFrame) -> DataFrame:
    """Each message decoded with its topic's schema and encoded again, for the topic ``<topic>.decoded``.

    Works on streams and tables; a message without a readable field becomes ``{}``.
    """
    text = F.lit(None).cast("string")
    for topic, schema in ((TRANSACTIONS_TOPIC, TRANSACTIONS), (USERS_TOPIC, USERS), (PRODUCTS_TOPIC, PRODUCTS)):
        again = F.to_json(decode_payload(F.col("value"), schema), {"ignoreNullFields": "true"})
        text = F.when(F.col("topic") == topic, F.coalesce(again, F.lit("{}"))).otherwise(text)
    known = records.where(F.col("topic").isin(TRANSACTIONS_TOPIC, USERS_TOPIC, PRODUCTS_TOPIC))
    return known.select(F.concat("topic", F.lit(".decoded")).alias("topic"), F.encode(text, "UTF-8").alias("value"))


def republish_decoded_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream all three topics, publish every message again as uniform JSON, and return what was published as text."""
    folder = work_dir(spark, "republish")
    records = topics.replay_topic(spark, table_path(tables_dir, "topic_messages"))
    topics.archive_stream(uniform_messages(records), f"{folder}/archive", f"{folder}/checkpoint").awaitTermination()
    return spark.read.parquet(f"{folder}/archive").select("topic", F.col("value").cast("string").alias("value"))


LATE_MESSAGE_REPORT_SQL = """
WITH m AS (
  SELECT partition, "offset", timestamp AS broker_time,
    json_extract_string(decode(value), '$.timestamp') AS t,
    json_type(decode(value), '$.timestamp') AS kind
  FROM topic_messages
  WHERE topic = 'shop.transactions' AND json_valid(decode(value))
),
e AS (
  SELECT partition, "offset", broker_time,
    CAST(strptime(t, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) AT TIME ZONE 'UTC' AS event_time
  FROM m WHERE kind = 'VARCHAR' AND regexp_full_match(t, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
)
SELECT partition, "offset", event_time, broker_time,
  CAST(floor((epoch_us(broker_time) - epoch_us(event_time)) / 1000000.0) AS BIGINT) AS lateness_seconds
FROM e WHERE floor((epoch_us(broker_time) - epoch_us(event_time)) / 1000000.0) > 3600
"""
