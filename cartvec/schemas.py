"""Declared schemas of the three event streams and of the stored artefacts.

Schemas are applied on read and never inferred: every field is nullable and a
value that does not fit its declared type decodes to null.
"""

from __future__ import annotations

from pyspark.sql import types as T

TRANSACTIONS = T.StructType(
    [
        T.StructField("transaction_id", T.IntegerType()),
        T.StructField("product_id", T.IntegerType()),
        T.StructField("user_id", T.IntegerType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("timestamp", T.StringType()),
    ]
)

USERS = T.StructType(
    [
        T.StructField("user_id", T.IntegerType()),
        T.StructField("name", T.StringType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("gender", T.StringType()),
    ]
)

PRODUCTS = T.StructType(
    [
        T.StructField("product_id", T.IntegerType()),
        T.StructField("name", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("price", T.FloatType()),
    ]
)

# The fields that identify one purchase; quantity is deliberately not part of it.
PURCHASE_KEY = ["transaction_id", "product_id", "user_id", "timestamp"]

# Default topic names of the three streams.
TRANSACTIONS_TOPIC = "shop.transactions"
USERS_TOPIC = "shop.users"
PRODUCTS_TOPIC = "shop.products"

TOPIC_SCHEMAS = {
    TRANSACTIONS_TOPIC: TRANSACTIONS,
    USERS_TOPIC: USERS,
    PRODUCTS_TOPIC: PRODUCTS,
}

# Layout of a broker record, as delivered by Spark's Kafka source.
BROKER_RECORD = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
    ]
)

# MLlib's JSON form of a vector: type 1 dense (values), type 0 sparse (size, indices, values).
STORED_VECTOR = T.StructType(
    [
        T.StructField("type", T.ByteType()),
        T.StructField("size", T.IntegerType()),
        T.StructField("indices", T.ArrayType(T.IntegerType())),
        T.StructField("values", T.ArrayType(T.DoubleType())),
    ]
)

# A stored user-vector row: the history it was computed from and the vector.
STORED_USER_VECTORS = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("buyed_products", T.ArrayType(T.StringType())),
        T.StructField("product_embeddings", STORED_VECTOR),
    ]
)

RECOMMENDATION = T.StructType(
    [
        T.StructField("product_id", T.StringType()),
        T.StructField("similarity", T.DoubleType()),
    ]
)

# One answer to a recommendation request; status 400 has no recommendations.
RESPONSE = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("recommendations", T.ArrayType(RECOMMENDATION)),
    ]
)
