"""Command line for the recommender's scheduled jobs.

    spark-submit --py-files cartvec.zip cartvec/cli.py build --tables DIR --output ROOT [--k 10]
    spark-submit ... cartvec/cli.py ingest --servers HOST:PORT --topic shop.transactions --entity purchases \\
        --table PATH --checkpoint PATH [--trigger "30 seconds"]
    spark-submit ... cartvec/cli.py serve --output ROOT --requests PATH --answers PATH
    spark-submit ... cartvec/cli.py refresh --servers HOST:PORT --landed ROOT --output ROOT [--k 10]

``build`` cleans the landed tables in DIR, trains product vectors, pools user
vectors, writes top-k recommendations and publishes a new run under ROOT.
``ingest`` lands one Kafka topic as a table (drains and stops without
``--trigger``).  ``serve`` answers a request log from the latest published run.  ``refresh``
drains the three Kafka topics into landed tables under ``--landed`` (only new
messages on later runs) and publishes a new run built from everything landed.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from cartvec.operators.embeddings import TrainingParams
from cartvec.operators.requests import answer_requests, parse_requests
from cartvec.plans.training import PARALLEL, build_recommender, refresh
from cartvec.schemas import PRODUCTS, PRODUCTS_TOPIC, TRANSACTIONS, TRANSACTIONS_TOPIC, USERS, USERS_TOPIC
from cartvec.session import build_session
from cartvec.sources import storage
from cartvec.sources.tables import read_table
from cartvec.sources.topics import read_topic
from cartvec.streaming.ingest import ingest


def _build(spark: SparkSession, args) -> None:
    run = build_recommender(
        spark,
        read_table(spark, args.tables, "purchase_log"),
        read_table(spark, args.tables, "user_records"),
        read_table(spark, args.tables, "product_records"),
        args.output,
        TrainingParams(num_partitions=args.partitions),
        k=args.k,
    )
    print(run)


def _ingest(spark: SparkSession, args) -> None:
    schema = {"purchases": TRANSACTIONS, "users": USERS, "products": PRODUCTS}[args.entity]
    stream = read_topic(spark, args.servers, args.topic, max_offsets_per_trigger=args.max_offsets)
    query = ingest(stream, schema, args.table, args.checkpoint, fmt=args.format, trigger=args.trigger or "available_now", wait=False)
    query.awaitTermination()


def _serve(spark: SparkSession, args) -> None:
    run = storage.current_run(spark, args.output)
    saved = storage.read_user_vectors(spark, f"{run}/user_vectors")
    vectors = storage.load_product_vectors(spark, f"{run}/model")
    requests = spark.read.parquet(args.requests)
    answer_requests(parse_requests(requests), saved, vectors, args.k).write.parquet(args.answers)


def _refresh(spark: SparkSession, args) -> None:
    topics = {"purchases": args.purchases_topic, "users": args.users_topic, "products": args.products_topic}
    streams = {entity: read_topic(spark, args.servers, topic) for entity, topic in topics.items()}
    print(refresh(spark, streams, args.landed, args.output, k=args.k, params=TrainingParams(num_partitions=args.partitions)))


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="cartvec")
    commands = parser.add_subparsers(dest="command", required=True)
    build = commands.add_parser("build", help="train and publish a recommender run")
    build.add_argument("--tables", required=True)
    build.add_argument("--output", required=True)
    build.add_argument("--k", type=int, default=10)
    build.add_argument("--partitions", type=int, default=PARALLEL.num_partitions)
    ingest = commands.add_parser("ingest", help="land one Kafka topic as a table")
    ingest.add_argument("--servers", required=True)
    ingest.add_argument("--topic", required=True)
    ingest.add_argument("--entity", choices=["purchases", "users", "products"], required=True)
    ingest.add_argument("--table", required=True)
    ingest.add_argument("--checkpoint", required=True)
    ingest.add_argument("--format", default="parquet", choices=["parquet", "json"])
    ingest.add_argument("--trigger")
    ingest.add_argument("--max-offsets", type=int, dest="max_offsets")
    serve = commands.add_parser("serve", help="answer a request log from the latest published run")
    serve.add_argument("--output", required=True)
    serve.add_argument("--requests", required=True)
    serve.add_argument("--answers", required=True)
    serve.add_argument("--k", type=int, default=10)
    again = commands.add_parser("refresh", help="drain the topics, then train and publish a run")
    again.add_argument("--servers", required=True)
    again.add_argument("--landed", required=True)
    again.add_argument("--output", required=True)
    again.add_argument("--k", type=int, default=10)
    again.add_argument("--partitions", type=int, default=PARALLEL.num_partitions)
    again.add_argument("--purchases-topic", default=TRANSACTIONS_TOPIC, dest="purchases_topic")
    again.add_argument("--users-topic", default=USERS_TOPIC, dest="users_topic")
    again.add_argument("--products-topic", default=PRODUCTS_TOPIC, dest="products_topic")
    args = parser.parse_args(argv)
    spark = build_session(app_name=f"cartvec-{args.command}")
    {"build": _build, "ingest": _ingest, "serve": _serve, "refresh": _refresh}[args.command](spark, args)


if __name__ == "__main__":
    main(sys.argv[1:])
