"""The command line runs a build and answers requests from the published run."""

import os

import pytest
from pyspark.sql import functions as F

from cartvec import cli


def test_build_then_serve(spark, data_root, scratch):
    tables = os.path.join(data_root, "sf0.001")
    cli.main(["build", "--tables", tables, "--output", f"{scratch}/out", "--k", "5"])
    cli.main(["serve", "--output", f"{scratch}/out", "--requests", os.path.join(tables, "recommend_requests.parquet"),
              "--answers", f"{scratch}/answers", "--k", "5"])
    answers = spark.read.parquet(f"{scratch}/answers")
    assert answers.count() == spark.read.parquet(os.path.join(tables, "recommend_requests.parquet")).count()
    assert answers.where((F.col("status") == 200) & (F.size("recommendations") != 5)).count() == 0


def test_unknown_command_is_rejected():
    with pytest.raises(SystemExit):
        cli.main(["nothing"])
