"""Helpers that the operators of this subpackage share."""

from __future__ import annotations

import json

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartvec.session import ship_package, work_dir

ARROW_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 32 << 20


def prepare_python(spark: SparkSession) -> None:
    """Make the package importable on the executors, and bound the bytes of one Arrow batch.

    Spark's default bounds a batch by rows alone, which long texts can make
    arbitrarily large.  A bound that the session already sets is kept.
    """
    ship_package(spark)
    if ARROW_BYTES not in spark.conf.getAll:
        spark.conf.set(ARROW_BYTES, str(BATCH_BYTES))


class Memo(dict):
    """Results of a function of one text, kept for the texts that were asked for lately.

    When ``bound`` results are held they become the older half, from which
    those that are asked for again return; the rest of it is dropped at the next turn.
    Results for texts of more than 64 characters are not held.
    """

    def __init__(self, function, bound: int = 200_000):
        super().__init__()
        self.function, self.bound, self.older = function, bound, {}

    def __missing__(self, text):
        if len(text) > 64:
            return self.function(text)
        result = self.older[text] if text in self.older else self.function(text)
        if len(self) >= self.bound:
            self.older = dict(self)
            self.clear()
        self[text] = result
        return result


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it back.

    Later stages then start from files that every executor can read, so a
    lost executor costs no recomputation of what lies before, and a join with
    the result is a plain one whose skewed partitions Spark can split.
    """
    path = f"{work_dir(df.sparkSession, name)}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def number_rows(df: DataFrame, group: str, order: str, out: str, chunk_rows: int = 50_000) -> DataFrame:
    """Number the rows of each group from 0 without gaps, in a column ``out`` (long).

    A window over a whole group would put a large group into one task.  Here
    the rows of all groups are dealt to hash chunks of about ``chunk_rows``
    rows; each chunk numbers its own rows of a group, and the chunks' counts
    give where each starts.  ``group`` holds no nulls.  ``order`` decides the
    chunk and the order inside it; only rows that are equal throughout may
    share a value.  ``df`` is read more than once, so it must not change.
    """
    rows = df.count()
    chunks = max(1, -(-rows // chunk_rows))
    dealt = df.withColumn("_chunk", F.pmod(F.xxhash64(F.col(order)), F.lit(chunks)).cast("int"))
    counts = dealt.groupBy(F.col(group).alias("_group"), F.col("_chunk").alias("_of")).agg(F.count("*").alias("_n"))
    before = Window.partitionBy("_group").orderBy("_of").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("_group", "_of", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    within = Window.partitionBy(group, "_chunk").orderBy(order)
    numbered = dealt.withColumn("_row", F.row_number().over(within) - 1)
    joined = numbered.join(starts, (F.col(group) == F.col("_group")) & (F.col("_chunk") == F.col("_of")))
    return joined.withColumn(out, F.col("_start") + F.col("_row")).drop("_group", "_of", "_start", "_row", "_chunk")


def _numbered_runs(group: str):
    """Arrow batches of one sorted partition with ``_run``, each row's number within its group's rows there."""
    def number(batches):
        last, count = object(), 0
        for batch in batches:
            runs = []
            for value in batch.column(group).to_pylist():
                count = count + 1 if value == last else 0
                last = value
                runs.append(count)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(runs, pa.int64())], [*batch.schema.names, "_run"])

    return number


def number_in_order(df: DataFrame, group: str, order: list[str], out: str, name: str, keep: list[str] | None = None) -> DataFrame:
    """Number the rows of each group from 0 in a given order, in a column ``out`` (long), and store them.

    Only the columns ``keep`` are stored beside ``group`` (default: all).

    All rows are sorted by range, so the rows of a large group lie in many
    tasks.  A range boundary cuts at most one group; only those groups, fewer
    than there are partitions, need to know how many of their rows lie in
    the partitions before.  ``group`` may be null, which is a group too.
    """
    prepare_python(df.sparkSession)
    ranged = df.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
    ranged = ranged.select(group, *keep) if keep is not None else ranged
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in ranged.schema) + ", _run bigint"
    rows = stored(ranged.mapInArrow(_numbered_runs(group), schema).withColumn("_part", F.spark_partition_id()), name)
    runs = rows.groupBy(F.col(group).alias("_group"), F.col("_part").alias("_in")).agg(F.count("*").alias("_n"))
    cut = runs.groupBy("_group").agg(F.collect_list(F.struct("_in", "_n")).alias("_runs")).where(F.size("_runs") > 1)
    before = lambda run: F.aggregate(F.filter("_runs", lambda r: r["_in"] < run["_in"]), F.lit(0).cast("long"), lambda n, r: n + r["_n"])
    cut = cut.select("_group", F.explode(F.transform("_runs", lambda r: F.struct(r["_in"].alias("_in"), before(r).alias("_before")))).alias("r")).select("_group", "r.*")
    joined = rows.join(F.broadcast(cut), F.col(group).eqNullSafe(F.col("_group")) & (F.col("_part") == F.col("_in")), "left")
    return joined.withColumn(out, F.col("_run") + F.coalesce("_before", F.lit(0))).drop("_run", "_part", "_group", "_in", "_before")


def small_table(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """A table of a few rows that the driver knows, without Python on the executors."""
    values = F.from_json(F.lit(json.dumps([dict(enumerate(r)) for r in rows])), "array<struct<%s>>" % ", ".join(f"`{i}`: {c.split()[1]}" for i, c in enumerate(schema.split(", "))))
    table = spark.range(1).select(F.explode(values).alias("r"))
    return table.select(*[F.col(f"r.{i}").alias(c.split()[0]) for i, c in enumerate(schema.split(", "))])


def utf8_bytes(text: Column) -> Column:
    """Length of a text in UTF-8 bytes; 0 for a null."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long")
