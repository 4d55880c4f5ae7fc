"""Secrets in every version of every file, with each distinct text scanned once.

A text is addressed by its SHA-256.  A ledger, a folder of Parquet files that
only grows, records which rules have been run on which texts and what they
found.  A scan works out which pairs of text and rule version the ledger
lacks, reads one copy of each such text, appends the outcome, and then looks up
every version's findings in the ledger.  All of it is built-in SQL functions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartvec.llm.common import stored

LEDGER = "blob string, rules array<string>, found array<struct<rule: string, start: bigint, end: bigint>>"


@dataclass(frozen=True)
class Rule:
    """A kind of secret: matches of ``pattern`` whose ``group`` has at least ``least`` characters.

    Raise ``version`` with every change of a rule; texts are then scanned for it again.
    """

    kind: str
    version: int
    pattern: str
    group: int = 0
    least: int = 1

    @property
    def name(self) -> str:
        return f"{self.kind}@{self.version}"


RULES = (
    Rule("assign", 1, r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", group=2, least=6),
    Rule("access", 1, r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", 1, r"[0-9a-f]{24,}"),
    Rule("private_key", 1, r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
)


def _matches(text: Column, rule: Rule) -> Column:
    """For each match in order: characters since the match before it, its length, and whether it is long enough."""
    pattern = F.lit(rule.pattern)
    gaps = F.split(text, rule.pattern, -1)
    pieces = F.zip_with(
        F.regexp_extract_all(text, pattern, F.lit(0)),
        F.regexp_extract_all(text, pattern, F.lit(rule.group)),
        lambda whole, secret: F.struct(F.length(whole).cast("long").alias("length"), (F.length(secret) >= rule.least).alias("kept")),
    )
    return F.transform(pieces, lambda m, i: F.struct(F.lit(rule.name).alias("rule"), i.alias("at"), F.length(F.get(gaps, i)).cast("long").alias("gap"), m["length"].alias("length"), m["kept"].alias("kept")))


def _scan(texts: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """Ledger rows for ``texts`` (blob, todo, text): the rules of ``todo`` run on each text."""
    nothing = F.lit(None)
    per_rule = [F.coalesce(F.when(F.array_contains("todo", r.name) & F.col("text").rlike(r.pattern), _matches(F.col("text"), r)).otherwise(nothing), F.array()) for r in rules]
    # Rows that are repeated whole bring the same text twice.
    hits = texts.select("blob", "todo", F.concat(*per_rule).alias("hits")).dropDuplicates(["blob"])
    each = hits.select("blob", "todo", F.explode_outer("hits").alias("m")).select("blob", "todo", "m.*")
    # Offsets are running sums, which stay linear in the number of matches of a long text.
    until = F.sum(F.col("gap") + F.col("length")).over(Window.partitionBy("blob", "rule").orderBy("at"))
    span = F.when(F.col("kept"), F.struct("rule", (until - F.col("length")).alias("start"), until.alias("end")))
    return each.select("blob", "todo", span.alias("span")).groupBy("blob").agg(F.first("todo").alias("rules"), F.collect_list("span").alias("found"))


def read_ledger(spark: SparkSession, ledger: str) -> DataFrame:
    """The ledger's rows; none if the folder does not exist yet."""
    try:
        return spark.read.schema(LEDGER).parquet(ledger)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], LEDGER)


def scan_versions(versions: DataFrame, ledger: str, path: str = "path", text: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The secrets of every row of ``versions``: (``path``, ``blob``, ``spans``).

    ``spans`` holds (kind, start, end) in code points, end exclusive, by start
    and then by the order of ``rules``.  A null text counts as empty and has
    none.  Repeated rows and null paths are kept; other columns are not read.
    The folder ``ledger`` is created or appended to.  A scan that fails before
    it appends leaves the ledger as it was; one that is repeated adds equal
    rows, which count once.
    """
    spark = versions.sparkSession
    content = F.coalesce(F.col(text), F.lit(""))
    addressed = versions.select(F.col(path).alias("path"), F.sha2(content.cast("binary"), 256).alias("blob"), content.alias("text"))
    addresses = stored(addressed.select("path", "blob"), "blob-addresses")
    names = F.array(*[F.lit(r.name) for r in rules])

    seen = read_ledger(spark, ledger).groupBy("blob").agg(F.array_distinct(F.flatten(F.collect_list("rules"))).alias("seen"))
    # One path stands for all copies of a text, so that a text with very many copies is read once.
    chosen = addresses.groupBy("blob").agg(F.min(F.struct("path")).alias("one"))
    todo = F.array_except(names, F.coalesce("seen", F.array().cast("array<string>")))
    chosen = chosen.join(seen, "blob", "left").select(F.col("blob").alias("of"), F.col("one.path").alias("from"), todo.alias("todo")).where(F.size("todo") > 0)
    chosen = stored(chosen, "unseen-blobs")
    texts = addressed.join(chosen, F.col("path").eqNullSafe(F.col("from")) & (F.col("blob") == F.col("of"))).select("blob", "todo", "text")
    _scan(texts, rules).write.mode("append").parquet(ledger)

    order = {r.name: i for i, r in enumerate(rules)}
    current = F.filter(F.array_distinct(F.flatten(F.collect_list("found"))), lambda s: s["rule"].isin(*order))
    place = lambda s: F.array_position(names, s["rule"])
    ordered = F.array_sort(F.transform(current, lambda s: F.struct(s["start"].alias("start"), place(s).alias("place"), s["end"].alias("end"))))
    kinds = F.array(*[F.lit(r.kind) for r in rules])
    spans = F.transform(ordered, lambda s: F.struct(F.element_at(kinds, s["place"].cast("int")).alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    known = read_ledger(spark, ledger).where(F.size("found") > 0).groupBy("blob").agg(spans.alias("spans"))
    none = F.array().cast("array<struct<kind: string, start: bigint, end: bigint>>")
    found = addresses.join(stored(known, "known-secrets"), "blob", "left")
    return found.select(F.col("path").alias(path), "blob", F.coalesce("spans", none).alias("spans"))
