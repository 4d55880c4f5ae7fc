"""Recurring lines and passages: a template tree over token counts, leading tokens and variable fields.

Lines are read sentence by sentence, so a passage is found inside lines of
different extent.  A sentence descends the tree by its number of tokens and its
leading token to a leaf.  There its template keeps the constant tokens and
generalises the fields: tokens that hold a digit or an address and, in longer
sentences, capitalised ones such as names.

Fields are taken for variable only where they do vary: a template recurs once
many documents fill it differently, such as with their own page number.  A few
sentences that differ in a figure or a name state different facts and stay.  A
sentence without differences recurs when two documents hold it.

Recurring text is dropped everywhere but in the document of smallest id that holds it.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from itertools import pairwise

import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StructType

from cartvec.llm.common import prepare_python, stored

VARIABLE = re.compile(r"\d|://|@")
LETTER = re.compile(r"[^\W\d_]")
SENTENCE_END = re.compile(r"[.!?…]\s+|[。！？]+")


def sentences(line: str) -> list[str]:
    """The sentences of a line, which together give the line."""
    cuts = [0, *(m.end() for m in SENTENCE_END.finditer(line)), len(line)]
    return [line[a:b] for a, b in pairwise(cuts) if a < b] or [line]


def template(tokens: list[str], name_tokens: int = 8) -> str | None:
    """The path and template of a sentence in the tree, with ``*`` for each field; None for a sentence without fields.

    Capitalised tokens after the leading one are fields in sentences of at
    least ``name_tokens`` tokens, if three quarters of the tokens are constant.
    A sentence of figures with hardly a word has no fields.
    """
    size = len(tokens)
    figures = ["*" if not t.isalpha() and VARIABLE.search(t) else t for t in tokens]
    if size >= name_tokens:
        names = figures[:1] + ["*" if t[0].isupper() else t for t in figures[1:]]
        if 0 < 4 * names.count("*") <= size:
            return f"{size} {' '.join(names)}"
    if "*" in figures:
        words = sum(1 for t in figures if LETTER.search(t))
        if words >= 2 and 2 * words >= size:
            return f"{size} {' '.join(figures)}"
    return None


def shortened(text: str, doomed: set[int], cut: set[int]) -> tuple[str, int]:
    """The text without its recurring sentences, and the number of lines that lost some.

    ``doomed`` has the places of all recurring sentences, ``cut`` of those that go on their own.
    """
    kept, changed = [], 0
    for n, line in enumerate(text.split("\n")):
        parts = sentences(line)
        gone = [(n << 32) + j in doomed for j in range(len(parts))]
        if all(gone):
            changed += 1
            continue
        if any(gone):
            cuts, last = [(n << 32) + j in cut for j in range(len(parts))], len(parts) - 1
            rest = [s for j, s in enumerate(parts) if not (cuts[j] or gone[j] and cuts[j + 1 if j < last else j - 1])]
            if len(rest) < len(parts):
                changed += 1
                line = "".join(rest).rstrip()
        kept.append(line)
    return "\n".join(kept), changed


def _sentence_table(docs: DataFrame, id_col: str, text_col: str, alone_tokens: int) -> DataFrame:
    """One row for each sentence that is not blank: its document, place, wording and template, the last two as hashes."""
    code = lambda t: xxhash.xxh3_64_intdigest(t) >> 1

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, places, alone, wordings, templates = array("q"), array("q"), array("b"), array("q"), []
            for row, text in enumerate(batch.column(2)):
                for n, line in enumerate((text.as_py() or "").split("\n")):
                    for j, sentence in enumerate(sentences(line)):
                        tokens = sentence.split()
                        if tokens:
                            rows.append(row)
                            places.append((n << 32) + j)
                            alone.append(len(tokens) >= alone_tokens)
                            wordings.append(code(" ".join(tokens)))
                            path = template(tokens)
                            templates.append(None if path is None else code(path))
            taken = [batch.column(i).take(pa.array(rows, pa.int64())) for i in (0, 1)]
            columns = [pa.array(places, pa.int64()), pa.array(alone, pa.int8()).cast(pa.bool_()), pa.array(wordings, pa.int64()), pa.array(templates, pa.int64())]
            yield pa.RecordBatch.from_arrays([*taken, *columns], ["_id", "_row", "_at", "_alone", "_wording", "_template"])

    schema = StructType().add("_id", docs.schema[id_col].dataType).add("_row", LongType()).add("_at", LongType())
    schema = schema.add("_alone", BooleanType()).add("_wording", LongType()).add("_template", LongType())
    return docs.select(F.col(id_col).alias("_id"), "_row", text_col).mapInArrow(parse, schema)


def _recurring_wordings(parts: DataFrame, varied: int) -> DataFrame:
    """``(_wording, _first)`` of all recurring sentences, with the row that keeps its text."""
    holder = F.struct("_id", "_row")
    held = parts.groupBy("_wording").agg(F.min(holder).alias("low"), F.max(holder).alias("high"), F.first("_template").alias("_template"))
    held = stored(held.where("low != high or _template is not null"), "wordings")
    # Each wording counts for the first row that holds it, so a list within one document does not make a template.
    filled = held.where("_template is not null").groupBy("_template", "low").agg(F.count("*").alias("wordings"))
    filled = filled.groupBy("_template").agg(F.count("*").alias("rows"), F.min("low").alias("first")).where(F.col("rows") >= varied)
    joined = held.join(stored(filled.select("_template", "first"), "templates"), "_template", "left")
    recurring = joined.where("first is not null or low != high")
    return recurring.select("_wording", F.coalesce("first", "low")["_row"].alias("_first"))


def drop_recurring_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", alone_tokens: int = 4, varied: int = 10) -> DataFrame:
    """``docs`` without recurring lines and passages, and ``_lines_dropped`` (int), the number of lines that lost text.

    A sentence recurs when at least two rows hold it, or when its template is
    filled differently by at least ``varied`` rows; equal rows count once.
    Recurring sentences of fewer than ``alone_tokens`` tokens may be an
    abbreviation or an answer in running text, so they go only with their whole
    line, before a longer one that goes, or after it at the line's end.  Blank
    lines stay, as do null and empty texts.  A sentence repeated inside one
    document stays or goes as a whole.
    """
    prepare_python(docs.sparkSession)
    keyed = docs.withColumn("_row", F.xxhash64(id_col, text_col))
    parts = stored(_sentence_table(keyed, id_col, text_col, alone_tokens), "sentences")

    # Merge joins throughout: a broadcast table would grow with the corpus.
    recurring = stored(_recurring_wordings(parts, varied), "recurring")
    doomed = parts.select("_row", "_at", "_alone", "_wording").join(recurring.hint("merge"), "_wording").where("_row != _first")
    doomed = doomed.groupBy("_row").agg(F.collect_set("_at").alias("_doomed"), F.collect_set(F.when(F.col("_alone"), F.col("_at"))).alias("_cut"))
    joined = keyed.join(stored(doomed, "doomed").hint("merge"), "_row", "left")

    @F.pandas_udf("text string, changed int")
    def shorten(texts: pd.Series, doomed: pd.Series, cut: pd.Series) -> pd.DataFrame:
        rows = [(None, 0) if t is None else shortened(t, set(d.tolist()), set(c.tolist())) for t, d, c in zip(texts, doomed, cut)]
        return pd.DataFrame(rows, columns=["text", "changed"])

    hit = F.col("_doomed").isNotNull()
    joined = joined.withColumn("_new", shorten(F.when(hit, F.col(text_col)), "_doomed", "_cut"))
    text = F.when(hit, F.col("_new.text")).otherwise(F.col(text_col))
    return joined.withColumn("_lines_dropped", F.col("_new.changed")).withColumn(text_col, text).select(*docs.columns, "_lines_dropped")
