"""Toxicity of texts from a lexicon that tolerates misspelling, read in context.

The lexicon is learned: words that labelled toxic texts hold far more often
than the others.  A Levenshtein automaton for each text word runs over the
trie of lexicon terms, so terms one edit away match too.  Each match is
weighed by its surroundings: between a pair of quotation marks it counts for less, near
further matches for more.  A logistic regression turns these sums into a score.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
import regex
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartvec.llm.common import Memo, prepare_python, stored

# A word, or a quotation mark with the digit before it, which makes it a sign of inches or the end of a quotation.
WORD = regex.compile(r"\p{L}[\p{L}\p{M}'’]*|\d?[\"“”„«»]")
# Each mark that opens a quotation, with those that close it.
QUOTES = {'"': '"', "“": "”", "”": "”", "„": "“”", "«": "»", "»": "«"}


def shortened(word: str) -> list[str]:
    """A word, and what is left of it without each of its letters."""
    return [word, *[word[:i] + word[i + 1 :] for i in range(len(word))]]


class Trie:
    """Terms with weights, searched by a Levenshtein automaton of one edit."""

    def __init__(self, terms: dict[str, float], fuzzy_length: int = 5):
        self.terms, self.fuzzy_length, self.root = terms, fuzzy_length, {}
        for term in terms:
            node = self.root
            for c in term:
                node = node.setdefault(c, {})
            node[""] = term
        self.shortened = {s for t in terms if len(t) >= fuzzy_length for s in shortened(t)}

    @staticmethod
    def _end(node: dict, rest: str) -> str | None:
        """The term that ends where ``rest`` leads from a node."""
        for c in rest:
            node = node.get(c)
            if not node:
                return None
        return node.get("")

    def find(self, word: str) -> tuple[str, int] | None:
        """The term equal to ``word`` or else the weightiest one within one edit, with the number of edits.

        Words and terms shorter than ``fuzzy_length`` match only as they stand.
        """
        if word in self.terms:
            return word, 0
        if len(word) < self.fuzzy_length:
            return None
        # Words one edit apart are equal once each has lost at most one letter.  Few words of a text pass this.
        if self.shortened.isdisjoint(shortened(word)):
            return None
        found, node = set(), self.root
        for i in range(len(word) + 1):
            # The edit lies here: what remains of the word must follow as it stands.
            found.add(self._end(node, word[i + 1 :]))
            for c, child in node.items():
                if c:
                    found |= {self._end(child, word[i:]), self._end(child, word[i + 1 :])}
            node = node.get(word[i]) if i < len(word) else None
            if not node:
                break
        found = {t for t in found if t and len(t) >= self.fuzzy_length}
        return (max(found, key=lambda t: (self.terms[t], t)), 1) if found else None


def context_features(text: str | None, find, weights: dict[str, float], window: int = 10) -> list[float]:
    """Sums over a text's matches: exact, misspelled, quoted, clustered, and their density."""
    hits, words, opened, since = [], 0, "", 0
    for token in WORD.findall(text or ""):
        if token[-1] in QUOTES:
            if opened and token[-1] in QUOTES[opened]:
                hits[since:] = [(*h[:3], True) for h in hits[since:]]
                opened = ""
            elif not opened and len(token) == 1:
                opened, since = token, len(hits)
            continue
        words += 1
        match = find(token.lower())
        if match:
            hits.append((words, weights[match[0]], match[1], False))
    exact = sum(w for _, w, e, q in hits if not e and not q)
    fuzzy = sum(w for _, w, e, q in hits if e and not q)
    quoted = sum(w for _, w, _, q in hits if q)
    near = sum(1 for a, b in zip(hits, hits[1:]) if b[0] - a[0] <= window and not (a[3] or b[3]))
    return [math.log1p(exact), float(exact > 0), math.log1p(fuzzy), math.log1p(quoted), math.log1p(near), (exact + fuzzy) / (words + 10.0)]


@dataclass
class ToxicityModel:
    """A lexicon and the regression over its context features."""

    weights: dict[str, float]
    coefficients: list[float]
    intercept: float

    def score(self, text: str | Column) -> Column:
        """Score from 0 to 1; null and empty texts get that of a text without matches."""
        weights, coefficients, intercept = self.weights, self.coefficients, self.intercept

        @F.pandas_udf("double")
        def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            find = _finder(weights)
            for texts in batches:
                sums = [intercept + sum(c * x for c, x in zip(coefficients, context_features(t, find, weights))) for t in texts]
                yield pd.Series([1 / (1 + math.exp(-max(-500.0, min(500.0, s)))) for s in sums], dtype="float64")

        return run(text)


_FINDERS: dict[int, Memo] = {}


def _finder(weights: dict[str, float]):
    """The worker's search in a lexicon, with the words met before; kept between tasks."""
    key = hash(tuple(weights.items()))
    if key not in _FINDERS:
        _FINDERS.clear()
        _FINDERS[key] = Memo(Trie(weights).find, bound=100_000)
    return _FINDERS[key].__getitem__


def _features(text: str | Column, weights: dict[str, float]) -> Column:
    @F.pandas_udf("array<double>")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        find = _finder(weights)
        for texts in batches:
            yield pd.Series([context_features(t, find, weights) for t in texts])

    return run(text)


def learn_lexicon(examples: DataFrame, min_texts: int = 3, min_odds: float = 1.5, min_z: float = 3.0) -> dict[str, float]:
    """Words of toxic ``examples (text, toxic)`` with their log odds: all that pass the tests, the surest first."""
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"(\p{L}[\p{L}\p{M}'’]*)"), F.lit(1)))
    size = examples.agg(F.sum("toxic"), F.count("*")).first()
    bad, good = float(size[0] or 0), float(size[1] - (size[0] or 0))
    counts = examples.select("toxic", F.explode(words).alias("word")).groupBy("word").agg(F.sum("toxic").alias("b"), F.count("*").alias("n"))
    b, g = F.col("b") + 0.5, F.col("n") - F.col("b") + 0.5
    odds = F.log(b / (bad + 1.0 - b)) - F.log(g / (good + 1.0 - g))
    scored = counts.where(F.col("b") >= min_texts).withColumn("odds", odds).withColumn("z", F.col("odds") / F.sqrt(1 / b + 1 / g))
    best = scored.where((F.col("odds") >= min_odds) & (F.col("z") >= min_z)).orderBy(F.desc("z"), "word")
    return {r["word"]: float(r["odds"]) for r in best.collect()}


def fit_toxicity(examples: DataFrame, text_col: str = "text", label_col: str = "toxic") -> ToxicityModel:
    """Learn from labelled texts (label 1: toxic); rows with a null label are left out.

    The lexicon passes through the driver, so the number of examples should have a bound.

    Without both labels among the examples, every text scores their share of
    toxic ones (0 for none).
    """
    prepare_python(examples.sparkSession)
    rows = examples.select(F.col(text_col).alias("text"), F.col(label_col).cast("int").alias("toxic")).where("toxic in (0, 1)")
    rows = stored(rows, "toxicity-examples")
    share = rows.agg(F.avg("toxic")).first()[0] or 0.0
    if share in (0.0, 1.0):
        return ToxicityModel({}, [0.0] * 6, 30.0 if share else -30.0)
    weights = learn_lexicon(rows)
    featured = stored(rows.select(F.col("toxic").cast("double").alias("label"), _features("text", weights).alias("x")), "toxicity-features")
    fitted = LogisticRegression(regParam=0.001, maxIter=50).fit(featured.select("label", array_to_vector("x").alias("features")))
    return ToxicityModel(weights, [float(c) for c in fitted.coefficients], float(fitted.intercept))
