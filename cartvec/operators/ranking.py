"""Top-k cosine ranking of product vectors for many query vectors.

Scoring every user against every product is users x products work, so it
never materialises pairs as rows, and neither table passes through the
driver.  Instead:

* A catalogue that fits one block goes to every task, and the queries are dealt
  over the tasks.  A task sorts the block's vectors into small groups that lie
  close together, and compares a query only with groups that may hold one of its
  best words, as queries stream past in Arrow batches.
* A larger catalogue is cut into clusters of similar vectors (k-means, trained
  with MLlib), and neighbouring clusters make up a block.  The k-th best
  similarity in a small sample of the catalogue tells which clusters may hold a
  better word; the rest is ruled out by the distance to the border between two
  clusters and to the box around a cluster's vectors.  The result is exact, and a
  query meets few blocks however many there are.
* Only the best k words per query leave a task, as one list.  With several
  blocks, a query's lists are merged in the end.

Ranking rule: similarity descending; similarities within 1e-9 of each other
are ties and go to the word that is smaller as text.  Cosine with a zero
vector is 0.0, so a zero query gets the smallest words, all scored 0.0.

The approximate variant has more and smaller clusters, and never looks beyond a
fixed share of them, the nearest ones.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartvec.functions.vectors import cosine, l2_norm
from cartvec.schemas import RECOMMENDATION
from cartvec.session import ship_package

TIE_TOLERANCE = 1e-9
# A task holds one block of the catalogue, so an executor with 16 cores holds up to 16.
# 4 MB fits about 40,000 5-dimensional products in one block.
DEFAULT_MAX_BLOCK_BYTES = 4 * 1024 * 1024
# MLlib may put a vector into a cluster whose squared distance is larger than the smallest by about this much.
ASSIGNMENT_ERROR = 1e-5
# A query without direction scores 0 everywhere, so it wants the smallest words; this many are kept at hand.
FIRST_WORDS = 1000
# Scores of at most this many (query, product) pairs are held in memory at once per task.
SCORE_CHUNK_CELLS = 1 << 22
# Vectors of a block that are compared with a query together.
GROUP_SIZE = 256
# Neighbouring groups of a block that are ruled out together.
SPAN = 16
# Words of the catalogue that every task knows, to tell early what a query's best words must reach.
SAMPLE_WORDS = 100_000


def _neighbours(points: np.ndarray, limit: int, weights: np.ndarray | None = None) -> list[np.ndarray]:
    """Positions of ``points`` in groups that lie close together and weigh at most ``limit``, or are all alike."""
    groups, todo = [], [np.arange(len(points))]
    while todo:
        rows = todo.pop()
        spread = np.ptp(points[rows], axis=0) if len(rows) else np.zeros(0)
        if (len(rows) if weights is None else weights[rows].sum()) <= limit or not spread.any():
            groups.append(np.sort(rows))
            continue
        order, half = np.argpartition(points[rows, spread.argmax()], len(rows) // 2), len(rows) // 2
        todo += [rows[order[:half]], rows[order[half:]]]
    return groups


def _limits(queries: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Similarities that no word in a box exceeds: 1 - distance^2 / 2 from the query to the box."""
    squares = np.zeros(np.broadcast_shapes(queries.shape, low.shape)[:-1])
    for d in range(queries.shape[-1]):
        q = queries[..., d]
        squares += np.maximum(np.maximum(low[..., d] - q, q - high[..., d]), 0) ** 2
    return 1 - squares / 2


class _Block:
    """One slice of the catalogue, in the order of its words as text, with groups of similar vectors."""

    def __init__(self, words: pa.Array, unit: np.ndarray):
        # Zero vectors have zero rows.  A word whose vector is not finite has no similarity.
        finite = np.isfinite(unit).all(axis=1)
        words, unit = words.filter(pa.array(finite)), unit[finite]
        order = pc.sort_indices(words)
        self.words, unit = words.take(order), unit[order.to_numpy()]
        self.groups = _neighbours(unit, GROUP_SIZE) if len(unit) else []
        self.vectors = [unit[g] for g in self.groups]
        self.low = np.array([v.min(axis=0) for v in self.vectors]).reshape(len(self.groups), -1)
        self.high = np.array([v.max(axis=0) for v in self.vectors]).reshape(len(self.groups), -1)
        spans = np.arange(0, len(self.groups), SPAN)
        self.span_low = np.minimum.reduceat(self.low, spans) if len(spans) else self.low
        self.span_high = np.maximum.reduceat(self.high, spans) if len(spans) else self.high
        self.group_of, self.place = np.empty(len(unit), np.int64), np.empty(len(unit), np.int64)
        for i, g in enumerate(self.groups):
            self.group_of[g], self.place[g] = i, np.arange(len(g))

    def limits(self, queries: np.ndarray) -> np.ndarray:
        """(query, group) similarities that no word of the group exceeds."""
        return _limits(queries[:, None], self.low, self.high)

    def within(self, queries: np.ndarray, rows: np.ndarray, spans: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(query, group, limit) of all groups in the given (query, span) pairs."""
        groups = (spans[:, None] * SPAN + np.arange(SPAN)).ravel()
        rows, inside = np.repeat(rows, SPAN), groups < len(self.groups)
        rows, groups = rows[inside], groups[inside]
        return rows, groups, _limits(queries[rows], self.low[groups], self.high[groups])


def _unit_rows(vectors: DataFrame) -> DataFrame:
    norm = l2_norm("vector")
    return vectors.select(
        "word",
        F.when(norm > 0, F.transform("vector", lambda x: x / norm))
        .otherwise(F.transform("vector", lambda x: F.lit(0.0)))
        .alias("unit"),
    )


def _to_matrix(values: pa.Array, dims: int) -> np.ndarray:
    flat = values.flatten().to_numpy(zero_copy_only=False).astype(np.float64, copy=False)
    return flat.reshape(-1, dims) if dims else flat.reshape(len(values), 0)


def _unit_queries(column: pa.Array, dims: int) -> tuple[np.ndarray, np.ndarray]:
    """Unit vectors of a column of queries (zero rows for nulls and zero vectors), and which are not null."""
    valid = ~pc.is_null(column).to_numpy(zero_copy_only=False)
    lengths = pc.fill_null(pc.list_value_length(column), 0).to_numpy(zero_copy_only=False)
    if np.any(lengths[valid] != dims):
        raise ValueError(f"query vectors must have {dims} elements")
    queries = np.zeros((len(column), dims))
    if valid.any():
        queries[valid] = _to_matrix(column.filter(pa.array(valid)), dims)
    norms = np.linalg.norm(queries, axis=1)
    return np.divide(queries, norms[:, None], out=np.zeros_like(queries), where=norms[:, None] > 0), valid


def _best(rows: np.ndarray, words: np.ndarray, sims: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The best ``k`` of each query by the ranking rule, ordered by query and rank."""
    # One number sorts much faster than two; what its rounding confuses is a tie anyway.
    order = np.argsort(4.0 * rows - sims)
    rows, words, sims = rows[order], words[order], sims[order]
    first = np.diff(rows, prepend=-1) != 0
    apart = first.copy()
    apart[1:] |= sims[:-1] - sims[1:] > TIE_TOLERANCE
    if not apart.all():
        order = np.argsort(np.cumsum(apart) * (words.max() + 1) + words)
        words, sims = words[order], sims[order]
    starts = np.flatnonzero(first)
    keep = np.arange(len(rows)) - np.repeat(starts, np.diff(starts, append=len(rows))) < k
    return rows[keep], words[keep], sims[keep]


def _upto(counts: np.ndarray) -> np.ndarray:
    """0, 1, ... below each count, one after the other."""
    return np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)


def _search(queries: np.ndarray, block: _Block, k: int, left_out: tuple[np.ndarray, np.ndarray], floors: np.ndarray | None = None):
    """(query, word, similarity) of every query's best ``k`` words in the block, ordered by query and rank.

    ``left_out`` holds (query, word) positions, and words below a query's floor may be missing.
    """
    m, n = len(queries), len(block.words)
    if not (m and n and k > 0):
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)
    floors = np.full(m, -2.0) if floors is None else np.maximum(floors, -2.0)
    skip, skipped = left_out
    want = k + np.bincount(skip, minlength=m)
    # A query without direction scores 0 everywhere: its best words are the smallest.
    blind = ~queries.any(axis=1)
    counts = np.minimum(want, n) * blind
    rows, words = np.repeat(np.arange(m), counts), _upto(counts)
    keep = ~np.isin(rows * n + words, skip * n + skipped)
    found = [(rows[keep], words[keep], np.zeros(keep.sum()))]

    order = np.lexsort((skip, block.group_of[skipped]))
    skip, skipped = skip[order], skipped[order]
    cuts = np.searchsorted(block.group_of[skipped], np.arange(len(block.groups) + 1))

    def scores(rows: np.ndarray, group: int) -> np.ndarray:
        vectors = block.vectors[group]
        if len(vectors) > GROUP_SIZE:
            # All alike, so the smallest words are the best.
            vectors = vectors[: want.max()]
        sims = queries[rows] @ vectors.T
        away, places = skip[cuts[group] : cuts[group + 1]], block.place[skipped[cuts[group] : cuts[group + 1]]]
        if len(away):
            at = np.minimum(np.searchsorted(rows, away), len(rows) - 1)
            hit = (rows[at] == away) & (places < len(vectors))
            sims[at[hit], places[hit]] = -np.inf
        return sims

    def by_group(rows: np.ndarray, groups: np.ndarray):
        order = np.argsort(groups, kind="stable")
        rows, ends = rows[order], np.searchsorted(groups[order], np.arange(len(block.groups) + 1))
        return ((g, rows[lo:hi]) for g, (lo, hi) in enumerate(zip(ends[:-1], ends[1:])) if lo < hi)

    spans, seeing = _limits(queries[:, None], block.span_low, block.span_high), np.flatnonzero(~blind)
    # A close group tells early what a query's best words must reach.
    rows, groups, limits = block.within(queries, seeing, spans[seeing].argmax(axis=1))
    order = np.lexsort((-limits, rows))
    close = order[np.diff(rows[order], prepend=-1) != 0]
    for group, rows in by_group(rows[close], groups[close]):
        sims = scores(rows, group)
        if sims.shape[1] >= k:
            floors[rows] = np.maximum(floors[rows], np.partition(sims, -k, axis=1)[:, -k])
    held = 0
    rows, groups, limits = block.within(queries, *np.nonzero((spans >= (floors - 2 * TIE_TOLERANCE)[:, None]) & ~blind[:, None]))
    near = limits >= floors[rows] - 2 * TIE_TOLERANCE
    for group, rows in by_group(rows[near], groups[near]):
        sims = scores(rows, group)
        r, c = np.nonzero(sims >= (floors[rows] - TIE_TOLERANCE)[:, None])
        if len(r) > 2 * k * len(rows):
            floors[rows] = np.maximum(floors[rows], np.partition(sims, -k, axis=1)[:, -k])
            r, c = np.nonzero(sims >= (floors[rows] - TIE_TOLERANCE)[:, None])
        found.append((rows[r], block.groups[group][c], sims[r, c]))
        held += len(r)
        if held > SCORE_CHUNK_CELLS:
            found, held = [_best(*map(np.concatenate, zip(*found)), k)], 0
    rows, words, sims = map(np.concatenate, zip(*found))
    keep = blind[rows] | (sims >= floors[rows] - TIE_TOLERANCE)
    return _best(rows[keep], words[keep], sims[keep], k)


def _exclusions(column: pa.Array, block: _Block) -> tuple[np.ndarray, np.ndarray]:
    """(query, word) positions to remove from the scores; ``column`` holds a word or a list of words per query."""
    if isinstance(column.type, (pa.ListType, pa.LargeListType)):
        lengths = pc.fill_null(pc.list_value_length(column), 0).to_numpy(zero_copy_only=False).astype(np.int64)
        tokens, rows = column.flatten(), np.repeat(np.arange(len(column), dtype=np.int64), lengths)
    else:
        tokens, rows = column, np.arange(len(column), dtype=np.int64)
    found = pc.index_in(tokens.cast(pa.string()), value_set=block.words, skip_nulls=True)
    hit = ~pc.is_null(found).to_numpy(zero_copy_only=False)
    return rows[hit], pc.fill_null(found, 0).to_numpy(zero_copy_only=False).astype(np.int64)[hit]


def _left_out(batch: pa.RecordBatch, block: _Block, exclude_cols: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """(query, word) positions that a batch's queries leave out, each once."""
    pairs = [np.empty(0, np.int64)]
    for name in exclude_cols:
        rows, words = _exclusions(batch.column(name), block)
        pairs.append(rows * len(block.words) + words)
    return np.divmod(np.unique(np.concatenate(pairs)), max(len(block.words), 1))


def _as_rows(keys: pa.Array, valid: np.ndarray, found: tuple, words: pa.Array, names: list[str]) -> pa.RecordBatch:
    """One row per recommended word: key, rank, word, similarity."""
    rows, best, sims = found
    ranks = _upto(np.bincount(rows, minlength=len(keys))) + 1
    arrays = [keys.take(pa.array(rows)), pa.array(ranks.astype(np.int32)), words.take(pa.array(best)), pa.array(sims)]
    return pa.RecordBatch.from_arrays(arrays, names=names)


def _as_lists(keys: pa.Array, valid: np.ndarray, found: tuple, words: pa.Array, names: list[str]) -> pa.RecordBatch:
    """One row per query: key and its ranked list, null for a null query."""
    rows, best, sims = found
    items = pa.StructArray.from_arrays([words.take(pa.array(best)), pa.array(sims)], names=RECOMMENDATION.names)
    starts = np.concatenate([[0], np.cumsum(np.bincount(rows, minlength=len(keys)))]).astype(np.int32)
    lists = pa.ListArray.from_arrays(pa.array(starts, mask=np.append(~valid, False)), items)
    return pa.RecordBatch.from_arrays([keys, lists], names=names)


def _in_turn():
    """Sorts a task's rows by block, in each block the catalogue's words before the queries.

    One number, because Spark sorts by a number much faster than by a text.
    """
    return F.col("_block") * 2 + F.col("word").isNull().cast("int")


def _meeting(k: int, dims: int, exclude_cols: list[str], form, names: list[str]):
    """Work of one task: rows come sorted by block, in each block the catalogue's words before the queries.

    ``form`` turns a batch of queries and what they found into a record batch.
    """
    def score(batches):
        at, words, vectors, block = None, [], [], None
        for batch in batches:
            blocks = batch.column("_block").to_numpy(zero_copy_only=False)
            queries = pc.is_null(batch.column("word")).to_numpy(zero_copy_only=False)
            cuts = np.flatnonzero((np.diff(blocks) != 0) | (np.diff(queries.astype(np.int8)) != 0)) + 1
            for lo, hi in zip([0, *cuts], [*cuts, len(blocks)]):
                if lo == hi:
                    continue
                part = batch.slice(lo, hi - lo)
                if blocks[lo] != at:
                    at, words, vectors, block = blocks[lo], [], [], None
                if not queries[lo]:
                    words.append(part.column("word"))
                    vectors.append(_to_matrix(part.column("_vector"), dims))
                    continue
                if block is None:
                    block = _Block(pa.concat_arrays(words or [pa.array([], pa.string())]), np.concatenate(vectors or [np.empty((0, dims))]))
                    words, vectors = [], []
                for piece in _pieces(part, len(block.groups)):
                    asked, valid = _unit_queries(piece.column("_vector"), dims)
                    floors = piece.column("_floor").to_numpy(zero_copy_only=False) if "_floor" in piece.schema.names else None
                    rows, best, sims = _search(asked, block, k, _left_out(piece, block, exclude_cols), floors)
                    found = tuple(x[valid[rows]] for x in (rows, best, sims))
                    yield form(piece.column(names[0]), valid, found, block.words, names)

    return score


@dataclass
class _Clusters:
    """How a catalogue is cut: clusters of similar vectors, each dealt over one or more blocks."""

    centres: np.ndarray  # (c, d)
    sizes: np.ndarray  # words of each cluster
    slices: np.ndarray  # blocks of each cluster, numbered on from the cluster before
    probes: int  # clusters that a query may search, if those hold enough words
    boxes: tuple[np.ndarray, np.ndarray] | None = None  # (c, d) smallest and largest elements of each cluster's vectors

    @property
    def first_words(self) -> int:
        """The block of the smallest words, after those of the clusters."""
        return int(self.slices.sum())

    def reach(self, distances: np.ndarray, want: np.ndarray) -> np.ndarray:
        """Which clusters a query may search: the nearest ``probes``, or as many as hold the words it wants."""
        if self.probes >= len(self.centres):
            return np.ones(distances.shape, bool)
        allowed = distances <= np.partition(distances, self.probes - 1, axis=1)[:, self.probes - 1 : self.probes]
        short = np.flatnonzero(allowed @ self.sizes.astype(np.float64) < want)
        order = np.argsort(distances[short], axis=1)
        missing = np.cumsum(self.sizes[order], axis=1) - self.sizes[order] < want[short][:, None]
        rows, at = np.nonzero(missing)
        allowed[short[rows], order[rows, at]] = True
        return allowed

    def onward(self, queries: np.ndarray, want: np.ndarray, floors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(query, block) positions of all blocks that may hold a similarity of at least the query's floor.

        A cluster's vectors lie on its own side of the plane halfway between its centre and the
        query's nearest one, so they are at least as far from the query as that plane.
        """
        distances = (queries**2).sum(axis=1)[:, None] + (self.centres**2).sum(axis=1) - 2 * queries @ self.centres.T
        home, closest = distances.argmin(axis=1), distances.min(axis=1) + ASSIGNMENT_ERROR
        # Similarity of unit vectors is 1 - distance^2 / 2, and less for a zero vector.  The distance to the
        # plane is (distances - closest) / 2 / (distance of the centres), and centres are at most 2 apart.
        room = 8 * np.maximum(1 - floors + 2 * TIE_TOLERANCE, 0)
        rows, clusters = np.nonzero((distances <= (closest + 2 * np.sqrt(room))[:, None]) & self.reach(distances, want))
        between = ((self.centres[home[rows]] - self.centres[clusters]) ** 2).sum(axis=1)
        beyond = np.maximum(distances[rows, clusters] - closest[rows], 0)
        near = (beyond**2 <= room[rows] * between) | (between <= 1e-12)
        rows, clusters = rows[near], clusters[near]
        if self.boxes is not None:
            low, high = self.boxes
            asked = queries[rows]
            outside = np.maximum(np.maximum(low[clusters] - asked, asked - high[clusters]), 0)
            near = (outside**2).sum(axis=1) <= room[rows] / 4
            rows, clusters = rows[near], clusters[near]
        slices, starts = self.slices[clusters], (np.cumsum(self.slices) - self.slices)[clusters]
        return np.repeat(rows, slices), np.repeat(starts, slices) + _upto(slices)


def _wanted(batch: pa.RecordBatch, k: int, exclude_cols: list[str]) -> np.ndarray:
    """How many words hold a query's best ``k`` for certain: k and those to leave out."""
    want = np.full(batch.num_rows, k, np.int64)
    for name in exclude_cols:
        column = batch.column(name)
        lists = isinstance(column.type, (pa.ListType, pa.LargeListType))
        want += pc.fill_null(pc.list_value_length(column), 0).to_numpy(zero_copy_only=False) if lists else 1
    return want


def _pieces(batch: pa.RecordBatch, clusters: int):
    """A batch in slices for which a table of (query, cluster) cells stays small."""
    step = max(1, SCORE_CHUNK_CELLS // 4 // max(clusters, 1))
    return (batch.slice(lo, step) for lo in range(0, batch.num_rows, step))


def _routes(clusters: _Clusters, block_of: np.ndarray, sample: _Block, k: int, dims: int, exclude_cols: list[str]):
    """Write each query once for every block that may hold one of its best words, with the similarity these must reach.

    ``block_of`` numbers the blocks of the clusters' slices; the smallest words of all stand in the block after those.
    """
    smallest, leaves_out = int(block_of.max()) + 1, clusters.probes < len(clusters.centres)

    def met(clusters, queries, want, floors):
        step = max(1, SCORE_CHUNK_CELLS // 4 // len(clusters.centres))
        found = [clusters.onward(queries[lo : lo + step], want[lo : lo + step], floors[lo : lo + step]) for lo in range(0, len(queries), step)]
        return np.concatenate([(rows + i * step) * (smallest + 1) + block_of[slices] for i, (rows, slices) in enumerate(found)] or [np.empty(0, np.int64)])

    def route(batches):
        for batch in batches:
            for part in _pieces(batch, len(sample.groups)):
                queries, valid = _unit_queries(part.column("_vector"), dims)
                rows, _, sims = _search(queries, sample, k, _left_out(part, sample, exclude_cols))
                lengths, floors = np.bincount(rows, minlength=len(queries)), np.full(len(queries), -2.0)
                last = np.cumsum(lengths)[lengths == k] - 1
                floors[lengths == k] = sims[last] if k else 1.0
                want = _wanted(part, k, exclude_cols)
                pairs = met(clusters, queries, want, floors)
                # A search that leaves clusters out takes whatever the nearest ones with enough words hold.
                sure = met(replace(clusters, probes=1), queries, want, np.full(len(queries), -2.0)) if leaves_out else pairs[:0]
                # A query without direction finds its words among the smallest, unless it leaves out too many.
                simple = ~queries.any(axis=1) & (want <= k + FIRST_WORDS)
                pairs = np.concatenate([pairs, sure])
                pairs = np.concatenate([pairs[~simple[pairs // (smallest + 1)]], np.flatnonzero(simple) * (smallest + 1) + smallest])
                pairs = np.unique(pairs)
                rows, blocks = np.divmod(pairs, smallest + 1)
                floors = np.where(np.isin(pairs, sure), -2.0, floors[rows])
                sent = part.take(pa.array(rows))
                yield pa.RecordBatch.from_arrays([*sent.columns, pa.array(blocks.astype(np.int32)), pa.array(floors)],
                                                 names=[*sent.schema.names, "_block", "_floor"])

    return route


def _merged(k: int, form, names: list[str]):
    """Rank what each query found in all its blocks."""
    def merge(batches):
        for batch in batches:
            lists, valid = batch.column("_found"), ~pc.is_null(batch.column("_found")).to_numpy(zero_copy_only=False)
            lengths = pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False).astype(np.int64)
            items = lists.flatten()
            words, sims = (items.field(name) for name in RECOMMENDATION.names)
            order = pc.sort_indices(words)
            places = np.empty(len(words), np.int64)
            places[order.to_numpy()] = np.arange(len(words))
            found = _best(np.repeat(np.arange(len(lists)), lengths), places, sims.to_numpy(zero_copy_only=False), k)
            yield form(batch.column(names[0]), valid, found, words.take(order), names)

    return merge


def _parallelism(spark: SparkSession) -> int:
    """Tasks for scoring.  It costs (queries x catalogue) while the rows are small, so sizes in bytes would give too few."""
    return max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))


def _catalogue_stats(candidates: DataFrame):
    """Row count, text size and vector sizes of the catalogue, in one aggregate."""
    return candidates.agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.length("word")).alias("chars"),
        F.min(F.size("vector")).alias("lo"),
        F.max(F.size("vector")).alias("hi"),
    ).first()


def _plan_blocks(n: int, chars: int, dims: int, max_block_bytes: int) -> int:
    """How many blocks keep each block's matrix and words under ``max_block_bytes``."""
    estimate = n * (dims * 8 + 64) + chars
    return max(1, math.ceil(estimate / max_block_bytes))


def top_k_cosine(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    key: str = "user_id",
    query_vector: str = "user_vector",
    exclude: str | None = None,
    exclude_self: str | None = None,
    output: str = "rows",
    max_block_bytes: int = DEFAULT_MAX_BLOCK_BYTES,
    item: str = "product_id",
    approximate: bool = False,
    clusters: int | None = None,
    probe_fraction: float = 0.1,
    seed: int = 42,
) -> DataFrame:
    """Top ``k`` candidate words by cosine for every query row.

    ``queries`` has a key column, unique to each row, and a vector column (ARRAY
    of numbers; a null vector yields no rows, or a null list when ``output="array"``).
    ``candidates`` is (word, vector).  ``exclude`` names an array<string>
    (or string) column of words to leave out for that query, and
    ``exclude_self`` a column holding the query's own word.

    ``output="rows"`` gives (key, rank, <item>, similarity), ``item`` naming
    the column of recommended words (``product_id`` by default);
    ``output="array"`` gives (key, recommendations ARRAY<STRUCT<product_id,
    similarity>>) with one row per query.  ``queries`` is no stream; rank a
    stream batch by batch (see ``cartvec.streaming.serve``).
    """
    spark = queries.sparkSession
    ship_package(spark)
    vectors = candidates.select(F.col("word").cast("string").alias("word"), F.col("vector").cast("array<double>").alias("vector")).where("word is not null")
    sizes = _catalogue_stats(vectors)
    if sizes is None or sizes["lo"] is None:
        return _empty(spark, queries, key, output, item)
    if sizes["lo"] != sizes["hi"]:
        raise ValueError("candidate vectors differ in size")
    dims = int(sizes["lo"])
    exclude_cols = list(dict.fromkeys(c for c in (exclude, exclude_self) if c))
    asked = queries.select(key, F.col(query_vector).cast("array<double>").alias("_vector"), *[c for c in exclude_cols if c != key])
    unit = _unit_rows(vectors).withColumnRenamed("unit", "_vector")
    n_blocks, tasks = _plan_blocks(int(sizes["n"]), int(sizes["chars"] or 0), dims, max_block_bytes), _parallelism(spark)
    fields = [queries.schema[key], T.StructField("rank", T.IntegerType()), T.StructField(item, T.StringType()), T.StructField("similarity", T.DoubleType())]
    schema = T.StructType([T.StructField(f.name, f.dataType) for f in fields])
    form, result = _as_rows, schema
    if output == "array":
        form, result = _as_lists, T.StructType([schema[0], T.StructField("recommendations", T.ArrayType(RECOMMENDATION))])
    if n_blocks > 1 or approximate:
        lists = _search_clusters(asked, unit, int(sizes["n"]), k, dims, exclude_cols, n_blocks, clusters if approximate else 4 * n_blocks,
                                 probe_fraction if approximate else 1.0, seed)
        return lists.mapInArrow(_merged(k, form, result.names), result)
    asked = asked.withColumn("_chunk", F.pmod(F.xxhash64(key), F.lit(tasks)).cast("int"))
    unit = unit.withColumn("_chunk", F.explode(F.sequence(F.lit(0), F.lit(tasks - 1))))
    both = _together(asked, unit).withColumn("_block", F.lit(0))
    placed = both.repartitionById(tasks, F.col("_chunk")).sortWithinPartitions(_in_turn()).drop("_chunk")
    return placed.mapInArrow(_meeting(k, dims, exclude_cols, form, result.names), result)


def _together(queries: DataFrame, words: DataFrame) -> DataFrame:
    """Queries and catalogue rows in one table.  Where a row has no list it gets an
    empty one: passing many null lists to Python takes far longer."""
    lists = {f.name: F.array().cast(f.dataType) for f in queries.schema.fields if isinstance(f.dataType, T.ArrayType) and f.name not in words.columns}
    return queries.unionByName(words.withColumns(lists) if lists else words, allowMissingColumns=True)


def _search_clusters(asked: DataFrame, unit: DataFrame, n: int, k: int, dims: int, exclude_cols: list[str], n_blocks: int,
                     clusters: int | None, probe_fraction: float, seed: int) -> DataFrame:
    """(key, _found) with each query's best words, and a few more, from a catalogue cut into clusters."""
    spark, key = asked.sparkSession, asked.columns[0]
    rows = unit.sample(fraction=min(1.0, SAMPLE_WORDS / n), seed=seed).collect()
    sample = _Block(pa.array([r["word"] for r in rows], pa.string()), np.array([r["_vector"] for r in rows], np.float64).reshape(-1, dims))
    unit, centres, sizes, boxes = _cluster(unit, n, dims, clusters, seed)
    # Larger blocks meet a query less often.  Only a block that is copied to every task must stay small.
    limit = math.ceil(2 * n / n_blocks)
    slices = np.maximum(1, -(-sizes // limit))
    found = _Clusters(centres, sizes, slices, max(1, math.ceil(probe_fraction * len(centres))), boxes)
    starts = np.cumsum(slices) - slices
    # Small clusters that lie close together share a block; each slice of a large one has its own.
    small = np.flatnonzero(slices == 1)
    groups = _neighbours(centres[small], limit, sizes[small]) if len(small) else []
    block_of = np.full(found.first_words, -1)
    for i, members in enumerate(groups):
        block_of[starts[small[members]]] = i
    block_of[block_of < 0] = len(groups) + np.arange((block_of < 0).sum())
    smallest = int(block_of.max()) + 1

    numbers = [(c, block_of[starts[c] : starts[c] + slices[c]].tolist()) for c in range(len(centres))]
    numbers = spark.createDataFrame(numbers, "cluster int, _blocks array<int>")
    block = F.get("_blocks", F.pmod(F.xxhash64("word"), F.size("_blocks")).cast("int"))
    words = unit.join(F.broadcast(numbers), "cluster").select("word", "_vector", block.alias("_block"))
    words = words.unionByName(unit.orderBy("word").limit(k + FIRST_WORDS).select("word", "_vector", F.lit(smallest).alias("_block")))

    sent = T.StructType([*asked.schema.fields, T.StructField("_block", T.IntegerType()), T.StructField("_floor", T.DoubleType())])
    queries = asked.mapInArrow(_routes(found, block_of, sample, k, dims, exclude_cols), sent)
    # With few blocks each meets several chunks of the queries.
    chunks = math.ceil(2 * spark.sparkContext.defaultParallelism / (smallest + 1))
    queries = queries.withColumn("_chunk", F.pmod(F.xxhash64(key), F.lit(chunks)).cast("int"))
    words = words.withColumn("_chunk", F.explode(F.sequence(F.lit(0), F.lit(chunks - 1))))
    both = _together(queries, words).repartitionById((smallest + 1) * chunks, F.col("_block") * chunks + F.col("_chunk"))
    lists = T.StructType([asked.schema[0], T.StructField("_found", T.ArrayType(RECOMMENDATION))])
    met = both.drop("_chunk").sortWithinPartitions(_in_turn()).mapInArrow(_meeting(k, dims, exclude_cols, _as_lists, lists.names), lists)
    # A null query has a null list; collected bare it would vanish.
    return met.groupBy(key).agg(F.collect_list(F.struct("_found")).alias("_all")).select(key, F.flatten("_all._found").alias("_found"))


def _ranked(rows: DataFrame, key: str, item: str, k: int) -> DataFrame:
    """Each key's best ``k`` rows with their ``rank``: similarities that follow each other
    within the tie tolerance form a group, and a group is ordered by its words."""
    falling = Window.partitionBy(key).orderBy(F.col("similarity").desc(), F.col(item).asc())
    gap = F.coalesce(F.lag("similarity").over(falling) - F.col("similarity") > TIE_TOLERANCE, F.lit(False)).cast("int")
    grouped = rows.withColumn("_gap", gap).withColumn("_group", F.sum("_gap").over(falling.rowsBetween(Window.unboundedPreceding, 0)))
    best = Window.partitionBy(key).orderBy("_group", item)
    return grouped.withColumn("rank", F.row_number().over(best).cast("int")).where(F.col("rank") <= k).drop("_gap", "_group")


def _empty(spark: SparkSession, queries: DataFrame, key: str, output: str, item: str) -> DataFrame:
    if output == "array":
        return queries.select(key, F.lit(None).cast(T.ArrayType(RECOMMENDATION)).alias("recommendations"))
    field = queries.schema[key]
    schema = T.StructType([field, T.StructField("rank", T.IntegerType()), T.StructField(item, T.StringType()),
                           T.StructField("similarity", T.DoubleType())])
    return spark.createDataFrame([], schema)


def _cluster(unit: DataFrame, n: int, dims: int, clusters: int | None, seed: int) -> tuple[DataFrame, np.ndarray, np.ndarray, tuple[np.ndarray, np.ndarray]]:
    """Every unit vector with its k-means cluster (MLlib, distributed), and the clusters' centres, sizes and boxes.

    There are at most 4,096 clusters, so what is known of them stays small.
    """
    c = max(1, min(clusters or round(math.sqrt(n)), 4096, n))
    points = unit.withColumn("features", array_to_vector("_vector"))
    # Centres are trained on a bounded sample (about 32 points per cluster), as inverted-file
    # indexes usually are; every product is then assigned by the distributed transform.
    fraction = min(1.0, 32.0 * c / n)
    sample = (points.sample(fraction=fraction, seed=seed) if fraction < 1.0 else points).select("features").persist()
    try:
        model = KMeans(k=c, seed=seed, maxIter=10, initSteps=2, featuresCol="features", predictionCol="cluster").fit(sample)
    finally:
        sample.unpersist()
    centres = np.array([np.asarray(v, dtype=np.float64) for v in model.clusterCenters()])
    assigned = model.transform(points).drop("features")
    sizes = np.zeros(len(centres), np.int64)
    # A cluster without finite vectors has an empty box, which no query reaches.
    low, high = np.full((len(centres), dims), np.inf), np.full((len(centres), dims), -np.inf)
    finite = [F.when(F.abs(F.col("_vector")[i]) < 2, F.col("_vector")[i]) for i in range(dims)]
    ends = [F.array(*[end(x) for x in finite]).cast("array<double>").alias(name) for end, name in ((F.min, "low"), (F.max, "high"))]
    for row in assigned.groupBy("cluster").agg(F.count(F.lit(1)).alias("size"), *ends).collect():
        sizes[row["cluster"]] = row["size"]
        if None not in row["low"]:
            low[row["cluster"]], high[row["cluster"]] = row["low"], row["high"]
    return assigned, centres, sizes, (low, high)


def may_rank(queries: DataFrame, candidates: DataFrame, answer: str, k: int = 10, query_vector: str = "user_vector", seed: int = 42) -> DataFrame:
    """Queries whose ``answer`` vector may be among the best ``k`` candidates.

    An answer that ``k`` candidates beat is not among the best ``k``, whatever
    the others are.  About 20,000 candidates are enough to rule out most queries;
    only the rest needs ranking against the whole catalogue.
    """
    n = candidates.count()
    sample = candidates.sample(fraction=min(1.0, 20_000 / max(n, 1)), seed=seed).select(F.col("vector").cast("array<double>").alias("vector"))
    rows = [r["vector"] for r in sample.collect()]
    if not rows:
        return queries
    ship_package(queries.sparkSession)
    words = np.array(rows)
    norms = np.linalg.norm(words, axis=1)[:, None]
    words, dims = np.divide(words, norms, out=np.zeros_like(words), where=norms > 0), words.shape[1]

    def keep(batches):
        step = max(1, SCORE_CHUNK_CELLS // len(words))
        for batch in batches:
            for lo in range(0, batch.num_rows, step):
                part = batch.slice(lo, step)
                asked, _ = _unit_queries(part.column(query_vector), dims)
                answers, _ = _unit_queries(part.column(answer), dims)
                # Words count only if they are better by far more than ties are apart.
                own = (asked * answers).sum(axis=1) + 1000 * TIE_TOLERANCE
                yield part.filter(pa.array((asked @ words.T > own[:, None]).sum(axis=1) < k))

    return queries.mapInArrow(keep, queries.schema)


def nearest(candidates: DataFrame, query: list[float], k: int = 10) -> DataFrame:
    """The ``k`` candidate words nearest by cosine to one query vector, best first.

    A distributed scan with a partial top-k per task; the query vector is a
    literal, so only the query and the k-th best similarity cross the driver.
    Near-ties at the cut go to the smaller words, however many there are.
    """
    q = F.array(*[F.lit(float(x)) for x in query])
    scored = candidates.select(F.col("word").cast("string").alias("product_id"), cosine(F.col("vector"), q).alias("similarity"))
    cut = scored.select("similarity").orderBy(F.col("similarity").desc()).limit(k).agg(F.min("similarity")).first()[0]
    above = scored.where(F.col("similarity") > F.lit(cut) + TIE_TOLERANCE)
    level = scored.where(F.abs(F.col("similarity") - F.lit(cut)) <= TIE_TOLERANCE).orderBy("product_id").limit(k)
    found = above.unionByName(level).withColumn("_query", F.lit(0))
    return _ranked(found, "_query", "product_id", k).select("rank", "product_id", "similarity")
