"""Product vectors (skip-gram Word2Vec over histories) and user vectors.

Training uses MLlib's Word2Vec with the recommender's defaults: 5
dimensions, minimum count 3, window 5, one iteration, step 0.025 and a fixed
seed.  A user vector is the sum of the known product vectors of the user's
purchases divided by the *full* number of purchases, unknown products
included; a user with no known product gets a zero vector.

User vectors are computed as grouped sums over (user, token) rows joined to
the vector table, never by passing a history array through a function, so a
very active user is summed partially on every map task before the shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.feature import Word2Vec, Word2VecModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartvec.operators.histories import history_entry, ordered_tokens


@dataclass(frozen=True)
class TrainingParams:
    vector_size: int = 5
    min_count: int = 3
    window_size: int = 5
    max_iter: int = 1
    step_size: float = 0.025
    seed: int = 42
    num_partitions: int = 1
    max_sentence_length: int = 1000


class EmptyVocabularyError(ValueError):
    """No product occurs at least ``min_count`` times."""


def product_vocabulary(clean: DataFrame, min_count: int = 3) -> DataFrame:
    """(product_id as text, n) for products with at least ``min_count`` clean purchases.

    Counts purchases, not distinct buyers: a repeat purchase counts again.
    """
    counts = clean.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    return counts.where(F.col("n") >= min_count).select(F.col("product_id").cast("string").alias("product_id"), "n")


def history_vocabulary(histories: DataFrame, min_count: int = 3, products: str = "products") -> DataFrame:
    """(product_id, n) for tokens occurring at least ``min_count`` times in histories."""
    tokens = histories.select(F.explode(products).alias("product_id"))
    counts = tokens.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    return counts.where(F.col("n") >= min_count)


def train_word2vec(histories: DataFrame, params: TrainingParams = TrainingParams(), products: str = "products") -> Word2VecModel:
    """Fit skip-gram vectors on histories treated as sentences.

    ``histories`` has ``user_id``, the token array and optionally ``chunk``
    (the sentence number within the user, see
    :func:`cartvec.operators.histories.history_sentences`).  Raises
    :class:`EmptyVocabularyError` naming ``min_count`` when no token reaches
    it.  Sentences are fed in a fixed layout, so with one training partition a
    fixed seed reproduces the same vectors.  More partitions spread the work
    over the cluster, and then the trainer's vectors differ from run to run.
    """
    if history_vocabulary(histories, params.min_count, products).isEmpty():
        raise EmptyVocabularyError(
            f"no product occurs at least min_count={params.min_count} times; lower min_count or add purchases"
        )
    order = ["user_id", "chunk"] if "chunk" in histories.columns else ["user_id"]
    # The trainer numbers its vocabulary in input order among equal counts, and that
    # numbering picks each word's seeded starting vector.  A fixed layout (hash of
    # the sentence into a set number of partitions, sorted within each) makes runs
    # repeatable and lets runs with different training partition counts start alike.
    layout = int(histories.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sentences = histories.select(*order, products).repartition(layout, *order).sortWithinPartitions(*order)
    word2vec = Word2Vec(
        vectorSize=params.vector_size,
        minCount=params.min_count,
        windowSize=params.window_size,
        maxIter=params.max_iter,
        stepSize=params.step_size,
        seed=params.seed,
        numPartitions=params.num_partitions,
        maxSentenceLength=params.max_sentence_length,
        inputCol=products,
        outputCol="_embedding",
    )
    return word2vec.fit(sentences.select(products))


def model_vectors(model: Word2VecModel) -> DataFrame:
    """(product_id, vector ARRAY<DOUBLE>) of a fitted model."""
    return model.getVectors().select(
        F.col("word").alias("product_id"), vector_to_array(F.col("vector")).alias("vector")
    )


def vector_table(vectors: DataFrame, word: str = "word", vector: str = "vector") -> DataFrame:
    """Normalise a vector table to (word, vector ARRAY<DOUBLE>)."""
    return vectors.select(F.col(word).cast("string").alias("word"), F.col(vector).cast("array<double>").alias("vector"))


def vector_size(vectors: DataFrame, vector: str = "vector") -> int:
    """The common element count of a vector table; raises if sizes differ or the table is empty."""
    row = vectors.agg(F.min(F.size(vector)).alias("lo"), F.max(F.size(vector)).alias("hi")).first()
    if row is None or row["lo"] is None:
        raise ValueError("the vector table is empty")
    if row["lo"] != row["hi"]:
        raise ValueError(f"vectors differ in size ({row['lo']} to {row['hi']})")
    return int(row["lo"])


def _with_vectors(tokens: DataFrame, table: DataFrame) -> DataFrame:
    """Tokens with their vector, if known.  There are far more purchases than products, so the
    vectors are hashed, which spares sorting the purchases by token."""
    return tokens.join(table.hint("shuffle_hash"), tokens["token"] == table["word"], "left")


def _pooled(known: DataFrame, key: str, dims: int, extra_aggs: list) -> DataFrame:
    sums = [F.sum(F.coalesce(F.col("vector")[i], F.lit(0.0))).alias(f"_s{i}") for i in range(dims)]
    pooled = known.groupBy(key).agg(F.count(F.lit(1)).alias("_n"), *sums, *extra_aggs)
    mean = F.array(*[F.col(f"_s{i}") / F.col("_n") for i in range(dims)]).alias("user_vector")
    return pooled, mean


def user_vectors(clean: DataFrame, vectors: DataFrame, dims: int | None = None) -> DataFrame:
    """(user_id, products, bought, user_vector) for every user with a clean purchase.

    ``vectors`` is (word, vector).  One left join of purchases to vectors on
    the product token, then one aggregation per user that computes the
    per-dimension sums and, only when selected, the ordered history
    (``products``) and the distinct tokens bought (``bought``, bounded by the
    catalogue rather than by the history length).
    """
    table = vector_table(vectors)
    dims = dims or vector_size(table)
    tokens = clean.select(
        "user_id", "timestamp", "transaction_id", "product_id", F.col("product_id").cast("string").alias("token")
    )
    known = _with_vectors(tokens, table)
    pooled, mean = _pooled(
        known,
        "user_id",
        dims,
        [ordered_tokens(F.collect_list(history_entry())).alias("products"), F.collect_set("token").alias("bought")],
    )
    return pooled.select("user_id", "products", "bought", mean)


def pool_token_vectors(tokens: DataFrame, vectors: DataFrame, key: str = "user_id", dims: int | None = None) -> DataFrame:
    """(key, purchases, user_vector) from (key, token) rows: the mean over all
    tokens of the known tokens' vectors, unknown tokens counting in the divisor."""
    table = vector_table(vectors)
    dims = dims or vector_size(table)
    known = _with_vectors(tokens, table)
    pooled, mean = _pooled(known, key, dims, [])
    return pooled.select(key, F.col("_n").alias("purchases"), mean)
