"""cartvec: a Spark-native product recommender built from purchase events.

The package turns raw JSON event streams (purchases, user profiles, product
records) into cleaned tables, per-user purchase histories, Word2Vec product
vectors, mean-pooled user vectors and top-k cosine recommendations.  Every
stage is a ``DataFrame -> DataFrame`` function so that it can run as a batch
job, inside a Structured Streaming query, or be composed into larger plans.

Subpackages
-----------
functions   column expressions: JSON decode/encode, stored-vector forms
sources     readers and writers: tables, topics (Kafka or replayed archives),
            model and user-vector storage, run directories
operators   cleaning, histories, vocabulary, embeddings, ranking, profiles
plans       end-to-end jobs that read a folder of tables
streaming   ingest, quarantine, watermark de-duplication, streamed serving
"""

__version__ = "0.1.0"
