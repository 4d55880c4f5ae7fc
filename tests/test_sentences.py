"""Training sentences built from bounded groups equal whole histories cut into pieces."""

from pyspark.sql import functions as F

from cartvec.operators import clean as C
from cartvec.operators.histories import history_positions, history_sentences, purchase_histories
from cartvec.schemas import TRANSACTIONS


def test_sentences_are_histories_cut_in_order(spark):
    rows = []
    for i in range(2500):
        # One very active user across many hours, with out-of-order arrival and reused ids.
        rows.append((i % 300, (i * 7) % 50, 1, 1, f"2024-03-{1 + (i * 13) % 28:02d} {(i * 5) % 24:02d}:{i % 60:02d}:{(i * 3) % 60:02d}"))
    rows += [(1, 3, 2, 1, "2024-03-01 10:00:00"), (0, 4, 2, 1, "2024-03-01 10:00:00"), (2, 5, 2, 1, "")]
    clean = C.clean_transactions(spark.createDataFrame(rows, TRANSACTIONS))
    full = {r["user_id"]: r["products"] for r in purchase_histories(clean).collect()}
    cut = {}
    for r in history_sentences(clean, 1000).orderBy("user_id", "chunk").collect():
        cut.setdefault(r["user_id"], []).append(r["products"])
    for user, history in full.items():
        expected = [history[i : i + 1000] for i in range(0, len(history), 1000)]
        assert cut[user] == expected
    positions = history_positions(clean).groupBy("user_id").agg(F.min("pos"), F.max("pos"), F.count("pos")).collect()
    for r in positions:
        assert (r[1], r[2], r[3]) == (1, len(full[r["user_id"]]), len(full[r["user_id"]]))
