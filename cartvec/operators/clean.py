"""Cleaning landed tables: whole-row de-duplication and incomplete-row removal.

De-duplication compares rows exactly (case, white space and Unicode form
all count).  Null filters on the grouping columns are pushed below the aggregate and
into the scan by Catalyst.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartvec.functions.json import is_complete
from cartvec.schemas import PRODUCTS, PURCHASE_KEY, USERS


def drop_incomplete(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Drop rows where any of ``columns`` is null or NaN (empty strings stay).

    Written as one ``IS NOT NULL`` test per column so that the tests reach
    the Parquet scan as pushed filters.
    """
    cond = F.lit(True)
    for field in df.select(*(columns or df.columns)).schema.fields:
        c = F.col(field.name)
        cond = cond & c.isNotNull()
        if field.dataType.typeName() in ("float", "double"):
            cond = cond & ~F.isnan(c)
    return df.where(cond)


def clean_transactions(purchases: DataFrame) -> DataFrame:
    """Distinct complete purchases on (transaction_id, product_id, user_id, timestamp).

    Quantity is not part of a purchase's identity, so rows that differ only in
    it are repeats, and a null quantity removes nothing.  A reused
    transaction_id with any other field different is a separate purchase.
    """
    # Few purchases repeat, so merging repeats before the shuffle would only fill the memory
    # of the tasks that read large files.  Rows are dealt out first and compared once.
    keyed = purchases.select(*PURCHASE_KEY).repartition(*PURCHASE_KEY)
    return drop_incomplete(keyed.dropDuplicates(PURCHASE_KEY))


def clean_products(products: DataFrame) -> DataFrame:
    """Distinct product records with no null field and no NaN price.

    An id with conflicting records keeps one row per version.
    """
    cols = [f.name for f in PRODUCTS.fields]
    return products.select(*cols).dropDuplicates(cols).where(is_complete(PRODUCTS))


def clean_users(users: DataFrame) -> DataFrame:
    """Distinct user records with no null field; one row per version of an id."""
    cols = [f.name for f in USERS.fields]
    return users.select(*cols).dropDuplicates(cols).where(is_complete(USERS))
