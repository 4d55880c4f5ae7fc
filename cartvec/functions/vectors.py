"""Vector columns: MLlib's stored JSON form, norms, finiteness and cosine.

Vectors travel as ``ARRAY<DOUBLE>`` between operators.  The stored form is the
struct MLlib writes for a vector in JSON: type 1 (dense) with ``values``, or
type 0 (sparse) with ``size``, ``indices`` and ``values``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def stored_to_array(stored: Column | str) -> Column:
    """Plain doubles from a stored vector: dense values, or a sparse vector
    expanded to ``size`` elements with 0.0 where no index is given."""
    s = _col(stored)
    values = s.getField("values")
    size = s.getField("size")
    positions = F.map_from_arrays(s.getField("indices"), values)
    sparse = F.when(size <= 0, F.array().cast("array<double>")).otherwise(
        F.transform(F.sequence(F.lit(0), size - 1), lambda i: F.coalesce(positions[i], F.lit(0.0)))
    )
    return F.when(s.getField("type") == 0, sparse).otherwise(values.cast("array<double>"))


def array_to_stored(vector: Column | str) -> Column:
    """The dense stored form (type 1 and values) of a plain double array."""
    v = _col(vector)
    return F.struct(
        F.lit(1).cast("tinyint").alias("type"),
        F.lit(None).cast("int").alias("size"),
        F.lit(None).cast("array<int>").alias("indices"),
        v.cast("array<double>").alias("values"),
    )


def l2_norm(vector: Column | str) -> Column:
    """Euclidean length, summed in double."""
    v = _col(vector)
    return F.sqrt(F.aggregate(v, F.lit(0.0), lambda acc, x: acc + x.cast("double") * x.cast("double")))


def all_finite(vector: Column | str) -> Column:
    """True when no element is NaN, infinite or null."""
    v = _col(vector)
    return F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double")) < F.lit(float("inf"))))


def dot(a: Column | str, b: Column | str) -> Column:
    return F.aggregate(
        F.zip_with(_col(a), _col(b), lambda x, y: x.cast("double") * y.cast("double")),
        F.lit(0.0),
        lambda acc, x: acc + x,
    )


def cosine(a: Column | str, b: Column | str) -> Column:
    """Cosine similarity in double; 0.0 when either vector has zero length."""
    na, nb = l2_norm(a), l2_norm(b)
    return F.when((na == 0) | (nb == 0), F.lit(0.0)).otherwise(dot(a, b) / (na * nb))
