"""Message payloads: JSON decoding with a declared schema, and compact encoding.

Decoding is permissive, as in the event pipeline it replaces: a field of the
wrong JSON type, a fraction in an integer field or an integer beyond 32 bits
becomes null, and anything that is not a JSON object becomes a row of nulls.
Nothing is filtered at this stage; cleaning happens later, in batch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def payload_text(value: Column | str) -> Column:
    """Message bytes as UTF-8 text (strings pass through unchanged)."""
    return F.col(value).cast("string") if isinstance(value, str) else value.cast("string")


def decode_payload(value: Column | str, schema: T.StructType) -> Column:
    """Parse a JSON payload into a struct of ``schema``; bad input gives nulls."""
    return F.from_json(payload_text(value), schema, {"mode": "PERMISSIVE"})


def decode(df: DataFrame, schema: T.StructType, value: str = "value", keep: list[str] | None = None) -> DataFrame:
    """Decode the payload column of a message DataFrame into the schema's columns.

    ``keep`` lists message columns (e.g. broker metadata) to carry along in front.
    """
    parsed = decode_payload(value, schema).alias("_payload")
    carried = [F.col(c) for c in (keep or [])]
    return df.select(*carried, parsed).select(*[F.col(c) for c in (keep or [])], *decoded_fields(F.col("_payload"), schema))


def decoded_fields(payload: Column, schema: T.StructType) -> list[Column]:
    return [payload.getField(f.name).alias(f.name) for f in schema.fields]


def is_complete(schema: T.StructType, prefix: str | None = None) -> Column:
    """True when every field of ``schema`` is non-null and no float field is NaN."""
    cond = F.lit(True)
    for f in schema.fields:
        c = F.col(f"{prefix}.{f.name}" if prefix else f.name)
        cond = cond & c.isNotNull()
        if isinstance(f.dataType, (T.FloatType, T.DoubleType)):
            cond = cond & ~F.isnan(c)
    return cond


def encode(df: DataFrame, columns: list[str] | None = None, value: str = "value") -> DataFrame:
    """Serialise each row as one compact JSON object that omits null fields.

    Fields keep the given column order; strings escape only quote, backslash
    and control characters; a 32-bit float is written as the shortest decimal
    that reads back as the same float and NaN as the string "NaN".  An
    all-null row gives ``{}``.
    """
    cols = columns or df.columns
    return df.select(F.to_json(F.struct(*[F.col(c) for c in cols]), {"ignoreNullFields": "true"}).alias(value))


def integral_json_number(body: Column | str, field: str = "user_id") -> Column:
    """The value of ``field`` when the body is a JSON object and the field is an
    integral JSON number (7 and 7.0 both give 7), else null.

    A numeric string such as "7", booleans, nulls, missing fields, non-objects,
    truncated text and an object with text after it all give null.  Ids beyond the 64-bit range give null.
    """
    text = payload_text(body)
    number = F.from_json(text, T.StructType([T.StructField(field, T.DoubleType())])).getField(field)
    # A JSON string holding a number fails the DOUBLE parse, except the special
    # strings NaN/Infinity, which are excluded by the finiteness test below.
    integral = number.isNotNull() & (F.abs(number) < F.lit(float("inf"))) & (number == F.floor(number))
    # Doubles hold every integer below 2^53 exactly; larger ids are read again from their text.
    exact_limit = float(2**53)
    as_text = F.from_json(text, T.StructType([T.StructField(field, T.StringType())])).getField(field)
    return F.when(integral & _is_one_value(text), F.when(F.abs(number) < F.lit(exact_limit), number.cast("bigint")).otherwise(_try_bigint(as_text)))


def _is_one_value(text: Column) -> Column:
    """Whether nothing but white space follows the first JSON value of a text.

    The parser stops after the first value; as an element of an array that
    ends in a mark, the text must reach the mark.
    """
    marked = F.from_json(F.concat(F.lit("["), text, F.lit(', {"_end": 1}]')), "array<struct<_end: int>>")
    return F.coalesce((F.size(marked) == 2) & (F.try_element_at(marked, F.lit(2))["_end"] == 1), F.lit(False))


def _try_bigint(text: Column) -> Column:
    decimal = text.try_cast(T.DecimalType(38, 10))
    return decimal.try_cast(T.LongType())
