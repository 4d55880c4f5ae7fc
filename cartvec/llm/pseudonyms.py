"""Pseudonyms for personal numbers and dates that keep their format.

Card and account numbers, telephone numbers, IP addresses and dates found in a
text are permuted within their format by a keyed Feistel network and written
back in the same layout.  Equal values get equal pseudonyms in every document,
a date also across its written forms, and with the key the permutation can be
undone.  E-mail addresses get a keyed local part of their own.

Numbers count as personal only if they pass their format's own test: cards the
Luhn sum, international account numbers (IBAN) their remainder by 97, dates the calendar.
Everything happens inside the row, in built-in SQL functions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EMAIL = r"(?<![\w.+-])[\w.+-]+@[\w-]+(?:\.[\w-]+)+"
IBAN = r"\b[A-Z]{2}\d{2}(?: [A-Z0-9]{4}(?: (?=[A-Z]*\d)[A-Z0-9]{4}){1,6}(?: \d{1,3})?|[A-Z0-9]{11,30})\b"
YEAR, MONTH, DAY = r"(?:1[7-9]|20)\d\d", r"(?:0?[1-9]|1[0-2])", r"(?:[12]\d|3[01]|0?[1-9])"
ISO_DATE = rf"(?<![\w-]){YEAR}-(?:0[1-9]|1[0-2])-(?:0[1-9]|[12]\d|3[01])(?!-?\d)"
DOTTED_DATE = rf"(?<![\w.]){DAY}\.{MONTH}\.{YEAR}(?!\.?\w)"
MONTH_FIRST = rf"(?<![\w/]){MONTH}/{DAY}/{YEAR}(?!/?\w)"
DAY_FIRST = rf"(?<![\w/]){DAY}/{MONTH}/{YEAR}(?!/?\w)"
CARD = r"(?<![\w-])(?:[2-6]\d{3}(?:(?: \d{4}){3}|(?:-\d{4}){3})|3\d{3}[ -]\d{6}[ -]\d{5}|[2-6]\d{12,18})(?!-?\w)"
# Four single digits are a version number or a public name server.
OCTET = r"(?:25[0-5]|2[0-4]\d|1?\d?\d)"
IP = rf"(?<![\w.])(?!\d\.\d\.\d\.\d(?!\d))(?:{OCTET}\.){{3}}{OCTET}(?!\.?\w)"
ABROAD = r"(?<![\w+])\+\d{1,3}(?:[ .-]?\(?\d{1,4}\)?){2,6}(?!\w)"
PHONE = r"(?<!\w)(?:1[ .-]?)?\(\d{3}\)[ .-]?\d{3}[ .-]\d{4}(?!\w)|(?<![\w.-])(?:1[ .-])?(?:\d{3}-\d{3}-\d{4}|\d{3}\.\d{3}\.\d{4})(?![.-]?\w)"
SOCIAL = r"(?<![\w-])(?!000|666|9)\d{3}-(?!00)\d{2}-(?!0000)\d{4}(?!-?\w)"
NUMBERS = "|".join([IBAN, ISO_DATE, DOTTED_DATE, MONTH_FIRST, DAY_FIRST, CARD, IP, ABROAD, PHONE, SOCIAL])
# The look ahead spares most places of a text the trial of every format.
PERSONAL = rf"{EMAIL}|(?=[\d+(]|[A-Z]{{2}}\d)(?:{NUMBERS})"
DAYS_A, DAYS_B, FIRST_DAY = 5411, 27, "1700-01-01"  # 400 years have 5411 * 27 days.
ROUNDS = 8


def permute(left: Column, right: Column, a: Column, b: Column, key: str) -> Column:
    """The image ``(l, r)`` of a value under a keyed permutation of all pairs with ``left < a`` and ``right < b``.

    A Feistel network of modular additions; all four numbers are long.
    """
    def moved(half: Column, other: Column, size: Column, i: Column) -> Column:
        digest = F.sha2(F.concat_ws(":", F.lit(key), i, a, b, other).cast("binary"), 256)
        return F.pmod(half + F.conv(F.substring(digest, 1, 14), 16, 10).cast("long"), size)

    def turn(v: Column, i: Column) -> Column:
        even = i % 2 == 0
        return F.struct(F.when(even, moved(v["l"], v["r"], a, i)).otherwise(v["l"]).alias("l"), F.when(even, v["r"]).otherwise(moved(v["r"], v["l"], b, i)).alias("r"))

    start = F.struct(left.cast("long").alias("l"), right.cast("long").alias("r"))
    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), start, turn)


def luhn_sum(digits: Column) -> Column:
    """The Luhn sum of a string of digits, modulo 10; 0 for a valid number."""
    def add(total: Column, i: Column) -> Column:
        d = F.substr(digits, F.length(digits) - i, F.lit(1)).cast("int")
        return total + F.when(i % 2 == 1, F.when(d > 4, 2 * d - 9).otherwise(2 * d)).otherwise(d)

    return F.aggregate(F.sequence(F.lit(0), F.length(digits) - 1), F.lit(0), add) % 10


def iban_remainder(iban: Column) -> Column:
    """The remainder by 97 of an account number without spaces; 1 for a valid one."""
    turned = F.concat(F.substr(iban, F.lit(5)), F.substr(iban, F.lit(1), F.lit(4)))

    def add(total: Column, c: Column) -> Column:
        return F.when(c.rlike("[0-9]"), total * 10 + c.try_cast("int")).otherwise(total * 100 + F.ascii(c) - 55) % 97

    return F.aggregate(F.split(turned, ""), F.lit(0), lambda total, c: F.when(c == "", total).otherwise(add(total, c)))


def _laid_out(like: Column, digits: Column) -> Column:
    """``digits`` put in the places of ``like``'s last digits; everything else stays."""
    def place(out: Column, i: Column) -> Column:
        c = F.substr(like, i, F.lit(1))
        # The place of this digit, counted from the end of the value.
        left = F.length(F.regexp_replace(F.substr(like, i), r"\D", ""))
        new = F.substr(digits, F.length(digits) - left + 1, F.lit(1))
        return F.concat(out, F.when(c.rlike(r"\d") & (left <= F.length(digits)), new).otherwise(c))

    return F.aggregate(F.sequence(F.lit(1), F.length(like)), F.lit(""), place)


def _with(values: Column, **fields) -> Column:
    """An array of structs with further fields, each a function of the struct."""
    return F.transform(values, lambda v: reduce(lambda out, f: out.withField(f[0], f[1](v)), fields.items(), v))


def _date(text: Column, order: str) -> Column:
    """The date that a text means whose parts stand in the given order; null for none of the calendar."""
    parts = F.split(text, "[./-]")
    padded = [F.lpad(parts[order.index(p)], 4 if p == "y" else 2, "0") for p in "ymd"]
    return F.try_to_timestamp(F.concat_ws("-", *padded), F.lit("yyyy-MM-dd")).cast("date")


def pseudonyms(found: Column, key: str) -> Column:
    """For an array of matches of :data:`PERSONAL`, an array of structs with ``found``, ``kind`` and ``new``.

    ``kind`` is null for a value that fails its format's test; it stays as it
    is.  Dates stay dates between 1700 and 2099, with two digits for day and month.
    A slashed date is read month first where that gives a month.  Card and account numbers stay
    valid; telephone and account numbers keep their country.
    """
    is_a = lambda v, pattern: v["found"].rlike(f"^(?:{pattern})$")
    long = lambda c: c.try_cast("long")
    power = lambda n: long(F.rpad(F.lit("1"), n + 1, F.lit("0")))
    orders = {"ymd": ISO_DATE, "dmy": DOTTED_DATE, "mdy": MONTH_FIRST, "dmy/": DAY_FIRST}
    choose = lambda v, on, cases: reduce(lambda out, c: out.when(v[on] == c[0], c[1]), cases[1:], F.when(v[on] == cases[0][0], cases[0][1]))

    values = F.transform(found, lambda m: F.struct(m.alias("found"), F.regexp_replace(m, r"\D", "").alias("digits"), F.replace(m, F.lit(" "), F.lit("")).alias("joined")))
    values = _with(values, order=lambda v: F.coalesce(*[F.when(is_a(v, p), o) for o, p in orders.items()]))
    values = _with(values, day=lambda v: F.datediff(choose(v, "order", [(o, _date(v["found"], o[:3])) for o in orders]), F.lit(FIRST_DAY).cast("date")))

    kind = lambda v: (
        F.when(v["found"].contains("@"), "mail")
        .when(v["order"].isNotNull(), F.when(v["day"].isNotNull(), "date"))
        .when(v["found"].rlike("^[A-Z]"), F.when(iban_remainder(v["joined"]) == 1, "account"))
        .when(is_a(v, CARD), F.when(luhn_sum(v["digits"]) == 0, "card"))
        .when(is_a(v, IP), "ip")
        .when(F.length(v["digits"]).between(8, 15), "number")
    )
    country = lambda v: F.length(F.regexp_extract(v["found"], r"^\+(\d{1,3}(?=\D)|[17]|\d\d)", 1))
    values = _with(values, kind=kind, country=country)
    # The digits that change: a card's but for the last, an account's behind its check digits.
    body = lambda v: choose(v, "kind", [
        ("card", F.substr(v["digits"], F.lit(1), F.length(v["digits"]) - 1)),
        ("account", F.substr(v["digits"], F.lit(3))),
        ("number", F.when(v["country"] > 0, F.substr(v["digits"], v["country"] + 1)).otherwise(F.right(v["digits"], F.lit(10)))),
    ])
    values = _with(values, body=body)
    values = _with(values, half=lambda v: F.floor(F.length(v["body"]) / 2).cast("int"))

    octet = lambda v, i: long(F.split(v["found"], r"\.")[i])
    halves = lambda v: (
        F.when(v["kind"] == "date", F.array(F.floor(v["day"] / DAYS_B), v["day"] % DAYS_B, F.lit(DAYS_A), F.lit(DAYS_B)).cast("array<long>"))
        .when(v["kind"] == "ip", F.array(octet(v, 0) * 256 + octet(v, 1), octet(v, 2) * 256 + octet(v, 3), F.lit(65536), F.lit(65536)).cast("array<long>"))
        .when(v["body"].isNotNull(), F.array(long(F.substr(v["body"], F.lit(1), v["half"])), long(F.substr(v["body"], v["half"] + 1)), power(v["half"]), power(F.length(v["body"]) - v["half"])))
    )
    values = _with(values, halves=halves)
    values = _with(values, to=lambda v: F.when(v["halves"].isNotNull(), permute(*[v["halves"][i] for i in range(4)], key)))
    padded = lambda v: F.concat(F.lpad(v["to"]["l"].cast("string"), v["half"], F.lit("0")), F.lpad(v["to"]["r"].cast("string"), F.length(v["body"]) - v["half"], F.lit("0")))
    values = _with(values, moved=lambda v: F.when(v["body"].isNotNull(), padded(v)))

    def date(v: Column) -> Column:
        day = F.date_add(F.lit(FIRST_DAY).cast("date"), (v["to"]["l"] * DAYS_B + v["to"]["r"]).cast("int"))
        return choose(v, "order", [("ymd", F.date_format(day, "yyyy-MM-dd")), ("dmy", F.date_format(day, "dd.MM.yyyy")), ("mdy", F.date_format(day, "MM/dd/yyyy")), ("dmy/", F.date_format(day, "dd/MM/yyyy"))])

    def account(v: Column) -> Column:
        unchecked = _laid_out(v["found"], F.concat(F.lit("00"), v["moved"]))
        check = F.lpad((98 - iban_remainder(F.replace(unchecked, F.lit(" "), F.lit("")))).cast("string"), 2, "0")
        return _laid_out(v["found"], F.concat(check, v["moved"]))

    mail = lambda v: F.concat(F.lit("user-"), F.substring(F.sha2(F.concat(F.lit(f"{key}:mail:"), F.lower(v["found"])).cast("binary"), 256), 1, 16), F.lit("@example.invalid"))
    ip = lambda v: F.concat_ws(".", *[F.shiftright(v["to"][half], n).bitwiseAND(F.lit(255)).cast("string") for half in "lr" for n in (8, 0)])
    card = lambda v: _laid_out(v["found"], F.concat(v["moved"], ((10 - luhn_sum(F.concat(v["moved"], F.lit("0")))) % 10).cast("string")))
    number = lambda v: _laid_out(v["found"], v["moved"])
    new = lambda v: choose(v, "kind", [("mail", mail(v)), ("date", date(v)), ("account", account(v)), ("card", card(v)), ("ip", ip(v)), ("number", number(v))])
    return F.transform(values, lambda v: F.struct(v["found"], v["kind"], F.coalesce(new(v), v["found"]).alias("new")))


def pseudonymise(docs: DataFrame, key: str, text_col: str = "text") -> DataFrame:
    """``docs`` with personal values in ``text_col`` replaced, and ``_replaced`` (int), their number.

    Null texts stay null with 0 replacements; other columns are untouched, and
    repeated rows stay.
    """
    text = F.col(text_col)
    found = docs.withColumn("_found", F.regexp_extract_all(text, F.lit(PERSONAL), F.lit(0)))
    known = found.withColumn("_new", F.when(F.size("_found") > 0, pseudonyms(F.col("_found"), key)))
    pieces = F.zip_with(F.split(text, PERSONAL, -1), "_new", lambda piece, v: F.concat(piece, F.coalesce(v["new"], F.lit(""))))
    count = F.coalesce(F.size(F.filter("_new", lambda v: v["kind"].isNotNull())), F.lit(0))
    result = F.when(F.col("_new").isNull(), text).otherwise(F.array_join(pieces, ""))
    return known.withColumn("_replaced", F.when(F.col("_new").isNull(), 0).otherwise(count)).withColumn(text_col, result).select(*docs.columns, "_replaced")
