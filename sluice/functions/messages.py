"""Decoding and validation of listing messages.

A message value is UTF-8 JSON.  It is parsed once into a VARIANT; presence of
keys and the JSON type of each leaf are read from the variant, which tells a
missing key from an explicit ``null`` and a number from a numeric string.
A parent that is null or not an object leaves its leaves absent, so leaf
presence also covers the nested objects.  The typed fields are cast from the
same leaves.

The parse, the leaf lookups, the leaf types and the checks sit in separate
projections; an expression used more than once is not copied into the next
projection, so each runs once per message.  Valid rows come out of a generator
(``inline`` of a filtered one-element array) rather than a filter, because
predicate pushdown would copy the parse into the pushed-down condition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


# Leaf fields of a listing message: (JSON path, kind, output column).
# kind is "text", "number" (any JSON number) or "int"/"bigint" (integral).
MESSAGE_FIELDS = [
    ("$.fuelType", "text", "fueltype"),
    ("$.rating", "number", "rating"),
    ("$.renterTripsTaken", "int", "rentertripstaken"),
    ("$.reviewCount", "int", "reviewcount"),
    ("$.location.city", "text", "city"),
    ("$.location.country", "text", "country"),
    ("$.location.state", "text", "state"),
    ("$.location.latitude", "number", "latitude"),
    ("$.location.longitude", "number", "longitude"),
    ("$.owner.owner_id", "bigint", "owner_id"),
    ("$.vehicle.daily_rate", "number", "daily_rate"),
    ("$.vehicle.make", "text", "make"),
    ("$.vehicle.model", "text", "model"),
    ("$.vehicle.type", "text", "type"),
    ("$.vehicle.year", "int", "year"),
    ("$.airport_city", "text", "airport_city"),
]
# Columns of car_rental_data, in table order.
CAR_RENTAL_ORDER = [
    "fueltype", "rating", "rentertripstaken", "reviewcount", "city", "country", "state",
    "latitude", "longitude", "owner_id", "daily_rate", "make", "model", "type", "year",
    "airport_city",
]

# Rejection reasons; a message gets the first that applies, in this order.
REASONS = ["invalid_utf8", "invalid_json", "missing_key", "wrong_type"]

_INTEGER_TYPES = ["TINYINT", "SMALLINT", "INT", "BIGINT"]
_OUTPUT_TYPE = {"text": "string", "number": "double", "int": "int", "bigint": "bigint"}

CHECKED = "_checked"
_PARSED = "_parsed"


def _leaf(i: int) -> str:
    return f"_leaf{i}"


def _all(cs: list[Column]) -> Column:
    out = cs[0]
    for c in cs[1:]:
        out = out & c
    return out


def _type(i: int) -> str:
    return f"_type{i}"


def _value(i: int) -> str:
    return f"_value{i}"


def _type_ok(i: int, kind: str) -> Column:
    """Whether leaf ``i`` (present) has the JSON type ``kind`` or is null.

    ``_type<i>`` is the leaf's variant type name ('STRING', 'BIGINT',
    'DECIMAL(2,1)', 'VOID' for null, ...); ``_value<i>`` its typed value,
    NULL when an integer does not fit the output type.
    """
    t = F.col(_type(i))
    if kind == "text":
        return t.isin("STRING", "VOID")
    if kind == "number":
        return t.isin(*_INTEGER_TYPES, "FLOAT", "DOUBLE", "VOID") | t.startswith("DECIMAL")
    return (t == "VOID") | (t.isin(*_INTEGER_TYPES) & F.col(_value(i)).isNotNull())


def decode_messages(topic: DataFrame) -> DataFrame:
    """Add ``_checked``: struct of the reason (NULL when valid) and the flat fields.

    Four projections: the parse; the sixteen leaf lookups; each leaf's type
    name and typed value; then the reason and the output struct.  A leaf is
    absent exactly when its type name is NULL.
    """
    n = len(MESSAGE_FIELDS)
    text = F.col("value").cast("string")
    # The parser stops after the first value.  Inside an array that ends with the text's
    # length, anything that follows the object moves or hides that last element.
    closed = F.concat(F.lit("["), text, F.lit(","), F.length(text).cast("string"), F.lit("]"))
    alone = F.try_variant_get(F.col(_PARSED), "$[1]", "int").eqNullSafe(F.length(text))
    parsed = topic.select(
        *topic.columns,
        F.is_valid_utf8(text).alias("_utf8"),
    ).select(
        *topic.columns, "_utf8", F.when(F.col("_utf8"), F.try_parse_json(closed)).alias(_PARSED),
    )
    leaves = parsed.select(
        *topic.columns, "_utf8", _PARSED,
        *[F.variant_get(F.col(_PARSED), f"$[0]{p[1:]}", "variant").alias(_leaf(i)) for i, (p, _, _) in enumerate(MESSAGE_FIELDS)],
    )
    typed = leaves.select(
        *topic.columns, "_utf8", _PARSED,
        *[F.schema_of_variant(F.col(_leaf(i))).alias(_type(i)) for i in range(n)],
        *[F.try_variant_get(F.col(_leaf(i)), "$", _OUTPUT_TYPE[kind]).alias(_value(i))
          for i, (_, kind, _) in enumerate(MESSAGE_FIELDS)],
    )
    present = _all([F.col(_type(i)).isNotNull() for i in range(n)])
    types_ok = _all([_type_ok(i, kind) for i, (_, kind, _) in enumerate(MESSAGE_FIELDS)])
    reason = (
        F.when(F.col("value").isNull(), F.lit("invalid_json"))
        .when(~F.col("_utf8"), F.lit("invalid_utf8"))
        .when(F.col(_PARSED).isNull() | ~alone | ~text.rlike(r"^[ \t\r\n]*\{"), F.lit("invalid_json"))
        .when(~present, F.lit("missing_key"))
        .when(~types_ok, F.lit("wrong_type"))
    )
    index = {name: i for i, (_, _, name) in enumerate(MESSAGE_FIELDS)}
    checked = F.struct(reason.alias("reason"), *[F.col(_value(index[c])).alias(c) for c in CAR_RENTAL_ORDER])
    return typed.select(*topic.columns, checked.alias(CHECKED))


def reason_column() -> Column:
    return F.col(f"{CHECKED}.reason")


def car_rental_rows(decoded: DataFrame, *keep: str) -> DataFrame:
    """One flat car_rental_data row per valid decoded message, after the message columns in ``keep``."""
    valid = F.filter(F.array(F.col(CHECKED)), lambda s: s["reason"].isNull())
    return decoded.select(*keep, F.inline(valid)).select(*keep, *CAR_RENTAL_ORDER)


def rejected_rows(decoded: DataFrame, *columns: str) -> DataFrame:
    """``columns`` and ``reason`` of every invalid decoded message."""
    bad = F.filter(F.array(reason_column()), lambda r: r.isNotNull())
    return decoded.select(*columns, F.explode(bad).alias("reason"))
