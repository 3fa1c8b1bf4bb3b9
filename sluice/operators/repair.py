"""Repair of rejected listing messages that lack keys or carry numbers as text."""

from __future__ import annotations

from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.functions.messages import CAR_RENTAL_ORDER, MESSAGE_FIELDS
from sluice.functions.numbers import parse_as

REPAIRABLE = ["missing_key", "wrong_type"]
PARENTS = ["location", "owner", "vehicle"]
#: JSON types, as a variant names them, that a number field accepts beside text; DECIMAL(p,s) is one more.
_NUMBERS = ["TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE"]


def _field(path: str, kind: str) -> tuple[Column, Column]:
    """The repaired value of one field, and whether the field has nothing of the wrong type."""
    leaf = F.variant_get(F.col("message"), path, "variant")
    found = F.schema_of_variant(leaf)
    nothing = found.isNull() | (found == "VOID")
    text = F.when(found == "STRING", F.try_variant_get(leaf, "$", "string"))
    if kind == "text":
        return text, nothing | (found == "STRING")
    to = "double" if kind == "number" else kind
    allowed = found.isin(_NUMBERS) | found.startswith("DECIMAL") if kind == "number" else found.isin(_NUMBERS[:4])
    value = F.when(found == "STRING", parse_as(text, to)).when(allowed, F.try_variant_get(leaf, "$", to))
    return value, nothing | value.isNotNull()


def repair_messages(rejected: DataFrame) -> DataFrame:
    """Each rejected message with ``repaired`` and its car_rental_data columns, all NULL unless repaired.

    Takes ``partition``, ``offset``, ``reason`` and ``value``.  Absent keys and the
    fields of an absent or null object become NULL, and text in a number field the
    number it parses to.  A message stays bad when a field still has the wrong type,
    when a nested object is something else, or when nothing would be left in it.
    """
    keys = ["partition", "offset", "reason"]
    text = F.when(F.col("reason").isin(REPAIRABLE), F.col("value").cast("string"))
    parsed = rejected.select(*keys, F.try_parse_json(text).alias("message"))
    fields = {name: _field(path, kind) for path, kind, name in MESSAGE_FIELDS}
    parents = [F.schema_of_variant(F.variant_get(F.col("message"), f"$.{p}", "variant")) for p in PARENTS]
    whole = reduce(and_, [p.isNull() | (p == "VOID") | p.startswith("OBJECT") for p in parents] + [ok for _, ok in fields.values()])
    read = parsed.select(*keys, *[value.alias(name) for name, (value, _) in fields.items()], (F.col("message").isNotNull() & whole).alias("whole"))
    any_value = reduce(or_, [F.col(c).isNotNull() for c in CAR_RENTAL_ORDER])
    judged = read.withColumn("repaired", F.coalesce(F.col("whole") & any_value, F.lit(False)))
    return judged.select(*keys, "repaired", *[F.when(F.col("repaired"), F.col(c)).alias(c) for c in CAR_RENTAL_ORDER])
