"""Column functions that clean shelter outcome records.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation and never depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text a CSV reader treats as a missing value; a field equal to one of these
# (exactly, case-sensitive, no trimming) becomes NULL.
NA_TOKENS = [
    "", "NA", "N/A", "n/a", "NULL", "null", "None", "NaN", "nan", "-NaN", "-nan",
    "<NA>", "#NA", "#N/A", "#N/A N/A", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
]

# Outcome labels and their codes (case-sensitive), in code order.
OUTCOME_TYPE_CODES = [
    ("Rto-Adopt", 1), ("Adoption", 2), ("Euthanasia", 3), ("Transfer", 4),
    ("Return to Owner", 5), ("Died", 6), ("Disposal", 7), ("Missing", 8),
    ("Relocate", 9), ("N/A", 10), ("Stolen", 11),
]

# sex_upon_outcome labels: which give which sex, and which mean neutered/spayed.
MALE_LABELS = ["Neutered Male", "Intact Male"]
FEMALE_LABELS = ["Spayed Female", "Intact Female"]
FIXED_LABELS = ["Neutered Male", "Spayed Female"]
INTACT_LABELS = ["Intact Male", "Intact Female"]
UNKNOWN_SEX_LABEL = "Unknown"

ADOPTION_LABELS = ["Adoption", "Rto-Adopt"]
RETURN_LABELS = ["Return to Owner", "Rto-Adopt"]


def blank_na(c: Column) -> Column:
    """NULL when ``c`` equals one of :data:`NA_TOKENS`, else ``c``."""
    return F.when(~c.isin(NA_TOKENS), c)


def is_na_token(c: Column) -> Column:
    """True for a non-NULL value that is one of :data:`NA_TOKENS`."""
    return F.coalesce(c.isin(NA_TOKENS), F.lit(False))


def clean_name(c: Column) -> Column:
    """Remove every ``*``; nothing is trimmed and NULL stays NULL."""
    return F.replace(c, F.lit("*"), F.lit(""))


def decode_sex(c: Column) -> Column:
    """'M' or 'F' from sex_upon_outcome; Unknown gives NULL, other labels pass."""
    return (
        F.when(c.isin(MALE_LABELS), F.lit("M"))
        .when(c.isin(FEMALE_LABELS), F.lit("F"))
        .when(c == UNKNOWN_SEX_LABEL, F.lit(None).cast("string"))
        .otherwise(c)
    )


def decode_is_fixed(c: Column) -> Column:
    """True when neutered or spayed, false when intact, else NULL."""
    return F.when(c.isin(FIXED_LABELS), F.lit(True)).when(c.isin(INTACT_LABELS), F.lit(False))


def outcome_code_map() -> Column:
    """Literal map from outcome label to its code."""
    args = []
    for label, code in OUTCOME_TYPE_CODES:
        args += [F.lit(label), F.lit(code)]
    return F.create_map(*args)


def encode_outcome_type(c: Column) -> Column:
    """Code of an outcome label; an unlisted label or NULL gives NULL."""
    return F.try_element_at(outcome_code_map(), c).cast("int")


def parse_event_ts(c: Column, strict: bool = False) -> Column:
    """Zone-less timestamp of ISO text such as ``2023-03-12T02:30:00.000``.

    With ``strict`` unparseable text raises; otherwise it becomes NULL.
    """
    return c.cast("timestamp_ntz") if strict else c.try_cast("timestamp_ntz")


def date_key(ts: Column) -> Column:
    """The date of ``ts`` as the integer yyyymmdd."""
    return (F.year(ts) * 10000 + F.month(ts) * 100 + F.dayofmonth(ts)).cast("int")


def time_of_day(ts: Column) -> Column:
    """``HH:mm:ss`` of ``ts``, plus six fraction digits when the fraction is not zero.

    A cast to string prints a zone-less timestamp as wall-clock text without
    consulting the session zone, unlike ``date_format``.
    """
    text = F.substring(ts.cast("string"), 12, 64)
    return F.when(F.length(text) > 8, F.rpad(text, 15, "0")).otherwise(text)


# Days per unit of an age such as "2 years" or "3 weeks" (calendar approximations).
AGE_UNIT_DAYS = {"year": 365, "month": 30, "week": 7, "day": 1}
AGE_PATTERN = r"^\s*([0-9]+)\s+(year|month|week|day)s?\s*$"


def age_in_days(c: Column) -> Column:
    """Approximate age in days of text like '2 years' or '1 day'; NULL when unreadable."""
    n = F.regexp_extract(c, AGE_PATTERN, 1)
    unit = F.regexp_extract(c, AGE_PATTERN, 2)
    factor = F.try_element_at(
        F.create_map(*[x for k, v in AGE_UNIT_DAYS.items() for x in (F.lit(k), F.lit(v))]), unit
    )
    return F.when(c.rlike(AGE_PATTERN), n.try_cast("int") * factor)
