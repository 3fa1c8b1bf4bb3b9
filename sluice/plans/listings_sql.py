"""Specification SQL for the listing CSV queries of :mod:`sluice.plans.listings`.

Plain SQL (DuckDB dialect) over ``listing_csv`` and the catalogues, used by
the tests to state what each query returns.
"""

from sluice.operators.listings import LATITUDE_RANGE, LONGITUDE_RANGE
from sluice.schemas import (
    LISTING_CSV_COLUMNS, LISTING_DOUBLE_COLUMNS, LISTING_INT_COLUMNS,
    LISTING_NUMERIC_COLUMNS,
)

_DEC = r"^\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$"
_INT = r"^\s*([+-]?[0-9]+)\s*$"


def lenient_parse_sql(c: str) -> str:
    q = f'"{c}"'
    if c in LISTING_DOUBLE_COLUMNS:
        return f"TRY_CAST(CASE WHEN regexp_matches({q}, '{_DEC}') THEN regexp_extract({q}, '{_DEC}', 1) END AS DOUBLE)"
    target = "INTEGER" if c in LISTING_INT_COLUMNS else "BIGINT"
    return f"TRY_CAST(CASE WHEN regexp_matches({q}, '{_INT}') THEN regexp_extract({q}, '{_INT}', 1) END AS {target})"


def _typed(c: str) -> str:
    if c in LISTING_NUMERIC_COLUMNS:
        return f'{lenient_parse_sql(c)} AS "{c}"'
    return f'coalesce("{c}", \'\') AS "{c}"'


LISTING_CAST_LENIENT_SQL = "SELECT " + ", ".join(_typed(c) for c in LISTING_CSV_COLUMNS) + " FROM listing_csv"

# The round trip returns exactly the lenient cast.
LISTING_CSV_ROUNDTRIP_SQL = LISTING_CAST_LENIENT_SQL

_BAD = ", ".join(f"CASE WHEN {lenient_parse_sql(c)} IS NULL THEN '{c}' END" for c in LISTING_NUMERIC_COLUMNS)

LISTING_QUARANTINE_SQL = f"""
SELECT * FROM (
  SELECT {", ".join(f'"{c}"' for c in LISTING_CSV_COLUMNS)},
    list_filter([{_BAD}], lambda x: x IS NOT NULL) AS bad_fields
  FROM listing_csv
) WHERE len(bad_fields) > 0"""

_UNPIVOT = "\nUNION ALL ".join(
    f"""SELECT '{c}' AS column_name, "{c}" AS value,
  {f'"{c}" IS NOT NULL AND "{c}" <> \'\' AND {lenient_parse_sql(c)} IS NULL' if c in LISTING_NUMERIC_COLUMNS else 'false'} AS bad
FROM listing_csv"""
    for c in LISTING_CSV_COLUMNS
)

LISTING_QUALITY_REPORT_SQL = f"""
SELECT column_name,
  count(*) FILTER (WHERE value IS NULL) AS null_values,
  count(*) FILTER (WHERE value = '') AS empty_values,
  count(*) FILTER (WHERE bad) AS bad_values,
  count(DISTINCT value) AS distinct_values
FROM ({_UNPIVOT}) GROUP BY column_name"""

MAKE_MODEL_MISMATCH_SQL = """
WITH pairs AS (SELECT DISTINCT make, unnest(models) AS model FROM make_models)
SELECT l.make, l.model, count(*) AS lines,
  l.make IN (SELECT make FROM make_models) AS make_known
FROM listing_csv l
WHERE l.make IS NOT NULL AND l.model IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM pairs p WHERE p.make = l.make AND p.model = l.model)
GROUP BY l.make, l.model"""

CITY_STATE_MISMATCH_SQL = """
WITH cat AS (
  SELECT lower(city) AS city_key, list_sort(list_distinct(list(state))) AS expected_states
  FROM city_states GROUP BY lower(city)
)
SELECT l.city, l.state, count(*) AS lines, c.expected_states
FROM listing_csv l JOIN cat c ON lower(l.city) = c.city_key
WHERE l.state IS NULL OR NOT list_contains(c.expected_states, l.state)
GROUP BY l.city, l.state, c.expected_states"""

_LAT, _LON = lenient_parse_sql("latitude"), lenient_parse_sql("longitude")

GEO_BOUNDS_CHECK_SQL = f"""
WITH p AS (SELECT {_LAT} AS lat, {_LON} AS lon FROM listing_csv)
SELECT 'latitude_unparseable' AS issue, count(*) FILTER (WHERE lat IS NULL) AS lines FROM p
UNION ALL SELECT 'longitude_unparseable', count(*) FILTER (WHERE lon IS NULL) FROM p
UNION ALL SELECT 'latitude_out_of_range',
  count(*) FILTER (WHERE lat IS NOT NULL AND NOT lat BETWEEN {LATITUDE_RANGE[0]} AND {LATITUDE_RANGE[1]}) FROM p
UNION ALL SELECT 'longitude_out_of_range',
  count(*) FILTER (WHERE lon IS NOT NULL AND NOT lon BETWEEN {LONGITUDE_RANGE[0]} AND {LONGITUDE_RANGE[1]}) FROM p"""

