"""Specification SQL for the topic and rental-table queries.

Plain SQL (DuckDB dialect) over ``listing_topic`` and ``listing_csv``.
``VALID_MESSAGES_CTE`` restates the message check with SQL JSON functions;
the tests compare each query of :mod:`sluice.plans.rentals`,
:mod:`sluice.plans.streams` and :mod:`sluice.plans.ingest` with it.
"""

from sluice.functions.messages import CAR_RENTAL_ORDER, MESSAGE_FIELDS
from sluice.operators.generator import MAJOR_CITIES
from sluice.plans.listings_sql import lenient_parse_sql
from sluice.schemas import LISTING_CSV_COLUMNS, LISTING_NUMERIC_COLUMNS


def _leaf_ok(path: str, kind: str) -> str:
    t = f"json_type(s, '{path}')"
    if kind == "text":
        return f"{t} IN ('VARCHAR', 'NULL')"
    if kind == "number":
        return f"{t} IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'NULL')"
    lo, hi = (-(2 ** 31), 2 ** 31 - 1) if kind == "int" else (-(2 ** 63), 2 ** 63 - 1)
    return (f"({t} = 'NULL' OR ({t} IN ('UBIGINT', 'BIGINT') AND "
            f"TRY_CAST(json_extract_string(s, '{path}') AS HUGEINT) BETWEEN {lo} AND {hi}))")


_SQL_TYPE = {"text": "VARCHAR", "number": "DOUBLE", "int": "INTEGER", "bigint": "BIGINT"}
_PRESENT = " AND ".join(f"json_type(s, '{p}') IS NOT NULL" for p, _, _ in MESSAGE_FIELDS)
_TYPES = " AND ".join(_leaf_ok(p, k) for p, k, _ in MESSAGE_FIELDS)
FLAT_FIELD_SQL = {name: f"CAST(json_extract_string(s, '{p}') AS {_SQL_TYPE[k]}) AS {name}" for p, k, name in MESSAGE_FIELDS}

# Every message with its rejection reason (NULL when valid) and flat fields.
CHECKED_MESSAGES_CTE = f"""
decoded AS (
  SELECT topic, "partition", "offset", "timestamp", value, TRY(decode(value)) AS s FROM listing_topic
),
checked AS (
  SELECT topic, "partition", "offset", "timestamp", value, s,
    CASE WHEN value IS NULL THEN 'invalid_json'
         WHEN s IS NULL THEN 'invalid_utf8'
         WHEN NOT json_valid(s) OR json_type(s) <> 'OBJECT' THEN 'invalid_json'
         WHEN NOT ({_PRESENT}) THEN 'missing_key'
         WHEN NOT ({_TYPES}) THEN 'wrong_type' END AS reason
  FROM decoded
),
car_rental_data AS (
  SELECT {", ".join(FLAT_FIELD_SQL[c] for c in CAR_RENTAL_ORDER)} FROM checked WHERE reason IS NULL
)"""

RENTAL_MESSAGE_CHECK_SQL = f"""WITH {CHECKED_MESSAGES_CTE}
SELECT "partition", "offset", CASE WHEN reason IS NULL THEN 'ok' ELSE 'bad' END AS status, reason FROM checked"""

RENTAL_CONSUME_SQL = f"WITH {CHECKED_MESSAGES_CTE} SELECT * FROM car_rental_data"

def _top_k(keys: list[str], measures: str, k: int = 20) -> str:
    order = ", ".join(f"{c} ASC NULLS FIRST" for c in keys)
    return f"""WITH {CHECKED_MESSAGES_CTE},
groups AS (SELECT {", ".join(keys)}, {measures} FROM car_rental_data GROUP BY ALL),
ranked AS (SELECT *, CAST(row_number() OVER (ORDER BY total_trips DESC NULLS LAST, {order}) AS INTEGER) AS rank FROM groups)
SELECT * FROM ranked WHERE rank <= {k}"""


REPORT_LOCATION_DEMAND_SQL = _top_k(
    ["state", "city"],
    "count(*) AS listings, CAST(sum(rentertripstaken) AS BIGINT) AS total_trips, avg(daily_rate) AS mean_rate",
)
REPORT_MODEL_POPULARITY_SQL = _top_k(
    ["make", "model"],
    "count(*) AS listings, CAST(sum(rentertripstaken) AS BIGINT) AS total_trips, avg(rating) AS mean_rating",
)
REPORT_OWNER_POPULARITY_SQL = _top_k(
    ["owner_id"],
    "count(*) AS listings, CAST(sum(rentertripstaken) AS BIGINT) AS total_trips, "
    "CAST(sum(reviewcount) AS BIGINT) AS total_reviews",
)

REPORT_CUSTOMER_PREFERENCES_SQL = f"""WITH {CHECKED_MESSAGES_CTE},
groups AS (
  SELECT type, fueltype, CAST(coalesce(sum(rentertripstaken), 0) AS BIGINT) AS total_trips,
    avg(rating) AS mean_rating, avg(daily_rate) AS mean_rate
  FROM car_rental_data GROUP BY ALL
)
SELECT type, fueltype, total_trips, CAST(total_trips AS DOUBLE) / (SELECT sum(total_trips) FROM groups) AS trip_share,
  mean_rating, mean_rate
FROM groups"""

OWNER_FLEET_SIZES_SQL = f"""WITH {CHECKED_MESSAGES_CTE},
fleets AS (SELECT owner_id, count(*) AS fleet_size FROM car_rental_data WHERE owner_id IS NOT NULL GROUP BY owner_id)
SELECT fleet_size, count(*) AS owners, fleet_size * count(*) AS listings FROM fleets GROUP BY fleet_size"""

TOP_MODELS_BY_STATE_SQL = f"""WITH {CHECKED_MESSAGES_CTE},
pairs AS (SELECT state, make, model, count(*) AS listings FROM car_rental_data GROUP BY ALL),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY state ORDER BY listings DESC, make ASC NULLS FIRST,
    model ASC NULLS FIRST) AS INTEGER) AS rank FROM pairs
)
SELECT state, make, model, listings, rank FROM ranked WHERE rank <= 3"""

FUEL_MIX_BY_STATE_SQL = f"""WITH {CHECKED_MESSAGES_CTE}
SELECT state, count(*) AS listings,
  count(*) FILTER (WHERE fueltype = 'Hybrid') / count(*) AS hybrid,
  count(*) FILTER (WHERE fueltype = 'Gasoline') / count(*) AS gasoline,
  count(*) FILTER (WHERE fueltype = 'Electric') / count(*) AS electric,
  count(*) FILTER (WHERE fueltype = 'Diesel') / count(*) AS diesel,
  count(*) FILTER (WHERE fueltype IS NULL OR fueltype NOT IN ('Hybrid', 'Gasoline', 'Electric', 'Diesel'))
    / count(*) AS other_fuel
FROM car_rental_data GROUP BY state"""

LISTING_DENSITY_GRID_SQL = f"""WITH {CHECKED_MESSAGES_CTE}
SELECT CAST(floor(latitude) AS INTEGER) AS cell_lat, CAST(floor(longitude) AS INTEGER) AS cell_lon,
  count(*) AS listings, avg(daily_rate) AS mean_rate, count(DISTINCT owner_id) AS owners
FROM car_rental_data WHERE latitude IS NOT NULL AND longitude IS NOT NULL GROUP BY ALL"""

OWNER_STATE_SPREAD_SQL = f"""WITH {CHECKED_MESSAGES_CTE}
SELECT owner_id, count(DISTINCT state) AS states, count(DISTINCT city) AS cities, count(*) AS listings
FROM car_rental_data WHERE owner_id IS NOT NULL GROUP BY owner_id HAVING count(DISTINCT state) >= 2"""

STREAM_LOCATION_DEMAND_SQL = f"""WITH {CHECKED_MESSAGES_CTE}
SELECT state, city, count(*) AS listings, CAST(coalesce(sum(rentertripstaken), 0) AS BIGINT) AS total_trips,
  coalesce(sum(daily_rate), 0) AS rate_sum
FROM car_rental_data GROUP BY ALL"""

STREAM_CUSTOMER_PREFERENCES_SQL = f"""WITH {CHECKED_MESSAGES_CTE}
SELECT type, fueltype, count(*) AS listings, CAST(coalesce(sum(rentertripstaken), 0) AS BIGINT) AS total_trips,
  coalesce(sum(rating), 0) AS rating_sum, count(rating) AS rated, coalesce(sum(daily_rate), 0) AS rate_sum
FROM car_rental_data GROUP BY ALL"""

STREAM_REJECT_COUNTS_SQL = f"""WITH {CHECKED_MESSAGES_CTE}
SELECT reason, count(*) AS messages, min("timestamp") AS first_ts, max("timestamp") AS last_ts,
  count(DISTINCT "partition") AS partitions
FROM checked WHERE reason IS NOT NULL GROUP BY reason"""

TOPIC_HOURLY_VOLUME_SQL = f"""WITH {CHECKED_MESSAGES_CTE}
SELECT time_bucket(INTERVAL 1 HOUR, "timestamp") AS window_start, count(*) AS messages,
  count(*) FILTER (WHERE reason IS NULL) AS valid_messages,
  count(*) FILTER (WHERE reason IS NOT NULL) AS bad_messages,
  count(DISTINCT value) AS distinct_payloads
FROM checked GROUP BY ALL"""

TOPIC_ARCHIVE_SQL = """
SELECT "partition", "offset", "timestamp", value, CAST(timezone('UTC', "timestamp") AS DATE) AS ingest_date
FROM listing_topic"""

TOPIC_PARTITION_OFFSETS_SQL = """
WITH marked AS (
  SELECT topic, "partition", "offset", "timestamp",
    "timestamp" < max("timestamp") OVER (PARTITION BY topic, "partition" ORDER BY "offset"
      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS late
  FROM listing_topic
)
SELECT topic, "partition", count(*) AS messages, min("offset") AS min_offset, max("offset") AS max_offset,
  max("offset") - min("offset") + 1 - count(*) AS missing_offsets,
  min("timestamp") AS first_ts, max("timestamp") AS last_ts,
  count(*) FILTER (WHERE late) AS late_messages
FROM marked GROUP BY topic, "partition\""""

RENTAL_REPEAT_PAYLOADS_SQL = """
WITH ranked AS (
  SELECT value, "partition", "offset",
    row_number() OVER (PARTITION BY value ORDER BY "partition", "offset") AS rn,
    count(*) OVER (PARTITION BY value) AS copies,
    count(DISTINCT "partition") OVER (PARTITION BY value) AS partitions
  FROM listing_topic WHERE value IS NOT NULL
)
SELECT "partition" AS first_partition, "offset" AS first_offset, copies, partitions
FROM ranked WHERE rn = 1 AND copies >= 2"""

_ACCEPTED = " AND ".join(f"{lenient_parse_sql(c)} IS NOT NULL" for c in LISTING_NUMERIC_COLUMNS)
_LOWER = {"fuelType": "fueltype", "renterTripsTaken": "rentertripstaken", "reviewCount": "reviewcount",
          "Country": "country"}
_INGEST_COLS = {
    _LOWER.get(c, c): (f"{lenient_parse_sql(c)}" if c in LISTING_NUMERIC_COLUMNS else f"coalesce(\"{c}\", '')")
    for c in LISTING_CSV_COLUMNS
}

RENTAL_INGEST_SQL = f"""
SELECT {", ".join(f"{_INGEST_COLS[c]} AS {c}" for c in CAR_RENTAL_ORDER)}
FROM listing_csv WHERE {_ACCEPTED}"""


def _t(c: str) -> str:
    return f"coalesce(\"{c}\", '')"


RENTAL_PUBLISH_SQL = f"""
SELECT {_t("fuelType")} AS "fuelType", {lenient_parse_sql("rating")} AS rating, {lenient_parse_sql("renterTripsTaken")} AS "renterTripsTaken",
  {lenient_parse_sql("reviewCount")} AS "reviewCount",
  struct_pack(city := {_t("city")}, country := {_t("Country")}, state := {_t("state")},
    latitude := {lenient_parse_sql("latitude")}, longitude := {lenient_parse_sql("longitude")}) AS location,
  struct_pack(owner_id := {lenient_parse_sql("owner_id")}) AS owner,
  struct_pack(daily_rate := {lenient_parse_sql("daily_rate")}, make := {_t("make")}, model := {_t("model")},
    type := {_t("type")}, year := {lenient_parse_sql("year")}) AS vehicle,
  {_t("airport_city")} AS airport_city
FROM listing_csv WHERE {_ACCEPTED}"""

_MAJORS = ", ".join("'" + c + "'" for c in MAJOR_CITIES)

RENTAL_RATE_BY_CITY_TIER_SQL = f"""WITH {CHECKED_MESSAGES_CTE}
SELECT type, CASE WHEN city IN ({_MAJORS}) THEN 'major' ELSE 'other' END AS city_tier,
  count(*) AS listings, avg(daily_rate) AS mean_rate, avg(rentertripstaken) AS mean_trips
FROM car_rental_data GROUP BY ALL"""

TOPIC_CONSUMER_LAG_SQL = """
WITH committed AS (
  SELECT checkpoint, topic, "partition", arg_max(committed_offset, commit_id) AS committed_offset
  FROM topic_checkpoints GROUP BY ALL
), pairs AS (
  SELECT * FROM (SELECT DISTINCT checkpoint FROM topic_checkpoints), (SELECT DISTINCT topic, "partition" FROM listing_topic)
), readers AS (SELECT * FROM pairs LEFT JOIN committed USING (checkpoint, topic, "partition"))
SELECT r.checkpoint, r.topic, r."partition", r.committed_offset,
  count(m."offset") AS messages_behind, min(m."timestamp") AS oldest_unread_ts
FROM readers r LEFT JOIN listing_topic m ON m.topic = r.topic AND m."partition" = r."partition"
  AND (r.committed_offset IS NULL OR m."offset" >= r.committed_offset)
GROUP BY ALL"""

OWNER_FLEET_SUGGESTIONS_SQL = f"""WITH {CHECKED_MESSAGES_CTE},
rows AS (SELECT * FROM car_rental_data WHERE owner_id IS NOT NULL AND state IS NOT NULL AND make IS NOT NULL AND model IS NOT NULL),
demand AS (SELECT state, make, model, sum(coalesce(rentertripstaken, 0)) AS demand FROM rows GROUP BY ALL),
wanted AS (
  SELECT o.owner_id, d.make, d.model, CAST(sum(d.demand) AS BIGINT) AS demand
  FROM (SELECT DISTINCT owner_id, state FROM rows) o JOIN demand d USING (state) GROUP BY ALL
),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY owner_id ORDER BY demand DESC, make, model) AS INTEGER) AS rank
  FROM wanted ANTI JOIN rows USING (owner_id, make, model)
)
SELECT * FROM ranked WHERE rank <= 3"""
