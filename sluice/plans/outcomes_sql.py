"""Specification SQL for the outcome queries, as plain SQL over the input tables.

Each constant states in SQL (DuckDB dialect) what the query of the same
name in :mod:`sluice.plans.outcomes` returns for the latest snapshot; the
tests compare the two.  The SQL is a specification, not the execution path.
"""

from sluice.functions.outcomes import AGE_PATTERN, AGE_UNIT_DAYS, NA_TOKENS, OUTCOME_TYPE_CODES
from sluice.schemas import OUTCOME_COLUMNS


def quote_sql(s: str) -> str:
    return "'" + s.replace("'", "''") + "'"


_TOKENS = ", ".join(quote_sql(t) for t in NA_TOKENS)
_CODES = " ".join(f"WHEN {quote_sql(label)} THEN {code}" for label, code in OUTCOME_TYPE_CODES)
NA_COLUMNS_SQL = ",\n    ".join(f"CASE WHEN {c} IN ({_TOKENS}) THEN NULL ELSE {c} END AS {c}" for c in OUTCOME_COLUMNS)

def clean_rows_cte(source: str, extra: str = "") -> str:
    """CTEs ``parsed`` and ``clean``: the cleaning rules applied to relation ``source``.

    ``extra`` names further columns of ``source`` to carry along (", col").
    """
    return f"""
parsed AS (
  SELECT *, TRY_CAST(datetime AS TIMESTAMP) AS ts FROM {source}
),
clean AS (
  SELECT animal_id, replace(name, '*', '') AS name, datetime, monthyear, date_of_birth, outcome_type,
    animal_type, sex_upon_outcome, age_upon_outcome, breed, color,
    CASE WHEN sex_upon_outcome IN ('Neutered Male', 'Intact Male') THEN 'M'
         WHEN sex_upon_outcome IN ('Spayed Female', 'Intact Female') THEN 'F'
         WHEN sex_upon_outcome = 'Unknown' THEN NULL ELSE sex_upon_outcome END AS sex,
    CASE WHEN sex_upon_outcome IN ('Neutered Male', 'Spayed Female') THEN true
         WHEN sex_upon_outcome IN ('Intact Male', 'Intact Female') THEN false END AS is_fixed,
    ts,
    CAST(year(ts) * 10000 + month(ts) * 100 + day(ts) AS INTEGER) AS date_id,
    strftime(ts, '%H:%M:%S') || CASE WHEN microsecond(ts) % 1000000 <> 0
      THEN '.' || lpad(CAST(microsecond(ts) % 1000000 AS VARCHAR), 6, '0') ELSE '' END AS time,
    CAST(CASE outcome_type {_CODES} END AS INTEGER) AS outcome_type_id{extra}
  FROM parsed
)"""


# Latest snapshot with NA tokens as NULL, then the cleaned rows.
CLEAN_OUTCOMES_CTE = f"""
snap AS (
  SELECT
    {NA_COLUMNS_SQL}
  FROM outcome_snapshots
  WHERE snapshot_date = (SELECT max(snapshot_date) FROM outcome_snapshots)
),{clean_rows_cte("snap")}"""

SNAPSHOT_READ_SQL = f"WITH {CLEAN_OUTCOMES_CTE} SELECT {', '.join(OUTCOME_COLUMNS)} FROM snap"

OUTCOMES_CLEAN_SQL = f"WITH {CLEAN_OUTCOMES_CTE} SELECT * FROM clean"

FCT_OUTCOMES_SQL = f"""WITH {CLEAN_OUTCOMES_CTE}
SELECT animal_id, date_id, time, outcome_type_id, is_fixed FROM clean"""

SEX_MODE_SQL = f"""WITH {CLEAN_OUTCOMES_CTE}
SELECT (SELECT sex FROM clean WHERE sex IS NOT NULL GROUP BY sex ORDER BY count(*) DESC, sex LIMIT 1) AS mode_sex"""

_DIM_ANIMALS_BODY = """
SELECT DISTINCT animal_id, name, date_of_birth AS dob,
  coalesce(sex, (SELECT sex FROM clean WHERE sex IS NOT NULL GROUP BY sex ORDER BY count(*) DESC, sex LIMIT 1)) AS sex,
  animal_type, breed, color
FROM clean"""

DIM_ANIMALS_SQL = f"WITH {CLEAN_OUTCOMES_CTE} {_DIM_ANIMALS_BODY}"

_DIM_DATES_BODY = """
SELECT DISTINCT CAST(year(d) * 10000 + month(d) * 100 + day(d) AS INTEGER) AS date_id, d AS date,
  CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month, CAST(day(d) AS INTEGER) AS day
FROM (SELECT CAST(ts AS DATE) AS d FROM clean)"""

DIM_DATES_SQL = f"WITH {CLEAN_OUTCOMES_CTE} {_DIM_DATES_BODY}"

_TYPE_ROWS = ", ".join(f"({quote_sql(label)}, {code})" for label, code in OUTCOME_TYPE_CODES)

DIM_OUTCOME_TYPES_SQL = f"""SELECT outcome_type, CAST(outcome_type_id AS INTEGER) AS outcome_type_id
FROM (VALUES {_TYPE_ROWS}) AS t(outcome_type, outcome_type_id)"""

STAR_SCHEMA_SQL = f"""WITH {CLEAN_OUTCOMES_CTE}
SELECT 'fct_outcomes' AS table_name, CAST(count(*) AS BIGINT) AS n_rows FROM clean
UNION ALL SELECT 'dim_animals', CAST(count(*) AS BIGINT) FROM ({_DIM_ANIMALS_BODY})
UNION ALL SELECT 'dim_dates', CAST(count(*) AS BIGINT) FROM ({_DIM_DATES_BODY})
UNION ALL SELECT 'dim_outcome_types', {len(OUTCOME_TYPE_CODES)}"""

OUTCOMES_BY_MONTH_TYPE_SQL = f"""WITH {CLEAN_OUTCOMES_CTE},
dates AS ({_DIM_DATES_BODY}),
types AS ({DIM_OUTCOME_TYPES_SQL})
SELECT d.year, d.month, t.outcome_type, count(*) AS outcomes
FROM clean f LEFT JOIN dates d ON f.date_id = d.date_id
LEFT JOIN types t ON f.outcome_type_id = t.outcome_type_id
GROUP BY ALL"""

ANIMAL_CURRENT_SQL = f"""WITH {CLEAN_OUTCOMES_CTE},
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY animal_id ORDER BY ts DESC NULLS LAST,
    name ASC NULLS LAST, date_of_birth ASC NULLS LAST, sex ASC NULLS LAST, animal_type ASC NULLS LAST,
    breed ASC NULLS LAST, color ASC NULLS LAST, outcome_type ASC NULLS LAST) AS rn,
    count(*) OVER (PARTITION BY animal_id) AS events,
    min(ts) OVER (PARTITION BY animal_id) AS first_ts,
    max(ts) OVER (PARTITION BY animal_id) AS last_ts
  FROM clean WHERE animal_id IS NOT NULL
)
SELECT animal_id, name, date_of_birth AS dob, sex, animal_type, breed, color, events, first_ts, last_ts,
  outcome_type AS last_outcome_type
FROM ranked WHERE rn = 1"""

REPEAT_OUTCOME_ANIMALS_SQL = f"""WITH {CLEAN_OUTCOMES_CTE},
events AS (SELECT DISTINCT animal_id, ts, outcome_type FROM clean WHERE animal_id IS NOT NULL)
SELECT animal_id, count(*) AS events, min(ts) AS first_ts, max(ts) AS last_ts,
  count(*) FILTER (WHERE outcome_type IN ('Return to Owner', 'Rto-Adopt')) AS returns
FROM events GROUP BY animal_id HAVING count(*) >= 2"""

_PAIRS_CTE = """
events AS (
  SELECT animal_id, ts, outcome_type, min(animal_type) AS animal_type
  FROM clean WHERE animal_id IS NOT NULL AND ts IS NOT NULL
  GROUP BY animal_id, ts, outcome_type
),
pairs AS (
  SELECT animal_id, ts, outcome_type, animal_type,
    lag(outcome_type) OVER w AS prev_type, lag(ts) OVER w AS prev_ts, row_number() OVER w AS seq
  FROM events
  WINDOW w AS (PARTITION BY animal_id ORDER BY ts, outcome_type ASC NULLS FIRST)
)"""

OUTCOME_TRANSITIONS_SQL = f"""WITH {CLEAN_OUTCOMES_CTE}, {_PAIRS_CTE}
SELECT prev_type AS from_type, outcome_type AS to_type, count(*) AS transitions
FROM pairs WHERE seq > 1 GROUP BY ALL"""

TIME_BETWEEN_OUTCOMES_SQL = f"""WITH {CLEAN_OUTCOMES_CTE}, {_PAIRS_CTE}
SELECT animal_type, count(*) AS gaps,
  avg(epoch_us(ts) - epoch_us(prev_ts)) / 86400000000.0 AS mean_gap_days,
  max(epoch_us(ts) - epoch_us(prev_ts)) / 86400000000.0 AS max_gap_days
FROM pairs WHERE seq > 1 GROUP BY animal_type"""

OUTCOME_TYPE_MONTHLY_TREND_SQL = f"""WITH {CLEAN_OUTCOMES_CTE},
monthly AS (
  SELECT animal_type, CAST(date_trunc('month', ts) AS DATE) AS month, count(*) AS outcomes
  FROM clean WHERE ts IS NOT NULL GROUP BY ALL
)
SELECT m.animal_type, m.month, m.outcomes, coalesce(p.outcomes, 0) AS prev_outcomes,
  m.outcomes - coalesce(p.outcomes, 0) AS change
FROM monthly m LEFT JOIN monthly p
  ON m.animal_type IS NOT DISTINCT FROM p.animal_type AND p.month = CAST(m.month - INTERVAL 1 MONTH AS DATE)"""

ADOPTION_SHARE_BY_ANIMAL_TYPE_SQL = f"""WITH {CLEAN_OUTCOMES_CTE}
SELECT animal_type, count(*) AS outcomes,
  count(*) FILTER (WHERE outcome_type IN ('Adoption', 'Rto-Adopt')) AS adoptions,
  CAST(count(*) FILTER (WHERE outcome_type IN ('Adoption', 'Rto-Adopt')) AS DOUBLE) / count(*) AS adoption_share
FROM clean GROUP BY animal_type"""

OUTCOMES_BY_HOUR_SQL = f"""WITH {CLEAN_OUTCOMES_CTE}
SELECT CAST(h.hour AS INTEGER) AS hour, count(c.ts) AS outcomes,
  count(c.ts) FILTER (WHERE c.outcome_type IN ('Adoption', 'Rto-Adopt')) AS adoptions
FROM range(24) AS h(hour) LEFT JOIN clean c ON hour(c.ts) = h.hour
GROUP BY h.hour"""

_PIVOT = ",\n  ".join(
    f"count(*) FILTER (WHERE outcome_type_id = {code}) AS {name}"
    for (_, code), name in zip(OUTCOME_TYPE_CODES, [
        "rto_adopt", "adoption", "euthanasia", "transfer", "return_to_owner", "died",
        "disposal", "missing", "relocate", "not_available", "stolen"])
)

OUTCOME_PIVOT_BY_YEAR_SQL = f"""WITH {CLEAN_OUTCOMES_CTE}
SELECT CAST(year(ts) AS INTEGER) AS year,
  {_PIVOT},
  count(*) FILTER (WHERE outcome_type_id IS NULL) AS uncoded,
  count(*) AS total
FROM clean GROUP BY ALL"""

ANIMALS_MULTI_DIM_ROWS_SQL = f"""WITH {CLEAN_OUTCOMES_CTE}, dim AS ({_DIM_ANIMALS_BODY})
SELECT animal_id, count(*) AS versions,
  count(DISTINCT name) + max(CASE WHEN name IS NULL THEN 1 ELSE 0 END) AS names,
  count(DISTINCT sex) + max(CASE WHEN sex IS NULL THEN 1 ELSE 0 END) AS sexes,
  count(DISTINCT breed) + max(CASE WHEN breed IS NULL THEN 1 ELSE 0 END) AS breeds,
  count(DISTINCT color) + max(CASE WHEN color IS NULL THEN 1 ELSE 0 END) AS colors
FROM dim GROUP BY animal_id HAVING count(*) >= 2"""

_UNITS = " ".join(f"WHEN '{k}' THEN {v}" for k, v in AGE_UNIT_DAYS.items())

OUTCOME_AGE_PROFILE_SQL = f"""WITH {CLEAN_OUTCOMES_CTE},
aged AS (
  SELECT outcome_type, animal_type,
    CASE WHEN regexp_matches(age_upon_outcome, '{AGE_PATTERN}')
      THEN TRY_CAST(regexp_extract(age_upon_outcome, '{AGE_PATTERN}', 1) AS INTEGER)
        * CASE regexp_extract(age_upon_outcome, '{AGE_PATTERN}', 2) {_UNITS} END END AS age_days
  FROM clean
)
SELECT outcome_type, animal_type, count(*) AS events, count(age_days) AS aged_events,
  avg(age_days) AS mean_age_days, min(age_days) AS min_age_days, max(age_days) AS max_age_days
FROM aged GROUP BY ALL"""

OUTCOMES_BY_AGE_GROUP_SQL = f"""WITH {CLEAN_OUTCOMES_CTE}
SELECT animal_type,
  nullif(lower(regexp_extract(age_upon_outcome, '(?i)^\\s*-?[0-9]+\\s+(day|week|month|year)s?\\s*$', 1)), '') || 's' AS age_group,
  count(*) AS outcomes
FROM clean GROUP BY ALL"""

ADOPTION_RETURN_CURVE_SQL = f"""WITH {CLEAN_OUTCOMES_CTE},
known AS (SELECT * FROM clean WHERE animal_id IS NOT NULL AND ts IS NOT NULL),
moments AS (
  SELECT animal_id, ts, bool_or(coalesce(outcome_type IN ('Adoption', 'Rto-Adopt'), false)) AS adopted,
    min(animal_type) FILTER (WHERE outcome_type IN ('Adoption', 'Rto-Adopt')) AS animal_type
  FROM known GROUP BY ALL
),
ended AS (SELECT *, lead(ts) OVER (PARTITION BY animal_id ORDER BY ts) AS back FROM moments),
adoptions AS (
  SELECT animal_type, back IS NOT NULL AS returned,
    CAST(floor(date_diff('microsecond', ts, coalesce(back, (SELECT max(ts) FROM known))) / 86400000000) AS INTEGER) AS days
  FROM ended WHERE adopted
),
steps AS (
  SELECT r.animal_type, r.days, r.returns, count(*) AS at_risk
  FROM (SELECT animal_type, days, count(*) AS returns FROM adoptions WHERE returned GROUP BY ALL) r
  JOIN adoptions a ON a.animal_type IS NOT DISTINCT FROM r.animal_type AND a.days >= r.days
  GROUP BY ALL
)
SELECT animal_type, days, at_risk, returns,
  1 - product(1 - returns / at_risk) OVER (PARTITION BY animal_type ORDER BY days) AS return_share
FROM steps"""
