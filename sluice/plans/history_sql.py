"""Specification SQL for the snapshot history and page extraction queries.

Plain SQL (DuckDB dialect) over ``outcome_snapshots`` and ``outcome_pages``
stating what the queries of :mod:`sluice.plans.history` and
:mod:`sluice.plans.extract` return; the tests compare the two.
"""

from sluice.functions.outcomes import NA_TOKENS
from sluice.functions.time import RUN_DATE_ZONE
from sluice.plans.outcomes_sql import NA_COLUMNS_SQL, quote_sql, clean_rows_cte
from sluice.schemas import OUTCOME_COLUMNS

_COLS = ", ".join(OUTCOME_COLUMNS)
_TOKENS = ", ".join(quote_sql(t) for t in NA_TOKENS)

ALL_SNAPSHOTS_CTE = f"""
snaps AS (SELECT {NA_COLUMNS_SQL}, snapshot_date FROM outcome_snapshots)"""

SNAPSHOT_CHANGES_SQL = f"""WITH {ALL_SNAPSHOTS_CTE},
pick AS (SELECT DISTINCT snapshot_date FROM snaps ORDER BY snapshot_date DESC LIMIT 2),
bounds AS (SELECT min(snapshot_date) AS old_date, max(snapshot_date) AS new_date FROM pick),
counts AS (
  SELECT {_COLS},
    count(*) FILTER (WHERE snapshot_date = (SELECT old_date FROM bounds)) AS a,
    count(*) FILTER (WHERE snapshot_date = (SELECT new_date FROM bounds)) AS b
  FROM snaps WHERE snapshot_date IN (SELECT snapshot_date FROM pick)
  GROUP BY ALL
)
SELECT {_COLS}, CASE WHEN b > a THEN 'added' ELSE 'removed' END AS change, abs(b - a) AS copies
FROM counts WHERE a <> b"""

LATE_OUTCOME_RECORDS_SQL = f"""WITH {ALL_SNAPSHOTS_CTE},
dates AS (
  SELECT snapshot_date, lag(snapshot_date) OVER (ORDER BY snapshot_date) AS prev_date
  FROM (SELECT DISTINCT snapshot_date FROM snaps)
),
cand AS (
  SELECT s.*, d.prev_date, CAST(TRY_CAST(s.datetime AS TIMESTAMP) AS DATE) AS event_date
  FROM snaps s JOIN dates d USING (snapshot_date) WHERE d.prev_date IS NOT NULL
)
SELECT DISTINCT {_COLS}, snapshot_date, CAST(snapshot_date - event_date AS INTEGER) AS lateness_days
FROM cand c
WHERE event_date < prev_date AND NOT EXISTS (
  SELECT 1 FROM snaps p
  WHERE p.snapshot_date = c.prev_date AND p.animal_id IS NOT DISTINCT FROM c.animal_id AND p.datetime = c.datetime
)"""

_QUALITY_PARTS = "\nUNION ALL ".join(
    f"""SELECT snapshot_date, '{c}' AS column_name, count(*) AS rows,
  count(*) FILTER (WHERE {c} IS NULL) AS raw_nulls,
  count(*) FILTER (WHERE {c} IN ({_TOKENS})) AS na_tokens
FROM outcome_snapshots GROUP BY snapshot_date"""
    for c in OUTCOME_COLUMNS
)

OUTCOME_QUALITY_REPORT_SQL = f"""
WITH per_col AS ({_QUALITY_PARTS}),
dups AS (
  SELECT snapshot_date, count(*) - count(DISTINCT ({_COLS})) AS duplicate_rows
  FROM outcome_snapshots GROUP BY snapshot_date
)
SELECT p.snapshot_date, column_name, rows, raw_nulls, na_tokens, raw_nulls + na_tokens AS missing, duplicate_rows
FROM per_col p JOIN dups USING (snapshot_date)"""

# Requests grouped into runs: a run ends with a 200 response whose body is [].
RUNS_CTE = f"""
reqs AS (
  SELECT *, coalesce(sum(CASE WHEN http_status = 200 AND body = '[]' THEN 1 ELSE 0 END) OVER (
      PARTITION BY endpoint ORDER BY fetch_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS run_seq
  FROM outcome_pages
),
runs AS (
  SELECT endpoint, run_seq, min_by(requested_at, fetch_id) AS run_started_at,
    CAST(timezone('{RUN_DATE_ZONE}', min_by(requested_at, fetch_id)) AS DATE) AS run_date,
    count(*) AS requests, count(*) FILTER (WHERE http_status <> 200) AS failed_requests
  FROM reqs GROUP BY endpoint, run_seq
  HAVING max(CASE WHEN http_status = 200 AND body = '[]' THEN 1 ELSE 0 END) = 1
),
ranked_runs AS (
  SELECT *, run_seq < max(run_seq) OVER (PARTITION BY endpoint, run_date) AS superseded FROM runs
),
records AS (
  SELECT q.endpoint, q.run_seq, q.fetch_id, unnest(CAST(json(q.body) AS JSON[])) AS r
  FROM reqs q JOIN ranked_runs USING (endpoint, run_seq) WHERE q.http_status = 200
)"""

RECORD_FIELDS_SQL = ", ".join(f"json_extract_string(r, '$.{c}') AS {c}" for c in OUTCOME_COLUMNS)

OUTCOMES_EXTRACT_SQL = f"""WITH {RUNS_CTE}
SELECT {RECORD_FIELDS_SQL}, k.run_date AS snapshot_date
FROM records JOIN ranked_runs k USING (endpoint, run_seq)
WHERE NOT k.superseded AND k.run_date = (SELECT max(run_date) FROM ranked_runs)"""

OUTCOMES_BACKFILL_SQL = f"""WITH {RUNS_CTE}
SELECT k.run_date AS snapshot_date, count(*) AS rows, count(DISTINCT k.endpoint) AS endpoints
FROM records JOIN ranked_runs k USING (endpoint, run_seq)
WHERE NOT k.superseded GROUP BY k.run_date"""

OUTCOME_PAGE_AUDIT_SQL = f"""WITH {RUNS_CTE},
pages AS (
  SELECT endpoint, run_seq, fetch_id, page_limit, json_array_length(body) AS n
  FROM reqs JOIN ranked_runs USING (endpoint, run_seq) WHERE http_status = 200
),
per_run AS (
  SELECT endpoint, run_seq, count(*) FILTER (WHERE n > 0) AS pages, sum(n) AS records,
    max_by(n, fetch_id) FILTER (WHERE n > 0) = max_by(page_limit, fetch_id) FILTER (WHERE n > 0) AS last_page_full
  FROM pages GROUP BY endpoint, run_seq
),
distinct_records AS (
  SELECT endpoint, run_seq, count(DISTINCT CAST(json_extract(r, '$') AS VARCHAR)) AS distinct_records
  FROM records GROUP BY endpoint, run_seq
)
SELECT k.endpoint, k.run_started_at, k.run_date, k.requests, k.failed_requests,
  coalesce(p.pages, 0) AS pages, CAST(coalesce(p.records, 0) AS BIGINT) AS records,
  coalesce(d.distinct_records, 0) AS distinct_records, coalesce(p.last_page_full, false) AS last_page_full,
  k.superseded
FROM ranked_runs k LEFT JOIN per_run p USING (endpoint, run_seq) LEFT JOIN distinct_records d USING (endpoint, run_seq)"""

_NULL_SAFE = " AND ".join(f"p.{c} IS NOT DISTINCT FROM c.{c}" for c in OUTCOME_COLUMNS)

FCT_OUTCOMES_INCREMENTAL_SQL = f"""WITH {ALL_SNAPSHOTS_CTE},
dates AS (
  SELECT snapshot_date, lag(snapshot_date) OVER (ORDER BY snapshot_date) AS prev_date
  FROM (SELECT DISTINCT snapshot_date FROM snaps)
),
counts AS (SELECT {_COLS}, snapshot_date, count(*) AS n FROM snaps GROUP BY ALL),
added AS (
  SELECT {", ".join(f"c.{x}" for x in OUTCOME_COLUMNS)}, c.snapshot_date, c.n - coalesce(p.n, 0) AS k
  FROM counts c JOIN dates d ON c.snapshot_date = d.snapshot_date
  LEFT JOIN counts p ON p.snapshot_date = d.prev_date AND {_NULL_SAFE}
  WHERE c.n > coalesce(p.n, 0)
),
copies AS (SELECT {_COLS}, snapshot_date FROM added, range(k)),{clean_rows_cte("copies", ", snapshot_date")}
SELECT animal_id, date_id, time, outcome_type_id, is_fixed, snapshot_date FROM clean"""

DIM_ANIMALS_UPSERT_SQL = f"""WITH {ALL_SNAPSHOTS_CTE},{clean_rows_cte("snaps", ", snapshot_date")},
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY animal_id, snapshot_date ORDER BY ts DESC NULLS LAST,
      name ASC NULLS LAST, date_of_birth ASC NULLS LAST, sex ASC NULLS LAST, animal_type ASC NULLS LAST,
      breed ASC NULLS LAST, color ASC NULLS LAST, outcome_type ASC NULLS LAST) AS rn,
    max(ts) OVER (PARTITION BY animal_id, snapshot_date) AS last_ts
  FROM clean WHERE animal_id IS NOT NULL
),
spans AS (
  SELECT animal_id, min(snapshot_date) AS first_seen, max(snapshot_date) AS last_seen
  FROM ranked GROUP BY animal_id
)
SELECT r.animal_id, name, date_of_birth AS dob, sex, animal_type, breed, color, last_ts, first_seen, last_seen
FROM ranked r JOIN spans s ON r.animal_id = s.animal_id AND r.snapshot_date = s.last_seen
WHERE rn = 1"""


# Days numbered in order, each with the snapshot date that follows it.
_DAYS_CTE = """
days AS (
  SELECT snapshot_date, row_number() OVER (ORDER BY snapshot_date) AS i, lead(snapshot_date) OVER (ORDER BY snapshot_date) AS next_date
  FROM (SELECT DISTINCT snapshot_date FROM outcome_snapshots)
)"""
_VALIDITY = "min(snapshot_date) AS valid_from, CASE WHEN bool_and(next_date IS NOT NULL) THEN max(next_date) END AS valid_to"

SNAPSHOT_HISTORY_SQL = f"""WITH {_DAYS_CTE},
counts AS (SELECT {_COLS}, snapshot_date, count(*) AS copies FROM outcome_snapshots GROUP BY ALL),
series AS (
  SELECT *, i - row_number() OVER (PARTITION BY {_COLS}, copies ORDER BY i) AS series FROM counts JOIN days USING (snapshot_date)
)
SELECT {_COLS}, copies, {_VALIDITY} FROM series GROUP BY {_COLS}, copies, series"""

_ANIMAL = "animal_id, name, date_of_birth, sex, animal_type, breed, color"

DIM_ANIMALS_HISTORY_SQL = f"""WITH {_DAYS_CTE},{ALL_SNAPSHOTS_CTE},{clean_rows_cte("snaps", ", snapshot_date")},
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY animal_id, snapshot_date ORDER BY ts DESC NULLS LAST,
      name ASC NULLS LAST, date_of_birth ASC NULLS LAST, sex ASC NULLS LAST, animal_type ASC NULLS LAST,
      breed ASC NULLS LAST, color ASC NULLS LAST) AS rn
  FROM clean WHERE animal_id IS NOT NULL
),
series AS (
  SELECT *, i - row_number() OVER (PARTITION BY {_ANIMAL} ORDER BY i) AS series
  FROM (SELECT * FROM ranked WHERE rn = 1) JOIN days USING (snapshot_date)
)
SELECT animal_id, name, date_of_birth AS dob, sex, animal_type, breed, color, {_VALIDITY}, valid_to IS NULL AS is_current
FROM series GROUP BY {_ANIMAL}, series"""

_OTHERS = [c for c in OUTCOME_COLUMNS if c not in ("animal_id", "datetime")]
_LATEST = ", ".join(f"max_by({c}, given) FILTER (WHERE {c} IS NOT NULL) AS {c}" for c in _OTHERS)
_WHOLE = ", ".join(f"CASE WHEN animal_id IS NULL OR datetime IS NULL THEN {c} END" for c in _OTHERS)

OUTCOMES_FEED_MERGE_SQL = f"""
WITH responses AS (
  SELECT *, unnest(CAST(json(body) AS JSON[])) AS r, unnest(range(CAST(json_array_length(body) AS BIGINT))) AS place
  FROM outcome_feeds WHERE http_status = 200
),
events AS (SELECT endpoint, requested_at, fetch_id * 1000000 + place AS given, {RECORD_FIELDS_SQL} FROM responses),
merged AS (
  SELECT animal_id, datetime, {_LATEST}, count(DISTINCT endpoint) AS feeds, min(requested_at) AS first_seen
  FROM events GROUP BY animal_id, datetime, {_WHOLE}
)
SELECT {_COLS}, feeds, first_seen FROM merged"""
