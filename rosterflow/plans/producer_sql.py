"""DuckDB reference queries for the producer plans."""

from rosterflow.plans.shared_sql import (
    MISSING_PATHS,
    PROFILE_COLUMNS,
    FLAT_FIELDS,
    REQUIRED_PATHS,
    WITH_DECODED,
    WITH_PROFILES,
    render_per_field,
    json_type_name,
)

_MESSAGE = f"""json_object({render_per_field("'{0}', {0}")})::VARCHAR"""

# Matches the plan's result when parsed as JSON. The strings differ because Spark sorts the keys.
FIRST_RESULT_VALUES = f"""
WITH {WITH_PROFILES}
SELECT response_id, coalesce(result::VARCHAR, 'null') AS result
FROM firsts WHERE json_array_length(document, '$.results') > 0
"""

FLATTEN_PROFILES = (
    f"WITH {WITH_PROFILES} SELECT response_id, {PROFILE_COLUMNS} FROM profiles"
)

FORMAT_ADDRESS = f"WITH {WITH_PROFILES} SELECT response_id, address FROM profiles"

ENCODE_MESSAGES = (
    f"WITH {WITH_PROFILES} SELECT response_id, {_MESSAGE} AS message FROM profiles"
)

FLATTEN_ALL_RESULTS = f"""
WITH {WITH_PROFILES}, arrays AS (
    SELECT response_id, json_extract(document, '$.results[*]') AS results FROM documents
), elements AS (
    SELECT response_id, unnest(range(len(results)))::INT AS result_index, unnest(results) AS result
    FROM arrays
)
SELECT response_id, result_index, {FLAT_FIELDS} FROM elements WHERE len({MISSING_PATHS}) = 0
"""

SKIP_FAILED_RESPONSES = f"""
WITH {WITH_PROFILES}
SELECT response_id, run_id, http_status,
       CASE WHEN document IS NULL THEN 'invalid_json'
            WHEN coalesce(json_array_length(document, '$.results'), 0) = 0 THEN 'no_result'
            ELSE 'missing_field' END AS reason,
       CASE WHEN reason = 'missing_field' THEN array_to_string(absent, ',') END AS missing_paths
FROM checked WHERE NOT usable
"""

PUBLISH_PROFILES = f"""
WITH {WITH_PROFILES}
SELECT 'users_created' AS topic, NULL::BLOB AS msg_key, {_MESSAGE} AS message, {PROFILE_COLUMNS}
FROM profiles
"""

PUBLISH_TIMED_RUNS = f"""
WITH {WITH_PROFILES}, timed AS (
    SELECT run_id, run_date, response_id, usable,
           coalesce(requested_at BETWEEN started_at AND started_at + INTERVAL 60 SECOND, false) AS in_time
    FROM producer_runs LEFT JOIN checked USING (run_id)
)
SELECT run_id, run_date, count(response_id) AS responses,
       count(response_id) FILTER (in_time AND usable) AS published,
       count(response_id) FILTER (in_time AND NOT usable) AS failed,
       count(response_id) FILTER (NOT in_time) AS out_of_time
FROM timed GROUP BY ALL
"""

REPUBLISH_LOST_PROFILES = f"""
WITH {WITH_PROFILES}, {WITH_DECODED}, sides AS (
    SELECT response_id, {PROFILE_COLUMNS} FROM profiles UNION ALL SELECT NULL, {PROFILE_COLUMNS} FROM messages
)
SELECT min(response_id) AS first_response_id, {PROFILE_COLUMNS}, count(response_id) AS fetched,
       count(*) - fetched AS on_topic, fetched - on_topic AS republished
FROM sides GROUP BY {PROFILE_COLUMNS} HAVING republished > 0
"""

PRODUCER_DAILY_COVERAGE = f"""
WITH accounts AS (
    FROM ({PUBLISH_TIMED_RUNS}) JOIN producer_runs USING (run_id, run_date)
), days AS (
    SELECT unnest(generate_series(min(r.run_date), max(r.run_date), INTERVAL 1 DAY))::DATE AS run_date
    FROM producer_runs r
)
SELECT run_date, count(started_at) AS started_runs, coalesce(sum(published), 0)::BIGINT AS profiles,
       CASE WHEN sum(published) FILTER (run_type = 'scheduled') > 0 THEN 'ok'
            WHEN profiles > 0 THEN 'manual_only'
            WHEN started_runs > 0 THEN 'no_profiles' ELSE 'no_run' END AS status
FROM days LEFT JOIN accounts USING (run_date) GROUP BY run_date
"""

API_RESPONSE_TIMES = """
SELECT run_id, count(*) AS requests, count(*) - count(elapsed_ms) AS unanswered,
       list_sort(list(elapsed_ms))[ceil(0.5 * count(elapsed_ms))::BIGINT] AS p50_ms,
       list_sort(list(elapsed_ms))[ceil(0.95 * count(elapsed_ms))::BIGINT] AS p95_ms,
       max(elapsed_ms) AS max_ms
FROM api_responses GROUP BY run_id
"""

API_OUTAGES = f"""
WITH {WITH_PROFILES}, islands AS (
    SELECT run_id, response_id, requested_at, usable,
           row_number() OVER (PARTITION BY run_id ORDER BY requested_at, response_id)
           - row_number() OVER (PARTITION BY run_id, usable ORDER BY requested_at, response_id) AS island
    FROM checked
)
SELECT run_id, first(response_id ORDER BY requested_at, response_id) AS first_response_id,
       min(requested_at) AS started_at, max(requested_at) AS ended_at, count(*) AS failures
FROM islands WHERE NOT usable GROUP BY run_id, island HAVING failures >= 3
"""

RESPONSE_PATH_CENSUS = f"""
WITH RECURSIVE {WITH_PROFILES}, walk AS (
    SELECT response_id, requested_at, NULL::VARCHAR AS json_path, result AS node FROM firsts
    UNION ALL
    SELECT response_id, requested_at, concat_ws('.', json_path, unnest(json_keys(node))),
           unnest(json_extract(node, '$.*'))
    FROM walk WHERE json_type(node) = 'OBJECT'
)
SELECT json_path, {json_type_name("node")} AS json_type, count(DISTINCT response_id) AS responses,
       min(requested_at) AS first_seen, max(requested_at) AS last_seen,
       list_contains({REQUIRED_PATHS}, json_path) AS is_used
FROM walk WHERE json_path IS NOT NULL GROUP BY ALL
"""
