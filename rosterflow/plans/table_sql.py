"""DuckDB reference queries for the table plans."""

from rosterflow.plans.shared_sql import (
    TABLE_COLUMNS,
    WITH_DECODED,
    WITH_UPSERTED,
    render_per_field,
    parse_timestamp,
    match_key,
    position_id,
)

_COLUMNS = f"id, {TABLE_COLUMNS}"

# Defines the "steps" CTE: the stored row and applied writes for each id, each with the previous profile.
_WITH_STEPS = f"""
{WITH_UPSERTED}, effective AS (
    FROM stored_users
    UNION ALL BY NAME
    FROM valid_writes w
    WHERE NOT EXISTS (FROM stored_users s WHERE s.id = w.id AND s.written_at > w.written_at)
), steps AS (
    SELECT *, lag(profile) OVER (PARTITION BY id ORDER BY written_at, write_id NULLS FIRST) AS old
    FROM (SELECT *, struct_pack({TABLE_COLUMNS}) AS profile FROM effective)
)"""

ENSURE_USERS_TABLE = f"""
WITH counted AS (SELECT [{render_per_field("count({0})", fields=_COLUMNS)}] AS counts FROM stored_users)
SELECT string_split('{_COLUMNS}', ', ')[place] AS column_name, place::INT AS ordinal,
       'string' AS data_type, place = 1 AS is_key, counts[place] AS non_null_rows
FROM (SELECT counts, unnest(range(1, 13)) AS place FROM counted)
"""

UPSERT_USERS = f"WITH {WITH_UPSERTED} SELECT {_COLUMNS}, written_at FROM upserted"

_CHANGED = render_per_field("CASE WHEN old.{0} IS DISTINCT FROM {0} THEN '{0}' END")
_CLEARED = render_per_field("(old.{0} IS NOT NULL AND {0} IS NULL)::INT", " + ")

UPSERT_CHANGE_FEED = f"""
WITH {_WITH_STEPS}, applied AS (
    SELECT write_id,
           CASE WHEN old IS NULL THEN 'insert'
                WHEN old IS DISTINCT FROM profile THEN 'update' ELSE 'unchanged' END AS effect,
           CASE WHEN effect = 'update' THEN array_to_string(list_sort([{_CHANGED}]), ',') END AS changed,
           CASE WHEN effect = 'update' THEN {_CLEARED} END AS wiped
    FROM steps
)
SELECT write_id, id, coalesce(effect, if(id IS NULL, 'rejected', 'stale')) AS action,
       changed AS changed_fields, coalesce(wiped, 0) AS cleared
FROM (SELECT DISTINCT write_id FROM user_writes)
LEFT JOIN valid_writes USING (write_id)
LEFT JOIN applied USING (write_id)
"""

USER_HISTORY = f"""
WITH {_WITH_STEPS}
SELECT id, (row_number() OVER versions)::INT AS version, {TABLE_COLUMNS},
       written_at AS valid_from, lead(written_at) OVER versions AS valid_to
FROM steps WHERE old IS DISTINCT FROM profile
WINDOW versions AS (PARTITION BY id ORDER BY written_at, write_id NULLS FIRST)
"""

USERS_BY_EMAIL = f"""
WITH {WITH_UPSERTED}
SELECT {match_key("email")} AS email_key, id, username FROM upserted WHERE email_key IS NOT NULL
"""

MERGE_TOPIC_BY_USERNAME = f"""
WITH {WITH_DECODED}, candidates AS (
    FROM decoded WHERE username != ''
    QUALIFY row_number() OVER (
        PARTITION BY username ORDER BY msg_time DESC, msg_partition DESC, msg_offset DESC) = 1
), targets AS (
    SELECT username, id AS stored_id, written_at FROM stored_users
    QUALIFY row_number() OVER (PARTITION BY username ORDER BY written_at DESC, id) = 1
), changes AS (
    SELECT coalesce(stored_id, {position_id("'merge'")}) AS id, stored_id,
           if(stored_id IS NULL, 'inserted', 'updated') AS action, {TABLE_COLUMNS},
           msg_time AS written_at
    FROM candidates LEFT JOIN targets USING (username)
    WHERE stored_id IS NULL OR targets.written_at < msg_time
)
FROM changes
UNION ALL
SELECT id, id, 'kept', {TABLE_COLUMNS}, written_at FROM stored_users ANTI JOIN changes USING (id)
"""

RECONCILE_TOPIC_TABLE = f"""
WITH {WITH_DECODED}, counts AS (
    SELECT count(*) FILTER (on_topic) AS m, count(*) FILTER (NOT on_topic) AS s
    FROM (SELECT {TABLE_COLUMNS}, true AS on_topic FROM messages
          UNION ALL SELECT {TABLE_COLUMNS}, false FROM stored_users)
    GROUP BY {TABLE_COLUMNS}
)
SELECT CASE WHEN s = 0 THEN 'topic_only' WHEN m = 0 THEN 'table_only' WHEN m = s THEN 'equal'
            WHEN m > s THEN 'more_on_topic' ELSE 'more_in_table' END AS status,
       count(*) AS profiles, sum(m)::BIGINT AS messages, sum(s)::BIGINT AS stored_rows
FROM counts GROUP BY ALL
"""

PURGE_REPLAYED_USERS = f"""
SELECT {_COLUMNS}, written_at, count(*) OVER copies - 1 AS copies_removed
FROM stored_users WHERE coalesce({TABLE_COLUMNS}) IS NOT NULL
WINDOW copies AS (PARTITION BY {TABLE_COLUMNS})
QUALIFY row_number() OVER (copies ORDER BY written_at, id) = 1
"""

EXPORT_TYPED_USERS = f"""
SELECT {_COLUMNS}, {parse_timestamp("dob")} AS born_at, {parse_timestamp("registered_date")} AS registered_at,
       year(registered_at AT TIME ZONE 'UTC')::INT AS registered_year
FROM stored_users
"""
