"""DuckDB reference queries for the consumer plans."""

from rosterflow.plans.shared_sql import (
    PROFILE_COLUMNS,
    TABLE_COLUMNS,
    WITH_DECODED,
    WITH_PROFILES,
    render_per_field,
    ascii_lower,
    position_id,
)

_STORED = f"SELECT msg_partition, msg_offset, id, {TABLE_COLUMNS} FROM messages"

MESSAGE_TEXT = (
    f"WITH {WITH_DECODED} SELECT msg_partition, msg_offset, message FROM texts"
)

DECODE_MESSAGES = f"WITH {WITH_DECODED} SELECT msg_partition, msg_offset, {PROFILE_COLUMNS} FROM decoded"

ASSIGN_STABLE_IDS = f"""
SELECT DISTINCT msg_partition, msg_offset, {position_id()} AS id
FROM topic_messages WHERE topic = 'users_created'
"""

# Random ids are not reproducible, so only the other columns are selected.
DELIVERED_PROFILES = f"WITH {WITH_DECODED} SELECT {TABLE_COLUMNS} FROM decoded"

STREAM_INGEST_REPLAY_SAFE = f"WITH {WITH_DECODED} {_STORED}"

STREAM_RESUME_INGEST = f"""
WITH {WITH_DECODED}, resume AS (
    SELECT msg_partition, first(until_offset ORDER BY committed_at DESC, read_id DESC) AS resume_offset
    FROM consumer_reads
    WHERE consumer = 'users_sink' AND topic = 'users_created' AND committed_at IS NOT NULL
    GROUP BY ALL
)
{_STORED} LEFT JOIN resume USING (msg_partition) WHERE coalesce(msg_offset >= resume_offset, true)
"""

STREAM_BACKFILL_WITH_LOSS = f"""
WITH {WITH_DECODED}
SELECT msg_partition, min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
       count(*) AS users_stored, count(*) FILTER (coalesce({PROFILE_COLUMNS}) IS NULL) AS blank_users,
       last_offset - first_offset + 1 - users_stored AS offsets_lost
FROM messages GROUP BY msg_partition
"""

STREAM_DEAD_LETTERS = f"""
WITH {WITH_DECODED}, nulls AS (
    SELECT id, string_agg(name, ',' ORDER BY name) AS names
    FROM (SELECT id, {PROFILE_COLUMNS} FROM messages) UNPIVOT INCLUDE NULLS (item FOR name IN ({PROFILE_COLUMNS}))
    WHERE item IS NULL GROUP BY id
)
SELECT msg_partition, msg_offset,
       CASE WHEN coalesce(message, '') = '' THEN 'empty' WHEN object IS NULL THEN 'unreadable'
            WHEN names IS NOT NULL THEN 'incomplete' ELSE 'stored' END AS outcome,
       CASE WHEN outcome = 'incomplete' THEN names END AS null_fields
FROM messages LEFT JOIN nulls USING (id)
"""

REDRIVE_DEAD_LETTERS = f"""
WITH {WITH_DECODED}, wrapped AS (
    SELECT DISTINCT msg_partition, msg_offset, list_filter(
        list_transform(range(1, length(text) + 1), lambda i: CASE WHEN text[i] = ']' THEN text[1:i] END),
        lambda start: json_valid(start))[1] AS wrapper
    FROM (SELECT *, array_to_string(tokens, '') AS text FROM tokenized WHERE regexp_matches(message, '^\\s*\\['))
), letters AS (
    SELECT msg_partition, msg_offset, id,
           coalesce(object::JSON, CASE WHEN json_array_length(wrapper) = 1 THEN wrapper -> '$[0]' END) AS opened,
           list_reverse(list_transform(json_keys(opened), lambda name: {ascii_lower("name")})) AS names,
           list_reverse(opened ->> '$.*') AS items
    FROM messages LEFT JOIN wrapped USING (msg_partition, msg_offset)
    WHERE {render_per_field("{0} IS NULL", " OR ")}
), retried AS (
    SELECT *, {render_per_field("items[list_position(names, '{0}')] AS {0}")},
           {render_per_field("{0} IS NOT NULL", " AND ")} AS recovered
    FROM letters
)
SELECT msg_partition, msg_offset, recovered,
       {render_per_field("CASE WHEN recovered THEN {0} END AS {0}", fields=f"id, {TABLE_COLUMNS}")}
FROM retried
"""

COUNT_USERS = """
WITH counts AS (
    SELECT (SELECT count(*) FROM stored_users) AS users_before,
           count(DISTINCT (msg_partition, msg_offset)) AS users_added
    FROM topic_messages WHERE topic = 'users_created'
)
SELECT *, users_before + users_added AS users_after FROM counts
"""

EVOLVE_USERS_TABLE = f"""
WITH {WITH_DECODED}
SELECT id, id AS stored_id, {TABLE_COLUMNS}, NULL::VARCHAR AS locale FROM stored_users
UNION ALL
SELECT id, NULL, {TABLE_COLUMNS}, locale FROM messages
"""

BACKFILL_TIME_RANGE = f"""
WITH {WITH_DECODED} {_STORED}
WHERE msg_time >= TIMESTAMPTZ '2025-03-08 00:00:00+00'
  AND msg_time < TIMESTAMPTZ '2025-03-22 00:00:00+00'
"""

RESPONSES_TO_USERS = f"""
WITH {WITH_PROFILES}, published AS (
    SELECT *, 'users_created' AS topic, -1 AS msg_partition, response_id AS msg_offset FROM profiles
)
SELECT {position_id()} AS id, {TABLE_COLUMNS} FROM published
"""

# The ids depend on broker-assigned positions, so only the other columns are selected.
MIRRORED_AND_PUBLISHED_PROFILES = f"""
WITH {WITH_PROFILES}, {WITH_DECODED}
SELECT {TABLE_COLUMNS} FROM messages UNION ALL SELECT {TABLE_COLUMNS} FROM profiles
"""
