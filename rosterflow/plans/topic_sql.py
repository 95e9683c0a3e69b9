"""DuckDB reference queries for the topic plans."""

from rosterflow.plans.shared_sql import (
    PROFILE_COLUMNS,
    WITH_DECODED,
    utc_date,
    json_type_name,
)

_WITH_POSITIONS = """
positions AS (SELECT DISTINCT topic, msg_partition, msg_offset, msg_time FROM topic_messages)"""

TOPIC_PARTITION_STATS = """
WITH messages AS (SELECT *, count(*) AS copies FROM topic_messages GROUP BY ALL)
SELECT topic, msg_partition, sum(copies)::BIGINT AS deliveries, count(*) AS messages,
       min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
       min(msg_time) AS first_time, max(msg_time) AS last_time,
       coalesce(sum(octet_length(msg_value)), 0)::BIGINT AS value_bytes,
       count(*) - count(msg_value) AS null_values, count(msg_key) AS keyed,
       count(*) / sum(count(*)) OVER (PARTITION BY topic) AS topic_share
FROM messages GROUP BY topic, msg_partition
"""

TOPIC_OFFSET_GAPS = f"""
WITH {_WITH_POSITIONS}, neighbours AS (
    SELECT *, lead(msg_offset) OVER (PARTITION BY topic, msg_partition ORDER BY msg_offset) AS next
    FROM positions
)
SELECT topic, msg_partition, msg_offset + 1 AS gap_start, next - 1 AS gap_end,
       next - msg_offset - 1 AS missing
FROM neighbours WHERE missing > 0
"""

LATE_MESSAGES = f"""
WITH {_WITH_POSITIONS}, running AS (
    SELECT msg_partition, msg_offset, msg_time, max(msg_time) OVER (
        PARTITION BY msg_partition ORDER BY msg_offset
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest_before
    FROM positions WHERE topic = 'users_created'
)
SELECT *, epoch_us(newest_before) - epoch_us(msg_time) AS late_us
FROM running WHERE late_us > 600000000
"""

CONSUMER_LAG = f"""
WITH {_WITH_POSITIONS}, resume AS (
    SELECT consumer, topic, msg_partition,
           first(until_offset ORDER BY committed_at DESC, read_id DESC) AS resume_offset
    FROM consumer_reads WHERE committed_at IS NOT NULL GROUP BY ALL
)
SELECT consumer, topic, msg_partition, resume_offset, max(msg_offset) + 1 AS end_offset,
       count(*) FILTER (coalesce(msg_offset >= resume_offset, true)) AS pending,
       min(msg_time) FILTER (coalesce(msg_offset >= resume_offset, true)) AS oldest_pending,
       greatest(min(msg_offset)::HUGEINT - resume_offset, 0)::BIGINT AS expired
FROM (SELECT DISTINCT consumer, topic FROM consumer_reads)
JOIN positions USING (topic)
LEFT JOIN resume USING (consumer, topic, msg_partition)
GROUP BY consumer, topic, msg_partition, resume_offset
"""

CONSUMER_READ_AUDIT = f"""
WITH {_WITH_POSITIONS}, readers AS (
    SELECT consumer, topic, msg_partition, count(*) AS attempts,
           count(*) - count(committed_at) AS uncommitted
    FROM consumer_reads GROUP BY ALL
), covered AS (
    SELECT consumer, topic, msg_partition, msg_offset, count(*) AS times
    FROM consumer_reads JOIN positions USING (topic, msg_partition)
    WHERE from_offset <= msg_offset AND msg_offset < until_offset GROUP BY ALL
)
SELECT consumer, topic, msg_partition, attempts, uncommitted,
       count(msg_offset) - count(times) AS unread, count(*) FILTER (times = 1) AS read_once,
       count(*) FILTER (times > 1) AS read_again,
       coalesce(sum(times - 1), 0)::BIGINT AS surplus_reads
FROM readers
LEFT JOIN positions USING (topic, msg_partition)
LEFT JOIN covered USING (consumer, topic, msg_partition, msg_offset)
GROUP BY ALL
"""

INGEST_LATENCY = f"""
WITH {_WITH_POSITIONS}, waits AS (
    SELECT consumer, {utc_date("msg_time")} AS msg_date,
           epoch_us(min(committed_at)) - epoch_us(msg_time) AS wait
    FROM consumer_reads JOIN positions USING (topic, msg_partition)
    WHERE topic = 'users_created' AND committed_at IS NOT NULL
      AND from_offset <= msg_offset AND msg_offset < until_offset
    GROUP BY consumer, msg_partition, msg_offset, msg_time
), ordered AS (
    SELECT consumer, msg_date, count(*) AS messages, list(wait ORDER BY wait) AS waits
    FROM waits GROUP BY ALL
)
SELECT consumer, msg_date, messages, waits[ceil(0.5 * messages)::BIGINT] AS p50_us,
       waits[ceil(0.95 * messages)::BIGINT] AS p95_us, waits[-1] AS max_us
FROM ordered
"""

MESSAGE_SCHEMA_DRIFT = f"""
WITH {WITH_DECODED}, entries AS (
    SELECT id, msg_time, unnest(json_keys(object)) AS json_key,
           unnest(json_extract(object, '$.*')) AS item,
           unnest(range(len(json_keys(object)))) AS place
    FROM messages
), last_entries AS (
    FROM entries QUALIFY place = max(place) OVER (PARTITION BY id, json_key)
)
SELECT json_key, {json_type_name("item")} AS json_type, count(*) AS messages,
       min(msg_time) AS first_time, max(msg_time) AS last_time,
       list_contains(string_split('id, {PROFILE_COLUMNS}', ', '), json_key) AS in_schema
FROM last_entries GROUP BY ALL
"""

# Exact distinct counts, for validating the sketch estimates.
EXACT_DISTINCT_USERNAMES = f"""
WITH {WITH_DECODED}, names AS (
    SELECT {utc_date("msg_time")} AS seen, username FROM decoded
), days AS (
    SELECT seen AS msg_date, count(*) AS deliveries FROM names GROUP BY ALL
)
SELECT msg_date, deliveries, count(DISTINCT username) FILTER (seen = msg_date) AS day_usernames,
       count(DISTINCT username) FILTER (seen >= msg_date - 6) AS week_usernames,
       count(DISTINCT username) AS total_usernames
FROM days JOIN names ON seen <= msg_date GROUP BY ALL
"""

# Sorted message sizes, for finding the exact rank of an approximate percentile.
SORTED_MESSAGE_SIZES = f"""
SELECT topic, {utc_date("msg_time")} AS msg_date, list_sort(list(octet_length(msg_value))) AS sizes
FROM topic_messages WHERE msg_value IS NOT NULL GROUP BY ALL
"""

FREQUENT_USERNAMES = f"""
WITH {WITH_DECODED}
SELECT username, count(*) AS deliveries, (SELECT count(username) FROM decoded) AS total_deliveries
FROM decoded WHERE username IS NOT NULL
GROUP BY username HAVING deliveries >= 0.002 * (SELECT count(username) FROM decoded)
"""
