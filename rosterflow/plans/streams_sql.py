"""DuckDB reference queries for the streaming plans' final outputs, computed over the full input."""

from rosterflow.plans.shared_sql import (
    PROFILE_COLUMNS,
    WITH_DECODED,
    WITH_PROFILES,
    utc_date,
    render_per_field,
    match_key,
)

_VALUE_BYTES = "coalesce(sum(octet_length(msg_value)), 0)::BIGINT AS value_bytes"

STREAM_ARCHIVE_TOPIC = f"""
WITH {WITH_DECODED}
SELECT DISTINCT msg_partition, msg_offset, msg_time, {utc_date("msg_time")} AS msg_date,
       octet_length(msg_value)::INT AS value_bytes, message
FROM texts
"""

STREAM_MESSAGE_RATE = f"""
WITH {WITH_DECODED}
SELECT date_trunc('minute', msg_time) AS minute_start, count(*) AS deliveries, {_VALUE_BYTES},
       count(*) FILTER (coalesce({PROFILE_COLUMNS}) IS NULL) AS blank
FROM decoded GROUP BY ALL
"""

STREAM_FAILURE_ALERTS = f"""
WITH {WITH_PROFILES}, windowed AS (
    SELECT usable,
           time_bucket(INTERVAL 10 SECOND, requested_at) - to_seconds(unnest([0, 10, 20])) AS window_start
    FROM checked
)
SELECT window_start, count(*) AS responses, count(*) FILTER (NOT usable) AS failed,
       failed / responses AS failure_rate, responses >= 5 AND 4 * failed > responses AS alert
FROM windowed GROUP BY window_start
"""

STREAM_PUBLISH_BURSTS = f"""
WITH pauses AS (
    SELECT *, epoch_us(msg_time) - epoch_us(lag(msg_time) OVER in_time) > 120000000 AS after_pause
    FROM topic_messages WHERE topic = 'users_created' AND msg_key IS NULL
    WINDOW in_time AS (PARTITION BY msg_partition ORDER BY msg_time)
), numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY msg_partition ORDER BY msg_time) AS burst
    FROM pauses
)
SELECT msg_partition, min(msg_time) AS first_time, max(msg_time) AS last_time,
       count(*) AS deliveries, {_VALUE_BYTES}
FROM numbered GROUP BY msg_partition, burst
"""

STREAM_DROP_RESENDS = """
SELECT msg_partition, msg_offset, msg_time, octet_length(msg_value)::INT AS value_bytes
FROM (SELECT DISTINCT * FROM topic_messages WHERE topic = 'users_created')
WINDOW equal_values AS (PARTITION BY msg_value ORDER BY msg_time, msg_partition, msg_offset)
QUALIFY coalesce(value_bytes, 0) = 0
     OR coalesce(epoch_us(msg_time) - epoch_us(lag(msg_time) OVER equal_values) > 600000000, true)
"""

STREAM_LATEST_PROFILE = f"""
WITH {WITH_DECODED}
SELECT {PROFILE_COLUMNS}, msg_time, msg_partition, msg_offset, min(msg_time) OVER account AS first_time
FROM decoded WHERE username != ''
WINDOW account AS (PARTITION BY username)
QUALIFY row_number() OVER (account ORDER BY msg_time DESC, msg_partition DESC, msg_offset DESC) = 1
"""

STREAM_FLAG_RETURNING_USERS = f"""
WITH {WITH_DECODED}, known AS (
    SELECT {match_key("email")} AS email_key, count(*) AS matches,
           first(id ORDER BY written_at, id) AS first_stored_id
    FROM stored_users GROUP BY ALL
)
SELECT msg_partition, msg_offset, email_key, coalesce(matches, 0) AS stored_matches, first_stored_id
FROM (SELECT *, {match_key("email")} AS email_key FROM decoded) LEFT JOIN known USING (email_key)
"""

STREAM_CONFIRM_DELIVERY = f"""
WITH {WITH_PROFILES}, {WITH_DECODED}
SELECT response_id, requested_at, count(msg_time) > 0 AS confirmed, min(msg_time) AS confirmed_at
FROM profiles p LEFT JOIN decoded m
  ON {render_per_field("p.{0} IS NOT DISTINCT FROM m.{0}", " AND ")}
 AND msg_time BETWEEN requested_at AND requested_at + INTERVAL 5 MINUTE
GROUP BY ALL
"""
