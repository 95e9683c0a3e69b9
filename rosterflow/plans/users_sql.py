"""DuckDB reference queries for the user plans."""

from rosterflow.plans.shared_sql import (
    TABLE_COLUMNS,
    render_per_field,
    parse_timestamp,
    ascii_lower,
    match_key,
)

_CELLS = f"UNPIVOT INCLUDE NULLS (item FOR column_name IN ({TABLE_COLUMNS}))"

USERS_COLUMN_PROFILE = f"""
WITH counts AS (
    SELECT column_name, item, count(*) AS n FROM stored_users {_CELLS} GROUP BY ALL
)
SELECT column_name, coalesce(sum(n) FILTER (item IS NULL), 0)::BIGINT AS null_rows,
       coalesce(sum(n) FILTER (trim(item, ' ') = ''), 0)::BIGINT AS blank_rows,
       count(item) AS distinct_values,
       min(length(item))::INT AS min_length, max(length(item))::INT AS max_length,
       first(item ORDER BY n DESC, item) FILTER (item IS NOT NULL) AS top_value,
       coalesce(max(n) FILTER (item IS NOT NULL), 0) AS top_rows
FROM (SELECT unnest(string_split('{TABLE_COLUMNS}', ', ')) AS column_name)
LEFT JOIN counts USING (column_name)
GROUP BY column_name
"""

VALIDATE_USERS = rf"""
WITH dated AS (
    SELECT *, {parse_timestamp("dob")} AS born, {parse_timestamp("registered_date")} AS registered FROM stored_users
)
SELECT id, column_name,
       CASE WHEN coalesce(trim(item, ' '), '') = '' THEN 'missing'
            WHEN column_name = 'email' AND (item NOT LIKE '_%@%.%' OR item LIKE '%@%@%'
                                            OR regexp_matches(item, '[ \t\r\n]')) THEN 'bad_email'
            WHEN column_name = 'dob' AND born IS NULL THEN 'bad_date'
            WHEN column_name = 'registered_date' AND registered IS NULL THEN 'bad_date'
            WHEN column_name = 'registered_date' AND registered < born THEN 'before_birth'
       END AS rule,
       item AS bad_value
FROM dated {_CELLS} WHERE rule IS NOT NULL
"""

SHARED_USERNAMES = f"""
SELECT {match_key("username")} AS username_key, count(DISTINCT {match_key("email")}) AS emails,
       count(*) AS users, first(id ORDER BY written_at, id) AS first_id,
       max(written_at) AS last_written_at
FROM stored_users WHERE username_key IS NOT NULL GROUP BY username_key HAVING emails >= 2
"""

SPLIT_ADDRESSES = """
WITH cuts AS (
    SELECT id, regexp_extract(address, '(?s)^(.*?)  (.*)$', ['head', 'tail']) AS a,
           regexp_extract(a['tail'], '(?s)^(.*),  (.*)$', ['head', 'tail']) AS b,
           regexp_extract(b['tail'], '(?s)^(.*), (.*)$', ['head', 'tail']) AS c,
           coalesce(contains(b['tail'], ', '), false) AS parsed
    FROM stored_users
)
SELECT id, parsed,
       CASE WHEN parsed THEN nullif(nullif(a.head, ''), 'None') END AS street_number,
       CASE WHEN parsed THEN b.head END AS street_city,
       CASE WHEN parsed THEN nullif(nullif(c.head, ''), 'None') END AS state,
       CASE WHEN parsed THEN nullif(nullif(c.tail, ''), 'None') END AS country
FROM cuts
"""

USERS_BY_COUNTRY_GENDER = f"""
WITH people AS (
    SELECT coalesce(nullif(nullif(regexp_extract(address, '(?s)^.*, (.*)$', 1), ''), 'None'),
                    'unknown') AS c,
           coalesce({match_key("gender")}, 'unknown') AS g, username
    FROM stored_users
)
SELECT ['country_gender', 'country', 'gender', 'total'][grouping(c, g) + 1] AS level,
       coalesce(c, 'all') AS country, coalesce(g, 'all') AS gender,
       count(*) AS users, count(DISTINCT username) AS usernames
FROM people GROUP BY CUBE (c, g)
"""

REGISTRATIONS_BY_MONTH = f"""
WITH accounts AS (
    SELECT username,
           date_trunc('month', min({parse_timestamp("registered_date")}) AT TIME ZONE 'UTC')::DATE AS month_start
    FROM stored_users WHERE username != '' GROUP BY username
), months AS (
    SELECT unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH))::DATE
           AS month_start
    FROM accounts
)
SELECT month_start, count(username) AS accounts,
       (sum(count(username)) OVER (ORDER BY month_start))::BIGINT AS total_accounts
FROM months LEFT JOIN accounts USING (month_start) GROUP BY month_start
"""

# DuckDB computes edit distance on bytes, so each pair is first re-encoded with one byte per character.
SIMILAR_USER_NAMES = f"""
WITH names AS (
    SELECT dob, {ascii_lower("first_name || ' ' || last_name")} AS name, count(*) AS users,
           regexp_extract_all(name, '(?s).') AS letters
    FROM stored_users WHERE first_name != '' AND last_name != '' AND dob != '' GROUP BY dob, name
), pairs AS (
    SELECT a, b, list_distinct(a.letters || b.letters) AS alphabet
    FROM names a JOIN names b ON a.dob = b.dob AND a.name < b.name
)
SELECT a.dob, a.name AS name_a, b.name AS name_b,
       levenshtein(
           array_to_string([chr(list_position(alphabet, c)) FOR c IN a.letters], ''),
           array_to_string([chr(list_position(alphabet, c)) FOR c IN b.letters], '')
       )::INT AS distance,
       a.users AS users_a, b.users AS users_b
FROM pairs WHERE distance <= 2
"""

# Defines the "identities" CTE: each stored row with the minimum id in its connected component,
# where users are linked by a shared email or phone number.
_WITH_IDENTITIES = f"""
RECURSIVE contacts AS (
    SELECT id, {match_key("email")} AS contact FROM stored_users WHERE contains(email, '@')
    UNION ALL
    SELECT id, regexp_replace(phone, '[^0-9]', '', 'g') AS contact FROM stored_users
    WHERE length(contact) >= 7
), links AS (
    SELECT DISTINCT a.contact, b.contact AS other FROM contacts a JOIN contacts b USING (id)
), reached AS (
    SELECT contact, min(id) AS seed FROM contacts GROUP BY contact
    UNION
    SELECT other, seed FROM reached JOIN links USING (contact)
), least_ids AS (
    SELECT id, min(seed) AS seed
    FROM contacts JOIN (SELECT contact, min(seed) AS seed FROM reached GROUP BY ALL) USING (contact)
    GROUP BY id
), identities AS (
    SELECT *, coalesce(seed, id) AS identity_id FROM stored_users LEFT JOIN least_ids USING (id)
)"""

RESOLVE_IDENTITIES = f"""
WITH {_WITH_IDENTITIES}
SELECT id, identity_id, count(*) OVER (PARTITION BY identity_id) AS identity_size FROM identities
"""

_NEWEST_VALUES = render_per_field(
    "first({0} ORDER BY written_at DESC, id) FILTER (trim({0}, ' ') != '') AS {0}",
    fields=TABLE_COLUMNS,
)

MERGE_IDENTITIES = f"""
WITH {_WITH_IDENTITIES}
SELECT identity_id, count(*) AS users, max(written_at) AS last_written_at, {_NEWEST_VALUES}
FROM identities GROUP BY identity_id
"""
