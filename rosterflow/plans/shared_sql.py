"""Column lists, expressions and CTEs shared by the DuckDB reference queries."""

PROFILE_COLUMNS = (
    "first_name, last_name, gender, address, postcode, email, username, dob, "
    "registered_date, phone, picture"
)
TABLE_COLUMNS = (
    "first_name, last_name, gender, address, postcode, dob, email, username, "
    "registered_date, phone, picture"
)
REQUIRED_PATHS = """[
    'dob.date', 'email', 'gender', 'location.city', 'location.country', 'location.postcode',
    'location.state', 'location.street.name', 'location.street.number', 'login.username',
    'name.first', 'name.last', 'phone', 'picture.medium', 'registered.date']"""


def render_per_field(
    template: str, separator: str = ", ", fields: str = PROFILE_COLUMNS
) -> str:
    """Render the template for each field, substituting its name for ``{0}``, and join the results."""
    return separator.join(template.format(name) for name in fields.split(", "))


def utc_date(timestamp: str) -> str:
    """Return SQL for the UTC date of a timestamp."""
    return f"make_timestamp(epoch_us({timestamp}))::DATE"


def ascii_lower(text: str) -> str:
    """Return SQL that lowercases only the ASCII letters A-Z."""
    return (
        f"translate({text}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
    )


def match_key(text: str) -> str:
    """Return SQL that normalizes a key: trim spaces, lowercase A-Z and convert empty strings to null."""
    return f"nullif(trim({ascii_lower(text)}, ' '), '')"


def parse_timestamp(text: str) -> str:
    """Return SQL that parses a UTC timestamp, yielding null unless it round-trips and is within 1900-2099."""
    parsed = f"try_strptime({text}, '%Y-%m-%dT%H:%M:%S.%gZ')"
    return f"""CASE WHEN strftime({parsed}, '%Y-%m-%dT%H:%M:%S.%gZ') = {text}
                     AND year({parsed}) BETWEEN 1900 AND 2099
                    THEN {parsed} AT TIME ZONE 'UTC' END"""


def json_type_name(value: str) -> str:
    """Return SQL for a JSON value's type name: string, number, boolean, null, object or array."""
    return f"""CASE coalesce(json_type({value}), 'NULL')
                   WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null'
                   WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' ELSE 'number' END"""


def position_id(label: str = "NULL") -> str:
    """Return SQL for a deterministic UUID derived from a message's topic, partition and offset."""
    return rf"""regexp_replace(
        sha256(concat_ws(':', {label}, topic, msg_partition, msg_offset)),
        '^(.{{8}})(.{{4}}).(.{{3}}).(.{{3}})(.{{12}}).*', '\1-\2-8\3-8\4-\5')"""


MISSING_PATHS = f"list_filter({REQUIRED_PATHS}, lambda path: json_type(result, '$.' || path) IS NULL)"

FLAT_FIELDS = """
    result ->> '$.name.first' AS first_name,
    result ->> '$.name.last' AS last_name,
    result ->> '$.gender' AS gender,
    format('{}  {} {},  {}, {}',
           coalesce(result ->> '$.location.street.number', 'None'),
           coalesce(result ->> '$.location.street.name', 'None'),
           coalesce(result ->> '$.location.city', 'None'),
           coalesce(result ->> '$.location.state', 'None'),
           coalesce(result ->> '$.location.country', 'None')) AS address,
    result ->> '$.location.postcode' AS postcode,
    result ->> '$.email' AS email,
    result ->> '$.login.username' AS username,
    result ->> '$.dob.date' AS dob,
    result ->> '$.registered.date' AS registered_date,
    result ->> '$.phone' AS phone,
    result ->> '$.picture.medium' AS picture"""

# Defines the CTEs "checked" (all responses with validation results) and "profiles" (valid responses, flattened).
WITH_PROFILES = f"""
documents AS (
    SELECT *, CASE WHEN json_valid(body) THEN body END::JSON AS document FROM api_responses
), firsts AS (
    SELECT *, json_extract(document, '$.results[0]') AS result FROM documents
), checked AS (
    SELECT *, {MISSING_PATHS} AS absent, len(absent) = 0 AS usable FROM firsts
), profiles AS (
    SELECT response_id, requested_at, {FLAT_FIELDS} FROM checked WHERE usable
)"""

# Invalid UTF-8 is split on lead bytes and decoded one character at a time.
_VALUE_TEXT = """coalesce(try(decode(msg_value)), array_to_string(list_transform(
    regexp_extract_all(hex(msg_value), '[CD].(?:[89AB].)?|E.(?:[89AB].){0,2}|F.(?:[89AB].){0,3}|..'),
    lambda bytes: coalesce(try(decode(unhex(bytes))), chr(65533))), ''))"""

_TOKENS = r"""list_transform(
    regexp_extract_all(message, $$"(?:[^"\\]|\\.)*"|'(?:[^'\\]|\\.)*'|[^"'}]+|.$$),
    lambda t: CASE WHEN t LIKE $$'%'$$
                   THEN '"' || regexp_replace(replace(t[2:-2], $$\'$$, $$'$$), $$\\?"$$, $$\\"$$, 'g') || '"'
                   ELSE t END)"""

# Defines the CTEs "decoded" (all deliveries with parsed fields) and "messages" (one row per partition and offset).
# "object" is the shortest prefix that is a valid JSON object after converting single quotes to double quotes.
WITH_DECODED = f"""
texts AS (
    SELECT *, {_VALUE_TEXT} AS message FROM topic_messages WHERE topic = 'users_created'
), tokenized AS (
    SELECT *, {_TOKENS} AS tokens FROM texts
), objects AS (
    SELECT * EXCLUDE (tokens), list_filter(
        list_transform(
            list_filter(range(1, len(tokens) + 1), lambda i: tokens[i] = '}}'),
            lambda i: array_to_string(tokens[1:i], '')),
        lambda start: json_valid(start))[1] AS object
    FROM tokenized
), keyed AS (
    SELECT *, list_reverse(json_keys(object)) AS names, list_reverse(object ->> '$.*') AS items
    FROM objects
), decoded AS (
    SELECT * EXCLUDE (names, items), {render_per_field("items[list_position(names, '{0}')] AS {0}")},
           items[list_position(names, 'locale')] AS locale
    FROM keyed
), messages AS (
    SELECT DISTINCT *, {position_id()} AS id FROM decoded
)"""

# Defines the CTEs "valid_writes" and "upserted" (the stored users after applying all valid writes).
WITH_UPSERTED = f"""
valid_writes AS (
    SELECT DISTINCT lower(id) AS id, {TABLE_COLUMNS}, written_at, write_id
    FROM user_writes
    WHERE regexp_full_match(id, '[0-9a-fA-F]{{8}}(-[0-9a-fA-F]{{4}}){{3}}-[0-9a-fA-F]{{12}}')
), upserted AS (
    SELECT * FROM (FROM stored_users UNION ALL BY NAME FROM valid_writes)
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY written_at DESC, write_id DESC NULLS LAST) = 1
)"""
