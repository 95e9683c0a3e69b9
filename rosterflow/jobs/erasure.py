"""Apply erasure requests to the users table and to the archive it could be rebuilt from.

Only the writes and files containing a requested person are rewritten, without that person's data. The
originals are marked as replaced and never read by this library again. The library never deletes a
caller's files, so an erasure is complete only once their owner has deleted the returned paths.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterflow.functions.text import normalize_key
from rosterflow.operators.messages import decode_messages
from rosterflow.operators.skew import join_small, narrowed_to
from rosterflow.schemas import POSITION
from rosterflow.scratch import materialize, scratch_scope
from rosterflow.sources.users import KEY, ParquetUsersTable
from rosterflow.streaming.archive import Archive


def erase_people(
    requests: DataFrame, table: ParquetUsersTable, archive: Archive
) -> list[str]:
    """Erase records matching an ``email`` in ``requests`` and return the replaced paths that still exist.

    Emails are trimmed and ASCII-lowercased for matching; null emails and those without @ are ignored.
    If any version of an id matches, all its versions are erased, but erasure does not cascade to its
    other emails. All duplicates of a matching message are erased; unparseable messages are retained.

    The job is idempotent, and rerunning completes an interrupted run. Pause writers to both stores
    while it runs. The broker, other outputs and uncommitted writes are not searched.
    """
    table.create()
    with scratch_scope():
        keys = requests.select(normalize_key("email").alias("email_key"))
        keys = materialize(keys.where(F.col("email_key").contains("@")).distinct())
        # Erase from the archive first, so that a replay between the two steps cannot restore erased rows.
        archive.remove(
            _select_matching_emails(
                decode_messages(archive.with_files()), keys, *POSITION, "file"
            )
        )
        table.remove(_select_matching_emails(table.versions(), keys, KEY))
    return [*table.replaced_paths(), *archive.replaced_paths()]


def list_stored_emails(table: ParquetUsersTable, archive: Archive) -> DataFrame:
    """Return the ``store``, ``record_key`` and current ``email`` of every user and archived message."""
    users = table.read().selectExpr("'users' AS store", f"{KEY} AS record_key", "email")
    messages = decode_messages(archive.appended()).select(*POSITION, "email").distinct()
    return users.union(
        messages.selectExpr(
            "'archive'", "concat(msg_partition, ':', msg_offset)", "email"
        )
    )


def _select_matching_emails(df: DataFrame, keys: DataFrame, *columns: str) -> DataFrame:
    """Return the distinct values of ``columns`` for rows whose normalized email is in ``keys``."""
    candidates = materialize(
        narrowed_to(
            df.select(*columns, normalize_key("email").alias("email_key")),
            keys,
            "email_key",
        )
    )
    return materialize(
        join_small(candidates, keys, ["email_key"], "left_semi")
        .select(*columns)
        .distinct()
    )
