"""Command-line interface with one subcommand per job. All locations are passed as arguments."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, datetime, timedelta
from typing import get_args

from pyspark.sql import DataFrame, SparkSession

from rosterflow import schemas
from rosterflow.functions.ids import position_id, random_id
from rosterflow.jobs import load, upkeep
from rosterflow.jobs.erasure import erase_people
from rosterflow.jobs.publish import publish_responses, open_quarantine
from rosterflow.operators.offsets import offset_gaps
from rosterflow.operators.responses import count_documents
from rosterflow.plans.catalog import LIVE_PLANS, PLANS
from rosterflow.session import get_spark_session
from rosterflow.sources.folders import BYTES_PER_BATCH, stream_parquet
from rosterflow.sources.landing import land_new_responses, read_landed
from rosterflow.sources.topics import ParquetTopic, KafkaTopic, Topic
from rosterflow.sources.users import CassandraUsersTable, ParquetUsersTable, UsersTable
from rosterflow.streaming.archive import open_archive, archive_topic
from rosterflow.streaming.consumer import (
    consume,
    consume_strictly,
    consume_writes,
    dead_letters_at,
    redrive,
)
from rosterflow.streaming.producer import produce, produce_and_consume
from rosterflow.streaming.runner import StreamRun

Arguments = argparse.Namespace
Parser = argparse.ArgumentParser

_MAX_DISPLAY_ROWS = 10_000


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command. Any failure exits with a non-zero status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("rosterflow").setLevel(logging.INFO)
    args.command(get_spark_session(), args)


def _land(spark: SparkSession, args: Arguments) -> None:
    """Write new response bodies to line-delimited files partitioned by day."""
    land_new_responses(_stream_responses(spark, args), args.lines, args.progress)


def _scan(spark: SparkSession, args: Arguments) -> None:
    """Show daily parse results and profile counts for the landed files."""
    count_documents(read_landed(spark, args.lines), by="landed_date").orderBy(
        "landed_date"
    ).show(_MAX_DISPLAY_ROWS)


def _publish(spark: SparkSession, args: Arguments) -> None:
    """Publish all landed responses as one batch."""
    responses = spark.read.schema(schemas.RESPONSES_SCHEMA).parquet(args.responses)
    publish_responses(
        responses,
        _get_topic(spark, args),
        open_quarantine(spark, args.quarantine),
        args.partition,
    )


def _produce(spark: SparkSession, args: Arguments) -> None:
    """Publish the responses that have landed since the last run."""
    quarantine = open_quarantine(spark, args.quarantine)
    produce(
        _stream_responses(spark, args),
        _get_topic(spark, args),
        quarantine,
        _build_stream_run(args),
        args.partition,
    )


def _consume(spark: SparkSession, args: Arguments) -> None:
    """Load new messages from the topic into the users table."""
    user_id = random_id() if args.random_ids else position_id(args.id_label)
    consume(
        _get_topic(spark, args),
        _table(spark, args),
        _build_stream_run(args),
        user_id,
        args.extra_field,
    )


def _consume_strict(spark: SparkSession, args: Arguments) -> None:
    """Load new, complete messages into the users table and dead-letter the rest."""
    dead_letters = dead_letters_at(spark, args.dead_letters)
    consume_strictly(
        _get_topic(spark, args),
        _table(spark, args),
        dead_letters,
        _build_stream_run(args),
    )


def _redrive(spark: SparkSession, args: Arguments) -> None:
    """Reprocess dead letters rejected only for an array wrapper or incorrect key casing."""
    redrive(dead_letters_at(spark, args.dead_letters), _table(spark, args))


def _publish_and_consume(spark: SparkSession, args: Arguments) -> None:
    """Publish newly landed responses, then load them into the users table."""
    responses = _stream_responses(spark, args)
    topic = _get_topic(spark, args)
    quarantine = open_quarantine(spark, args.quarantine)
    produce_and_consume(
        responses, topic, quarantine, _table(spark, args), args.progress, args.partition
    )


def _backfill(spark: SparkSession, args: Arguments) -> None:
    """Batch-load a time range of the topic into the users table."""
    load.backfill(
        _get_topic(spark, args),
        _table(spark, args),
        args.start,
        args.end,
        args.id_label,
    )


def _upsert(spark: SparkSession, args: Arguments) -> None:
    """Upsert the full-row writes that have arrived since the last run."""
    writes = stream_parquet(
        spark, args.writes, schemas.USER_WRITES_SCHEMA, args.batch_bytes
    )
    consume_writes(
        writes,
        _table(spark, args),
        load.open_rejected_writes(spark, args.refusals),
        _build_stream_run(args),
    )


def _describe(spark: SparkSession, args: Arguments) -> None:
    """Create the users table if it does not exist, and show its columns."""
    upkeep.describe_table(_ensure_table(spark, args)).show(
        _MAX_DISPLAY_ROWS, truncate=False
    )


def _count(spark: SparkSession, args: Arguments) -> None:
    """Print the number of stored users."""
    print(_ensure_table(spark, args).count())


def _compact(spark: SparkSession, args: Arguments) -> None:
    """Compact the table to its latest row versions and print the obsolete directories."""
    table = _ensure_table(spark, args)
    if args.into:
        upkeep.copy_current_rows(table, _table(spark, args, args.into))
    elif args.cassandra:
        raise SystemExit("Cassandra compacts its tables by itself")
    else:
        print(*table.compact(), sep="\n")


def _gaps(spark: SparkSession, args: Arguments) -> None:
    """Show the topic's missing offset ranges, largest first."""
    offset_gaps(_get_topic(spark, args).read()).orderBy(
        "missing", ascending=False
    ).show(_MAX_DISPLAY_ROWS)


def _archive(spark: SparkSession, args: Arguments) -> None:
    """Archive new raw messages from the topic, partitioned by day."""
    archive_topic(
        _get_topic(spark, args),
        open_archive(spark, args.archive),
        _build_stream_run(args),
    )


def _erase(spark: SparkSession, args: Arguments) -> None:
    """Erase people from the table and archive, and print the paths you must delete to complete the erasure."""
    if args.cassandra:
        raise SystemExit("Only a table in --table-dir can be erased from")
    requests = spark.read.parquet(args.requests)
    for path in erase_people(
        requests, _table(spark, args), open_archive(spark, args.archive)
    ):
        print(path)


def _run_plan(spark: SparkSession, args: Arguments) -> None:
    options = {
        parameter.name: getattr(args, parameter.name)
        for parameter in _get_plan_options(args.plan)
    }
    result = args.plan(spark, args.data, **options)
    if args.result:
        result.write.parquet(args.result)
    else:
        result.show()


def _get_plan_options(plan: Callable) -> list[inspect.Parameter]:
    """Return a plan's parameters, excluding the Spark session and the feed directory."""
    return list(inspect.signature(plan).parameters.values())[2:]


def _stream_responses(spark: SparkSession, args: Arguments) -> DataFrame:
    return stream_parquet(
        spark, args.responses, schemas.RESPONSES_SCHEMA, args.batch_bytes
    )


def _get_topic(spark: SparkSession, args: Arguments) -> Topic:
    if args.brokers:
        return KafkaTopic(spark, args.brokers, args.topic, args.batch_messages)
    return ParquetTopic(spark, args.topic_dir, args.topic, args.batch_bytes)


def _table(spark: SparkSession, args: Arguments, name: str | None = None) -> UsersTable:
    if args.cassandra:
        return CassandraUsersTable(
            spark, args.cassandra, args.namespace, name or args.table
        )
    return ParquetUsersTable(spark, args.table_dir, args.namespace, name or args.table)


def _ensure_table(spark: SparkSession, args: Arguments) -> UsersTable:
    table = _table(spark, args)
    table.create()
    return table


def _build_stream_run(args: Arguments) -> StreamRun:
    return StreamRun(args.progress, args.follow, args.seconds, args.interval)


def _parse_timestamp(text: str) -> datetime:
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def _add_responses_argument(parser: Parser) -> None:
    parser.add_argument(
        "--responses", required=True, help="Parquet folder of landed API responses"
    )


def _add_lines_argument(parser: Parser) -> None:
    parser.add_argument(
        "--lines", required=True, help="folder of line files, with a subfolder per day"
    )


def _add_dead_letters_argument(parser: Parser) -> None:
    parser.add_argument(
        "--dead-letters", required=True, help="folder for the refused messages"
    )


def _add_archive_argument(parser: Parser) -> None:
    parser.add_argument(
        "--archive",
        required=True,
        help="folder of raw messages, with a subfolder per day",
    )


def _add_producer_arguments(parser: Parser) -> None:
    _add_responses_argument(parser)
    parser.add_argument(
        "--quarantine", required=True, help="folder for the failed responses"
    )
    parser.add_argument(
        "--partition",
        type=int,
        default=schemas.PRODUCER_PARTITION,
        help="this source's partition in a folder topic",
    )


def _add_topic_arguments(parser: Parser) -> None:
    backend_group = parser.add_mutually_exclusive_group(required=True)
    backend_group.add_argument("--topic-dir", help="folder that holds the topic")
    backend_group.add_argument(
        "--brokers", help="Kafka servers, as host:port[,host:port]"
    )
    parser.add_argument(
        "--topic", default=schemas.DEFAULT_TOPIC, help="default: %(default)s"
    )


def _add_table_arguments(parser: Parser) -> None:
    backend_group = parser.add_mutually_exclusive_group(required=True)
    backend_group.add_argument(
        "--table-dir", help="folder that holds the namespace's tables"
    )
    backend_group.add_argument("--cassandra", help="Cassandra servers, as host[,host]")
    parser.add_argument(
        "--namespace", default=schemas.DEFAULT_NAMESPACE, help="default: %(default)s"
    )
    parser.add_argument(
        "--table", default=schemas.DEFAULT_TABLE, help="default: %(default)s"
    )


def _add_progress_arguments(parser: Parser) -> None:
    parser.add_argument(
        "--progress", required=True, help="shared folder in which progress is recorded"
    )
    parser.add_argument(
        "--batch-bytes",
        type=int,
        help="the most file input of one batch; default: %(default)s",
    )
    parser.add_argument(
        "--batch-messages",
        type=int,
        help="the most Kafka input of one batch; default: %(default)s",
    )


def _add_run_arguments(parser: Parser) -> None:
    _add_progress_arguments(parser)
    parser.add_argument(
        "--follow", action="store_true", help="keep waiting for new input"
    )
    parser.add_argument(
        "--interval", type=int, default=0, help="seconds between batches when following"
    )
    parser.add_argument(
        "--seconds", type=float, help="start no further batch after this long"
    )


def _build_parser() -> Parser:
    parser = Parser(prog="rosterflow", description="Sign-up ingestion on Spark.")
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, command: Callable, *groups: Callable[[Parser], None]
    ) -> Parser:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(
            command=command,
            batch_bytes=BYTES_PER_BATCH,
            batch_messages=KafkaTopic.messages_per_batch,
        )
        for add_group in groups:
            add_group(subparser)
        return subparser

    add_command(
        "land",
        _land,
        _add_responses_argument,
        _add_lines_argument,
        _add_progress_arguments,
    )
    add_command("scan", _scan, _add_lines_argument)
    add_command("publish", _publish, _add_producer_arguments, _add_topic_arguments)
    add_command(
        "produce",
        _produce,
        _add_producer_arguments,
        _add_topic_arguments,
        _add_run_arguments,
    )

    consume_parser = add_command(
        "consume",
        _consume,
        _add_topic_arguments,
        _add_table_arguments,
        _add_run_arguments,
    )
    consume_parser.add_argument(
        "--extra-field", action="append", default=[], help="one more key to store"
    )
    id_group = consume_parser.add_mutually_exclusive_group()
    id_group.add_argument(
        "--random-ids", action="store_true", help="make every delivery a new user"
    )
    id_group.add_argument(
        "--id-label", help="keeps the ids of a recreated topic apart from the old ones"
    )

    add_command(
        "consume-strictly",
        _consume_strict,
        _add_topic_arguments,
        _add_table_arguments,
        _add_run_arguments,
        _add_dead_letters_argument,
    )
    add_command("redrive", _redrive, _add_dead_letters_argument, _add_table_arguments)
    add_command(
        "flow",
        _publish_and_consume,
        _add_producer_arguments,
        _add_topic_arguments,
        _add_table_arguments,
        _add_progress_arguments,
    )

    backfill_parser = add_command(
        "backfill", _backfill, _add_topic_arguments, _add_table_arguments
    )
    backfill_parser.add_argument(
        "--start",
        type=_parse_timestamp,
        required=True,
        help="included; ISO 8601, UTC by default",
    )
    backfill_parser.add_argument(
        "--end", type=_parse_timestamp, required=True, help="excluded"
    )
    backfill_parser.add_argument("--id-label", help="the label that the consumer uses")

    upsert_parser = add_command(
        "upsert", _upsert, _add_table_arguments, _add_run_arguments
    )
    upsert_parser.add_argument(
        "--writes", required=True, help="Parquet folder of whole-row writes"
    )
    upsert_parser.add_argument(
        "--refusals", required=True, help="folder for the writes without a valid id"
    )

    add_command("gaps", _gaps, _add_topic_arguments)
    add_command(
        "archive",
        _archive,
        _add_topic_arguments,
        _add_archive_argument,
        _add_run_arguments,
    )
    erase_parser = add_command(
        "erase", _erase, _add_table_arguments, _add_archive_argument
    )
    erase_parser.add_argument(
        "--requests", required=True, help="Parquet folder with an email for each person"
    )

    add_command("describe", _describe, _add_table_arguments)
    add_command("count", _count, _add_table_arguments)
    add_command("compact", _compact, _add_table_arguments).add_argument(
        "--into", help="copy into this table instead"
    )

    _add_plan_arguments(
        subparsers.add_parser("run", help="Run a plan over a feed folder.")
    )
    return parser


def _add_plan_arguments(parser: Parser) -> None:
    parser.set_defaults(command=_run_plan)
    subparsers = parser.add_subparsers(required=True, metavar="PLAN")
    converters = {
        datetime: _parse_timestamp,
        timedelta: lambda seconds: timedelta(seconds=float(seconds)),
    }
    for name, plan in (PLANS | LIVE_PLANS).items():
        summary = plan.__doc__.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=plan.__doc__)
        subparser.set_defaults(plan=plan)
        subparser.add_argument(
            "--data", required=True, help="folder that holds the feed's tables"
        )
        subparser.add_argument(
            "--result", help="new folder for the whole result; else its start is shown"
        )
        for option in _get_plan_options(plan):
            flag = f"--{option.name.replace('_', '-')}"
            arg_type = (*get_args(option.annotation), option.annotation)[0]
            if option.name == "out_dir":
                subparser.add_argument(
                    "--out",
                    dest="out_dir",
                    help="folder that keeps the plan's outputs and progress",
                )
            elif option.default is option.empty:
                subparser.add_argument(
                    flag, type=converters.get(arg_type, arg_type), required=True
                )
            else:
                subparser.add_argument(
                    flag,
                    type=converters.get(arg_type, arg_type),
                    default=option.default,
                    help="%(default)s",
                )
