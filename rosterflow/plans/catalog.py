"""Registry of all plans by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from rosterflow.plans import (
    consumer,
    learning,
    live,
    producer,
    streams,
    table,
    topic,
    users,
)

# These plans require host addresses for external services.
LIVE_PLANS: dict[str, Callable[..., DataFrame]] = {
    plan.__name__: plan
    for plan in (live.ingest_live_topic, live.load_external_users_table)
}

PLANS: dict[str, Callable[..., DataFrame]] = {
    name: plan
    for module in (producer, consumer, table, topic, streams, users, learning, live)
    for name, plan in inspect.getmembers(module, inspect.isfunction)
    if plan.__module__ == module.__name__
    and not name.startswith("_")
    and name not in LIVE_PLANS
}
