"""Storage for intermediate results that must survive executor loss."""

from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from functools import wraps
from typing import ParamSpec

from pyspark.sql import DataFrame, SparkSession

from rosterflow.session import overridden
from rosterflow.sources import files
from rosterflow.sources.folders import append_parquet

SHARED_DIR_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_Arguments = ParamSpec("_Arguments")
_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def get_shared_dir(spark: SparkSession) -> str:
    """Return the shared directory that all executors can access.

    It may be unset only in local mode, where it defaults to a subdirectory of the warehouse.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_DIR_SETTING, None) or sc.getCheckpointDir()
    if shared_dir:
        return shared_dir
    if sc.master.partition("[")[0] != "local":
        raise ValueError(
            f"Set {SHARED_DIR_SETTING} to a folder that all executors share"
        )
    return f"{spark.conf.get('spark.sql.warehouse.dir')}/rosterflow-scratch"


def create_scratch_dir(spark: SparkSession) -> str:
    """Create an empty directory on shared storage, deleted on scope exit (application exit if unscoped)."""
    scratch_dir = files.ScratchDirectory(spark, get_shared_dir(spark))
    if (scope := _scope.get()) is not None:
        scope.callback(scratch_dir.remove)
    return scratch_dir.path


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to Parquet in the shared directory and read it back, so it is computed once.

    Unlike a checkpoint, the copy is compressed, supports column pruning and has an accurate size
    estimate. Upstream shuffle files are released as soon as the write completes.
    """
    spark = df.sparkSession
    scratch_dir = create_scratch_dir(spark)
    with overridden(spark, _SHUFFLE_CLEANUP_SETTING, True):
        append_parquet(df, scratch_dir)
    return spark.read.schema(df.schema).parquet(scratch_dir)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete all data materialized in the block on exit. That data must not be read afterwards."""
    with ExitStack() as scope:
        scope.callback(_scope.reset, _scope.set(scope))
        yield


def self_cleaning(
    step: Callable[_Arguments, DataFrame],
) -> Callable[_Arguments, DataFrame]:
    """Decorate a function to materialize its result and delete its intermediate scratch data."""

    @wraps(step)
    def wrapper(*args: _Arguments.args, **kwargs: _Arguments.kwargs) -> DataFrame:
        outer_scope = _scope.get()
        with scratch_scope():
            result_df = step(*args, **kwargs)
            _scope.set(outer_scope)
            return materialize(result_df)

    return wrapper


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Temporarily cache a DataFrame used by several writes. Lost blocks are recomputed from the source."""
    spark = rows.sparkSession
    with (
        # Compressing text that is only read twice costs more than recomputing it.
        overridden(spark, "spark.sql.inMemoryColumnarStorage.compressed", False),
        # Let AQE coalesce partitions; otherwise a small result caches one block per shuffle partition.
        overridden(
            spark, "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning", True
        ),
    ):
        try:
            yield rows.persist()
        finally:
            rows.unpersist()
