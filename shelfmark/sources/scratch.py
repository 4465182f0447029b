"""Store intermediate data in the cluster's checkpoint directory so that it survives executor loss."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from shelfmark.errors import ConfigError
from shelfmark.sources.filesystem import HadoopFileSystem
from shelfmark.sources.parquet import save_parquet

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def _get_shared_root(spark: SparkSession) -> str:
    """The application's own folder under `spark.checkpoint.dir`."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or _get_local_root(
            spark
        )
        sc.setCheckpointDir(checkpoint_dir)
    return sc.getCheckpointDir()


def _get_local_root(spark: SparkSession) -> str:
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise ConfigError(
            f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    temp_dir = tempfile.mkdtemp(prefix="shelfmark-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared scratch directory."""
    return f"{_scope.get() or _get_shared_root(spark)}/{label}-{uuid.uuid4().hex}"


@contextmanager
def temporary_scratch(spark: SparkSession) -> Iterator[None]:
    """Place scratch paths created in this context under a temporary directory that is deleted on exit.

    DataFrames backed by those paths cannot be used after the context exits.
    """
    with HadoopFileSystem(spark).temporary_folder(_get_shared_root(spark)) as temp_dir:
        token = _scope.set(temp_dir)
        try:
            yield
        finally:
            _scope.reset(token)


def materialise(df: DataFrame) -> DataFrame:
    """Evaluate `df` eagerly and truncate its lineage with a reliable checkpoint."""
    _get_shared_root(df.sparkSession)
    return df.checkpoint()


def stage_table(
    df: DataFrame, label: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Stage `df` as Parquet. Prefer this to `materialise` for wide rows and iterative jobs.

    Later reads benefit from column pruning and accurate size statistics. A checkpoint inherits the size
    estimate of its source plan, which iterative joins multiply until query planning stalls.
    """
    return save_parquet(df, new_scratch_path(df.sparkSession, label), partition_by)
