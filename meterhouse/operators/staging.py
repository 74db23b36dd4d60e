"""Materialization of intermediate results to shared storage, so they survive executor loss."""

import tempfile
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from meterhouse.sources.folders import TemporaryFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_scoped_scratch_folders: ContextVar[list[TemporaryFolder] | None] = ContextVar(
    "scratch", default=None
)


def _get_checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach."
        )
    # Local mode runs in a single process, so every task can access the local disk.
    return tempfile.gettempdir()


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create a temporary folder under the cluster's checkpoint directory.

    It is removed at the end of the enclosing `scratch_scope`, or else when Spark exits.
    """
    folder = TemporaryFolder(spark, _get_checkpoint_root(spark), purpose)
    if (scoped_folders := _scoped_scratch_folders.get()) is not None:
        scoped_folders.append(folder)
    return folder.path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete this scope's scratch folders on exit. DataFrames staged in it can't be used afterwards."""
    scoped_folders: list[TemporaryFolder] = []
    token = _scoped_scratch_folders.set(scoped_folders)
    try:
        yield
    finally:
        _scoped_scratch_folders.reset(token)
        for folder in scoped_folders:
            folder.remove()


def _materialize_to_parquet(
    df: DataFrame, folder: str, compression: str | None = None
) -> DataFrame:
    path = f"{folder}/rows"
    # Ids and readings have high cardinality; attempting dictionary encoding slows the write by half.
    numeric_columns = [
        name
        for name, dtype in df.dtypes
        if dtype.startswith(("bigint", "double", "dec"))
    ]
    write_options = {
        f"parquet.enable.dictionary#{name}": False for name in numeric_columns
    }
    df.write.options(**write_options).parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stage(df: DataFrame, compression: str | None = None) -> DataFrame:
    """Materialize `df` to Parquet, so it is computed once and later reads can prune columns."""
    return _materialize_to_parquet(
        df, scratch_folder(df.sparkSession, "stage"), compression
    )


def stage_result(spark: SparkSession, build_df: Callable[[], DataFrame]) -> DataFrame:
    """Stage the result of `build_df` and delete the intermediate scratch folders it created."""
    folder = scratch_folder(spark, "stage")
    with scratch_scope():
        return _materialize_to_parquet(build_df(), folder)


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[tuple], ddl: str
) -> DataFrame:
    """Create a small DataFrame from local rows, such as run metrics, without a Python worker."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently, so small jobs don't leave the cluster idle."""
    with ThreadPoolExecutor(len(actions) or 1) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]
