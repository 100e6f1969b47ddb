"""Spark session utilities: shared scratch storage, small DataFrames and concurrent actions."""

from __future__ import annotations

import hashlib
import io
import math
import tempfile
import threading
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from pathlib import Path
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wardcast import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"
MAX_CONCURRENT_ACTIONS = 8
# A number or short string takes roughly 16 bytes in a sort, so this is about 64 MB per task.
SORTED_VALUES_PER_TASK = 4_000_000

_ARCHIVE = "wardcast-sources.zip"
_FINISHED = "_FINISHED"
_SHIPPING = threading.Lock()
_STEP: ContextVar[ExitStack | None] = ContextVar("step", default=None)

Item = TypeVar("Item")
Result = TypeVar("Result")


def get_shared_dir(spark: SparkSession) -> str:
    """Return the configured checkpoint directory, which all executors can access.

    Only a local session may fall back to the system temp directory, because on a cluster that
    directory is local to each node.
    """
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get(CHECKPOINT_SETTING, None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    return tempfile.gettempdir()


def create_scratch_dir(spark: SparkSession, purpose: str) -> str:
    """Create an empty directory in shared storage that lasts for the lifetime of the application."""
    location = files.join(
        get_shared_dir(spark), f"wardcast-{purpose}-{uuid.uuid4().hex}"
    )
    files.create_temp_dir(spark, location)
    return location


def distribute_library(spark: SparkSession) -> None:
    """Distribute this package to the executors once, so they do not need it installed.

    Skipped if the package was imported from an archive, as ``--py-files`` has already distributed it.
    """
    package_dir = Path(__file__).parent
    with _SHIPPING:
        if not package_dir.is_dir() or any(
            added_file.endswith(_ARCHIVE) for added_file in spark.sparkContext.listFiles
        ):
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for source in package_dir.rglob("*.py"):
                archive.writestr(
                    source.relative_to(package_dir.parent).as_posix(),
                    source.read_bytes(),
                )
        location = files.join(create_scratch_dir(spark, "library"), _ARCHIVE)
        files.write_bytes(spark, location, buffer.getvalue())
        spark.sparkContext.addPyFile(files.glob(spark, location)[0])


def get_shuffle_parallelism(spark: SparkSession) -> int:
    """Return the number of partitions to use for a large shuffle."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def estimate_sort_partitions(rows: DataFrame) -> int:
    """Estimate the partitions needed to sort in memory. Counts the rows, as compressed size is a poor proxy."""
    required_partitions = math.ceil(
        rows.count() * len(rows.columns) / SORTED_VALUES_PER_TASK
    )
    return max(get_shuffle_parallelism(rows.sparkSession), required_partitions)


def repartition_for_parsing(
    rows: DataFrame, batch_df: DataFrame | None = None
) -> DataFrame:
    """Repartition text that is expensive to parse if its input splits would leave most cores idle.

    This happens with a few small or unsplittable files. A large input has enough splits and is not
    shuffled. A stream does not expose its partition count, so pass a ``batch_df`` over the same files.
    """
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    num_splits = (rows if batch_df is None else batch_df).rdd.getNumPartitions()
    return rows.repartition(num_cores) if 0 < 2 * num_splits <= num_cores else rows


class ScratchTable:
    """A DataFrame materialised in shared storage, so ``rows`` can be reused even after executor loss.

    It is stored as Parquet, which reads several times faster than a checkpoint and supports column
    pruning. It lasts until the application ends, unless it is discarded or used as a context manager.
    """

    def __init__(self, df: DataFrame) -> None:
        self._spark = df.sparkSession
        self._folder = create_scratch_dir(self._spark, "table")
        location = files.join(self._folder, "rows")
        df.write.parquet(location)
        self.rows = self._spark.read.schema(df.schema).parquet(location)

    def discard(self) -> None:
        files.remove_temp_dir(self._spark, self._folder)

    def __enter__(self) -> DataFrame:
        return self.rows

    def __exit__(self, *exc_info) -> None:
        self.discard()


def materialise(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in a :class:`ScratchTable` scoped to the current step, or otherwise to the application."""
    table, step_stack = ScratchTable(df), _STEP.get()
    return step_stack.enter_context(table) if step_stack else table.rows


def materialise_step(compute: Callable[[], DataFrame]) -> ScratchTable:
    """Materialise a step's result and clean up the intermediates it materialised in this thread, even on failure."""
    with _step_scope():
        return ScratchTable(compute())


def run_resumable_step(
    spark: SparkSession, compute: Callable[[], DataFrame], folder: str, inputs: str
) -> str:
    """Like :func:`materialise_step`, but the result outlives the application. Return its location in ``folder``.

    ``inputs`` is the cache key and must identify everything the result depends on. A completed attempt with the
    same key is reused. Each attempt has its own directory, so output from failed attempts is never read or deleted.
    """
    cache_key = hashlib.sha256(inputs.encode()).hexdigest()[:16]
    for name in files.children(spark, folder):
        if name.startswith(cache_key) and files.exists(
            spark, files.join(folder, name, _FINISHED)
        ):
            return files.join(folder, name)
    location = files.join(folder, f"{cache_key}-{uuid.uuid4().hex}")
    with _step_scope():
        compute().write.parquet(location)
    files.write_bytes(spark, files.join(location, _FINISHED), b"")
    return location


@contextmanager
def _step_scope() -> Iterator[None]:
    with ExitStack() as step_stack:
        step_stack.callback(_STEP.reset, _STEP.set(step_stack))
        yield


def collect_at_most(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect ``df`` to the driver, raising ``ValueError`` rather than truncating if it exceeds ``limit`` rows."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"more than {limit:,} {description}")
    return rows


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a single-partition DataFrame from a few local rows, using Arrow to avoid Python workers."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    ).coalesce(1)


def map_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run independent Spark actions concurrently to improve cluster utilisation for small jobs."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]
