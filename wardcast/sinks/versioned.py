"""Versioned Parquet directories that become visible only once their write has committed."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wardcast import files
from wardcast.runtime import get_shuffle_parallelism, create_small_df
from wardcast.sinks.buckets import register_bucketed_table

_VERSION_DIR_PATTERN = re.compile(r"(\d+)-(\w+?)(?:-(\d+)-buckets)?")


@dataclass(frozen=True)
class VersionedTable:
    """A table stored as immutable versions. Concurrent writers are not supported.

    Each write attempt uses its own directory and is committed by Spark's ``_SUCCESS`` marker, so
    partial writes are never visible and nothing is overwritten or deleted. If ``bucket_by`` is set,
    each version is bucketed by those columns, so a join on them does not shuffle it.
    """

    spark: SparkSession
    location: str
    schema: StructType
    bucket_by: Sequence[str] = ()

    def versions(self, before: int | None = None, after: int = -1) -> list[int]:
        return sorted({version for version, _ in self._complete(before, after)})

    def newest(self, before: int | None = None) -> list[int]:
        """Return the latest version (below ``before``, if given) in a list, or ``[]``. Older ones are not checked."""
        return [version for version, _ in islice(self._complete(before), 1)]

    def write(
        self, df: DataFrame, version: int | None = None, num_buckets: int | None = None
    ) -> int:
        """Write ``df`` as the next version, or as ``version`` unless it already exists.

        Each bucket is sorted by a single task, so a large bucketed version needs a high ``num_buckets``.
        """
        if version is None:
            version = max(self.newest(), default=-1) + 1
        if self.versions(version + 1, version - 1):
            return version
        df = df.select(*self.schema.names)
        version_dir = files.join(self.location, f"{version:06d}-{uuid.uuid4().hex}")
        write_options = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}
        if self.bucket_by:
            num_buckets = num_buckets or get_shuffle_parallelism(self.spark)
            table_name = self._catalog_name(
                f"{version_dir}-{num_buckets}-buckets", num_buckets, write_options
            )
            df.repartition(num_buckets, *self.bucket_by).write.insertInto(table_name)
        else:
            df.write.options(**write_options).parquet(version_dir)
        return version

    def read(self, versions: Iterable[int]) -> DataFrame:
        """Read the union of the given versions."""
        version_dirs = self.folders(versions)
        if not version_dirs:
            return create_small_df(self.spark, [], self.schema)
        num_buckets = _VERSION_DIR_PATTERN.fullmatch(
            version_dirs[0].rpartition("/")[2]
        )[3]
        if self.bucket_by and num_buckets and len(version_dirs) == 1:
            return self.spark.table(
                self._catalog_name(version_dirs[0], int(num_buckets), {})
            )
        return self.spark.read.schema(self.schema).parquet(*version_dirs)

    def size(self, versions: Iterable[int]) -> int:
        """Return the total size of the given versions in bytes."""
        return sum(
            files.size(self.spark, version_dir)
            for version_dir in self.folders(versions)
        )

    def latest(self, before: int | None = None) -> DataFrame:
        """Read the :meth:`newest` version, or return an empty DataFrame if there is none."""
        return self.read(self.newest(before))

    def folders(self, versions: Iterable[int]) -> list[str]:
        versions = list(versions)
        dirs_by_version = (
            dict(self._complete(max(versions) + 1, min(versions) - 1))
            if versions
            else {}
        )
        return [dirs_by_version[version] for version in versions]

    def _complete(
        self, before: int | None, after: int = -1
    ) -> Iterator[tuple[int, str]]:
        """Yield ``(version, directory)`` for committed versions within the exclusive bounds, latest first."""
        matches = filter(
            None,
            map(
                _VERSION_DIR_PATTERN.fullmatch,
                files.children(self.spark, self.location),
            ),
        )
        for version, name in sorted(
            ((int(match[1]), match[0]) for match in matches), reverse=True
        ):
            version_dir = files.join(self.location, name)
            in_range = after < version and (before is None or version < before)
            if in_range and files.exists(
                self.spark, files.join(version_dir, "_SUCCESS")
            ):
                yield version, version_dir

    def _catalog_name(
        self, version_dir: str, num_buckets: int, options: dict[str, str]
    ) -> str:
        return register_bucketed_table(
            self.spark,
            version_dir,
            self.schema.toNullable().toDDL(),
            self.bucket_by,
            num_buckets,
            options,
        )
