"""Versioned, copy-on-write Parquet tables that can be modified while they are being read.

Spark cannot overwrite a directory that it is reading, and an interrupted overwrite loses the old rows.
Each write therefore creates new files and then commits a manifest of the table's files. A failure
before the commit leaves the previous version intact. Concurrent writers are not supported.
"""

import uuid
from collections import defaultdict
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, lit, struct, substring_index
from pyspark.sql.types import StructType

from starsift.sources.files import empty_dataframe
from starsift.sources.filesystem import Folder, CommitLog
from starsift.sources.scratch import cached
from starsift.sources.sizes import fits_broadcast

FILE_COLUMN = "_file"

_SMALL_FILE_BYTES = 32 * 2**20
_SMALL_FILES_PER_PARTITION = 8
# Key ranges map to partitions modulo this number, which caps the directory count when keys are sparse.
_NUM_PARTITIONS = 4096


def partition_by_range(key_expr: str, width: int) -> Column:
    """Return a partition expression that buckets an integer SQL expression into consecutive ranges of ``width``."""
    return expr(f"coalesce(pmod({key_expr} DIV {width:d}, {_NUM_PARTITIONS}), -1)")


def partition_by_week(date_expr: str) -> Column:
    return partition_by_range(f"unix_date({date_expr})", 7)


class VersionedTable:
    """A table with atomic overwrites, appends and upserts, opened at its latest version.

    If ``partition_expr`` is given, the files are partitioned by it, so a batch can prune unrelated partitions.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition_expr: Column | None = None,
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self._partitioning = partition_expr
        self._journal = CommitLog(spark, f"{path}/_versions")
        self.version = self._journal.latest()
        manifest = self._journal.read(self.version) if self.version else {}
        self.files: list[str] = manifest.get("files", [])
        self.last_batch: str | None = manifest.get("last_batch")

    def read(self) -> DataFrame:
        """Return a snapshot of the current version. Later writes do not affect the returned DataFrame."""
        return self._scan(self.files)

    def read_beside(self, batch: DataFrame) -> DataFrame:
        """Read the table, pruning partitions that ``batch`` does not touch. The result may still include extra rows."""
        if len(set(map(_partition_of, self.files))) <= 1:
            return self.read()
        partitions = {
            f"part={value}"
            for (value,) in batch.select(self._partitioning).distinct().collect()
        }
        return self._scan(
            [
                file
                for file in self.files
                if _partition_of(file) in partitions or not _partition_of(file)
            ]
        )

    def read_located(self) -> DataFrame:
        """Return the current rows, with each row's source file name in ``FILE_COLUMN``."""
        file_name = (
            substring_index("_metadata.file_path", "/", -2) if self.files else lit("")
        )
        return self.read().withColumn(FILE_COLUMN, file_name)

    def changes_since(self, version: int) -> tuple[DataFrame, DataFrame]:
        """Return the rows of the files added since ``version`` and the rows of the files removed since then."""
        old_files = set(self._journal.read(version)["files"]) if version else set()
        return self._scan(sorted(set(self.files) - old_files)), self._scan(
            sorted(old_files - set(self.files))
        )

    def overwrite(self, df: DataFrame) -> None:
        """Replace all rows. Columns missing from ``df`` are read back as null."""
        self._commit(df, kept=[], batch=None)

    def append(self, df: DataFrame, batch: str | None = None) -> None:
        """Append rows and record the ``batch`` ID, if given, as ``last_batch``.

        Partitions that have accumulated too many small files are compacted in the same commit.
        """
        files_to_compact = self._piled_up()
        if files_to_compact:
            df = (
                self._scan(files_to_compact)
                .unionByName(df, allowMissingColumns=True)
                .hint("rebalance")
            )
        self._commit(
            df, kept=self._others(files_to_compact), batch=batch or self.last_batch
        )

    def rewrite(
        self, matched_df: DataFrame, transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Apply ``transform`` to the files named in the ``FILE_COLUMN`` of ``matched_df``; keep other files as is."""
        touched_files = self._files_of(matched_df)
        if touched_files:
            self._commit(
                transform(self._scan(touched_files)),
                self._others(touched_files),
                self.last_batch,
            )

    def merge(
        self,
        updates: DataFrame,
        keys: Sequence[str],
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame] | None = None,
        batch: str | None = None,
    ) -> None:
        """Upsert by non-null ``keys``. For a large table, only files that contain an updated key are rewritten.

        ``merge_fn(stored, updates)`` returns the new content of those files; by default each update
        replaces the stored row with the same key. Retrying the last committed ``batch`` is a no-op.
        """
        if batch and batch == self.last_batch:
            return
        merge_fn = merge_fn or partial(_upsert_by_key, keys)
        stored = self.read()
        if len(self.files) <= 1 or fits_broadcast(stored):
            self._commit(merge_fn(stored, updates), [], batch or self.last_batch)
            return
        with cached(updates):
            matched_df = self.read_located().join(
                updates.select(*keys).distinct(), list(keys), "left_semi"
            )
            touched_files = self._files_of(matched_df)
            self._commit(
                merge_fn(self._scan(touched_files), updates),
                self._others(touched_files),
                batch or self.last_batch,
            )

    def obsolete_folders(self) -> list[str]:
        """Return the data directories that the current version does not reference, for a retention job to delete."""
        active_dirs = {file.partition("/")[0] for file in self.files}
        names = Folder(self.spark, self.path).names()
        return [
            f"{self.path}/{name}"
            for name in names
            if name.startswith("data-") and name not in active_dirs
        ]

    def _scan(self, files: Sequence[str]) -> DataFrame:
        if not files:
            return empty_dataframe(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(
            *(f"{self.path}/{file}" for file in files)
        )

    def _files_of(self, matched_df: DataFrame) -> list[str]:
        file_names = {
            name for (name,) in matched_df.select(FILE_COLUMN).distinct().collect()
        }
        return [
            file for file in self.files if "/".join(file.split("/")[-2:]) in file_names
        ]

    def _piled_up(self) -> list[str]:
        """Return the small files to compact: those in partitions that the last commit wrote to and that have too many."""
        files_by_partition = defaultdict(list)
        folder = Folder(self.spark, self.path)
        files_to_compact = []
        for file in self.files:
            files_by_partition[_partition_of(file)].append(file)
        for files in files_by_partition.values():
            if len(files) >= _SMALL_FILES_PER_PARTITION and any(
                f.startswith(f"data-{self.version}-") for f in files
            ):
                small_files = [
                    file for file in files if folder.size_of(file) < _SMALL_FILE_BYTES
                ]
                files_to_compact += (
                    small_files
                    if len(small_files) >= _SMALL_FILES_PER_PARTITION
                    else []
                )
        return files_to_compact

    def _others(self, excluded_files: Sequence[str]) -> list[str]:
        return sorted(set(self.files) - set(excluded_files))

    def _commit(self, df: DataFrame, kept: Sequence[str], batch: str | None) -> None:
        version_dir = f"data-{self.version + 1}-{uuid.uuid4().hex[:12]}"
        input_columns = set(df.columns)
        df = df.select(*(name for name in self.schema.names if name in input_columns))
        if self._partitioning is None:
            df.write.parquet(f"{self.path}/{version_dir}")
        else:
            rebalanced_df = df.withColumn("part", self._partitioning).hint(
                "rebalance", "part"
            )
            rebalanced_df.write.parquet(
                f"{self.path}/{version_dir}", partitionBy="part"
            )
        new_files = (
            self.spark.read.schema(self.schema)
            .parquet(f"{self.path}/{version_dir}")
            .inputFiles()
        )
        files = [*kept, *sorted(file[file.rindex(version_dir) :] for file in new_files)]
        self._journal.write(self.version + 1, {"files": files, "last_batch": batch})
        self.version, self.files, self.last_batch = self.version + 1, files, batch


def _partition_of(file: str) -> str:
    return "/".join(file.split("/")[1:-1])


def _upsert_by_key(
    keys: Sequence[str], stored: DataFrame, updates: DataFrame
) -> DataFrame:
    joined_df = stored.selectExpr(*keys, "struct(*) AS old").join(
        updates.select(*keys, struct(*stored.columns).alias("new")), list(keys), "full"
    )
    return joined_df.selectExpr("coalesce(new, old) AS current").select("current.*")
