"""A Parquet table that supports upserts and deletes by key, for clusters without a table format that has MERGE.

The table is merge-on-read: a base folder plus a few delta folders, where the latest folder containing a key
determines its rows. The cost of an upsert depends on the size of the delta, not of the table. Folders are immutable
and become visible only when a small version file lists them, so commits are atomic: a failed job leaves the table
unchanged, and readers never see a partial write. Concurrent writers are not supported.
"""

import json
import uuid
from collections.abc import Sequence
from dataclasses import asdict, dataclass, field
from functools import reduce
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructType

from lapwise.errors import MissingInputError
from lapwise.scaling.joins import join_summary
from lapwise.sources import files

_TOMBSTONE_COLUMN = "_clears_key"
_CHANGE_NO_COLUMN = "_change_no"
_LATEST_CHANGE_COLUMN = "_newest"


@dataclass(frozen=True)
class _Version:
    number: int
    schema: dict
    base: str
    # Delta folders, oldest first, mapped to their compaction level (how many times their rows have been compacted).
    changes: dict[str, int]
    keys: list[str] = field(default_factory=list)


class KeyedTable:
    """A versioned table at ``path``. A key may have multiple rows, and key columns must not be null.

    Compaction is tiered: every ``fold_size`` deltas at one level are merged into one at the next. Over a long stream,
    both read and write amplification therefore grow only logarithmically with the number of deltas.

    If ``kept_versions`` is set, this instance deletes the folders it wrote once they have been unreferenced for that
    many versions, which gives readers time to finish. Folders written by other runs are never deleted.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        fold_size: int = 4,
        kept_versions: int | None = None,
    ):
        self.spark = spark
        self.path = str(path)
        self.keys = list(keys)
        self.fold_size = fold_size
        self.kept_versions = kept_versions
        self._known: _Version | None = None
        # Folders written by this instance, mapped to the last version that referenced them.
        self._own_folders: dict[str, int] = {}

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> Self:
        """Open an existing table, using the key columns stored in its metadata."""
        table = cls(spark, path, [])
        if not table.exists():
            raise MissingInputError(f"no table has been written at {path}")
        table.keys = table._known.keys
        return table

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return self._latest() is not None

    def read(self) -> DataFrame:
        """Return a snapshot of the current rows. Later writes do not affect the returned DataFrame."""
        version = self._latest()
        if version is None:
            raise MissingInputError(f"no table has been written at {self.path}")
        base_df = self._scan(version.base, StructType.fromJson(version.schema))
        if not version.changes:
            return base_df
        deltas_df = self._numbered(list(version.changes), version.schema)
        latest_df = deltas_df.groupBy(*self.keys).agg(
            F.max(_CHANGE_NO_COLUMN).alias(_LATEST_CHANGE_COLUMN)
        )
        # Base rows have a null change number, so they are kept only if no delta contains their key.
        combined_df = base_df.unionByName(
            deltas_df.filter(~F.col(_TOMBSTONE_COLUMN)), allowMissingColumns=True
        )
        is_current = F.col(_CHANGE_NO_COLUMN).eqNullSafe(F.col(_LATEST_CHANGE_COLUMN))
        return (
            join_summary(combined_df, latest_df, self.keys, "left")
            .filter(is_current)
            .select(*base_df.columns)
        )

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the entire table with ``df``."""
        version = self._latest()
        next_number = version.number + 1 if version else 1
        self._commit(
            _Version(next_number, df.schema.jsonValue(), self._store(df), {}, self.keys)
        )

    def replace(self, df: DataFrame, touched: DataFrame | None = None) -> DataFrame:
        """Upsert ``df``, replacing all rows of its keys, and delete the rows of any other key in ``touched``.

        ``touched`` is not deduplicated, so its keys should be distinct. Returns the new rows, read back from storage.
        """
        version = self._latest()
        if version is None:
            self.overwrite(df)
            return self.read()
        delta_df = df.to(StructType.fromJson(version.schema).toNullable()).withColumn(
            _TOMBSTONE_COLUMN, F.lit(False)
        )
        if touched is not None:
            tombstones_df = touched.select(*self.keys).withColumn(
                _TOMBSTONE_COLUMN, F.lit(True)
            )
            delta_df = delta_df.unionByName(tombstones_df, allowMissingColumns=True)
        deltas, folder, level = dict(version.changes), self._store(delta_df), 0
        stored_df = (
            self._net_changes([folder], version.schema)
            .filter(~F.col(_TOMBSTONE_COLUMN))
            .drop(_TOMBSTONE_COLUMN)
        )
        while len(
            level_folders := [name for name in deltas if deltas[name] == level]
        ) + 1 >= max(self.fold_size, 2):
            folder, level = (
                self._store(
                    self._net_changes([*level_folders, folder], version.schema)
                ),
                level + 1,
            )
            deltas = {
                name: deltas[name] for name in deltas if name not in level_folders
            }
        deltas[folder] = level
        self._commit(
            _Version(
                version.number + 1, version.schema, version.base, deltas, self.keys
            )
        )
        return stored_df

    def compact(self) -> None:
        """Compact all deltas into a new base, so that reads are a plain scan again."""
        self.overwrite(self.read())

    def unused_folders(self) -> list[str]:
        """List the data folders that the current version does not reference. Cleanup is left to the table's owner."""
        version = self._latest()
        referenced = {version.base, *version.changes} if version else set()
        data_dir = files.join(self.path, "data")
        return [
            files.join(data_dir, name)
            for name in files.list_names(self.spark, data_dir)
            if name not in referenced
        ]

    def _numbered(self, folders: Sequence[str], schema: dict) -> DataFrame:
        delta_schema = StructType.fromJson(schema).add(_TOMBSTONE_COLUMN, BooleanType())
        dfs = (
            self._scan(name, delta_schema).withColumn(_CHANGE_NO_COLUMN, F.lit(i))
            for i, name in enumerate(folders)
        )
        return reduce(DataFrame.unionByName, dfs)

    def _net_changes(self, folders: Sequence[str], schema: dict) -> DataFrame:
        deltas_df = self._numbered(folders, schema)
        if len(folders) > 1:
            latest_df = deltas_df.groupBy(*self.keys).agg(
                F.max(_CHANGE_NO_COLUMN).alias(_CHANGE_NO_COLUMN)
            )
            deltas_df = deltas_df.join(
                latest_df, [*self.keys, _CHANGE_NO_COLUMN], "left_semi"
            )
        return deltas_df.drop(_CHANGE_NO_COLUMN)

    def _scan(self, folder: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(
            files.join(self.path, "data", folder)
        )

    def _store(self, df: DataFrame) -> str:
        folder = uuid.uuid4().hex
        df.write.parquet(files.join(self.path, "data", folder))
        if self.kept_versions is not None:
            self._own_folders[folder] = 0
        return folder

    def _commit(self, version: _Version) -> None:
        files.publish_text(
            self.spark, self._version_file(version.number), json.dumps(asdict(version))
        )
        self._known = version
        for folder, last_referenced in list(self._own_folders.items()):
            if folder == version.base or folder in version.changes:
                self._own_folders[folder] = version.number
            elif version.number - last_referenced > self.kept_versions:
                files.remove_folder(self.spark, files.join(self.path, "data", folder))
                del self._own_folders[folder]

    def _latest(self) -> _Version | None:
        """Find the latest version by exponential search. Version numbers are contiguous, so no listing is needed."""
        cached_number = self._known.number if self._known else 0
        latest_number, stride = cached_number, 1
        while stride:
            if files.exists(self.spark, self._version_file(latest_number + stride)):
                latest_number = latest_number + stride
                stride = stride * 2
            else:
                stride //= 2
        if latest_number > cached_number:
            self._known = _Version(
                **json.loads(
                    files.read_text(self.spark, self._version_file(latest_number))
                )
            )
        return self._known

    def _version_file(self, number: int) -> str:
        return files.join(self.path, "versions", f"{number:012d}.json")
