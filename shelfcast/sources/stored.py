"""Month-partitioned Parquet tables with atomic commits.

Spark's overwrite mode clears a directory before writing, so a failure loses the table and a job cannot overwrite
its own input. Here each change is written to new partitions, ``_write=<version>/<month>``, and a small version
file, committed last, lists the table's partitions. Nothing is deleted, so readers get snapshot isolation.
Concurrent writers are not supported.
"""

from __future__ import annotations

import dataclasses
import json
import uuid
from bisect import bisect_left
from collections import Counter
from collections.abc import Collection, Iterable, Sequence
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import (
    BooleanType,
    DateType,
    IntegerType,
    StructField,
    StructType,
)

from shelfcast.functions.columns import aliased_columns, quoted
from shelfcast.functions.frames import join_null_safe, union_all
from shelfcast.period import day_literal
from shelfcast.sources.files import Folder

# Every patch slows down reads, so an upsert that exceeds this limit triggers compaction of the affected months.
MAX_PATCHES = 16

_PATCH_FIELDS = [
    StructField("_patch", IntegerType()),
    StructField("_live", BooleanType()),
]


class MissingTableError(LookupError):
    """Raised when a job needs a table that has not been written yet."""


@dataclass(frozen=True)
class LoadId:
    """Idempotency key for a write, so that retrying a committed write is a no-op.

    A table records each writer's last ``mark``: a run name, or a batch number that acts as a high-water mark.
    """

    writer: str
    mark: int | str = 0


@dataclass(frozen=True)
class TableVersion:
    """Metadata for one table snapshot. Version 0 is a table that was never written.

    ``folders`` holds the base rows, which are overridden by later rows in ``patches`` with the same ``keys``.
    ``loads`` holds each writer's last committed load, and ``notes`` the metadata attached by commits since version
    ``origin``, the last full overwrite.
    """

    number: int = 0
    origin: int = 0
    schema: dict | None = None
    folders: list[str] = field(default_factory=list)
    patches: list[str] = field(default_factory=list)
    keys: list[str] = field(default_factory=list)
    loads: dict[str, int | str] = field(default_factory=dict)
    notes: dict = field(default_factory=dict)

    def holds(self, load: LoadId | None) -> bool:
        if load is None or load.writer not in self.loads:
            return False
        last_mark = self.loads[load.writer]
        return (
            last_mark >= load.mark
            if isinstance(load.mark, int)
            else last_mark == load.mark
        )


class VersionedTable:
    """A versioned Parquet table under ``path``.

    With a declared ``schema``, a table that was never written reads as empty. ``keys`` are the upsert keys.
    Parquet data skipping works on dates but not on local timestamps, so each timestamp in ``dated_by`` also gets
    a date column, named by ``day_column_name``. Files are sorted by the first date and partitioned by its month.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | None = None,
        *,
        keys: Sequence[str] = (),
        dated_by: Sequence[str] = (),
    ) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self.keys = list(keys)
        self._declared = StructType.fromDDL(schema) if schema else None
        self._days = {day_column_name(column): f"date({column})" for column in dated_by}
        self._months = {
            month_column_name(column): month_key_sql(column) for column in dated_by
        }
        self._partition = list(self._months)[:1]
        self._versions = Folder(spark, f"{self.path}/_versions")

    def version(self, number: int | None = None) -> TableVersion:
        """Return the given version, or the latest one by default."""
        number = self._last_number() if number is None else number
        return (
            TableVersion(**json.loads(self._versions.read_text(_version_file(number))))
            if number
            else TableVersion()
        )

    def exists(self) -> bool:
        return self._published(1)

    def holds(self, load: LoadId | None) -> bool:
        return self.version().holds(load)

    def read(
        self, predicate: str | None = None, version: TableVersion | None = None
    ) -> DataFrame:
        """Read the table. ``predicate`` may filter on the derived month and day columns to prune the scan."""
        version = version or self.version()
        df = self._rows(version, version.folders)
        if version.patches:
            df = _apply_patches(
                df, self._rows(version, version.patches, _PATCH_FIELDS), version.keys
            )
        return (df if predicate is None else df.filter(predicate)).drop(
            *self._days, *self._months
        )

    def split_at(
        self, earlier: TableVersion, later: TableVersion
    ) -> tuple[DataFrame, DataFrame] | None:
        """Split the rows of ``later`` into those in files shared with ``earlier`` and those written since.

        Return None if the table was overwritten or upserted in between, as only those can remove a distinct row.
        """
        newly_created = later.number and not earlier.number
        if newly_created or later.origin != earlier.origin or later.keys:
            return None
        shared = set(later.folders) & set(earlier.folders)
        added = set(later.folders) - set(earlier.folders)
        return tuple(
            self.read(version=dataclasses.replace(later, folders=sorted(folders)))
            for folders in (shared, added)
        )

    def months_written_after(self, number: int) -> set[int]:
        """Return the months with files written after version ``number``."""
        return {
            _parse_partition_month(folder)
            for folder in self.version().folders
            if _parse_write_number(folder) > number
        }

    def gathered(self, df: DataFrame) -> DataFrame:
        """Rebalance ``df`` by month to avoid one small file per task and month. Large months are split."""
        if not self._partition:
            return df
        return (
            df.select("*", *aliased_columns(self._months)[:1])
            .hint("rebalance", *self._partition)
            .drop(*self._partition)
        )

    def replace(
        self,
        df: DataFrame,
        load: LoadId | None = None,
        notes: dict | None = None,
        *,
        gather: bool = True,
    ) -> None:
        """Overwrite the table with ``df``, which may be derived from the table itself.

        ``gather=False`` skips the rebalance. This suits a plain copy, as a scan already yields few, full partitions.
        """
        current = self.version()
        if not current.holds(load):
            df = self._conformed(df, TableVersion())
            metadata = {
                "origin": current.number + 1,
                "schema": df.schema.jsonValue(),
                "notes": notes or {},
            }
            self._publish(
                current,
                load,
                folders=self._write(df, current, gather),
                patches=[],
                **metadata,
            )

    def append(
        self,
        df: DataFrame,
        load: LoadId | None = None,
        notes: dict | None = None,
        restating: Collection[int] = (),
    ) -> None:
        """Append ``df``. It overwrites the months in ``restating``, and must contain all of their distinct rows."""
        if self.keys:
            raise ValueError(f"{self.path} has keys; use upsert")
        current = self.version()
        if not current.holds(load):
            folders = [
                *_exclude_months(current.folders, restating),
                *self._write(self._conformed(df, current), current),
            ]
            schema = current.schema or df.schema.jsonValue()
            self._publish(
                current,
                load,
                schema=schema,
                folders=folders,
                notes=current.notes | (notes or {}),
            )

    def upsert(
        self,
        df: DataFrame,
        load: LoadId | None = None,
        notes: dict | None = None,
        cleared: DataFrame | None = None,
    ) -> None:
        """Upsert ``df``, replacing all existing rows whose key appears in ``df`` or ``cleared``.

        Only the new rows are written, as a patch that is merged on read.
        """
        if not self.keys:
            raise ValueError(f"{self.path} has no keys to upsert by")
        current = self.version()
        if not current.number:
            self.replace(df, load, notes)
        elif not current.holds(load):
            patch_df = self._conformed(df, current).withColumn("_live", lit(True))
            if cleared is not None:
                patch_df = union_all(
                    [patch_df, cleared.select(*self.keys, lit(False).alias("_live"))]
                )
            patches = [
                *current.patches,
                *self._write(
                    patch_df.withColumn("_patch", lit(current.number)), current
                ),
            ]
            self._publish(
                current,
                load,
                patches=patches,
                keys=self.keys,
                notes=current.notes | (notes or {}),
            )
            if len(set(map(_parse_write_number, patches))) > MAX_PATCHES:
                self.compact()

    def compact(self) -> None:
        """Rewrite the months affected by patches or spread over several writes. No other month is read in full."""
        current = self.version()
        months = {
            month
            for month, write_count in Counter(
                map(_parse_partition_month, current.folders)
            ).items()
            if write_count > 1
        }
        if current.patches:
            superseded_df = join_null_safe(
                self._rows(current, current.folders),
                self._rows(current, current.patches),
                current.keys,
                "left_semi",
            )
            months |= {
                month
                for (month,) in superseded_df.selectExpr(*self._partition or ["0"])
                .distinct()
                .collect()
            }
            months |= set(map(_parse_partition_month, current.patches))
        if months:
            df = self.read(
                _build_in_predicate(*self._partition or ["0"], map(str, months)),
                current,
            )
            new_folders = self._write(
                df if self._partition else df.hint("rebalance"), current
            )
            self._publish(
                current,
                None,
                folders=[*_exclude_months(current.folders, months), *new_folders],
                patches=[],
            )

    def unused_folders(self) -> list[str]:
        """List folders orphaned by older versions and failed writes. Safe to delete while no job uses the table."""
        current, unused = self.version(), []
        referenced = {*current.folders, *current.patches}
        for write_dir in Folder(self.spark, self.path).names():
            if write_dir != "_versions" and write_dir not in referenced:
                partitions = self._partitions_in(write_dir)
                unused += (
                    [write_dir]
                    if referenced.isdisjoint(partitions)
                    else [folder for folder in partitions if folder not in referenced]
                )
        return [f"{self.path}/{name}" for name in unused]

    def _published(self, number: int) -> bool:
        return self._versions.has(_version_file(number))

    def _last_number(self) -> int:
        """Find the latest version by exponential search. Numbers are contiguous, and a stream creates thousands."""
        upper_bound = 1
        while self._published(upper_bound):
            upper_bound *= 2
        return bisect_left(
            range(1, upper_bound),
            True,
            lo=upper_bound // 2,
            key=lambda number: not self._published(number),
        )

    def _schema(self, version: TableVersion) -> StructType:
        if self._declared:
            return self._declared
        if version.schema is None:
            raise MissingTableError(f"Nothing has been stored at {self.path} yet")
        return StructType.fromJson(version.schema)

    def _conformed(self, df: DataFrame, version: TableVersion) -> DataFrame:
        """Conform ``df`` to the table schema, so that an incompatible batch fails before it is written."""
        if not (self._declared or version.schema):
            return df
        schema = self._schema(version).toNullable()
        return (
            df
            if df.schema.toNullable() == schema
            else df.selectExpr(*map(quoted, schema.names)).to(schema)
        )

    def _rows(
        self,
        version: TableVersion,
        folders: list[str],
        extra: Sequence[StructField] = (),
    ) -> DataFrame:
        day_fields = [StructField(name, DateType()) for name in self._days]
        partition_fields = [
            StructField(name, IntegerType()) for name in self._partition
        ]
        schema = StructType(
            [*self._schema(version), *day_fields, *extra, *partition_fields]
        )
        reader = self.spark.read.schema(schema).options(
            **{"basePath": self.path} if folders else {}
        )
        df = reader.parquet(*(f"{self.path}/{folder}" for folder in folders)).drop(
            "_write"
        )
        return df.select("*", *aliased_columns(self._months)[1:])

    def _write(
        self, df: DataFrame, current: TableVersion, gather: bool = True
    ) -> list[str]:
        """Write ``df`` for the next version and return the new folders."""
        write_dir = f"_write={current.number + 1:06d}_{uuid.uuid4().hex[:8]}"
        if not self._partition:
            df.write.parquet(f"{self.path}/{write_dir}")
            return [write_dir]
        dated_df = (self.gathered(df) if gather else df).select(
            "*", *aliased_columns(self._days), *aliased_columns(self._months)[:1]
        )
        sorted_df = dated_df.sortWithinPartitions(
            *self._partition, next(iter(self._days))
        )
        sorted_df.write.parquet(
            f"{self.path}/{write_dir}", partitionBy=self._partition, compression="zstd"
        )
        return self._partitions_in(write_dir)

    def _partitions_in(self, write_dir: str) -> list[str]:
        return [
            f"{write_dir}/{name}"
            for name in Folder(self.spark, f"{self.path}/{write_dir}").names()
            if "=" in name
        ]

    def _publish(
        self, current: TableVersion, load: LoadId | None, **changes: object
    ) -> None:
        loads = {**current.loads, load.writer: load.mark} if load else current.loads
        version = dataclasses.replace(
            current, number=current.number + 1, loads=loads, **changes
        )
        self._versions.publish_text(
            _version_file(version.number), json.dumps(dataclasses.asdict(version))
        )


def day_column_name(column: str) -> str:
    """Return the name of the date column derived from ``column``."""
    return f"_{column}_day"


def month_column_name(column: str) -> str:
    """Return the name of the month key column derived from ``column`` (see ``month_key_sql``)."""
    return f"_{column}_month"


def month_key_sql(column: str) -> str:
    """Return SQL for an integer month key, such as 202103. Null dates map to 0."""
    return f"nvl(year({column}) * 100 + month({column}), 0)"


def build_month_filter(column: str, months: Collection[int]) -> str:
    """Build a ``VersionedTable.read`` predicate that matches the given months of ``column``."""
    return _build_in_predicate(month_column_name(column), map(str, months))


def build_day_filter(column: str, days: Collection[date | None]) -> str:
    """Build a ``VersionedTable.read`` predicate that matches the given days of ``column``. None matches null dates."""
    day_predicate = _build_in_predicate(
        day_column_name(column), (day_literal(day) for day in days if day)
    )
    null_predicate = f"{day_column_name(column)} IS NULL" if None in days else "false"
    months = {day.year * 100 + day.month if day else 0 for day in days}
    return f"({build_month_filter(column, months)} AND ({day_predicate} OR {null_predicate}))"


def build_batch_day_filter(batch_df: DataFrame, columns: Sequence[str]) -> str:
    """Build a ``VersionedTable.read`` predicate that limits each of ``columns`` to its days in ``batch_df``."""
    # collect_set drops nulls, so wrap the dates in structs to preserve them.
    batch_days = batch_df.selectExpr(
        *(f"collect_set(struct(date({name}) AS day)).day AS {name}" for name in columns)
    ).first()
    return " AND ".join(build_day_filter(name, batch_days[name]) for name in columns)


def _build_in_predicate(expr: str, literals: Iterable[str]) -> str:
    in_list = ", ".join(literals)
    return f"({expr} IN ({in_list}))" if in_list else "false"


def _parse_write_number(folder: str) -> int:
    return int(folder.removeprefix("_write=").partition("_")[0])


def _parse_partition_month(folder: str) -> int:
    return int(folder.partition("/")[2].partition("=")[2] or 0)


def _exclude_months(folders: Iterable[str], months: Collection[int]) -> list[str]:
    return [
        folder for folder in folders if _parse_partition_month(folder) not in months
    ]


def _apply_patches(
    base_df: DataFrame, patches: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return each key's live rows from the latest patch containing it, or from ``base_df`` if it has no patch."""
    latest_patch_df = patches.groupBy(*keys).agg(
        *aliased_columns(_newest="max(_patch)")
    )
    candidates_df = union_all([base_df, patches.filter("_live").drop("_live")])
    return (
        join_null_safe(candidates_df, latest_patch_df, keys, "left")
        .filter("_patch <=> _newest")
        .drop("_patch", "_newest")
    )


def _version_file(number: int) -> str:
    return f"{number:010d}.json"
