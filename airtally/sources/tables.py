"""Versioned Parquet tables with atomic writes.

Overwriting a Parquet directory deletes it first, and fails if the new rows are computed from the old.
Each write therefore goes to a new numbered subdirectory and is committed only once Spark has written
its ``_SUCCESS`` marker::

    src_customers/write=000001.replace/part-...parquet
    src_customers/write=000002.append.nightly-0412/part-...parquet

A write may carry a *tag*, an idempotency key that identifies its run or micro-batch. The write is
skipped if the table's last write has the same tag, so jobs and streams can restart without double counting.
Concurrent writers to a table are not supported.
"""

from __future__ import annotations

import copy
import itertools
import math
import re
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from airtally.operators.frames import union_all
from airtally.sources import files

# Write kinds. The first two reset the table; the others are incremental.
_CREATE = "create"
_REPLACE = "replace"
_LINK = "link"
_APPEND = "append"
_PARTITIONS = "partitions"

# Column in compacted files that records the version at which each row was appended.
_APPENDED_BY = "appended_by"

_TAG_PATTERN = re.compile(r"[A-Za-z0-9_-]*")
_PARTITION_DIR_PATTERN = re.compile(r"/write=[^/]+/(\w+)=[^/]*$")

# Callbacks keyed by database root, called with the table name whenever this process changes a table there.
listeners: dict[str, Callable[[str], None]] = {}


class _Write(NamedTuple):
    """Write metadata. A compaction, such as ``write=000007.append-3-6``, covers appends ``first`` to ``number``."""

    number: int
    serial: int
    first: int
    kind: str
    tag: str
    folder: str

    @classmethod
    def at(cls, write_dir: str) -> _Write:
        serial, kind_and_range, *tag = write_dir.rpartition("/write=")[2].split(".")
        kind, *version_range = kind_and_range.split("-")
        first, last = map(int, version_range or (serial, serial))
        return cls(last, int(serial), first, kind, "".join(tag), write_dir)


class Table:
    """A versioned Parquet table stored at ``path``.

    With a ``schema``, reads skip schema inference and a table that was never written reads as empty.
    With ``partition_by``, writes are partitioned by that date column, which ``partition_value`` computes
    if the input lacks it. Partition values are date strings, since Spark supports dates outside
    Python's range. With ``order_by``, each file is sorted so that filters on that column can skip pages.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str | None = None,
        partition_by: str | None = None,
        partition_value: Column | None = None,
        order_by: str | None = None,
    ):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.partition_by = partition_by
        self.partition_value = partition_value
        self.order_by = order_by
        self._own_serials: set[int] = set()
        self._newest_visible = math.inf

    def pinned(self, at_time: float | None = None) -> Table:
        """Return a snapshot for reading, as of now or ``at_time``, that ignores later writes."""
        committed = self._finished()
        if at_time is not None:
            committed = [
                write
                for write in committed
                if files.get_modification_time(self.spark, f"{write.folder}/_SUCCESS")
                <= at_time
            ]
        snapshot = copy.copy(self)
        snapshot._newest_visible = max((write.serial for write in committed), default=0)
        return snapshot

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return bool(self._writes())

    def is_new(self) -> bool:
        """Return whether the table is missing or has only been created, and so has no rows."""
        return all(write.kind == _CREATE for write in self._writes())

    def is_divided(self) -> bool:
        """Return whether the table is fully partitioned, with no data files outside partitions."""
        unpartitioned = self._current(self._writes()).get("", [])
        return not any(
            files.get_data_file_sizes(self.spark, path)
            for write, path in unpartitioned
            if write.kind != _CREATE
        )

    def version(self) -> int:
        """Return the table version, which starts at 0 and increases with every write that can change the rows."""
        return max((write.number for write in self._writes()), default=0)

    def last_tag(self) -> str:
        """Return the tag of the last committed write, or an empty string if there is none."""
        writes = self._writes()
        return writes[-1].tag if writes else ""

    def has_write(self, tag: str) -> bool:
        """Return whether the last committed write has this tag. Always false for an empty tag."""
        return self._tagged(tag) is not None

    def partitions(self, since: int = 0) -> list[str]:
        """List the table's partition values; with ``since``, only those written after that version."""
        return sorted(value for value in self._current(self._writes(since)) if value)

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Collect the distinct partition values of ``df``. They are dates, so cardinality is bounded."""
        values_df = self._with_partition(df).select(self.partition_by).distinct()
        return [
            value
            for (value,) in values_df.selectExpr(
                f"STRING({self.partition_by})"
            ).collect()
        ]

    def read(self, partitions: Sequence[str] | None = None) -> DataFrame:
        """Read the table, or the given partitions, as of the last commit. Later writes are not visible."""
        return self._read(self.schema, partitions=partitions)

    def appended_since(self, version: int) -> DataFrame | None:
        """Return the rows appended after ``version``, or None if the changes were not append-only."""
        return (
            self._read(self.schema, since=version)
            if self._only(version, _APPEND, _LINK)
            else None
        )

    def partitions_changed_since(self, version: int) -> list[str] | None:
        """Return the partitions written after ``version``, or None if changes may not be limited to them."""
        return (
            self.partitions(version)
            if self._only(version, _APPEND, _PARTITIONS) and self.is_divided()
            else None
        )

    def create(self) -> None:
        """Create an empty table with the declared schema if it does not exist."""
        if not self.exists():
            self._write(_CREATE, self.read(), "")

    def start_from(self, parquet_path: str) -> None:
        """Initialize a missing table by linking to existing Parquet files, without copying or modifying them.

        Files added to that path since an earlier call are treated as an append.
        """
        links = [write for write in self._writes() if write.kind == _LINK]
        if links or not self.exists():
            linked_files = {
                path for write in links for path in self._linked_files(write)
            }
            if new_files := sorted(
                files.get_data_file_sizes(self.spark, parquet_path).keys()
                - linked_files
            ):
                write_dir = self._next_folder(_LINK, "")
                files.write_text_file(
                    self.spark, f"{write_dir}/_LOCATION", "\n".join(new_files)
                )
                files.write_text_file(self.spark, f"{write_dir}/_SUCCESS")
                self._announce()
            elif not (links or files.glob_paths(self.spark, parquet_path)):
                raise FileNotFoundError(parquet_path)

    def replace(self, df: DataFrame, tag: str = "") -> DataFrame:
        """Overwrite the table with ``df`` and return the written rows, read back from storage."""
        return self._write(_REPLACE, df, tag)

    def append(self, df: DataFrame, tag: str = "") -> DataFrame:
        """Append ``df`` to the table and return the written rows, read back from storage."""
        return self._write(_APPEND, df, tag)

    def replace_partitions(
        self, df: DataFrame, partitions: Iterable[str], tag: str = ""
    ) -> DataFrame:
        """Overwrite the partitions present in ``df``, and truncate any others listed in ``partitions``."""
        return self._write(_PARTITIONS, df, tag, partitions)

    def compact(self, target_file_bytes: int = 128 << 20) -> None:
        """Compact each run of consecutive small-file appends into one write, in files of about ``target_file_bytes``.

        Rows, versions and tags are preserved, so replays and incremental refreshes resume where they left off.
        """
        writes = self._writes()
        file_sizes = {
            (write, value, path): files.get_data_file_sizes(self.spark, path).values()
            for value, locations in self._current(writes).items()
            for write, path in locations
            if write.kind == _APPEND
        }
        large_writes = {
            write
            for (write, _, _), sizes in file_sizes.items()
            if max(sizes, default=0) >= target_file_bytes / 2
        }
        for is_small, (*group,) in itertools.groupby(
            writes, lambda write: write.kind == _APPEND and write not in large_writes
        ):
            candidates = {
                key: sizes
                for key, sizes in file_sizes.items()
                if is_small and sizes and key[0] in group
            }
            partitions = {value for _, value, _ in candidates}
            extra_files = sum(map(sum, candidates.values())) // target_file_bytes
            has_uniform_layout = "" not in partitions or len(partitions) == 1
            if (
                has_uniform_layout
                and sum(map(len, candidates.values())) > len(partitions) + extra_files
            ):
                kind = f"{_APPEND}-{group[0].first}-{group[-1].number}"
                self._merge(
                    [path for *_, path in candidates],
                    extra_files + 1,
                    self._next_folder(kind, group[-1].tag),
                )

    def superseded_folders(self) -> list[str]:
        """List directories that hold no current rows: superseded or aborted writes, and overwritten partitions."""
        in_use = {
            (write.folder, path)
            for locations in self._current(self._writes()).values()
            for write, path in locations
        }
        latest_serial = max((write.serial for write in self._finished()), default=0)
        partition_dirs = self._partition_folders()
        superseded = []
        # Keep links: they hold no data, and they track which files have been ingested.
        for write in (
            attempt
            for attempt in self._attempts()
            if attempt.serial < latest_serial and attempt.kind != _LINK
        ):
            paths = partition_dirs.get(write.folder, [write.folder])
            unused = [path for path in paths if (write.folder, path) not in in_use]
            superseded += [write.folder] if unused == paths else unused
        return superseded

    def remove_own_superseded(self) -> None:
        """Delete the superseded directories written by this instance, leaving those of other runs."""
        if len(self._own_serials) > 1:
            for directory in self.superseded_folders():
                if (
                    int(directory.rpartition("/write=")[2].partition(".")[0])
                    in self._own_serials
                ):
                    files.remove_if_owned(self.spark, directory)

    def _attempts(self) -> list[_Write]:
        return sorted(
            _Write.at(write_dir)
            for write_dir in files.glob_paths(self.spark, f"{self.path}/write=*")
        )

    def _finished(self) -> list[_Write]:
        markers = files.glob_paths(self.spark, f"{self.path}/write=*/_SUCCESS")
        committed = sorted(
            _Write.at(marker.removesuffix("/_SUCCESS")) for marker in markers
        )
        return [write for write in committed if write.serial <= self._newest_visible]

    def _writes(self, since: int = 0) -> list[_Write]:
        """List committed writes after version ``since`` in order, with compactions replacing the appends they cover."""
        writes: list[_Write] = []
        for write in reversed(self._finished()):
            if since < write.number and (not writes or write.number < writes[-1].first):
                writes.append(write)
        return writes[::-1]

    def _only(self, since: int, *kinds: str) -> bool:
        return since <= self.version() and all(
            write.kind in kinds for write in self._writes(since)
        )

    def _tagged(self, tag: str) -> _Write | None:
        return (
            next((write for write in self._writes()[-1:] if write.tag == tag), None)
            if tag
            else None
        )

    def _linked_files(self, write: _Write) -> list[str]:
        return files.read_text_file(self.spark, f"{write.folder}/_LOCATION").split("\n")

    def _partition_folders(self) -> dict[str, list[str]]:
        """Map each partitioned write's directory to its partition directories, using a single glob call."""
        partition_paths = files.glob_paths(self.spark, f"{self.path}/write=*/*=*")
        return {
            write_dir: list(paths)
            for write_dir, paths in itertools.groupby(
                partition_paths, lambda path: path.rpartition("/")[0]
            )
        }

    def _current(self, writes: list[_Write]) -> dict[str, list[tuple[_Write, str]]]:
        """Map each partition value ("" if unpartitioned) to the writes and paths that hold its current rows."""
        locations_by_partition: dict[str, list[tuple[_Write, str]]] = {}
        overwritten = set()
        partition_dirs = self._partition_folders() if writes else {}
        for write in reversed(writes):
            partition_entries = [
                (path.rpartition("=")[2], path)
                for path in partition_dirs.get(write.folder, ())
            ]
            unpartitioned_paths = (
                self._linked_files(write) if write.kind == _LINK else [write.folder]
            )
            for value, path in partition_entries or [
                ("", path) for path in unpartitioned_paths
            ]:
                if value not in overwritten:
                    locations_by_partition.setdefault(value, []).append((write, path))
                if write.kind == _PARTITIONS:
                    overwritten.add(value)
            if write.kind in (_CREATE, _REPLACE):
                break
        return locations_by_partition

    def _scan(self, paths: Sequence[str], schema: StructType | None) -> DataFrame:
        """Read partitioned and unpartitioned paths separately and union them, as Spark allows one layout per scan."""
        scans = []
        for is_partitioned, options in [(True, {"basePath": self.path}), (False, {})]:
            matching_paths = [
                path
                for path in paths
                if bool(_PARTITION_DIR_PATTERN.search(path)) == is_partitioned
            ]
            reader = self.spark.read.options(**options)
            if schema is not None and matching_paths:
                scans.append(reader.schema(schema).parquet(*matching_paths))
            elif any(
                files.get_data_file_sizes(self.spark, path) for path in matching_paths
            ):
                scans.append(
                    reader.parquet(*matching_paths).drop("write", _APPENDED_BY)
                )
        if not scans:
            raise FileNotFoundError(f"No finished table at {self.path}")
        return union_all(scans)

    def _read(
        self,
        schema: StructType | None,
        since: int = 0,
        partitions: Sequence[str] | None = None,
    ) -> DataFrame:
        writes = self._writes(since)
        selected = [
            locations
            for value, locations in self._current(writes).items()
            if partitions is None or value in partitions
        ]
        paths = [
            path
            for locations in selected
            for write, path in locations
            if schema is None or write.kind != _CREATE
        ]
        schema = self._scan(paths, None).schema if schema is None else schema
        if not paths:
            null_exprs = [
                f"CAST(NULL AS {field.dataType.simpleString()}) AS {field.name}"
                for field in schema
            ]
            return self.spark.range(0).limit(0).selectExpr(*null_exprs)
        if writes[0].first > since:
            return self._scan(paths, schema).selectExpr(*schema.fieldNames())
        df = self._scan(paths, StructType(list(schema)).add(_APPENDED_BY, "integer"))
        return df.where(f"({_APPENDED_BY} <= {since}) IS NOT TRUE").selectExpr(
            *schema.fieldNames()
        )

    def _merge(self, paths: list[str], file_count: int, write_dir: str) -> None:
        schema = self._scan(paths, None).schema if self.schema is None else self.schema
        partition_cols = _PARTITION_DIR_PATTERN.findall(paths[0])
        sort_cols = dict.fromkeys([*partition_cols, self.order_by or schema[0].name])
        serial_sql = (
            r"try_cast(regexp_extract(_metadata.file_path, r'.*/write=(\d+)\.') AS INT)"
        )
        df = self._scan(
            paths, StructType(list(schema)).add(_APPENDED_BY, "integer")
        ).selectExpr(
            *dict.fromkeys([*schema.fieldNames(), *partition_cols]),
            f"coalesce({_APPENDED_BY}, {serial_sql}) AS {_APPENDED_BY}",
        )
        self._publish(
            df.repartitionByRange(file_count, *sort_cols).sortWithinPartitions(
                *sort_cols
            ),
            partition_cols,
            write_dir,
        )

    def _next_folder(self, kind: str, tag: str) -> str:
        if not _TAG_PATTERN.fullmatch(tag):
            raise ValueError(
                f"A tag may hold only letters, digits, '_' and '-': {tag!r}"
            )
        serial = 1 + max((write.serial for write in self._attempts()), default=0)
        write_dir = f"{self.path}/write={serial:06d}.{kind}.{tag}".removesuffix(".")
        files.register_owned_directory(self.spark, write_dir)
        self._own_serials.add(serial)
        return write_dir

    def _with_partition(self, df: DataFrame) -> DataFrame:
        return (
            df
            if self.partition_value is None
            else df.withColumn(self.partition_by, self.partition_value)
        )

    def _publish(
        self, df: DataFrame, partition_cols: list[str], write_dir: str
    ) -> None:
        writer = df.write.partitionBy(partition_cols).option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.mode("append").parquet(write_dir)
        self._announce()

    def _announce(self) -> None:
        root, _, name = self.path.rpartition("/")
        if root in listeners:
            listeners[root](name)

    def _write(
        self, kind: str, df: DataFrame, tag: str, partitions: Iterable[str] = ()
    ) -> DataFrame:
        write = self._tagged(tag)
        if write is None:
            partition_cols = (
                [self.partition_by] if self.partition_by and kind != _CREATE else []
            )
            if kind == _PARTITIONS and not self.is_divided():
                raise ValueError(
                    f"{self.path} is not divided by {self.partition_by}; replace it as a whole first"
                )
            write = _Write.at(self._next_folder(kind, tag))
            for value in partitions:
                files.make_directory(
                    self.spark, f"{write.folder}/{self.partition_by}={value}"
                )
            # Rebalance to avoid small files and to split large partitions.
            output_df = (
                self._with_partition(df).hint("rebalance", *partition_cols)
                if partition_cols
                else df
            )
            if self.order_by:
                output_df = output_df.sortWithinPartitions(
                    *partition_cols, self.order_by
                )
            self._publish(output_df, partition_cols, write.folder)
        return self._read(df.schema, since=write.number - 1)


@dataclass(frozen=True)
class Database:
    """A directory of tables."""

    spark: SparkSession
    root: str

    def table(
        self, name: str, schema: StructType | str | None = None, **layout: str | Column
    ) -> Table:
        """Return a handle to a table, which need not exist yet. See ``Table`` for the ``layout`` options."""
        return Table(self.spark, f"{self.root}/{name}", schema, **layout)

    def table_names(self) -> list[str]:
        """List the tables that have at least one committed write."""
        markers = files.glob_paths(self.spark, f"{self.root}/*/write=*/_SUCCESS")
        return sorted({marker.split("/")[-3] for marker in markers})
