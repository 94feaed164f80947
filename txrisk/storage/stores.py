"""Parquet tables that support incremental writes and tolerate interruption at any point.

Each write is staged in a hidden directory and renamed into place, and nothing is overwritten.
Like Structured Streaming checkpoints, this requires a file system with atomic renames and a
single writer per table. Nothing is deleted either: each table lists its ``superseded``
directories for a retention policy to remove.
"""

from collections.abc import Sequence
from contextlib import AbstractContextManager
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from txrisk.functions.literals import quoted
from txrisk.storage.files import Location
from txrisk.storage.tables import create_small_table

# Compaction rewrites a bucket's base once its deltas reach this fraction of the base size.
_REWRITE_FRACTION = 0.25
_HOUR = timedelta(hours=1)


class NumberedFolders:
    """Numbered subdirectories of a directory: ``<label>=1``, ``<label>=2`` and so on."""

    def __init__(self, folder: Location, label: str):
        self.folder = folder
        self.label = label

    def __getitem__(self, number: int) -> Location:
        return self.folder / f"{self.label}={number}"

    def numbers(self) -> list[int]:
        name_parts = (name.partition("=") for name in self.folder.children())
        return sorted(
            int(number) for label, _, number in name_parts if label == self.label
        )

    def last_number(self) -> int:
        """Return the highest number in use, or 0 if there is none."""
        return max(self.numbers(), default=0)

    def latest(self) -> Location:
        if not (number := self.last_number()):
            raise FileNotFoundError(f"{self.folder} holds no {self.label}")
        return self[number]

    def publish_next(self) -> AbstractContextManager[Location]:
        return self[self.last_number() + 1].publish()


class KeyedTable:
    """A merge-on-read table with one row per key, hashed into buckets of a base plus deltas.

    An upsert writes only the changed rows. Once a bucket has ``compact_after`` deltas they are
    compacted into one, and the base is rewritten only when they have grown large. Upsert cost thus
    scales with the changes, not the table size. ``buckets`` applies only when creating a table.
    """

    def __init__(
        self,
        folder: Location,
        keys: Sequence[str],
        compact_after: int = 24,
        buckets: int = 8,
    ):
        self.spark = folder.spark
        self.keys = list(keys)
        self.compact_after = compact_after
        self._new_buckets = buckets
        self._revisions = NumberedFolders(folder, "revision")

    def exists(self) -> bool:
        return self._revisions.last_number() > 0

    def _manifest(self) -> tuple[StructType, list[list[int]]]:
        """Return the schema and each bucket's active revisions, base revision first."""
        manifest = (self._revisions.latest() / "_manifest.json").read_json()
        return StructType.fromJson(manifest["schema"]), manifest["buckets"]

    def _with_bucket(
        self, df: DataFrame, schema: StructType, buckets: int
    ) -> DataFrame:
        key_columns = (
            F.col(quoted(key)).cast(schema[key].dataType) for key in self.keys
        )
        return df.withColumn("bucket", F.pmod(F.xxhash64(*key_columns), F.lit(buckets)))

    def _publish(
        self, df: DataFrame, schema: StructType, retained: list[list[int]]
    ) -> None:
        """Write a revision and append it to the ``retained`` revisions of each affected bucket."""
        revision = self._revisions.last_number() + 1
        bucketed_df = self._with_bucket(df, schema, len(retained)).hint(
            "rebalance", "bucket"
        )
        with self._revisions[revision].publish() as staging:
            bucketed_df.write.partitionBy("bucket").parquet(staging.path)
            written = NumberedFolders(staging, "bucket").numbers()
            buckets = [
                [*revs, revision] if bucket in written else revs
                for bucket, revs in enumerate(retained)
            ]
            manifest = {"schema": schema.jsonValue(), "buckets": buckets}
            (staging / "_manifest.json").write_json(manifest)

    def _merged(self, schema: StructType, revisions: dict[int, list[int]]) -> DataFrame:
        """Return the latest row per key across the given revisions of each bucket."""

        def read_revisions(rev_slice: slice) -> DataFrame | None:
            parts = [
                (bucket, rev)
                for bucket, revs in revisions.items()
                for rev in revs[rev_slice]
            ]
            paths = [
                (self._revisions[rev] / f"bucket={bucket}").path
                for bucket, rev in parts
            ]
            reader = self.spark.read.schema(schema).option(
                "basePath", self._revisions.folder.path
            )
            return reader.parquet(*paths) if paths else None

        base_df = read_revisions(slice(1))
        delta_df = read_revisions(slice(1, None))
        if base_df is None:
            return create_small_table(self.spark, [], schema.toDDL())
        if delta_df is None:
            return base_df.select(*schema.names)
        value_columns = [name for name in schema.names if name not in self.keys]
        latest_df = (
            delta_df.groupBy(*self.keys)
            .agg(F.max_by(F.struct(*value_columns), "revision").alias("newest"))
            .select(*self.keys, "newest.*")
        )
        join_condition = [base_df[key].eqNullSafe(delta_df[key]) for key in self.keys]
        return (
            base_df.join(delta_df, join_condition, "left_anti")
            .select(*schema.names)
            .unionByName(latest_df)
        )

    def _compact(self) -> None:
        def needs_rewrite(bucket: int) -> bool:
            base_size, *delta_sizes = (
                (self._revisions[rev] / f"bucket={bucket}").size()
                for rev in buckets[bucket]
            )
            return sum(delta_sizes) >= _REWRITE_FRACTION * base_size

        schema, buckets = self._manifest()
        to_compact = (
            bucket
            for bucket, revs in enumerate(buckets)
            if len(revs) > self.compact_after
        )
        if retain_counts := {
            bucket: 0 if needs_rewrite(bucket) else 1 for bucket in to_compact
        }:
            to_merge = {
                bucket: buckets[bucket][count:]
                for bucket, count in retain_counts.items()
            }
            retained = [
                revs[: retain_counts.get(bucket)] for bucket, revs in enumerate(buckets)
            ]
            self._publish(self._merged(schema, to_merge), schema, retained)

    def upsert(self, df: DataFrame) -> None:
        """Insert or replace whole rows. Keys must be unique in ``df``; null is a valid key."""
        if self.exists():
            self._publish(df, *self._manifest())
            self._compact()
        else:
            self._publish(df, df.schema, [[]] * self._new_buckets)

    def read(self, keys_df: DataFrame | None = None) -> DataFrame:
        """Return the current rows, optionally pruned to the buckets of the keys in ``keys_df``."""
        schema, buckets = self._manifest()
        bucket_ids = range(len(buckets))
        if keys_df is not None:
            buckets_df = (
                self._with_bucket(keys_df, schema, len(buckets))
                .select("bucket")
                .distinct()
            )
            bucket_ids = [bucket for (bucket,) in buckets_df.collect()]
        return self._merged(schema, {bucket: buckets[bucket] for bucket in bucket_ids})

    def superseded(self) -> list[Location]:
        """Return the bucket directories that the latest manifest no longer references."""
        _, buckets = self._manifest()
        return [
            self._revisions[revision] / f"bucket={bucket}"
            for revision in self._revisions.numbers()
            for bucket in NumberedFolders(self._revisions[revision], "bucket").numbers()
            if revision not in buckets[bucket]
        ]


class _DailyPartition:
    """One day's ``part=<n>`` directories and their compacted copies, ``_merged/<first>-<last>``."""

    def __init__(self, folder: Location):
        self.folder = folder
        spans = [
            (number, number) for number in NumberedFolders(folder, "part").numbers()
        ]
        merged_names = (
            name for name in (folder / "_merged").children() if name[0].isdigit()
        )
        spans += [tuple(map(int, name.split("-"))) for name in merged_names]
        self.live, self.superseded, self.last = [], [], 0
        for span in sorted(spans, key=lambda span: (span[0], -span[1])):
            (self.live if span[1] > self.last else self.superseded).append(span)
            self.last = max(self.last, span[1])

    def __getitem__(self, span: tuple[int, int]) -> Location:
        first, last = span
        return self.folder / (
            f"part={first}" if first == last else f"_merged/{first}-{last}"
        )


class ArrivalLog:
    """An append-only table, deduplicated by key and partitioned by the date of ``received_at``.

    All duplicates of a request share the same ``received_at``. A duplicate, however late, is thus
    detected by scanning only that hour, with no unbounded state and no watermark that drops rows.
    The same check makes batch replays idempotent.

    Files are sorted by time so readers can skip other hours. Every ``merge_after`` parts of one
    tier are compacted into one part of the next, so ``read`` opens O(log n) parts per day. Plain
    Parquet readers ignore the compacted copies and see each row once, provided no part is removed.
    """

    def __init__(self, folder: Location, key: str, schema: str, merge_after: int = 8):
        if merge_after < 2:
            raise ValueError("merging takes at least two parts")
        self.folder = folder
        self.key = key
        self.schema = schema
        self.merge_after = merge_after
        self._empty = create_small_table(folder.spark, [], schema)

    def _days(self, hours: Sequence[datetime] | None = None) -> list[_DailyPartition]:
        names = {
            name for name in self.folder.children() if name.startswith("received_day=")
        }
        if hours is not None:
            names &= {f"received_day={hour.date()}" for hour in hours}
        return [_DailyPartition(self.folder / name) for name in sorted(names)]

    def _scan(self, parts: Sequence[Location]) -> DataFrame:
        reader = self.folder.spark.read.schema(self.schema).option(
            "recursiveFileLookup", True
        )
        return reader.parquet(*map(str, parts)) if parts else self._empty

    def read(self, hours: Sequence[datetime] | None = None) -> DataFrame:
        """Return all rows, or only those in the hourly windows starting at ``hours``."""
        df = self._scan(
            [
                partition[span]
                for partition in self._days(hours)
                for span in partition.live
            ]
        )
        return df.filter(_build_hour_range_filter(hours)) if hours else df

    def _merge_parts(self, folder: Location) -> None:
        while True:
            partition = _DailyPartition(folder)
            spans = partition.live[-self.merge_after :]
            if (
                len(spans) < self.merge_after
                or len({last - first for first, last in spans}) > 1
            ):
                return
            df = self._scan([partition[span] for span in spans]).repartitionByRange(
                "received_at"
            )
            with partition[spans[0][0], partition.last].publish() as staging:
                df.sortWithinPartitions("received_at").write.parquet(staging.path)

    def append_new(self, df: DataFrame, hours: Sequence[datetime]) -> None:
        """Append the rows whose key is not stored yet. ``hours`` must cover every row in ``df``."""
        new_df = df.join(self.read(hours), self.key, "left_anti").selectExpr(
            *self._empty.columns, "CAST(received_at AS DATE) AS received_day"
        )
        with self.folder.temporary_child() as staging:
            sorted_df = new_df.sortWithinPartitions("received_day", "received_at")
            sorted_df.write.partitionBy("received_day").parquet(staging.path)
            for name in staging.children():
                if name.startswith("received_day="):
                    partition = _DailyPartition(self.folder / name)
                    (staging / name).move_to(
                        partition[partition.last + 1, partition.last + 1]
                    )
                    if len(partition.live) + 1 >= self.merge_after:
                        self._merge_parts(partition.folder)

    def superseded(self) -> list[Location]:
        """Return the directories that compaction has replaced."""
        return [
            partition[span]
            for partition in self._days()
            for span in partition.superseded
        ]


def _build_hour_range_filter(hours: Sequence[datetime]) -> str:
    """Build a ``received_at`` filter for Parquet pushdown, merging adjacent hours into ranges."""

    def combine_with_or(predicates: list[str]) -> str:
        mid = len(predicates) // 2
        return (
            f"({combine_with_or(predicates[:mid])} OR {combine_with_or(predicates[mid:])})"
            if mid
            else predicates[0]
        )

    unique_hours = set(hours)
    starts = sorted(hour for hour in unique_hours if hour - _HOUR not in unique_hours)
    ends = sorted(
        hour + _HOUR for hour in unique_hours if hour + _HOUR not in unique_hours
    )
    range_template = (
        "received_at >= TIMESTAMP_NTZ '{}' AND received_at < TIMESTAMP_NTZ '{}'"
    )
    return combine_with_or(list(map(range_template.format, starts, ends)))


def collect_received_hours(df: DataFrame) -> list[datetime]:
    """Collect the distinct values of ``received_at`` truncated to the hour."""
    hours_df = df.selectExpr(
        "CAST(received_at AS DATE)", "hour(received_at)"
    ).distinct()
    return [
        datetime(day.year, day.month, day.day, hour) for day, hour in hours_df.collect()
    ]
