"""Parquet tables with atomic appends and upserts that write only the changed rows.

Every write adds a layer. When there are too many, the newest layers are compacted, along with each
preceding layer that is no larger than their combined size. Each row is therefore rewritten a
logarithmic number of times, and the whole table only once the new data matches it in size.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import islice, takewhile

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from spendlens.plans.ordering import get_latest_rows
from spendlens.plans.sizing import estimate_parquet_partitions, estimate_source_bytes
from spendlens.sources import buckets, filesystem
from spendlens.sources.versions import (
    CHANGES,
    COMPACTED,
    FULL,
    MERGED,
    Version,
    VersionedFolder,
)

MAX_PENDING_CHANGES = 16

# Key columns are stored as one struct. It is never null, so joins on it are null-safe and match the bucket hashing.
KEY = "_key"


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Return an empty DataFrame that the optimizer recognizes as empty."""
    return spark.createDataFrame([], schema).limit(0)


def _cast_to_schema(schema: StructType) -> list[Column]:
    return [F.col(field.name).cast(field.dataType) for field in schema]


def _select_layers_to_compact(folder: VersionedFolder) -> list[Version]:
    """Return the newest layers to compact before the next write, or an empty list if none are due."""
    layers = folder.layers()
    if sum(layer.first > 0 for layer in layers) < MAX_PENDING_CHANGES:
        return []
    sizes = [filesystem.total_bytes(folder.spark, layer.path) for layer in layers]
    start = len(layers) - 2
    while start and sizes[start - 1] <= sum(sizes[start:]):
        start -= 1
    return layers[start:]


def _deduplicate_changed_keys(existing: DataFrame, changes: DataFrame) -> DataFrame:
    """Keep one existing row per changed key, since a full join would buffer and match every duplicate."""
    # Unlike row_number, a running count needs no ordering within the key, which avoids sorting the existing rows.
    running_window = Window.partitionBy(KEY).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    numbered = existing.withColumn("_copy", F.count("*").over(running_window))
    is_duplicate = (F.col(KEY) == F.col("_changed")) & (F.col("_copy") > 1)
    return numbered.join(
        changes.select(F.col(KEY).alias("_changed")), is_duplicate, "left_anti"
    ).drop("_copy")


class AppendTable:
    """An append-only table that writes each tagged batch at most once. Filters on ``partition_by`` prune files."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.folder = VersionedFolder(spark, path)
        self.schema = schema
        self.partition_by = list(partition_by)

    def append(self, rows: DataFrame, tag: str) -> None:
        """Append ``rows``, unless a batch with this ``tag`` is already published."""
        if self.folder.has(tag):
            return
        if to_compact := _select_layers_to_compact(self.folder):
            self._write(
                self._read(to_compact),
                f"{MERGED}{to_compact[0].first}",
                to_compact[-1].tag,
            )
        self._write(rows, CHANGES, tag)

    def read(self, tag: str | None = None) -> DataFrame:
        """Read the batch with the given ``tag``, or all batches by default."""
        if tag is None:
            return self._read(self.folder.layers())
        matching = (
            batch
            for batch in self.folder.history()
            if (batch.kind, batch.tag) == (CHANGES, tag)
        )
        return self._read(list(islice(matching, 1)))

    def _write(self, rows: DataFrame, kind: str, tag: str) -> None:
        typed = rows.select(*_cast_to_schema(StructType.fromDDL(self.schema)))
        rebalanced = (
            typed.hint("rebalance", *self.partition_by) if self.partition_by else typed
        )
        with self.folder.publishing(kind, tag) as path:
            rebalanced.write.partitionBy(*self.partition_by).parquet(path)

    def _read(self, versions: Sequence[Version]) -> DataFrame:
        dfs = (
            self.spark.read.schema(self.schema).parquet(version.path)
            for version in versions
        )
        return reduce(DataFrame.unionByName, dfs, empty_table(self.spark, self.schema))


@dataclass(frozen=True)
class ChangeSet:
    """The ``keys`` affected by a series of upserts, and the current ``rows`` for those keys."""

    keys: DataFrame
    rows: DataFrame


class KeyedTable:
    """A table in which an upserted row replaces every existing row with the same ``keys``.

    All layers are hash-bucketed by key, so changes are joined bucket by bucket without shuffling the
    existing rows. The first write fixes the number of ``buckets``, estimated by default from the size
    of ``initial`` and of the cluster. ``initial`` defines the schema and serves as the base data until
    a full snapshot is written.
    """

    def __init__(
        self,
        path: str,
        keys: Sequence[str],
        initial: DataFrame,
        buckets: int | None = None,
    ):
        self.spark = initial.sparkSession
        self.folder = VersionedFolder(self.spark, path)
        self.keys = list(keys)
        self.initial = initial
        self.buckets = (
            self._stored_buckets()
            or buckets
            or estimate_parquet_partitions(self.spark, estimate_source_bytes(initial))
        )

    def reserve(self, buckets: int) -> None:
        """Raise the bucket count to at least ``buckets``. Has no effect once the table has been written."""
        self.buckets = self._stored_buckets() or max(self.buckets, buckets)

    def replace(self, rows: DataFrame, tag: str | None = None) -> None:
        """Replace the table's contents with ``rows``."""
        self._write(self._dealt(self._packed(rows)), FULL, tag)

    def upsert(
        self,
        rows: DataFrame,
        remove_if: Column | None = None,
        tag: str | None = None,
        latest_by: Sequence[str] = (),
    ) -> None:
        """Atomically upsert ``rows``, one per key. A row matching ``remove_if`` deletes its key instead.

        With ``latest_by``, duplicate keys are allowed and the row with the greatest values in those columns is kept.
        """
        if to_compact := _select_layers_to_compact(self.folder):
            if to_compact == self.folder.layers():
                self.compact()
            else:
                self._write(
                    self._net_changes(to_compact),
                    f"{MERGED}{to_compact[0].first}",
                    to_compact[-1].tag,
                )
        order_cols = [F.struct(*latest_by).alias("_order")] if latest_by else []
        changes = self._dealt(self._packed(rows, remove_if, *order_cols))
        self._write(
            (
                get_latest_rows(changes, [KEY], ["_order"]).drop("_order")
                if order_cols
                else changes
            ),
            CHANGES,
            tag,
        )

    def compact(self) -> None:
        """Compact all layers into one, so that reads are plain scans again."""
        layers = self.folder.layers()
        if layers and layers[-1].first:
            rows = self._content(layers)
            self._write(
                self._dealt(rows) if layers[0].first else rows,
                COMPACTED,
                layers[-1].tag,
            )

    def read(
        self, as_of: int | None = None, only: DataFrame | None = None
    ) -> DataFrame:
        """Read the current snapshot, or the snapshot at version ``as_of``, where 0 is the initial data.

        With ``only``, return just the rows matching its keys and prune all other buckets.
        """
        layers = self.folder.layers(as_of)
        if only is None:
            return self._unpacked(self._content(layers))
        lookup_keys = only.select(self._key())
        snapshot = self._content(
            layers, buckets.bucket_pruning_filter(lookup_keys, KEY, self.buckets)
        )
        return self._unpacked(snapshot.join(self._dealt(lookup_keys), KEY, "left_semi"))

    def read_with_outcomes(self, since: int) -> DataFrame:
        """Read the current rows, labeled as kept, replaced or inserted by the upserts after version ``since``."""
        upserts = self._upserts_since(since)
        if upserts is None:
            raise ValueError(f"The changes after version {since} are not known")
        previous = self._content(self.folder.layers(since))
        changes = self._net_changes(upserts)
        joined = (
            _deduplicate_changed_keys(previous, changes)
            .alias("old")
            .join(changes.alias("new"), KEY, "full")
        )
        in_old = F.col("old._removed").isNotNull()
        in_new = F.col("new._removed").isNotNull()
        value_cols = (
            F.when(in_new, F.col(f"new.{name}"))
            .otherwise(F.col(f"old.{name}"))
            .alias(name)
            for name in self.initial.drop(*self.keys).columns
        )
        outcome = (
            F.when(~in_new, "kept")
            .when(in_old, "replaced")
            .otherwise("inserted")
            .alias("outcome")
        )
        return self._unpacked(
            joined.where(~in_new | ~F.col("new._removed")).select(
                KEY, *value_cols, outcome
            ),
            "outcome",
        )

    def version(self) -> int:
        """Return the latest version number, or 0 if nothing is published."""
        return self.folder.latest_number()

    def changes_since(self, since: int) -> ChangeSet | None:
        """Return the net changes from the upserts after version ``since``.

        Return None if the table was fully replaced after that version, or the version is no longer retained.
        """
        upserts = self._upserts_since(since)
        if upserts is None:
            return None
        changes = self._net_changes(upserts)
        return ChangeSet(
            changes.select(f"{KEY}.*"),
            self._unpacked(changes.where(~F.col("_removed"))),
        )

    def _stored_buckets(self) -> int | None:
        latest = next(self.folder.history(), None)
        return buckets.get_bucket_count(self.spark, latest.path) if latest else None

    def _upserts_since(self, since: int) -> list[Version] | None:
        recent = takewhile(
            lambda version: version.number >= since, self.folder.history()
        )
        by_number = {version.number: version for version in recent}
        later_versions = [
            by_number.get(number)
            for number in range(since + 1, max(by_number, default=0) + 1)
        ]
        if since not in (0, *by_number) or any(
            version is None or version.kind == FULL for version in later_versions
        ):
            return None
        return [version for version in later_versions if version.kind == CHANGES]

    def _key(self) -> Column:
        return (
            F.struct(*self.keys)
            .cast(self.initial.select(*self.keys).schema.toNullable())
            .alias(KEY)
        )

    def _packed(
        self, rows: DataFrame, remove_if: Column | None = None, *extra_cols: Column
    ) -> DataFrame:
        is_removed = F.lit(False) if remove_if is None else remove_if.eqNullSafe(True)
        value_cols = _cast_to_schema(self.initial.drop(*self.keys).schema)
        return rows.select(
            self._key(), *value_cols, is_removed.alias("_removed"), *extra_cols
        )

    def _unpacked(self, rows: DataFrame, *extra_cols: str) -> DataFrame:
        return rows.select(
            *(
                f"{KEY}.{name}" if name in self.keys else name
                for name in self.initial.columns
            ),
            *extra_cols,
        )

    def _dealt(self, rows: DataFrame) -> DataFrame:
        return rows.repartition(self.buckets, KEY)

    def _write(self, rows: DataFrame, kind: str, tag: str | None) -> None:
        with self.folder.publishing(kind, tag) as path:
            buckets.write_buckets(rows, path, KEY, self.buckets)

    def _scan(self, version: Version, bucket_filter: Column | None) -> DataFrame:
        rows = buckets.read_buckets(
            self.spark, version.path, self._packed(self.initial).schema, KEY
        )
        return rows if bucket_filter is None else rows.where(bucket_filter)

    def _net_changes(
        self, layers: Sequence[Version], bucket_filter: Column | None = None
    ) -> DataFrame:
        """Return the latest change for each key, including deletes."""
        if len(layers) < 2:
            return (
                self._scan(layers[0], bucket_filter)
                if layers
                else self._packed(self.initial).limit(0)
            )
        layer_dfs = (
            self._scan(layer, bucket_filter).withColumn("_version", F.lit(layer.number))
            for layer in layers
        )
        return get_latest_rows(
            self._dealt(reduce(DataFrame.unionByName, layer_dfs)), [KEY], ["_version"]
        ).drop("_version")

    def _content(
        self, layers: Sequence[Version], bucket_filter: Column | None = None
    ) -> DataFrame:
        change_layers = [layer for layer in layers if layer.first]
        base_rows = (
            self._packed(self.initial)
            if change_layers == layers
            else self._scan(layers[0], bucket_filter)
        )
        if not change_layers:
            return base_rows
        changes = self._net_changes(change_layers, bucket_filter)
        return base_rows.join(changes, KEY, "left_anti").unionByName(
            changes.where(~F.col("_removed"))
        )
