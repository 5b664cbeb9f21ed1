"""A merge-on-read Parquet table with atomic appends and upserts."""

import json
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from leadlake.operators.joins import lookup_join
from leadlake.sources.files import list_names, publish_text, read_text
from leadlake.sources.scratch import staged
from leadlake.sources.tables import empty_dataframe

LAYER_COLUMN = "_layer"
OUTCOME_COLUMN = "_outcome"

# Commit files are bucketed into folders, so finding the latest does not require listing them all.
_COMMITS_PER_FOLDER = 1000


class _TableVersion(NamedTuple):
    """A committed snapshot: active layers (oldest first), write count per layer, and schema."""

    layers: list[int]
    writes: list[int]
    schema: StructType


class LayeredTable:
    """A table stored as numbered layers, where only committed layers are visible to readers.

    Each write adds one layer and then publishes a commit file, so an interrupted write leaves
    either the old or the new version, never a mix. Without ``keys``, layers are appended. With
    ``keys``, a layer's rows replace all earlier rows with the same key (using null-safe equality),
    so an upsert writes only the changed rows. Concurrent writers are not supported. Streams use
    the micro-batch ID as the layer ID, which makes replaying a batch a no-op.

    Compaction is size-tiered: whenever ``fold_at`` layers have the same write count, they are
    merged into one, cascading to higher tiers. Both the number of active layers and write
    amplification therefore grow only logarithmically with the number of writes.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        keys: Sequence[str] = (),
        schema: StructType | str | None = None,
        partition_by: Sequence[str] = (),
        fold_at: int = 8,
    ):
        """Initialize the table. ``schema`` defines the empty result read before the first write."""
        self._spark = spark
        self._folder = folder
        self._keys = list(keys)
        self._empty_schema = schema
        self._partition_by = list(partition_by)
        self._fold_at = fold_at

    def exists(self) -> bool:
        """Return whether the table has at least one commit."""
        return bool(self._version().layers)

    def read(self, predicate: Column | None = None) -> DataFrame:
        """Read the current snapshot.

        ``predicate`` is pushed down to every layer, so it must evaluate the same for all rows that
        share a key.
        """
        layers, _, schema = self._version()
        if self._empty_schema is not None and not layers:
            return empty_dataframe(self._spark, self._empty_schema)
        return self._current(layers, schema, predicate).drop(
            LAYER_COLUMN, OUTCOME_COLUMN
        )

    def read_outcomes(self, name: str, default_outcome: str) -> DataFrame:
        """Read the current snapshot, exposing the last write's ``OUTCOME_COLUMN`` as ``name``.

        Rows with no outcome in the last write get ``default_outcome``.
        """
        layers, _, schema = self._version()
        outcome = F.when(F.col(LAYER_COLUMN) == layers[-1], F.col(OUTCOME_COLUMN))
        df = self._current(layers, schema)
        return df.withColumn(name, F.coalesce(outcome, F.lit(default_outcome))).drop(
            LAYER_COLUMN, OUTCOME_COLUMN
        )

    def replace(self, df: DataFrame, layer: int | None = None) -> None:
        """Overwrite the table with ``df``."""
        self._write(df, layer, is_full=True)

    def add(self, df: DataFrame, layer: int | None = None) -> None:
        """Append or upsert ``df``. Columns that are new to the table are null in older rows."""
        self._write(df, layer, is_full=False)

    def _write(self, df: DataFrame, layer: int | None, is_full: bool) -> None:
        layers, write_counts, schema = self._version()
        next_layer = layers[-1] + 1 if layers else 0
        layer = next_layer if layer is None else layer
        if layer == next_layer - 1:
            return
        if layer < next_layer:
            raise ValueError(
                f"{self._folder} is past batch {layer}. Was the checkpoint reset?"
            )
        if is_full:
            layers = []
            write_counts = []
            schema = StructType()

        num_retained = len(layers)
        merged_writes = 1
        max_per_tier = self._fold_at - 1
        while write_counts[:num_retained][-max_per_tier:] == max_per_tier * [
            merged_writes
        ]:
            num_retained = num_retained - max_per_tier
            merged_writes = merged_writes * self._fold_at
        version = _TableVersion(
            [*layers[:num_retained], layer],
            [*write_counts[:num_retained], merged_writes],
            _merge_schemas(schema, df.schema),
        )
        if num_retained == len(layers):
            self._commit(df, version)
            return
        with staged(df) as changes:
            existing = self._current(layers[num_retained:], schema).drop(
                LAYER_COLUMN, OUTCOME_COLUMN
            )
            unchanged = (
                self._without_keys_of(existing, changes) if self._keys else existing
            )
            self._commit(
                unchanged.unionByName(changes, allowMissingColumns=True), version
            )

    def _commit(self, df: DataFrame, version: _TableVersion) -> None:
        """Write the layer, overwriting any failed attempt's output, then publish its commit file."""
        layer = version.layers[-1]
        if self._partition_by:
            df = df.hint("rebalance", *self._partition_by)
        writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
        writer.partitionBy(*self._partition_by).parquet(self._path(layer))
        commit_json = json.dumps(
            {**version._asdict(), "schema": version.schema.jsonValue()}
        )
        publish_text(
            self._spark,
            f"{self._commits(layer // _COMMITS_PER_FOLDER)}/{layer}",
            commit_json,
        )

    def _commits(self, folder: int | str = "") -> str:
        return f"{self._folder}/_commits/{folder}"

    def _version(self) -> _TableVersion:
        """Return the latest committed version, or an empty version if there are no commits."""

        def list_ids_descending(folder: str) -> list[int]:
            return sorted(
                map(int, filter(str.isdigit, list_names(self._spark, folder))),
                reverse=True,
            )

        for folder in map(self._commits, list_ids_descending(self._commits())):
            if commit_ids := list_ids_descending(folder):
                metadata = json.loads(
                    read_text(self._spark, f"{folder}/{commit_ids[0]}")
                )
                return _TableVersion(
                    **{**metadata, "schema": StructType.fromJson(metadata["schema"])}
                )
        if any(
            name.endswith(".full") for name in list_names(self._spark, self._commits())
        ):
            raise ValueError(
                f"{self._folder} was written by version 0.1. Build it in a new folder."
            )
        return _TableVersion([], [], StructType())

    def _path(self, layer: int) -> str:
        return f"{self._folder}/{LAYER_COLUMN}={layer}"

    def _current(
        self, layers: list[int], schema: StructType, predicate: Column | None = None
    ) -> DataFrame:
        """Merge the given layers into a snapshot.

        Delta layers are scanned separately, so the base layer is not shuffled while they are small.
        """
        if not layers:
            raise FileNotFoundError(f"No table has been committed in {self._folder}")

        def scan_layers(layer_ids: list[int]) -> DataFrame:
            reader = self._spark.read.schema(
                StructType(list(schema)).add(LAYER_COLUMN, "long")
            )
            df = reader.option("basePath", self._folder).parquet(
                *map(self._path, layer_ids)
            )
            return df if predicate is None else df.filter(predicate)

        if not self._keys or len(layers) == 1:
            return scan_layers(layers)
        changes = scan_layers(layers[1:])
        unchanged = self._without_keys_of(scan_layers(layers[:1]), changes)
        if len(layers) > 2:
            latest_layers = changes.groupBy(*self._keys).agg(
                F.max(LAYER_COLUMN).alias(LAYER_COLUMN)
            )
            changes = lookup_join(
                changes,
                latest_layers,
                latest_layers.columns,
                "left_semi",
                nulls_match=True,
            )
        return unchanged.union(changes)

    def _without_keys_of(self, df: DataFrame, changes: DataFrame) -> DataFrame:
        changed_keys = changes.select(*self._keys).distinct()
        return lookup_join(df, changed_keys, self._keys, "left_anti", nulls_match=True)


def _merge_schemas(existing: StructType, incoming: StructType) -> StructType:
    existing_names = {name.lower() for name in existing.names}
    return StructType(
        existing.fields
        + [f for f in incoming.fields if f.name.lower() not in existing_names]
    )
