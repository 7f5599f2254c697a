"""A change data capture (CDC) table that handles out-of-order changes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    LongType,
    StructField,
    StructType,
    TimestampNTZType,
)

from tallyhouse.operators.ordering import get_latest_per_key
from tallyhouse.operators.skew import LookupTable
from tallyhouse.runtime import materialize
from tallyhouse.sinks.keyed import MergeOnReadTable

_CDC_FIELDS = [
    StructField("last_changed_at", TimestampNTZType()),
    StructField("last_change_id", LongType()),
    StructField("deleted", BooleanType()),
]
_NOT_DELETED_FILTER = "deleted IS NULL OR NOT deleted"


class CdcTable:
    """A table that records the last change applied to each row and keeps tombstones for deleted keys.

    This allows duplicate and stale changes to be detected and ignored. Rows that have never changed
    have null CDC columns, so the check can skip their files.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        key: str,
        schema: StructType,
        partition_by: Sequence[str] = (),
        looked_up: bool = False,
    ):
        self._key = key
        self._columns = schema.names
        cdc_schema = StructType([*schema, *_CDC_FIELDS])
        self.storage = MergeOnReadTable(
            spark, location, key, cdc_schema, partition_by, looked_up=looked_up
        )

    def reset(self, df: DataFrame, buckets: int | None = None) -> None:
        """Overwrite with ``df`` and clear the CDC state. See :meth:`MergeOnReadTable.replace` for ``buckets``."""
        self.storage.replace(_with_null_cdc_columns(df), buckets)

    def append(self, batch_id: int, df: DataFrame) -> None:
        """Append a batch of rows with new keys. Any CDC change to these keys takes precedence."""
        self.storage.append(batch_id, _with_null_cdc_columns(df))

    def read(self) -> DataFrame:
        """Return the current non-deleted rows with their ``last_change_id``."""
        return (
            self.storage.read()
            .filter(_NOT_DELETED_FILTER)
            .select(*self._columns, "last_change_id")
        )

    def news(self, changes: DataFrame) -> DataFrame:
        """Return the latest change per key, excluding stale or already applied changes.

        Changes are ordered by ``changed_at``, and then by ``change_id``.
        """
        return self._newer(self._latest(changes), self.storage.with_replaced_rows())

    def news_and_replaced(self, changes: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the :meth:`news` changes and the distinct rows they replace (with ``count``), using one lookup."""
        latest = LookupTable(self._latest(changes), [self._key])
        stored_df = self.storage.look_up(latest)
        new_changes = materialize(self._newer(latest.table, stored_df))
        return new_changes, stored_df.filter(_NOT_DELETED_FILTER).join(
            new_changes, self._key, "left_semi"
        ).select(*self._columns, "count")

    def apply(self, new_changes: DataFrame) -> None:
        """Upsert rows derived from :meth:`news`. Rows flagged as ``deleted`` become tombstones."""
        column_mapping = {
            "changed_at": "last_changed_at",
            "change_id": "last_change_id",
        }
        self.storage.upsert(new_changes.withColumnsRenamed(column_mapping))

    def _latest(self, changes: DataFrame) -> DataFrame:
        return get_latest_per_key(changes, [self._key], ["changed_at", "change_id"])

    def _newer(self, changes: DataFrame, stored_df: DataFrame) -> DataFrame:
        applied_df = stored_df.filter("last_change_id IS NOT NULL")
        applied_df = applied_df.selectExpr(
            f"{self._key} AS _key", "last_changed_at", "last_change_id"
        )
        is_stale = F.expr(
            f"{self._key} = _key AND (last_changed_at, last_change_id) >= (changed_at, change_id)"
        )
        return changes.join(applied_df, is_stale, "left_anti")


def _with_null_cdc_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {field.name: F.lit(None).cast(field.dataType) for field in _CDC_FIELDS}
    )
