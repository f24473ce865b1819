"""Table-backed keyed state for streams with unbounded lateness."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from statmart.operators.joins import salted_join
from statmart.operators.rows import Order, keep_first
from statmart.sources.storage import input_bytes
from statmart.sources.warehouse import StoredTable

_MAX_APPENDS = 32
_MAX_APPENDED_RATIO = 0.5


@dataclass(frozen=True)
class KeyedTable:
    """A table that keeps the first row per key in the given sort order, across all batches so far.

    Small batches are appended to avoid rewriting the table, and are deduplicated on read. The table is compacted
    once the appended data would be too large relative to the base data, or spans too many folders.
    """

    table: StoredTable
    keys: Sequence[str]
    order: Order

    def upsert(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge a batch into the table, keeping the first row per key in sort order. Replaying a batch is a no-op."""
        if self.table.has_reached(batch_id):
            return
        base_bytes, *appended_bytes = self.table.folder_bytes() or [0]
        if (
            len(appended_bytes) < _MAX_APPENDS
            and sum(appended_bytes) + input_bytes(batch_df)
            < base_bytes * _MAX_APPENDED_RATIO
        ):
            self.table.append(self._winners(batch_df), batch_id)
        else:
            self.table.replace(
                self._winners(
                    batch_df.unionByName(self.table.read()) if base_bytes else batch_df
                ),
                batch_id,
            )

    def is_compact(self) -> bool:
        """Return whether the last batch compacted the table, leaving exactly one row per key."""
        return len(self.table.folder_bytes()) == 1

    def read(self, matching: DataFrame | None = None) -> DataFrame:
        """Return the deduplicated rows, optionally filtered by `matching`, a DataFrame of a subset of key columns."""
        df = self.table.read()
        if matching is not None:
            df = salted_join(df, matching.distinct(), matching.columns, "left_semi")
        return df if self.is_compact() else self._winners(df)

    def _winners(self, df: DataFrame) -> DataFrame:
        return keep_first(df, self.keys, self.order)
