"""Table updates that record old and new values in a change log table.

The change log is written first and then applied to the table, so the two stay consistent. It is
registered in the catalog only after the update is committed. Earlier table states can be rebuilt
from the current state and the change logs, so superseded versions can be deleted at any time.
"""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from pesoledger.operators.update import NEW, OLD, preview_update, update_matched
from pesoledger.sources.tables import Batch, StoredTable
from pesoledger.sources.warehouse import Warehouse


@dataclass(frozen=True)
class TrackedTable:
    """A stored table with a unique ``key``, modified only by ``update`` after the initial load."""

    warehouse: Warehouse
    name: str
    key: str

    def read(self) -> DataFrame:
        """Read the table's current rows through the catalog."""
        return self._named(self.name)

    def update(self, source: DataFrame, batch: Batch, **assignments: Column) -> None:
        """Apply the assignments as ``update_matched`` does, unless the batch is already committed.

        The change log is stored in the table ``<name>_changes_<batch>``; see ``changes``.
        """
        table = self.warehouse.table(self.name)
        change_log_name = self._record_name(batch.source)
        if not table.has_taken(batch):
            if change_log_name in map(self._record_name, table.version.batches):
                raise ValueError(
                    f"{change_log_name} is the record of an earlier update"
                )
            change_log = StoredTable(
                table.spark, f"{self.warehouse.folder}/{change_log_name}"
            )
            change_log.replace(
                preview_update(table.read(), source, self.key, **assignments)
            )
            table.replace(
                self._with_values(table.read(), change_log.read(), NEW), batch
            )
        self.warehouse.table(change_log_name)

    def changes(self, batch: Batch) -> DataFrame:
        """Return each key matched by the batch, with ``old_<column>`` and ``new_<column>``."""
        self._updates_from(batch)
        return self._named(self._record_name(batch.source))

    def before(self, batch: Batch) -> DataFrame:
        """Return the snapshot before the batch, or the current rows if it is not yet committed."""
        is_committed = self.warehouse.table(self.name).has_taken(batch)
        return self._without(self._updates_from(batch) if is_committed else [])

    def after(self, batch: Batch) -> DataFrame:
        """Return the snapshot immediately after the batch, excluding any later updates."""
        return self._without(self._updates_from(batch)[1:])

    def _updates_from(self, batch: Batch) -> list[str]:
        table = self.warehouse.table(self.name)
        if not table.has_taken(batch):
            raise ValueError(f"{table.folder} has not taken {batch}")
        update_history = list(table.version.batches)
        return update_history[update_history.index(batch.source) :]

    def _without(self, updates: list[str]) -> DataFrame:
        df = self.read()
        for update in reversed(updates):
            df = self._with_values(df, self._named(self._record_name(update)), OLD)
        return df

    def _with_values(
        self, df: DataFrame, changes_df: DataFrame, prefix: str
    ) -> DataFrame:
        value_cols = [
            name for name in changes_df.columns[1:] if name.startswith(prefix)
        ]
        assignments = {name.removeprefix(prefix): col(name) for name in value_cols}
        return update_matched(
            df, changes_df.select(self.key, *value_cols), self.key, **assignments
        )

    def _named(self, name: str) -> DataFrame:
        # Opening the table registers it in the catalog, in case a job stopped just before doing so.
        self.warehouse.table(name)
        return self.warehouse.read(name)

    def _record_name(self, update: str) -> str:
        return f"{self.name}_changes/" + re.sub(r"\W", "_", update, flags=re.ASCII)
