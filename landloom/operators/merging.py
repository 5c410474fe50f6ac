"""Exactly-once merges of batches into a stored table."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from landloom.operators.lookup import Lookup
from landloom.sources.stored import Batch, StoredTable
from landloom.workspace import materialize


def merge_by_key(
    table: StoredTable,
    incoming_df: DataFrame,
    keys: list[str],
    merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
    batch: Batch | None = None,
) -> None:
    """Upsert ``merge_fn(existing_df, incoming_df)`` for the keys in ``incoming_df``, using null-safe key matching.

    Only rows with those keys are written, and the rest aren't shuffled as long as the batch is small. The table
    is created if it doesn't exist.
    """
    if not table.create(incoming_df.schema).has(batch):
        incoming_keys = Lookup.of(incoming_df.select(*keys).distinct())
        existing_df = materialize(
            incoming_keys.join(table.read(), keys, "semi", null_safe=True)
        )
        table.substitute(incoming_keys.rows, merge_fn(existing_df, incoming_df), batch)
