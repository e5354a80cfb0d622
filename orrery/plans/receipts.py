"""Process each record of an at-least-once feed exactly once.

A job commits one receipt per record together with the record's changes, and skips records that
already have one. This handles duplicates within a batch, duplicates across batches, and reruns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from orrery.model import Field, Table
from orrery.operators.groups import get_first_per_group
from orrery.sources.metrics import compute_metrics
from orrery.sources.store import Store, key_range_predicate

REASON = Field("reason", "string", required=False)


def read_receipts_since(
    store: Store, receipts_table: Table, records: DataFrame
) -> DataFrame:
    """Read the receipts at or above the minimum key in ``records``, pruning older files."""
    if not store.holds(receipts_table):
        return store.read(receipts_table)
    (key,) = receipts_table.key
    min_key = compute_metrics(records.select(key), f"min({key})")[0] or 0
    return store.read(receipts_table, within=key_range_predicate(key, min_key)).filter(
        col(key) >= min_key
    )


def get_unprocessed_records(
    records: DataFrame, receipts: DataFrame, key: str
) -> DataFrame:
    """Deduplicate records by key and return those without a receipt."""
    return get_first_per_group(records, [key], key).join(receipts, key, "left_anti")
