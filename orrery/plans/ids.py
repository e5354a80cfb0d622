"""Auto-increment id tracking for the stores. Ids are never reused, even after a row is deleted."""

from __future__ import annotations

from orrery.model import BODIES, EXPORT_HISTORY, PURGE_LOG, RATINGS, RUNS, Table
from orrery.sources.metrics import compute_metrics
from orrery.sources.store import Transaction, Store

_AUTO_INCREMENT_TABLES = (RUNS, BODIES, EXPORT_HISTORY, RATINGS, PURGE_LOG)


def id_watermark_key(table: Table) -> str:
    """Return the store property key for a table's id high watermark."""
    return "last_body_id" if table == BODIES else f"last_id_of_{table.name}"


def last_id(store: Store, table: Table) -> int:
    """Return the highest id ever assigned in a table, or 0 if it has never had a row."""
    watermark = store.marks.get(id_watermark_key(table))
    # Every load updates the bodies watermark, which avoids rescanning the fact table.
    if table == BODIES and watermark is not None:
        return watermark
    (key,) = table.key
    (max_id,) = compute_metrics(
        store.read(table, archived=True).select(key), f"max({key})"
    )
    return max((value for value in (max_id, watermark) if value is not None), default=0)


def retire_ids(change: Transaction, table: Table) -> None:
    """Record the id high watermark in a transaction that deletes or renumbers a table's rows."""
    if table in _AUTO_INCREMENT_TABLES and change.store.holds(table):
        change.marks[id_watermark_key(table)] = last_id(change.store, table)
