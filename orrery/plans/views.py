"""Expose the ten tables and five views as temp views that track the latest store versions."""

from __future__ import annotations

import logging
import threading
import time
from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from orrery.functions.clock import DEFAULT_NOW
from orrery.model import BODIES, LEDGER, REVIEW_STORE_TABLES, RUNS, SNAPSHOTS
from orrery.plans.export import read_effective_ledger
from orrery.reports.review import (
    evaluated_overview,
    pending_review,
    scientific_interest,
)
from orrery.reports.snapshots import simulation_overview, with_run_date
from orrery.sources.store import Store, followers, open_store

# The other names differ between the two naming conventions only in case, which SQL ignores.
_CAMEL_CASE_VIEWS = {
    "vw_corpos_completo": "vw_CorposCompleto",
    "vw_estatisticas_simulacao": "vw_EstatisticasSimulacao",
}

_log = logging.getLogger(__name__)


def register_tables_and_views(
    tables: Mapping[str, DataFrame], now: datetime, camel_case: bool
) -> dict[str, str]:
    """Register the ten tables and five derived views as temp views and map each name to its kind."""
    spark = tables[RUNS.name].sparkSession
    # Views must stay lazy until queried, so this one skips the up-front join size check.
    join_inputs = (tables[table.name] for table in (BODIES, SNAPSHOTS, RUNS))
    views = {
        "vw_corpos_completo": with_run_date(*join_inputs),
        "vw_estatisticas_simulacao": simulation_overview(spark, tables),
        "vw_simulacoes_completas": evaluated_overview(spark, tables),
        "vw_simulacoes_interesse_cientifico": scientific_interest(spark, tables),
        "vw_simulacoes_pendentes": pending_review(spark, tables, now),
    }
    if camel_case:
        views = {_CAMEL_CASE_VIEWS.get(name, name): df for name, df in views.items()}
    for name, df in {**tables, **views}.items():
        if camel_case:
            df = df.toDF(*(column.title().replace("_", "") for column in df.columns))
        df.createOrReplaceTempView(name)
    return {**dict.fromkeys(tables, "table"), **dict.fromkeys(views, "view")}


class LiveViews:
    """Register the tables and views of both stores in a session and refresh them automatically.

    Jobs in this process refresh the views before returning, so ``spark.sql`` sees their commits.
    :meth:`sql` also sees commits from other processes, at the cost of a few file checks per query,
    and :meth:`watch` polls for those commits so that ``spark.sql`` sees them too. Views always
    point to committed versions, and a query stays pinned to the versions it started with.
    """

    def __init__(
        self,
        spark: SparkSession,
        run_store: str,
        review_store: str,
        now: datetime = DEFAULT_NOW,
        camel_case: bool = False,
    ):
        self._spark = spark
        self._now = now
        self._camel_case = camel_case
        self._roots = [
            open_store(spark, root).root for root in (run_store, review_store)
        ]
        self._lock = threading.RLock()
        self._versions = None
        self._scans = {}
        self._catch_up()
        followers[spark] = self._on_publication

    def sql(self, query: str, **params) -> DataFrame:
        """Refresh the views to the latest versions committed by any process, then run the query."""
        with self._lock:
            self._catch_up()
            return self._spark.sql(query, params or None)

    def watch(self, seconds: float) -> None:
        """Poll for new versions in a background thread until :meth:`close` is called."""

        def poll() -> None:
            while followers.get(self._spark) == self._on_publication:
                self._try_to_catch_up()
                time.sleep(seconds)

        threading.Thread(target=poll, daemon=True).start()

    @staticmethod
    def close(spark: SparkSession) -> None:
        """Stop automatic refreshes, leaving the session's views at their current versions."""
        followers.pop(spark, None)

    def _on_publication(self, store: Store) -> None:
        if store.root in self._roots:
            self._try_to_catch_up()

    def _try_to_catch_up(self) -> None:
        # A failed view refresh must not fail a job that has already committed.
        try:
            self._catch_up()
        except Exception:
            _log.exception("The views of %s stay on an earlier version", self._roots)

    def _catch_up(self) -> None:
        with self._lock:
            run_store, review_store = self._newest()
            if (run_store.version, review_store.version) == self._versions:
                return
            store_by_table = dict.fromkeys((RUNS, SNAPSHOTS, BODIES), run_store)
            store_by_table |= dict.fromkeys(REVIEW_STORE_TABLES, review_store)
            # File listing is slow for large tables, so reuse the scans of unchanged tables.
            for table, store in store_by_table.items():
                if self._scans.get(table, [None])[0] != store.locations(table):
                    self._scans[table] = store.locations(table), store.read_for_sql(
                        table
                    )
            tables = {table.name: df for table, (_, df) in self._scans.items()}
            tables[LEDGER.name] = read_effective_ledger(run_store, review_store)
            self.kinds = register_tables_and_views(tables, self._now, self._camel_case)
            self._versions = run_store.version, review_store.version

    def _newest(self) -> tuple[Store, Store]:
        """Return the latest versions of both stores as of a single point in time."""
        while True:
            run_store, review_store = (
                open_store(self._spark, root) for root in self._roots
            )
            if open_store(self._spark, run_store.root).version == run_store.version:
                return run_store, review_store
