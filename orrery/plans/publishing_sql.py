"""Plain SQL equivalent of the setup dry run."""

from orrery.model import REVIEW_STORE_TABLES, RUN_STORE_TABLES
from orrery.reports import review_sql, snapshots_sql

_OBJECTS = (
    *(
        (table.name, "table", f"FROM {table.name}")
        for table in (*RUN_STORE_TABLES, *REVIEW_STORE_TABLES)
    ),
    ("vw_corpos_completo", "view", snapshots_sql.BODIES_ENRICHED),
    ("vw_estatisticas_simulacao", "view", snapshots_sql.SIMULATION_OVERVIEW),
    ("vw_simulacoes_completas", "view", review_sql.EVALUATED_OVERVIEW),
    ("vw_simulacoes_interesse_cientifico", "view", review_sql.SCIENTIFIC_INTEREST),
    ("vw_simulacoes_pendentes", "view", review_sql.PENDING_REVIEW),
)

PUBLISH_STORES = " UNION ALL ".join(
    f"SELECT '{name}' AS object_name, '{kind}' AS kind, count(*) AS row_count FROM ({query})"
    for name, kind, query in _OBJECTS
)
