"""Plain SQL equivalents of the refresh, reset-and-retry and repair dry runs."""

from orrery.plans.export_sql import run_row_count_sql, export_outcome_ctes
from orrery.reports.audits_sql import RECONCILE_STORES

REFRESH_STALE_COPIES = f"""
WITH {export_outcome_ctes()}
SELECT num_simulacao, finding, merit AS outcome, ultima_iteracao, n AS qtd_corpos_finais
FROM ({RECONCILE_STORES}) JOIN verdicts USING (num_simulacao)
WHERE finding IN ('INCOMPLETE', 'STALE', 'BODIES_DIFFER')
"""

RESET_AND_RETRY_EXPORTS = f"""
WITH {export_outcome_ctes()}
SELECT num_simulacao, l.status_exportacao AS previous_status,
       coalesce(merit, 'NOT_FOUND') AS outcome,
       CASE WHEN merit = 'NO_RESULTS' THEN 'PENDENTE'
            WHEN merit IN ('TOO_FEW', 'EXPORTED') THEN 'SUCESSO'
            ELSE 'FALHA' END AS status_exportacao,
       num_tentativas + if(merit IN ('FAILED', 'EXPORTED'), 1, 0) AS num_tentativas,
       if(merit = 'EXPORTED' AND data_importacao IS NULL, 'PENDENTE', status_avaliacao)
           AS status_avaliacao,
       if(merit = 'EXPORTED', n, {run_row_count_sql("corpos_finais", "l")}) AS copied_bodies,
       {run_row_count_sql("historico_exportacoes", "l")} + if(merit = 'EXPORTED', 1, 0) AS history_rows
FROM controle_exportacao l
LEFT JOIN verdicts USING (num_simulacao) LEFT JOIN simulacoes_avaliadas USING (num_simulacao)
WHERE l.status_exportacao = 'FALHA'
   OR num_simulacao IN (SELECT num_simulacao FROM pedidos WHERE operacao = 'EXPORTAR')
"""


def _validation_cte(
    table: str,
    row_id: str,
    rule: str,
    parent: str = "",
    foreign_key: str = "num_simulacao",
) -> str:
    parent_checks = f"""
        WHEN ({foreign_key}) NOT IN (SELECT ({foreign_key}) FROM {parent}) THEN 'ORPHAN'
        WHEN ({foreign_key}) IN (SELECT ({foreign_key}) FROM judged_{parent} WHERE reason IS NOT NULL)
            THEN 'CASCADE'"""
    return f"""judged_{table} AS (
        SELECT *, '{table}' AS table_name, {row_id} AS row_id,
               CASE WHEN NOT ({rule}) THEN 'RULE' {parent_checks if parent else ""} END AS reason
        FROM {table}
    )"""


_VALID_RUN_CONDITION = "least(qtd_corpos_inicial, num_interacoes, tempo_interacoes) > 0"
_VALID_BODY_CONDITION = "massa_corpo > 0 AND densidade_corpo > 0"
_VALID_REVIEW_CONDITION = """qtd_corpos_inicial >= 200 AND qtd_corpos_finais >= 3
    AND num_interacoes BETWEEN 100000 AND 500000 AND tempo_interacoes > 0"""
_REPAIR_SPECS = [
    ("simulacao", "num_simulacao", _VALID_RUN_CONDITION),
    ("resultados", "num_iteracao", "true", "simulacao"),
    (
        "corpos",
        "id_corpo",
        _VALID_BODY_CONDITION,
        "resultados",
        "num_simulacao, num_iteracao",
    ),
    ("controle_exportacao", "num_simulacao", "true", "simulacao"),
    ("simulacoes_avaliadas", "num_simulacao", _VALID_REVIEW_CONDITION),
    ("resultados_finais", "num_simulacao", "true", "simulacoes_avaliadas"),
    ("corpos_finais", "id_corpo", _VALID_BODY_CONDITION, "resultados_finais"),
    ("historico_exportacoes", "id_exportacao", "true", "simulacoes_avaliadas"),
    (
        "status_avaliacoes",
        "id_avaliacao",
        "nota_interesse BETWEEN 1 AND 5",
        "simulacoes_avaliadas",
    ),
]

REPAIR_STORES = f"""
WITH {", ".join(_validation_cte(*spec) for spec in _REPAIR_SPECS)}
SELECT DISTINCT table_name, num_simulacao, row_id, reason
FROM ({" UNION ALL BY NAME ".join(f"FROM judged_{table}" for table, *_ in _REPAIR_SPECS)})
WHERE reason IS NOT NULL
"""
