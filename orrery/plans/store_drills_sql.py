"""Reference SQL for the store drills. Range and byte bounds have no SQL equivalent."""

from orrery.model import REVIEW_DATA_TABLES
from orrery.operators.states_sql import SPEED
from orrery.plans.loading_sql import VALIDATED_RECORDS_CTES
from orrery.reports.retention_sql import EXPIRED_RUNS

_LOADED_CTES = f"""{VALIDATED_RECORDS_CTES},
snapshots AS (
    SELECT *, false AS is_new FROM resultados
    UNION ALL SELECT num_simulacao, num_iteracao, true FROM accepted WHERE tipo = 'RESULTADO'
),
bodies AS (
    SELECT *, false AS is_new FROM corpos
    UNION ALL BY NAME
    SELECT num_simulacao, num_iteracao, massa_corpo, densidade_corpo, vel_x, vel_y, true AS is_new
    FROM accepted WHERE tipo = 'CORPO'
)"""

MAINTAIN_RUN_SUMMARY = f"""
WITH {_LOADED_CTES},
phases(step, phase) AS (VALUES (0, 'initial'), (1, 'loaded'), (2, 'deleted'), (3, 'repaired')),
runs AS (
    SELECT step, phase, r.num_simulacao,
           count(DISTINCT num_iteracao) AS snapshots, max(num_iteracao) AS ultima_iteracao
    FROM phases CROSS JOIN simulacao r
    LEFT JOIN snapshots s ON s.num_simulacao = r.num_simulacao AND step >= s.is_new::INT
    WHERE (step < 2 OR r.num_simulacao NOT IN (
              SELECT num_simulacao FROM pedidos
              WHERE operacao = 'EXCLUIR' AND num_simulacao IS NOT NULL))
      AND (step < 3 OR least(qtd_corpos_inicial, num_interacoes, tempo_interacoes) > 0)
    GROUP BY ALL
),
judged_bodies AS (SELECT *, massa_corpo <= 0 OR densidade_corpo <= 0 AS invalid FROM bodies)
SELECT phase, r.num_simulacao, snapshots, ultima_iteracao,
       count(invalid) FILTER (step < 3 OR NOT invalid) AS qtd_corpos_finais,
       count(*) FILTER (step < 3 AND invalid) AS invalid_bodies
FROM runs r LEFT JOIN judged_bodies b
  ON b.num_simulacao = r.num_simulacao AND num_iteracao = ultima_iteracao AND step >= is_new::INT
GROUP BY ALL
"""


def _view_values_sql(phase: str, row_filter: str, reviewed_table: str) -> str:
    return f"""SELECT '{phase}' AS phase, * FROM (
    SELECT 'vw_corpos_completo' AS view_name, num_simulacao, count(*)::DOUBLE AS value
    FROM (FROM bodies WHERE {row_filter}) SEMI JOIN simulacao USING (num_simulacao)
    SEMI JOIN (FROM snapshots WHERE {row_filter}) USING (num_simulacao, num_iteracao) GROUP BY ALL
    UNION ALL SELECT 'vw_estatisticas_simulacao', num_simulacao, max(num_iteracao)
    FROM simulacao LEFT JOIN (FROM snapshots WHERE {row_filter}) USING (num_simulacao) GROUP BY ALL
    UNION ALL SELECT 'vw_simulacoes_completas', num_simulacao, count(id_avaliacao)
    FROM {reviewed_table} LEFT JOIN status_avaliacoes USING (num_simulacao) GROUP BY ALL
    UNION ALL SELECT 'vw_simulacoes_interesse_cientifico', num_simulacao, avg(nota_interesse)
    FROM {reviewed_table} JOIN status_avaliacoes USING (num_simulacao)
    WHERE status_avaliacao = 'INTERESSE_CIENTIFICO' GROUP BY ALL HAVING avg(nota_interesse) >= 3
    UNION ALL SELECT 'vw_simulacoes_pendentes', num_simulacao, count(id_corpo)
    FROM {reviewed_table} SEMI JOIN resultados_finais USING (num_simulacao)
    LEFT JOIN corpos_finais USING (num_simulacao) WHERE status_avaliacao = 'PENDENTE' GROUP BY ALL
)"""


LIVE_VIEWS = f"""
WITH {_LOADED_CTES},
kept AS (FROM simulacoes_avaliadas ANTI JOIN ({EXPIRED_RUNS}) USING (num_simulacao))
{_view_values_sql("published", "NOT is_new", "simulacoes_avaliadas")}
UNION ALL {_view_values_sql("loaded", "true", "simulacoes_avaliadas")}
UNION ALL {_view_values_sql("purged", "true", "kept")}
"""

BUCKET_RUN_STORE = f"""
WITH {_LOADED_CTES}
SELECT num_simulacao, num_iteracao, data_simulacao, count(*) AS bodies, max({SPEED}) AS top_speed
FROM bodies SEMI JOIN snapshots USING (num_simulacao, num_iteracao)
JOIN simulacao USING (num_simulacao) GROUP BY ALL
"""

ROWS_PER_RUN_AFTER_LOADS = f"""
WITH {_LOADED_CTES}
SELECT num_simulacao, count(snapshot) AS snapshots, count(body) AS bodies,
       count(*) FILTER (snapshot) AS new_snapshots, count(*) FILTER (body) AS new_bodies
FROM (SELECT num_simulacao, is_new AS snapshot FROM snapshots
      UNION ALL BY NAME SELECT num_simulacao, is_new AS body FROM bodies)
GROUP BY ALL
"""

ROWS_AROUND_A_CLEAN_UP = " UNION ALL ".join(
    f"""SELECT '{table.name}' AS table_name, count(gone) AS rows_removed,
               count(*) AS earlier_reader_rows, count(*) - count(gone) AS rows_left,
               rows_left AS rows_on_disk
        FROM {table.name}
        LEFT JOIN (SELECT num_simulacao, true AS gone FROM ({EXPIRED_RUNS})) USING (num_simulacao)"""
    for table in REVIEW_DATA_TABLES
)
