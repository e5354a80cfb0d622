"""The results of the multi-stage dry runs, in plain SQL."""

from orrery.operators.states_sql import NOW
from orrery.plans.export_sql import (
    EXPORT_FINAL_BODIES,
    EXPORT_HEADERS,
    export_outcome_ctes,
)
from orrery.plans.loading_sql import VALIDATED_RECORDS_CTES, LOAD_SIMULATIONS
from orrery.plans.rating_sql import accepted_requests_cte
from orrery.reports.retention_sql import CUTOFF

LOAD_AND_EXPORT_PENDING = f"""
WITH {VALIDATED_RECORDS_CTES},
all_snapshots AS (FROM resultados UNION ALL SELECT num_simulacao, num_iteracao FROM opened),
all_bodies AS (FROM corpos UNION ALL BY NAME FROM accepted WHERE tipo = 'CORPO'),
{export_outcome_ctes("all_snapshots", "all_bodies")}
SELECT num_simulacao, ultima_iteracao, coalesce(n, 0) AS qtd_corpos_finais, outcome
FROM verdicts LEFT JOIN controle_exportacao USING (num_simulacao)
WHERE coalesce(status_exportacao, 'PENDENTE') = 'PENDENTE'
"""

NIGHTLY_CYCLE = f"""
WITH reviewed AS ({EXPORT_HEADERS}), copies AS ({EXPORT_FINAL_BODIES}),
{accepted_requests_cte("reviewed")}
SELECT h.num_simulacao, data_importacao,
       coalesce(arg_max(new_status, id_pedido), any_value(status_avaliacao)) AS status_avaliacao,
       (SELECT count(*) FROM copies c WHERE c.num_simulacao = h.num_simulacao)
           AS qtd_corpos_registrados,
       count(id_avaliacao) AS qtd_avaliacoes, avg(nota_interesse) AS media_avaliacao
FROM reviewed h LEFT JOIN all_ratings USING (num_simulacao)
WHERE data_importacao >= {CUTOFF} GROUP BY h.num_simulacao, data_importacao
"""


def _next_ids_sql(table: str, key: str, source_id: str, relation: str) -> str:
    return f"""
    SELECT '{table}' AS table_name, {source_id} AS source_id,
           (SELECT coalesce(max({key}), 0) FROM {table})
               + row_number() OVER (ORDER BY {source_id}) AS new_id
    FROM {relation}"""


FRESH_IDS_AFTER_REMOVAL = f"""
WITH {export_outcome_ctes()},
copied AS (
    SELECT num_simulacao FROM exported
    ANTI JOIN (FROM pedidos WHERE operacao = 'EXCLUIR') USING (num_simulacao)
    WHERE num_simulacao < (SELECT max(num_simulacao) FROM simulacao)
),
in_review AS (
    FROM copied UNION SELECT num_simulacao FROM simulacoes_avaliadas WHERE data_importacao >= {NOW}
),
{accepted_requests_cte("in_review")}
{_next_ids_sql("historico_exportacoes", "id_exportacao", "num_simulacao", "copied")}
UNION ALL {_next_ids_sql("status_avaliacoes", "id_avaliacao", "id_pedido", "accepted")}
UNION ALL SELECT 'simulacao', id_carga, num_simulacao FROM ({LOAD_SIMULATIONS})
"""
