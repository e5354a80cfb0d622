"""Reference SQL for the final output of the streaming jobs, once all input is processed."""

from orrery.operators.states_sql import NOW
from orrery.plans.export_sql import export_outcome_ctes
from orrery.plans.loading_sql import VALIDATED_RECORDS_CTES
from orrery.plans.rating_sql import accepted_requests_cte

STREAM_LOAD_FEED = f"""
WITH {VALIDATED_RECORDS_CTES}
SELECT num_simulacao, num_iteracao, bool_or(tipo = 'RESULTADO') AS new_snapshot,
       count(*) FILTER (tipo = 'CORPO') AS new_bodies,
       sum(massa_corpo) FILTER (tipo = 'CORPO') AS new_mass
FROM accepted WHERE tipo <> 'SIMULACAO' GROUP BY ALL
"""

STREAM_EXPORT = f"""
WITH {export_outcome_ctes()},
closed AS (
    SELECT num_simulacao, n, if(num_simulacao < max(num_simulacao) OVER (), merit, NULL) AS result
    FROM verdicts
)
SELECT num_simulacao,
       CASE WHEN result IN ('TOO_FEW', 'EXPORTED') THEN 'SUCESSO'
            WHEN result = 'FAILED' THEN 'FALHA' ELSE 'PENDENTE' END AS status_exportacao,
       if(result IS NULL, NULL, {NOW}) AS data_ultima_tentativa,
       if(result IN ('FAILED', 'EXPORTED'), 1, 0) AS num_tentativas,
       if(status_exportacao = 'SUCESSO', n, NULL) AS qtd_corpos_finais,
       if(result = 'EXPORTED', n, 0) AS exported_bodies
FROM closed
"""

STREAM_RATINGS = f"""
WITH {accepted_requests_cte()}
SELECT num_simulacao, arg_max(new_status, id_pedido) AS status_avaliacao, count(*) AS new_ratings,
       avg(nota_interesse) AS mean_score, max(id_pedido) AS last_request
FROM new_ratings GROUP BY num_simulacao
"""
