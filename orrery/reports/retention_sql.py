"""Plain SQL implementations of the retention reports."""

from orrery.operators.states_sql import NOW
from orrery.reports.review_sql import DAYS_SINCE_IMPORT, RUN_METRICS

CUTOFF = "TIMESTAMP '2024-01-25 00:00:00'"
EXPIRED_RUNS = f"SELECT * FROM {RUN_METRICS} WHERE data_importacao < {CUTOFF}"
UNPROTECTED_EXPIRED_RUNS = (
    f"{EXPIRED_RUNS} AND status_avaliacao NOT IN ('EM_ANALISE', 'INTERESSE_CIENTIFICO')"
)

_RUN_AGE_COLUMNS = f"""
num_simulacao, data_simulacao, data_importacao, {DAYS_SINCE_IMPORT}, qtd_corpos_finais, status_avaliacao"""

EXPIRED_SIMULATIONS = f"""
SELECT num_simulacao, data_importacao, status_avaliacao,
       num_simulacao NOT IN (SELECT num_simulacao FROM ({UNPROTECTED_EXPIRED_RUNS})) AS protected
FROM ({EXPIRED_RUNS})
"""

RETENTION_PREVIEW = f"""
SELECT {_RUN_AGE_COLUMNS}, ratings AS qtd_avaliacoes, bodies AS qtd_corpos FROM ({EXPIRED_RUNS})
"""

RETENTION_PREVIEW_TOTALS = f"""
WITH periods AS (
    SELECT dias_retencao, {NOW} - to_days(dias_retencao) AS data_limite
    FROM unnest([3, 7, 14, 30]) AS days(dias_retencao)
)
SELECT dias_retencao, data_limite, count(num_simulacao) AS total_simulacoes,
       coalesce(sum(bodies), 0)::BIGINT AS total_corpos,
       coalesce(sum(ratings), 0)::BIGINT AS total_avaliacoes
FROM periods LEFT JOIN {RUN_METRICS} ON data_importacao < data_limite GROUP BY ALL
"""

RETENTION_PREVIEW_PROTECTED = f"""
SELECT count(*) AS total_simulacoes, count(iteracao_final) AS total_resultados,
       coalesce(sum(if(iteracao_final IS NULL OR bodies = 0, 1, bodies)), 0)::BIGINT AS total_corpos
FROM ({UNPROTECTED_EXPIRED_RUNS})
"""

OLDEST_IMPORTS = f"""
SELECT {_RUN_AGE_COLUMNS} FROM simulacoes_avaliadas ORDER BY data_importacao, num_simulacao LIMIT 10
"""

CLEANUP_HISTORY = """
SELECT *, date_diff('day', data_limite_remocao::DATE, DATE '2024-02-01')::INT AS dias_limite
FROM log_limpeza ORDER BY data_limpeza DESC, id_log DESC LIMIT 30
"""
