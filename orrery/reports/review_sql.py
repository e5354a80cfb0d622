"""Plain SQL implementations of the review reports."""

from orrery.reports.ledger_sql import rounded_quotient_sql

RUN_METRICS = """(
    SELECT a.*, num_iteracao AS iteracao_final, tempo_execucao, b.*, r.*
    FROM simulacoes_avaliadas a LEFT JOIN resultados_finais USING (num_simulacao),
    LATERAL (SELECT count(*) AS bodies, avg(massa_corpo) AS mean_mass, sum(massa_corpo) AS mass
             FROM corpos_finais c WHERE c.num_simulacao = a.num_simulacao) b,
    LATERAL (SELECT count(*) AS ratings, avg(nota_interesse) AS mean_score,
                    max(nota_interesse) AS best, min(nota_interesse) AS worst
             FROM status_avaliacoes s WHERE s.num_simulacao = a.num_simulacao) r
)"""

_SIZE_COLUMNS = "qtd_corpos_inicial, qtd_corpos_finais, num_interacoes"
_SHORT_HEADER_COLUMNS = (
    f"num_simulacao, data_simulacao, data_importacao, {_SIZE_COLUMNS}, status_avaliacao"
)
_HEADER_COLUMNS = f"""
num_simulacao, data_simulacao, data_importacao, {_SIZE_COLUMNS}, tempo_interacoes, status_avaliacao"""

EVALUATED_SIMULATIONS = f"SELECT {_SHORT_HEADER_COLUMNS} FROM simulacoes_avaliadas"

EVALUATED_OVERVIEW = f"""
SELECT {_HEADER_COLUMNS}, iteracao_final, tempo_execucao, bodies AS qtd_corpos_registrados,
       mean_score AS media_avaliacao, ratings AS qtd_avaliacoes
FROM {RUN_METRICS}
"""

SIMULATION_STATISTICS = f"""
SELECT {_SHORT_HEADER_COLUMNS}, iteracao_final, bodies AS qtd_corpos_registrados,
       mean_mass AS massa_media_corpos, mass AS massa_total_sistema,
       mean_score AS media_avaliacoes, ratings AS total_avaliacoes
FROM {RUN_METRICS}
"""

RATING_STATISTICS = f"""
SELECT num_simulacao, data_importacao, {_SIZE_COLUMNS}, tempo_interacoes, status_avaliacao,
       ratings AS num_avaliacoes, mean_score AS media_notas, best AS melhor_nota, worst AS pior_nota
FROM {RUN_METRICS}
"""

SIMULATIONS_WITH_STATUS = """
SELECT * FROM simulacoes_avaliadas WHERE status_avaliacao IN ('PENDENTE', 'INTERESSE_CIENTIFICO')
"""

SCIENTIFIC_INTEREST = f"""
SELECT {_HEADER_COLUMNS}, mean_score AS media_avaliacao FROM {RUN_METRICS}
WHERE status_avaliacao = 'INTERESSE_CIENTIFICO' AND mean_score >= 3
"""

DAYS_SINCE_IMPORT = "date_diff('day', data_importacao::DATE, DATE '2024-02-01')::INT AS dias_desde_importacao"

PENDING_REVIEW = f"""
SELECT {_HEADER_COLUMNS}, iteracao_final, bodies AS qtd_corpos_registrados, {DAYS_SINCE_IMPORT} FROM {RUN_METRICS}
WHERE status_avaliacao = 'PENDENTE' AND iteracao_final IS NOT NULL
"""

REVIEW_STATUS_SUMMARY = f"""
SELECT status_avaliacao, count(*) AS quantidade,
       ({rounded_quotient_sql("sum(qtd_corpos_finais)", "count(*)")})::DECIMAL(22, 2) AS media_corpos,
       min(data_importacao) AS mais_antiga, max(data_importacao) AS mais_recente
FROM simulacoes_avaliadas GROUP BY status_avaliacao
"""

TOP_BY_FINAL_BODIES = """
SELECT num_simulacao, qtd_corpos_finais, num_interacoes, status_avaliacao, data_importacao
FROM simulacoes_avaliadas ORDER BY 2 DESC, 1 LIMIT 10
"""
