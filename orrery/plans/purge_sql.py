"""Plain SQL equivalents of the purge dry runs."""

from orrery.reports.retention_sql import CUTOFF, EXPIRED_RUNS, UNPROTECTED_EXPIRED_RUNS

_ALL_ROWS_CTE = """
all_rows AS (
    SELECT num_simulacao, 1 AS header FROM simulacoes_avaliadas
    UNION ALL BY NAME SELECT num_simulacao, 1 AS result FROM resultados_finais
    UNION ALL BY NAME SELECT num_simulacao, 1 AS body FROM corpos_finais
    UNION ALL BY NAME SELECT num_simulacao, 1 AS rating FROM status_avaliacoes
    UNION ALL BY NAME SELECT num_simulacao, 1 AS event FROM historico_exportacoes
)"""

PURGE_EXPIRED = f"""
WITH {_ALL_ROWS_CTE}
SELECT count(header) AS simulacoes_removidas, count(result) AS resultados_removidos,
       count(body) AS corpos_removidos, count(rating) AS avaliacoes_removidas,
       count(event) AS historicos_removidos, {CUTOFF} AS data_limite,
       (SELECT count(*) FROM simulacoes_avaliadas) - count(header) AS runs_left,
       (SELECT coalesce(max(id_log), 0) + 1 FROM log_limpeza) AS id_log,
       if(count(header) = 0, 'Nenhuma simulação antiga encontrada para remoção',
          'Limpeza executada com sucesso. Removidos: ' || printf(
              '%d simulações, %d resultados, %d corpos, %d avaliações, %d históricos',
              count(header), count(result), count(body), count(rating), count(event)))
           AS observacoes
FROM all_rows SEMI JOIN ({EXPIRED_RUNS}) USING (num_simulacao)
"""

PURGE_EXPIRED_PROTECTED = f"""
WITH {_ALL_ROWS_CTE}
SELECT num_simulacao, count(header) AS headers, count(result) AS results, count(body) AS bodies,
       count(rating) AS ratings, count(event) AS history_rows
FROM all_rows ANTI JOIN ({UNPROTECTED_EXPIRED_RUNS}) USING (num_simulacao) GROUP BY ALL
"""
