"""Plain SQL equivalents of the rating dry runs."""


def status_for_score_sql(score: str) -> str:
    return f"""CASE WHEN {score} IN (4, 5) THEN 'INTERESSE_CIENTIFICO'
                    WHEN {score} IN (2, 3) THEN 'EM_ANALISE'
                    WHEN {score} = 1 THEN 'SEM_INTERESSE' END"""


def accepted_requests_cte(reviewed_table: str = "simulacoes_avaliadas") -> str:
    return f"""
    accepted AS (
        SELECT DISTINCT id_pedido, num_simulacao, nota_interesse
        FROM pedidos SEMI JOIN {reviewed_table} USING (num_simulacao)
        WHERE operacao = 'AVALIAR' AND nota_interesse BETWEEN 1 AND 5 AND length(avaliador) <= 100
    ),
    new_ratings AS (
        SELECT *, (SELECT coalesce(max(id_avaliacao), 0) FROM status_avaliacoes)
                      + row_number() OVER (ORDER BY id_pedido) AS id_avaliacao,
               {status_for_score_sql("nota_interesse")} AS new_status
        FROM accepted
    ),
    all_ratings AS (SELECT * FROM new_ratings UNION ALL BY NAME SELECT * FROM status_avaliacoes)"""


RATE_SIMULATIONS = f"""
WITH {accepted_requests_cte()}
SELECT num_simulacao,
       coalesce(arg_max(new_status, id_pedido), any_value(status_avaliacao)) AS status_avaliacao,
       count(id_pedido) AS new_ratings, count(id_avaliacao) AS qtd_avaliacoes,
       max(id_avaliacao) AS last_rating_id
FROM simulacoes_avaliadas LEFT JOIN all_ratings USING (num_simulacao) GROUP BY num_simulacao
"""

RATING_REPLIES = f"""
WITH {accepted_requests_cte()}
SELECT DISTINCT id_pedido, p.num_simulacao, id_avaliacao,
       CASE WHEN id_avaliacao IS NOT NULL THEN NULL
            WHEN p.num_simulacao IS NULL OR avaliador IS NULL OR p.nota_interesse IS NULL
                THEN 'NULL_VALUE'
            WHEN length(avaliador) > 100 THEN 'TOO_LONG'
            WHEN p.nota_interesse NOT BETWEEN 1 AND 5 THEN 'OUT_OF_RANGE'
            ELSE 'NO_PARENT' END AS reason,
       'Simulação ' || p.num_simulacao || ' avaliada com sucesso. Status: ' || new_status
           AS resultado
FROM pedidos p LEFT JOIN new_ratings USING (id_pedido) WHERE operacao = 'AVALIAR'
"""

RATE_SIMULATIONS_TWO_WAY = """
WITH all_ratings AS (
    SELECT DISTINCT id_pedido, num_simulacao, nota_interesse,
           if(nota_interesse >= 4, 'INTERESSE_CIENTIFICO', 'EM_ANALISE') AS new_status
    FROM pedidos
    WHERE operacao = 'AVALIAR' AND coalesce(nota_interesse, 1) BETWEEN 1 AND 5
      AND length(avaliador) <= 100
    UNION ALL BY NAME SELECT * FROM status_avaliacoes
)
SELECT num_simulacao,
       coalesce(arg_max(new_status, id_pedido), any_value(status_avaliacao)) AS status_avaliacao,
       count(r.num_simulacao) AS num_avaliacoes, avg(nota_interesse) AS media_notas
FROM simulacoes_avaliadas LEFT JOIN all_ratings r USING (num_simulacao) GROUP BY num_simulacao
"""
