"""Plain SQL equivalents of the load dry runs."""

VALIDATED_RECORDS_CTES = """
calls AS (
    SELECT DISTINCT *, [massa_corpo, pos_x, pos_y, vel_x, vel_y, densidade_corpo] AS measures
    FROM carga
),
opened AS (
    SELECT num_simulacao, num_iteracao, min(id_carga) AS opened_by
    FROM calls SEMI JOIN simulacao USING (num_simulacao)
               ANTI JOIN resultados USING (num_simulacao, num_iteracao)
    WHERE tipo = 'RESULTADO' AND num_iteracao IS NOT NULL GROUP BY ALL
),
judged AS (
    SELECT c.*, CASE tipo
        WHEN 'SIMULACAO' THEN CASE
            WHEN data_simulacao IS NULL OR qtd_corpos_inicial IS NULL OR num_interacoes IS NULL
                 OR tempo_interacoes IS NULL THEN 'NULL_VALUE'
            WHEN length(data_simulacao) > 50 THEN 'TOO_LONG'
            WHEN least(qtd_corpos_inicial, num_interacoes, tempo_interacoes) <= 0
                THEN 'NOT_POSITIVE' END
        WHEN 'RESULTADO' THEN CASE
            WHEN c.num_simulacao IS NULL OR c.num_iteracao IS NULL THEN 'NULL_VALUE'
            WHEN c.num_simulacao NOT IN (SELECT num_simulacao FROM simulacao) THEN 'NO_PARENT'
            WHEN id_carga IS DISTINCT FROM opened_by THEN 'DUPLICATE_KEY' END
        WHEN 'CORPO' THEN CASE
            WHEN c.num_simulacao IS NULL OR c.num_iteracao IS NULL OR nome_corpo IS NULL
                 OR list_count(measures) < 6 THEN 'NULL_VALUE'
            WHEN list_bool_or([NOT isfinite(m) FOR m IN measures]) THEN 'NOT_FINITE'
            WHEN length(nome_corpo) > 100 THEN 'TOO_LONG'
            WHEN massa_corpo <= 0 OR densidade_corpo <= 0 THEN 'NOT_POSITIVE'
            WHEN stored IS NULL AND NOT coalesce(opened_by < id_carga, false) THEN 'NO_PARENT' END
        ELSE 'UNKNOWN_TYPE' END AS reason
    FROM calls c
    LEFT JOIN opened USING (num_simulacao, num_iteracao)
    LEFT JOIN (SELECT DISTINCT *, true AS stored FROM resultados)
        USING (num_simulacao, num_iteracao)
),
accepted AS (SELECT * FROM judged WHERE reason IS NULL)"""

LOAD_FEED = f"""
WITH {VALIDATED_RECORDS_CTES}
SELECT id_carga, tipo, reason FROM judged WHERE reason IS NOT NULL
"""

LOAD_SIMULATIONS = f"""
WITH {VALIDATED_RECORDS_CTES}
SELECT id_carga,
       (SELECT coalesce(max(num_simulacao), 0) FROM simulacao)
           + row_number() OVER (ORDER BY id_carga) AS num_simulacao,
       data_simulacao, qtd_corpos_inicial, num_interacoes, tempo_interacoes
FROM accepted WHERE tipo = 'SIMULACAO'
"""

LOAD_RESULTS = f"""
WITH {VALIDATED_RECORDS_CTES}
SELECT num_simulacao, num_iteracao, id_carga FROM accepted WHERE tipo = 'RESULTADO'
UNION ALL SELECT num_simulacao, num_iteracao, NULL FROM resultados
"""

LOAD_BODIES = f"""
WITH {VALIDATED_RECORDS_CTES}
SELECT id_carga,
       (SELECT coalesce(max(id_corpo), 0) FROM corpos)
           + row_number() OVER (ORDER BY id_carga) AS id_corpo,
       num_simulacao, num_iteracao, nome_corpo,
       massa_corpo, pos_x, pos_y, vel_x, vel_y, densidade_corpo
FROM accepted WHERE tipo = 'CORPO'
"""
