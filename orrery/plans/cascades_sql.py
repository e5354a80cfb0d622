"""The results of the delete and renumber dry runs, in plain SQL."""

_ALL_ROWS_CTE = """
all_rows(table_name, num_simulacao) AS (
    SELECT 'simulacao', num_simulacao FROM simulacao
    UNION ALL SELECT 'resultados', num_simulacao FROM resultados
    UNION ALL SELECT 'corpos', num_simulacao FROM corpos
    UNION ALL SELECT 'controle_exportacao', num_simulacao FROM controle_exportacao
)"""

CASCADE_DELETE_RUNS = f"""
WITH {_ALL_ROWS_CTE},
doomed AS (
    SELECT DISTINCT num_simulacao, true AS deleted
    FROM pedidos SEMI JOIN simulacao USING (num_simulacao) WHERE operacao = 'EXCLUIR'
)
SELECT table_name, count(deleted) AS rows_deleted,
       count(num_simulacao) FILTER (deleted IS NULL) AS rows_left,
       count(DISTINCT num_simulacao) FILTER (deleted IS NULL) AS runs_left
FROM unnest(['simulacao', 'resultados', 'corpos', 'controle_exportacao']) AS names(table_name)
LEFT JOIN all_rows USING (table_name) LEFT JOIN doomed USING (num_simulacao) GROUP BY table_name
"""

CASCADE_RENUMBER_RUNS = f"""
WITH {_ALL_ROWS_CTE},
pairs AS (
    SELECT DISTINCT num_simulacao AS old_number, novo_num_simulacao AS new_number FROM pedidos
    WHERE operacao = 'RENUMERAR' AND num_simulacao IS NOT NULL AND novo_num_simulacao IS NOT NULL
),
uncontested AS (
    SELECT * FROM pairs
    QUALIFY count(*) OVER (PARTITION BY old_number) = 1
        AND count(*) OVER (PARTITION BY new_number) = 1
),
applied AS (
    SELECT * FROM uncontested
    WHERE old_number IN (SELECT num_simulacao FROM simulacao)
      AND new_number NOT IN (SELECT num_simulacao FROM all_rows)
)
SELECT coalesce(new_number, r.num_simulacao) AS num_simulacao, old_number,
       count(*) FILTER (table_name = 'simulacao') AS headers,
       count(*) FILTER (table_name = 'resultados') AS snapshots,
       count(*) FILTER (table_name = 'corpos') AS bodies,
       count(*) FILTER (table_name = 'controle_exportacao') AS ledger_rows
FROM all_rows r LEFT JOIN applied ON r.num_simulacao = old_number GROUP BY 1, 2
"""
