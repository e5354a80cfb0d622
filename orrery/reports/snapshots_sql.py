"""Plain SQL implementations of the snapshot reports."""

from orrery.model import REVIEW_DATA_TABLES, RUN_STORE_TABLES
from orrery.operators.states_sql import (
    DISTANCE,
    SNAPSHOT_SIZES,
    SPEED,
    final_state_ctes,
    normalized_name_sql,
)

_MOTION_COLUMNS = f"{DISTANCE} AS distancia_origem, {SPEED} AS velocidade_total"
_LOOKUP_REQUESTS_CTE = "asked AS (SELECT * FROM pedidos WHERE operacao = 'CONSULTAR')"

BODIES_AT_ITERATION = f"""
WITH {_LOOKUP_REQUESTS_CTE} SELECT *, {_MOTION_COLUMNS} FROM corpos SEMI JOIN asked USING (num_simulacao, num_iteracao)
"""

BODY_TRAJECTORY = f"""
WITH {_LOOKUP_REQUESTS_CTE}
SELECT id_corpo, num_simulacao, num_iteracao, nome_corpo, pos_x, pos_y,
       {DISTANCE} AS distancia_origem
FROM corpos c SEMI JOIN asked a
  ON a.num_simulacao = c.num_simulacao AND {normalized_name_sql("a.nome_corpo")} = {normalized_name_sql("c.nome_corpo")}
"""

LOOKUP_SIMULATION = f"""
WITH {_LOOKUP_REQUESTS_CTE}, wanted AS (SELECT DISTINCT num_simulacao FROM asked WHERE num_simulacao IS NOT NULL)
""" + " UNION ALL ".join(
    f"""SELECT num_simulacao, '{table.name}' AS table_name, count(t.num_simulacao) AS row_count
        FROM wanted LEFT JOIN {table.name} t USING (num_simulacao) GROUP BY 1"""
    for table in (*RUN_STORE_TABLES, *REVIEW_DATA_TABLES)
)

SIMULATION_HISTORY = (
    "SELECT * FROM corpos SEMI JOIN resultados USING (num_simulacao, num_iteracao)"
)

BODIES_ENRICHED = f"""
SELECT b.*, data_simulacao, {_MOTION_COLUMNS}
FROM ({SIMULATION_HISTORY}) b JOIN simulacao USING (num_simulacao)
"""

FINAL_BODIES = f"WITH {final_state_ctes()} SELECT *, {_MOTION_COLUMNS} FROM finals"

FINAL_BODY_COUNT = f"""
WITH {final_state_ctes()}
SELECT num_simulacao, data_simulacao, ultima_iteracao, n AS qtd_corpos_finais
FROM simulacao JOIN endings USING (num_simulacao)
"""

SIMULATION_OVERVIEW = """
SELECT simulacao.*, count(num_iteracao) AS qtd_resultados_gerados,
       min(num_iteracao) AS primeira_iteracao, max(num_iteracao) AS ultima_iteracao
FROM simulacao LEFT JOIN resultados USING (num_simulacao) GROUP BY ALL
"""

RESULT_COUNT = f"""
SELECT num_simulacao, data_simulacao, qtd_resultados_gerados AS qtd_resultados
FROM ({SIMULATION_OVERVIEW})
"""

SIMULATION_INVENTORY = f"""
WITH {final_state_ctes()}
SELECT num_simulacao, data_simulacao, qtd_corpos_inicial, num_interacoes,
       qtd_resultados_gerados AS qtd_resultados, coalesce(n, 0) AS qtd_corpos_finais
FROM ({SIMULATION_OVERVIEW}) LEFT JOIN endings USING (num_simulacao)
"""

BODIES_PER_ITERATION = f"""
SELECT num_simulacao, num_iteracao, data_simulacao, size AS qtd_corpos
FROM {SNAPSHOT_SIZES} JOIN simulacao USING (num_simulacao)
"""

NAME_SPELLINGS = f"""
SELECT nome_corpo, count(*) AS states,
       first_value(nome_corpo) OVER (alike ORDER BY count(*) DESC, nome_corpo) AS usual_spelling,
       count(*) OVER alike AS spellings
FROM corpos GROUP BY nome_corpo WINDOW alike AS (PARTITION BY {normalized_name_sql("nome_corpo")})
"""
