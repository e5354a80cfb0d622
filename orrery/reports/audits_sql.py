"""Reference SQL for the data quality audits."""

from orrery.model import INPUT_TABLES, REVIEW_STORE_TABLES, RUN_STORE_TABLES
from orrery.operators.states_sql import (
    SNAPSHOT_SIZES,
    final_state_ctes,
    normalized_name_sql,
)

_MEASURE_COLUMNS = "massa_corpo, pos_x, pos_y, vel_x, vel_y, densidade_corpo"

CHECK_RULES = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, #1 AS row_id, '{rule}' AS rule_name
        FROM {table} WHERE {violation_predicate}"""
    for table, rule, violation_predicate in (
        ("simulacao", "chk_qtd_corpos", "qtd_corpos_inicial <= 0"),
        ("simulacao", "chk_num_interacoes", "num_interacoes <= 0"),
        ("simulacao", "chk_tempo", "tempo_interacoes <= 0"),
        ("corpos", "chk_massa", "massa_corpo <= 0"),
        ("corpos", "chk_densidade", "densidade_corpo <= 0"),
        ("simulacoes_avaliadas", "chk_qtd_corpos_inicial", "qtd_corpos_inicial < 200"),
        ("simulacoes_avaliadas", "chk_qtd_corpos_finais", "qtd_corpos_finais < 3"),
        (
            "simulacoes_avaliadas",
            "chk_num_interacoes",
            "num_interacoes NOT BETWEEN 1e5 AND 5e5",
        ),
        ("simulacoes_avaliadas", "chk_tempo", "tempo_interacoes <= 0"),
        ("corpos_finais", "chk_massa_final", "massa_corpo <= 0"),
        ("corpos_finais", "chk_densidade_final", "densidade_corpo <= 0"),
        ("status_avaliacoes", "chk_nota", "nota_interesse NOT IN (1, 2, 3, 4, 5)"),
    )
)

DUPLICATE_KEYS = " UNION ALL ".join(
    f"""SELECT '{table.name}' AS table_name, concat_ws('/', {", ".join(table.key)}) AS row_key,
               count(*) AS copies
        FROM {table.name} GROUP BY row_key HAVING copies > 1"""
    for table in (*RUN_STORE_TABLES, *REVIEW_STORE_TABLES, *INPUT_TABLES)
)

ORPHAN_ROWS = " UNION ALL ".join(
    f"""SELECT '{child}' AS table_name, num_simulacao, {row_id} AS row_id
        FROM {child} ANTI JOIN {parent} USING ({join_keys})"""
    for child, row_id, parent, join_keys in (
        ("resultados", "num_iteracao", "simulacao", "num_simulacao"),
        ("corpos", "id_corpo", "resultados", "num_simulacao, num_iteracao"),
        ("controle_exportacao", "num_simulacao", "simulacao", "num_simulacao"),
        ("resultados_finais", "num_simulacao", "simulacoes_avaliadas", "num_simulacao"),
        ("corpos_finais", "id_corpo", "resultados_finais", "num_simulacao"),
        (
            "historico_exportacoes",
            "id_exportacao",
            "simulacoes_avaliadas",
            "num_simulacao",
        ),
        ("status_avaliacoes", "id_avaliacao", "simulacoes_avaliadas", "num_simulacao"),
    )
)

DUPLICATE_BODY_KEYS = f"""
SELECT min(id_corpo) AS first_id, max(id_corpo) AS last_id, num_simulacao, num_iteracao,
       arg_min(c.nome_corpo, id_corpo) AS nome_corpo, count(*) AS copies,
       count(DISTINCT ({_MEASURE_COLUMNS})) > 1 AS conflicting
FROM corpos c GROUP BY num_simulacao, num_iteracao, {normalized_name_sql("c.nome_corpo")} HAVING copies > 1
"""

RECONCILE_STORES = f"""
WITH {final_state_ctes()},
originals AS (SELECT num_simulacao, {_MEASURE_COLUMNS} FROM finals),
copies AS (SELECT num_simulacao, {_MEASURE_COLUMNS} FROM corpos_finais),
missing AS (
    SELECT num_simulacao, count(*) AS m FROM (FROM originals EXCEPT ALL FROM copies) GROUP BY 1
),
extra AS (
    SELECT num_simulacao, count(*) AS e FROM (FROM copies EXCEPT ALL FROM originals) GROUP BY 1
)
SELECT num_simulacao, ultima_iteracao AS source_iteration, num_iteracao AS copied_iteration,
       coalesce(m, 0) AS missing_bodies, coalesce(e, 0) AS extra_bodies,
       CASE WHEN num_simulacao NOT IN (SELECT num_simulacao FROM simulacao) THEN 'SOURCE_GONE'
            WHEN num_iteracao IS NULL THEN 'INCOMPLETE'
            WHEN ultima_iteracao IS DISTINCT FROM num_iteracao THEN 'STALE'
            WHEN m > 0 OR e > 0 THEN 'BODIES_DIFFER'
            WHEN status_exportacao IS DISTINCT FROM 'SUCESSO' THEN 'LEDGER_BEHIND'
            ELSE 'IN_SYNC' END AS finding
FROM simulacoes_avaliadas LEFT JOIN endings USING (num_simulacao)
LEFT JOIN resultados_finais USING (num_simulacao) LEFT JOIN missing USING (num_simulacao)
LEFT JOIN extra USING (num_simulacao) LEFT JOIN controle_exportacao USING (num_simulacao)
"""

RUN_COMPLETENESS = f"""
WITH steps AS (
    SELECT *, num_iteracao - lag(num_iteracao) OVER run AS gap, size > lag(size) OVER run AS rose
    FROM {SNAPSHOT_SIZES} WINDOW run AS (PARTITION BY num_simulacao ORDER BY num_iteracao)
)
SELECT num_simulacao, count(size) AS snapshots, max(gap) AS largest_gap,
       count(*) FILTER (size = 0) AS empty_snapshots, count(*) FILTER (rose) AS rises,
       coalesce(bool_or(num_iteracao >= num_interacoes), false) AS reached_plan
FROM simulacao LEFT JOIN steps USING (num_simulacao) GROUP BY num_simulacao
"""


def _column_profile_sql(table: str, column: str, data_type: str) -> str:
    string_expr = column if data_type == "string" else "NULL::VARCHAR"
    numeric_expr = column if data_type in ("int", "bigint", "double") else "NULL"
    return f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
           count(*) - count({column}) AS nulls, count(DISTINCT {column}) AS distinct_values,
           sum(length({string_expr}))::BIGINT AS characters,
           min({numeric_expr})::DOUBLE AS lowest, max({numeric_expr})::DOUBLE AS highest
    FROM {table}"""


COLUMN_PROFILE = " UNION ALL ".join(
    _column_profile_sql(table.name, *column)
    for table in (*RUN_STORE_TABLES, *REVIEW_STORE_TABLES)
    for column in table.types.items()
)
