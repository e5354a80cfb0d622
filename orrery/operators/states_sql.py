"""Common table expressions in DuckDB's dialect, shared by the ``_sql`` modules.

Each ``_sql`` module is a plain SQL reference implementation of its sibling module, using default
parameters and ignoring scalability. The tests compare the Spark results against them.
"""

NOW = "TIMESTAMP '2024-02-01 00:00:00'"


def normalized_name_sql(column: str) -> str:
    return f"lower(strip_accents(nfc_normalize({column})))"


RUN_DATE = r"""
CASE WHEN regexp_full_match(data_simulacao, '\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?')
      AND NOT starts_with(data_simulacao, '0000')
     THEN try_cast(data_simulacao AS TIMESTAMP) END
"""

KINETIC_ENERGY = "0.5 * massa_corpo * (vel_x * vel_x + vel_y * vel_y)"
ANGULAR_MOMENTUM = "massa_corpo * (pos_x * vel_y - pos_y * vel_x)"
DISTANCE = "sqrt(pos_x * pos_x + pos_y * pos_y)"
SPEED = "sqrt(vel_x * vel_x + vel_y * vel_y)"


def final_state_ctes(snapshots: str = "resultados", bodies: str = "corpos") -> str:
    """Build the CTEs ``finals`` (bodies in final snapshots) and ``endings`` (one row per recorded run)."""
    return f"""
    last_snapshots AS (
        SELECT num_simulacao, max(num_iteracao) AS num_iteracao FROM {snapshots} GROUP BY ALL
    ),
    finals AS (SELECT * FROM {bodies} SEMI JOIN last_snapshots USING (num_simulacao, num_iteracao)),
    endings AS (
        SELECT num_simulacao, l.num_iteracao AS ultima_iteracao, count(f.massa_corpo) AS n,
               bool_or(massa_corpo <= 0 OR densidade_corpo <= 0) AS unsound
        FROM last_snapshots l LEFT JOIN finals f USING (num_simulacao) GROUP BY ALL
    )"""


SNAPSHOT_SIZES = """(
    SELECT num_simulacao, num_iteracao, coalesce(n, 0) AS size FROM resultados
    LEFT JOIN (SELECT num_simulacao, num_iteracao, count(*) AS n FROM corpos GROUP BY ALL)
        USING (num_simulacao, num_iteracao)
)"""

STATES_CTE = f"""
states AS (
    SELECT *, {normalized_name_sql("nome_corpo")} AS body FROM corpos WHERE massa_corpo > 0
    QUALIFY id_corpo = max(id_corpo) OVER (PARTITION BY num_simulacao, num_iteracao, body)
)"""
