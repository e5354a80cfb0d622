"""Reference SQL for close encounters and body groups, using brute-force pairwise comparison."""

from orrery.operators.states_sql import STATES_CTE

SEPARATION = "sqrt((a.pos_x - b.pos_x) ^ 2 + (a.pos_y - b.pos_y) ^ 2)"

CLOSE_ENCOUNTERS = f"""
WITH {STATES_CTE},
spheres AS (
    SELECT *, if(densidade_corpo > 0, cbrt(3 * massa_corpo / (4 * pi() * densidade_corpo)), NULL)
                  AS radius
    FROM states
)
SELECT a.id_corpo AS id_a, b.id_corpo AS id_b, num_simulacao, num_iteracao,
       {SEPARATION} AS distance, distance <= a.radius + b.radius AS touching
FROM spheres a JOIN spheres b USING (num_simulacao, num_iteracao)
WHERE a.id_corpo < b.id_corpo AND distance <= 1e9
"""

BODY_GROUPS = f"""
WITH RECURSIVE {STATES_CTE},
links AS MATERIALIZED (
    SELECT a.id_corpo AS id, b.id_corpo AS other
    FROM states a JOIN states b USING (num_simulacao, num_iteracao) WHERE {SEPARATION} <= 5e9
),
reached(id, origin) AS (
    SELECT id, id FROM links GROUP BY id HAVING id = min(other)
    UNION SELECT other, origin FROM reached JOIN links USING (id) WHERE other > origin
)
SELECT id_corpo, num_simulacao, num_iteracao, min(origin) AS group_id,
       count(*) OVER (PARTITION BY group_id) AS group_size
FROM states JOIN reached ON id = id_corpo GROUP BY id_corpo, num_simulacao, num_iteracao
"""
