"""Trajectories and mergers in plain SQL."""

from orrery.operators.states_sql import DISTANCE, SPEED, STATES_CTE
from orrery.physics.encounters_sql import SEPARATION

TRAJECTORY_SUMMARY = f"""
WITH {STATES_CTE},
steps AS (
    SELECT *, sqrt((pos_x - lag(pos_x) OVER life) ^ 2 + (pos_y - lag(pos_y) OVER life) ^ 2) AS step
    FROM states WINDOW life AS (PARTITION BY num_simulacao, body ORDER BY num_iteracao)
),
ends AS (SELECT num_simulacao, max(num_iteracao) AS run_end FROM resultados GROUP BY ALL)
SELECT arg_min(id_corpo, num_iteracao) AS first_id, num_simulacao,
       arg_min(nome_corpo, num_iteracao) AS nome_corpo, count(*) AS states,
       min(num_iteracao) AS first_iteration, max(num_iteracao) AS last_iteration,
       coalesce(sum(step), 0) AS path_length, max({DISTANCE}) AS max_distance,
       max({SPEED}) AS max_speed,
       arg_max(massa_corpo, num_iteracao) / arg_min(massa_corpo, num_iteracao) AS mass_ratio,
       coalesce(bool_or(num_iteracao = run_end), false) AS survived
FROM steps LEFT JOIN ends USING (num_simulacao) GROUP BY num_simulacao, body
"""

MERGER_LINEAGE = f"""
WITH RECURSIVE {STATES_CTE},
sightings AS MATERIALIZED (
    SELECT *, min(id_corpo) OVER life AS body_id, max(num_iteracao) OVER life AS last_iteration,
           max(num_iteracao) OVER (PARTITION BY num_simulacao) AS run_end
    FROM states WINDOW life AS (PARTITION BY num_simulacao, body)
),
lives AS (SELECT * FROM sightings WHERE num_iteracao = last_iteration),
absorbers AS MATERIALIZED (
    SELECT a.body_id, first(b.body_id ORDER BY {SEPARATION}, b.body_id) AS absorbed_by
    FROM lives a JOIN sightings b USING (num_simulacao, num_iteracao)
    WHERE b.last_iteration > a.last_iteration AND {SEPARATION} <= 2e10 GROUP BY a.body_id
),
chains(body_id, root_id, mergers) AS (
    SELECT body_id, body_id, 0 FROM lives
    UNION ALL
    SELECT c.body_id, absorbed_by, mergers + 1 FROM chains c JOIN absorbers a ON a.body_id = root_id
)
SELECT l.body_id, l.num_simulacao, l.last_iteration, absorbed_by, root_id, mergers,
       r.last_iteration = r.run_end AS root_survives
FROM lives l JOIN chains USING (body_id) LEFT JOIN absorbers USING (body_id)
JOIN lives r ON r.body_id = root_id
WHERE root_id NOT IN (SELECT body_id FROM absorbers)
"""
