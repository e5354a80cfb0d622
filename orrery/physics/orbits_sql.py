"""Reference SQL for the energies and orbits of exported bodies."""

from orrery.operators.states_sql import KINETIC_ENERGY, normalized_name_sql
from orrery.physics.encounters_sql import SEPARATION

_BODIES_CTE = f"""
bodies AS (
    SELECT *, {KINETIC_ENERGY} AS kinetic FROM corpos_finais WHERE massa_corpo > 0
    QUALIFY id_corpo = max(id_corpo) OVER (PARTITION BY num_simulacao, {normalized_name_sql("nome_corpo")})
)"""

FINAL_TOTAL_ENERGY = f"""
WITH {_BODIES_CTE}
SELECT a.id_corpo, num_simulacao, a.kinetic AS kinetic_energy,
       -6.674e-11 * a.massa_corpo * coalesce(sum(b.massa_corpo / nullif({SEPARATION}, 0)), 0)
           AS potential_energy,
       a.kinetic + potential_energy AS total_energy
FROM bodies a JOIN bodies b USING (num_simulacao)
GROUP BY a.id_corpo, num_simulacao, a.kinetic, a.massa_corpo
"""

FINAL_ORBITS = f"""
WITH {_BODIES_CTE},
primaries AS (
    SELECT DISTINCT ON (num_simulacao) * FROM bodies
    ORDER BY num_simulacao, massa_corpo DESC, id_corpo
),
motion AS (
    SELECT a.id_corpo, num_simulacao, b.id_corpo AS primary_id,
           a.pos_x - b.pos_x AS x, a.pos_y - b.pos_y AS y,
           a.vel_x - b.vel_x AS u, a.vel_y - b.vel_y AS w,
           6.674e-11 * (a.massa_corpo + b.massa_corpo) AS mu, {SEPARATION} AS r,
           (u * u + w * w) / 2 - mu / r AS energy, u * u + w * w - mu / r AS k, x * u + y * w AS dot
    FROM bodies a JOIN primaries b USING (num_simulacao) WHERE r > 0
)
SELECT id_corpo, num_simulacao, primary_id, energy < 0 AS bound,
       sqrt((k * x - dot * u) ^ 2 + (k * y - dot * w) ^ 2) / mu AS eccentricity,
       if(bound, -mu / (2 * energy), NULL) AS semi_major_axis,
       2 * pi() * sqrt(semi_major_axis ^ 3 / mu) AS period_seconds
FROM motion
"""
