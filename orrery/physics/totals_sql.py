"""The per-snapshot totals and their trends in plain SQL."""

from orrery.operators.states_sql import (
    ANGULAR_MOMENTUM,
    KINETIC_ENERGY,
    SNAPSHOT_SIZES,
    STATES_CTE,
)

SNAPSHOT_TOTALS = f"""
WITH {STATES_CTE}
SELECT num_simulacao, num_iteracao, count(*) AS bodies, sum(massa_corpo) AS total_mass,
       sum({KINETIC_ENERGY}) AS kinetic_energy, sum({ANGULAR_MOMENTUM}) AS angular_momentum,
       sum(massa_corpo * pos_x) / total_mass AS centre_x,
       sum(massa_corpo * pos_y) / total_mass AS centre_y
FROM states GROUP BY num_simulacao, num_iteracao
"""

CONSERVATION_DRIFT = f"""
WITH totals AS (
    SELECT *, first(total_mass) OVER run AS m0, nullif(first(angular_momentum) OVER run, 0) AS l0
    FROM ({SNAPSHOT_TOTALS}) WINDOW run AS (PARTITION BY num_simulacao ORDER BY num_iteracao)
)
SELECT num_simulacao, min(num_iteracao) AS first_iteration, max(num_iteracao) AS last_iteration,
       arg_max(total_mass / m0, num_iteracao) AS mass_ratio,
       arg_max(angular_momentum / l0, num_iteracao) AS momentum_ratio,
       min(num_iteracao) FILTER (abs(total_mass - m0) > 0.01 * m0
                                 OR abs(angular_momentum - l0) > 0.01 * abs(l0)) AS first_breach
FROM totals GROUP BY num_simulacao HAVING count(*) > 1
"""

SURVIVAL_CURVE = f"""
WITH shares AS (
    SELECT qtd_corpos_inicial // 100 * 100 AS size_band,
           (10 * num_iteracao // num_interacoes)::INT AS progress_tenth,
           size / qtd_corpos_inicial AS share
    FROM simulacao JOIN {SNAPSHOT_SIZES} USING (num_simulacao)
    WHERE qtd_corpos_inicial > 0 AND num_interacoes > 0 AND size > 0
      AND num_iteracao BETWEEN 0 AND num_interacoes
    QUALIFY 1 = row_number() OVER (
        PARTITION BY num_simulacao, progress_tenth ORDER BY num_iteracao DESC)
)
SELECT size_band, progress_tenth, count(*) AS runs, avg(share) AS mean_share,
       median(share) AS median_share
FROM shares GROUP BY ALL
"""
