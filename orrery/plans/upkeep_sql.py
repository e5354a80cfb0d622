"""Reference SQL for the table maintenance dry runs."""

from orrery.operators.states_sql import ANGULAR_MOMENTUM, KINETIC_ENERGY
from orrery.plans.export_sql import run_row_count_sql
from orrery.reports.retention_sql import CUTOFF

ARCHIVE_OLD_RUNS = f"""
SELECT num_simulacao,
       (SELECT count(*) FROM resultados r WHERE r.num_simulacao = l.num_simulacao) AS snapshots,
       (SELECT count(*) FROM corpos c WHERE c.num_simulacao = l.num_simulacao) AS bodies
FROM controle_exportacao l SEMI JOIN simulacao USING (num_simulacao)
WHERE status_exportacao = 'SUCESSO' AND data_ultima_tentativa < {CUTOFF}
"""

RESTORE_ARCHIVED_RUNS = f"""
WITH archived AS (SELECT num_simulacao FROM ({ARCHIVE_OLD_RUNS})),
asked AS (SELECT num_simulacao FROM pedidos_restauracao WHERE num_simulacao IS NOT NULL),
concerned AS (
    SELECT num_simulacao,
           CASE WHEN num_simulacao NOT IN (SELECT num_simulacao FROM simulacao) THEN 'NOT_FOUND'
                WHEN num_simulacao NOT IN (FROM archived) THEN 'NOT_ARCHIVED'
                WHEN num_simulacao IN (FROM asked) THEN 'RESTORED'
                ELSE 'STILL_ARCHIVED' END AS outcome,
           {run_row_count_sql("resultados", "r")} AS snapshots, {run_row_count_sql("corpos", "r")} AS bodies
    FROM (FROM archived UNION FROM asked) r
)
SELECT num_simulacao, outcome,
       if(outcome = 'STILL_ARCHIVED', 0, snapshots) AS live_snapshots,
       if(outcome = 'STILL_ARCHIVED', 0, bodies) AS live_bodies,
       snapshots - live_snapshots AS archived_snapshots, bodies - live_bodies AS archived_bodies
FROM concerned
"""

BACKFILL_FINAL_PHYSICS = f"""
SELECT id_corpo, num_simulacao,
       if(energia_total <> 0 AND abs(energia_total) < 3.4e38, energia_total, {KINETIC_ENERGY})
           AS energia_total,
       if(momento_angular <> 0 AND abs(momento_angular) < 3.4e38, momento_angular,
          {ANGULAR_MOMENTUM}) AS momento_angular
FROM corpos_finais
"""
