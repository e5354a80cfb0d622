"""Reference SQL for the exact (non-approximate) monitoring reports."""

from orrery.operators.states_sql import RUN_DATE, final_state_ctes
from orrery.reports.retention_sql import CUTOFF

_COUNT_RUNS = "count(*) FROM simulacoes_avaliadas"
_COUNT_BODIES = "count(*) FROM corpos_finais"
_COUNT_RATINGS = "count(*) FROM status_avaliacoes"
_COUNT_PENDING = f"{_COUNT_RUNS} WHERE status_avaliacao = 'PENDENTE'"
_COUNT_OF_INTEREST = f"{_COUNT_RUNS} WHERE status_avaliacao = 'INTERESSE_CIENTIFICO'"

SYSTEM_DASHBOARD = f"""
SELECT * FROM (VALUES
    ('Gerador: Total Simulações', (SELECT count(*) FROM simulacao)),
    ('Gerador: Exportações Sucesso',
     (SELECT count(*) FILTER (status_exportacao = 'SUCESSO') FROM controle_exportacao)),
    ('Avaliador: Total Simulações', (SELECT {_COUNT_RUNS})),
    ('Avaliador: Interesse Científico', (SELECT {_COUNT_OF_INTEREST}))
) AS dashboard(metrica, valor)
"""

REVIEW_STORE_METRICS = f"""
SELECT unnest(reports) AS report, metrica, valor FROM (VALUES
    (['retention', 'review'], 'Total Simulações', (SELECT {_COUNT_RUNS})),
    (['retention'], 'Simulações Antigas (>7 dias)',
     (SELECT {_COUNT_RUNS} WHERE data_importacao < {CUTOFF})),
    (['retention', 'review'], 'Total Corpos', (SELECT {_COUNT_BODIES})),
    (['retention', 'export', 'review'], 'Total Avaliações', (SELECT {_COUNT_RATINGS})),
    (['export'], 'Total Simulações Exportadas', (SELECT {_COUNT_RUNS})),
    (['export'], 'Total Corpos Finais', (SELECT {_COUNT_BODIES})),
    (['export', 'review'], 'Simulações Pendentes', (SELECT {_COUNT_PENDING})),
    (['review'], 'Interesse Científico', (SELECT {_COUNT_OF_INTEREST}))
) AS sheets(reports, metrica, valor)
"""

DAILY_RUN_FUNNEL = f"""
WITH {final_state_ctes()}
SELECT run_day, count(*) AS runs, count(n) AS with_snapshots,
       count(*) FILTER (n >= 3) AS with_three_bodies, count(data_importacao) AS in_review,
       count(*) FILTER (num_simulacao IN (SELECT num_simulacao FROM status_avaliacoes)) AS rated,
       count(*) FILTER (status_avaliacao = 'INTERESSE_CIENTIFICO') AS of_interest
FROM (SELECT num_simulacao, ({RUN_DATE})::DATE AS run_day FROM simulacao)
LEFT JOIN endings USING (num_simulacao) LEFT JOIN simulacoes_avaliadas USING (num_simulacao)
GROUP BY run_day
"""
