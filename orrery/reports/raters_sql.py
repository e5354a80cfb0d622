"""Plain SQL implementations of the rating and rater reports."""

from orrery.operators.states_sql import normalized_name_sql
from orrery.plans.rating_sql import status_for_score_sql

REVIEW_STATUS_TIMELINE = f"""
SELECT id_avaliacao, num_simulacao, lag(status_after, 1, 'PENDENTE') OVER run AS status_before,
       status_after, avg(nota_interesse) OVER run AS running_mean
FROM (SELECT *, {status_for_score_sql("nota_interesse")} AS status_after FROM status_avaliacoes)
WHERE status_after IS NOT NULL WINDOW run AS (PARTITION BY num_simulacao ORDER BY id_avaliacao)
"""

REVIEWER_AGREEMENT = f"""
WITH latest AS (
    SELECT num_simulacao, nota_interesse AS score, {normalized_name_sql("avaliador")} AS person,
           min(id_avaliacao) OVER (PARTITION BY person) AS rater,
           arg_min(avaliador, id_avaliacao) OVER (PARTITION BY person) AS name
    FROM status_avaliacoes WHERE nota_interesse BETWEEN 1 AND 5
    QUALIFY id_avaliacao = max(id_avaliacao) OVER (PARTITION BY person, num_simulacao)
)
SELECT a.name AS reviewer_a, b.name AS reviewer_b, count(*) AS common_runs,
       count(*) FILTER (a.score = b.score) AS same_score, avg(abs(a.score - b.score)) AS mean_gap
FROM latest a JOIN latest b USING (num_simulacao) WHERE a.rater < b.rater GROUP BY ALL
"""
