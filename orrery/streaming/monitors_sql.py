"""Reference SQL for the final output of the streaming monitors, once all input is processed."""

STREAM_FEED_THROUGHPUT = """
SELECT date_trunc('hour', enviado_em) AS hour_start, tipo, count(*) AS deliveries,
       count(DISTINCT id_carga) AS calls
FROM carga GROUP BY ALL
"""

STREAM_RUN_PROGRESS = """
SELECT num_simulacao, count(*) AS states, newest AS latest_iteration,
       count(*) FILTER (num_iteracao = newest) AS latest_bodies,
       latest_bodies >= 3 AS has_three_bodies
FROM (SELECT *, max(num_iteracao) OVER (PARTITION BY num_simulacao) AS newest FROM corpos)
GROUP BY num_simulacao, newest
"""
