"""Reference SQL for the ledger reports."""

from orrery.operators.states_sql import NOW

_LEDGER_WITH_RUNS = "controle_exportacao JOIN simulacao USING (num_simulacao)"
_LEDGER_STATUS_COLUMNS = """
status_exportacao, data_ultima_tentativa, num_tentativas, qtd_corpos_finais, mensagem_erro"""


def rounded_quotient_sql(dividend: str, divisor: str) -> str:
    """Build SQL that divides integers to an exact two-place decimal, rounding half away from zero."""
    hundredths = f"(200 * abs({dividend}) + {divisor}) // nullif(2 * {divisor}, 0)"
    return f"(sign({dividend}) * ({hundredths}))::DECIMAL(24, 0) * 0.01"


PREVIOUS_SIMULATION = """
SELECT num_simulacao, lag(num_simulacao) OVER (ORDER BY num_simulacao) AS previous_run
FROM simulacao
"""

EXPORT_STATUS = f"SELECT num_simulacao, data_simulacao, {_LEDGER_STATUS_COLUMNS} FROM {_LEDGER_WITH_RUNS}"

PENDING_EXPORTS = f"""
SELECT num_simulacao, data_simulacao, qtd_corpos_inicial, status_exportacao, num_tentativas
FROM {_LEDGER_WITH_RUNS} WHERE status_exportacao = 'PENDENTE'
"""

UNEXPORTED_SIMULATIONS = """
SELECT num_simulacao, data_simulacao, qtd_corpos_inicial, l.num_simulacao IS NOT NULL AS registered,
       status_exportacao, num_tentativas
FROM simulacao LEFT JOIN controle_exportacao l USING (num_simulacao)
WHERE coalesce(status_exportacao, 'PENDENTE') = 'PENDENTE'
"""

FAILED_EXPORTS = f"""
SELECT num_simulacao, data_simulacao, num_tentativas, mensagem_erro, data_ultima_tentativa,
       row_number() OVER (ORDER BY num_tentativas DESC NULLS LAST,
                                   data_ultima_tentativa DESC NULLS LAST, num_simulacao) AS position
FROM {_LEDGER_WITH_RUNS} WHERE status_exportacao = 'FALHA'
"""

RECENT_FAILURES = f"""
SELECT num_simulacao, {_LEDGER_STATUS_COLUMNS} FROM controle_exportacao WHERE status_exportacao = 'FALHA'
ORDER BY data_ultima_tentativa DESC NULLS LAST, num_simulacao LIMIT 5
"""

RETRY_CANDIDATES = f"""
SELECT num_simulacao, num_tentativas, data_ultima_tentativa,
       date_sub('minute', data_ultima_tentativa, {NOW}) AS minutes_waited,
       coalesce(num_tentativas < 5 AND minutes_waited >= 60, false) AS due_with_backoff
FROM controle_exportacao WHERE status_exportacao = 'FALHA'
"""

EXPORT_STATUS_SUMMARY = f"""
SELECT status_exportacao, count(*) AS quantidade,
       ({rounded_quotient_sql("100 * count(*)", "sum(count(*)) OVER ()")})::DECIMAL(5, 2) AS percentual,
       avg(num_tentativas) AS media_tentativas
FROM controle_exportacao GROUP BY status_exportacao
"""

EXPORT_SUCCESS_RATE = f"""
SELECT count(*) AS total, count(*) FILTER (status_exportacao = 'SUCESSO') AS successes,
       ({rounded_quotient_sql("100 * successes", "total")}) || '%' AS taxa_sucesso
FROM controle_exportacao
"""

EXPORT_INCIDENTS = """
WITH events AS (
    SELECT *, row_number() OVER in_order AS position, status_exportacao <> 'SUCESSO' AS failed,
           lead(data_tentativa) OVER in_order AS next_time
    FROM historico_exportacoes WHERE status_exportacao IN ('SUCESSO', 'FALHA', 'PARCIAL')
    WINDOW in_order AS (PARTITION BY num_simulacao ORDER BY data_tentativa, id_exportacao)
),
failures AS (
    SELECT *, position - row_number() OVER (PARTITION BY num_simulacao ORDER BY position) AS series
    FROM events WHERE failed
)
SELECT arg_min(id_exportacao, position) AS first_event, num_simulacao,
       min(data_tentativa) AS started_at, count(*) AS attempts,
       count(*) FILTER (status_exportacao = 'PARCIAL') AS partial_attempts,
       last(mensagem_erro ORDER BY position) AS last_error,
       last(next_time ORDER BY position) AS recovered_at,
       date_sub('second', started_at, recovered_at) AS recovery_seconds
FROM failures GROUP BY num_simulacao, series
"""
