"""Plain SQL equivalents of the export dry runs."""

from orrery.operators.states_sql import (
    ANGULAR_MOMENTUM,
    KINETIC_ENERGY,
    NOW,
    RUN_DATE,
    final_state_ctes,
)


def export_outcome_ctes(snapshots: str = "resultados", bodies: str = "corpos") -> str:
    """Build CTEs with each run's result ignoring (``merit``) and using (``outcome``) the ledger."""
    return f"""{final_state_ctes(snapshots, bodies)},
    verdicts AS (
        SELECT s.*, ultima_iteracao, n, {RUN_DATE} AS started,
               CASE WHEN n IS NULL THEN 'NO_RESULTS'
                    WHEN n < 3 THEN 'TOO_FEW'
                    WHEN started IS NULL OR unsound OR qtd_corpos_inicial < 200
                         OR num_interacoes NOT BETWEEN 100000 AND 500000 OR tempo_interacoes <= 0
                        THEN 'FAILED'
                    ELSE 'EXPORTED' END AS merit,
               CASE WHEN n >= 3 AND status_exportacao = 'SUCESSO' THEN 'ALREADY_DONE'
                    ELSE merit END AS outcome
        FROM simulacao s
        LEFT JOIN endings USING (num_simulacao) LEFT JOIN controle_exportacao USING (num_simulacao)
    ),
    exported AS (SELECT * FROM verdicts WHERE outcome = 'EXPORTED')"""


EXPORT_DECISION = f"""
WITH {export_outcome_ctes()},
asked AS (
    SELECT DISTINCT num_simulacao FROM pedidos
    WHERE operacao = 'EXPORTAR' AND num_simulacao IS NOT NULL
)
SELECT num_simulacao, coalesce(v.outcome, 'NOT_FOUND') AS outcome, ultima_iteracao,
       n AS qtd_corpos_finais,
       CASE v.outcome
           WHEN 'NO_RESULTS' THEN printf(
               'Simulação %d ainda não possui resultados. Marcada como PENDENTE.', num_simulacao)
           WHEN 'TOO_FEW' THEN printf(
               'Simulação %d não exportada: apenas %d corpos finais (mínimo: 3)', num_simulacao, n)
           WHEN 'ALREADY_DONE' THEN printf(
               'Simulação %d já foi exportada com sucesso anteriormente.', num_simulacao)
           WHEN 'EXPORTED' THEN printf(
               'Simulação %d exportada com sucesso! %d corpos exportados.', num_simulacao, n)
           ELSE printf('Erro ao exportar simulação %d', num_simulacao) END AS resultado
FROM asked LEFT JOIN verdicts v USING (num_simulacao)
"""

EXPORT_FINAL_BODIES = f"""
WITH {export_outcome_ctes()}
SELECT num_simulacao, * EXCLUDE (num_simulacao)
FROM corpos_finais ANTI JOIN exported USING (num_simulacao)
UNION ALL BY NAME
SELECT * EXCLUDE (num_iteracao), {KINETIC_ENERGY} AS energia_total,
       {ANGULAR_MOMENTUM} AS momento_angular
FROM finals SEMI JOIN exported USING (num_simulacao)
"""

EXPORT_HEADERS = f"""
WITH {export_outcome_ctes()},
headers AS (
    SELECT a.* REPLACE (if(n IS NULL, data_importacao, {NOW}) AS data_importacao,
                        coalesce(n, qtd_corpos_finais) AS qtd_corpos_finais)
    FROM simulacoes_avaliadas a LEFT JOIN exported USING (num_simulacao)
    UNION ALL
    SELECT num_simulacao, started, {NOW}, qtd_corpos_inicial, n, num_interacoes, tempo_interacoes,
           'PENDENTE'
    FROM exported ANTI JOIN simulacoes_avaliadas USING (num_simulacao)
),
results AS (
    SELECT * FROM resultados_finais ANTI JOIN exported USING (num_simulacao)
    UNION ALL SELECT num_simulacao, ultima_iteracao, tempo_interacoes FROM exported
)
SELECT * FROM headers LEFT JOIN results USING (num_simulacao)
"""

EXPORT_HISTORY = f"""
WITH {export_outcome_ctes()}
SELECT * FROM historico_exportacoes
UNION ALL
SELECT (SELECT coalesce(max(id_exportacao), 0) FROM historico_exportacoes)
           + row_number() OVER (ORDER BY num_simulacao),
       num_simulacao, {NOW}, 'SUCESSO', NULL, n
FROM exported
"""

EXPORT_SIMULATIONS = f"""
WITH {export_outcome_ctes()},
lightest AS (
    SELECT num_simulacao, min(massa_corpo) AS mass, min(densidade_corpo) AS density
    FROM finals GROUP BY ALL
),
ledger AS (
    SELECT *, false AS fresh FROM controle_exportacao
    UNION ALL
    SELECT num_simulacao, NULL, NULL, 0, NULL, 0, NULL, true
    FROM verdicts ANTI JOIN controle_exportacao USING (num_simulacao) WHERE outcome <> 'FAILED'
)
SELECT num_simulacao, outcome,
       CASE WHEN outcome IS NULL THEN status_exportacao WHEN outcome = 'NO_RESULTS' THEN 'PENDENTE'
            WHEN outcome = 'FAILED' THEN 'FALHA' ELSE 'SUCESSO' END AS status_exportacao,
       if(outcome <> 'ALREADY_DONE' AND NOT (fresh AND outcome = 'NO_RESULTS'),
          {NOW}, data_ultima_tentativa) AS data_ultima_tentativa,
       num_tentativas + if(outcome IN ('FAILED', 'EXPORTED'), 1, 0) AS num_tentativas,
       if(outcome IN ('TOO_FEW', 'EXPORTED'), n, qtd_corpos_finais) AS qtd_corpos_finais,
       CASE outcome
           WHEN 'TOO_FEW' THEN 'Simulação não exportada: menos de 3 corpos finais'
           WHEN 'EXPORTED' THEN NULL
           WHEN 'FAILED' THEN 'Regras violadas: ' || concat_ws(', ',
               if(started IS NULL, 'chk_data_simulacao', NULL),
               if(qtd_corpos_inicial < 200, 'chk_qtd_corpos_inicial', NULL),
               if(num_interacoes NOT BETWEEN 100000 AND 500000, 'chk_num_interacoes', NULL),
               if(tempo_interacoes <= 0, 'chk_tempo', NULL),
               if(mass <= 0, 'chk_massa_final', NULL),
               if(density <= 0, 'chk_densidade_final', NULL))
           ELSE mensagem_erro END AS mensagem_erro
FROM ledger LEFT JOIN verdicts USING (num_simulacao) LEFT JOIN lightest USING (num_simulacao)
"""

RETRY_FAILED_EXPORTS = f"""
SELECT * REPLACE (coalesce(outcome, 'NOT_FOUND') AS outcome) FROM ({EXPORT_SIMULATIONS})
WHERE num_simulacao IN (
    SELECT num_simulacao FROM controle_exportacao WHERE status_exportacao = 'FALHA')
"""

EXPORT_SIMULATIONS_STRICT = f"""
WITH {export_outcome_ctes()},
ledger AS (
    SELECT num_simulacao, if(merit = 'EXPORTED', 'SUCESSO', 'FALHA') AS status_exportacao,
           {NOW} AS data_ultima_tentativa, num_tentativas + 1 AS num_tentativas,
           coalesce(n, qtd_corpos_finais) AS qtd_corpos_finais,
           CASE merit WHEN 'NO_RESULTS' THEN 'Nenhuma iteração encontrada'
                      WHEN 'TOO_FEW' THEN 'Menos de 3 corpos finais'
                      WHEN 'FAILED' THEN 'Erro durante exportação' END AS mensagem_erro,
           coalesce(data_primeira_exportacao, if(merit = 'EXPORTED', {NOW}, NULL))
               AS data_primeira_exportacao
    FROM controle_exportacao JOIN verdicts USING (num_simulacao)
)
SELECT * FROM (SELECT num_simulacao, merit AS outcome FROM verdicts)
LEFT JOIN ledger USING (num_simulacao)
"""

RETRY_FAILED_EXPORTS_BACKOFF = f"""
WITH due AS (
    SELECT * FROM controle_exportacao
    WHERE status_exportacao = 'FALHA' AND num_tentativas < 5
      AND data_ultima_tentativa <= {NOW} - INTERVAL 60 MINUTE
)
SELECT * FROM ({EXPORT_SIMULATIONS_STRICT}) SEMI JOIN due USING (num_simulacao)
UNION ALL BY NAME
SELECT *, 'NOT_FOUND' AS outcome FROM due ANTI JOIN simulacao USING (num_simulacao)
"""

_NEW_RUNS_CTE = f"""
newcomers AS (
    SELECT * FROM (
        SELECT num_simulacao, lag(num_simulacao) OVER (ORDER BY num_simulacao) AS previous_run
        FROM simulacao
    ) ANTI JOIN controle_exportacao USING (num_simulacao)
),
ledger AS (
    SELECT * FROM controle_exportacao
    UNION ALL SELECT num_simulacao, NULL, 'PENDENTE', 0, NULL, NULL, {NOW} FROM newcomers
)"""

EXPORT_ON_NEW_SIMULATIONS = f"""
WITH {export_outcome_ctes()}, {_NEW_RUNS_CTE},
settled AS (
    SELECT num_simulacao AS previous_run, num_tentativas,
           if(status_exportacao = 'SUCESSO', 'SKIPPED', merit) AS outcome
    FROM verdicts JOIN ledger USING (num_simulacao)
)
SELECT num_simulacao, previous_run, outcome,
       CASE WHEN outcome = 'NO_RESULTS' THEN 'PENDENTE' WHEN outcome = 'FAILED' THEN 'FALHA'
            WHEN outcome IS NOT NULL THEN 'SUCESSO' END AS status_exportacao,
       num_tentativas + if(outcome IN ('FAILED', 'EXPORTED'), 1, 0) AS num_tentativas
FROM newcomers LEFT JOIN settled USING (previous_run)
"""

EXPORT_ON_NEW_SIMULATIONS_STRICT = f"""
WITH {export_outcome_ctes()}, {_NEW_RUNS_CTE}
SELECT num_simulacao, merit AS outcome,
       if(merit = 'EXPORTED', 'SUCESSO', 'FALHA') AS status_exportacao,
       num_tentativas + 1 AS num_tentativas, coalesce(n, qtd_corpos_finais) AS qtd_corpos_finais,
       coalesce(data_primeira_exportacao, if(merit = 'EXPORTED', {NOW}, NULL))
           AS data_primeira_exportacao
FROM verdicts JOIN ledger USING (num_simulacao)
WHERE num_simulacao IN (SELECT previous_run FROM newcomers)
"""

EXPORT_RESTART = f"""
WITH {export_outcome_ctes()},
sizes(table_name, before, after) AS (
    SELECT 'simulacoes_avaliadas', count(*),
           count(*) + (SELECT count(*) FROM exported
                       ANTI JOIN simulacoes_avaliadas USING (num_simulacao))
    FROM simulacoes_avaliadas
    UNION ALL
    SELECT 'resultados_finais', count(*),
           count(*) + (SELECT count(*) FROM exported
                       ANTI JOIN resultados_finais USING (num_simulacao))
    FROM resultados_finais
    UNION ALL
    SELECT 'corpos_finais', count(*), (SELECT count(*) FROM ({EXPORT_FINAL_BODIES}))
    FROM corpos_finais
    UNION ALL
    SELECT 'historico_exportacoes', count(*), count(*) + (SELECT count(*) FROM exported)
    FROM historico_exportacoes
)
SELECT phase, table_name, if(phase = 'stopped', before, after) AS row_count
FROM (SELECT *, unnest(['stopped', 'restarted', 'repeated']) AS phase FROM sizes)
"""


def run_row_count_sql(table: str, runs_alias: str) -> str:
    return f"(SELECT count(*) FROM {table} t WHERE t.num_simulacao = {runs_alias}.num_simulacao)"


RECOVER_EXPORT_OUTAGE = f"""
WITH {export_outcome_ctes()},
phases AS (
    SELECT *, unnest(['outage', 'recovered']) AS phase FROM exported
    LEFT JOIN (SELECT *, true AS listed FROM controle_exportacao) USING (num_simulacao)
),
hit AS (SELECT *, listed AND phase = 'recovered' AS healed FROM phases)
SELECT phase, num_simulacao,
       CASE WHEN healed THEN 'SUCESSO' WHEN listed THEN 'FALHA' END AS status_exportacao,
       if(listed, {NOW} + to_hours(healed::INT), NULL) AS data_ultima_tentativa,
       num_tentativas + if(healed, 2, 1) AS num_tentativas,
       if(healed, n, {run_row_count_sql("corpos_finais", "hit")}) AS copied_bodies,
       {run_row_count_sql("historico_exportacoes", "hit")} + if(healed, 1, 0) AS history_rows
FROM hit
"""
