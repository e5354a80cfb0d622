"""Rules that determine each run's export outcome and the resulting ledger update."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime
from enum import Enum, auto

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, printf, try_add, when

from orrery.functions.clock import timestamp_ntz_literal, parse_run_date
from orrery.functions.rules import all_matches, check_violation_conditions, first_match
from orrery.functions.text import message
from orrery.model import FAILURE, MIN_FINAL_BODIES, PENDING, REVIEWED_RUNS, RUN, SUCCESS
from orrery.operators.groups import full_outer_join_by_key
from orrery.operators.lookup import Lookup

NOT_FOUND = "NOT_FOUND"
NO_RESULTS = "NO_RESULTS"
TOO_FEW = "TOO_FEW"
ALREADY_DONE = "ALREADY_DONE"
FAILED = "FAILED"
EXPORTED = "EXPORTED"
WRITE_FAILED = "WRITE_FAILED"
SKIPPED = "SKIPPED"

# Templates formatted with the run number and final body count. Callers rely on the exact text.
REPLIES = {
    NOT_FOUND: "Erro ao exportar simulação %s",
    NO_RESULTS: "Simulação %s ainda não possui resultados. Marcada como PENDENTE.",
    TOO_FEW: "Simulação %s não exportada: apenas %s corpos finais (mínimo: 3)",
    ALREADY_DONE: "Simulação %s já foi exportada com sucesso anteriormente.",
    FAILED: "Erro ao exportar simulação %s",
    WRITE_FAILED: "Erro ao exportar simulação %s",
    EXPORTED: "Simulação %s exportada com sucesso! %s corpos exportados.",
}


class LedgerMessage(Enum):
    """Placeholders for ledger messages that are computed per row."""

    UNCHANGED = auto()
    BROKEN_RULES = auto()


@dataclass(frozen=True)
class LedgerEffect:
    """How an outcome updates the run's ledger row, in addition to setting its timestamp."""

    status: str
    note: str | LedgerMessage | None
    is_attempt: bool = True
    stores_count: bool = True
    creates_row: bool = False


@dataclass(frozen=True)
class ExportPolicy:
    """Settings that distinguish the export variants.

    With ``skips_done``, a run marked successful in the ledger is not copied again. With
    ``ignores_done``, such a run is not evaluated and gets no outcome.
    """

    effects: Mapping[str, LedgerEffect]
    refreshed_columns: tuple[str, ...]
    skips_done: bool
    derives_physics: bool
    keeps_history: bool
    stamps_first_export: bool
    ignores_done: bool = False


# Ledger consumers rely on the exact text of these messages.
STANDARD_POLICY = ExportPolicy(
    effects={
        NO_RESULTS: LedgerEffect(
            PENDING,
            LedgerMessage.UNCHANGED,
            is_attempt=False,
            stores_count=False,
            creates_row=True,
        ),
        TOO_FEW: LedgerEffect(
            SUCCESS,
            "Simulação não exportada: menos de 3 corpos finais",
            is_attempt=False,
            creates_row=True,
        ),
        FAILED: LedgerEffect(FAILURE, LedgerMessage.BROKEN_RULES, stores_count=False),
        WRITE_FAILED: LedgerEffect(
            FAILURE, "Erro ao gravar no avaliador", stores_count=False
        ),
        EXPORTED: LedgerEffect(SUCCESS, None, creates_row=True),
    },
    refreshed_columns=("data_importacao", "qtd_corpos_finais"),
    skips_done=True,
    derives_physics=True,
    keeps_history=True,
    stamps_first_export=False,
)

# Incomplete runs count as failures, and qualifying runs are copied regardless of ledger status.
STRICT_POLICY = ExportPolicy(
    effects={
        NO_RESULTS: LedgerEffect(
            FAILURE, "Nenhuma iteração encontrada", stores_count=False
        ),
        TOO_FEW: LedgerEffect(FAILURE, "Menos de 3 corpos finais"),
        FAILED: LedgerEffect(FAILURE, "Erro durante exportação"),
        WRITE_FAILED: LedgerEffect(FAILURE, "Erro durante exportação"),
        EXPORTED: LedgerEffect(SUCCESS, None),
    },
    refreshed_columns=(
        *STANDARD_POLICY.refreshed_columns,
        "qtd_corpos_inicial",
        "num_interacoes",
        "tempo_interacoes",
    ),
    skips_done=False,
    derives_physics=False,
    keeps_history=False,
    stamps_first_export=True,
)


def decide_outcomes(
    runs: DataFrame,
    final_stats: Sequence[DataFrame],
    ledger: DataFrame,
    policy: ExportPolicy,
    requested: Lookup | None = None,
    registered: DataFrame | None = None,
) -> DataFrame:
    """Assign an ``outcome`` to each requested run (all runs by default).

    The ``final_stats`` DataFrames together provide the run summary columns. Each run is converted
    to the review store's format and validated against its constraints before any write, so an
    invalid run does not fail the batch. The result also includes ``ultima_iteracao``,
    ``qtd_corpos_finais``, ``broken_rules`` and the run's current ``ledger`` row. A row in
    ``registered`` overrides the stored ledger row; its run is always returned, but has an outcome
    only if requested. Extra columns of ``requested`` are passed through.
    """
    join_inputs = [
        runs.withColumns(
            {
                "data_simulacao": parse_run_date(col("data_simulacao")),
                "found": lit(True),
            }
        ),
        ledger.selectExpr(RUN, "struct(*) AS ledger"),
        *final_stats,
    ]
    is_requested = col("found" if requested is None else "wanted")
    is_done = expr(f"ledger.status_exportacao <=> '{SUCCESS}'")
    if policy.ignores_done:
        is_requested &= ~is_done
    if requested is not None:
        join_inputs = [
            requested.rows.selectExpr("*", "true AS wanted"),
            *map(requested.near, join_inputs),
        ]
    registered = ledger.limit(0) if registered is None else registered
    join_inputs.append(registered.selectExpr(RUN, "struct(*) AS registration"))
    has_final_snapshot = expr("found AND ultima_iteracao IS NOT NULL")
    candidates = full_outer_join_by_key(join_inputs, RUN).withColumns(
        {
            "ledger": coalesce("registration", "ledger"),
            "ultima_iteracao": when(has_final_snapshot, col("ultima_iteracao")),
            "qtd_corpos_finais": when(
                has_final_snapshot, expr("nvl(qtd_corpos_finais, 0)")
            ),
        }
    )
    violations = all_matches(
        [
            ("chk_data_simulacao", col("data_simulacao").isNull()),
            *check_violation_conditions(REVIEWED_RUNS),
            ("chk_massa_final", expr("invalid_masses > 0")),
            ("chk_densidade_final", expr("invalid_densities > 0")),
        ]
    )
    outcome = first_match(
        [
            (NOT_FOUND, col("found").isNull()),
            (NO_RESULTS, col("ultima_iteracao").isNull()),
            (TOO_FEW, col("qtd_corpos_finais") < MIN_FINAL_BODIES),
            (ALREADY_DONE, is_done & policy.skips_done),
            (FAILED, col("broken_rules") != ""),
        ]
    ).otherwise(EXPORTED)
    return (
        candidates.filter(is_requested | col("registration").isNotNull())
        .withColumn("broken_rules", violations)
        .withColumn("outcome", when(is_requested, outcome))
    )


def build_reply() -> Column:
    """Build the reply message for an export request from the decision columns."""
    template = first_match(
        (text, col("outcome") == outcome) for outcome, text in REPLIES.items()
    )
    return printf(template, col(RUN), col("qtd_corpos_finais"))


def ledger_write_condition(policy: ExportPolicy) -> str:
    """Return the SQL predicate matching runs whose outcome is written to the ledger."""
    cases = (
        f"outcome <=> '{name}'"
        + ("" if effect.creates_row else " AND ledger IS NOT NULL")
        for name, effect in policy.effects.items()
    )
    return f"({' OR '.join(cases)})"


def ledger_entries(
    decision: DataFrame, now: datetime, policy: ExportPolicy
) -> DataFrame:
    """Return the ledger rows to upsert for a decision, with their new values."""
    outcome = col("outcome")
    existing = col("ledger")

    def effect_matches(predicate: Callable[[LedgerEffect], bool]) -> Column:
        return outcome.isin(
            [name for name, effect in policy.effects.items() if predicate(effect)]
        )

    def map_outcome(get_value: Callable[[LedgerEffect], Column | str | None]) -> Column:
        cases = (
            when(outcome == name, get_value(effect))
            for name, effect in policy.effects.items()
        )
        return coalesce(*cases)

    message_exprs = {
        LedgerMessage.UNCHANGED: existing["mensagem_erro"],
        LedgerMessage.BROKEN_RULES: message("Regras violadas: ", col("broken_rules")),
    }
    # Adding a run with no results to the ledger does not count as an export attempt.
    is_unattempted = existing.isNull() & (outcome == NO_RESULTS)
    attempts = when(existing.isNull(), 0).otherwise(existing["num_tentativas"])
    updated_attempts = try_add(
        attempts, effect_matches(lambda effect: effect.is_attempt).cast("int")
    )
    first_export_at = when(
        (outcome == EXPORTED) & policy.stamps_first_export, timestamp_ntz_literal(now)
    )
    only_registered = decision.filter(
        f"registration IS NOT NULL AND NOT {ledger_write_condition(policy)}"
    )
    outcome_entries = decision.filter(ledger_write_condition(policy)).select(
        RUN,
        when(~is_unattempted, timestamp_ntz_literal(now)).alias(
            "data_ultima_tentativa"
        ),
        map_outcome(lambda effect: effect.status).alias("status_exportacao"),
        coalesce(updated_attempts, attempts).alias("num_tentativas"),
        map_outcome(lambda effect: message_exprs.get(effect.note, effect.note)).alias(
            "mensagem_erro"
        ),
        when(
            effect_matches(lambda effect: effect.stores_count), col("qtd_corpos_finais")
        )
        .when(is_unattempted, 0)
        .otherwise(existing["qtd_corpos_finais"])
        .alias("qtd_corpos_finais"),
        coalesce(existing["data_primeira_exportacao"], first_export_at).alias(
            "data_primeira_exportacao"
        ),
    )
    return outcome_entries.unionByName(only_registered.select("registration.*"))
