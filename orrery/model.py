"""Table definitions for the run store and the review store: columns, keys and constraints.

Table names, column names and status values are in Portuguese to match the data's producers and
consumers. See the README for a glossary.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, replace

RUN = "num_simulacao"
ITERATION = "num_iteracao"
SNAPSHOT = [RUN, ITERATION]
MEASURES = ["massa_corpo", "pos_x", "pos_y", "vel_x", "vel_y", "densidade_corpo"]

# Status values for the export ledger, export history and reviews.
PENDING = "PENDENTE"
SUCCESS = "SUCESSO"
FAILURE = "FALHA"
PARTIAL = "PARCIAL"
IN_ANALYSIS = "EM_ANALISE"
OF_INTEREST = "INTERESSE_CIENTIFICO"
NO_INTEREST = "SEM_INTERESSE"

MIN_FINAL_BODIES = 3

# Sentinel for columns that default to the time the row is written.
CLOCK = object()


@dataclass(frozen=True)
class Field:
    """A column definition with its column-level constraints."""

    name: str
    type: str
    required: bool = True
    max_length: int | None = None
    allowed: tuple[str, ...] = ()
    default: object = None


@dataclass(frozen=True)
class Table:
    """A table definition, identified by its name.

    ``checks`` maps constraint names to SQL predicates. Each row references a row of ``parent``
    through a foreign key whose columns have the same names as the parent's key columns.
    """

    name: str
    fields: tuple[Field, ...] = field(compare=False, repr=False)
    key: list[str] = field(compare=False, repr=False)
    checks: Mapping[str, str] = field(default_factory=dict, compare=False, repr=False)
    parent: Table | None = field(default=None, compare=False, repr=False)

    @property
    def columns(self) -> list[str]:
        return [column.name for column in self.fields]

    @property
    def types(self) -> dict[str, str]:
        return {column.name: column.type for column in self.fields}

    @property
    def schema(self) -> str:
        return ", ".join(f"{column.name} {column.type}" for column in self.fields)

    @property
    def casts(self) -> list[str]:
        """SQL expressions that cast each column to its declared type, in schema order."""
        return [
            f"CAST({column.name} AS {column.type}) AS {column.name}"
            for column in self.fields
        ]

    @property
    def layout(self) -> list[str]:
        """Sort columns for data files, which enable Parquet data skipping by run and iteration."""
        leading = (
            [name for name in SNAPSHOT if name in self.columns] if self.parent else []
        )
        return leading + [name for name in self.key if name not in leading]


def as_nullable(*fields: Field) -> tuple[Field, ...]:
    """Return nullable copies of the given fields."""
    return tuple(replace(column, required=False) for column in fields)


_RUN = Field(RUN, "bigint")
_ITERATION = Field(ITERATION, "bigint")
_BODY_NAME = Field("nome_corpo", "string", max_length=100)
_BODY_STATE = (_BODY_NAME, *(Field(name, "double") for name in MEASURES))
_RUN_HEADER = (
    Field("data_simulacao", "string", max_length=50),
    Field("qtd_corpos_inicial", "int"),
    Field("num_interacoes", "int"),
    Field("tempo_interacoes", "int"),
)
_RATING = (
    Field("avaliador", "string", max_length=100),
    Field("nota_interesse", "int"),
    Field("observacoes", "string", required=False),
)

RUNS = Table(
    "simulacao",
    (_RUN, *_RUN_HEADER),
    key=[RUN],
    checks={
        "chk_qtd_corpos": "qtd_corpos_inicial > 0",
        "chk_num_interacoes": "num_interacoes > 0",
        "chk_tempo": "tempo_interacoes > 0",
    },
)

SNAPSHOTS = Table("resultados", (_RUN, _ITERATION), key=SNAPSHOT, parent=RUNS)

BODIES = Table(
    "corpos",
    (Field("id_corpo", "bigint"), _RUN, _ITERATION, *_BODY_STATE),
    key=["id_corpo"],
    checks={"chk_massa": "massa_corpo > 0", "chk_densidade": "densidade_corpo > 0"},
    parent=SNAPSHOTS,
)

LEDGER = Table(
    "controle_exportacao",
    (
        _RUN,
        *as_nullable(
            Field("data_ultima_tentativa", "timestamp_ntz"),
            Field(
                "status_exportacao",
                "string",
                allowed=(PENDING, SUCCESS, FAILURE),
                default=PENDING,
            ),
            Field("num_tentativas", "int", default=0),
            Field("mensagem_erro", "string"),
            Field("qtd_corpos_finais", "bigint"),
            Field("data_primeira_exportacao", "timestamp_ntz"),
        ),
    ),
    key=[RUN],
    parent=RUNS,
)

REVIEWED_RUNS = Table(
    "simulacoes_avaliadas",
    (
        _RUN,
        Field("data_simulacao", "timestamp_ntz"),
        Field("data_importacao", "timestamp_ntz", default=CLOCK),
        Field("qtd_corpos_inicial", "int"),
        Field("qtd_corpos_finais", "bigint"),
        Field("num_interacoes", "int"),
        Field("tempo_interacoes", "int"),
        Field(
            "status_avaliacao",
            "string",
            required=False,
            allowed=(PENDING, IN_ANALYSIS, OF_INTEREST, NO_INTEREST),
            default=PENDING,
        ),
    ),
    key=[RUN],
    checks={
        "chk_qtd_corpos_inicial": "qtd_corpos_inicial >= 200",
        "chk_qtd_corpos_finais": f"qtd_corpos_finais >= {MIN_FINAL_BODIES}",
        "chk_num_interacoes": "num_interacoes BETWEEN 100000 AND 500000",
        "chk_tempo": "tempo_interacoes > 0",
    },
)

FINAL_RESULTS = Table(
    "resultados_finais",
    (_RUN, _ITERATION, Field("tempo_execucao", "int")),
    key=[RUN],
    parent=REVIEWED_RUNS,
)

FINAL_BODIES = Table(
    "corpos_finais",
    (
        Field("id_corpo", "bigint"),
        _RUN,
        *_BODY_STATE,
        *as_nullable(
            Field("energia_total", "double"), Field("momento_angular", "double")
        ),
    ),
    # Exported bodies keep their IDs, which may collide with those imported from other sources.
    key=[RUN, "id_corpo"],
    checks={
        "chk_massa_final": "massa_corpo > 0",
        "chk_densidade_final": "densidade_corpo > 0",
    },
    parent=FINAL_RESULTS,
)

EXPORT_HISTORY = Table(
    "historico_exportacoes",
    (
        Field("id_exportacao", "bigint"),
        _RUN,
        Field("data_tentativa", "timestamp_ntz", default=CLOCK),
        Field("status_exportacao", "string", allowed=(SUCCESS, FAILURE, PARTIAL)),
        *as_nullable(
            Field("mensagem_erro", "string"),
            Field("qtd_corpos_exportados", "bigint", default=0),
        ),
    ),
    key=["id_exportacao"],
    parent=REVIEWED_RUNS,
)

RATINGS = Table(
    "status_avaliacoes",
    (
        Field("id_avaliacao", "bigint"),
        _RUN,
        Field("data_avaliacao", "timestamp_ntz", default=CLOCK),
        *_RATING,
    ),
    key=["id_avaliacao"],
    checks={"chk_nota": "nota_interesse BETWEEN 1 AND 5"},
    parent=REVIEWED_RUNS,
)

PURGE_LOG = Table(
    "log_limpeza",
    (
        Field("id_log", "bigint"),
        Field("data_limpeza", "timestamp_ntz", default=CLOCK),
        *as_nullable(
            Field("qtd_simulacoes_removidas", "bigint", default=0),
            Field("qtd_corpos_removidos", "bigint", default=0),
            Field("qtd_avaliacoes_removidas", "bigint", default=0),
            Field("data_limite_remocao", "timestamp_ntz"),
            Field("tempo_execucao", "int"),
            Field("observacoes", "string"),
        ),
    ),
    key=["id_log"],
)

# The two input feeds. Both use at-least-once delivery, so duplicate keys are expected.
LOAD_RECORDS = Table(
    "carga",
    (
        Field("id_carga", "bigint"),
        Field("enviado_em", "timestamp_ntz"),
        Field("tipo", "string"),
        *as_nullable(_RUN, _ITERATION, *_RUN_HEADER, *_BODY_STATE),
    ),
    key=["id_carga"],
)

REQUESTS = Table(
    "pedidos",
    (
        Field("id_pedido", "bigint"),
        Field("enviado_em", "timestamp_ntz"),
        Field("operacao", "string"),
        *as_nullable(
            _RUN,
            Field("novo_num_simulacao", "bigint"),
            _ITERATION,
            _BODY_NAME,
            *_RATING,
        ),
    ),
    key=["id_pedido"],
)

RESTORE_REQUESTS = Table(
    "pedidos_restauracao",
    (
        Field("id_restauracao", "bigint"),
        Field("enviado_em", "timestamp_ntz"),
        *as_nullable(_RUN, Field("motivo", "string")),
    ),
    key=["id_restauracao"],
)

INPUT_TABLES = (LOAD_RECORDS, REQUESTS)
RUN_STORE_TABLES = (RUNS, SNAPSHOTS, BODIES, LEDGER)
REVIEW_DATA_TABLES = (
    REVIEWED_RUNS,
    FINAL_RESULTS,
    FINAL_BODIES,
    EXPORT_HISTORY,
    RATINGS,
)
REVIEW_STORE_TABLES = (*REVIEW_DATA_TABLES, PURGE_LOG)

# Rows archived from the live run store. They still reference their parent run.
ARCHIVED_RUNS = Table(
    "archived_runs",
    (_RUN, Field("archived_at", "timestamp_ntz")),
    key=[RUN],
    parent=RUNS,
)
ARCHIVED_SNAPSHOTS = replace(SNAPSHOTS, name="archived_resultados")
ARCHIVED_BODIES = replace(BODIES, name="archived_corpos", parent=ARCHIVED_SNAPSHOTS)
ARCHIVE_TABLES = (ARCHIVED_RUNS, ARCHIVED_SNAPSHOTS, ARCHIVED_BODIES)
ARCHIVE_TABLE_BY_SOURCE = {SNAPSHOTS: ARCHIVED_SNAPSHOTS, BODIES: ARCHIVED_BODIES}

# Final state of each run. Invalid bodies are final bodies that fail the mass or density check.
RUN_SUMMARY = Table(
    "run_summary",
    (
        _RUN,
        Field("snapshots", "bigint"),
        Field("ultima_iteracao", "bigint", required=False),
        Field("qtd_corpos_finais", "bigint"),
        Field("invalid_bodies", "bigint"),
        Field("invalid_masses", "bigint"),
        Field("invalid_densities", "bigint"),
    ),
    key=[RUN],
)
SUMMARY_SOURCE_TABLES = (RUNS, SNAPSHOTS, BODIES, ARCHIVED_SNAPSHOTS, ARCHIVED_BODIES)


def get_table_and_descendants(table: Table) -> list[Table]:
    """Return the table and all its descendants. Foreign keys never cross stores."""
    children = [
        other
        for other in (*RUN_STORE_TABLES, *REVIEW_STORE_TABLES, *ARCHIVE_TABLES)
        if other.parent == table
    ]
    return [
        table,
        *(
            descendant
            for child in children
            for descendant in get_table_and_descendants(child)
        ),
    ]
