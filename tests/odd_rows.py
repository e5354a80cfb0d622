"""Edge-case rows for each table, covering boundary values and violations of every rule.

All data is synthetic, including the malformed dates and the raters' names.
"""

from tests.support import (
    ago,
    body,
    call,
    export_event,
    ledger_row,
    rating,
    rating_request,
    request,
    result,
    reviewed,
    run,
    snapshot,
    system,
)

LARGE_ID = 2**62
NAN, INFINITY = float("nan"), float("inf")
DATES = [
    "2024-01-05",
    "2024-02-29 23:59:59",
    "2023-02-29",
    "2024-01-05 24:00:00",
    "2024-01-05 10:00:60",
    "2024-01-05T10:00:00",
    "2024-01-05 10:00:00\n",
    " 2024-01-05",
    "2024-1-5",
    "0000-01-01",
    "2024",
    "",
]


def _run_store_rows() -> dict[str, list[dict]]:
    exportable_runs = [
        run(-7),
        run(0, bodies=200, iterations=100_000),
        run(1, bodies=199),
        run(2, iterations=500_000),
        run(3, iterations=500_001),
        run(4, iterations=99_999, seconds=0),
        run(5, bodies=0, iterations=-1),
        *(run(100 + index, date) for index, date in enumerate(DATES)),
        run(LARGE_ID),
    ]
    run_ids = [row["num_simulacao"] for row in exportable_runs]
    return {
        "simulacao": [*exportable_runs, *map(run, range(10, 18))],
        "resultados": [
            *(snapshot(run_id, 10) for run_id in [*run_ids, 12, 13, 14, 15, 16, 999]),
            *(snapshot(16, iteration) for iteration in (-5, 0, 20, 150_000, 2**40)),
            snapshot(12, 20),
        ],
        "corpos": [
            *(
                state
                for run_id in [*run_ids, 11, 12, 999]
                for state in system(run_id, 10, 3)
            ),
            *system(13, 10, 2),
            *system(13, 99, 4),
            *system(14, 10, 2),
            body(14, 10, "Void", mass=0.0),
            *system(15, 10, 2),
            body(15, 10, "Foam", density=-1.0, x=1e9),
            body(16, 0, "Éris", x=-0.0, vy=5.0),
            body(16, 0, "ERIS", x=0.0, vy=5.0),
            body(16, 0, "e\u0301ris ", x=6e8, y=8e8),
            body(16, 0, "星 🪐", x=5e9),
            body(16, 0, "", x=1e10),
            body(16, 10, "e\u0301ris", x=1e9, vy=5.0),
            body(16, 10, "Éris", mass=-1.0, x=2e9),
            body(16, 10, "星 🪐", mass=2e24, x=2.1e10),
            body(16, 20, "星 🪐", mass=3e24, x=3e38, y=-3e38, vx=7.0),
            body(16, 20, "Β", x=3e38, y=-3e38),
            body(16, 20, "β", x=3e38, y=-3e38, id_corpo=LARGE_ID),
        ],
        "controle_exportacao": [
            ledger_row(
                -7, "FALHA", 4, ago(minutes=60), mensagem_erro="first line\nsecond line"
            ),
            ledger_row(0, "FALHA", None, ago(days=1)),
            ledger_row(
                1, "FALHA", 4, ago(minutes=59, seconds=59), qtd_corpos_finais=77
            ),
            ledger_row(
                2, "SUCESSO", 1, ago(days=7), data_primeira_exportacao=ago(days=8)
            ),
            ledger_row(4, None, None),
            ledger_row(
                10, "FALHA", 1, ago(hours=2), qtd_corpos_finais=9, mensagem_erro="kept"
            ),
            ledger_row(12, "SUCESSO", 2, ago(days=7, seconds=1)),
            ledger_row(13, "FALHA", 5, ago(days=1)),
            ledger_row(14, "FALHA", 0, None),
            ledger_row(15, "sucesso", 1, ago(days=30)),
            ledger_row(17, "SUCESSO", 1, ago(days=30)),
            *(ledger_row(100 + index) for index in range(0, len(DATES), 2)),
            ledger_row(998, "FALHA", 1, ago(days=1)),
            ledger_row(999, "SUCESSO", 1, ago(days=30)),
        ],
    }


def _review_store_rows() -> dict[str, list[dict]]:
    return {
        "simulacoes_avaliadas": [
            reviewed(0, ago(days=20), "INTERESSE_CIENTIFICO", qtd_corpos_inicial=199),
            reviewed(1, ago(days=7), "INTERESSE_CIENTIFICO"),
            reviewed(2, ago(days=7, seconds=1), "PENDENTE", qtd_corpos_finais=2),
            reviewed(3, ago(days=8), None, qtd_corpos_finais=-4),
            reviewed(4, ago(days=8), "EM_ANALISE", qtd_corpos_finais=LARGE_ID),
            reviewed(5, ago(days=40), "EM_ANALISE", qtd_corpos_finais=LARGE_ID + 1),
            reviewed(
                10, ago(days=15), "SEM_INTERESSE", num_interacoes=1, tempo_interacoes=0
            ),
            reviewed(500, ago(seconds=1), "pendente"),
            reviewed(501, ago(days=9), "PENDENTE"),
        ],
        "resultados_finais": [result(0, 5), *map(result, (1, 2, 3, 10, 600))],
        "corpos_finais": [
            *system(1, 10, 3),
            *system(2, 10, 3),
            *system(3, 10, 3),
            *system(3, 10, 3),
            *system(501, 10, 2),
            body(
                0, 5, "Sol", 2e30, energia_total=3.4028235e38, momento_angular=-3.4e38
            ),
            body(
                0,
                5,
                "Twin",
                2e30,
                x=1e11,
                vy=4e4,
                energia_total=0.0,
                momento_angular=1.5,
            ),
            body(0, 5, "Core", vx=1.0),
            body(0, 5, "Comet", x=1e11, y=1e11, vx=9e5, energia_total=3.3e38),
            body(0, 5, "Void", mass=-2.0, vx=3.0, density=0.0),
            body(601, 5),
        ],
        "historico_exportacoes": [
            export_event(2, minute=5),
            export_event(2, "FALHA", mensagem_erro="timeout"),
            export_event(0),
            export_event(602, "PARCIAL"),
        ],
        "status_avaliacoes": [
            rating(0, 9, "Ána"),
            rating(0, 1, "ANA"),
            rating(0, 4, "Bo"),
            rating(0, 5, "ana"),
            rating(0, 2, "ana "),
            rating(1, 1, "bo"),
            rating(1, 4, "Ana"),
            rating(2, 0),
            rating(603, 3, "Bo", id_avaliacao=-LARGE_ID),
            rating(603, 3, "Cy", id_avaliacao=LARGE_ID),
        ],
        "log_limpeza": [
            {
                "id_log": 5,
                "data_limpeza": ago(days=1),
                "data_limite_remocao": ago(seconds=1),
            },
            {"id_log": 2**40, "data_limpeza": ago(days=1)},
        ],
    }


def _call_rows() -> list[dict]:
    arguments = [
        ("SIMULACAO", run(3)),
        ("SIMULACAO", run(None, date="")),
        ("SIMULACAO", run(None, date="🪐" * 50)),
        ("SIMULACAO", run(None, date="x" * 51, bodies=0)),
        ("SIMULACAO", run(None, date=None, seconds=-1)),
        ("SIMULACAO", run(None, iterations=0)),
        ("CORPO", body(11, 5)),
        ("RESULTADO", snapshot(11, 5)),
        ("RESULTADO", snapshot(11, 5)),
        ("RESULTADO", snapshot(0, 10)),
        ("RESULTADO", snapshot(0, -1)),
        ("RESULTADO", snapshot(999, 10)),
        ("RESULTADO", snapshot(LARGE_ID + 1, 0)),
        ("RESULTADO", snapshot(None, 1)),
        ("RESULTADO", snapshot(0, None)),
        ("CORPO", body(11, 5, "")),
        ("CORPO", body(11, 5, "🪐" * 100)),
        ("CORPO", body(11, 5, "🪐" * 100)),
        ("CORPO", body(11, 5, "e\u0301" * 51, mass=0.0)),
        ("CORPO", body(11, 5, "x" * 101, mass=NAN)),
        ("CORPO", body(11, 5, None, vy=INFINITY)),
        ("CORPO", body(11, 5, x=-INFINITY)),
        ("CORPO", body(11, 6, density=-0.0)),
        ("CORPO", body(11, None)),
        ("CORPO", body(999, 10)),
        ("CORPO", body(LARGE_ID + 1, 0)),
        ("corpo", body(11, 5)),
        ("", None),
    ]
    calls = [
        call(index * 37 - 100, kind, payload, sent=ago(minutes=index * 53 % 200))
        for index, (kind, payload) in enumerate(arguments)
    ]
    return [*reversed(calls), *calls[::3], call(LARGE_ID, "CORPO", body(0, 10, "Late"))]


def _request_rows() -> list[dict]:
    renumberings = [
        (0, 50),
        (0, 50),
        (1, 51),
        (1, 52),
        (2, 53),
        (3, 53),
        (4, 998),
        (5, None),
    ]
    renumberings += [
        (5, 54),
        (777, 55),
        (12, 55),
        (13, 13),
        (14, 500),
        (None, 500),
        (16, LARGE_ID + 5),
    ]
    request_specs = [
        *(
            ("EXPORTAR", run_id, {})
            for run_id in (None, -7, 0, 0, 1, 2, 10, 12, 13, 999, LARGE_ID)
        ),
        *(("EXCLUIR", run_id, {}) for run_id in (None, 13, 13, 11, 999)),
        *(
            ("RENUMERAR", old_id, {"novo_num_simulacao": new_id})
            for old_id, new_id in renumberings
        ),
        ("excluir", 0, {}),
        ("CONSULTAR", 16, {"nome_corpo": "eris"}),
        ("CONSULTAR", 16, {"nome_corpo": "ÉRIS", "num_iteracao": 20}),
        ("CONSULTAR", 16, {"num_iteracao": 0}),
        ("CONSULTAR", 13, {"num_iteracao": 99}),
        ("CONSULTAR", 0, {"nome_corpo": "p1 "}),
        ("CONSULTAR", 424242, {}),
        ("CONSULTAR", None, {"nome_corpo": "P1"}),
    ]
    rating_requests = [
        rating_request(900, 0, 5),
        rating_request(901, 0, 1),
        rating_request(902, 0, 6),
        rating_request(903, 1, None),
        rating_request(904, 2, 3, None),
        rating_request(905, 2, 3, "x" * 101),
        rating_request(906, 4, 4, "🪐" * 100),
        rating_request(907, None, 4),
        rating_request(908, -7, 4, ""),
        rating_request(LARGE_ID, 500, 2),
    ]
    other_requests = [
        request(index, kind, run_id, **fields)
        for index, (kind, run_id, fields) in enumerate(request_specs)
    ]
    return [*rating_requests, *other_requests, *rating_requests[::2]]


def build_edge_case_tables() -> dict[str, list[dict]]:
    restore_requests = [
        {
            "id_restauracao": index // 2,
            "enviado_em": ago(days=1),
            "num_simulacao": run_id,
        }
        for index, run_id in enumerate([12, 12, None, None, 0, 0, 998])
    ]
    feeds = {
        "carga": _call_rows(),
        "pedidos": _request_rows(),
        "pedidos_restauracao": restore_requests,
    }
    return {**_run_store_rows(), **_review_store_rows(), **feeds}
