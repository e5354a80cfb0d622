import pytest

from orrery import cli
from tests.support import values


def test_cli_end_to_end(spark, odd, tmp_path, capsys):
    store_args = f"--run-store {tmp_path}/run --review-store {tmp_path}/review"
    cli.main(f"publish --inputs {odd} {store_args}".split())
    cli.main(f"export {store_args} --now 2024-03-01T12:00 --runs 0 13".split())
    assert (
        "Simulação 0 exportada com sucesso! 3 corpos exportados."
        in capsys.readouterr().out
    )

    cli.main(
        f"query export_status --source {tmp_path} --run 0 --output {tmp_path}/out".split()
    )
    assert values(spark.read.parquet(f"{tmp_path}/out"), "status_exportacao") == [
        ("SUCESSO",)
    ]

    edit_args = [
        "--store",
        f"{tmp_path}/review",
        "--table",
        "simulacoes_avaliadas",
        "--where",
    ]
    assignments = [
        "tempo_interacoes = 6 * 7",
        "qtd_corpos_inicial = qtd_corpos_inicial + 1",
    ]
    cli.main(["update", *edit_args, "num_simulacao = 0", "--assign", *assignments])
    cli.main(["delete-where", *edit_args, "tempo_interacoes != 42"])
    query = "SELECT min(data_importacao) FROM vw_simulacoes_completas"
    cli.main(["sql", "--source", str(tmp_path), "--query", query])
    assert "2024-03-01 12:00:00" in capsys.readouterr().out


@pytest.mark.parametrize(
    "line, option, value",
    [
        (
            "query retention_preview_totals --source s --periods 1 90",
            "periods",
            [1, 90],
        ),
        ("query close_encounters --source s --metres 2e9", "metres", 2e9),
        ("purge --review-store s --protect", "protect", True),
        (
            "follow-calls --inbox i --checkpoint c --run-store s --every 5s",
            "every",
            "5s",
        ),
    ],
)
def test_options_are_parsed_as_their_parameter_types(line, option, value):
    assert getattr(cli.build_parser().parse_args(line.split()), option) == value
