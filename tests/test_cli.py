import inspect
from datetime import datetime
from pathlib import Path

import pytest

from pesoledger import cli
from pesoledger.jobs import JOBS, check_sql
from pesoledger.reports.headings import HEADINGS
from pesoledger.sources.delivery import DelimitedExport
from tests.support import connect_duckdb, values


@pytest.mark.parametrize("name", cli.COMMANDS)
def test_job_has_docstring_and_requires_only_session_and_data_dir(name):
    assert inspect.getdoc(cli.COMMANDS[name])
    inspect.signature(cli.COMMANDS[name]).bind("session", "folder")


def test_help_lists_every_job():
    assert set(cli.COMMANDS) <= set(cli.build_parser().format_help().split())


def test_as_of_now_uses_current_time():
    before = datetime.now()
    args = cli.build_parser().parse_args(["invoice_analysis", "data", "--as-of", "now"])
    assert before <= args.as_of <= datetime.now()


@pytest.mark.parametrize(
    "option",
    [["--rate", "much"], ["--as-of", "June"], ["--as-of", "2025-01-01T00:00Z"]],
)
def test_invalid_value_error_includes_option_name(capsys, option):
    with pytest.raises(SystemExit):
        cli.main(["sales_reports_run", "data", *option])
    assert f"argument {option[0]}" in capsys.readouterr().err


def test_job_prints_result(spark, extracts, capsys):
    data_dir = extracts(factura=[(1, "2019-02-03")])
    cli.main(["invoice_analysis", data_dir, "--as-of", "2020-06-01"])
    assert "03 de Febrero" in capsys.readouterr().out


def test_job_exports_result_to_csv(spark, extracts, tmp_path, capsys):
    data_dir = extracts(producto=[(1, "zapato", 2, 50, 100, "i")])
    cli.main(["stock_alerts", data_dir, "--rate", "900.5", "--csv", str(tmp_path)])
    export = DelimitedExport(spark, str(tmp_path), "stock_alerts")
    assert values(export.read(), "Compra en pesos") == ["$1,801 PESOS"]
    assert capsys.readouterr().out.split() == [export.location]


def test_job_writes_tables_to_specified_warehouse(spark, extracts, tmp_path):
    data_dir = extracts(libro=[(1, "Título", [10])])
    warehouse_args = [
        "--warehouse",
        str(tmp_path / "tables"),
        "--namespace",
        "biblioteca",
    ]
    cli.main(
        [
            "book_utilisation",
            data_dir,
            *warehouse_args,
            "--parquet",
            str(tmp_path / "result"),
        ]
    )
    assert values(spark.table("biblioteca.book_utilisation"), "libroid") == [1]
    assert values(
        spark.read.parquet(f"{tmp_path}/result/book_utilisation"), "libroid"
    ) == [1]


def test_result_column_headings_are_unique(empty):
    for sql in filter(None, map(check_sql, JOBS.values())):
        headings = [
            HEADINGS.get(name, name).lower()
            for name in connect_duckdb(empty).sql(sql).columns
        ]
        assert len(set(headings)) == len(headings), headings


def test_readme_lists_every_job():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert [name for name in cli.COMMANDS if f"| `{name}` |" not in readme] == []
