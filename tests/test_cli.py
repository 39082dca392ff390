"""End-to-end test of the warehouse lifecycle through the CLI."""

import pytest

from tallyhouse.cli import main
from tests.support import create_export_folder, line


def test_build_refresh_and_query(spark, tmp_path, capsys):
    def run_cli(*args):
        main(["--warehouse", str(tmp_path / "shop"), "--prefix", "cli_", *args])
        return capsys.readouterr().out

    first_export = create_export_folder(
        tmp_path / "first", line(1), line(2, sales="32")
    )
    build_output = run_cli("--shift-years", "8", "build", first_export)
    assert "|2023-03-01    |42.0000|" in build_output == run_cli("build", first_export)

    later_line = line(3, sales="58", order_date="1/1/2017")
    second_export = create_export_folder(
        tmp_path / "second", line(2), later_line, line(4, sales="n/a")
    )
    with pytest.raises(SystemExit, match="refused"):
        run_cli("refresh", "--strict", second_export)
    run_cli("extend", "2025-12-31")
    run_cli("refresh")
    run_cli("compact")
    assert "|100.0000|" in run_cli("sql", "SELECT sales FROM cli_sem.v_customer_sales")
    assert "|unreadable|" in run_cli("sql", "SELECT reason FROM cli_stg.quarantine")
    assert "|unreadable|open  |1    |" in run_cli("backlog")
    assert "new_rows_not_loaded_count | 0" in run_cli("audit")
