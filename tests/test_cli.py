from datetime import datetime

from orderwire import cli, plans
from tests.compare import collect_rows
from tests.made_up import entry


def test_keyword_parameters_become_cli_options():
    argv = [
        "process_events",
        "in",
        "out",
        "--revise-as-of",
        "2024-05-01T08:00",
        "--no-accept-changes",
    ]
    args = cli.build_parser().parse_args(argv)
    assert args.job is plans.process_events
    assert (args.revise_as_of, args.accept_changes, args.audit) == (
        datetime(2024, 5, 1, 8),
        False,
        False,
    )


def test_cli_runs_job_and_exports_table(spark, tables, tmp_path, monkeypatch, capsys):
    monkeypatch.setattr(cli, "build_session", lambda app_name: spark)
    tables.page(1, entry("first"))
    io_dirs = [tables.write(tmp_path / "in"), str(tmp_path / "out")]
    cli.main(["advance_mailbox_offsets", *io_dirs])
    assert "first" in capsys.readouterr().out
    cli.main(
        [
            "read_table",
            *io_dirs,
            "--table",
            "boxes",
            "--result-dir",
            f"{tmp_path}/boxes",
            "--result-format",
            "json",
        ]
    )
    assert collect_rows(
        spark.read.json(f"{tmp_path}/boxes"), "last_event_id", "gln"
    ) == [("first", "0000000000024")]
