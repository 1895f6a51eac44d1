"""Tests for the command-line interface."""

import re
from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest

from lossbook.cli import build_parser, main
from lossbook.job import all_jobs
from lossbook.operators.frames import run_concurrently, union_all
from lossbook.sources.files import exists
from lossbook.sources.workspace import materialize


def test_every_job_has_a_subcommand_with_typed_options():
    parser = build_parser()
    assert all(name in parser.format_help() for name in all_jobs())
    options = parser.parse_args(
        ["close_premium_quarters", "in", "--revalue", "2025-03-31", "2025-06-30"]
    )
    assert options.revalue == [date(2025, 3, 31), date(2025, 6, 30)]
    assert parser.parse_args(["build_book", "in", "--strict"]).strict is True


def test_prints_report(spark, five_policies_dir, capsys):
    main(
        [
            "mv_portfolio",
            five_policies_dir,
            "--measures",
            "EP",
            "--by",
            "--where",
            "`Underwriting Year` = 2024",
        ]
    )
    assert "3600.00" in capsys.readouterr().out


def test_unknown_measure_exits_with_clear_error(spark, five_policies_dir):
    with pytest.raises(SystemExit, match="no measure 'Margin'; it has Earned Premium"):
        main(["mv_portfolio", five_policies_dir, "--measures", "Margin"])


def test_documented_job_list_is_up_to_date():
    doc_jobs = re.findall(
        r"^\| `(\w+)`",
        (Path(__file__).parents[1] / "docs/jobs.md").read_text("utf-8"),
        re.MULTILINE,
    )
    assert sorted(doc_jobs) == list(all_jobs())


def test_saves_report_with_options_from_file(spark, five_policies_dir, tmp_path):
    targets_path = tmp_path / "targets.json"
    report_path = str(tmp_path / "report")
    targets_path.write_text('{"Motor": 0.7}')
    main(
        [
            "above_target",
            five_policies_dir,
            "--targets",
            str(targets_path),
            "--save-to",
            report_path,
        ]
    )
    assert spark.read.parquet(report_path).collect() == [
        (2024, "Motor", *map(Decimal, ("0.75", "0.7", "0.05")), 1)
    ]


def test_job_cleans_up_only_its_own_scratch_tables_after_saving_report(spark, tmp_path):
    existing_df = materialize(spark.range(3))
    scratch_files = []

    def count_twice(spark, data_dir):
        """Materialize a two-row range in each of two threads and union the results."""
        df = union_all(run_concurrently(*[lambda: materialize(spark.range(2))] * 2))
        scratch_files.extend(df.inputFiles())
        return df

    main(
        ["count_twice", "in", "--save-to", str(tmp_path / "report")],
        {"count_twice": count_twice},
    )
    assert scratch_files and not any(exists(spark, path) for path in scratch_files)
    assert (
        spark.read.parquet(str(tmp_path / "report")).count(),
        existing_df.count(),
    ) == (4, 3)


def test_view_can_be_declared_in_yaml(spark, five_policies_dir, tmp_path, capsys):
    pytest.importorskip("yaml")
    view_path = tmp_path / "view.yaml"
    view_path.write_text("""
        name: mv_recoveries
        source: claims
        dimensions:
          - {name: Cause, expr: cause_of_loss}
        measures:
          - {name: Recovered, expr: sum(recovery_amount)}
        """)
    main(
        [
            "custom_metric_view",
            five_policies_dir,
            "--view",
            str(view_path),
            "--by",
            "--where",
            "Cause != 'Fire'",
        ]
    )
    assert "25040.00" in capsys.readouterr().out
