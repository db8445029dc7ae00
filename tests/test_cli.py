import pytest

from tallyloom import cli
from tallyloom.plans import reports
from tests.support import assert_same_rows


def test_keyword_arguments_become_options(spark, odd_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda app_name: spark)
    output = str(tmp_path / "report")
    cli.main(
        [
            "sales-overview-report",
            odd_dir,
            "--regions",
            "East",
            "West",
            "--years",
            "2024",
            "--output",
            output,
        ]
    )
    expected = reports.sales_overview_report(
        spark, odd_dir, regions=["East", "West"], years=[2024]
    )
    assert_same_rows(spark.read.parquet(output), expected)


def test_help_lists_jobs_and_excludes_helpers(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    help_text = capsys.readouterr().out
    assert "load-csv-uploads" in help_text and "single-forecast" in help_text
    assert "target-warehouse" not in help_text


def test_settings_and_header_mappings_become_options():
    parse = cli.build_parser().parse_args
    fit_args = vars(
        parse(["fit-ridge", "sales", "--lags", "1", "2", "--test-share", "0.3"])
    )
    assert (fit_args["lags"], fit_args["test_share"]) == (
        [1, 2],
        0.3,
    ) and "input_cap" not in fit_args
    load_args = parse(
        [
            "load-folder",
            "sales",
            "--address",
            "inbox",
            "--headers",
            "revenue=Net",
            "profit=A=B",
        ]
    )
    assert load_args.headers == {"revenue": "Net", "profit": "A=B"}
