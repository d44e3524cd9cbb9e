from datetime import date

import pytest

from tests import golden_data as gold
from tests.support import rows
from tillbook import cli


def test_runs_job_with_options_and_writes_output(spark, golden, tmp_path):
    arguments = ["--source", golden, "--day", "2019-09-23", "--business-id", "2"]
    assert (
        cli.main(["daily_deal_facts", *arguments, "--output", f"{tmp_path}/out"]) == 0
    )
    assert rows(spark.read.parquet(f"{tmp_path}/out")) == gold.DAILY_DEAL_FACTS[4:]


@pytest.mark.parametrize(
    "report, status, message",
    [
        ("daily_deal", cli.EXIT_NOT_FOUND, "has expired"),
        ("yearly", cli.EXIT_USAGE, "unknown"),
    ],
)
def test_errors_return_distinct_exit_codes(
    spark, golden, capsys, report, status, message
):
    arguments = ["--source", golden, "--day", "2019-09-23", "--business-id", "2"]
    assert cli.main(["merchant_report", *arguments, "--report", report]) == status
    assert message in capsys.readouterr().err


@pytest.mark.parametrize(
    "arguments", ["", "--day yesterday", "--day 2019-09-23 --business-id 1.5"]
)
def test_requires_valid_day_and_integer_ids(arguments):
    with pytest.raises(SystemExit):
        cli.build_parser().parse_args(
            f"daily_deal_report --source tables {arguments}".split()
        )


def test_parses_list_options_and_boolean_flags():
    parse_args = cli.build_parser().parse_args
    append_args = parse_args(
        "monthly_fact_append --source s --run-days 2020-01-01 2020-02-01".split()
    )
    report_args = parse_args(
        "daily_deal_report --source s --day 2020-01-01 --no-gate".split()
    )
    assert append_args.run_days == [date(2020, 1, 1), date(2020, 2, 1)]
    assert (report_args.gate, report_args.whole_last_second, report_args.target) == (
        False,
        False,
        None,
    )


def test_every_job_has_help(capsys):
    parser = cli.build_parser()
    main_help = parser.format_help()
    for name in cli.JOBS:
        with pytest.raises(SystemExit):
            parser.parse_args([name, "--help"])
        assert name in main_help and "--source" in capsys.readouterr().out
