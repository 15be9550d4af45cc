"""Test CLI job dispatch and option forwarding."""

from __future__ import annotations

from datetime import datetime

import pytest

from tests.support.compare import assert_same_rows
from tradehall import cli
from tradehall.reports.customers import inactive_customers
from tradehall.rules import Limits


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)


def test_parses_typed_options_and_saves_result(spark, sample, output):
    cli.main(
        [
            "inactive_customers",
            sample,
            "--as-of",
            "2025-03-31",
            "--months",
            "4",
            "--save",
            output,
        ]
    )

    saved_df = spark.read.parquet(output)
    assert_same_rows(
        saved_df, inactive_customers(spark, sample, datetime(2025, 3, 31), 4)
    )
    assert saved_df.selectExpr("max(last_order_at)").first()[0] < datetime(2024, 11, 30)


def test_ad_hoc_sql(sample, capsys):
    cli.main(
        ["sql", sample, "--query", "select name from countries where name like 'T%e'"]
    )
    assert "Türkiye" in capsys.readouterr().out


def test_publishing_job_requires_output_and_accepts_limits(unruly):
    with pytest.raises(SystemExit):
        cli.main(["ingest_shoppers", unruly])
    options = cli.build_parser().parse_args(
        ["ingest_shoppers", unruly, "--limits", '{"min_age": 21}']
    )
    assert options.limits == Limits(min_age=21)
