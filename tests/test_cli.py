"""Tests for the command-line interface."""

from datetime import date

import pytest

from shelfcast import cli
from shelfcast.catalog import JOBS
from shelfcast.plans.planning import STANDARD_WINDOW
from shelfcast.sources.published import read_published
from tests.compare import assert_same_rows


def test_help_lists_every_job():
    help_text = cli.build_parser().format_help()
    assert all(name in help_text for name in JOBS)


def test_job_runs_with_options_and_saves_result(spark, odd_dir, tmp_path, capsys):
    cli.main(
        [
            "store_weekday_profile",
            odd_dir,
            "--cutoff",
            "2014-02-01",
            "--save",
            str(tmp_path),
        ]
    )
    assert "mean_units" in capsys.readouterr().out
    expected_df = JOBS["store_weekday_profile"](spark, odd_dir, cutoff=date(2014, 2, 1))
    assert_same_rows(read_published(spark, str(tmp_path)), expected_df)


def test_nested_options_override_only_specified_fields(spark, monkeypatch):
    captured_args = {}

    def stub_job(session, data_dir, *, window=STANDARD_WINDOW, size=5):
        """Capture the arguments passed by the CLI."""
        captured_args.update(data_dir=data_dir, window=window, size=size)
        return session.range(1)

    monkeypatch.setitem(JOBS, "probe", stub_job)
    options = "--window.trees.n-trees 3 --window.show-actuals false --size null"
    cli.main(["probe", "somewhere", *options.split()])
    window = captured_args.pop("window")
    assert captured_args == {"data_dir": "somewhere", "size": None}
    assert (window.trees.n_trees, window.show_actuals) == (3, False)
    assert window.trees.max_depth == STANDARD_WINDOW.trees.max_depth


def test_rejects_malformed_date():
    with pytest.raises(SystemExit):
        cli.main(["store_weekday_profile", "somewhere", "--cutoff", "1.2.2014"])
