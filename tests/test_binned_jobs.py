"""Tests for modelling jobs on large tables, which train on binned blocks of all training rows."""

import pytest
from shelfcast.defaults import QUARTER_CUTOFF
from shelfcast.models.regression import TreeSettings
from shelfcast.plans import lifecycle
from shelfcast.sources.snapshots import read_snapshot

TREE_SETTINGS = TreeSettings(n_trees=2, max_depth=2)
MARCH_JOB_KWARGS = {"trees": TREE_SETTINGS, "cutoff": QUARTER_CUTOFF}


def test_large_month_is_split_into_files_for_parallel_scoring(
    spark, planted_dir, monkeypatch, tmp_path
):
    monkeypatch.setattr(lifecycle, "FEATURE_FILE_ROWS", 100)
    lifecycle.retrain_and_promote(
        spark, planted_dir, output_dir=str(tmp_path), trees=TREE_SETTINGS
    )
    march_df = read_snapshot(spark, f"{tmp_path}/features", QUARTER_CUTOFF)
    files = [file for file in march_df.inputFiles() if str(QUARTER_CUTOFF) in file]
    assert (march_df.count(), len(files)) == (24 * 31, 8)
