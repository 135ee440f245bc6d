"""Tests for the store, whose transactions commit atomically even with concurrent jobs."""

import shutil
from pathlib import Path

import pytest

from tallyhouse import session
from tallyhouse.sources.tables import branch, read_table
from tests.support.tables import create_table_df


def test_read_table_raises_on_missing_location(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="fact_sales"):
        read_table(spark, str(tmp_path / "nowhere"), "fact_sales")


def test_workspace_cleans_up_only_its_own_tables(spark):
    external_df = session.materialize(spark.range(3), "test")
    with session.workspace(spark, "test") as checkpoint:
        files = [
            Path(uri.removeprefix("file://"))
            for uri in checkpoint(spark.range(3)).inputFiles()
        ]
        assert all(file.exists() for file in files)
    assert not any(file.exists() for file in files)
    assert external_df.count() == 3


def test_scratch_path_requires_shared_directory_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(session, "CHECKPOINT_DIR_SETTING", "spark.tallyhouse.unset")
    monkeypatch.setattr(session, "is_local", lambda _: False)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    with pytest.raises(RuntimeError, match="every executor"):
        session.scratch_path(spark, "test")
