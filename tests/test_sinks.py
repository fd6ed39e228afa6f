"""Tests for runs, tables, path sanitization and the shared scratch folder."""

from pathlib import PurePosixPath
from unittest.mock import Mock

import pytest

from candlemill.filesystem import sanitize_ascii_path, sanitize_relative_path
from candlemill.session import temporarily
from candlemill.sinks.scratch import new_scratch_path, get_scratch_folder


@pytest.fixture
def rows(spark):
    return lambda values: spark.sql(
        f"SELECT * FROM VALUES {values} AS rows(name, size)"
    )


def test_sanitize_relative_path_preserves_safe_paths():
    for path in ["output/früher_data", "desk picks/A+B%20^C.csv"]:
        assert sanitize_relative_path(path) == path


def test_store_paths_are_percent_encoded_for_locale_independence():
    assert (
        sanitize_ascii_path("desk picks/früher_data") == "desk picks/fr%C3%BCher_data"
    )


def test_sanitize_relative_path_prevents_traversal_and_collisions():
    paths = [
        "../x",
        "a/../../x",
        "/etc/x",
        "a:b.csv",
        "a*b.csv",
        "a-b.csv",
        "_x",
        ".x",
        "é" * 300,
        "é" * 301,
    ]
    sanitized = [PurePosixPath(sanitize_relative_path(path)) for path in paths]
    assert len(set(sanitized)) == len(paths)
    assert all(
        part[0] not in "/._" and len(part.encode()) < 255
        for path in sanitized
        for part in path.parts
    )


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    assert new_scratch_path(spark, "work").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )
    assert new_scratch_path(spark, "work") != new_scratch_path(spark, "work")


@pytest.mark.parametrize(
    ("master", "warehouse"),
    [("local[2]", "file:/warehouse"), ("yarn", "hdfs://host/warehouse")],
)
def test_scratch_folder_falls_back_to_warehouse_but_rejects_local_path_on_cluster(
    monkeypatch, master, warehouse
):
    monkeypatch.setattr("candlemill.sinks.scratch.qualified", lambda _, path: path)
    session = Mock(
        conf={"spark.sql.warehouse.dir": warehouse},
        **{"sparkContext.getCheckpointDir.return_value": None},
    )
    session.sparkContext.master = master
    assert get_scratch_folder(session) == f"{warehouse}/checkpoints"
    session.sparkContext.master, session.conf["spark.sql.warehouse.dir"] = (
        "yarn",
        "file:/warehouse",
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_folder(session)
