"""Scratch locations come from the session's shared checkpoint folder."""

from __future__ import annotations

from storeflow.session import checkpoint_root, local_path, workspace


def test_workspaces_live_under_the_checkpoint_folder(spark):
    root = checkpoint_root(spark)
    a, b = workspace(spark, "job"), workspace(spark, "job")
    assert a != b
    assert a.startswith(root) and b.startswith(root)


def test_local_path_strips_the_file_scheme():
    assert local_path("file:///tmp/x") == "/tmp/x"
    assert local_path("file:/tmp/x") == "/tmp/x"
    assert local_path("/tmp/x") == "/tmp/x"
