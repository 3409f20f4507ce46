"""Where checkpoints go: the configured folder, or a scratch folder only in local mode."""

from __future__ import annotations

from types import SimpleNamespace

import pytest

from volpanel.session import ensure_checkpoint_dir


class _Context:
    def __init__(self, master, configured=None):
        self.master, self.configured, self.set_to = master, configured, None

    def getCheckpointDir(self):
        return self.configured

    def setCheckpointDir(self, path):
        self.set_to = path


class _Conf(dict):
    def set(self, key, value):
        self[key] = value


def _session(master, conf=None, context_dir=None):
    return SimpleNamespace(conf=_Conf(conf or {}), sparkContext=_Context(master, context_dir))


def test_configured_folder_is_used_as_is():
    s = _session("spark://cluster:7077", {"spark.checkpoint.dir": "hdfs:///shared/ckpt"})
    assert ensure_checkpoint_dir(s) == "hdfs:///shared/ckpt"
    assert s.sparkContext.set_to == "hdfs:///shared/ckpt"


def test_cluster_without_a_folder_is_refused():
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        ensure_checkpoint_dir(_session("yarn"))


def test_local_mode_gets_a_scratch_folder():
    s = _session("local[2]")
    path = ensure_checkpoint_dir(s)
    assert path and s.conf["spark.checkpoint.dir"] == path == s.sparkContext.set_to
