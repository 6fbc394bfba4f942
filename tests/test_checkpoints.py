"""Where intermediate tables go, with and without a configured folder."""

from types import SimpleNamespace

import pytest

from bibliostat.checkpoints import shared_root


def session(master: str, **settings: str) -> SimpleNamespace:
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    conf = {"spark.sql.warehouse.dir": "/warehouse/"} | {k.replace("_", "."): v for k, v in settings.items()}
    return SimpleNamespace(conf=SimpleNamespace(get=lambda key, default=None: conf.get(key, default)), sparkContext=context)


def test_configured_folder_comes_first():
    assert shared_root(session("yarn", spark_checkpoint_dir="/shared/")) == "/shared"


def test_one_machine_falls_back_to_the_warehouse():
    assert shared_root(session("local[8]")) == "/warehouse"


def test_cluster_needs_a_shared_folder():
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_root(session("yarn"))
