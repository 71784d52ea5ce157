from types import SimpleNamespace

import pytest

from plantilla.session import shared_folder


def session(master: str, conf: dict[str, str], checkpoints: str | None = None):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: checkpoints)
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_cluster_without_a_shared_folder_is_refused():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(session("spark://head:7077", {"spark.sql.warehouse.dir": "/local"}))


def test_shared_folder_comes_from_the_setting_first():
    conf = {"spark.checkpoint.dir": "hdfs://store/shared/", "spark.sql.warehouse.dir": "/local"}
    assert shared_folder(session("yarn", conf, "/other")) == "hdfs://store/shared"
    assert shared_folder(session("yarn", {}, "/other")) == "/other"


def test_local_mode_falls_back_to_the_warehouse():
    assert shared_folder(session("local[2]", {"spark.sql.warehouse.dir": "/local"})) == "/local"
