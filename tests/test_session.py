from types import SimpleNamespace

import pytest

from dinelake.session import WAREHOUSE_CONF, checkpoint_dir


class Context:
    def __init__(self, master):
        self.master, self.folder = master, None

    def getCheckpointDir(self):
        return self.folder

    def setCheckpointDir(self, folder):
        self.folder = folder


def session(master, **conf):
    return SimpleNamespace(sparkContext=Context(master), conf=SimpleNamespace(get=lambda key, *default: conf.get(key, *default)))


def test_cluster_has_to_name_a_shared_folder():
    with pytest.raises(ValueError):
        checkpoint_dir(session("yarn", **{"spark.sql.warehouse.dir": "spark-warehouse"}))
    assert checkpoint_dir(session("yarn", **{"spark.checkpoint.dir": "hdfs:///c"})) == "hdfs:///c"
    assert checkpoint_dir(session("yarn", **{WAREHOUSE_CONF: "hdfs:///w/"})) == "hdfs:///w/dinelake/_checkpoints"
    assert checkpoint_dir(session("local[2]", **{"spark.sql.warehouse.dir": "w"})) == "w/dinelake/_checkpoints"
