"""Size-checked broadcast: sides are counted anew for every query.
Also the shared checkpoint folder: local sessions get one, cluster sessions
must name one."""

import tempfile

import pytest

from fieldpulse.functions import sizing
from fieldpulse.session import checkpoint_root


def test_bound_is_proven_and_reproven_after_a_rewrite(spark):
    path = tempfile.mkdtemp(prefix="fieldpulse-sizing-") + "/t"
    spark.range(3).write.parquet(path)
    side = spark.read.parquet(path)
    assert sizing.small_sides(side, max_rows=5) == [True]
    spark.range(10).write.mode("overwrite").parquet(path)
    assert sizing.small_sides(spark.read.parquet(path), max_rows=5) == [False]


def test_local_data_is_always_counted(spark):
    small = spark.range(2)
    assert sizing.small_sides(small, spark.range(50), max_rows=5) == [True, False]
    marked = sizing.broadcast_all_if_small(small, spark.range(50), max_rows=5)
    assert len(marked) == 2


class _Conf:
    def get(self, key, default=None):
        return default


class _Context:
    master = "yarn"

    def getCheckpointDir(self):
        return None


class _ClusterSession:
    """Stands in for a cluster session that has no checkpoint folder set."""

    conf = _Conf()
    sparkContext = _Context()


def test_cluster_session_without_checkpoint_folder_is_refused():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        checkpoint_root(_ClusterSession())


def test_local_session_gets_a_checkpoint_folder(spark):
    assert checkpoint_root(spark)
