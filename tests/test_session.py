"""Lineage cuts: never skipped silently, and their files do not pile up."""

import gc
import os
import time

import pytest

from grist import session
from grist.operators.ordering import with_positions


class _ClusterWithoutFolder:
    """A cluster session that names no checkpoint folder."""

    class sparkContext:
        master = "spark://host:7077"

        @staticmethod
        def getCheckpointDir():
            return None

    class conf:
        @staticmethod
        def get(key, default=None):
            return default


def test_cluster_without_checkpoint_folder_fails_clearly():
    class Frame:
        sparkSession = _ClusterWithoutFolder

        def checkpoint(self, eager):
            raise AssertionError("nothing may be written")

    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.cut_lineage(Frame())


def test_positions_are_gapless_in_order_and_leave_no_files(spark):
    root = session.ensure_checkpoint_dir(spark)
    df = spark.range(5000).selectExpr("hash(id) % 100 v", "if(id % 7 = 0, null, id % 3) g")

    def files():
        return sum(len(names) for _, _, names in os.walk(root.removeprefix("file:")))

    def run():
        out = [tuple(r) for r in with_positions(df, ["v"], group=["g"]).select("g", "position", "v").collect()]
        for g in (None, 0, 1, 2):
            own = sorted(r[1:] for r in out if r[0] == g)
            assert [p for p, _ in own] == list(range(1, len(own) + 1))
            assert [v for _, v in own] == sorted(v for _, v in own)

    run()
    before = files()
    for _ in range(4):
        run()
    for _ in range(40):
        gc.collect()
        spark.sparkContext._jvm.System.gc()
        if files() <= before:
            break
        time.sleep(0.25)
    assert files() <= before
