"""Jobs keep their tables below the shared folder of the session."""

import os

from scorelake.session import CHECKPOINT_CONF, new_run_folder, shared_root


def test_run_folders_live_under_the_shared_root(spark):
    root = shared_root(spark)
    configured = spark.conf.get(CHECKPOINT_CONF, None)
    if configured:
        assert root == configured
    a, b = new_run_folder(spark, "job"), new_run_folder(spark, "job")
    assert a != b and os.path.dirname(a) == root and os.path.dirname(b) == root
    assert shared_root(spark) == root
