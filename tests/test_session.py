"""Work folders follow the session's checkpoint folder; suggested settings apply at runtime."""

import pytest

from vidlake.session import LARGE_CLUSTER_SETTINGS, checkpoint_root, fresh_work_dir, require_local


def test_work_folders_live_below_the_session_checkpoint_folder(spark):
    root = spark.sparkContext.getCheckpointDir()
    assert checkpoint_root(spark) == root.rstrip("/")
    a, b = fresh_work_dir(spark, "job"), fresh_work_dir(spark, "job")
    assert a != b and a.startswith(root.rstrip("/") + "/vidlake/job-")


def test_a_cluster_needs_a_shared_checkpoint_folder():
    require_local("local[4]")
    for master in ("yarn", "spark://host:7077", "local-cluster[2,1,1024]"):
        with pytest.raises(ValueError, match="spark.checkpoint.dir"):
            require_local(master)


def test_large_cluster_settings_can_be_set_on_a_running_session(spark):
    before = {k: spark.conf.get(k, None) for k in LARGE_CLUSTER_SETTINGS}
    try:
        for key, value in LARGE_CLUSTER_SETTINGS.items():
            spark.conf.set(key, value)
            assert spark.conf.get(key) == value
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
