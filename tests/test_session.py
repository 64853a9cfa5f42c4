"""The work folder comes from the session's checkpoint setting."""

from ordermill.session import checkpoint_root, new_run_folder, work_root


def test_work_folder_follows_the_checkpoint_folder(spark):
    root = checkpoint_root(spark)
    assert spark.sparkContext.getCheckpointDir().rstrip("/") == root
    assert work_root(spark).startswith(root)
    a, b = new_run_folder(spark, "x"), new_run_folder(spark, "x")
    assert a != b and a.startswith(work_root(spark))


def test_a_set_checkpoint_folder_is_used(spark, tmp_path):
    before = spark.sparkContext.getCheckpointDir()
    spark.sparkContext.setCheckpointDir(str(tmp_path))
    try:
        assert str(tmp_path) in checkpoint_root(spark)
    finally:
        spark.sparkContext.setCheckpointDir(before)
