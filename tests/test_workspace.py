"""Working storage follows the session's checkpoint folder."""

from clicktide import workspace


def test_work_dirs_live_below_the_checkpoint_folder(spark):
    root = workspace.checkpoint_root(spark)
    a, b = workspace.new_work_dir(spark, "x"), workspace.new_work_dir(spark, "x")
    assert a != b and a.startswith(root) and b.startswith(root)


def test_materialize_cuts_lineage_and_keeps_rows(spark):
    df = spark.range(10).selectExpr("id", "id * 2 AS twice")
    m = workspace.materialize(df)
    assert sorted(map(tuple, m.collect())) == [(i, 2 * i) for i in range(10)]
    assert "Scan ExistingRDD" in m._jdf.queryExecution().executedPlan().toString()
    assert workspace.fits_broadcast(m, 10) and not workspace.fits_broadcast(m, 9)
