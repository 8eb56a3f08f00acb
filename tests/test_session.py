"""Where jobs write: the shared checkpoint folder and fresh run folders."""

import contextlib
import io

from tillroll.session import materialize, new_run_dir, ship_library, shared_dir


def test_run_folders_live_under_the_shared_folder_and_are_fresh(spark):
    root = shared_dir(spark)
    a, b = new_run_dir(spark, "job"), new_run_dir(spark, "job")
    assert a.startswith(root) and b.startswith(root) and a != b
    assert spark.sparkContext.getCheckpointDir()


def test_materialize_keeps_rows_and_cuts_lineage(spark):
    df = spark.range(100).selectExpr("id", "id % 7 AS k").groupBy("k").count()
    out = materialize(df)
    assert sorted(map(tuple, out.collect())) == sorted(map(tuple, df.collect()))
    plan = io.StringIO()
    with contextlib.redirect_stdout(plan):
        out.explain()
    assert "Aggregate" not in plan.getvalue()


def test_shipping_the_library_twice_is_harmless(spark):
    ship_library(spark)
    ship_library(spark)
    assert spark.range(3).count() == 3
