"""Work and checkpoint folders come from the session's shared checkpoint setting."""

import os

from civitas.session import checkpoint_root, fresh_work_path, materialize, work_path


def test_work_folder_is_under_the_session_checkpoint_dir(spark):
    root = spark.conf.get("spark.checkpoint.dir")
    assert checkpoint_root(spark) == root
    assert work_path(spark, "reports", "x") == os.path.join(root, "civitas", "reports", "x")
    a, b = fresh_work_path(spark, "exports", "y"), fresh_work_path(spark, "exports", "y")
    assert a != b and os.path.dirname(a) == os.path.join(root, "civitas", "exports")


def test_materialize_keeps_rows_and_cuts_lineage(spark, capsys):
    df = spark.range(10).selectExpr("id", "id * id AS sq")
    saved = materialize(df)
    assert sorted(tuple(r) for r in saved.collect()) == [(i, i * i) for i in range(10)]
    capsys.readouterr()
    saved.explain()
    plan = capsys.readouterr().out
    assert "Range" not in plan and "ExistingRDD" in plan
