from __future__ import annotations

from bizreg.__main__ import _parameter, main
from bizreg.plans import history
from tests.conftest import spark_rows


def test_parameters_stay_text_unless_typed():
    assert _parameter("snapshot=0113") == ("snapshot", "0113")
    assert _parameter("on_date:int=20240131") == ("on_date", 20240131)


def test_runner_writes_the_job_result(spark, small_dir, tmp_path):
    out = str(tmp_path / "members")
    main(["bizreg.plans.history:simples_members_on_date", small_dir, "on_date:int=20240131", "snapshot=2402", "--output", out])
    assert spark_rows(spark.read.parquet(out)) == spark_rows(history.simples_members_on_date(spark, small_dir))
