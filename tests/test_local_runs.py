"""CSV folders read by column name, and runs that the catalogue and time limits steer."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from parity.plans import audits
from parity.sources.files import read_csv
from parity.sources.tables import Tables


def test_each_file_has_its_own_column_order(spark, tmp_path):
    (tmp_path / "a.csv").write_text('id,email,note\n1,a@x,"two\nlines"\n007,,""\n')
    (tmp_path / "b.csv").write_text("Email , NOTE,id\nb@x,n,2\n")
    (tmp_path / "c.csv").write_text("id,email,note\n3,c@x,NA\n")
    (tmp_path / "empty.csv").write_text("")
    df = read_csv(spark, str(tmp_path))
    assert df.columns == ["id", "email", "note"]
    assert sorted(map(tuple, df.collect())) == [("007", None, ""), ("1", "a@x", "two\nlines"), ("2", "b@x", "n"), ("3", "c@x", "NA")]
    assert sorted(map(tuple, read_csv(spark, str(tmp_path), ["note", "id"]).collect())) == [
        ("", "007"), ("NA", "3"), ("n", "2"), ("two\nlines", "1")]
    with pytest.raises(ValueError, match="phone"):
        read_csv(spark, str(tmp_path), ["id", "phone"])


def test_a_file_without_a_column_of_its_folder_is_an_error(spark, tmp_path):
    (tmp_path / "a.csv").write_text("id,email\n1,a@x\n")
    (tmp_path / "b.csv").write_text("id\n2\n")
    with pytest.raises(ValueError, match="b.csv.*email"):
        read_csv(spark, str(tmp_path))
    with pytest.raises(ValueError, match="same name"):
        (tmp_path / "twice").mkdir()
        (tmp_path / "twice" / "a.csv").write_text("id,ID \n1,2\n")
        read_csv(spark, str(tmp_path / "twice"))


def test_flags_choose_the_datasets(spark):
    rows = [("a", "yes"), ("b", " Local "), ("c", "CSV"), ("d", None), ("e", "1"), ("f", "no")]
    catalogue = spark.createDataFrame(rows, "dataset string, enabled string")
    assert audits.enabled_datasets(catalogue) == ["a", "e"]
    assert audits.enabled_datasets(catalogue, audits.LOCAL) == ["b", "c"]


def test_a_stuck_dataset_is_stopped_and_the_others_finish(spark, tiny, tmp_path):
    def inputs(name):
        if name != "departments":
            return {}
        # Each row takes a second: this extract would need hours.
        slow = spark.range(0, 10_000, 1, 1).select(F.expr("CAST(java_method('java.lang.Thread', 'sleep', 1000L) AS string)").alias("dept_name"),
                                          F.col("id").alias("origin_group_id"))
        return {"origin": slow, "destination": slow.withColumnRenamed("origin_group_id", "dest_org_id")}

    runs = audits.run_all(Tables(spark, tiny), str(tmp_path / "run"), ["departments", "sites"], time_limit=30, inputs=inputs)
    got = {r.dataset: r for r in runs.collect()}
    assert "stopped after 30 seconds" in got["departments"].error and got["departments"].total is None
    assert got["sites"].error is None and got["sites"].total > 0
    timed = audits.latest_runs(spark, str(tmp_path / "run"), None, ["duration_seconds"]).collect()
    assert all(r.duration_seconds > 0 for r in timed)
