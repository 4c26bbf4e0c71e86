import pytest
from pyspark.sql import functions as F

from tabsmith.jobs import forecast as FC


@pytest.fixture(scope="module")
def readings(spark):
    """Made-up recordings: the signal grows louder as the failure comes nearer."""
    rows = spark.range(4000).select(
        (F.col("id") % 4).alias("series_id"), F.floor(F.col("id") / 4).alias("position"))
    left = F.lit(10.0) - F.floor(F.col("position") / 100)
    loud = (F.lit(200) / left * F.when(F.col("position") % 2 == 0, 1).otherwise(-1)).cast("smallint")
    return rows.select("series_id", "position", F.when(F.col("position") % 50 != 7, loud).alias("acoustic_data"), left.alias("time_to_failure"))


def test_forecast_learns_from_other_recordings(spark, readings, tmp_path):
    out = FC.forecast(spark, readings, str(tmp_path / "a"), 100)
    rows = {(r.series_id, r.segment): r for r in out.collect()}
    assert len(rows) == 40 and out.count() == 40
    assert {r.fold for r in rows.values()} == {0, 1, 2, 3}
    assert len({(r.series_id, r.fold) for r in rows.values()}) == 4
    assert all(r.actual == 10 - r.segment for r in rows.values())
    errors = spark.read.parquet(str(tmp_path / "a/errors")).first()
    assert errors.mean_absolute_error < errors.error_of_mean / 2

    # What a recording's own times say never reaches its predictions.
    changed = readings.withColumn("time_to_failure", F.when(F.col("series_id") == 2, 99.0).otherwise(F.col("time_to_failure")))
    again = FC.forecast(spark, changed, str(tmp_path / "b"), 100).where("series_id = 2").collect()
    assert all(r.predicted == pytest.approx(rows[2, r.segment].predicted) for r in again)


def test_one_recording_and_none(spark, readings, tmp_path):
    one = FC.forecast(spark, readings.where("series_id = 1"), str(tmp_path / "a"), 100).collect()
    assert len(one) == 10 and all(r.predicted is None and r.fold == 0 for r in one)
    assert FC.forecast(spark, readings.limit(0), str(tmp_path / "b"), 100).collect() == []
