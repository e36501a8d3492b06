"""Test that radius search only broadcasts tables whose size it has measured."""

from pyspark.sql import functions as F

from forecourt.operators import joins, proximity
from forecourt.sources.scratch import stage


def test_radius_search_does_not_broadcast_based_on_size_estimates(
    spark, monkeypatch, capsys
):
    def explain_and_stage(df):
        df.explain()
        return stage(df)

    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(proximity, "stage", explain_and_stage)
    points_df = spark.range(100).selectExpr(
        "id / 4 AS latitude", "0D AS longitude", "1 AS n"
    )
    neighbours_df = explain_and_stage(
        proximity.neighbours_within(points_df, [], 50, {"n": F.sum})
    )

    assert neighbours_df.agg(F.sum("near_n")).first()[0] == 100 + 2 * 99
    assert "Broadcast" not in capsys.readouterr().out
