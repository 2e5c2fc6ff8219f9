import pytest


def test_summary_laws(spark):
    from civicspark.operators import equality as ops

    df = spark.createDataFrame([("p", "1", "95"), ("p", "2", "100"), ("p", "3", "105"), ("p", "4", "x")],
                               "plan_id string, district string, totpop string")
    s = ops.population_summary(ops.population_deviation(ops.parse_population(df))).first()
    assert s["districts"] == 3
    assert s["total_deviation"] == pytest.approx(0.05)
    assert s["overall_range"] == pytest.approx(0.10)
    assert s["flagged"] == 0
