from linkqa.operators.running import running_totals


def test_clashing_names(spark):
    rows = [(i, i % 3, "x", None, 2.0) for i in range(50)]
    df = spark.createDataFrame(rows, "before long, _value long, _range string, _within string, __sum double")
    out = running_totals(df, ["before"], "_value", name="total").orderBy("before")
    assert out.columns == [*df.columns, "total"]
    assert [r.total for r in out.collect()] == [sum(j % 3 for j in range(i)) for i in range(50)]
    assert [r.n for r in running_totals(df, ["before"], name="n").orderBy("before").collect()] == list(range(50))
