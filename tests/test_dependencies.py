"""Records that break a planted rule between fields."""

from folioflow.operators.dependencies import field_dependencies, rule_exceptions


def test_violations_of_a_planted_rule_are_found(spark):
    # Field 11 implies field 110 but for item 3; item 6 shares its value with nobody.
    rows = [(1, i, 11, "x" if i < 4 else "y") for i in range(6)] + [(1, i, 110, "T" if i < 3 else "U") for i in range(6)]
    rows += [(2, 6, 11, "z"), (2, 6, 110, "T"), (2, 7, 110, "V"), (1, 0, 14, "d"), (1, 1, 14, "d"), (1, 5, 14, "e")]
    values = spark.createDataFrame(rows, "shard_id int, item_id long, field_id int, value string")
    found = {tuple(r)[:3]: tuple(r)[3:] for r in field_dependencies(values).collect()}
    assert found[11, 11, 110] == (7, 6, 1) and found[110, 110, 11] == (7, 7, 2)
    assert found[11, 14, 110] == (3, 2, 0) and found[11, 110, 14] == (3, 2, 0)
    assert len(found) == 9
    assert [tuple(r) for r in rule_exceptions(values, 11, 11, 110).collect()] == [(1, 3, "U", "T")]
    assert field_dependencies(values.limit(0)).collect() == []
