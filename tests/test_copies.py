"""Comparing two copies of a small table made up for the test."""

from __future__ import annotations

from mercato.operators.copies import agreement, differing_parts, table_differences

SCHEMA = "id long, name string, n int"


def test_differences_of_copies(spark):
    rows = [(i, f"n{i}" if i % 7 else None, i if i % 5 else None) for i in range(200)]
    other = [r for r in reversed(rows) if r[0] not in (3, 4)] + rows[:50:5] + [(500, "new", None)]
    other = [(i, name + " " if i == 8 else name, None if i == 9 else n) if i not in (10, 14) else (i, "x", 1) for i, name, n in other]
    first, second = spark.createDataFrame(rows + rows[:9], SCHEMA), spark.createDataFrame(other, SCHEMA)
    changed = {("8", "CHANGED", "name"), ("9", "CHANGED", "n"), ("10", "CHANGED", "name"), ("10", "CHANGED", "n"),
               ("14", "CHANGED", "name"), ("14", "CHANGED", "n")}
    lost, added = {("3", "LOST", None), ("4", "LOST", None)}, {("500", "ADDED", None)}
    assert sorted(map(tuple, table_differences(first, second, "id").collect()), key=str) == sorted(changed | lost | added, key=str)
    swapped = {(k, {"LOST": "ADDED", "ADDED": "LOST"}[c], n) for k, c, n in lost | added}
    assert {tuple(r) for r in table_differences(second, first, "id").collect()} == changed | swapped
    assert differing_parts(first, second, "id").count() <= 7 and not agreement(first, second, "id").first().agrees
    assert table_differences(first, first.distinct(), "id").count() == 0 and agreement(first, first.distinct(), "id").first().agrees


def test_nulls_in_different_columns_differ(spark):
    schema = "id long, a string, b string"
    first, second = spark.createDataFrame([(1, "x", None)], schema), spark.createDataFrame([(1, None, "x")], schema)
    assert table_differences(first, second, "id").count() == 2


def test_rows_of_each_copy_are_shuffled_once(spark):
    first, second = spark.createDataFrame([(1, "x", 1)], SCHEMA), spark.createDataFrame([(1, "y", 1)], SCHEMA)
    unequal = differing_parts(first, second, "id").checkpoint()
    differences = table_differences(first, second, "id", unequal=unequal)
    assert differences._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 2
    assert [tuple(r) for r in differences.collect()] == [("1", "CHANGED", "name")]
    assert not agreement(first, second, "id", unequal=unequal).first().agrees
