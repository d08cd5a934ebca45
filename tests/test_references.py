"""Referential integrity checks with orphans in every layer."""

import pytest

from stratus.operators import references

# Made-up layers: the second row of each refers to nothing, and the third repeats the first.
LAYERS = {
    "locations": ("name string", [("Alpha",), ("Alpha",)]),
    "payloads": ("location string", [("Alpha",), ("alpha",), ("Alpha",)]),
    "hours": ("city string, date string", [("Alpha", "d1"), ("Beta", "d1"), ("Alpha", "d1")]),
    "stg_weather": ("city string, date string", [("Alpha", "d1"), ("Alpha", "d2"), ("Beta", "d1")]),
    "stg_apps": ("category string", [("GAME",), ("",)]),
    "facts": ("city string, date string, category string, weather_label string",
              [("Alpha", "d1", "GAME", "Sunny"), ("Alpha", "d3", "TOOLS", "Rainy"), ("Alpha", "d1", "", "Sunny")]),
    "mart": ("weather_label string, category string", [("Sunny", "GAME"), ("Sunny", "TOOLS"), ("Rainy", "TOOLS")]),
}


@pytest.mark.parametrize("empty", [False, True])
def test_orphans_are_counted_in_each_layer(spark, empty):
    layers = {name: spark.createDataFrame([] if empty else rows, schema) for name, (schema, rows) in LAYERS.items()}
    got = references.reference_checks(layers).orderBy("check_order").collect()
    assert [r.check_name for r in got] == [reference[0] for reference in references.REFERENCES]
    assert [(r.rows_checked, r.orphans) for r in got] == ([(0, 0)] * 6 if empty else [(3, 1)] * 6)
    assert all(r.passed == empty for r in got)
