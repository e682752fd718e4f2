import pytest

from storelens.operators.maintenance import capture_changes
from tests.oracle import assert_matches


def test_capture_changes_rules(spark):
    prev = spark.createDataFrame(
        [("1", ["vip"], "ENABLED"), ("2", None, "ENABLED"), ("3", ["a"], None)],
        "customer_id string, tags array<string>, state string",
    )
    cur = spark.createDataFrame(
        [("1", ["vip"], "ENABLED"), ("2", None, "DISABLED"), ("3", ["a", "b"], None), ("4", [], "INVITED"),
         (None, ["x"], "ENABLED")],
        "customer_id string, tags array<string>, state string",
    )
    got = sorted(r.customer_id for r in capture_changes(prev, cur, "customer_id", ["tags", "state"], "2025-03-01").collect())
    assert got == ["2", "3", "4"]
