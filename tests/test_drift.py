"""Drift between months of an export, by hand-computed shares."""

from __future__ import annotations

from datetime import datetime, timezone

import pytest

from ordersift.operators.drift import export_drift


def test_months_are_compared_with_all_earlier_ones(spark):
    def at(month, day=1, hour=0):
        return datetime(2024, month, day, hour, tzinfo=timezone.utc)

    rows = [
        (at(1), "Website", 1.0), (at(1), "Website", 2.0), (at(1), None, None), (at(1, 31, 23), "App", 2.0),
        (at(2), "Website", 2.0), (at(2), "Shop", 9.0), (at(3), None, None),
        (at(4), "Shop", 1.0), (at(4), "Shop", 1.0),
    ]
    orders = spark.createDataFrame(rows, "exported_at timestamp, channel string, unit_price double")
    found = {(r.month, r.column_name): tuple(r)[2:] for r in export_drift(orders, ["channel"], ["unit_price"]).collect()}
    assert found == {
        ("2024-01", "channel"): (4, 0.25, None, None), ("2024-01", "unit_price"): (4, 0.25, None, None),
        # Website 2/3 to 1/2, App 1/3 to 0, Shop 0 to 1/2; one of three prices was up to 1, none is now, and half are up to 2.
        ("2024-02", "channel"): (2, 0.0, pytest.approx(0.5), 0.5), ("2024-02", "unit_price"): (2, 0.0, 0.5, None),
        ("2024-03", "channel"): (1, 1.0, None, None), ("2024-03", "unit_price"): (1, 1.0, None, None),
        # Of five earlier labels one was Shop; of five earlier prices one was up to 1.
        ("2024-04", "channel"): (2, 0.0, pytest.approx(0.8), 0.0), ("2024-04", "unit_price"): (2, 0.0, pytest.approx(0.8), None),
    }
    assert export_drift(orders.limit(0), ["channel"], ["unit_price"]).collect() == []
