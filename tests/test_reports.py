"""Spend reports keep every purchase in every combination; on small invented rows."""

import datetime
from decimal import Decimal

from rivulet.plans import reports


def test_missing_keys_copies_and_subtotals(spark):
    day = datetime.date(2024, 3, 9)
    bought = [("p1", "c1", "m", "a1", day, Decimal("1.00")), ("p2", "c1", "m", "gone", day, Decimal("2.01")), ("p3", None, "m", "a1", None, None)]
    purchases = spark.createDataFrame(bought + bought[:1], "purchid string, custid string, pmid string, amenid string, pdate date, amount decimal(7,2)")
    customers = spark.createDataFrame([("c1", "")], "custid string, province string")
    amenities = spark.createDataFrame([("a1", "cafe")], "amenid string, amenity string")
    rows = reports.spend_report(purchases, customers, amenities).collect()
    found = {(r.grouped_by, r.month, r.province, r.amenity): tuple(r[4:]) for r in rows}
    assert len(found) == len(rows)
    assert found["total", None, None, None] == (3, 1, Decimal("3.01"), Decimal("1.51"))
    assert found["province", None, "", None] == (2, 1, Decimal("3.01"), Decimal("1.51"))
    assert found["province", None, None, None] == (1, 0, None, None)
    assert found["month,amenity", datetime.date(2024, 3, 1), None, None] == (1, 1, Decimal("2.01"), Decimal("2.01"))
    for subset in {r.grouped_by for r in rows}:
        assert sum(r.purchases for r in rows if r.grouped_by == subset) == 3
    assert len({r.grouped_by for r in rows}) == 8
    assert reports.spend_report(purchases.limit(0), customers, amenities).count() == 0
