"""Estimates from daily summaries against exact figures."""

import collections

import pytest

from ticketflow.plans import jobs


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_common_customers_are_within_two_percent(spark, folder, request):
    root = request.getfixturevalue(folder)
    weeks = collections.defaultdict(set)
    dated = jobs.enrich_bookings(spark, root).where("booking_date_only IS NOT NULL")
    for row in dated.selectExpr("date_sub(booking_date_only, CAST(day_of_week AS INT)) AS week", "customer_id").distinct().collect():
        weeks[row["week"]].add(row["customer_id"])
    found = {(r["week"], r["later_week"]): r for r in jobs.returning_customers(spark, root).collect()}
    assert set(found) == {(a, b) for a in weeks for b in weeks if a < b}
    for (a, b), row in found.items():
        assert abs(row["estimated_customers"] - len(weeks[a])) <= 0.02 * len(weeks[a])
        assert abs(row["estimated_common"] - len(weeks[a] & weeks[b])) <= 0.02 * len(weeks[a] | weeks[b])


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_percentiles_are_within_one_point_of_rank(spark, folder, request):
    root = request.getfixturevalue(folder)
    rows = jobs.enrich_bookings(spark, root).where("total_amount IS NOT NULL").select("booking_date_only", "total_amount").collect()
    found = jobs.booking_amount_percentiles(spark, root).collect()
    assert len(found) == 12
    for r in found:
        own = [a for d, a in rows if d is not None and r["start_date"] <= d <= r["end_date"]]
        assert r["bookings"] == len(own) and r["amount"] in own
        assert sum(a < r["amount"] for a in own) <= (r["percentile"] + 1) / 100 * len(own)
        assert sum(a <= r["amount"] for a in own) >= (r["percentile"] - 1) / 100 * len(own)
