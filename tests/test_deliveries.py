"""Comparing deliveries: repeats counted copy for copy, however many copies one row has."""

from collections import Counter
from datetime import datetime

from terrace.plans.deliveries import comparable_rows, delivery_overlap, merged_deliveries
from terrace.plans.trips import YELLOW
from tests.test_edge_trips import SOURCE_SCHEMA

T = datetime


def trip(day, total, passengers=1):
    return (1, T(2024, 1, day, 8, 0), T(2024, 1, day, 8, 10), passengers, 2.0, 1, "N", 132, 10, 1, 10.0, 0.5, 0.5, 1.0, 0.0, 1.0, total, 2.5, 0.0)


def test_hot_repeated_row_counts_min_of_copies(spark):
    hot = trip(1, 10.0)
    first_rows = [hot] * 30 + [trip(1, 11.0), trip(2, 12.0), trip(3, 13.0)] + [trip(d, 20.0 + d) for d in range(4, 30)]
    later_rows = [hot] * 45 + [trip(2, 12.0), trip(2, 12.0), trip(3, 99.0), trip(31, 5.0)] + [trip(d, 50.0 + d) for d in range(4, 60 // 2)]
    first = spark.createDataFrame(first_rows, SOURCE_SCHEMA)
    later = spark.createDataFrame(later_rows, SOURCE_SCHEMA)

    result = {r.pickup_date.day: (r.delivery_rows, r.repeated_rows, r.new_rows) for r in delivery_overlap(first, later, YELLOW).collect()}

    first_counts = Counter(first_rows)
    expected = {}
    for row, copies in Counter(later_rows).items():
        day = row[1].day
        total, repeated, new = expected.get(day, (0, 0, 0))
        same = min(copies, first_counts.get(row, 0))
        expected[day] = (total + copies, repeated + same, new + copies - same)
    assert result == expected
    assert result[1] == (45, 30, 15)

    merged = merged_deliveries(first, later, YELLOW)
    assert merged.count() == len(first_rows) + sum(v[2] for v in expected.values())


def test_rows_that_a_later_delivery_lacks_are_not_compared(spark):
    first = spark.range(5_000).selectExpr("id", "IF(id = 7, -0.0D, CAST(id AS DOUBLE)) AS fare", "IF(id = 8, NULL, 'x') AS note")
    later = spark.createDataFrame([(7, 0.0, "x"), (8, 8.0, None), (9, 9.5, "x"), (9_000, 1.0, "x")], "id long, fare double, note string")
    held, compared = comparable_rows(first, later)
    assert held.count() < 50
    assert {row.id for row in compared.intersectAll(held).collect()} == {7, 8}
    assert {row.id for row in compared.exceptAll(held).collect()} == {9, 9_000}
