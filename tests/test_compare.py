"""Table comparison: multiset fingerprints and keyed comparison with tolerance."""

from terrace.operators.compare import bag_fingerprint, keyed_mismatches

SCHEMA = "k string, n bigint, x double"


def test_fingerprint_is_order_free_and_counts_repeats(spark):
    a = spark.createDataFrame([("a", 1, 1.0), ("a", 1, 1.0), (None, 2, float("nan"))], SCHEMA)
    b = spark.createDataFrame([(None, 2, float("nan")), ("a", 1, 1.0), ("a", 1, 1.0)], SCHEMA).repartition(3)
    c = spark.createDataFrame([("a", 1, 1.0), (None, 2, float("nan"))], SCHEMA)
    assert tuple(bag_fingerprint(a)) == tuple(bag_fingerprint(b))
    assert tuple(bag_fingerprint(a)) != tuple(bag_fingerprint(c))


def test_keyed_comparison_treats_null_keys_and_nan_as_equal(spark):
    a = spark.createDataFrame([(None, 1, 2.0), ("b", 2, float("nan")), ("c", 3, 1e6)], SCHEMA)
    b = spark.createDataFrame([(None, 1, 2.0), ("b", 2, float("nan")), ("c", 3, 1e6 * (1 + 1e-12))], SCHEMA)
    assert keyed_mismatches(a, b, ["k"]) == 0


def test_keyed_comparison_finds_differences(spark):
    a = spark.createDataFrame([("a", 1, 2.0), ("b", 2, 3.0)], SCHEMA)
    b = spark.createDataFrame([("a", 1, 2.5), ("c", 2, 3.0)], SCHEMA)
    assert keyed_mismatches(a, b, ["k"]) == 3


def test_replace_keys_swaps_only_changed_keys(spark):
    from terrace.operators.merge import replace_keys

    current = spark.createDataFrame([("a", 1, 1.0), ("b", 2, 2.0), (None, 3, 3.0)], SCHEMA)
    changed = spark.createDataFrame([("b", 9, 9.0), (None, 8, 8.0), ("c", 7, 7.0)], SCHEMA)
    rows = sorted(tuple(r) for r in replace_keys(current, changed, ["k"]).fillna("~", ["k"]).collect())
    assert rows == [("a", 1, 1.0), ("b", 9, 9.0), ("c", 7, 7.0), ("~", 8, 8.0)]
