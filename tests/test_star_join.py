"""The grid star join returns the rows of the plain join for any grid."""

import random

from carrel.operators.star import star_join


def test_grid_equals_plain_join_on_random_tables(spark):
    rng = random.Random(3)
    # made-up facts with null and orphan keys and repeated rows; dimensions with one row per key
    facts = [(rng.choice([None, *range(12)]), rng.choice([None, *range(7)]), rng.randint(0, 5))
             for _ in range(400)]
    facts += facts[:40]
    fact = spark.createDataFrame(facts, "a long, b long, v int")
    dim_a = spark.createDataFrame([(k, f"a{k}") for k in range(10)], "a long, la string")
    dim_b = spark.createDataFrame([(k, f"b{k}") for k in range(1, 7)], "b long, lb string")
    dims = [(dim_a, "a"), (dim_b, "b")]
    plain = sorted(map(tuple, star_join(fact, dims).select("a", "b", "v", "la", "lb").collect()))
    assert plain
    for shares, spread in (({"a": 5, "b": 3}, 1), ({"a": 2}, 4), ({"a": 1, "b": 1}, 3), ({"b": 7}, 2)):
        grid = star_join(fact, dims, shares=shares, spread=spread).select("a", "b", "v", "la", "lb")
        assert sorted(map(tuple, grid.collect())) == plain, (shares, spread)
