from __future__ import annotations

import pytest
from pyspark.sql.functions import spark_partition_id

from spreadloom.operators import skew
from spreadloom.operators.components import connected_components
from tests.support import collect_sorted_rows


@pytest.fixture(scope="module")
def unaided(spark):
    """Return a session with adaptive query execution and automatic broadcast joins disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture(scope="module")
def rows(unaided):
    """Return a skewed DataFrame where a third of the rows have key 7 and another third have a null key."""
    return unaided.range(6000).selectExpr(
        "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id % 500 END AS key", "id"
    )


@pytest.fixture(scope="module")
def lookup(unaided):
    """Return a lookup table with zero, one or two rows per join key."""
    return unaided.range(500).selectExpr("id % 400 AS key", "id AS value")


@pytest.mark.parametrize(
    ("how", "max_hot_keys"), [("inner", 100_000), ("left", 100_000), ("left", 10)]
)
def test_salted_join_matches_unsalted_join(
    rows, lookup, monkeypatch, how, max_hot_keys
):
    monkeypatch.setattr(skew, "MAX_HOT_KEYS", max_hot_keys)
    assert collect_sorted_rows(
        skew.salted_join(rows, lookup, "key", how, part_rows=2)
    ) == collect_sorted_rows(rows.join(lookup, "key", how))


def test_salted_join_distributes_hot_keys_across_partitions(rows, lookup):
    def get_max_partition_fraction(joined_df):
        sizes = [
            size
            for _, size in joined_df.groupBy(spark_partition_id()).count().collect()
        ]
        return max(sizes) / sum(sizes)

    assert get_max_partition_fraction(rows.join(lookup, "key", "left")) > 1 / 3
    assert (
        get_max_partition_fraction(
            skew.salted_join(rows, lookup, "key", "left", part_rows=20)
        )
        < 1 / 5
    )


def test_salted_join_rejects_join_types_that_duplicate_unmatched_lookup_rows(
    rows, lookup
):
    with pytest.raises(ValueError, match="inner and left"):
        skew.salted_join(rows, lookup, "key", "full")


def test_connected_components_maps_star_graph_to_min_node_id(spark):
    edges = spark.range(5000).selectExpr("id AS one", "1L AS other")
    assert collect_sorted_rows(connected_components(edges, "one", "other")) == [
        (node, 0) for node in range(1, 5000)
    ]
