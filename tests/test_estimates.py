"""Test approximate aggregations against exact results."""

from bisect import bisect_left, bisect_right

import pytest

from chronomart.definitions import get_definition
from chronomart.marts.queries import approx_buyers, approx_status_duration_quantiles
from chronomart.model import ENTITIES
from chronomart.quality.profiles import find_heavy_hitters
from chronomart.quality.queries import approx_extract_profile, approx_heavy_order_keys
from tests.support import run_sql, to_sorted_tuples


@pytest.fixture(params=["sample", "odd", "empty"])
def source_dir(request, data_dir, odd_dir, empty_dir):
    return {"sample": str(data_dir / "sf0.1"), "odd": odd_dir, "empty": empty_dir}[
        request.param
    ]


def is_close(estimate, exact):
    return abs(estimate - exact) <= max(2, 0.05 * exact)


def test_approx_buyers_within_tolerance_at_every_grouping_level(spark, source_dir):
    query = """
        SELECT product_id, date_trunc('week', order_date)::DATE AS week_start, count(DISTINCT customer_id)
        FROM src_orders WHERE status <> 'cancelled' AND extracted_at = (SELECT max(extracted_at) FROM src_orders)
        GROUP BY CUBE (product_id, week_start) HAVING count(*) > 0
    """
    exact = to_sorted_tuples(run_sql(source_dir, query))
    estimated = to_sorted_tuples(
        approx_buyers(spark, source_dir), "product_id", "week_start", "buyers", "level"
    )
    assert [row[:2] for row in estimated] == [row[:2] for row in exact]
    levels = {
        (False, False): "product_week",
        (False, True): "product",
        (True, False): "week",
        (True, True): "total",
    }
    for (product_id, week_start, buyers, level), (*_, exact_count) in zip(
        estimated, exact
    ):
        assert is_close(buyers, exact_count)
        assert level == levels[product_id is None, week_start is None]


def test_duration_quantiles_are_observed_values_within_rank_error(spark, source_dir):
    query = f"""
        SELECT status, list_sort(list((epoch_us(load_end_date) - epoch_us(load_date) + 18000000) // 36000000 * 0.01))
        FROM ({get_definition("sat_order_details")}) WHERE load_end_date IS NOT NULL GROUP BY status
    """
    exact = to_sorted_tuples(run_sql(source_dir, query))
    estimated = to_sorted_tuples(approx_status_duration_quantiles(spark, source_dir))
    assert [row[:2] for row in estimated] == [
        (status, len(durations)) for status, durations in exact
    ]
    for (_, count, *quantiles), (_, durations) in zip(estimated, exact):
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles):
            assert estimate in durations
            assert bisect_left(durations, estimate) <= (probability + 0.005) * count + 1
            assert (
                bisect_right(durations, estimate) >= (probability - 0.005) * count - 1
            )


def test_column_profiles(spark, source_dir):
    query = " UNION ALL ".join(f"""
        SELECT '{entity.name}' AS entity, extracted_at, '{name}' AS name, count(*), count(*) - count({name}),
               count(*) FILTER ({name}::VARCHAR = ''), count(DISTINCT {name}),
               (SELECT count(DISTINCT {name}) FROM {entity.source.name} WHERE extracted_at <= own.extracted_at)
        FROM {entity.source.name} own GROUP BY extracted_at
        """ for entity in ENTITIES for name in entity.source.field_names)
    exact = to_sorted_tuples(run_sql(source_dir, query))
    estimated = to_sorted_tuples(approx_extract_profile(spark, source_dir))
    assert [row[:6] for row in estimated] == [row[:6] for row in exact]
    assert all(
        is_close(estimated_row[column], exact_row[column])
        for estimated_row, exact_row in zip(estimated, exact)
        for column in (6, 7)
    )


def assert_heavy_hitters_found(heavy_hitters, exact_counts, total_rows):
    estimates = {(name, value): estimate for name, value, estimate, _ in heavy_hitters}
    assert {
        key for key, count in exact_counts.items() if count >= 0.01 * total_rows
    } <= set(estimates)
    assert all(
        exact_counts[key] >= 0.005 * total_rows >= abs(estimate - exact_counts[key])
        for key, estimate in estimates.items()
    )
    assert all(row[3] == total_rows for row in heavy_hitters)


def test_finds_heavy_hitter_order_keys(spark, source_dir):
    query = """
        SELECT 'customer_id', customer_id, count(*) FROM src_orders GROUP BY ALL
        UNION ALL SELECT 'product_id', product_id, count(*) FROM src_orders GROUP BY ALL
    """
    exact_counts = {
        (name, value): count
        for name, value, count in to_sorted_tuples(run_sql(source_dir, query))
    }
    assert_heavy_hitters_found(
        to_sorted_tuples(approx_heavy_order_keys(spark, source_dir)),
        exact_counts,
        sum(exact_counts.values()) // 2,
    )


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    key_expr = "CASE WHEN id % 100 = 0 THEN -1 WHEN id % 1000 BETWEEN 1 AND 4 THEN -2 ELSE id END AS key"
    heavy_hitters = to_sorted_tuples(
        find_heavy_hitters(
            spark.range(1_000_000, numPartitions=300).selectExpr(key_expr), ["key"]
        )
    )
    assert_heavy_hitters_found(
        heavy_hitters, {("key", -1): 10_000, ("key", -2): 4_000}, 1_000_000
    )
