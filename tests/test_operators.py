import random
from itertools import accumulate, product

import pytest
from pyspark.sql import functions as F

from chronomart.model import CUSTOMER
from chronomart.operators.components import connected_components
from chronomart.operators.extracts import get_distinct_states
from chronomart.operators.frames import from_records
from chronomart.operators.joins import join_dimension
from chronomart.operators.ordered import (
    SLICE_COLUMN,
    with_range_slices,
    with_lead,
    with_lag,
    with_running_totals,
)
from chronomart.operators.satellites import (
    build_satellite_rows,
    build_satellite_rows_with_reverts,
)
from chronomart.storage.scratch import materialise
from tests.support import (
    customer,
    day,
    make_source_df,
    many_partitions,
    spark_settings,
    to_sorted_tuples,
)


def make_df(spark, ddl, rows):
    column_names = [column.split()[0] for column in ddl.split(",")]
    return from_records(spark, [dict(zip(column_names, row)) for row in rows], ddl)


@pytest.mark.parametrize("with_reverts", [False, True])
def test_satellite_versions_match_row_by_row_load_for_all_short_histories(
    spark, with_reverts
):
    rows, expected = [], []
    for key, history in enumerate(product(product("abc", range(3)), repeat=4)):
        tier_by_day = {}
        for load_index, (tier, updated_day) in enumerate(history):
            rows.append(
                customer(
                    key,
                    day(10 + load_index),
                    full_name=str(key),
                    tier=tier,
                    updated_at=day(updated_day),
                )
            )
            tiers_to_compare = (
                [tier_by_day[max(tier_by_day)]]
                if with_reverts and tier_by_day
                else tier_by_day.values()
            )
            if updated_day not in tier_by_day and tier not in tiers_to_compare:
                tier_by_day[updated_day] = tier
        starts = sorted(tier_by_day)
        ends = [*map(day, starts[1:]), None]
        expected += [
            (str(key), day(start), end, tier_by_day[start])
            for start, end in zip(starts, ends)
        ]

    source_df = make_source_df(spark, CUSTOMER.source, rows)
    if with_reverts:
        versions_df = build_satellite_rows_with_reverts(CUSTOMER, source_df)
    else:
        versions_df = build_satellite_rows(
            CUSTOMER, get_distinct_states(CUSTOMER, source_df)
        )
    assert to_sorted_tuples(
        versions_df, "full_name", "load_date", "load_end_date", "tier"
    ) == sorted(expected)


def test_running_totals_carry_across_slices_and_reset_per_group(spark):
    values = [position % 7 - 3 for position in range(200)]
    rows = [(team, *row) for team in "ab" for row in enumerate(values)]
    df = make_df(spark, "team string, position int, value int", rows)
    with many_partitions(spark):
        totals_df = with_running_totals(
            df, ["position"], {"total": F.col("value")}, groups=["team"]
        )
    expected = [(team, *row) for team in "ab" for row in enumerate(accumulate(values))]
    assert to_sorted_tuples(totals_df, "team", "position", "total") == expected


def test_lag_and_lead_cross_slice_boundaries_and_skip_empty_slices(spark):
    rows = [(1 if position % 3 else position % 20, position) for position in range(400)]
    with many_partitions(spark):
        sliced_df = materialise(
            with_range_slices(
                make_df(spark, "key int, position int", rows), ["key", "position"]
            ),
            "slices",
        )
    assert sliced_df.filter("key = 1").select(SLICE_COLUMN).distinct().count() > 3

    filtered_df = sliced_df.filter("position NOT BETWEEN 100 AND 300")
    actual_df = with_lag(filtered_df, "key", "position", F.col("position"), "previous")
    actual_df = with_lead(actual_df, "key", "position", F.col("position"), "next")
    expected = []
    for key in sorted({key for key, _ in rows}):
        positions = [
            position
            for row_key, position in rows
            if row_key == key and not 100 <= position <= 300
        ]
        expected += [
            (key, *row)
            for row in zip(positions, [None, *positions], [*positions[1:], None])
        ]
    assert (
        to_sorted_tuples(actual_df, "key", "position", "previous", "next") == expected
    )


def test_connected_components_handles_long_chain_and_large_star(spark):
    chain = random.Random(3).sample(range(300), 300)
    node_tokens = [
        (node, f"step {step + offset}")
        for step, node in enumerate(chain)
        for offset in (0, 1)
    ]
    node_tokens += [(node, "office") for node in range(1000, 1500)] + [
        (-5, None),
        (-6, None),
    ]
    expected = [
        (-6, -6),
        (-5, -5),
        *((node, 0) for node in range(300)),
        *((node, 1000) for node in range(1000, 1500)),
    ]
    assert (
        to_sorted_tuples(
            connected_components(
                make_df(spark, "node bigint, token string", node_tokens)
            )
        )
        == expected
    )


def test_join_dimension_allows_aqe_skew_join_with_aggregated_dimension(spark):
    fact_df = spark.range(60_000, numPartitions=8).selectExpr(
        "id", "nullif(if(id % 2 = 0, 0, id % 1000), -1) AS key"
    )
    dimension_df = (
        spark.range(2_000)
        .selectExpr("nullif(id % 1000, -1) AS key")
        .groupBy("key")
        .count()
    )
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with spark_settings(spark, skew_join_conf):
        totals_df = (
            join_dimension(fact_df, dimension_df, "key")
            .groupBy("key")
            .agg(F.sum("id"), F.sum("count"))
        )
        assert len(totals_df.collect()) == 501
    assert "skew=true" in totals_df._jdf.queryExecution().executedPlan().toString()
