"""Tests that compare the operators with brute-force references and check partition balance under data skew."""

import random
from collections import Counter, defaultdict
from decimal import Decimal
from itertools import combinations, pairwise

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    desc,
    expr,
    lit,
    nullif,
    spark_partition_id,
    when,
)

from tests.building import create_df
from tests.by_hand import merge_overlapping_sets, reference_sigma_clip
from tests.comparing import assert_same_rows, plan_of, collect_rows
from tillframe.functions.ordering import SortOrder, ascending, descending
from tillframe.operators import cooccurrence
from tillframe.operators.components import connected_components
from tillframe.operators.expansion import repeat_rows
from tillframe.operators.joins import (
    semi_join,
    hot_values,
    join_group_aggregates,
    lookup,
)
from tillframe.operators.merging import flag_first, get_latest_per_key, upsert
from tillframe.operators.outliers import trimmed_mean
from tillframe.operators.ranking import (
    sort_rows,
    top_k_with_ties,
    top_n,
    with_ranks,
    with_prefix_sums,
)
from tillframe.operators.totals import add_up, cross_tab


@pytest.fixture(scope="module")
def spark_with_fixed_tasks(spark):
    """Return a session with broadcast joins and AQE disabled, so that partition sizes reveal any skew."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "32")
    return session


def make_skewed_df(spark, hot_key=0):
    """Return 32,000 rows in 32 partitions, with 90% of the rows sharing the hot key."""
    key = when(col("id") % 10 == 0, col("id")).otherwise(lit(hot_key).cast("long"))
    return spark.range(32_000, numPartitions=32).select(key.alias("key"))


def get_max_partition_share(df):
    partition_sizes = Counter(
        row.task for row in df.withColumn("task", spark_partition_id()).collect()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


class TestJoins:
    @pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
    def test_salted_lookup_matches_plain_join(self, spark_without_broadcasts, how):
        df = make_skewed_df(spark_without_broadcasts).withColumn(
            "key", nullif("key", lit(10))
        )
        dim_df = spark_without_broadcasts.range(0, 32_000, 20).select(
            col("id").alias("key"), "id"
        )
        assert_same_rows(lookup(df, {"key": dim_df}, how), df.join(dim_df, "key", how))

    @pytest.mark.parametrize("hot_key", [0, None])
    def test_lookup_spreads_hot_key_across_partitions(
        self, spark_with_fixed_tasks, hot_key
    ):
        df = make_skewed_df(spark_with_fixed_tasks, hot_key)
        dim_df = spark_with_fixed_tasks.range(32_000).select(
            col("id").alias("key"), "id"
        )
        assert get_max_partition_share(df.join(dim_df, "key", "left")) > 0.9
        assert get_max_partition_share(lookup(df, {"key": dim_df}, "left")) < 0.2

    def test_only_values_above_skew_threshold_are_hot(self, spark):
        """A hundred values are frequent, but only the one that holds a third of the rows is salted."""
        key = when(col("id") % 3 == 0, -1).otherwise(col("id") % 100).alias("key")
        hot_values_df = hot_values(
            spark.range(1_000_000).select(key, "id"), [("id",), ("key",)]
        )
        assert [(row.key, row.pieces) for row in hot_values_df.collect()] == [(1, 16)]
        assert "ReusedExchange" in plan_of(hot_values_df)

    def test_lookup_broadcasts_only_below_threshold(self, spark):
        df = spark.range(10_000_000)
        assert "Broadcast" in plan_of(lookup(df, {"id": spark.range(1000)}))
        assert "Broadcast" not in plan_of(lookup(df, {"id": spark.range(10_000_000)}))

    def test_lookup_rejects_key_type_mismatch_and_full_join(self, spark):
        with pytest.raises(TypeError):
            lookup(spark.range(3), {"id": create_df(spark, "id int", [])})
        with pytest.raises(ValueError):
            lookup(spark.range(3), {"id": spark.range(3)}, "full")

    def test_null_keys_match_in_aggregate_join_but_not_semi_join(self, spark):
        df = create_df(spark, "name string, n int", [("a", 1), (None, 2), ("", 3)])
        agg_df = create_df(spark, "name string, m int", [("a", 10), (None, 20)])
        assert_same_rows(
            join_group_aggregates(df, agg_df, ["name"]), [("a", 1, 10), (None, 2, 20)]
        )
        assert_same_rows(semi_join(df, agg_df.union(agg_df), ["name"]), [("a", 1)])


def ranks_before(left, right, order):
    if left is None or right is None:
        return left != right and (left is None) == order.nulls_first
    return left > right if order.descending else left < right


def reference_ranks(rows, order, grouped):
    return [
        (
            group,
            value,
            1
            + sum(
                ranks_before(other_value, value, order)
                for other_group, other_value in rows
                if other_group == group or not grouped
            ),
        )
        for group, value in rows
    ]


rank_input_strategy = st.lists(
    st.tuples(st.sampled_from(["a", "", None]), st.none() | st.integers(-6, 6)),
    min_size=25,
)
orders = st.builds(SortOrder, st.just("value"), st.booleans(), st.booleans())


class TestRanking:
    @given(
        rows=rank_input_strategy,
        order=orders,
        grouped=st.booleans(),
        k=st.integers(1, 12),
    )
    def test_ranks_and_top_k_match_reference(self, spark, rows, order, grouped, k):
        df = create_df(spark, "team string, value int", rows)
        group_cols = ["team"] if grouped else []
        expected = reference_ranks(rows, order, grouped)
        assert_same_rows(with_ranks(df, order, {"rank": group_cols}), expected)
        assert_same_rows(
            top_k_with_ties(df, order, k, group_cols),
            [row for row in expected if row[2] <= k],
        )

    def test_prefix_sums_accumulate_across_partitions(self, spark_with_fixed_tasks):
        rng = random.Random(0)
        teams = ["a", "a", "b", None]
        values = [None, *range(60)]
        rows = [
            (rng.choice(teams), rng.choice(values), rng.randrange(9))
            for _ in range(300)
        ]
        df = create_df(
            spark_with_fixed_tasks, "team string, value int, weight int", rows
        )
        order = descending("value")
        expected = [
            (
                *row,
                sum(
                    weight
                    for team, value, weight in rows
                    if team == row[0] and ranks_before(value, row[1], order)
                ),
                sum(weight for team, value, weight in rows if (team, value) == row[:2]),
            )
            for row in rows
        ]
        assert_same_rows(with_prefix_sums(df, order, col("weight"), ["team"]), expected)

    def test_top_n_breaks_ties_by_name(self, spark):
        rows = [(None, 5), ("b", 5), ("é", 5), ("Z", 5), ("x", None), ("y", 1)]
        df = create_df(spark, "name string, value int", rows)
        assert [
            row.name for row in top_n(df, descending("value"), 4, ["name"]).collect()
        ] == ["x", "Z", "b", "é"]

    @pytest.mark.parametrize(
        "operator",
        [
            lambda df: with_ranks(df, ascending("key"), {"rank": []}),
            lambda df: top_k_with_ties(df, ascending("key"), 3),
            lambda df: sort_rows(df, ascending("key")),
        ],
        ids=["rank", "top_k", "sort"],
    )
    def test_tied_rows_are_spread_across_partitions(
        self, spark_with_fixed_tasks, operator
    ):
        assert (
            get_max_partition_share(operator(make_skewed_df(spark_with_fixed_tasks)))
            < 0.2
        )


class TestTotals:
    def test_cross_tab_keeps_keys_without_pivot_values(self, spark):
        df = create_df(
            spark,
            "key int, year int, n int",
            [(1, 2012, 3), (1, 2012, 4), (2, 2011, 5), (3, 2013, None)],
        )
        result = cross_tab(df, ["key"], "year", {"y0": 2012, "y1": 2013}, "n")
        assert_same_rows(result, [(1, 7, None), (2, None, None), (3, None, None)])

    def test_add_up_preserves_types_and_nulls(self, spark):
        totals_df = create_df(
            spark, "amount decimal(24,4), key int", [(1, None), (2, None), (None, 1)]
        )
        assert add_up(totals_df, ["key"]).dtypes == totals_df.dtypes
        assert_same_rows(add_up(totals_df, ["key"]), [(3, None), (None, 1)])


class TestMerging:
    def test_latest_per_key_preserves_null_values(self, spark):
        rows = [(1, 5, 1, "b"), (1, 5, 2, None), (1, 4, 3, "c")]
        df = create_df(spark, "key int, time int, id int, text string", rows)
        assert collect_rows(get_latest_per_key(df, ["key"], ["time", "id"])) == [
            (1, 5, 2, None)
        ]

    def test_upsert_replaces_all_rows_of_a_key(self, spark):
        target_df = create_df(
            spark,
            "key int, text string",
            [(1, "a"), (1, "b"), (2, "c"), (2, "c"), (None, "d")],
        )
        updates_df = create_df(spark, "key int, text string", [(1, None), (3, "e")])
        assert_same_rows(
            upsert(target_df, updates_df, ["key"]),
            [
                (1, None, "updated"),
                (2, "c", "kept"),
                (2, "c", "kept"),
                (None, "d", "kept"),
                (3, "e", "inserted"),
            ],
        )

    def test_first_row_is_flagged_across_partitions(self, spark_with_fixed_tasks):
        df = spark_with_fixed_tasks.range(100, numPartitions=7).withColumn(
            "key", nullif(col("id") % 3, lit(0))
        )
        flagged_df = flag_first(df, ["key"], [desc("id")], "first")
        assert_same_rows(
            flagged_df.select("id", "first"), [(n, n >= 97) for n in range(100)]
        )

    def test_flag_first_avoids_skew_and_flags_one_duplicate_per_key(
        self, spark_with_fixed_tasks
    ):
        flagged_df = flag_first(
            make_skewed_df(spark_with_fixed_tasks), ["key"], ["key"], "first"
        )
        assert get_max_partition_share(flagged_df) < 0.2
        assert_same_rows(
            flagged_df.where("first").select("key"),
            [(key,) for key in range(0, 32_000, 10)],
        )


class TestLostExecutors:
    """When an executor is lost, Spark recomputes only the shuffle files it held. Results must not change."""

    @staticmethod
    def survives_partial_recomputation(df):
        spark_env = df.sparkSession._jvm.org.apache.spark.SparkEnv.get()
        tracker = spark_env.mapOutputTracker()
        shuffle_server_id = spark_env.blockManager().shuffleServerId()
        first_shuffle_id = df.sparkSession._jsc.sc().newShuffleId()
        expected = Counter(collect_rows(df))
        for shuffle_id in filter(
            tracker.containsShuffle, range(first_shuffle_id, first_shuffle_id + 10)
        ):
            for map_index in range(0, tracker.getNumAvailableOutputs(shuffle_id), 2):
                tracker.unregisterMapOutput(shuffle_id, map_index, shuffle_server_id)
        return Counter(collect_rows(df)) == expected

    def test_salted_join_and_flag_first_are_stable_under_recomputation(
        self, spark_with_fixed_tasks
    ):
        dim_df = spark_with_fixed_tasks.range(32_000).select(
            col("id").alias("key"), "id"
        )
        joined_df = lookup(make_skewed_df(spark_with_fixed_tasks), {"key": dim_df})
        assert self.survives_partial_recomputation(
            flag_first(joined_df, ["key"], ["id"], "first")
        )

    def test_nondeterministic_salt_is_unstable_under_recomputation(
        self, spark_with_fixed_tasks
    ):
        salted_df = spark_with_fixed_tasks.range(1000).withColumn(
            "salt", expr("reflect('java.lang.Math', 'random')")
        )
        regrouped_df = (
            salted_df.groupBy("salt").agg(F.max("id").alias("id")).groupBy("id").count()
        )
        assert not self.survives_partial_recomputation(regrouped_df)


def test_repeated_rows_are_numbered_and_spread_across_partitions(
    spark_with_fixed_tasks,
):
    counts_df = create_df(
        spark_with_fixed_tasks, "times long", [(0,), (1,), (200_001,), (None,)]
    )
    repeated_df = repeat_rows(counts_df, "times", "n")
    summary_df = repeated_df.groupBy("times").agg(
        F.count("*"), count_distinct("n"), F.min("n"), F.max("n")
    )
    assert_same_rows(
        summary_df, [(1, 1, 1, 1, 1), (200_001, 200_001, 200_001, 1, 200_001)]
    )
    assert get_max_partition_share(repeated_df) < 0.25


class TestComponents:
    @staticmethod
    def groups_of(spark, edges):
        nodes_by_component = defaultdict(list)
        for node, component in collect_rows(
            connected_components(create_df(spark, "a long, b long", edges))
        ):
            nodes_by_component[component].append(node)
        assert all(
            component in nodes for component, nodes in nodes_by_component.items()
        )
        return sorted(map(sorted, nodes_by_component.values()))

    def test_handles_long_chain_star_and_edge_cases(self, spark):
        chain = list(range(500))
        spokes = list(range(1001, 1400))
        edge_cases = [(-5, 2**40), (2**40, -5), (700, 700), (800, None)]
        edges = [*pairwise(chain), *[(spoke, 1000) for spoke in spokes], *edge_cases]
        assert self.groups_of(spark, edges) == [[-5, 2**40], chain, [1000, *spokes]]

    def test_random_graph_matches_reference(self, spark_without_broadcasts):
        rng = random.Random(0)
        edges = [tuple(rng.sample(range(90), 2)) for _ in range(55)]
        assert self.groups_of(spark_without_broadcasts, edges) == sorted(
            map(sorted, merge_overlapping_sets(edges))
        )


class TestFrequentPairs:
    @staticmethod
    def members_of(spark, baskets):
        rows = [
            (basket, item) for basket, items in enumerate(baskets) for item in items
        ]
        return create_df(spark, "basket long, item long", rows)

    @pytest.mark.parametrize(
        "min_baskets, block_size", [(1, 4), (2, 2), (3, 5), (4, 100)]
    )
    def test_matches_brute_force_pair_counts(
        self, spark_without_broadcasts, min_baskets, block_size
    ):
        rng = random.Random(min_baskets)
        baskets = [
            rng.sample(range(-5, 35), rng.choice([1, 2, 3, 3, 6, 6, 12, 25]))
            for _ in range(30)
        ]
        pair_counts = Counter(
            pair for items in baskets for pair in combinations(sorted(items), 2)
        )
        basket_items_df = self.members_of(spark_without_broadcasts, baskets)
        result = cooccurrence.find_frequent_pairs(
            basket_items_df, min_baskets, block_size
        )
        assert_same_rows(
            result,
            [
                (*pair, count)
                for pair, count in pair_counts.items()
                if count >= min_baskets
            ],
        )

    def test_large_baskets_are_not_exploded_into_pairs(self, spark):
        """Each of the two large baskets has five billion pairs, so this finishes only if they are never generated."""
        items = range(100_000)
        baskets = [items, items, *[(item, item + 1) for item in items[::2]]]
        result = cooccurrence.find_frequent_pairs(self.members_of(spark, baskets), 3)
        assert_same_rows(result, [(item, item + 1, 3) for item in items[::2]])

    def test_large_baskets_pair_only_items_meeting_min_support(self, spark):
        """Any two of the three baskets share 30,000 items, but only three items appear in all of them."""
        first, second, third = (
            range(start, start + 30_000) for start in (0, 30_000, 60_000)
        )
        common = [-3, -2, -1]
        large_baskets = [
            [*first, *second, *common],
            [*second, *third, *common],
            [*first, *third, *common],
        ]
        result = cooccurrence.find_frequent_pairs(
            self.members_of(spark, large_baskets + [[item] for item in range(90_000)]),
            3,
        )
        assert_same_rows(result, [(*pair, 3) for pair in combinations(common, 2)])


def test_trimmed_mean_matches_reference(spark):
    rng = random.Random(0)
    groups = {
        "exactly three deviations": ["0.1"] * 9 + ["0.7"],
        "just beyond": ["0.1"] * 10 + ["0.7"],
        "both ends": [1, 2, 3] * 20 + [-900, 900, 40],
        "too large for exact squares": [1, 2] * 10 + [10**19],
        "large and constant": ["3333333333333333333.3333"] * 3,
        "single": [5],
        None: [round(rng.lognormvariate(3, 1.2), 4) for _ in range(150)],
    }
    rows = [(name, value) for name, values in groups.items() for value in values] + [
        ("single", None),
        ("void", None),
    ]
    result = trimmed_mean(
        create_df(spark, "name string, amount decimal(24,4)", rows), ["name"], "amount"
    )
    assert_same_rows(
        result,
        [(name, *reference_sigma_clip(values)) for name, values in groups.items()],
    )


def test_trimmed_mean_keeps_values_at_exactly_three_sigma_for_any_group_size(spark):
    high = Decimal("3829467736.1724")
    low = Decimal("1111138194.9380")
    amount = when(col("id") % 10 == 0, high).otherwise(low).cast("decimal(24,4)")
    df = spark.range(100_010).select(
        (col("id") < 10).alias("small"), amount.alias("amount")
    )
    for sign in (1, -1):
        result = trimmed_mean(
            df.withColumn("amount", col("amount") * sign), ["small"], "amount"
        )
        assert_same_rows(
            result,
            [
                (size == 10, size, size, sign * 1382971149.06144, 0)
                for size in (10, 100_000)
            ],
        )


def test_hot_key_detection_runs_once_per_table(spark_without_broadcasts):
    spark = spark_without_broadcasts
    sc = spark_without_broadcasts.sparkContext
    for job_group in ("first lookup", "second lookup"):
        sc.setLocalProperty("spark.jobGroup.id", job_group)
        lookup(spark.range(12_345), {"id": spark.range(3)})
    sc.setLocalProperty("spark.jobGroup.id", None)
    get_job_ids = sc.statusTracker().getJobIdsForGroup
    assert get_job_ids("first lookup") and not get_job_ids("second lookup")
