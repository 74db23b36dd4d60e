"""Test the operators against brute-force references, with skewed keys and broadcasts disabled."""

import itertools
import random
import statistics
from datetime import date, timedelta
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from meterhouse.operators import clipping, near_texts
from meterhouse.operators.components import connected_components
from meterhouse.operators.dedup import keep_last
from meterhouse.operators.intervals import (
    join_covered_days,
    merge_intervals,
    max_claim_per_day,
)
from meterhouse.operators.joins import Lookup, fits_broadcast, expand_links_to_pairs
from meterhouse.operators.quantiles import Median, exact_medians, grouped_quantiles
from meterhouse.operators.running import running_totals
from meterhouse.operators.staging import (
    CHECKPOINT_SETTING,
    create_local_dataframe,
    scratch_folder,
    scratch_scope,
    run_concurrently,
)
from tests.brute_force import (
    edit_distance,
    group_by_key,
    sigma_clip,
    label_connected_components,
)
from tests.compare import assert_same_rows, largest_task_share
from tests.settings import changed_settings

pytestmark = pytest.mark.usefixtures("as_if_large")


def test_keep_last_returns_latest_row_including_nulls(spark):
    df = create_local_dataframe(
        spark, [(1, 5, None), (1, 2, "old"), (2, 1, "x")], "k int, at int, v string"
    )
    assert_same_rows(keep_last(df, ["k"], "at").collect(), [(1, 5, None), (2, 1, "x")])


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_lookup_matches_unsalted_join(spark, how):
    join_key = F.when(F.col("id") % 3 == 0, 4).when(
        F.col("id") % 3 == 1, F.col("id") % 100
    )
    df = spark.range(9000).withColumn("k", join_key)
    lookup_df = spark.range(120).select(
        (F.col("id") % 60).alias("k"), F.col("id").alias("v")
    )
    joined_df = Lookup(lookup_df, "k").join(df, how, spread_by="id")
    assert_same_rows(joined_df.collect(), df.join(lookup_df, "k", how).collect())


def test_salted_lookup_distributes_hot_key(spark):
    df = spark.range(20_000).selectExpr("id", "if(id % 10 > 0, 0, id) AS k")
    joined_df = Lookup(spark.range(20_000).toDF("k"), "k").join(
        df, "left", spread_by="id"
    )
    assert largest_task_share(joined_df) < 0.3


@pytest.mark.parametrize("threshold", ["-1", "1k", "1m"])
def test_orphans_are_marked_at_any_broadcast_threshold(spark, threshold):
    df = spark.range(3000).withColumn(
        "k", F.when(F.col("id") % 3 > 0, F.col("id") % 1010)
    )
    with changed_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        lookup = Lookup(spark.range(1000).toDF("k"), "k")
        marked_rows = lookup.mark_orphans(
            df, "orphan", spread_by="id", probe=df
        ).collect()
    assert sorted(row.id for row in marked_rows) == list(range(3000))
    assert all(
        row.orphan is (row.k is not None and row.k >= 1000) for row in marked_rows
    )


def test_broadcast_depends_on_measured_size(spark):
    narrow_df = spark.range(100)
    wide_df = narrow_df.withColumn("text", F.repeat(F.lit("x"), 1000))
    with changed_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10KB"}):
        assert fits_broadcast(narrow_df)
        assert not fits_broadcast(wide_df)


@pytest.mark.parametrize("link", [(0, 1), (1, 0)])
def test_pair_expansion_distributes_large_group_on_either_side(spark, link):
    members_df = spark.range(10_000).select((F.col("id") < 2).cast("bigint"), "id")
    pairs_df = expand_links_to_pairs(
        members_df, create_local_dataframe(spark, [link], "a bigint, b bigint")
    )
    assert pairs_df.distinct().count() == pairs_df.count() == 2 * 9998
    assert largest_task_share(pairs_df) < 0.3


@pytest.mark.parametrize("group", [[], ["g"]])
def test_running_totals(spark, group):
    rng = random.Random(1)
    rows = [
        (rng.choice([None, "hot", "hot", f"g{n % 40}"]), n, rng.choice([None, -2, 5]))
        for n in range(2000)
    ]
    df = create_local_dataframe(spark, rows, "g string, n int, v int")
    sum_exprs = {"rank": F.lit(1), "so_far": F.col("v")}
    result_df = running_totals(df, group, [F.desc("n")], sum_exprs, {"all": F.col("v")})

    expected = []
    for group_rows in group_by_key(
        (row[0] if group else 0, row) for row in reversed(rows)
    ).values():
        cumsum = list(itertools.accumulate(row[2] or 0 for row in group_rows))
        expected += [
            (*row, i + 1, cumsum[i], cumsum[-1]) for i, row in enumerate(group_rows)
        ]
    assert_same_rows(result_df.collect(), expected)
    assert largest_task_share(result_df) < 0.3


def test_exact_medians(spark):
    rng = random.Random(2)
    columns = {
        "even": [1.0, 2.0, 4.0, 10.0],
        "single": [-7.25],
        "tied": [5.0] * 700 + [rng.uniform(0, 10) for _ in range(300)],
        "dense": [1000 + rng.random() * 1e-7 for _ in range(999)] + [1001.0],
        "tiny": [(-1) ** n * 10.0**-n for n in range(3, 40)],
        "vast": [-1.7e308, 1.6e308, 1.7e308, 1.75e308],
        "unknown": [],
    }
    ddl = ", ".join(f"{name} double" for name in columns)
    medians = exact_medians(
        create_local_dataframe(spark, itertools.zip_longest(*columns.values()), ddl)
    )
    assert medians.pop("unknown") == Median(0, 1000, None)
    for name, median in medians.items():
        values = columns[name]
        expected = (
            statistics.median_low(values) / 2 + statistics.median_high(values) / 2
        )
        assert (median.known, median.missing) == (len(values), 1000 - len(values))
        assert median.value == pytest.approx(expected, rel=1e-15, abs=0)


def test_grouped_quantiles(spark):
    rng = random.Random(3)
    rows = [(rng.choice([0, n % 300]), float(rng.randint(0, 400))) for n in range(1500)]
    df = create_local_dataframe(
        spark, [*rows, (0, None), (-1, None)], "g int, v double"
    )
    quantiles = {"lowest": 0.0, "half": 0.5, "most": 0.9, "highest": 1.0}
    expected = [
        (g, *np.quantile(v, list(quantiles.values())))
        for g, v in group_by_key(rows).items()
    ]
    assert_same_rows(grouped_quantiles(df, ["g"], "v", quantiles).collect(), expected)


def test_merged_intervals_cover_each_day_once(spark):
    rng = random.Random(4)
    start_dates = [date(2024, 1, 1) + timedelta(rng.randrange(200)) for _ in range(120)]
    date_ranges = [
        (day, day + timedelta(rng.choice([0, 1, 3, 20]))) for day in start_dates
    ]
    rows = [(n % 3, *date_range) for n, date_range in enumerate(date_ranges)]

    def expand_to_days(intervals):
        return [
            (k, n)
            for k, a, b in intervals
            for n in range(a.toordinal(), b.toordinal() + 1)
        ]

    df = create_local_dataframe(spark, rows, "k int, first_day date, last_day date")
    merged_df = merge_intervals(df, ["k"])
    assert sorted(expand_to_days(merged_df.collect())) == sorted(
        set(expand_to_days(rows))
    )


def test_range_join_matches_days_to_covering_intervals(spark):
    rng, rows = random.Random(9), []
    days = [
        (n % 3, date(1969, 6, 1) + timedelta(rng.randrange(500))) for n in range(300)
    ]
    for priority, (key, day) in enumerate(days[:150]):
        last_day = (
            day + timedelta(rng.choice([0, 1, 2, 9, 70])) if priority else date.max
        )
        rows.append((key, day, last_day, priority))
    intervals_df = create_local_dataframe(
        spark, rows, "k int, first_day date, last_day date, n int"
    )
    days_df = create_local_dataframe(spark, days, "k int, day date")
    pairs = [(*row, day) for row in rows for k, day in set(days) if k == row[0]]
    pairs = [pair for pair in pairs if pair[1] <= pair[4] <= pair[2]]
    assert_same_rows(
        join_covered_days(intervals_df, days_df, "k", spread_by="n").collect(), pairs
    )
    priorities = group_by_key(((k, day), n) for k, _, _, n, day in pairs)
    expected_max = [
        (*group_key, max(values)) for group_key, values in priorities.items()
    ]
    assert_same_rows(
        max_claim_per_day(intervals_df, days_df, "k", F.col("n")).collect(),
        expected_max,
    )


def test_find_single_edit_pairs(spark):
    rng = random.Random(5)
    texts = sorted(
        {"".join(rng.choices("abé😀", k=rng.randint(1, 5))) for _ in range(300)}
    )
    pairs = itertools.combinations(range(len(texts)), 2)
    expected = [(a, b) for a, b in pairs if edit_distance(texts[a], texts[b]) == 1]
    df = create_local_dataframe(spark, enumerate(texts), "id bigint, text string")
    assert_same_rows(near_texts.find_single_edit_pairs(df).collect(), expected)


def test_nearest_word_searches_every_page(spark, monkeypatch):
    monkeypatch.setattr(near_texts, "_WORDS_PER_PAGE", 2)
    words = ["Kios", "kias", "Ruko", "Gudang", "Pabrik"]
    texts = ["KIUS", "", "gudan", "pabrik"]
    df = create_local_dataframe(spark, zip(texts), "text string")
    result_df = near_texts.with_nearest_word(
        df, "text", create_local_dataframe(spark, zip(words), "w string")
    )
    expected = [
        (t, *min((edit_distance(t.lower(), w.lower()), w) for w in words))
        for t in texts
    ]
    assert_same_rows(result_df.collect(), expected)


def test_connected_components_with_long_chains_hubs_and_cycles(spark):
    rng = random.Random(6)
    shuffled_nodes = rng.sample(range(1000, 1400), 400)
    edges = [*itertools.pairwise(range(-5, 500)), *itertools.pairwise(shuffled_nodes)]
    edges += [(spoke, 2300) for spoke in range(2000, 2300)]
    edges += [rng.sample(range(3000, 3200), 2) for _ in range(150)]
    edges = {tuple(sorted(edge)) for edge in edges}
    roots = label_connected_components(set(itertools.chain(*edges)), edges)
    result_df = connected_components(
        create_local_dataframe(spark, edges, "a bigint, b bigint")
    )
    assert_same_rows(
        result_df.collect(), [(n, root) for n, root in roots.items() if n != root]
    )


def test_sigma_limits(spark, monkeypatch):
    monkeypatch.setattr(clipping, "_GROUPS_PER_PAGE", 3)
    rng = random.Random(7)
    groups = {
        "long tail": [rng.lognormvariate(5, 1) for _ in range(800)],
        "constant": [0.1] * 30,
        "on the limit": [0.0] * 9 + [10.0],
        "single": [7.0],
        "vast": [1.0, 2.0] * 20 + [1e30, 1e200],
    }
    rows = [
        (name, value) for name, values in groups.items() for value in [*values, None]
    ]
    result_df = clipping.sigma_limits(
        create_local_dataframe(spark, rows, "g string, v double"), "g", "v"
    )
    assert_same_rows(
        result_df.collect(), [(name, *sigma_clip(v)) for name, v in groups.items()]
    )


def test_scratch_uses_checkpoint_dir_and_scope_deletes_only_its_own_dirs(spark):
    def create_scratch_dir():
        return Path(scratch_folder(spark, "test").removeprefix("file:"))

    outer_dir = create_scratch_dir()
    with scratch_scope():
        inner_dirs = run_concurrently(spark, create_scratch_dir, create_scratch_dir)
        assert all(path.is_dir() for path in inner_dirs)
    assert outer_dir.is_dir() and not any(path.exists() for path in inner_dirs)
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert outer_dir.parent == Path(checkpoint_dir.removeprefix("file:"))
