"""Compare the generic operators with brute-force results, using skewed keys and small slice sizes."""

from __future__ import annotations

import math
from collections import Counter
from datetime import timedelta
from fractions import Fraction
from itertools import combinations
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, desc, lit, when

from caretally.functions.exact import MICROS_PER_HOUR
from caretally.operators import intervals
from caretally.operators.graphs import connected_components, trace_roots
from caretally.operators.percentiles import compute_distribution, percentiles_per_group
from caretally.operators.rows import create_small_df
from caretally.operators.running import assign_slices, with_preceding_totals
from caretally.operators.sampling import stratified_sample
from caretally.operators.similarity import find_similar_pairs
from tests.support import MONDAY, rows_of


@pytest.mark.parametrize("keys", [["key"], []])
@pytest.mark.parametrize("slice_rows", [1, 40, 10**9])
def test_running_totals(spark, keys, slice_rows):
    rng = Random(1)
    rows = [
        (rng.choice("hhhhab"), rng.randrange(5), i, rng.randrange(-9, 99))
        for i in range(500)
    ]
    df = create_small_df(
        spark, rows, "key string, at int, id int, value int"
    ).withColumn("copy", col("value"))
    result_df = with_preceding_totals(
        df, keys, ["at", "id"], sums=["value"], maxima=["copy"], slice_rows=slice_rows
    )
    expected = []
    for key, timestamp, row_id, _ in rows:
        preceding_values = [
            row[3]
            for row in rows
            if (not keys or row[0] == key) and row[1:3] < (timestamp, row_id)
        ]
        expected.append(
            (row_id, sum(preceding_values), max(preceding_values, default=None))
        )
    assert rows_of(result_df, "id", "value_before", "copy_before") == expected


def test_slices_skewed_key_with_identical_timestamps(spark):
    df = spark.range(300_000).select(
        when(col("id") < 200_000, -1).otherwise(col("id")).alias("key"), "id"
    )
    sliced_df = assign_slices(
        df.withColumn("at", lit(0)), ["key"], ["at", "id"], slice_rows=10_000
    )
    assert (
        sliced_df.groupBy("key", "_slice").count().agg(F.max("count")).first()[0]
        < 60_000
    )


class TestPercentiles:
    percents = (0, 10, 50, 90, 100)
    values = (0, 0, 1, -1, 7, 10**15, -(10**15), *range(10**9, 10**9 + 30))

    @staticmethod
    def by_sorting(values: list[int], percent: int) -> tuple[int, int, float]:
        position = Fraction(percent, 100) * (len(values) - 1)
        low, high = (
            sorted(values)[rank] for rank in (math.floor(position), math.ceil(position))
        )
        return low, high, float(low + (high - low) * (position % 1))

    def test_per_group(self, spark):
        rng = Random(2)
        groups = {
            size: rng.choices(self.values, k=size) for size in (*range(1, 23), 400)
        }
        groups[0] = [10**9 + rng.randrange(10**5) for _ in range(8_000)]
        df = create_small_df(
            spark,
            [(key, value) for key in groups for value in groups[key]],
            "key int, value bigint",
        )
        result = percentiles_per_group(df, ["key"], "value", self.percents).collect()
        assert len(result) == len(groups)
        for group in result:
            for percent in self.percents:
                low, high, interpolated = self.by_sorting(groups[group.key], percent)
                assert (group[f"p{percent}_floor"], group[f"p{percent}_ceiling"]) == (
                    low,
                    high,
                )
                assert group[f"p{percent}"] == pytest.approx(interpolated, rel=1e-14)

    @pytest.mark.parametrize("size", [1, 2, 11, 653])
    def test_whole_column(self, spark, size):
        clustered_values = [10**18 + 3**power for power in range(33)]
        values = Random(size).choices([*self.values, *clustered_values], k=size)
        distribution = compute_distribution(
            create_small_df(spark, list(zip(values)), "value bigint"),
            "value",
            self.percents,
        )
        assert (distribution.count, distribution.total) == (size, sum(values))
        for percent in self.percents:
            assert (
                distribution.floors[percent],
                distribution.ceilings[percent],
            ) == self.by_sorting(values, percent)[:2]


class TestIntervals:
    """Intervals are aligned to whole hours so that expected results can be computed hour by hour."""

    random = Random(3)
    hours = [
        (
            rng.choice("hhhab"),
            i,
            start,
            start + rng.choice([1, 1, 2, 3, 24, 1 + 400 * (i < 2)]),
        )
        for rng in [random]
        for i, start in enumerate(rng.choices(range(0, 1500, 3), k=300))
    ]

    @pytest.fixture
    def spans(self, spark):
        rows = [
            (key, span_id, self.time(start), self.time(end), 1)
            for key, span_id, start, end in self.hours
        ]
        return create_small_df(
            spark,
            rows,
            "key string, id int, begins timestamp_ntz, ends timestamp_ntz, weight int",
        )

    @staticmethod
    def time(hour: int):
        return MONDAY + timedelta(hours=hour)

    def open_spans(self) -> Counter:
        return Counter(
            (key, hour)
            for key, _, start, end in self.hours
            for hour in range(start, end)
        )

    def test_overlap_counts(self, spans):
        expected = [
            (
                span_id,
                sum(
                    other[0] == key and other[2] < end and start < other[3]
                    for other in self.hours
                )
                - 1,
            )
            for key, span_id, start, end in self.hours
        ]
        assert (
            rows_of(
                intervals.count_overlaps(spans, ["key"], "id", slice_rows=15),
                "id",
                "overlaps",
            )
            == expected
        )

    def test_covered_time_per_week(self, spans):
        weekly_spans_df = intervals.split_by_week(
            intervals.trim_overlaps(spans, ["key"], "id", slice_rows=15)
        )
        covered_hours = Counter()
        for span in weekly_spans_df.collect():
            covered_hours[span.key, span.week_start] += (
                span.ends - span.begins
            ) // timedelta(hours=1)
        assert dict(covered_hours) == Counter(
            (key, self.time(hour // 168 * 168).date())
            for key, hour in self.open_spans()
        )

    def test_daily_peaks(self, spans):
        peaks = {}
        for (key, hour), count in sorted(
            self.open_spans().items(), key=lambda item: (item[1], -item[0][1])
        ):
            peaks[key, self.time(hour).date()] = (count, self.time(hour))
        expected = sorted((*group_key, *peak) for group_key, peak in peaks.items())
        assert (
            rows_of(intervals.compute_daily_peaks(spans, ["key"], "id", slice_rows=15))
            == expected
        )

    def test_sessions(self, spans):
        sessions = []
        for key, _, start, end in sorted(
            self.hours, key=lambda span: (span[0], span[2])
        ):
            if sessions and sessions[-1][0] == key and start < sessions[-1][2] + 8:
                sessions[-1][2:] = max(sessions[-1][2], end), sessions[-1][3] + 1
            else:
                sessions.append([key, start, end, 1])
        expected = [
            (key, self.time(start), self.time(end), count)
            for key, start, end, count in sessions
        ]
        assert (
            rows_of(intervals.sessionize(spans, ["key"], 8 * MICROS_PER_HOUR, "weight"))
            == expected
        )


def test_connected_components(spark):
    rng = Random(4)
    chain = [(i, i + 1) for i in range(200)]
    star = [(300, i) for i in range(301, 500)]
    edges = (
        chain
        + star
        + [(rng.randrange(600, 900), rng.randrange(600, 900)) for _ in range(160)]
    )
    components = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    labels_df = connected_components(create_small_df(spark, edges, "a int, b int"))
    result_df = labels_df.groupBy("component").agg(collect_list("node"))
    expected = {
        tuple(sorted(component))
        for component in components.values()
        if len(component) > 1
    }
    assert sorted(tuple(sorted(nodes)) for _, nodes in result_df.collect()) == sorted(
        expected
    )


def test_trace_roots(spark):
    rng = Random(5)
    parents = {i: i - 1 if i else None for i in range(300)}
    parents |= {i: i - 1 for i in range(301, 340)} | {
        300: 320,
        340: 340,
        341: 9999,
        342: 341,
    }
    parents |= {
        i: rng.choice([None, 9999, *rng.sample(range(400, 600), 8)])
        for i in range(400, 600)
    }
    expected = []
    for node in (node for node, parent in parents.items() if parent is not None):
        root, depth = node, 0
        while parents[root] in parents and depth < 1000:
            root, depth = parents[root], depth + 1
        status = "ok" if parents[root] is None else "dangling"
        expected.append(
            (node, root, depth, status) if depth < 1000 else (node, None, None, "cycle")
        )
    assert rows_of(
        trace_roots(
            create_small_df(spark, list(parents.items()), "node int, parent int")
        )
    ) == sorted(expected)


def edit_distance(source: str, target: str) -> int:
    costs = list(range(len(target) + 1))
    for source_char in source:
        prev_costs, costs = costs, [costs[0] + 1]
        for i, target_char in enumerate(target):
            costs.append(
                min(
                    prev_costs[i] + (source_char != target_char),
                    prev_costs[i + 1] + 1,
                    costs[i] + 1,
                )
            )
    return costs[-1]


@pytest.mark.parametrize(
    ("max_edits", "crowded_above"), [(1, 3), (2, 0), (2, 3), (2, 1000), (3, 1000)]
)
def test_similar_pairs(spark, max_edits, crowded_above):
    rng = Random(6)
    texts = [
        "".join(rng.choices("ab é\N{GRINNING FACE}", k=rng.randrange(1, 7)))
        for _ in range(150)
    ]
    texts += (
        ["same"] * 12
        + ["sane"] * 9
        + ["x" * 90, "x" * 92, "y" + "x" * 88 + "y", "x" * 40 + "yyy" + "x" * 47]
    )
    rows = [
        (i, rng.choice([1, 1, 1, 2]) if i < 150 else 1, text)
        for i, text in enumerate(texts)
    ]
    distances = [
        (a[0], b[0], a[1], edit_distance(a[2], b[2]))
        for a, b in combinations(rows, 2)
        if a[1] == b[1]
    ]
    df = create_small_df(spark, rows, "id int, office int, name string")
    result_df = find_similar_pairs(
        df, "id", ["office"], "name", max_edits, crowded_above, tile_rows=4
    )
    assert rows_of(result_df) == [pair for pair in distances if pair[3] <= max_edits]


def test_stratified_sample_has_exact_sizes_and_ignores_row_order(spark):
    sizes = {"hot": 30_000, "": 1, "fifty": 50, "fifty-one": 51}
    rows = [(key, f"{key}{i}") for key, size in sizes.items() for i in range(size)]
    df = create_small_df(spark, rows, "key string, id string")
    sample = rows_of(stratified_sample(df, ["key"], "id", 50))
    expected_counts = {(key, size): math.ceil(size / 50) for key, size in sizes.items()}
    assert Counter((key, size) for key, _, size in set(sample)) == expected_counts
    assert (
        rows_of(
            stratified_sample(df.orderBy(desc("id")).repartition(5), ["key"], "id", 50)
        )
        == sample
    )
    assert rows_of(stratified_sample(df, ["key"], "id", 50, seed=1)) != sample
    first_half_count = sum(
        int(row_id[3:]) < 15_000 for key, row_id, _ in sample if key == "hot"
    )
    assert 250 < first_half_count < 350
