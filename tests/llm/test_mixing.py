"""Tests that source mixing matches a sequential reference and deviates from target shares by less than one block."""

import itertools
import math
import random
from collections import Counter
from fractions import Fraction

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lossbook.llm import queries
from lossbook.llm.mixing import sort_by_mix_order, mix_sources
from lossbook.llm.pfair import FluidSchedule, Stream, schedule_blocks
from lossbook.operators.frames import create_small_df

STREAMS = st.lists(
    st.builds(Stream, st.integers(1, 40), st.integers(1, 12), st.integers(1, 3)),
    min_size=1,
    max_size=6,
)


def documents(spark, rows):
    return create_small_df(
        spark, rows, "doc_id long, source string, text string"
    ).repartition(3)


def one_letter_documents(spark, sizes: dict):
    return documents(
        spark, [(key, name, "x") for key, name in enumerate(Counter(sizes).elements())]
    )


def reference_mix_order(weights: dict, sizes: dict) -> list:
    def get_fluid_time(name, blocks: int) -> Fraction:
        return sum(
            min(sizes[other], Fraction(blocks) * weights[other] / weights[name])
            for other in weights
        )

    scheduled, order = Counter(), []
    while active := [name for name in weights if scheduled[name] < sizes[name]]:
        released = [
            name
            for name in active
            if math.floor(get_fluid_time(name, scheduled[name])) <= len(order)
        ]
        order.append(
            min(
                released,
                key=lambda name: math.ceil(get_fluid_time(name, scheduled[name] + 1)),
            )
        )
        scheduled[order[-1]] += 1
    return order


def fluid_shares(
    weights: np.ndarray, sizes: np.ndarray, source_index: int, times: np.ndarray
) -> np.ndarray:
    breakpoints = np.minimum(sizes, np.sort([0, *(sizes / weights)])[:, None] * weights)
    return np.interp(times, breakpoints.sum(axis=1), breakpoints[:, source_index])


@settings(deadline=None)
@given(STREAMS)
def test_stream_schedule_matches_per_source_reference_with_lag_under_one_block(streams):
    sources = {
        (i, member): stream
        for i, stream in enumerate(streams)
        for member in range(stream.members)
    }
    weights, sizes = (
        {name: stream[field] for name, stream in sources.items()} for field in (0, 1)
    )
    schedule = FluidSchedule(streams).earliest_deadline_first([0] * len(streams))
    order = [(i, subtask % streams[i].members) for i, subtask, *_ in schedule]
    assert order == reference_mix_order(weights, sizes)
    for source_index, name in enumerate(sources):
        arrays = (np.array(list(values.values())) for values in (weights, sizes))
        ideal_blocks = fluid_shares(*arrays, source_index, np.arange(1, len(order) + 1))
        assert (
            np.abs(
                np.cumsum([scheduled == name for scheduled in order]) - ideal_blocks
            ).max()
            < 1 - 1e-9
        )


@settings(deadline=None)
@given(STREAMS, st.integers(1, 30))
def test_schedule_can_resume_from_any_slot(streams, step):
    fluid = FluidSchedule(streams)
    order = list(fluid.earliest_deadline_first([0] * len(streams)))
    for start in range(step, len(order), step):
        scheduled = fluid.turns_before(
            start, {stream: slack for stream, _, slack in fluid.rooms(0, start)}
        )
        assert (
            list(itertools.islice(fluid.earliest_deadline_first(scheduled), step))
            == order[start:][:step]
        )


def test_distributed_schedule_matches_single_pass(spark):
    rng = random.Random(0)
    streams = [
        Stream(rng.choice([1, 3, 50, 900]), rng.randint(1, 200), rng.randint(1, 4))
        for _ in range(12)
    ]
    order = FluidSchedule(streams).earliest_deadline_first([0] * 12)
    member_offsets = np.cumsum([0, *[stream.members for stream in streams]])
    expected = [
        (
            member_offsets[i] + subtask % streams[i].members,
            subtask // streams[i].members,
            *window,
            slot,
        )
        for slot, (i, subtask, *window) in enumerate(order)
    ]
    assert (
        schedule_blocks(spark, streams, run_slots=17).orderBy("slot").collect()
        == expected
    )


def test_skewed_weights_keep_lag_under_one_block_over_a_million_slots(spark):
    weights = np.array([10**6, 10**7, 11])
    sizes = np.array([100_000, 900_000, 5])
    streams = [
        Stream(int(weight), int(blocks)) for weight, blocks in zip(weights, sizes)
    ]
    order = schedule_blocks(spark, streams).toArrow().sort_by("slot")
    assert np.array_equal(order["slot"], np.arange(sizes.sum()))
    for source_index in range(3):
        ideal_blocks = fluid_shares(
            weights, sizes, source_index, np.arange(1, len(order) + 1)
        )
        assert (
            np.abs(
                np.cumsum(order["member"].to_numpy() == source_index) - ideal_blocks
            ).max()
            < 1
        )


def test_explicit_weights_match_reference_order_up_to_budget(spark):
    weights = {"web": 0.55, None: 0.3, "code": 0.15, "rare": 1e-6}
    sizes = {"web": 300, None: 50, "code": 100, "rare": 3, "unwanted": 5}
    docs = one_letter_documents(spark, sizes)
    explicit_weights = {**weights, "absent": 1, "unwanted": 0}
    mixed = (
        mix_sources(docs, explicit_weights, budget=400, block_size=1)
        .orderBy(F.asc_nulls_last("slot"))
        .collect()
    )

    expected = reference_mix_order(
        {name: Fraction(str(weight)) for name, weight in weights.items()}, sizes
    )
    assert [row.source for row in mixed] == expected + ["unwanted"] * 5
    assert [row.in_mix for row in mixed] == [True] * 400 + [False] * 58
    assert all(
        row.release <= row.slot == slot < row.deadline
        for slot, row in enumerate(mixed[:453])
    )
    assert all(
        math.isclose(row.target_weight, weights[row.source] / 1.000001)
        for row in mixed[:453]
    )
    sorted_docs = sort_by_mix_order(
        docs, explicit_weights, budget=400, block_size=1
    ).collect()
    assert [row.doc_id for row in sorted_docs] == [row.doc_id for row in mixed[:400]]


def test_splits_long_documents_so_lag_bound_holds_in_characters(spark, configure):
    rng = random.Random(0)
    names = ["hot"] * 2000 + ["a", "b", "c"] * 200
    lengths = [rng.choice([0, 40, 200, 5000]) for _ in names]
    docs = documents(
        spark,
        [
            (key, name, "x" * length)
            for key, (name, length) in enumerate(zip(names, lengths))
        ],
    )
    mixed = mix_sources(docs, block_size=500).orderBy("position").collect()

    chars_by_doc = Counter()
    chars_by_source = Counter()
    for row in mixed:
        assert (
            row.start == chars_by_doc[row.doc_id]
            and row.block == chars_by_source[row.source] // 500
        )
        chars_by_doc[row.doc_id] += row.length
        chars_by_source[row.source] += row.length
    assert chars_by_doc == {key: max(length, 1) for key, length in enumerate(lengths)}
    sizes = np.ceil(np.array(list(chars_by_source.values())) / 500)
    slots = [row.slot for row in mixed]
    weights = np.array(
        [
            {row.source: row.target_weight for row in mixed}[name]
            for name in chars_by_source
        ]
    )
    assert np.allclose(weights, np.sqrt(sizes) / np.sqrt(sizes).sum(), rtol=1e-6)
    for source_index, name in enumerate(chars_by_source):
        actual_chars = np.bincount(
            slots, [row.length * (row.source == name) for row in mixed]
        ).cumsum()
        ideal_chars = 500 * fluid_shares(
            weights, sizes, source_index, np.arange(1, len(actual_chars) + 1)
        )
        assert np.abs(actual_chars - ideal_chars).max() < 500
    configure({"spark.sql.shuffle.partitions": "13"})
    assert (
        mix_sources(docs.repartition(5), block_size=500).orderBy("position").collect()
        == mixed
    )


def test_tiny_sources_meet_deadlines_without_delaying_others(spark, at_scale):
    sizes = {"web": 10_000, "books": 10_000} | {f"site{i}": 1 for i in range(2000)}
    mixed = (
        mix_sources(one_letter_documents(spark, sizes), block_size=1)
        .where("in_mix")
        .orderBy("slot")
        .collect()
    )
    assert Counter(row.source for row in mixed) == sizes
    assert all(
        row.release <= row.slot == slot < row.deadline for slot, row in enumerate(mixed)
    )
    assert all(
        math.isclose(row.target_weight, math.sqrt(sizes[row.source]) / 2200)
        for row in mixed
    )


def test_edge_case_rows_get_unique_positions(spark):
    rows = [
        (None, None, None),
        (1, "a", ""),
        (1, "a", ""),
        (2, "a", "y" * 100_000),
        (None, "", "z"),
    ]
    docs = documents(spark, rows).withColumns(
        {name: F.lit("own") for name in ("slot", "size", "_identity_0")}
    )
    mixed = mix_sources(docs).collect()
    assert (
        len({row.position for row in mixed}) == len(mixed)
        and sum(row.length for row in mixed) == 100_004
    )
    assert Counter(sort_by_mix_order(docs).collect()) == Counter(docs.collect())
    assert mix_sources(documents(spark, [])).isEmpty()


def test_sample_data_is_fully_scheduled_within_deadlines(spark, sample_dir):
    mixed = queries.mixing_schedule(spark, sample_dir).collect()
    chars_by_doc = Counter()
    for row in mixed:
        assert row.in_mix and row.release <= row.slot < row.deadline
        chars_by_doc[row.doc_id] += row.length
    docs = queries.read_table(spark, sample_dir, "documents").collect()
    assert chars_by_doc == {row.doc_id: max(len(row.text or ""), 1) for row in docs}
    assert len({row.slot for row in mixed}) == len(
        {(row.source, row.block) for row in mixed}
    )
