"""Pfair block scheduling (Baruah, Cohen, Plaxton and Varvel, 1996), split into runs that tasks schedule independently.

A fluid schedule consumes all sources at once, in proportion to their weights. When a source is exhausted, its share
is redistributed among the others. A block is released in the slot where the fluid schedule starts it, and is due in
the slot where the fluid schedule has finished it. Each slot takes the released block with the earliest deadline, so
no source ever leads or lags its fluid share by a full block. All calculations use exact integer arithmetic.

Sources with the same weight and size share release times and deadlines, and are served round-robin as members of
one stream.
"""

import bisect
import heapq
import itertools
import math
from collections.abc import Iterator, Mapping, Sequence
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lossbook.llm.tasks import map_batches, ship_package


class Stream(NamedTuple):
    """A group of sources that each have the same positive weight and block count."""

    weight: int
    blocks: int
    members: int = 1


class _Phase(NamedTuple):
    """The interval until the ``next`` stream is exhausted.

    ``dry`` is the total block count of the exhausted streams, and ``live`` is the total weight of the active ones.
    """

    next: Stream
    dry: int
    live: int


class FluidSchedule:
    """The fluid schedule for a set of streams. A stream's turn ``block * members + member`` is that member's block."""

    def __init__(self, streams: Sequence[Stream]) -> None:
        self.streams, self._phases = streams, []
        self.slots = 0
        active_weight = sum(stream.weight * stream.members for stream in streams)
        for stream in sorted(
            streams, key=lambda stream: Fraction(stream.blocks, stream.weight)
        ):
            self._phases.append(_Phase(stream, self.slots, active_weight))
            self.slots += stream.blocks * stream.members
            active_weight -= stream.weight * stream.members

    def release(self, stream: Stream, block: int) -> int:
        """Return the earliest slot in which a block can be scheduled."""
        return self._time_by_weight(stream, block) // stream.weight

    def deadline(self, stream: Stream, block: int) -> int:
        """Return the slot before which a block must be scheduled."""
        return -(-self._time_by_weight(stream, block + 1) // stream.weight)

    def released_before(self, slot: int) -> list[int]:
        """Return, for each stream, the number of blocks per member released before ``slot``."""

        def reaches_slot(phase: _Phase) -> bool:
            return (
                phase.live * phase.next.blocks >= (slot - phase.dry) * phase.next.weight
            )

        _, exhausted_blocks, active_weight = self._phases[
            bisect.bisect_left(self._phases, True, key=reaches_slot)
        ]
        return [
            min(
                stream.blocks,
                -(-(slot - exhausted_blocks) * stream.weight // active_weight),
            )
            for stream in self.streams
        ]

    def rooms(self, start: int, stop: int) -> Iterator[tuple[int, int, int]]:
        """Yield the stream, index and minimum backlog of each block released before ``stop`` but not due by then.

        The backlog is the number of released blocks still pending after a slot, and is independent of scheduling
        order. A block's minimum backlog (its ``room``) is taken since its release, here only over slots from ``start``.
        """
        before = self.released_before(start)
        after = self.released_before(stop)
        arrivals = np.zeros(stop - start, int)
        for stream, first, last in zip(self.streams, before, after):
            for block in range(first, last):
                arrivals[self.release(stream, block) - start] += stream.members
        initial_backlog = (
            sum(first * stream.members for stream, first in zip(self.streams, before))
            - start
        )
        min_backlog = np.minimum.accumulate(
            (initial_backlog + np.cumsum(arrivals - 1))[::-1]
        )[::-1]
        for stream_id, (stream, last) in enumerate(zip(self.streams, after)):
            if self.deadline(stream, last - 1) > stop:
                yield stream_id, last - 1, int(
                    min_backlog[max(self.release(stream, last - 1) - start, 0)]
                )

    def turns_before(self, slot: int, min_backlogs: Mapping[int, int]) -> list[int]:
        """Count each stream's turns before ``slot`` without replaying the schedule.

        ``min_backlogs`` must cover all slots since each block's release. Blocks that are not yet due have the lowest
        priority, so as many of them remain pending as their minimum backlogs allow.
        """
        released = self.released_before(slot)
        pending = []
        n_pending = 0
        for stream_id in sorted(
            min_backlogs, key=lambda i: self.release(self.streams[i], released[i] - 1)
        ):
            stream = self.streams[stream_id]
            heapq.heappush(
                pending,
                (
                    self.deadline(stream, released[stream_id] - 1),
                    stream_id,
                    stream.members,
                ),
            )
            n_pending += stream.members
            while (excess := n_pending - min_backlogs[stream_id]) > 0:
                deadline, served_id, count = heapq.heappop(pending)
                n_pending -= min(count, excess)
                if count > excess:
                    heapq.heappush(pending, (deadline, served_id, count - excess))
        turns = [
            blocks * stream.members for blocks, stream in zip(released, self.streams)
        ]
        for _, stream_id, count in pending:
            turns[stream_id] -= count
        return turns

    def earliest_deadline_first(
        self, completed_turns: Sequence[int]
    ) -> Iterator[tuple[int, int, int, int]]:
        """Yield the stream, turn, release and deadline for each slot after ``completed_turns``.

        Ties are broken by stream, then by turn.
        """
        unreleased, released = [], []

        def enqueue_turn(stream_id: int, turn: int) -> None:
            stream = self.streams[stream_id]
            if turn < stream.blocks * stream.members:
                heapq.heappush(
                    unreleased,
                    (self.release(stream, turn // stream.members), stream_id, turn),
                )

        for stream_id, turn in enumerate(completed_turns):
            enqueue_turn(stream_id, turn)
        for slot in range(sum(completed_turns), self.slots):
            while unreleased and unreleased[0][0] <= slot:
                release, stream_id, turn = heapq.heappop(unreleased)
                stream = self.streams[stream_id]
                heapq.heappush(
                    released,
                    (
                        self.deadline(stream, turn // stream.members),
                        stream_id,
                        turn,
                        release,
                    ),
                )
            deadline, stream_id, turn, release = heapq.heappop(released)
            enqueue_turn(stream_id, turn + 1)
            yield stream_id, turn, release, deadline

    def _time_by_weight(self, stream: Stream, blocks: int) -> int:
        """Return the fluid time at which each member has completed ``blocks`` blocks, times the stream's weight."""

        def reaches_block(phase: _Phase) -> bool:
            return phase.next.blocks * stream.weight >= blocks * phase.next.weight

        _, exhausted_blocks, active_weight = self._phases[
            bisect.bisect_left(self._phases, True, key=reaches_block)
        ]
        return exhausted_blocks * stream.weight + active_weight * blocks


def schedule_blocks(
    spark: SparkSession, streams: Sequence[Stream], run_slots: int = 1 << 14
) -> DataFrame:
    """Compute the ``release``, ``deadline`` and ``slot`` of each ``block`` per ``member``, numbered across streams.

    Slots are split into runs. Tasks compute minimum backlogs within each run, a window propagates them across runs,
    and each run is then scheduled from its own initial state. ``run_slots`` does not affect the result.
    """
    ship_package(spark)
    schedule_bc = spark.sparkContext.broadcast(FluidSchedule(streams))
    run_length = max(run_slots, len(streams))
    n_slots = schedule_bc.value.slots
    member_offsets = np.cumsum([0, *[stream.members for stream in streams]])
    n_partitions = max(
        1,
        min(
            math.ceil(n_slots / run_length),
            int(spark.conf.get("spark.sql.shuffle.partitions")),
        ),
    )
    runs = spark.range(0, n_slots, run_length, n_partitions).toDF("start")

    def compute_run_backlogs(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        for start in itertools.chain.from_iterable(
            batch["start"].to_pylist() for batch in batches
        ):
            if start + run_length < n_slots and (
                backlogs := list(schedule_bc.value.rooms(start, start + run_length))
            ):
                yield [start + run_length] * len(backlogs), *zip(*backlogs)

    def schedule_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        for run in itertools.chain.from_iterable(
            batch.to_struct_array() for batch in batches
        ):
            start, backlogs = run.as_py().values()
            order = schedule_bc.value.earliest_deadline_first(
                schedule_bc.value.turns_before(start, dict(backlogs or ()))
            )
            stream, turn, *window = np.array(
                list(itertools.islice(order, run_length))
            ).T
            block, member = np.divmod(turn, np.diff(member_offsets)[stream])
            yield member_offsets[stream] + member, block, *window, start + np.arange(
                len(turn)
            )

    run_backlogs = map_batches(
        runs, compute_run_backlogs, "start long, stream int, block long, room long"
    )
    min_backlogs = run_backlogs.withColumn(
        "room",
        F.min("room").over(Window.partitionBy("stream", "block").orderBy("start")),
    )
    # Each map holds at most one entry per stream.
    states = min_backlogs.groupBy("start").agg(
        F.map_from_entries(F.collect_list(F.struct("stream", "room"))).alias("rooms")
    )
    run_states = runs.join(states, "start", "left").repartitionById(
        n_partitions, (F.col("start") / run_length).cast("int")
    )
    return map_batches(
        run_states,
        schedule_runs,
        "member long, block long, release long, deadline long, slot long",
    )
