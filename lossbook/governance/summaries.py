"""Select and materialize summary tables for a metric view, and route queries to them.

Summaries are selected greedily by how much they reduce the rows scanned by the expected workload (Harinarayan,
Rajaraman and Ullman, 1996). A query is routed to the smallest summary that covers its dimensions. Summaries store a
fingerprint of the view definition and source files, and are ignored once either changes, so results are never stale.
A job that knows which rows it changed can update the summaries incrementally instead.
"""

import hashlib
import json
import logging
from collections.abc import Callable, Collection, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lossbook.functions.values import sum_columns
from lossbook.operators.metric_view import (
    MetricView,
    column_name,
    find_referenced_fields,
)
from lossbook.operators.performance import all_groupings
from lossbook.operators.running_measures import apply_cell_changes, view_from_cells
from lossbook.sources.catalog import Namespace
from lossbook.sources.files import hash_input_files
from lossbook.sources.stored_views import load_view

log = logging.getLogger(__name__)

Grain = frozenset[str]

_SUMMARIES_METADATA_KEY = "summaries"


def choose_grains(
    cardinalities: Mapping[Grain, int], workload: Mapping[Grain, int], count: int
) -> list[Grain]:
    """Greedily select up to ``count`` grains to materialize in addition to the finest, by reduction in rows scanned.

    Args:
        cardinalities: Number of groups at each grain.
        workload: Query frequency of each grain.
    """
    costs, selected_grains = (
        dict.fromkeys(workload, cardinalities[max(cardinalities, key=len)]),
        [],
    )

    def compute_benefit(grain: Grain) -> int:
        return sum(
            frequency * max(costs[query_grain] - cardinalities[grain], 0)
            for query_grain, frequency in workload.items()
            if query_grain <= grain
        )

    while (
        len(selected_grains) < count
        and compute_benefit(
            best := max(sorted(cardinalities, key=sorted), key=compute_benefit)
        )
        > 0
    ):
        selected_grains.append(best)
        costs |= {
            query_grain: min(cost, cardinalities[best])
            for query_grain, cost in costs.items()
            if query_grain <= best
        }
    return selected_grains


def has_summaries(namespace: Namespace, view: str) -> bool:
    """Return whether summaries of a view have ever been materialized in the schema."""
    return namespace.has(view) and _SUMMARIES_METADATA_KEY in namespace.properties(view)


class SummarisedView:
    """A catalog metric view over the current snapshot of its tables, together with any up-to-date summaries."""

    def __init__(self, namespace: Namespace, name: str) -> None:
        self._namespace, self._name = namespace, name
        self._load()
        metadata = json.loads(
            namespace.properties(name).get(_SUMMARIES_METADATA_KEY, "{}")
        )
        self._tables = (
            metadata["tables"] if metadata.get("source") == self._source else {}
        )
        if metadata and not self._tables:
            log.warning(
                "The summaries of %s are out of date, so it is read from its tables",
                name,
            )

    def summarise(self, workload: Mapping[Collection[str], int], count: int) -> None:
        """Materialize the finest grain and up to ``count`` of the best coarser ones, scanning the fact rows once."""
        definition = self._view.definition
        grain_frequencies = {
            self._grain(names): frequency for names, frequency in workload.items()
        }
        grains = [frozenset(names) for names in all_groupings(sorted(self._finest))]

        def select_grains(cells_df: DataFrame) -> list[Grain]:
            # Approximate counts are sufficient because they only affect which grains are selected.
            estimates = cells_df.agg(
                *[
                    F.approx_count_distinct(F.struct(F.lit(0), *grain))
                    for grain in grains
                ]
            ).first()
            return choose_grains(dict(zip(grains, estimates)), grain_frequencies, count)

        self._store(apply_cell_changes(definition, self._view.rows), select_grains)

    @property
    def is_summarised(self) -> bool:
        """Whether the view has up-to-date summaries."""
        return bool(self._tables)

    def follow(self, added: DataFrame, retracted: DataFrame) -> None:
        """Update the summaries incrementally, without scanning the source tables.

        ``added`` and ``retracted`` are source rows of the view and must cover every change since it was loaded. If the
        view definition has changed in the meantime, the summaries are fully recomputed instead.
        """
        definition = self._view.definition
        if load_view(self._namespace, self._name).definition != definition:
            self.renew()
        elif self.is_summarised:
            self._load()
            cells_df = self._namespace.read_table(self._table(self._finest))
            self._store(
                apply_cell_changes(definition, added, retracted, cells_df),
                lambda _: self._coarser(),
            )

    def renew(self) -> None:
        """Fully recompute the existing summaries from source tables that have changed since this view was loaded."""
        if self.is_summarised:
            self._load()
            self._store(
                apply_cell_changes(self._view.definition, self._view.rows),
                lambda _: self._coarser(),
            )

    def route(self, dimensions: Collection[str]) -> str:
        """Return the name of the smallest up-to-date summary covering ``dimensions``, falling back to the view."""
        query_grain = self._grain(dimensions)
        candidates = [
            (row_count, table)
            for table, (row_count, grain) in self._tables.items()
            if query_grain <= set(grain)
        ]
        return min(candidates, default=(0, self._name))[1]

    def summary_for(
        self, by: Sequence[str], where: Mapping[str, object] | str | None = None
    ) -> MetricView | None:
        """Return a view over the smallest up-to-date summary that supports the grouping and filter, if any."""
        definition = self._view.definition
        filter_dimensions = (
            find_referenced_fields(where, definition.dimensions)
            if isinstance(where, str)
            else where or ()
        )
        table = self.route([*by, *filter_dimensions])
        return (
            None
            if table == self._name
            else view_from_cells(definition, self._namespace.read_table(table))
        )

    def query(
        self,
        measures: Sequence[str],
        by: Sequence[str] = (),
        where: Mapping[str, object] | str | None = None,
    ) -> DataFrame:
        """Run :meth:`MetricView.query` on the smallest covering summary, falling back to the source tables."""
        return (self.summary_for(by, where) or self._view).query(measures, by, where)

    def _load(self) -> None:
        self._view = load_view(self._namespace, self._name)
        self._finest = self._grain(self._view.definition.dimensions)
        fingerprint_inputs = [
            self._view.definition.to_dict(),
            hash_input_files(self._view.rows),
        ]
        self._source = hashlib.sha256(
            json.dumps(fingerprint_inputs).encode()
        ).hexdigest()

    def _coarser(self) -> list[Grain]:
        return [
            frozenset(grain)
            for _, grain in self._tables.values()
            if frozenset(grain) < self._finest
        ]

    def _store(
        self, finest_df: DataFrame, select_grains: Callable[[DataFrame], list[Grain]]
    ) -> None:
        """Write the finest-grain cells and their rollups at the grains returned by ``select_grains``."""
        # Scale shuffle partitions with data size: the cardinality of a dimension such as broker can grow with the book.
        with self._namespace.shuffling_by_size(), self._namespace.replacing() as replacement:
            cells_df = replacement.write(finest_df, self._table(self._finest))
            grains = [self._finest, *select_grains(cells_df)]
            for grain in grains[1:]:
                rollup_df = cells_df.groupBy(*sorted(grain)).agg(
                    *sum_columns(*self._view.definition.additive)
                )
                replacement.write(rollup_df, self._table(grain))
        row_counts = {
            name: table.row_count for name, table in replacement.written.items()
        }
        self._tables = {
            self._table(grain): [row_counts[self._table(grain)], sorted(grain)]
            for grain in grains
        }
        metadata_json = json.dumps({"source": self._source, "tables": self._tables})
        self._namespace.set_properties(
            self._name, {_SUMMARIES_METADATA_KEY: metadata_json}
        )

    def _grain(self, dimensions: Collection[str]) -> Grain:
        return frozenset(
            column_name(self._view.definition.dimension(name)) for name in dimensions
        )

    def _table(self, grain: Grain) -> str:
        return (
            f"{self._name}_by_{'_and_'.join(sorted(grain))}"
            if grain
            else f"{self._name}_in_total"
        )
