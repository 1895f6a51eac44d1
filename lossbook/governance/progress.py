"""Run build stages in order and checkpoint progress so that an interrupted build can resume."""

import hashlib
import logging
from collections.abc import Callable, Mapping

from lossbook.sources.catalog import Namespace
from lossbook.sources.files import join_path, read_marker, write_marker

log = logging.getLogger(__name__)


class BuildProgress:
    """Tracks a schema's latest build ID and completed stage count in marker files under the schema's location."""

    def __init__(self, namespace: Namespace):
        self._spark = namespace.spark
        self._build = join_path(namespace.location, "progress", "build")
        self._finished = join_path(namespace.location, "progress", "finished")

    def run(
        self, build_config: object, stages: Mapping[str, Callable[[], object]]
    ) -> None:
        """Run all stages, or only the remaining ones if the same build was interrupted.

        ``build_config`` describes the inputs and settings; changing it invalidates earlier progress. Each
        stage must be idempotent.
        """
        build_id = int.from_bytes(
            hashlib.sha256(repr(build_config).encode()).digest()[:8], "big", signed=True
        )
        if read_marker(self._spark, self._build) != build_id:
            self.rewind()
            write_marker(self._spark, self._build, build_id)
        completed_count = self._count()
        for stage_number, (name, stage) in enumerate(stages.items(), start=1):
            if stage_number <= completed_count:
                log.info(
                    "Stage %d of %d is already finished: %s",
                    stage_number,
                    len(stages),
                    name,
                )
                continue
            log.info("Stage %d of %d: %s", stage_number, len(stages), name)
            stage()
            write_marker(self._spark, self._finished, stage_number)
        # Nothing is left to resume, so the next run is a full rebuild.
        self.rewind()

    def rewind(self, keep: int = 0) -> None:
        """Roll the checkpoint back to at most ``keep`` completed stages so that later stages are rerun."""
        if self._count() > keep:
            write_marker(self._spark, self._finished, keep)

    def _count(self) -> int:
        return read_marker(self._spark, self._finished) or 0
