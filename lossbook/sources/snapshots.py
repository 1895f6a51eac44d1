"""Replace Parquet tables atomically so that readers never see a partial write."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from lossbook.sources.files import join_path, read_marker, write_marker
from lossbook.sources.workspace import store

# One slot each for the current version, the previous version (for in-flight readers) and the version being written.
SLOTS = 3


class Snapshots:
    """Versioned snapshots of a set of tables. Assumes a single writer.

    A new version is staged alongside the current one and committed by writing its version marker.
    An interruption at any point therefore leaves a complete, consistent set of either the old or the
    new tables. Versions rotate through a fixed number of directories, so they do not accumulate.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        self._spark = spark
        self._folder = base_dir
        markers = [
            (read_marker(spark, self._marker(slot)), slot) for slot in range(SLOTS)
        ]
        self.version, self._slot = max(
            (marker for marker in markers if marker[0] is not None), default=(-1, -1)
        )

    @property
    def exists(self) -> bool:
        """Whether any version has been published."""
        return self.version >= 0

    def path(self, name: str) -> str:
        """Return the path of the current version of a table."""
        if not self.exists:
            raise FileNotFoundError(f"Nothing has been published in {self._folder}")
        return join_path(self._slot_folder(self._slot), name)

    def read(self, name: str) -> DataFrame:
        """Read the current version of a table."""
        return self._spark.read.parquet(self.path(name))

    def publish(
        self, tables: Mapping[str, DataFrame], version: int | None = None
    ) -> None:
        """Write and commit ``tables`` as the current version. They may be derived from the version they replace."""
        version = self.version + 1 if version is None else version
        if version <= self.version:
            raise ValueError(
                f"Version {version} is not newer than version {self.version}"
            )
        slot = (self._slot + 1) % SLOTS
        for name, df in tables.items():
            store(df, self._slot_folder(slot), name)
        write_marker(self._spark, self._marker(slot), version)
        self.version, self._slot = version, slot

    def _slot_folder(self, slot: int) -> str:
        return join_path(self._folder, f"slot-{slot}")

    def _marker(self, slot: int) -> str:
        return join_path(self._slot_folder(slot), "version")
