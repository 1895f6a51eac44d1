"""Manifests that track the data files of a schema's tables, stored in the schema directory.

Tables are never overwritten in place. Each new version is staged in an inactive slot directory, and a single small
manifest then commits all staged tables atomically as the current edition. Reports can read the directory without a
catalog, and a stale or lost catalog can be restored from the manifest.
"""

import json
from collections.abc import Mapping, Sequence
from contextlib import suppress
from dataclasses import asdict, dataclass, field, replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lossbook.sources.files import exists, join_path, read_bytes, write_bytes

# One slot each for the current version, the previous version (for in-flight readers) and the version being written.
SLOTS = 3

_METADATA_DIR = "editions"


@dataclass(frozen=True)
class TableLayout:
    """A table's partitioning, bucketing and file format. Rows within a bucket are sorted by the bucket column."""

    partition_by: Sequence[str] = ()
    bucket_by: str | None = None
    buckets: int = 0
    file_format: str = "parquet"


@dataclass(frozen=True)
class StoredTable:
    """A table version and the statistics collected while writing it.

    Attributes:
        latest_dates: The maximum value of each date column, as an ISO string.
        description: The comments and properties used to initialize a new catalog entry.
        breaches: The number of violating rows for each check in effect at write time.
    """

    name: str
    slot: int
    columns: Mapping
    layout: TableLayout
    row_count: int = 0
    size: int = 0
    latest_dates: Mapping[str, str | None] = field(default_factory=dict)
    description: Mapping | None = None
    breaches: Mapping[str, int] = field(default_factory=dict)

    @property
    def schema(self) -> StructType:
        return StructType.fromJson(self.columns)

    @property
    def properties(self) -> Mapping[str, str]:
        return self.description["properties"] if self.description else {}

    def path(self, schema_dir: str) -> str:
        """Return this version's data path under the schema directory."""
        return (
            join_path(schema_dir, f"edition-{self.slot}", self.name)
            if self.slot
            else join_path(schema_dir, self.name)
        )

    def read(self, spark: SparkSession, schema_dir: str) -> DataFrame:
        """Read the data files directly. Spark cannot use bucketing without a catalog entry."""
        return (
            spark.read.format(self.layout.file_format)
            .schema(self.schema)
            .load(self.path(schema_dir))
        )


@dataclass(frozen=True)
class Edition:
    """A snapshot of the tables in a directory, with the portfolio's valuation date. Assumes a single writer."""

    folder: str
    number: int = 0
    valued_at: date | None = None
    tables: Mapping[str, StoredTable] = field(default_factory=dict)

    @classmethod
    def current(cls, spark: SparkSession, schema_dir: str) -> "Edition":
        """Load the latest published edition, or return an empty one if none exists."""
        manifests = []
        for slot in range(
            SLOTS if exists(spark, join_path(schema_dir, _METADATA_DIR)) else 0
        ):
            # An interrupted write leaves a truncated manifest, which is not valid JSON.
            with suppress(FileNotFoundError, json.JSONDecodeError):
                manifests.append(
                    json.loads(read_bytes(spark, _metadata_path(schema_dir, slot)))
                )
        if not manifests:
            return cls(str(schema_dir))
        latest = max(manifests, key=lambda manifest: manifest["number"])
        tables = [
            StoredTable(**{**table, "layout": TableLayout(**table["layout"])})
            for table in latest["tables"]
        ]
        valued_at = latest["valued_at"] and date.fromisoformat(latest["valued_at"])
        return cls(
            str(schema_dir),
            latest["number"],
            valued_at,
            {table.name: table for table in tables},
        )

    def spare_slot(self, name: str) -> int:
        """Return the slot where a table's next version can be written without affecting readers."""
        return (self.tables[name].slot + 1) % SLOTS if name in self.tables else 0

    def publish(
        self,
        spark: SparkSession,
        tables: Sequence[StoredTable],
        valued_at: date | None = None,
    ) -> "Edition":
        """Atomically commit and return a new edition based on this one, with ``tables`` added or replaced."""
        merged = {**self.tables, **{table.name: table for table in tables}}
        edition = replace(
            self,
            number=self.number + 1,
            valued_at=valued_at or self.valued_at,
            tables=merged,
        )
        manifest = {
            "number": edition.number,
            "valued_at": edition.valued_at,
            "tables": [*map(asdict, merged.values())],
        }
        write_bytes(
            spark,
            _metadata_path(self.folder, edition.number % SLOTS),
            json.dumps(manifest, default=str).encode(),
        )
        return edition


def _metadata_path(schema_dir: str, slot: int) -> str:
    return join_path(schema_dir, _METADATA_DIR, f"{slot}.json")
