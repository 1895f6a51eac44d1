"""Merge-on-read tables for streaming jobs, with write cost proportional to the changes rather than table size.

Each micro-batch writes only its inserts, updates and deletes, as a new Parquet segment of each table.
A small manifest then lists the segments, committing all tables in the batch atomically. Readers merge the
segments, so they always see the last committed batch. Segment size affects only when compaction runs.
"""

import itertools
import json
from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lossbook.operators.frames import union_all
from lossbook.operators.skew import skew_join
from lossbook.sources.files import join_path, read_bytes, size_in_bytes, write_bytes
from lossbook.sources.workspace import store

# Minimum number of recent segments to compact, once the oldest of them is no larger than the rest combined.
# This keeps write amplification and segment count logarithmic in the table size.
SEGMENTS_PER_MERGE = 4

# Number of hash buckets. Keyed segments are sorted by bucket to enable Parquet data skipping.
BUCKETS = 1 << 16
_MAX_LISTED_BUCKETS = 4096

# One slot each for the current manifest, the previous one (for in-flight readers), and the one being written.
_MANIFEST_SLOTS = 3
_BUCKET = "_bucket"
_VERSION = "_version"
_WITHDRAWN = "_withdrawn"


class LiveTables:
    """The tables in a stream's directory, as of its last committed batch. Supports only one writer at a time.

    Writes are visible to this instance immediately, and to other readers after :meth:`commit`. A failure before
    then leaves the committed tables intact. Numbered segment directories are reused so they do not accumulate.

    Attributes:
        version: Number of commits so far.
        notes: JSON-serializable metadata committed atomically with the tables.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark, self._folder = spark, folder
        manifests = [{"version": 0, "notes": {}, "tables": {}}]
        for slot in range(_MANIFEST_SLOTS):
            # An interrupted write leaves a truncated manifest, which is invalid JSON.
            with suppress(FileNotFoundError, json.JSONDecodeError):
                manifests.append(
                    json.loads(read_bytes(spark, self._manifest_path(slot)))
                )
        manifests.sort(key=lambda manifest: manifest["version"])
        self.version, self.notes, self._tables = (
            manifests[-1][field] for field in ("version", "notes", "tables")
        )
        recent_tables = (
            table
            for manifest in manifests[-2:]
            for table in manifest["tables"].values()
        )
        self._in_use = {
            path for table in recent_tables for path, _ in table["segments"]
        }

    def __contains__(self, name: str) -> bool:
        return name in self._tables

    def read(self, name: str = "table") -> DataFrame:
        """Return the current rows of a table."""
        return _get_current_rows(self._merged(name, self._scans(name)))

    def matching(
        self, name: str, keys_df: DataFrame, spread_by: str | None = None
    ) -> DataFrame:
        """Return the current rows of a keyed table that match ``keys_df``, whose keys must be distinct.

        Small key sets use bucket pruning. ``spread_by`` optionally names a column that varies within a key, for salting.
        """
        key, scans = self._tables[name]["key"], self._scans(name)
        buckets = [
            str(bucket)
            for (bucket,) in keys_df.select(_bucket_id(key))
            .distinct()
            .take(_MAX_LISTED_BUCKETS + 1)
        ]
        if len(buckets) <= _MAX_LISTED_BUCKETS:
            scans = [
                scan.where(f"{_BUCKET} IN ({', '.join(buckets) or 'NULL'})")
                for scan in scans
            ]
        matched_df = skew_join(
            union_all(scans),
            keys_df.select(key),
            key,
            spread_by=spread_by or key,
            how="left_semi",
        )
        return _get_current_rows(
            _latest(matched_df, key) if _VERSION in matched_df.columns else matched_df
        )

    def replace(self, name: str, rows: DataFrame, key: str | None = None) -> None:
        """Overwrite a table. ``rows`` may be derived from its current contents."""
        self._add(name, rows, key, earlier=[])

    def append(self, name: str, rows: DataFrame, key: str | None = None) -> None:
        """Append rows to a table. Pass ``key`` to enable lookups with :meth:`matching`."""
        self._add(
            name, rows, key, self._tables[name]["segments"] if name in self else []
        )
        self._compact(name)

    def upsert(
        self, name: str, rows: DataFrame, key: str, withdrawn: DataFrame | None = None
    ) -> None:
        """Upsert ``rows`` by key and delete the ``withdrawn`` keys. Keys must be unique across both inputs."""
        changes = [rows.withColumn(_WITHDRAWN, F.lit(False))]
        if withdrawn is not None:
            changes.append(withdrawn.select(key, F.lit(True).alias(_WITHDRAWN)))
        self.append(
            name,
            union_all(changes).withColumn(_VERSION, F.lit(self.version).cast("long")),
            key,
        )

    def commit(self) -> None:
        """Atomically publish all pending writes in a new manifest."""
        self.version += 1
        manifest = json.dumps(
            {"version": self.version, "notes": self.notes, "tables": self._tables}
        )
        write_bytes(
            self._spark,
            self._manifest_path(self.version % _MANIFEST_SLOTS),
            manifest.encode(),
        )

    def _manifest_path(self, slot: int) -> str:
        return join_path(self._folder, f"manifest-{slot}.json")

    def _scans(self, name: str) -> list[DataFrame]:
        reader = self._spark.read.schema(
            StructType.fromJson(self._tables[name]["schema"])
        )
        return [
            reader.parquet(join_path(self._folder, path))
            for path, _ in self._tables[name]["segments"]
        ]

    def _merged(self, name: str, scans: list[DataFrame]) -> DataFrame:
        base_df, *delta_dfs = scans
        if _VERSION not in base_df.columns or not delta_dfs:
            return union_all(scans)
        key = self._tables[name]["key"]
        # The base segment is the largest. An anti-join avoids shuffling it while the deltas are small enough to broadcast.
        return base_df.join(union_all(delta_dfs), key, "left_anti").unionByName(
            _latest(union_all(delta_dfs), key)
        )

    def _add(self, name: str, rows: DataFrame, key: str | None, earlier: list) -> None:
        if key is not None:
            rows = (
                rows.withColumn(_BUCKET, _bucket_id(key))
                .hint("rebalance", _BUCKET)
                .sortWithinPartitions(_BUCKET)
            )
        path = next(
            path
            for segment_id in itertools.count()
            if (path := f"{name}/{segment_id}") not in self._in_use
        )
        self._in_use.add(path)
        store(rows, self._folder, path)
        segments = [
            *earlier,
            [path, size_in_bytes(self._spark, join_path(self._folder, path))],
        ]
        self._tables[name] = {
            "key": key,
            "schema": rows.schema.jsonValue(),
            "segments": segments,
        }

    def _compact(self, name: str) -> None:
        segments = self._tables[name]["segments"]
        sizes = [size for _, size in segments]
        for start in range(len(sizes) - SEGMENTS_PER_MERGE + 1):
            if sizes[start] <= sum(sizes[start + 1 :]):
                merged_df = self._merged(name, self._scans(name)[start:])
                key = self._tables[name]["key"]
                self._add(
                    name,
                    merged_df if key else _sort_by_first_column(merged_df),
                    key,
                    segments[:start],
                )
                return


def _bucket_id(key: str):
    return F.pmod(F.xxhash64(key), F.lit(BUCKETS)).cast("int")


def _latest(changes: DataFrame, key: str) -> DataFrame:
    return (
        changes.groupBy(key)
        .agg(F.max_by(F.struct(*changes.columns), _VERSION).alias("row"))
        .select("row.*")
    )


def _get_current_rows(rows: DataFrame) -> DataFrame:
    current_df = rows.where(~F.col(_WITHDRAWN)) if _WITHDRAWN in rows.columns else rows
    return current_df.drop(_BUCKET, _VERSION, _WITHDRAWN)


def _sort_by_first_column(rows: DataFrame) -> DataFrame:
    """Sort by the first column, which is the id column in booking and message tables."""
    return rows.orderBy(rows.columns[0])
