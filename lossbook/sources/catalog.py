"""Manage schemas, tables and views in the Spark catalog, including their comments and properties."""

import hashlib
import json
import logging
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, replace
from datetime import date
from urllib.parse import unquote, urlsplit

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from lossbook.functions.text import quoted
from lossbook.sources.constraints import Check, Constraints
from lossbook.sources.files import qualify_path, size_in_bytes
from lossbook.sources.published import Edition, TableLayout, StoredTable
from lossbook.sources.workspace import get_job_dir, setting, shuffling_into

log = logging.getLogger(__name__)

# Certification applies to a single table version and is reset when the table is overwritten.
CERTIFIED = "certified"

# Hash of the schema and layout that a catalog entry was created with.
_SHAPE_PROPERTY = "lossbook.shape"
# Prefixes of system-managed properties, which must not be copied to a replacement table.
_SYSTEM_PROPERTIES = ("view.", "spark.sql.", "option.", "transient_", _SHAPE_PROPERTY)
# Concurrent partition writers per task. With a single open file, each task would have to sort all its rows first.
_MAX_OPEN_FILES = 32


def quarantine_table_name(table: str) -> str:
    """Return the name of the table that holds the rows quarantined by the last write to ``table``."""
    return f"{table}_quarantine"


def _quote_string(text: str) -> str:
    return (
        "'" + text.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{") + "'"
    )


def _uri_path(location: str) -> str:
    return urlsplit(location).path


def _format_properties(properties: Mapping[str, str]) -> str:
    return ", ".join(
        f"{_quote_string(key)} = {_quote_string(value)}"
        for key, value in properties.items()
    )


@dataclass(frozen=True)
class TableMetadata:
    """Catalog metadata for a table or view."""

    name: str
    comment: str | None
    column_types: dict[str, str]
    column_comments: dict[str, str]
    properties: dict[str, str]


@dataclass(frozen=True)
class Namespace:
    """A schema in a catalog. Methods take unqualified table and view names."""

    spark: SparkSession
    catalog: str
    schema: str
    location: str

    @classmethod
    def open(
        cls, spark: SparkSession, schema: str | None = None, location: str | None = None
    ) -> "Namespace":
        """Open a schema in the current catalog, creating it at ``location`` if it does not exist.

        If no name is given, create a new schema in the shared directory for a trial run.
        """
        if schema is None:
            schema = f"insurance_trial_{uuid.uuid4().hex[:12]}"
            location = location or get_job_dir(spark, None, "schema")
        catalog = spark.catalog.currentCatalog()
        name = f"{quoted(catalog)}.{quoted(schema)}"
        location_clause = (
            f" LOCATION {_quote_string(str(location))}" if location else ""
        )
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS {name}{location_clause}")
        return cls(
            spark, catalog, schema, unquote(spark.catalog.getDatabase(name).locationUri)
        )

    @classmethod
    def over(cls, spark: SparkSession, schema: str, directory: str) -> "Namespace":
        """Open a schema and register the tables that any session published in a directory. No files are modified."""
        if not Edition.current(spark, directory).tables:
            raise FileNotFoundError(f"No tables have been published in {directory}")
        directory = qualify_path(spark, directory)
        namespace = cls.open(spark, schema, directory)
        if qualify_path(spark, namespace.location) != directory:
            raise ValueError(
                f"The schema {schema} lies in {namespace.location}, not in {directory}"
            )
        namespace.catch_up()
        return namespace

    def qualified(self, *name: str) -> str:
        """Return the quoted, fully qualified name of the schema or an object in it."""
        return ".".join(map(quoted, (self.catalog, self.schema, *name)))

    def use(self) -> None:
        """Set this as the session's current schema so that SQL can use unqualified table names."""
        self.spark.sql(f"USE {self.qualified()}")

    def list_tables(self) -> list[str]:
        """Return the sorted names of the schema's tables and views."""
        tables_df = self.spark.sql(f"SHOW TABLES IN {self.qualified()}").where(
            ~F.col("isTemporary")
        )
        return sorted(row.tableName for row in tables_df.collect())

    def has(self, name: str) -> bool:
        """Return whether a table or view exists in the schema."""
        return self.spark.catalog.tableExists(self.qualified(name))

    def read_table(self, name: str) -> DataFrame:
        """Read a table or view, falling back to the table's files while its catalog entry is being recreated."""
        try:
            return self.spark.table(self.qualified(name))
        except AnalysisException:
            if stored := self.edition().tables.get(name):
                return stored.read(self.spark, self.location)
            raise

    def edition(self) -> Edition:
        """Load the current edition from the schema directory. It lists the tables written through this class."""
        return Edition.current(self.spark, self.location)

    @contextmanager
    def shuffling_by_size(self) -> Iterator[None]:
        """Temporarily use at least as many shuffle partitions as the largest bucket count in the schema.

        Bucket counts scale with the portfolio. With the session's fixed partition count, task size would grow instead.
        """
        max_buckets = max(
            (stored.layout.buckets for stored in self.edition().tables.values()),
            default=0,
        )
        with shuffling_into(self.spark, max_buckets):
            yield

    @contextmanager
    def replacing(self, valued_at: date | None = None) -> Iterator["Replacement"]:
        """Atomically replace the tables written in the block. Nothing is committed if it fails or is interrupted.

        ``valued_at`` marks them as a full portfolio snapshot as of that date. Enforced keys are validated on exit, so
        parent and child tables may be written in any order.
        """
        self.catch_up()
        replacement = Replacement(self, self.edition(), {})
        yield replacement
        replacement.verify_keys()
        for name, stored in replacement.written.items():
            if CERTIFIED in stored.properties:
                self.set_properties(name, {CERTIFIED: "false"})
        replacement.earlier.publish(
            self.spark, list(replacement.written.values()), valued_at
        )
        for stored in replacement.written.values():
            self._attach(stored)

    def write_table(
        self, rows: DataFrame, name: str, layout: TableLayout = TableLayout()
    ) -> int:
        """Overwrite a table's data and schema using :meth:`Replacement.write` and return its row count."""
        with self.replacing() as replacement:
            replacement.write(rows, name, layout)
        return replacement.written[name].row_count

    def catch_up(self) -> list[str]:
        """Sync a stale or lost catalog with the current edition and return the names of the updated tables."""
        stale_tables = [
            stored
            for stored in self.edition().tables.values()
            if not self._serves(stored)
        ]
        for stored in stale_tables:
            self._attach(stored)
        return [stored.name for stored in stale_tables]

    def statistics(self, name: str) -> StoredTable | None:
        """Return a table's write-time statistics, or ``None`` if they are missing or its location or size changed."""
        stored = self.edition().tables.get(name)
        unchanged = (
            stored
            and self._serves(stored)
            and size_in_bytes(self.spark, self.location_of(name)) == stored.size
        )
        return stored if unchanged else None

    def location_of(self, name: str) -> str:
        """Return a table's storage location."""
        return unquote(self._details(name).get("Location", ""))

    def parquet_folder(self, name: str) -> str | None:
        """Return a table's location if it consists of exactly the Parquet files there, otherwise ``None``."""
        details = self._details(name)
        is_plain_parquet = (
            details.get("Provider", "").lower() == "parquet"
            and "Partition Provider" not in details
        )
        return unquote(details["Location"]) if is_plain_parquet else None

    def require_not_null(self, name: str, columns: Sequence[str]) -> None:
        """Add NOT NULL constraints that are enforced on all future writes to a table, from any job."""
        self._declare(
            name, self.constraints(name).joined(Constraints(not_null=columns))
        )

    def constraints(self, name: str) -> Constraints:
        """Return the constraints declared on a table."""
        return Constraints.of(self.properties(name))

    def constrain(self, name: str, new_constraints: Constraints) -> None:
        """Add constraints that are enforced on all future writes to a table, from any job.

        Raises:
            ConstraintError: If the existing data would be rejected. No constraints are added in that case.
        """
        with self.shuffling_by_size():
            new_constraints.verify(name, self.read_table)
        self._declare(name, self.constraints(name).joined(new_constraints))

    def drop_constraints(self, name: str, *constraint_names: str) -> None:
        """Drop the named check and key constraints from a table."""
        self._declare(name, self.constraints(name).without(*constraint_names))

    def write_view(
        self, query: str, name: str, comment: str, properties: Mapping[str, str]
    ) -> None:
        """Create or replace a view, merging ``properties`` into its existing properties."""
        merged = {**(self.properties(name) if self.has(name) else {}), **properties}
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self.qualified(name)} COMMENT {_quote_string(comment)} "
            f"TBLPROPERTIES ({_format_properties(merged)}) AS {query}"
        )

    def annotate_table(
        self,
        name: str,
        comment: str | None,
        column_comments: Mapping[str, str],
        properties: Mapping[str, str],
    ) -> None:
        """Set a table's comment, column comments and properties, overwriting existing values."""
        table = self.qualified(name)
        if comment is not None:
            self.spark.sql(f"COMMENT ON TABLE {table} IS {_quote_string(comment)}")
        for column, text in column_comments.items():
            self.spark.sql(
                f"ALTER TABLE {table} ALTER COLUMN {quoted(column)} COMMENT {_quote_string(text)}"
            )
        self.set_properties(name, properties)

    def set_properties(self, name: str, properties: Mapping[str, str]) -> None:
        """Set properties on a table or view, leaving its other properties unchanged."""
        if properties:
            object_type = (
                "VIEW"
                if self.spark.catalog.getTable(self.qualified(name)).tableType == "VIEW"
                else "TABLE"
            )
            self.spark.sql(
                f"ALTER {object_type} {self.qualified(name)} SET TBLPROPERTIES ({_format_properties(properties)})"
            )

    def properties(self, name: str) -> dict[str, str]:
        """Return the user-defined properties of a table or view."""
        property_rows = self.spark.sql(
            f"SHOW TBLPROPERTIES {self.qualified(name)}"
        ).collect()
        return {
            key: value
            for key, value in property_rows
            if not key.startswith(_SYSTEM_PROPERTIES)
        }

    def describe_table(self, name: str) -> TableMetadata:
        """Return the columns, comments and properties of a table or view."""
        fields = self.read_table(name).schema.fields
        return TableMetadata(
            name=name,
            comment=self.spark.catalog.getTable(self.qualified(name)).description,
            column_types={
                field.name: field.dataType.simpleString() for field in fields
            },
            column_comments={
                f.name: f.metadata["comment"] for f in fields if "comment" in f.metadata
            },
            properties=self.properties(name),
        )

    def _declare(self, name: str, constraints: Constraints) -> None:
        """Persist a table's constraints in the catalog, and in the manifest so that they survive catalog loss."""
        if changed := dict(
            constraints.properties().items()
            - self.constraints(name).properties().items()
        ):
            self.set_properties(name, changed)
            edition = self.edition()
            if stored := edition.tables.get(name):
                edition.publish(
                    self.spark,
                    [
                        replace(
                            stored,
                            description=_without_certification(
                                self.describe_table(name)
                            ),
                        )
                    ],
                )

    def _serves(self, stored: StoredTable) -> bool:
        return self.has(stored.name) and _uri_path(
            self.location_of(stored.name)
        ) == _uri_path(stored.path(self.location))

    def _attach(self, stored: StoredTable) -> None:
        """Point a table's catalog entry at its new files. This is atomic unless the schema or layout has changed."""
        table = self.qualified(stored.name)
        path = _quote_string(stored.path(self.location))
        layout = stored.layout
        shape_hash = hashlib.sha256(
            json.dumps([stored.schema.simpleString(), asdict(layout)]).encode()
        ).hexdigest()
        metadata = (
            TableMetadata(**stored.description)
            if stored.description
            else TableMetadata(stored.name, None, {}, {}, {})
        )
        if self.has(stored.name):
            if (
                dict(self.spark.sql(f"SHOW TBLPROPERTIES {table}").collect()).get(
                    _SHAPE_PROPERTY
                )
                == shape_hash
            ):
                self.spark.sql(f"ALTER TABLE {table} SET LOCATION {path}")
                return
            metadata = self.describe_table(stored.name)

        def comment_clause(text: str | None) -> str:
            return "" if text is None else f"COMMENT {_quote_string(text)}"

        column_defs = [
            f"{quoted(field.name)} {field.dataType.simpleString()} {comment_clause(metadata.column_comments.get(field.name))}"
            for field in stored.schema
        ]
        clauses = [
            comment_clause(metadata.comment),
            f"TBLPROPERTIES ({_format_properties({**metadata.properties, _SHAPE_PROPERTY: shape_hash})})",
        ]
        if layout.partition_by:
            clauses.append(
                f"PARTITIONED BY ({', '.join(map(quoted, layout.partition_by))})"
            )
        if layout.bucket_by:
            bucket_key = quoted(layout.bucket_by)
            clauses.append(
                f"CLUSTERED BY ({bucket_key}) SORTED BY ({bucket_key}) INTO {layout.buckets} BUCKETS"
            )
        # Use partition discovery, because catalog-managed partitions would not move with the table location.
        with setting(self.spark, "spark.sql.hive.manageFilesourcePartitions", "false"):
            self.spark.sql(f"DROP TABLE IF EXISTS {table}")
            self.spark.sql(
                f"CREATE TABLE {table} ({', '.join(column_defs)}) USING {layout.file_format} {' '.join(clauses)} "
                f"LOCATION {path}"
            )

    def _details(self, name: str) -> dict[str, str]:
        detail_rows = self.spark.sql(
            f"DESCRIBE TABLE EXTENDED {self.qualified(name)}"
        ).collect()
        return {row.col_name: row.data_type for row in detail_rows}


@dataclass(frozen=True)
class Replacement:
    """A set of staged table versions that are not yet visible to readers."""

    namespace: Namespace
    earlier: Edition
    written: dict[str, StoredTable]

    def write(
        self,
        rows: DataFrame,
        name: str,
        layout: TableLayout = TableLayout(),
        amending: bool = False,
    ) -> DataFrame:
        """Stage a new version of a table's data and schema, and return a DataFrame over the staged files.

        Comments and properties are preserved, and ``rows`` may be derived from the current version. Quarantine checks
        require a second pass over ``rows`` to write the :func:`quarantine_table_name` table in the same commit.

        Args:
            amending: Whether ``rows`` is an update of the current data, so previously quarantined rows are retained.

        Raises:
            ConstraintError: On the first non-quarantined row that violates a NOT NULL constraint or a ``FAIL`` check.
        """
        metadata = self._described(name)
        constraints = Constraints.of(metadata.properties if metadata else {})
        accepted_df, quarantined_df = constraints.sorted_out(rows, name)
        with constraints.refusing(accepted_df, name) as checked_df:
            staged_df = self._store(
                checked_df, name, layout, metadata, constraints.checks
            )
        if quarantined_df is not None:
            quarantine_table = quarantine_table_name(name)
            if amending and self.namespace.has(quarantine_table):
                quarantined_df = quarantined_df.unionByName(
                    self.namespace.read_table(quarantine_table),
                    allowMissingColumns=True,
                )
            self._store(
                quarantined_df.hint("rebalance"),
                quarantine_table,
                TableLayout(),
                self._described(quarantine_table),
                constraints.checks,
            )
        return staged_df

    def newly_set_aside(self, name: str) -> int:
        """Return the net change in the number of quarantined rows for a table."""
        previous, staged = (
            tables.get(quarantine_table_name(name))
            for tables in (self.earlier.tables, self.written)
        )
        return (
            staged.row_count - (previous.row_count if previous else 0) if staged else 0
        )

    def verify_keys(self) -> None:
        """Validate every key constraint that involves a staged table, using staged versions where available."""
        namespace = self.namespace

        def read_staged_or_current(name: str) -> DataFrame:
            stored = self.written.get(name)
            return (
                stored.read(namespace.spark, namespace.location)
                if stored
                else namespace.read_table(name)
            )

        for name, stored in {**self.earlier.tables, **self.written}.items():
            for key in Constraints.of(stored.properties).keys:
                if name in self.written or key.parent in self.written:
                    key.verify(name, read_staged_or_current)

    def _described(self, name: str) -> TableMetadata | None:
        namespace = self.namespace
        if not namespace.has(name):
            return None
        if (
            namespace.spark.catalog.getTable(namespace.qualified(name)).tableType
            != "EXTERNAL"
        ):
            raise ValueError(
                f"{name} is not an external table, so replacing its entry would remove its data"
            )
        return namespace.describe_table(name)

    def _store(
        self,
        rows: DataFrame,
        name: str,
        layout: TableLayout,
        metadata: TableMetadata | None,
        checks: Sequence[Check],
    ) -> DataFrame:
        namespace = self.namespace
        spark = self.namespace.spark
        rows = rows.select(
            *map(
                quoted, [*rows.drop(*layout.partition_by).columns, *layout.partition_by]
            )
        )
        # A table created outside this module may already occupy slot 0.
        slot = (
            1
            if metadata and name not in self.earlier.tables
            else self.earlier.spare_slot(name)
        )
        stored = StoredTable(
            name,
            slot,
            rows.schema.toNullable().jsonValue(),
            layout,
            description=_without_certification(metadata),
        )
        path = stored.path(namespace.location)
        observation = Observation()
        date_columns = [column for column, dtype in rows.dtypes if dtype == "date"]
        max_date_exprs = [
            F.max(quoted(column)).cast("string").alias(f"date_{i}")
            for i, column in enumerate(date_columns)
        ]
        violation_exprs = [
            F.count_if(check.breached()).alias(f"check_{i}")
            for i, check in enumerate(checks)
        ]

        writer = rows.observe(
            observation, F.count("*").alias("rows"), *max_date_exprs, *violation_exprs
        ).write.format(layout.file_format)
        writer = (
            writer.partitionBy(*layout.partition_by)
            .mode("overwrite")
            .options(partitionOverwriteMode="static")
        )
        if layout.bucket_by:
            # Spark only supports bucketed writes to catalog tables. Dropping the external table keeps its files.
            staging_table = namespace.qualified(f"{name}_staged")
            writer = writer.bucketBy(layout.buckets, layout.bucket_by).sortBy(
                layout.bucket_by
            )
            writer.option("path", path).saveAsTable(staging_table)
            spark.sql(f"DROP TABLE {staging_table}")
        elif layout.partition_by:
            with setting(
                spark, "spark.sql.maxConcurrentOutputFileWriters", str(_MAX_OPEN_FILES)
            ):
                writer.save(path)
        else:
            writer.save(path)
        metrics = observation.get
        latest_dates = {
            column: metrics[f"date_{i}"] for i, column in enumerate(date_columns)
        }
        violation_counts = {
            check.name: metrics[f"check_{i}"] for i, check in enumerate(checks)
        }
        stored = replace(
            stored,
            row_count=metrics["rows"],
            latest_dates=latest_dates,
            breaches=violation_counts,
        )
        self.written[name] = replace(stored, size=size_in_bytes(spark, path))
        log.info("Wrote %s.%s: %d rows", namespace.schema, name, metrics["rows"])
        if any(violation_counts.values()):
            log.warning(
                "Rows of %s.%s break its checks: %s",
                namespace.schema,
                name,
                violation_counts,
            )
        return stored.read(spark, namespace.location)


def _without_certification(metadata: TableMetadata | None) -> dict | None:
    """Return the metadata as a dict with certification reset, for a new table version or catalog entry to inherit."""
    if metadata is None:
        return None
    properties = {
        key: "false" if key == CERTIFIED else value
        for key, value in metadata.properties.items()
    }
    return asdict(replace(metadata, properties=properties))


def use_namespace(
    spark: SparkSession, schema: str, location: str | None = None
) -> Namespace:
    """Create a schema in the current catalog if it does not exist, and set it as the current schema."""
    namespace = Namespace.open(spark, schema, location)
    namespace.use()
    return namespace
