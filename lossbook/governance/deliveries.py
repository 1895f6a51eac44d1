"""Overwrite stored tables with delivered data without disrupting readers."""

import logging
from collections.abc import Mapping, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lossbook.governance import gold
from lossbook.governance.keys import get_foreign_keys
from lossbook.operators.frames import run_concurrently, create_small_df
from lossbook.sources.catalog import Namespace
from lossbook.sources.constraints import ConstraintError, Constraints

log = logging.getLogger(__name__)

Delivery = Mapping[str, DataFrame]

_REPORT_SCHEMA = """
    delivery int, table_name string, offered_rows bigint, null_keys bigint, outcome string, stored_rows bigint,
    stored_premium double, repeated_keys bigint, orphan_rows bigint, certified boolean, rejected_table string,
    rejected_column string"""


def overwrite_tables(
    namespace: Namespace, delivery: Delivery, certified_by: str = gold.DEFAULT_CERTIFIER
) -> None:
    """Atomically overwrite the delivered tables, then recertify them and their dependent assets.

    Each table keeps its comments and keys, and as much of its layout as the new schema allows.

    Raises:
        ConstraintError: If rows violate a table constraint, such as a non-null key. No tables are changed.
    """
    existing = namespace.edition().tables
    with namespace.replacing() as transaction:
        for name, df in delivery.items():
            df, layout = gold.apply_table_layout(
                df, name, existing[name].layout.buckets if name in existing else 0
            )
            transaction.write(df, name, layout)
        child_tables = [
            name for name in existing if _has_foreign_key_to(namespace, name, delivery)
        ]
        gold.withdraw_certification(namespace, [*child_tables, *gold.VIEW_TABLES])
    recertify_assets(namespace, sorted({*delivery, *child_tables}), certified_by)


def recertify_assets(
    namespace: Namespace,
    tables: Sequence[str],
    certified_by: str = gold.DEFAULT_CERTIFIER,
) -> None:
    """Validate and recertify the changed tables, then the metric views if the schema has them."""
    gold.validate_and_certify(namespace, tables, certified_by)
    if all(map(namespace.has, gold.VIEW_TABLES)):
        try:
            gold.define_views(namespace)
        except AnalysisException as error:
            log.error(
                "The metric views stay uncertified, since the tables no longer fit them: %s",
                error.getMessage(),
            )
        else:
            gold.certify_views(namespace, certified_by)


def apply_deliveries(
    namespace: Namespace,
    deliveries: Sequence[Delivery],
    certified_by: str = gold.DEFAULT_CERTIFIER,
) -> DataFrame:
    """Apply deliveries in order and report the resulting catalog state of each delivered table.

    Book tables missing from the schema are first created empty, with their descriptions and keys.
    """
    report_rows = []
    for delivery_number, delivery in enumerate(deliveries, 1):
        for name, df in delivery.items():
            _declare(namespace, name, df)
        try:
            overwrite_tables(namespace, delivery, certified_by)
            outcome, violation = "stored", (None, None)
        except ConstraintError as error:
            log.error("Delivery %d is rejected: %s", delivery_number, error)
            outcome, violation = "rejected", (error.table, error.constraint)
        for name, df in delivery.items():
            incoming_metrics, stored_metrics = _collect_delivery_metrics(
                namespace, name, df
            )
            report_rows.append(
                (
                    delivery_number,
                    name,
                    *incoming_metrics,
                    outcome,
                    *stored_metrics,
                    *violation,
                )
            )
    return create_small_df(namespace.spark, report_rows, _REPORT_SCHEMA)


def _has_foreign_key_to(namespace: Namespace, name: str, parents: Delivery) -> bool:
    return any(
        key.parent in parents for key in get_foreign_keys(namespace.properties(name))
    )


def _declare(namespace: Namespace, name: str, template_df: DataFrame) -> None:
    table = gold.TABLES.get(name)
    if not namespace.has(name):
        namespace.write_table(template_df.limit(0), name)
        if table:
            gold.store_table_metadata(namespace, [table])
        gold.validate_and_certify(namespace, [name])
    if table and table.primary_key:
        namespace.require_not_null(name, [table.primary_key.column])


def _collect_delivery_metrics(
    namespace: Namespace, name: str, incoming_df: DataFrame
) -> tuple[Sequence, Sequence]:
    properties = namespace.properties(name)
    stored_df = namespace.read_table(name)
    keys = [
        F.col(key) if key in incoming_df.columns else F.lit(None)
        for key in Constraints.of(properties).not_null
    ]
    has_null_key = F.array_contains(
        F.array(F.lit(False), *[key.isNull() for key in keys]), True
    )
    total_premium = F.sum(
        "written_premium" if "written_premium" in stored_df.columns else F.lit(None)
    ).cast("double")
    counts, totals, validation = run_concurrently(
        incoming_df.agg(F.count("*"), F.count_if(has_null_key)).first,
        stored_df.agg(F.count("*"), total_premium).first,
        gold.validate_tables(namespace, [name]).first,
    )
    return counts, (
        *totals,
        validation.repeated_keys,
        validation.orphan_rows,
        gold.is_certified(properties),
    )
