"""Read a Parquet table's row count and freshness from footer statistics, without scanning its rows."""

import logging

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Row, SparkSession
from pyspark.sql import functions as F

from lossbook.functions.text import quoted
from lossbook.sources.workspace import setting

log = logging.getLogger(__name__)


def read_footer_stats(
    spark: SparkSession, table_dir: str, date_column: str
) -> Row | None:
    """Return the row count and the maximum of ``date_column`` as a string. Footers are read on the executors.

    Return ``None`` if any file has no statistics for that column, for example because it contains only nulls.
    """
    # Aggregate pushdown requires the DataSource V2 Parquet reader, which catalog tables never use.
    with setting(spark, "spark.sql.sources.useV1SourceList", ""):
        df = spark.read.schema(f"{quoted(date_column)} date").parquet(table_dir)
    try:
        with setting(spark, "spark.sql.parquet.aggregatePushdown", "true"):
            return df.agg(
                F.count("*"), F.max(quoted(date_column)).cast("string")
            ).first()
    except (PySparkException, Py4JJavaError) as error:
        log.info(
            "The footers in %s do not tell the latest %s: %s",
            table_dir,
            date_column,
            error,
        )
        return None
