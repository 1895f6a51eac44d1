"""Read and write CSV files, preserving commas, quotes, backslashes, line breaks and surrounding whitespace."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from lossbook.sources.files import join_path

# Escape quotes by doubling them, as RFC 4180 and spreadsheets expect, and do not trim whitespace.
DIALECT = {
    "header": True,
    "escape": '"',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Multiline CSV files are not splittable across tasks, so cap each file at a size that a spreadsheet can open.
ROWS_PER_FILE = 1_000_000

GLOSSARY_FILE = "glossary.csv"

# Maps glossary CSV headers to table column names.
GLOSSARY_HEADERS = {
    "Term": "term",
    "Definition": "definition",
    "Business use": "business_use",
    "Synonyms": "synonyms",
    "Linked asset": "linked_asset",
}

_FOLDER_LABEL_LENGTH = 40


def safe_folder_name(value: Column) -> Column:
    """Build a readable, filesystem-safe directory name with a hash suffix to avoid collisions."""
    slug = F.substring(
        F.regexp_replace(value, "[^A-Za-z0-9]+", "-"), 1, _FOLDER_LABEL_LENGTH
    )
    return F.concat_ws("-", slug, F.md5(value))


def write_csv(
    df: DataFrame, output_dir: str, name: str, filed_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``df`` as CSV with a header, overwriting existing output, and return a DataFrame over the new files.

    The output is partitioned by the first column of ``filed_by`` and sorted by the rest. The global sort
    keeps the file count per partition low while still spreading large partitions across many tasks.
    """
    writer = df.write
    if filed_by:
        partition_column = f"{filed_by[0]}_folder"
        sorted_df = df.withColumn(
            partition_column, safe_folder_name(F.col(filed_by[0]))
        ).orderBy(partition_column, *filed_by[1:])
        writer = sorted_df.write.partitionBy(partition_column)
    options = {
        **DIALECT,
        "maxRecordsPerFile": ROWS_PER_FILE,
        "partitionOverwriteMode": "static",
    }
    writer.mode("overwrite").options(**options).csv(join_path(output_dir, name))
    return read_csv(df.sparkSession, join_path(output_dir, name), df.schema)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a CSV file, or a directory recursively. A header mismatch or malformed row fails the read."""
    options = {
        "multiLine": True,
        "enforceSchema": False,
        "mode": "FAILFAST",
        "recursiveFileLookup": True,
    }
    return spark.read.schema(schema).options(**DIALECT, **options).csv(str(path))


def read_glossary(spark: SparkSession, path: str) -> DataFrame:
    """Read glossary terms from CSV, using the column names of the ``glossary`` table."""
    schema = StructType(
        [StructField(header, StringType()) for header in GLOSSARY_HEADERS]
    )
    return read_csv(spark, path, schema).withColumnsRenamed(GLOSSARY_HEADERS)


def write_glossary(glossary_df: DataFrame, output_dir: str) -> None:
    """Write glossary terms to :data:`GLOSSARY_FILE` in ``output_dir``, in the format :func:`read_glossary` expects."""
    write_csv(
        glossary_df.select(*GLOSSARY_HEADERS.values()).toDF(*GLOSSARY_HEADERS),
        output_dir,
        GLOSSARY_FILE,
    )
