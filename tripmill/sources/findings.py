"""Data quality findings per landing month: corrupt lines, and null and NaN counts for extra columns.

A row with `kind` `corrupt` holds one raw line in `item`, along with its `file_name`. For the kinds
`nulls` and `nans`, `item` names an extra column and `row_count` is the number of such values in it.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructType

from tripmill.schema import CORRUPT_RECORD, extend
from tripmill.sources.catalog import query_sql, register_partitioned_table
from tripmill.sources.csv_lines import get_corrupt_records
from tripmill.sources.side import folder_partition
from tripmill.toolkit.frames import create_local_df

_MONTH_SCHEMA = extend(
    StructType(),
    kind=StringType(),
    item=StringType(),
    file_name=StringType(),
    row_count=LongType(),
)
FINDINGS_SCHEMA = extend(_MONTH_SCHEMA, folder=StringType())


def replace_findings(
    rows: DataFrame, nulls: dict[str, int], nans: dict[str, int], path: str, folder: str
) -> None:
    """Overwrite a landing month's findings with the corrupt records in `rows` and the given null and NaN counts."""
    corrupt_df = get_corrupt_records(rows).select(
        F.lit("corrupt"), CORRUPT_RECORD, "file_name", F.lit(1).cast("long")
    )
    count_rows = [
        (kind, name, None, n)
        for kind, counts in (("nulls", nulls), ("nans", nans))
        for name, n in counts.items()
    ]
    findings_df = (
        create_local_df(rows.sparkSession, count_rows, _MONTH_SCHEMA)
        .coalesce(1)
        .union(corrupt_df)
    )
    findings_df.write.parquet(f"{path}/{folder_partition(folder)}", mode="overwrite")


def register_findings(
    spark: SparkSession, path: str, database: str, prefix: str = ""
) -> str:
    """Register the findings as the table `<prefix>findings` and return its qualified name."""
    table = register_partitioned_table(
        spark, path, database, f"{prefix}findings", FINDINGS_SCHEMA, ["folder"]
    )
    spark.catalog.recoverPartitions(table)
    return table


def summarize_findings(spark: SparkSession, table: str) -> DataFrame:
    """Sum `row_count` by `folder`, `kind` and `item`, collapsing identical corrupt lines into one row."""
    return query_sql(
        spark,
        f"SELECT folder, kind, item, sum(row_count) AS row_count FROM {table} GROUP BY ALL",
    )
