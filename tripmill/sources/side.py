"""The quarantine dataset: enriched trips whose pickup time is missing or outside their landing month.

They are kept out of the store so that loading one month never writes to another month's partitions.
"""

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tripmill.functions.times import landing_month
from tripmill.schema import ENRICHED_SCHEMA, extend
from tripmill.sources.store import repartition_by_key, read_store, write_partitioned

QUARANTINE_SCHEMA = extend(ENRICHED_SCHEMA, folder=StringType())


def is_in_folder_month(pickup: Column, folder: Column) -> Column:
    """Return whether the pickup falls in the landing folder's month, using a null-safe comparison."""
    return landing_month(pickup).eqNullSafe(folder)


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    """Read the quarantined trips with their landing `folder`, or return an empty DataFrame if there are none."""
    # Spark writes an empty partition value as null.
    return read_store(spark, path, QUARANTINE_SCHEMA).fillna({"folder": ""})


def write_side(enriched_df: DataFrame, path: str) -> None:
    """Overwrite the whole quarantine dataset with `enriched_df`, which must have a `folder` column."""
    write_partitioned(
        repartition_by_key(enriched_df, F.col("folder")), path, by=["folder"]
    )


def overwrite_quarantine_month(enriched_df: DataFrame, path: str, folder: str) -> None:
    """Overwrite the quarantine partition for one landing month."""
    write_partitioned(enriched_df, f"{path}/{folder_partition(folder)}", by=[])


def folder_partition(folder: str) -> str:
    """Return Spark's escaped partition directory name for a landing month."""
    return "folder=" + re.sub(r"[/%=:]", lambda match: f"%{ord(match[0]):02X}", folder)
