"""Trip schemas for each pipeline stage, and validation of required columns."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def extend(base: StructType, /, **types: DataType) -> StructType:
    """Return a copy of `base` with additional nullable fields."""
    return StructType(
        [*base.fields, *(StructField(name, dtype) for name, dtype in types.items())]
    )


# Required columns for every feed, in canonical order. Distances are in miles and amounts in dollars.
TRIP_SCHEMA = extend(
    StructType(),
    pickup_datetime=TimestampNTZType(),
    dropoff_datetime=TimestampNTZType(),
    pickup_longitude=DoubleType(),
    pickup_latitude=DoubleType(),
    dropoff_longitude=DoubleType(),
    dropoff_latitude=DoubleType(),
    passenger_count=IntegerType(),
    trip_distance=DoubleType(),
    fare_amount=DoubleType(),
    tip_amount=DoubleType(),
    total_amount=DoubleType(),
)

# A typed trip with its landing month folder and arrival time.
DELIVERY_SCHEMA = extend(TRIP_SCHEMA, folder=StringType(), landed_at=TimestampNTZType())

# The store's columns, in the order that downstream readers expect.
ENRICHED_SCHEMA = extend(
    StructType(),
    trip_id=StringType(),
    pickup_time_utc=TimestampNTZType(),
    pickup_time_local=StringType(),
    dropoff_time_utc=TimestampNTZType(),
    dropoff_time_local=StringType(),
    trip_duration_minutes=DoubleType(),
    pickup_latitude=DoubleType(),
    pickup_longitude=DoubleType(),
    dropoff_latitude=DoubleType(),
    dropoff_longitude=DoubleType(),
    passenger_count=IntegerType(),
    trip_distance_miles=DoubleType(),
    fare_amount=DoubleType(),
    tip_amount=DoubleType(),
    total_amount=DoubleType(),
    pickup_hour=IntegerType(),
    pickup_day_of_week=IntegerType(),
    season=StringType(),
    year=IntegerType(),
    month=IntegerType(),
    date=StringType(),
    is_valid_coordinates=BooleanType(),
    is_valid_fare=BooleanType(),
)

TRIP_COLUMNS = tuple(TRIP_SCHEMA.names)
TIME_COLUMNS = ("pickup_datetime", "dropoff_datetime")
COORDINATE_COLUMNS = (
    "pickup_latitude",
    "pickup_longitude",
    "dropoff_latitude",
    "dropoff_longitude",
)
MONEY_COLUMNS = ("fare_amount", "tip_amount", "total_amount")
DOUBLE_COLUMNS = tuple(
    field.name for field in TRIP_SCHEMA if field.dataType == DoubleType()
)
ENRICHED_COLUMNS = tuple(ENRICHED_SCHEMA.names)
PARTITION_COLUMNS = ("year", "month", "date")

# The column where readers store the raw text of a malformed line.
CORRUPT_RECORD = "corrupt_record"


class MissingColumnsError(ValueError):
    """Raised when an input lacks required columns. `missing` lists all of them."""

    def __init__(self, missing: Sequence[str], source: str = "the input"):
        super().__init__(
            f"required columns are missing from {source}: {', '.join(missing)}"
        )
        self.missing = list(missing)


def require_columns(df: DataFrame, columns: Iterable[str] = TRIP_COLUMNS) -> DataFrame:
    """Return `df` if it has all `columns` (case-sensitive); otherwise raise one error listing those missing."""
    present = set(df.columns)
    missing = [name for name in columns if name not in present]
    if missing:
        raise MissingColumnsError(missing)
    return df
