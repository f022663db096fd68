"""Trip ID generation."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripmill.config import DEFAULT_RULES


def trip_id(
    pickup_text: Column, dropoff_text: Column, digits: int = DEFAULT_RULES.id_digits
) -> Column:
    """Return `trip_` plus the leading hex digits of the MD5 of both timestamps, or null if either is null.

    The ID is not a unique key: trips with identical timestamps share it, and an eight-digit hash starts
    to collide after tens of thousands of trips. Never deduplicate on it.
    """
    digest = F.md5(F.concat(pickup_text, F.lit("_"), dropoff_text))
    return F.concat(F.lit("trip_"), F.substring(digest, 1, digits))
