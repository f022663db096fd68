"""Business rules for trip validation."""

from dataclasses import dataclass


@dataclass(frozen=True)
class BoundingBox:
    """Inclusive latitude and longitude bounds, in degrees."""

    south: float
    north: float
    west: float
    east: float


@dataclass(frozen=True)
class TripRules:
    """Validation thresholds and time zones for a feed. Defaults to New York City with UTC source timestamps."""

    city: BoundingBox = BoundingBox(south=40.4, north=41.0, west=-74.3, east=-73.7)
    min_amount: float = 0.0
    max_amount: float = 10_000.0
    min_seconds: int = 6
    max_seconds: int = 86_400
    source_zone: str = "UTC"
    local_zone: str = "America/New_York"
    id_digits: int = 8


DEFAULT_RULES = TripRules()
