"""Data lake directory layout and landing file format."""

from dataclasses import dataclass

FLAT_FOLDER = "flat"
MONTH_FOLDER_PATTERN = "[0-9]{4}/[0-9]{2}"

# Landed CSV has a header and escapes quotes by doubling. Spark's default for the last option drops NUL characters.
CSV_DIALECT = {"header": "true", "escape": '"', "charToEscapeQuoteEscaping": '"'}


def parse_year_month(folder: str) -> tuple[int, int]:
    year, month = folder.split("/")
    return int(year), int(month)


@dataclass(frozen=True)
class Lake:
    root: str

    @property
    def landing(self) -> str:
        """Raw CSV files, under `YYYY/MM/` or `flat/`."""
        return f"{self.root}/landing"

    @property
    def flat(self) -> str:
        """The flat landing zone, from which the mart is built."""
        return f"{self.landing}/{FLAT_FOLDER}"

    @property
    def processed(self) -> str:
        """The store: enriched trips partitioned by year, month and date."""
        return f"{self.root}/processed"

    @property
    def side(self) -> str:
        """The quarantine: enriched trips with a missing or out-of-month pickup, partitioned by landing month."""
        return f"{self.root}/side"

    @property
    def rehomed(self) -> str:
        """A copy of each trip released from quarantine into the store, with its landing month."""
        return f"{self.root}/rehomed"

    @property
    def withdrawn(self) -> str:
        """Trips released from quarantine that were missing from the source on reload, partitioned by landing month."""
        return f"{self.root}/withdrawn"

    @property
    def findings(self) -> str:
        """Corrupt lines and extra-column null and NaN counts from each month's latest load, by landing month."""
        return f"{self.root}/findings"

    @property
    def loads(self) -> str:
        """The outcome of each month's latest load."""
        return f"{self.root}/loads"

    def database(self, name: str) -> str:
        """Return the warehouse path for a catalog database's materialized tables."""
        return f"{self.root}/warehouse/{name}"
