"""Full snapshots of a small table, each with a manifest of the batches it includes."""

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tripmill.toolkit.files import FileSystem, escape_glob

RETAINED_VERSIONS = 3


class SnapshotTable:
    """A versioned table whose snapshots rotate through a fixed set of folders.

    A version is committed only once its manifest is fully written. An interrupted write therefore
    leaves the previous version current, and the data and batch IDs always stay consistent.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._fs = FileSystem(spark, path)
        self._path = path

    def batches(self) -> list[int]:
        """Return the batch IDs of the current version, or an empty list before the first write."""
        return self._manifest()["batches"]

    def read(self) -> DataFrame:
        """Read the current version."""
        version = self._manifest()["version"]
        if not version:
            raise FileNotFoundError(f"nothing has been stored in {self._path} yet")
        return self._spark.read.parquet(escape_glob(self._folder(version)))

    def write(self, df: DataFrame, batch_ids: Sequence[int] = ()) -> None:
        """Commit `df` as a new version. It may be derived from the current version."""
        version = self._manifest()["version"] + 1
        df.write.mode("overwrite").parquet(self._folder(version))
        self._fs.write_text(
            self._manifest_path(version),
            json.dumps({"version": version, "batches": batch_ids}),
        )

    def _folder(self, version: int) -> str:
        return f"{self._path}/slot-{version % RETAINED_VERSIONS}"

    def _manifest_path(self, version: int) -> str:
        return f"{self._folder(version)}/_manifest.json"

    def _manifest(self) -> dict:
        manifests = filter(
            None,
            (
                self._fs.read_json(self._manifest_path(slot))
                for slot in range(RETAINED_VERSIONS)
            ),
        )
        return max(
            manifests,
            key=lambda manifest: manifest["version"],
            default={"version": 0, "batches": []},
        )
