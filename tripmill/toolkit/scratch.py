"""Scratch storage in the cluster's shared checkpoint folder, which survives executor loss."""

from typing import Self

from pyspark.sql import DataFrame, SparkSession

from tripmill.toolkit.files import FileSystem, OwnFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def shared_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`.

    Only a single-machine session may leave it unset. That one works beside its warehouse's tables.
    """
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    return f"{spark.conf.get('spark.sql.warehouse.dir')}/scratch"


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty shared folder that is deleted on application exit, and return its path."""
    return _create_owned_folder(spark, label).path


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write `df` to a scratch table that is kept until application exit, and return that table.

    This truncates the lineage, freezes partition-dependent values, and gives Spark accurate size
    statistics for deciding whether to broadcast the table.
    """
    return _written(df, create_scratch_folder(df.sparkSession, label))


class Workspace:
    """Context manager that tracks scratch tables and deletes them when the `with` block exits."""

    def __init__(self, label: str):
        self._label = label
        self._folders: dict[DataFrame, OwnFolder] = {}

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info) -> None:
        self.release(*self._folders)

    def materialize(
        self, df: DataFrame, replacing: DataFrame | None = None
    ) -> DataFrame:
        """Write `df` to a scratch table and return it. The `replacing` table is released after the write."""
        folder = _create_owned_folder(df.sparkSession, self._label)
        table = _written(df, folder.path)
        self._folders[table] = folder
        self.release(replacing)
        return table

    def release(self, *tables: DataFrame | None) -> None:
        """Delete the given scratch tables, ignoring any that this workspace does not own."""
        for table in tables:
            if folder := self._folders.pop(table, None):
                folder.remove()

    def retain(self, table: DataFrame) -> DataFrame:
        """Exclude `table` from workspace cleanup, keeping it until application exit."""
        self._folders.pop(table, None)
        return table


def _create_owned_folder(spark: SparkSession, label: str) -> OwnFolder:
    parent = shared_folder(spark)
    folder = FileSystem(spark, parent).new_folder(parent, f"tripmill-{label}")
    folder.remove_at_exit()
    return folder


def _written(df: DataFrame, folder: str) -> DataFrame:
    path = f"{folder}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
