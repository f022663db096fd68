"""Watermarked aggregation that writes late rows to a side output instead of dropping them.

Spark drops rows that arrive behind the watermark, and only reports this after the batch is committed.
Here the query itself filters out rows at or before a cutoff, and they are stored as late. Each batch is
validated before its commit: if any row that passed the cutoff is behind the watermark, the batch is
aborted and retried with a higher cutoff. Every row is therefore either aggregated or stored as late.
"""

import json
import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import timedelta

from pyspark.errors import StreamingQueryException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tripmill.schema import DELIVERY_SCHEMA
from tripmill.sources.store import read_store
from tripmill.streaming.runner import run_available_now, write_batch
from tripmill.toolkit.files import FileSystem

logger = logging.getLogger(__name__)

EVENT_TIME = "event_time"

# In epoch microseconds, like all times in this module.
_MIN_EVENT_TIME = -(2**62)


@dataclass(frozen=True)
class WatermarkedJob:
    """Applies `aggregate` to deliveries with `event_time` as the `EVENT_TIME` column, watermarked by `delay`."""

    name: str
    event_time: Column
    delay: timedelta
    aggregate: Callable[[DataFrame], DataFrame]
    output_mode: str

    def run(
        self,
        deliveries: DataFrame,
        results_path: str,
        output: str,
        checkpoint: str,
        query_settings: Mapping[str, object],
    ) -> None:
        """Process all available input, writing batches to `results_path` and late rows for `read_late_trips`."""
        spark = deliveries.sparkSession
        sink = _WatermarkTrackingSink(
            spark,
            f"{checkpoint}/{self.name}-marks",
            results_path,
            _late_trips_path(output),
            self.delay,
        )
        cut_off = None
        while cut_off != sink.cut_off:
            cut_off = sink.cut_off
            writer = (
                self._plan(deliveries, cut_off)
                .writeStream.outputMode(self.output_mode)
                .foreachBatch(sink.write)
            )
            try:
                run_available_now(
                    spark, {self.name: writer}, checkpoint, query_settings
                )
            except StreamingQueryException:
                if cut_off == sink.cut_off:
                    raise

    def _plan(self, deliveries: DataFrame, cut_off: int) -> DataFrame:
        """Union the aggregated `result` rows with one row per input: its `admitted` event time or the `late` row."""
        events = deliveries.withColumn(EVENT_TIME, self.event_time)
        event_micros = F.unix_micros(EVENT_TIME)
        is_late = F.coalesce(event_micros <= cut_off, F.lit(False))
        watermarked = events.filter(~is_late).withWatermark(
            EVENT_TIME, f"{self.delay.total_seconds():.0f} seconds"
        )
        inputs = events.select(
            F.when(~is_late, event_micros).alias("admitted"),
            F.when(is_late, F.struct(*deliveries.columns)).alias("late"),
        )
        results = self.aggregate(watermarked).select(F.struct("*").alias("result"))
        return results.unionByName(inputs, allowMissingColumns=True)


def read_late_trips(spark: SparkSession, output: str) -> DataFrame:
    """Read the rows that arrived too late to be aggregated by the stream at `output`."""
    return read_store(spark, _late_trips_path(output), DELIVERY_SCHEMA)


def _late_trips_path(output: str) -> str:
    return f"{output}/_late/trips"


class _WatermarkTrackingSink:
    """Tracks the watermark by recording the maximum event time after each batch, alternating between two files."""

    def __init__(
        self,
        spark: SparkSession,
        marks: str,
        results_path: str,
        late_path: str,
        delay: timedelta,
    ):
        self._fs = FileSystem(spark, marks)
        self._marks = marks
        self._results = results_path
        self._late = late_path
        self._delay = delay // timedelta(microseconds=1)
        # The last batch may be replayed, so only the earlier of the two recorded times is safe to use.
        self.cut_off = min(self._latest_after(0), self._latest_after(1)) - self._delay

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        observation = Observation()
        max_event_time = self._latest_after(batch_id - 1)
        metrics = (
            F.min("admitted").alias("first"),
            F.max("admitted").alias("last"),
            F.count("late").alias("late"),
        )
        write_batch(
            batch_df.observe(observation, *metrics)
            .dropna(subset="result")
            .select("result.*"),
            self._results,
            batch_id,
        )
        batch_min_time, batch_max_time, late_count = observation.get.values()
        if (
            batch_min_time is not None
            and batch_min_time <= max_event_time - self._delay
        ):
            self.cut_off = max_event_time - self._delay
            raise RuntimeError(
                f"batch {batch_id} has rows behind the watermark, and is run again to set them aside"
            )
        if late_count:
            logger.warning(
                "%d rows of batch %d arrived behind the watermark, and are in %s",
                late_count,
                batch_id,
                self._late,
            )
            write_batch(
                batch_df.dropna(subset="late").select("late.*"), self._late, batch_id
            )
        max_event_time = (
            max_event_time
            if batch_max_time is None
            else max(max_event_time, batch_max_time)
        )
        self._fs.write_text(
            self._mark(batch_id), json.dumps({"latest": max_event_time})
        )

    def _mark(self, batch_id: int) -> str:
        return f"{self._marks}/{batch_id % 2}.json"

    def _latest_after(self, batch_id: int) -> int:
        return (
            self._fs.read_json(self._mark(batch_id)) or {"latest": _MIN_EVENT_TIME}
        )["latest"]
