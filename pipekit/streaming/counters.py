"""Named counters for streaming jobs, persisted across restarts."""

import json
import logging
from collections import Counter
from collections.abc import Iterator, Mapping
from itertools import takewhile

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.listener import StreamingQueryProgress

from pipekit.sources.commits import VersionedFolder
from pipekit.sources.storage import exists, read_text_file, write_text_atomic

LATE_ROWS_COUNTER = "late-rows-dropped"
# Retain hours of progress updates so that a slow listener does not miss any.
PROGRESS_RETENTION_CONF = {"spark.sql.streaming.numRecentProgressUpdates": "2000"}

_LOG = logging.getLogger(__name__)
_TOTALS_FILE = "totals.json"
_WINDOW_ROW_COUNTS_METRIC = "rows-per-window"
_MAX_WINDOW_BINS = 10_000


class StoredTotals:
    """Persistent counter totals, versioned by the last included micro-batch ID to prevent double counting."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._saved = VersionedFolder(spark, folder)
        self.totals: Counter[str] = Counter()
        self.next_batch = 0
        if (last_batch_id := self._saved.latest()) is not None:
            self.totals.update(
                json.loads(
                    read_text_file(
                        spark, f"{self._saved.folder(last_batch_id)}/{_TOTALS_FILE}"
                    )
                )
            )
            self.next_batch = last_batch_id + 1

    def add(self, batch_id: int, increments: Mapping[str, int]) -> None:
        """Add a micro-batch's counts, unless they are already included in the totals."""
        if batch_id < self.next_batch:
            return
        totals = self.totals.copy()
        totals.update(increments)
        if any(increments.values()):
            totals_json = json.dumps(totals)
            self._saved.write(
                batch_id,
                lambda folder: write_text_atomic(
                    self._spark, f"{folder}/{_TOTALS_FILE}", totals_json
                ),
            )
        self.totals, self.next_batch = totals, batch_id + 1


class ReportedTotals(StoredTotals):
    """Accumulates late-row counts and observed integer metrics from Spark's progress updates.

    A batch is missed if the process is killed between its commit and its progress update. For exact
    counts, use ``StreamRun.counter_sink``, which persists them before the commit.
    """

    def __init__(self, spark: SparkSession, folder: str, query_checkpoint: str):
        super().__init__(spark, folder)
        self._query_checkpoint = query_checkpoint

    def follow(self, query: StreamingQuery) -> Iterator[StreamingQueryProgress]:
        """Update the totals for each micro-batch completed since the last call and yield its progress."""
        # Converting progress updates is slow, so fetch only the new ones.
        new_updates = takewhile(
            lambda update: update.batchId() >= self.next_batch,
            reversed(query._jsq.recentProgress()),
        )
        for progress in reversed(
            [
                StreamingQueryProgress.fromJson(json.loads(update.json()))
                for update in new_updates
            ]
        ):
            is_idle = "addBatch" not in progress.durationMs
            if not is_idle and progress.batchId >= self.next_batch:
                self.add(progress.batchId, self._increase(progress))
                yield progress

    def _increase(self, progress: StreamingQueryProgress) -> dict[str, int]:
        metrics = {
            name: value
            for row in progress.observedMetrics.values()
            for name, value in row.asDict().items()
        }
        increments = {
            name: value for name, value in metrics.items() if isinstance(value, int)
        }
        if progress.stateOperators:
            n_dropped = sum(
                state.numRowsDroppedByWatermark for state in progress.stateOperators
            )
            if n_dropped and _WINDOW_ROW_COUNTS_METRIC in metrics:
                n_dropped = max(
                    n_dropped,
                    self._rows_for_closed_windows(
                        progress.batchId, metrics[_WINDOW_ROW_COUNTS_METRIC]
                    ),
                )
            increments[LATE_ROWS_COUNTER] = n_dropped
        return increments

    def _rows_for_closed_windows(
        self, batch_id: int, histogram: list[Mapping[str, float]]
    ) -> int:
        """Count the rows dropped because the previous batch's watermark had closed their windows."""
        offset_log_path = f"{self._query_checkpoint}/offsets/{batch_id - 1}"
        if not exists(self._spark, offset_log_path):
            _LOG.warning(
                "The late rows of batch %d count once per task and window", batch_id
            )
            return 0
        watermark = json.loads(
            read_text_file(self._spark, offset_log_path).splitlines()[1]
        )["batchWatermarkMs"]
        return round(
            sum(bucket["y"] for bucket in histogram if bucket["x"] <= watermark)
        )


def observe_window_row_counts(df: DataFrame, window_end_millis: Column) -> DataFrame:
    """Observe per-window row counts for ``LATE_ROWS_COUNTER``. Spark counts each partial aggregate as one row."""
    histogram = F.histogram_numeric(window_end_millis, F.lit(_MAX_WINDOW_BINS))
    return df.observe(
        _WINDOW_ROW_COUNTS_METRIC, histogram.alias(_WINDOW_ROW_COUNTS_METRIC)
    )
