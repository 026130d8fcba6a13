"""Count-triggered session panes on a stream.

Spark's per-key state functions send all rows for a key to one Python task, so a hot key can
bottleneck the whole job. To avoid this, the input rows bypass the stateful operator:

- Each task pre-aggregates its rows by key and time bucket. Only these summaries reach the keyed state,
  which stores each open session and the few buffered rows not yet emitted in a pane.
- The stateful operator emits the stored sessions for the keys in the micro-batch, plus any that expire.
- The sliced operator in ``pipekit.operators.panes`` builds panes from those sessions and the input rows.

A micro-batch therefore writes and shuffles state only for its own keys and for expiring sessions.
A backfill that processes a bounded input in a single micro-batch is stateless.
"""

import json
from collections.abc import Iterator
from contextlib import ExitStack
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructType
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from pipekit.functions.time import duration_micros
from pipekit.operators.panes import (
    PaneSpec,
    as_entries,
    as_panes,
    entry_columns,
    group_entries,
    is_full,
    sessions_as_entries,
    slice_entries,
)
from pipekit.session import run_concurrently, session_settings
from pipekit.sources.storage import cached, staged
from pipekit.streaming.clock import (
    CLOCK_COLUMN,
    END_OF_TIME_MICROS,
    Clock,
    is_valid_event_time,
)
from pipekit.streaming.run import Batch, Sink, StreamRun
from pipekit.streaming.settings import COALESCE_SHUFFLE_CONF

_SESSION_COLUMN = "_session"
_ORDER_COLUMNS = ["at", "seq", "digest"]
_MEMBER_COLUMNS = [*_ORDER_COLUMNS, "item"]
# Items are serialized as JSON so that they round-trip through pandas unchanged, regardless of type.
_LOSSLESS_JSON_OPTIONS = {
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
}
_SESSION_TYPE = """session_start bigint, last bigint, n_fired bigint, has_expired boolean,
                   members array<struct<at: bigint, seq: bigint, digest: bigint, item: string>>"""


def start_panes(
    run: StreamRun,
    name: str,
    df: DataFrame,
    rule: PaneSpec,
    allowed_delay: float,
    sink: Sink,
    input_sink: Sink | None = None,
) -> None:
    """Start a query that writes the panes fired in each micro-batch to ``sink``.

    A pane fires as soon as it is full, and its rows are evicted from state. A session expires and emits
    its remaining rows once event time reaches ``allowed_delay`` seconds past the session's end, or
    when the job is drained. Rows with a null key belong to no pane but still advance the watermark.
    Future-dated rows are assigned to panes but do not advance it.

    For in-order input, the output matches ``session_panes`` regardless of micro-batch boundaries.
    A late row is never dropped: it extends an open session, merges two sessions and combines their
    pane counts, or starts a new session.

    :param input_sink: an optional sink that also receives each micro-batch of ``df``.
    """
    needs_state = not run.takes_all_at_once(name)

    def process_batch(batch: Batch) -> None:
        with session_settings(batch.rows.sparkSession, COALESCE_SHUFFLE_CONF), cached(
            batch.rows
        ) as batch_df:
            input_batch, sessions_df, n_keyed_rows = (
                batch,
                None,
                batch_df.agg(F.count(rule.key)).first()[0],
            )
            if needs_state:
                input_batch = batch.with_rows(
                    batch_df.where(F.isnull(_SESSION_COLUMN)).drop(_SESSION_COLUMN)
                )
                sessions_df = batch_df.where(F.isnotnull(_SESSION_COLUMN)).select(
                    f"{_SESSION_COLUMN}.*"
                )
            writes = [
                partial(_fire_panes, input_batch, n_keyed_rows, sessions_df, rule, sink)
            ]
            if input_sink:
                writes.append(partial(input_sink, input_batch))
            run_concurrently(run.spark, *writes)

    if needs_state:
        df = df.unionByName(
            _track_sessions(run, df, rule, allowed_delay), allowMissingColumns=True
        )
    run.start(name, df, process_batch)


def _fire_panes(
    arrived: Batch,
    n_keyed_rows: int,
    sessions: DataFrame | None,
    rule: PaneSpec,
    sink: Sink,
) -> None:
    """Emit full panes and the partial panes of expired sessions, or all panes if ``sessions`` is None."""
    entries_df = as_entries(arrived.rows, rule)
    slicing = None
    with ExitStack() as stack:
        if n_keyed_rows > rule.rows_per_slice:
            entries_df, slicing = slice_entries(
                entries_df, rule, lambda df: stack.enter_context(staged(df))
            )
        if sessions is None:
            ready_df = group_entries(entries_df, rule, slicing)
        else:
            ready_df = (
                sessions.where("has_expired")
                .drop("has_expired")
                .withColumn("pane_index", F.col("n_fired"))
            )
            if n_keyed_rows:
                entries_df = entries_df.unionByName(
                    sessions_as_entries(sessions.where("NOT has_expired"))
                )
                ready_df = (
                    group_entries(entries_df, rule, slicing)
                    .where(is_full(rule))
                    .unionByName(ready_df)
                )
        sink(arrived.with_rows(as_panes(ready_df, rule)))


def _track_sessions(
    run: StreamRun, df: DataFrame, rule: PaneSpec, allowed_delay: float
) -> DataFrame:
    """Return a stream with the prior state of the sessions that each micro-batch continues or expires."""
    columns = entry_columns(rule)
    clock = Clock(1, allowed_delay)
    key_type, item_type = (
        field.dataType for field in df.select(columns["key"], columns["item"]).schema
    )
    columns["item"] = F.when(
        columns["key"].isNotNull(), F.to_json(columns["item"], _LOSSLESS_JSON_OPTIONS)
    )
    events_df = df.where(F.isnotnull(rule.time)).select(
        *(columns[name].alias(name) for name in ("key", *_MEMBER_COLUMNS))
    )
    event_micros = F.when(
        is_valid_event_time(F.col("at"), allowed_delay), F.col("at")
    ).otherwise(-clock.lead_micros)
    watermarked_df = clock.watch(events_df, event_micros, run)

    tracker = _SessionTracker(
        rule.size, duration_micros(rule.gap_seconds), clock.lead_micros
    )
    summary_schema = (
        events_df.schema.toNullable().add("start", LongType()).add("n_rows", LongType())
    )
    summaries_df = watermarked_df.drop(CLOCK_COLUMN).mapInArrow(
        tracker.summarize, summary_schema
    )
    # Spark drops rows behind the watermark, so give the summaries a sentinel timestamp that is never late.
    sentinel_time = F.lit(END_OF_TIME_MICROS).alias(
        CLOCK_COLUMN, metadata=watermarked_df.schema[CLOCK_COLUMN].metadata
    )
    keyed_df = summaries_df.select(
        "key",
        F.to_json(F.struct("start", "n_rows", *_MEMBER_COLUMNS)).alias("summary"),
        sentinel_time,
    )
    state_output_df = keyed_df.groupBy("key").applyInPandasWithState(
        tracker.advance,
        StructType().add("key", key_type).add("session", StringType()),
        "sessions string",
        "append",
        GroupStateTimeout.EventTimeTimeout,
    )

    def parse_member(member: Column) -> Column:
        item = F.from_json(member["item"], item_type, _LOSSLESS_JSON_OPTIONS).alias(
            "item"
        )
        return F.struct(
            *(member[name].alias(name) for name in _ORDER_COLUMNS),
            columns["copy"].alias("copy"),
            item,
        )

    sessions_df = state_output_df.select(
        "key", F.inline(F.array(F.from_json("session", _SESSION_TYPE)))
    )
    return sessions_df.withColumn(
        "members", F.transform("members", parse_member)
    ).select(F.struct("*").alias(_SESSION_COLUMN))


class _Session(NamedTuple):
    """A session or fragment with ``n_rows`` not yet emitted. ``latest`` buffers the trailing rows still needed."""

    start: int
    last: int
    n_fired: int
    n_rows: int
    latest: list[list]


@dataclass(frozen=True)
class _SessionTracker:
    """Tracks open sessions per key. Only a session's trailing rows remain after its full panes fire,
    so all but the last few rows of a time bucket can be reduced to a count."""

    size: int
    gap_micros: int
    lead_micros: int

    def summarize(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Keep the last ``size`` rows per key and gap-sized time bucket. The final row also counts omitted rows."""
        for batch in batches:
            batch = batch.filter(batch["key"].is_valid()).sort_by(
                [(name, "ascending") for name in ("key", *_ORDER_COLUMNS)]
            )
            keys = batch["key"].dictionary_encode().indices.to_numpy()
            times = batch["at"].to_numpy()
            is_bucket_start = (np.diff(keys, prepend=-1) != 0) | (
                np.diff(times // self.gap_micros, prepend=0) != 0
            )
            bucket_ids = np.cumsum(is_bucket_start) - 1
            bucket_offsets = np.flatnonzero(is_bucket_start)
            bucket_sizes = np.diff(bucket_offsets, append=len(batch))[bucket_ids]
            n_following = (
                bucket_offsets[bucket_ids] + bucket_sizes - 1 - np.arange(len(batch))
            )
            n_rows = np.where(
                n_following == 0, np.maximum(bucket_sizes - self.size + 1, 1), 1
            )
            summary_batch = batch.append_column(
                "start", pa.array(times[bucket_offsets[bucket_ids]])
            )
            yield summary_batch.append_column("n_rows", pa.array(n_rows)).filter(
                n_following < self.size
            )

    def advance(
        self, key: tuple, summaries: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        """Update a key's state on new summaries or a timeout, and emit the stored sessions the micro-batch needs."""
        watermark = state.getCurrentWatermarkMs()
        stored_sessions = (
            [_Session(*fields) for fields in json.loads(state.get[0])]
            if state.exists
            else []
        )
        open_sessions = [
            session for session in stored_sessions if self._expiry(session) > watermark
        ]
        new_fragments = (
            []
            if state.hasTimedOut
            else [
                fragment for chunk in summaries for fragment in self._stretches(chunk)
            ]
        )
        if sessions := self._merge(open_sessions + new_fragments):
            state.update((json.dumps(sessions),))
            # A timeout fires only once the watermark exceeds its timestamp.
            state.setTimeoutTimestamp(
                max(min(map(self._expiry, sessions)) - 1, watermark, 1)
            )
        else:
            state.remove()
        output_sessions = [
            session
            for session in stored_sessions
            if new_fragments or self._expiry(session) <= watermark
        ]
        if output_sessions:
            yield pd.DataFrame(
                {
                    "key": key[0],
                    "session": [
                        self._as_json(session, watermark) for session in output_sessions
                    ],
                }
            )

    def _stretches(self, summaries: pd.DataFrame) -> Iterator[_Session]:
        for summary in map(json.loads, summaries["summary"]):
            yield _Session(
                summary["start"],
                summary["at"],
                0,
                summary["n_rows"],
                [[summary[n] for n in _MEMBER_COLUMNS]],
            )

    def _merge(self, fragments: list[_Session]) -> list[_Session]:
        groups, group_end = [], None
        for fragment in sorted(fragments):
            if group_end is None or fragment.start - group_end >= self.gap_micros:
                groups.append([])
                group_end = fragment.last
            groups[-1].append(fragment)
            group_end = max(group_end, fragment.last)
        return [self._remainder(*zip(*group)) for group in groups]

    def _remainder(
        self,
        starts: tuple,
        ends: tuple,
        pane_counts: tuple,
        row_counts: tuple,
        buffers: tuple,
    ) -> _Session:
        n_full_panes, n_pending = divmod(sum(row_counts), self.size)
        rows = sorted(row for buffer in buffers for row in buffer)
        return _Session(
            starts[0],
            max(ends),
            sum(pane_counts) + n_full_panes,
            n_pending,
            rows[len(rows) - n_pending :],
        )

    def _expiry(self, session: _Session) -> int:
        """Return the watermark (ms) at which a session expires, capped so that draining expires every session."""
        return -(
            -min(
                session.last + self.gap_micros + self.lead_micros,
                END_OF_TIME_MICROS * 3 // 4,
            )
            // 1_000
        )

    def _as_json(self, session: _Session, watermark: int) -> str:
        members = [dict(zip(_MEMBER_COLUMNS, row)) for row in session.latest]
        metadata = {
            "session_start": session.start,
            "last": session.last,
            "n_fired": session.n_fired,
        }
        return json.dumps(
            {
                **metadata,
                "has_expired": self._expiry(session) <= watermark,
                "members": members,
            }
        )
