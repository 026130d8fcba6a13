"""Helpers for span columns: arrays of half-open ``[start, end)`` offset ranges within a document."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from pipekit.llm.arrays import find_covered_intervals, row_slices

SPANS_TYPE = "array<struct<start: int, end: int>>"

_SPANS_PER_SLICE = 2**18


def collect_spans(start: str = "start", end: str = "end") -> Column:
    """Collect a group's spans into an array.

    Each group must belong to a single document, so that the document's length bounds its size.
    """
    return F.collect_list(
        F.struct(
            F.col(start).cast("int").alias("start"), F.col(end).cast("int").alias("end")
        )
    )


def covered_spans(spans: Column, depth: int = 1) -> Column:
    """Return the sorted, maximal spans in which every position is covered by at least ``depth`` input spans."""

    def sweep(rows: pa.Array) -> pa.Array:
        # Offset each row into its own range so that a single sweep handles all rows.
        row_offsets = rows.value_parent_indices().to_numpy().astype(np.int64) << 32
        starts, ends = find_covered_intervals(
            *(row_offsets + field.to_numpy() for field in rows.flatten().flatten()),
            depth
        )
        merged = pa.StructArray.from_arrays(
            [starts.astype(np.int32), ends.astype(np.int32)], ["start", "end"]
        )
        return pa.ListArray.from_arrays(
            np.searchsorted(starts >> 32, np.arange(len(rows) + 1)), merged
        )

    @F.arrow_udf(SPANS_TYPE)
    def merge(rows: pa.Array) -> pa.Array:
        slices = row_slices(rows.value_lengths().to_numpy(), _SPANS_PER_SLICE)
        return pa.concat_arrays([sweep(rows[row_slice]) for row_slice in slices])

    return merge(spans)


def total_length(spans: Column) -> Column:
    """Sum the lengths of disjoint spans."""
    return F.aggregate(
        spans,
        F.lit(0).cast("bigint"),
        lambda total, span: total + span["end"] - span["start"],
    )


def complement_spans(spans: Column, length: Column) -> Column:
    """Return the gaps that sorted, disjoint spans leave in ``[0, length)``. The first and last may be empty."""
    starts = F.array_prepend(spans["end"], 0)
    ends = F.array_append(spans["start"], length)
    return F.zip_with(
        starts,
        ends,
        lambda start, end: F.struct(start.alias("start"), end.alias("end")),
    )


def coalesce_spans(spans: Column) -> Column:
    """Replace a null span array with an empty one."""
    return F.coalesce(spans, F.array().cast(SPANS_TYPE))
