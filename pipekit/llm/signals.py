"""Document-level text statistics used by the quality rules. Words are delimited by ASCII whitespace."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from pipekit.llm.arrays import (
    to_byte_buffer,
    map_slices,
    row_indices,
    row_sums,
    split_words,
)

SYMBOLS = "#*$%&|<>"
SIGNALS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
)

_WINDOW_WORDS = 3
# Small enough for a slice's word lookup tables to fit in the CPU cache.
_SLICE_BYTES = 2**18


def text_signals(text: Column) -> Column:
    """Return a struct of quality signals for non-null text. All counts are zero for empty text.

    - ``n_words``: words; ``word_chars``: code points in those words.
    - ``n_symbols``: characters in ``SYMBOLS``; ``n_capitals``: uppercase letters A to Z.
    - ``n_lines``: non-blank lines; ``n_dup_lines``: non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: words covered by a word trigram that occurs more than once in the text.
    """

    @F.arrow_udf(", ".join(f"{name} bigint" for name in SIGNALS))
    def signals_udf(texts: pa.Array) -> pa.Array:
        return map_slices(texts, _compute_signals, _SLICE_BYTES)

    # Mark the UDF nondeterministic so Spark does not duplicate the call in every filter on its result.
    return signals_udf.asNondeterministic()(text)


def _compute_signals(texts: pa.Array) -> pa.StructArray:
    words, bounds = split_words(texts)
    n_lines, n_distinct_lines = _line_counts(texts)
    counts = {
        "n_words": np.diff(bounds),
        "word_chars": row_sums(pc.utf8_length(words).to_numpy(), bounds),
        "n_symbols": _count_characters(texts, SYMBOLS),
        "n_dup_lines": n_lines - n_distinct_lines,
        "n_repeat_words": row_sums(_in_repeated_window(words, bounds), bounds),
        "n_lines": n_lines,
        "n_capitals": _count_characters(texts, string.ascii_uppercase),
    }
    return pa.StructArray.from_arrays([counts[name] for name in SIGNALS], SIGNALS)


def _count_characters(texts: pa.Array, ascii_characters: str) -> np.ndarray:
    data, bounds = to_byte_buffer(texts)
    is_target_byte = np.zeros(256, bool)
    is_target_byte[list(ascii_characters.encode())] = True
    return np.diff(np.searchsorted(np.flatnonzero(is_target_byte.take(data)), bounds))


def _line_counts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    lines = pc.split_pattern(texts, "\n")
    is_non_blank = (
        pc.binary_length(pc.ascii_ltrim_whitespace(lines.flatten())).to_numpy() > 0
    )
    row_ids = lines.value_parent_indices().to_numpy().astype(np.int64)[is_non_blank]
    distinct_keys = np.unique(
        row_ids << 32 | _dictionary_encode(lines.flatten())[is_non_blank]
    )
    return np.bincount(row_ids, minlength=len(texts)), np.bincount(
        distinct_keys >> 32, minlength=len(texts)
    )


def _in_repeated_window(words: pa.Array, bounds: np.ndarray) -> np.ndarray:
    """Return a mask of the words covered by an n-gram that repeats within the same text.

    N-gram ids start from the row index and are dictionary-encoded one word at a time, so matching is exact.
    """
    word_ids = _dictionary_encode(words)
    row_ids = row_indices(bounds)
    starts = np.flatnonzero(
        np.arange(len(words)) + _WINDOW_WORDS <= bounds[row_ids + 1]
    )
    ngram_ids = row_ids[starts]
    for offset in range(_WINDOW_WORDS):
        ngram_ids = _dictionary_encode(
            pa.array(ngram_ids << 32 | word_ids[starts + offset])
        )
    repeated_starts = starts[np.bincount(ngram_ids)[ngram_ids] > 1]
    in_repeated_ngram = np.zeros(len(words), bool)
    in_repeated_ngram[repeated_starts[:, None] + np.arange(_WINDOW_WORDS)] = True
    return in_repeated_ngram


def _dictionary_encode(values: pa.Array) -> np.ndarray:
    """Encode values as dense integer ids, one per distinct value."""
    return values.dictionary_encode().indices.to_numpy().astype(np.int64)
