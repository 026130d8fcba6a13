"""Text tokenization in Spark tasks, using a vocabulary file from the ``tokenizers`` library."""

import os
import re
import string
from collections.abc import Callable, Iterable, Sequence
from functools import cached_property, partial
from itertools import batched, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from pipekit.llm.arrays import lengths_to_bounds, concat_ranges, split_words

# Bytes of text to encode per call. Batching amortizes the cost of indexing the word cache on every call.
BATCH_BYTES = 12 * 2**20

_MOST_WORDS = 800_000
_TEXTS_PER_CALL = 256
_PROBE = "  One two\n\nthree,\t4 5 . six's \r\n"
_PLAIN_WORD = re.compile(r"([A-Za-z]+)([.,]?)")
_PLAIN_PROBES = [
    word + mark
    for word in (*string.ascii_letters, string.ascii_letters)
    for mark in ("", ".", ",")
]


def tokenizer_file(name: str) -> str:
    """Return the path of a vocabulary file under ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class Encoder:
    """Encodes each document as its token ids followed by ``end_id``, adding no other special tokens.

    The vocabulary file is read on the driver. Broadcast the encoder to use it in tasks.

    If the tokenizer drops whitespace, a text's token ids are the concatenation of its words' ids. Each
    worker then keeps a bounded cache of ids per word, and runs the tokenizer only on cache misses.
    """

    def __init__(self, path: str, end_id: int):
        self.end_id = end_id
        self._definition = Path(path).read_text(encoding="utf-8")
        tokenizer = self._load()
        self.n_ids = max(tokenizer.get_vocab_size(), end_id + 1)
        self._drops_spaces = _encode_with_tokenizer(tokenizer, [_PROBE]) == [
            sum(_encode_with_tokenizer(tokenizer, _PROBE.split()), [])
        ]
        probes = [
            *_PLAIN_PROBES,
            *(token.content for token in tokenizer.get_added_tokens_decoder().values()),
        ]
        self._encode_words = (
            _encode_with_model
            if _encode_with_model(tokenizer, probes)
            == _encode_with_tokenizer(tokenizer, probes)
            else _encode_with_tokenizer
        )
        self._words = pa.array([], pa.string())
        self._ids = np.empty(0, "<u4")
        self._bounds = np.zeros(1, np.int64)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-null texts, returning a flat array of uint32 token ids and the bounds of each text."""
        if self._drops_spaces:
            ids, bounds = self._by_word(texts)
        else:
            ids, bounds = _encode_and_flatten(
                partial(_encode_with_tokenizer, self._tokenizer), texts.to_pylist()
            )
        return np.insert(ids, bounds[1:], self.end_id), bounds + np.arange(len(bounds))

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Disable tokenizer parallelism by default, since Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        return self._load()

    def _load(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def _by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words, word_bounds = split_words(texts)
        cache_indices = self._look_up(words)
        lengths = np.diff(self._bounds)[cache_indices]
        cached_ids = pa.LargeListArray.from_arrays(self._bounds, self._ids)
        ids = cached_ids.take(cache_indices).flatten().to_numpy()
        if len(self._words) > _MOST_WORDS:
            self._forget_rare_words(cache_indices)
        return ids, lengths_to_bounds(lengths)[word_bounds]

    def _look_up(self, words: pa.Array) -> np.ndarray:
        """Return each word's cache index, tokenizing and caching any new words."""
        n_cached = len(self._words)
        encoded = pa.concat_arrays(
            [self._words, words.cast(pa.string())]
        ).dictionary_encode()
        new_words = encoded.dictionary[n_cached:].to_numpy(zero_copy_only=False)
        ids, bounds = _encode_and_flatten(
            partial(self._encode_words, self._tokenizer), new_words
        )
        bounds = np.concatenate([self._bounds, bounds[1:] + len(self._ids)])
        self._words, self._ids, self._bounds = (
            encoded.dictionary,
            np.concatenate([self._ids, ids]),
            bounds,
        )
        return encoded.indices[n_cached:].to_numpy()

    def _forget_rare_words(self, used_indices: np.ndarray) -> None:
        """Evict rare words from the cache.

        Retains the oldest entries, which are mostly frequent words, and words repeated in the current batch.
        """
        keep_mask = np.bincount(used_indices, minlength=len(self._words)) > 1
        keep_mask[: _MOST_WORDS * 3 // 4] = True
        keep_indices = np.flatnonzero(keep_mask)
        lengths = np.diff(self._bounds)[keep_indices]
        ids = self._ids[concat_ranges(self._bounds[keep_indices], lengths)]
        self._words, self._ids, self._bounds = (
            self._words.take(keep_indices),
            ids,
            lengths_to_bounds(lengths),
        )


def _encode_with_tokenizer(
    tokenizer: Tokenizer, texts: Sequence[str]
) -> list[list[int]]:
    return [
        encoding.ids
        for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    ]


def _encode_with_model(tokenizer: Tokenizer, words: Sequence[str]) -> list[list[int]]:
    """Encode like ``_encode_with_tokenizer``, but pass plain words directly to the tokenizer's model.

    This skips normalization and pre-tokenization, which dominate tokenization time. It is only valid if
    those steps do no more than lowercase a plain word and split off its trailing punctuation.
    """
    tokenize = tokenizer.model.tokenize
    matches = list(map(_PLAIN_WORD.fullmatch, words))
    punctuation_ids = {
        mark: [token.id for token in tokenize(mark)] for mark in ".,"
    } | {"": []}
    fallback_ids = iter(
        _encode_with_tokenizer(
            tokenizer, [word for word, match in zip(words, matches) if not match]
        )
    )
    return [
        (
            [token.id for token in tokenize(match[1].lower())]
            + punctuation_ids[match[2]]
            if match
            else next(fallback_ids)
        )
        for match in matches
    ]


def _encode_and_flatten(
    encode: Callable[[Sequence[str]], list], texts: Iterable[str]
) -> tuple[np.ndarray, np.ndarray]:
    ids, lengths = [np.empty(0, "<u4")], []
    for rows in map(encode, batched(texts, _TEXTS_PER_CALL)):
        ids.append(np.fromiter(chain.from_iterable(rows), "<u4"))
        lengths += map(len, rows)
    return np.concatenate(ids), lengths_to_bounds(np.array(lengths, np.int64))
