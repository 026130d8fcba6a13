"""Document quality scoring with a small byte-level convolutional network.

Each document is split into overlapping chunks that cover the full text. Each chunk's bytes are embedded,
convolved with learned filters and max-pooled. The mean and the maximum over all chunks then pass through
a hidden layer to produce one probability. The text is the only input, and no tokenizer is needed.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pipekit.llm.arrays import (
    lengths_to_bounds,
    to_byte_buffer,
    map_slices,
    concat_ranges,
    row_indices,
)
from pipekit.llm.corpus import select_valid_texts, resolve_labels, text_or_empty
from pipekit.sources.tables import create_literal_df

CHUNK_BYTES = 256
CHUNK_STRIDE = 224

# Padding token for texts shorter than one chunk.
_PAD_ID = 256
_CHUNKS_PER_STEP = 16
# The decay rates of the Adam optimizer's first and second moments.
_DECAY_RATES = (0.9, 0.99)


@dataclass(frozen=True)
class TrainingConfig:
    """Network architecture and training hyperparameters.

    :param max_documents: with ``max_bytes``, limits the sample of untruncated labelled texts used to train
        the network in a single process. Sampling is hash-based, so it does not depend on partitioning.
    """

    max_documents: int = 4096
    max_bytes: int = 24 * 2**20
    embedding_size: int = 8
    filter_bytes: int = 5
    n_filters: int = 24
    n_hidden: int = 16
    n_steps: int = 320
    documents_per_step: int = 24
    learning_rate: float = 0.02
    seed: int = 0


class ByteNetwork(NamedTuple):
    """The weights of the network. Also used to hold gradients, which have the same shapes."""

    embedding: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Predict the probability of label 1 for each non-null text."""
        chunks, bounds = split_into_chunks(texts)
        pooled = np.vstack(
            [feature_maps.max(axis=2) for feature_maps in self._responses(chunks)]
        )
        return self._combine(pooled, bounds)[-1]

    def gradient(self, texts: pa.Array, labels: np.ndarray) -> "ByteNetwork":
        """Compute the gradient of the mean cross-entropy loss."""
        chunks, bounds = split_into_chunks(texts)
        max_indices = np.vstack(
            [feature_maps.argmax(axis=2) for feature_maps in self._responses(chunks)]
        )
        byte_ids = sliding_window_view(chunks, self._filter_bytes, axis=1)[
            np.arange(len(chunks))[:, None], max_indices
        ]
        embedded = self.embedding.take(byte_ids, axis=0).reshape(*max_indices.shape, -1)
        pooled = np.einsum("cfw,fw->cf", embedded, self.filters)
        doc_features, hidden, probabilities = self._combine(pooled, bounds)

        d_logit = ((probabilities - labels) / len(labels)).astype(hidden.dtype)
        d_hidden = np.outer(d_logit, self.output) * (1 - hidden**2)
        d_mean, d_max = np.hsplit(d_hidden @ self.hidden.T, 2)
        rows = row_indices(bounds)
        is_max = pooled == np.maximum.reduceat(pooled, bounds[:-1])[rows]
        d_max = d_max / np.add.reduceat(is_max, bounds[:-1])
        d_pooled = (
            (d_mean / np.diff(bounds)[:, None])[rows] + is_max * d_max[rows]
        ).astype(hidden.dtype)
        d_embedded = (d_pooled[:, :, None] * self.filters).reshape(byte_ids.size, -1)
        return ByteNetwork(
            embedding=np.stack(
                [
                    np.bincount(byte_ids.ravel(), d, len(self.embedding))
                    for d in d_embedded.T
                ],
                axis=1,
            ),
            filters=np.einsum("cf,cfw->fw", d_pooled, embedded),
            filter_bias=d_pooled.sum(axis=0),
            hidden=doc_features.T @ d_hidden,
            hidden_bias=d_hidden.sum(axis=0),
            output=hidden.T @ d_logit,
            output_bias=d_logit.sum(keepdims=True),
        )

    @property
    def _filter_bytes(self) -> int:
        return self.filters.shape[1] // self.embedding.shape[1]

    def _responses(self, chunks: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the convolution feature maps, in batches of chunks small enough to fit in the CPU cache."""
        for start in range(0, len(chunks), _CHUNKS_PER_STEP):
            batch = chunks[start : start + _CHUNKS_PER_STEP]
            embedded = self.embedding.take(batch, axis=0).reshape(len(batch), -1)
            windows = sliding_window_view(embedded, self.filters.shape[1], axis=1)[
                :, :: self.embedding.shape[1]
            ]
            yield self.filters @ np.ascontiguousarray(windows).transpose(0, 2, 1)

    def _combine(
        self, pooled: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each document's mean- and max-pooled features, hidden activations and probability."""
        features = pooled + self.filter_bias
        means = np.add.reduceat(features, bounds[:-1]) / np.diff(bounds)[
            :, None
        ].astype(features.dtype)
        doc_features = np.hstack([means, np.maximum.reduceat(features, bounds[:-1])])
        # Use explicit sums instead of a matrix product so that rounding does not depend on batch composition.
        hidden = np.tanh(
            (doc_features[:, :, None] * self.hidden).sum(axis=1) + self.hidden_bias
        )
        logits = ((hidden * self.output).sum(axis=1) + self.output_bias).astype(
            np.float64
        )
        return doc_features, hidden, (1 + np.tanh(logits / 2)) / 2


def split_into_chunks(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Split texts into overlapping chunks of byte ids, and return the chunks and each text's chunk bounds.

    The last chunk is aligned to the end of the text. A short or empty text produces one padded chunk.
    """
    data, bounds = to_byte_buffer(texts)
    last_starts = np.maximum(np.diff(bounds) - CHUNK_BYTES, 0)
    n_chunks = 1 - (-last_starts // CHUNK_STRIDE)
    rows = np.repeat(np.arange(len(texts)), n_chunks)
    starts = bounds[rows] + np.minimum(
        concat_ranges(0 * n_chunks, n_chunks) * CHUNK_STRIDE, last_starts[rows]
    )
    chunks = sliding_window_view(np.pad(data, (0, CHUNK_BYTES)), CHUNK_BYTES)[
        starts
    ].astype(np.int16)
    chunks[np.arange(CHUNK_BYTES) >= (bounds[rows + 1] - starts)[:, None]] = _PAD_ID
    return chunks, lengths_to_bounds(n_chunks)


def fit_classifier(
    documents: DataFrame,
    labels_df: DataFrame,
    label_col: str = "quality",
    training: TrainingConfig = TrainingConfig(),
) -> ByteNetwork:
    """Fit a network on a bounded sample of the documents labelled 0 or 1 in ``label_col``.

    If a document has several labels, the maximum is used. With no labelled documents, every text scores 0.5.
    """
    sample = _sample_labelled_texts(
        select_valid_texts(documents), resolve_labels(labels_df, label_col), training
    )
    return fit_network(
        sample["text"].combine_chunks(), sample["label"].to_numpy(), training
    )


def fit_network(
    texts: pa.Array, labels: np.ndarray, training: TrainingConfig = TrainingConfig()
) -> ByteNetwork:
    """Minimize cross-entropy with the Adam optimizer, decaying the learning rate linearly to zero."""
    rng = np.random.default_rng(training.seed)
    network = _init_network(training, rng, (labels.sum() + 1) / (len(labels) + 2))
    first_moments, second_moments = (
        [np.zeros_like(weights) for weights in network] for _ in _DECAY_RATES
    )
    for step in range(training.n_steps if len(labels) else 0):
        batch_indices = rng.integers(len(labels), size=training.documents_per_step)
        step_size = training.learning_rate * (1 - step / training.n_steps)
        step_size *= (1 - _DECAY_RATES[1] ** (step + 1)) ** 0.5 / (
            1 - _DECAY_RATES[0] ** (step + 1)
        )
        gradients = network.gradient(texts.take(batch_indices), labels[batch_indices])
        for weights, grad, first_moment, second_moment in zip(
            network, gradients, first_moments, second_moments
        ):
            first_moment += (1 - _DECAY_RATES[0]) * (grad - first_moment)
            second_moment += (1 - _DECAY_RATES[1]) * (grad**2 - second_moment)
            weights -= step_size * first_moment / (np.sqrt(second_moment) + 1e-6)
    return network


def score(network: ByteNetwork, text: Column) -> Column:
    """Return the probability of label 1, computed over the full text. ``text`` must be non-null."""

    @F.arrow_udf("double")
    def quality(texts: pa.Array) -> pa.Array:
        return map_slices(texts, lambda batch: pa.array(network.probabilities(batch)))

    return quality(text)


def with_scores(documents: DataFrame, network: ByteNetwork) -> DataFrame:
    """Add a ``score`` column without a shuffle. Null text is scored as an empty string."""
    return documents.withColumn("score", score(network, text_or_empty()))


def _init_network(
    training: TrainingConfig, rng: np.random.Generator, prior: float
) -> ByteNetwork:
    def init_weights(fan_in: int, *shape: int) -> np.ndarray:
        return rng.normal(0, fan_in**-0.5, shape)

    filter_size = training.filter_bytes * training.embedding_size
    network = ByteNetwork(
        embedding=init_weights(
            training.embedding_size, _PAD_ID + 1, training.embedding_size
        ),
        filters=init_weights(filter_size, training.n_filters, filter_size),
        # Roughly cancels a chunk's maximum activation at initialization, which centres the features.
        filter_bias=np.full(training.n_filters, -2.5 * training.embedding_size**-0.5),
        hidden=init_weights(
            2 * training.n_filters, 2 * training.n_filters, training.n_hidden
        ),
        hidden_bias=np.zeros(training.n_hidden),
        output=np.zeros(training.n_hidden),
        output_bias=np.log([prior / (1 - prior)]),
    )
    return ByteNetwork(*(weights.astype(np.float32) for weights in network))


def _sample_labelled_texts(
    texts_df: DataFrame, labels_df: DataFrame, training: TrainingConfig
) -> pa.Table:
    """Sample untruncated labelled texts in hash order, up to ``max_documents`` and ``max_bytes``.

    Selecting the sample shuffles only ids and metadata, not the texts.
    """
    hashed_df = texts_df.withColumn(
        "draw", F.xxhash64(F.lit(training.seed), "doc_id", "text")
    )
    sizes_df = hashed_df.select(
        "doc_id", "draw", F.octet_length("text").alias("n_bytes")
    )
    eligible_df = (
        sizes_df.filter(F.col("n_bytes") <= training.max_bytes)
        .join(labels_df, "doc_id")
        .distinct()
    )
    candidates = eligible_df.orderBy("draw").limit(training.max_documents).collect()
    cumulative_bytes = accumulate(row.n_bytes for row in candidates)
    sample_rows = [
        (row.doc_id, row.draw, row.label)
        for row, total in zip(candidates, cumulative_bytes)
        if total <= training.max_bytes
    ]
    sample_df = create_literal_df(
        texts_df.sparkSession, sample_rows, "doc_id bigint, draw bigint, label int"
    )
    return (
        hashed_df.join(F.broadcast(sample_df), ["doc_id", "draw"])
        .distinct()
        .toArrow()
        .sort_by("draw")
    )
