import numpy as np
import pyarrow as pa
import pytest

from pipekit.llm.classifier import (
    CHUNK_BYTES,
    ByteNetwork,
    TrainingConfig,
    split_into_chunks,
    fit_classifier,
    fit_network,
    with_scores,
)
from tests.llm import by_hand
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    corpus,
    generate_text,
    with_edge_case_rows,
)

LABEL_SCHEMA = "doc_id bigint, quality int"
FAST_TRAINING = TrainingConfig(n_steps=80)


def generate_text_with_junk_suffix(seed: int, n_words: int) -> str:
    return f"{generate_text(seed, n_words)} {generate_text(-seed, 12).replace(' ', '$$$ ')}"


def test_overlapping_chunks_cover_every_filter_window():
    texts = [
        "",
        "é",
        generate_text(1, 2_000),
        "x" * CHUNK_BYTES,
        generate_text(2, 60)[: CHUNK_BYTES + 1],
    ]
    chunks, bounds = split_into_chunks(pa.array(texts))
    for text, text_chunks in zip(texts, np.split(chunks, bounds[1:-1])):
        unpadded_chunks = [bytes(chunk[chunk < 256].tolist()) for chunk in text_chunks]
        covered_windows = {
            window
            for chunk in unpadded_chunks
            for window in by_hand.sliding_windows(chunk, 5)
        }
        assert unpadded_chunks and covered_windows == set(
            by_hand.sliding_windows(text.encode(), 5)
        )


def test_gradient_matches_finite_differences():
    texts = pa.array(
        [generate_text(1, 90), generate_text_with_junk_suffix(2, 50), "ab", ""]
    )
    labels = np.array([1, 0, 1, 0])
    network = ByteNetwork(
        *(
            weights.astype(float)
            for weights in fit_network(texts, labels, TrainingConfig(n_steps=3))
        )
    )
    rng = np.random.default_rng(0)

    def compute_loss(name, delta):
        perturbed_network = network._replace(**{name: getattr(network, name) + delta})
        return -np.log(
            np.abs(1 - labels - perturbed_network.probabilities(texts))
        ).mean()

    for name, gradient in network.gradient(texts, labels)._asdict().items():
        step = 1e-7 * rng.normal(size=gradient.shape)
        assert compute_loss(name, step) - compute_loss(name, -step) == pytest.approx(
            2 * (gradient * step).sum(), rel=1e-4
        )


def test_detects_junk_suffix_in_held_out_documents(spark, frame):
    texts = {
        n: (
            generate_text_with_junk_suffix(n, 20 + 3 * n)
            if n % 3
            else generate_text(n, 20 + 3 * n)
        )
        for n in range(1, 200)
    }
    labels_df = frame(LABEL_SCHEMA, [(n, int(n % 3 == 0)) for n in texts if n % 4])
    texts |= {
        1_000: generate_text_with_junk_suffix(7, 40_000),
        1_200: generate_text(7, 40_000),
    }
    network = fit_classifier(corpus(spark, texts), labels_df, training=FAST_TRAINING)
    scores = (
        with_scores(corpus(spark, texts), network).filter("doc_id % 4 = 0").collect()
    )
    assert all((row.score > 0.5) == (row.doc_id % 3 == 0) for row in scores)


def test_training_sample_is_bounded_and_independent_of_partitioning(
    spark, frame, monkeypatch
):
    samples = []
    monkeypatch.setattr(
        "pipekit.llm.classifier.fit_network",
        lambda texts, *_: samples.append(texts.to_pylist()),
    )
    documents_df = corpus(spark, {n: f"{n:010d}" for n in range(300)})
    labels_df = frame(LABEL_SCHEMA, zip(range(300), [1] * 300))
    fit_classifier(documents_df, labels_df, training=TrainingConfig(max_documents=50))
    fit_classifier(
        documents_df.repartition(5), labels_df, training=TrainingConfig(max_bytes=205)
    )
    assert len(samples[0]) == 50 and samples[1] == samples[0][:20]


def test_edge_case_scores_are_independent_of_batching(spark, frame):
    documents_df = with_edge_case_rows(corpus(spark, EDGE_CASE_TEXTS), 902, "One")
    labels_df = frame(
        LABEL_SCHEMA,
        [(-5, 0), (902, 1), (902, 0), (903, None), (None, 1), (77, 1), (901, 5)],
    )
    network = fit_classifier(documents_df, labels_df, training=FAST_TRAINING)
    result_df = with_scores(documents_df, network)
    rows = result_df.collect()
    assert [row.score for row in rows] == [
        network.probabilities(pa.array([row.text or ""]))[0] for row in rows
    ]
    assert len(rows) == len(EDGE_CASE_TEXTS) + 4 and all(
        0 <= row.score <= 1 for row in rows
    )
    assert_conflicting_columns_preserved(result_df, rows)


def test_scores_default_to_one_half_without_labels(spark, frame):
    network = fit_classifier(corpus(spark, {}), frame(LABEL_SCHEMA, []))
    assert network.probabilities(pa.array(["", "text"])).tolist() == [0.5, 0.5]
    assert with_scores(corpus(spark, {}), network).collect() == []
