import numpy as np
import pytest

from tablegate.llm.kernels import attention
from tablegate.llm.quality_classifier import fit_quality_model, score_quality
from tablegate.llm.queries import quality_scores
from tablegate.sources.datasets import read_table
from tests.helpers import make_df, collect_sorted_rows
from tests.llm.texts import documents, generate_words, text, with_conflicting_columns

LABELS_SCHEMA = "doc_id bigint, quality int"


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = {
        name: rng.normal(size=w.shape)
        for name, w in attention.init_weights(5, rng).items()
    }
    features = rng.normal(size=(9, 5))
    offsets = np.array([0, 1, 5, 9])
    labels = np.array([1.0, 0.0, 1.0])

    def compute_loss(overrides: dict) -> float:
        score = attention.forward(weights | overrides, features, offsets).score
        return -np.log(np.where(labels, score, 1 - score)).mean()

    for name, gradient in attention.compute_gradients(
        weights, features, offsets, labels
    ).items():
        perturbation = 1e-6 * rng.normal(size=gradient.shape)
        loss_delta = compute_loss({name: weights[name] + perturbation}) - compute_loss(
            {name: weights[name] - perturbation}
        )
        assert loss_delta / 2 == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-4
        )


def test_attention_locates_low_quality_passage_from_document_labels(spark):
    def make_text(doc_id: int) -> str:
        # In odd-numbered documents, one of the eight passages is synthetic all-caps noise.
        words = generate_words(doc_id, 512)
        noisy_positions = (
            range(64 * (doc_id // 2 % 8), 64 * (doc_id // 2 % 8 + 1))
            if doc_id % 2
            else []
        )
        return " ".join(
            f"{word.upper()}!!" if pos in noisy_positions else word
            for pos, word in enumerate(words)
        )

    docs_df = documents(spark, [make_text(doc_id) for doc_id in range(300)])
    model = fit_quality_model(
        docs_df,
        make_df(
            spark, LABELS_SCHEMA, *((doc_id, 1 - doc_id % 2) for doc_id in range(200))
        ),
    )
    held_out = collect_sorted_rows(score_quality(docs_df.where("doc_id >= 200"), model))
    assert all((score > 0.5) == (doc_id % 2 == 0) for doc_id, score, _ in held_out)
    assert all(
        np.argmax(weights) == doc_id // 2 % 8
        for doc_id, _, weights in held_out
        if doc_id % 2
    )


def test_held_out_accuracy_on_sample_corpus(spark, regular_data):
    scores_df = quality_scores(spark, regular_data).join(
        read_table(spark, regular_data, "labels"), "doc_id"
    )
    held_out = collect_sorted_rows(scores_df.where("held_out"), "quality", "predicted")
    recall_by_class = [
        np.mean(
            [predicted == label for quality, predicted in held_out if quality == label]
        )
        for label in (0, 1)
    ]
    assert (
        min(recall_by_class) > 0.7
        and np.mean([quality == predicted for quality, predicted in held_out]) > 0.92
    )


def test_training_sample_is_bounded_and_independent_of_partitioning(spark, monkeypatch):
    monkeypatch.setattr(attention, "fit", lambda features, *_: features.copy())
    docs_df = documents(spark, [text(doc_id, 100) for doc_id in range(50)])
    labels_df = make_df(
        spark, LABELS_SCHEMA, *((doc_id, doc_id % 2) for doc_id in range(50))
    )
    assert len(fit_quality_model(docs_df, labels_df, max_documents=10)) == 20
    samples = [
        fit_quality_model(
            docs_df.repartition(num_partitions), labels_df, max_passages=31
        )
        for num_partitions in (1, 7)
    ]
    assert len(samples[0]) == 30 and (samples[0] == samples[1]).all()


def test_handles_null_and_duplicate_ids_long_texts_and_conflicting_columns(spark):
    texts = [None, "", text(1, 80), text(1, 80), text(2, 200_000), "# " * 80]
    docs_df = with_conflicting_columns(
        documents(spark, texts, ids=[None, 1, 2, 2, 3, 4])
    )
    labels_df = with_conflicting_columns(
        make_df(
            spark,
            LABELS_SCHEMA,
            (None, 1),
            (1, None),
            (2, 1),
            (2, 1),
            (4, 0),
            (3, 7),
            (9, 1),
        )
    )
    actual = collect_sorted_rows(
        score_quality(docs_df, fit_quality_model(docs_df, labels_df, steps=100))
    )
    scores = [score for _, score, _ in actual]
    assert scores[0] == scores[1] and scores[2] == scores[3] > 0.9 > 0.1 > scores[5]
    assert [len(weights) for _, _, weights in actual] == [1, 1, 2, 2, 3125, 2]
    untrained_model = fit_quality_model(docs_df, labels_df.limit(0))
    assert set(
        collect_sorted_rows(score_quality(docs_df, untrained_model), "score")
    ) == {(0.5,)}
    assert score_quality(
        docs_df.limit(0), fit_quality_model(docs_df.limit(0), labels_df)
    ).isEmpty()
