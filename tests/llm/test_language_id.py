import random
from statistics import fmean

import numpy as np
import pytest

from cardmart.llm.gru import ByteTagger
from cardmart.llm.language_id import (
    document_languages,
    identify_languages,
    train_language_identifier,
)
from cardmart.sources.frames import literal_frame
from tests.llm.texts import EDGE_CASE_TEXTS, collect_sorted_by_id, documents, stored

# Two synthetic languages with the same alphabet, so only character order distinguishes them.
SYLLABLES = {"up": ["abc", "bcd", "cda"], "down": ["cba", "dcb", "adc"]}
COLUMNS = {"doc_id": "bigint", "text": "string", "lang": "string"}


def generate_text(language, num_words, rng=random.Random(0)):
    return " ".join(rng.choices(SYLLABLES[language], k=num_words))


@pytest.fixture(scope="module")
def identifier(spark):
    rows = [
        *((generate_text(language, 40), language) for language in [*SYLLABLES] * 20),
        (None, "up"),
        ("abc", None),
    ]
    docs = literal_frame(
        spark, [(doc_id, *row) for doc_id, row in enumerate(rows)], COLUMNS
    )
    return train_language_identifier(docs, window=24)


def test_backpropagation_matches_numerical_gradients():
    rng = np.random.default_rng(0)
    tagger = ByteTagger.random(3, 2, rng, np.float64)
    batch = (
        rng.integers(97, 100, (6, 3)).astype(np.uint8),
        np.array([6, 4, 1]),
        np.array([0, 1, 1]),
    )
    _, gradients = tagger.gradients(*batch)
    for weights, gradient in zip(tagger.arrays(), gradients.arrays()):
        perturbation = rng.normal(0, 1e-6, weights.shape)
        weights += perturbation
        loss_plus, _ = tagger.gradients(*batch)
        weights -= 2 * perturbation
        loss_minus, _ = tagger.gradients(*batch)
        weights += perturbation
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-4
        )


def test_tagger_uses_bidirectional_context_and_ignores_padding():
    tagger = ByteTagger.random(4, 3, np.random.default_rng(0))
    data = np.frombuffer(b"abcdX" b"abcdY" b"abczX" b"zbcdX", np.uint8).reshape(4, 5).T
    baseline, changed_padding, changed_end, changed_start = np.moveaxis(
        tagger.probabilities(data, np.full(4, 4)), 2, 0
    )
    assert baseline == pytest.approx(changed_padding)
    assert baseline.sum(axis=1) == pytest.approx([1, 1, 1, 1, 0])
    assert not np.allclose(baseline[0], changed_end[0]) and not np.allclose(
        baseline[3], changed_start[3]
    )


def test_scores_long_mixed_language_text_without_truncation(spark, identifier):
    row = identify_languages(
        documents(
            spark, [f"{generate_text('up', 10_000)} {generate_text('down', 30_000)}"]
        ),
        identifier,
    ).first()
    assert row.lang_pred == "down"
    assert row.byte_shares == pytest.approx({"up": 0.25, "down": 0.75}, abs=0.02)
    assert row.score == row.probabilities["down"] == pytest.approx(0.75, abs=0.05)


def test_training_covers_ends_of_long_texts_and_pooling_matches_reference_forward_pass(
    spark,
):
    rows = [
        (doc_id, f"{'x' * 3000} {generate_text(language, 700)}", language)
        for doc_id, language in enumerate([*SYLLABLES] * 3)
    ]
    model = train_language_identifier(literal_frame(spark, rows, COLUMNS), window=24)
    tagger = model.tagger
    hidden_size = model.tagger.recurrent.shape[2]

    def softsign(values):
        return values / (1 + abs(values))

    def compute_logits(direction, data):
        state = np.zeros(hidden_size)
        for byte in data.lower():
            input_proj = tagger.inputs[direction][:, byte]
            recurrent_proj = tagger.recurrent[direction] @ state
            reset, update = np.split(
                (1 + softsign(input_proj + recurrent_proj)[: 2 * hidden_size]) / 2, 2
            )
            state = update * state + (1 - update) * softsign(
                input_proj[-hidden_size:] + reset * recurrent_proj[-hidden_size:]
            )
            yield tagger.output[direction] @ state

    def compute_probabilities(window):
        exp_logits = np.exp(
            np.add(
                list(compute_logits(0, window)),
                list(compute_logits(1, window[::-1]))[::-1],
            )
            + tagger.bias.T
        )
        return exp_logits / exp_logits.sum(axis=1, keepdims=True)

    rows = collect_sorted_by_id(
        identify_languages(
            documents(
                spark, [f"É {generate_text(language, 20)}" for language in SYLLABLES]
            ),
            model,
        )
    )
    assert [row.lang_pred for row in rows] == list(SYLLABLES)
    for row in rows:
        data = row.text.encode()
        pooled = np.concatenate(
            [
                compute_probabilities(data[start : start + 24])
                for start in range(0, len(data), 24)
            ]
        ).mean(axis=0)
        assert row.probabilities == pytest.approx(
            dict(zip(model.languages, pooled)), abs=1e-4
        )


def test_texts_without_letters_are_undetermined(spark, identifier):
    rows = collect_sorted_by_id(
        identify_languages(
            documents(spark, ["12 + 3 🙂", *EDGE_CASE_TEXTS]), identifier
        )
    )
    assert [(row.lang_pred, row.score) for row in rows[:4]] == [("und", 0)] * 4
    assert all(row.lang_pred in SYLLABLES and 0.5 <= row.score <= 1 for row in rows[4:])


def test_handles_empty_tables_duplicate_rows_and_column_name_collisions(
    spark, identifier
):
    docs = documents(spark, [generate_text("up", 9)]).selectExpr(
        "*", "'down' AS lang", "'old' AS lang_pred", "1 AS label"
    )
    assert identify_languages(docs.limit(0), identifier).collect() == []
    assert [
        row.lang_pred
        for row in identify_languages(docs.union(docs), identifier).collect()
    ] == ["up", "up"]
    untrained_prediction = identify_languages(
        docs, train_language_identifier(docs.limit(0))
    ).first()
    assert (untrained_prediction.lang_pred, untrained_prediction.score) == ("und", 0)


def test_held_out_accuracy_on_sample_corpus(spark, data_root):
    sf_dir = data_root / "sf0.01"
    true_labels = {doc["doc_id"]: doc["lang"] for doc in stored(sf_dir, "documents")}
    rows = document_languages(spark, str(sf_dir)).collect()
    assert len(rows) == len(true_labels)
    assert (
        fmean(row.lang_pred == true_labels[row.doc_id] for row in rows if row.held_out)
        > 0.96
    )
