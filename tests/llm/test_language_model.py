import math
import random
import zlib
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest

from cardmart.llm.batches import lengths_to_offsets
from cardmart.llm.hmm import HiddenMarkovModel
from cardmart.llm.language_model import (
    NUM_CLASSES,
    Tokens,
    language_model_scores,
    reestimate,
    score_texts,
    train_language_model,
)
from cardmart.sources.frames import literal_frame
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    generate_random_text,
    collect_sorted_by_id,
    documents,
    split_words,
    stored,
)

SEQUENCES = [[0, 1, 2, 3, 1], [2], [3, 3, 0], [1, 0, 0, 2, 2]]
FLAT_SEQUENCES = np.concatenate(SEQUENCES), lengths_to_offsets(
    list(map(len, SEQUENCES))
)
SMALL_HMM = HiddenMarkovModel.from_counts(np.random.default_rng(3).random((8, 3)))


def enumerate_state_paths(hmm, sequence):
    """Yield every hidden state path with the joint probability of the path and the sequence."""
    for path in product(range(len(hmm.start)), repeat=len(sequence)):
        transition_prob = math.prod(hmm.transitions[step] for step in pairwise(path))
        yield path, hmm.start[path[0]] * transition_prob * hmm.emissions[
            sequence, path
        ].prod()


def reference_tokenize(text):
    return [*split_words(text), ""]


def expected_unigram_stats(text, counts):
    tokens = reference_tokenize(text)
    score = sum(math.log10(counts[token] + 1) for token in tokens)
    score -= len(tokens) * math.log10(counts.total() + len(counts) + 1)
    return len(tokens), sum(token in counts for token in tokens), pytest.approx(score)


def test_forward_algorithm_matches_sum_over_all_paths():
    expected = [
        math.log10(sum(prob for _, prob in enumerate_state_paths(SMALL_HMM, sequence)))
        for sequence in SEQUENCES
    ]
    assert SMALL_HMM.log10_likelihoods(*FLAT_SEQUENCES) == pytest.approx(expected)


def test_expected_counts_match_posterior_weighted_path_counts():
    expected = np.zeros((8, 3))
    for sequence in SEQUENCES:
        path_probs = dict(enumerate_state_paths(SMALL_HMM, sequence))
        for path, prob in path_probs.items():
            indices = [
                (0, path[0]),
                *((1 + a, b) for a, b in pairwise(path)),
                *zip(np.add(sequence, 4), path),
            ]
            np.add.at(expected, tuple(zip(*indices)), prob / sum(path_probs.values()))
    assert SMALL_HMM.expected_counts(*FLAT_SEQUENCES) == pytest.approx(expected)


def test_distributed_em_step_matches_local_and_increases_likelihood(spark):
    sequences_df = literal_frame(
        spark, [(sequence,) for sequence in SEQUENCES], {"symbols": "array<int>"}
    )
    updated_hmm = reestimate(SMALL_HMM, sequences_df.repartition(3))
    expected = HiddenMarkovModel.from_counts(SMALL_HMM.expected_counts(*FLAT_SEQUENCES))
    assert updated_hmm.emissions == pytest.approx(expected.emissions)
    assert updated_hmm.transitions == pytest.approx(expected.transitions)
    assert (
        updated_hmm.log10_likelihoods(*FLAT_SEQUENCES).sum()
        > SMALL_HMM.log10_likelihoods(*FLAT_SEQUENCES).sum()
    )


def test_scores_match_reference_for_common_rare_and_unknown_words(spark, as_if_large):
    rng = random.Random(0)
    train_texts = [
        *EDGE_CASE_TEXTS,
        *(
            f"{generate_random_text(rng, 9, 4)} {generate_random_text(rng, 9, 300)}"
            for _ in range(40)
        ),
    ]
    model = train_language_model(
        documents(spark, train_texts),
        states=3,
        passes=1,
        own_symbols=2,
        max_common_tokens=50,
    )
    counts = Counter(
        token for text in train_texts for token in reference_tokenize(text)
    )
    assert len(model.lexicon.tokens) < len(counts) / 10

    def encode_symbols(text):
        return model.lexicon.look_up(Tokens.of(pa.array([text or ""])))[0]

    symbol_totals = Counter(range(NUM_CLASSES))
    for token, count in counts.items():
        symbol_totals[encode_symbols(token)[0]] += count + 1

    def reference_log_likelihood(text):
        state_probs, log_likelihood = model.hmm.start, 0.0
        for token, symbol in zip(
            reference_tokenize(text), encode_symbols(text), strict=True
        ):
            state_probs = (
                state_probs
                * model.hmm.emissions[symbol]
                * (counts[token] + 1)
                / symbol_totals[symbol]
            )
            log_likelihood += math.log10(state_probs.sum())
            state_probs = state_probs / state_probs.sum() @ model.hmm.transitions
        return log_likelihood

    texts = [*train_texts[:12], "unseen " * 500, generate_random_text(rng, 20_000, 400)]
    rows = collect_sorted_by_id(score_texts(documents(spark, texts), model))
    assert [(row.n_tokens, row.n_known, row.base_score) for row in rows] == [
        expected_unigram_stats(t, counts) for t in texts
    ]
    assert [row.score for row in rows] == pytest.approx(
        list(map(reference_log_likelihood, texts))
    )


def test_handles_empty_input_null_ids_duplicate_rows_and_column_collisions(spark):
    model = train_language_model(documents(spark, []), passes=1)
    assert score_texts(documents(spark, []), model).collect() == []
    docs = literal_frame(
        spark,
        [(1, "a b"), (1, "a b"), (None, "a b")],
        {"doc_id": "bigint", "text": "string"},
    )
    rows = score_texts(
        docs.selectExpr("*", "1 AS row", "2 AS score", "3 AS id"), model
    ).collect()
    assert [(row.n_tokens, row.n_known, row.base_score) for row in rows] == [
        (3, 0, 0.0)
    ] * 3
    assert all(-math.inf < row.score < 0 for row in rows)


def test_model_outperforms_unigram_baseline_on_held_out_documents(spark, data_root):
    sf_dir = data_root / "sf0.01"
    texts = {doc["doc_id"]: doc["text"] for doc in stored(sf_dir, "documents")}
    held_out_ids = {
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 7 == 2
    }
    counts = Counter(
        token
        for doc_id in texts.keys() - held_out_ids
        for token in reference_tokenize(texts[doc_id])
    )
    rows = [
        row
        for row in language_model_scores(spark, str(sf_dir)).collect()
        if row.held_out
    ]
    assert {row.doc_id for row in rows} == held_out_ids
    assert {row.train_tokens for row in rows} == {counts.total()}
    for row in rows:
        assert (row.n_tokens, row.n_known, row.base_score) == expected_unigram_stats(
            texts[row.doc_id], counts
        )
    assert (
        sum(row.score - row.base_score for row in rows)
        / sum(row.n_tokens for row in rows)
        > 0.2
    )
