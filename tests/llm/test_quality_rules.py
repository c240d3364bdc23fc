"""Quality rule tests. The texts, including the low-quality samples, are synthetic."""

import random
import re
from collections import Counter
from itertools import combinations

import duckdb
import numpy as np
import pytest

from cardmart.llm.quality_rules import (
    BASE_STATISTICS,
    apply_quality_rules,
    quality_outliers,
)
from cardmart.llm.robust_covariance import (
    chi_square_quantile,
    consistency_factor,
    fit_mcd,
)
from cardmart.llm.sql import BASE_QUALITY_STATISTICS
from cardmart.sources.frames import literal_frame
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    generate_random_text,
    collect_sorted_by_id,
    documents,
    stored,
)


def plain_statistics(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(5)
    }
    symbol_count, failed = sum(map(text.count, "#*$%&|<>")), len(words) < 10 or 5 * len(
        repeated_positions
    ) > len(words)
    return (
        len(words),
        len("".join(words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        failed,
    )


def fit_and_collect(spark, groups, resolutions, **options):
    rows = [
        (group_id, vector.tolist())
        for group_id, vectors in enumerate(groups)
        for vector in vectors
    ]
    vectors = literal_frame(spark, rows, {"group": "bigint", "vector": "array<double>"})
    return sorted(fit_mcd(vectors, resolutions, **options).collect())


def scatter(vectors, support_fraction, resolutions):
    return consistency_factor(support_fraction, len(resolutions)) * np.cov(
        vectors.T, bias=True
    ) + np.diag(np.square(resolutions))


def generate_prose(rng, word_length_range=(3, 8), mark=""):
    words = (
        "".join(rng.choices("abcdéfghi", k=rng.randint(*word_length_range))) + mark
        for _ in range(rng.randint(60, 200))
    )
    return " ".join(
        word + rng.choices(["", ".", ".\n"], [30, 2, 1])[0] for word in words
    )


def test_chi_square_quantiles_and_consistency_factor_match_known_values():
    quantiles = map(chi_square_quantile, (0.975, 0.5, 0.95), (7, 2, 1))
    assert [round(value, 3) for value in quantiles] == [16.013, 1.386, 3.841]
    assert consistency_factor(0.5, 2) == pytest.approx(1 / (1 - np.log(2)))


def test_statistics_match_reference_and_small_corpus_uses_only_base_rules(spark):
    rng, five_gram = random.Random(0), "a b c d e "
    texts = [
        *EDGE_CASE_TEXTS,
        five_gram + generate_random_text(rng, 40, 10**9) + " " + five_gram,
        five_gram + generate_random_text(rng, 39, 10**9) + " " + five_gram,
        "a\na\r\n \n \na\n<b>#</b> é́ | 100%",
        "ab c d e f x a bc d e f",
        "long " * 30_000 + generate_random_text(rng, 30_000),
        *(
            "".join(rng.choices(["a ", "b ", "a\n", "#\t", "\n"], k=rng.randrange(60)))
            for _ in range(30)
        ),
    ]
    docs = documents(spark, texts).selectExpr(
        "*", "NULL AS lang", "1 AS source", "2 AS kept", "3 AS vector", "4 AS id"
    )
    rows = collect_sorted_by_id(apply_quality_rules(docs.union(docs)))
    assert rows[::2] == rows[1::2]
    assert [
        (*map(row.asDict().get, BASE_STATISTICS), row.base_failed) for row in rows[::2]
    ] == list(map(plain_statistics, texts))
    assert all(row.kept != row.base_failed and row.distance is None for row in rows)
    assert apply_quality_rules(docs.limit(0)).collect() == []


def test_raw_and_reweighted_mcd_match_exhaustive_search(spark):
    rng = np.random.default_rng(1)
    resolutions = [0.01, 0.02]
    groups = [
        np.vstack(
            [rng.normal(size=(9, 2)) @ [[1, 1], [0, 0.3]], rng.normal(9, 3, (3, 2))]
        )
        for _ in range(4)
    ]
    raw_fits, reweighted_fits = (
        fit_and_collect(spark, groups, resolutions, reweight=reweight)
        for reweight in (False, True)
    )
    for vectors, raw_fit, reweighted_fit in zip(
        groups, raw_fits, reweighted_fits, strict=True
    ):
        subsets = map(np.array, combinations(vectors, 9))
        best_subset = min(
            subsets,
            key=lambda subset: np.linalg.det(scatter(subset, 0.75, resolutions)),
        )
        precision = np.linalg.inv(scatter(best_subset, 0.75, resolutions))
        centred = vectors - best_subset.mean(axis=0)
        assert np.allclose(raw_fit.centre, best_subset.mean(axis=0)) and np.allclose(
            raw_fit.precision, precision
        )
        assert raw_fit.log_determinant == pytest.approx(
            -np.log(np.linalg.det(precision))
        )

        inliers = vectors[
            (centred @ precision * centred).sum(axis=1) <= chi_square_quantile(0.975, 2)
        ]
        assert np.allclose(
            reweighted_fit.precision,
            np.linalg.inv(scatter(inliers, 0.975, resolutions)),
        )


def test_mcd_is_robust_to_20_percent_outliers_in_large_group(spark, as_if_large):
    rng = np.random.default_rng(2)
    covariance = np.array([[1, 0.9, 0], [0.9, 1, 0], [0, 0, 4]])
    vectors = np.vstack(
        [
            rng.multivariate_normal([1, 2, 3], covariance, 2000),
            rng.normal([3, 0, 3], 0.5, (500, 3)),
        ]
    )
    (estimate,) = fit_and_collect(spark, [vectors], [0.01] * 3)
    assert np.allclose(estimate.centre, [1, 2, 3], atol=0.15)
    assert np.allclose(
        np.linalg.inv(estimate.precision), covariance, atol=0.15, rtol=0.1
    )


def test_detects_outliers_per_language_and_source(spark):
    rng, long_word_range = random.Random(3), (14, 20)
    inliers = [
        *(("short", "web", generate_prose(rng)) for _ in range(70)),
        *(("short", "tables", generate_prose(rng, mark="|")) for _ in range(50)),
        *(
            (None, str(source_id), generate_prose(rng, long_word_range))
            for source_id in range(60)
        ),
        *[("short", "web", generate_prose(rng))] * 500,
        ("rare", "web", generate_prose(rng)),
    ]
    outliers = [
        ("short", "web", generate_prose(rng, long_word_range)),
        (None, "lone", generate_prose(rng)),
        *[("short", "web", generate_prose(rng, mark="|"))] * 300,
    ]
    schema = {
        "doc_id": "bigint",
        "lang": "string",
        "source": "string",
        "text": "string",
    }
    docs = literal_frame(
        spark, [(doc_id, *row) for doc_id, row in enumerate(inliers + outliers)], schema
    )
    scored_df = apply_quality_rules(docs)
    assert [row.reason for row in collect_sorted_by_id(scored_df)] == [None] * len(
        inliers
    ) + ["word_length"] * 2 + ["symbols"] * 300


def test_sample_corpus_matches_reference_sql_and_quality_labels(spark, data_root):
    sf_dir = data_root / "sf0.01"
    rows = collect_sorted_by_id(quality_outliers(spark, str(sf_dir)))
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{sf_dir}/documents.parquet'"
        )
        assert [row[:7] for row in rows] == sorted(
            connection.execute(BASE_QUALITY_STATISTICS).fetchall()
        )
    labels = {row["doc_id"]: row["quality"] for row in stored(sf_dir, "labels")}
    base_passed_rows = [row for row in rows if not row.base_failed]
    high_quality_kept, low_quality_kept = (
        [row.kept for row in base_passed_rows if labels.get(row.doc_id) == label]
        for label in (1, 0)
    )
    assert np.mean(high_quality_kept) > 0.98 and np.mean(low_quality_kept) < 0.1
