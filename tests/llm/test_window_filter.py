import random

import pyarrow as pa

from cardmart.llm import window_filter
from cardmart.llm.decontamination import SEPARATORS
from cardmart.llm.window_filter import WindowFilter
from tests.llm.texts import EDGE_CASE_TEXTS, generate_random_text, documents


def run_window_filter(spark, items, texts, window):
    prefilter = WindowFilter.of(
        documents(spark, items),
        sum(len(item or "") for item in items),
        window,
        SEPARATORS,
    )
    return prefilter.may_match(pa.array(texts, pa.string())).to_pylist()


def test_flags_only_texts_containing_full_window_or_short_item(spark):
    rng = random.Random(0)
    items = [generate_random_text(rng, 30).split() for _ in range(200)]
    contaminated = [
        f"start {' '.join(item[i % 21 :][:10]).upper()}, end"
        for i, item in enumerate(items)
    ] + ["a: été b!"]
    # A window that spans two consecutive texts must not match either of them.
    clean = [
        *(" ".join(part) for item in items for part in (item[:9], item[9:18])),
        "été",
        *EDGE_CASE_TEXTS,
    ]
    actual = run_window_filter(
        spark, [*map(" ".join, items), "été B", None, "?!"], contaminated + clean, 10
    )
    assert actual == [True] * len(contaminated) + [False] * len(clean)


def test_saturated_filter_has_no_false_negatives(spark, monkeypatch):
    monkeypatch.setattr(window_filter, "MAX_CELLS", 2)
    items = [generate_random_text(random.Random(seed), 12) for seed in range(50)]
    assert all(run_window_filter(spark, items, items, 10))


def test_empty_filter_or_empty_text_never_matches(spark):
    assert run_window_filter(spark, [], ["a b", None], 3) == [False, False]
    assert run_window_filter(spark, ["a b c"], ["", None], 3) == [False, False]
