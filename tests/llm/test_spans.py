import random
from bisect import bisect_right
from itertools import accumulate
from operator import add

from pyspark.sql.functions import col, greatest, lit

from cardmart.llm.spans import (
    PAGE_CHARS,
    count_leading,
    substring_from_pages,
    drop_covered_spans,
    split_into_pages,
    replace_spans,
    prefix_scan,
)
from cardmart.sources.frames import literal_frame

SPANS_TYPE = "array<struct<start: int, end: int>>"


def evaluate_expression(spark, rows, schema, expression):
    return [
        row[0]
        for row in literal_frame(spark, rows, schema).select(expression).collect()
    ]


def random_spans(rng, count, start_limit, max_length):
    return sorted(
        (start, start + rng.randint(1, max_length))
        for start in rng.choices(range(start_limit), k=count)
    )


def test_prefix_scan_carries_sums_and_maxima_across_blocks(spark):
    arrays = [
        random.Random(size).choices(range(1000), k=size)
        for size in (0, 1, 15, 16, 17, 32, 10_000)
    ]
    for spark_op, python_op in ((add, add), (greatest, max)):
        actual = evaluate_expression(
            spark,
            zip(arrays),
            {"values": "array<int>"},
            prefix_scan(col("values"), spark_op),
        )
        assert actual == [
            list(accumulate(values, python_op, initial=0)) for values in arrays
        ]


def test_binary_search_matches_bisect_right(spark):
    rows = [
        ([n // 2 for n in range(size)], bound)
        for size in range(34)
        for bound in range(-1, size // 2 + 1)
    ]
    search_expr = count_leading(col("values"), lambda value: value <= col("bound"))
    assert evaluate_expression(
        spark, rows, {"values": "array<int>", "bound": "int"}, search_expr
    ) == [bisect_right(*r) for r in rows]


def test_substring_uses_code_point_offsets_across_pages(spark):
    text = "".join(random.Random(0).choices("aя🙂\n\r", k=3 * PAGE_CHARS))
    offsets = [
        0,
        1,
        PAGE_CHARS - 1,
        PAGE_CHARS,
        PAGE_CHARS + 1,
        len(text),
        len(text) + 5,
    ]
    rows = [(text, start, end) for start in offsets for end in offsets if start <= end]
    substring_expr = substring_from_pages(
        split_into_pages(col("text")), col("start"), col("end")
    )
    assert evaluate_expression(
        spark, rows, {"text": "string", "start": "int", "end": "int"}, substring_expr
    ) == [t[a:b] for t, a, b in rows]


def test_replace_spans_matches_reference(spark):
    def reference_replace_spans(text, spans):
        result, cursor = "", 0
        for start, end in spans:
            result += text[cursor:start] + "#" if start >= cursor else ""
            cursor = max(cursor, end)
        return result + text[cursor:]

    rng = random.Random(1)
    rows = [
        ("".join(rng.choices("aя🙂 \n", k=4040)), random_spans(rng, count, 4000, 40))
        for count in (0, 1, 20, 300)
    ]
    replace_expr = replace_spans(col("text"), col("spans"), lambda _: lit("#"))
    actual = evaluate_expression(
        spark,
        [(None, []), ("", []), *rows],
        {"text": "string", "spans": SPANS_TYPE},
        replace_expr,
    )
    assert actual == [None, "", *(reference_replace_spans(*row) for row in rows)]


def test_drops_only_spans_fully_contained_in_one_covering_span(spark):
    rng = random.Random(2)
    rows = [
        (random_spans(rng, 200, 300, 5), random_spans(rng, count, 300, 20)[::-1])
        for count in (0, 1, 40)
    ]
    actual = evaluate_expression(
        spark,
        rows,
        {"spans": SPANS_TYPE, "covers": SPANS_TYPE},
        drop_covered_spans(col("spans"), col("covers")),
    )
    assert actual == [
        [s for s in spans if all(s[0] < a or b < s[1] for a, b in covers)]
        for spans, covers in rows
    ]
