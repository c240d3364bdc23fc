"""Column expressions over text spans that scale roughly linearly, not quadratically, with the number of spans.

Three built-ins take time linear in their input: `array_append` copies the array, a map lookup scans every key, and
`substring` counts code points from the start. Calling them once per span is too slow for texts with tens of thousands
of spans, such as an address book dump. `prefix_scan`, `count_leading` and `substring_from_pages` replace them.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_prepend,
    call_function,
    cbrt,
    concat,
    element_at,
    flatten,
    get,
    greatest,
    lit,
    log2,
    regexp_extract_all,
    sequence,
    sort_array,
    struct,
    substr,
    substring,
    transform,
    when,
    zip_with,
)

from cardmart.llm.columns import let

PAGE_CHARS = 1024

_MIN_BLOCK = 16


def prefix_scan(numbers: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Return 0 followed by the inclusive prefix scan of an integer array. `combine` must be associative."""

    def scan(block: Column, initial: Column) -> Column:
        return aggregate(
            block,
            array(initial),
            lambda acc, n: array_append(acc, combine(last_element(acc), n)),
        )

    def split_blocks(values: Column) -> Column:
        size = greatest(cbrt(2 * F.size(values)).cast("int"), lit(_MIN_BLOCK))
        return transform(
            sequence(lit(1), F.size(values) + 1, size),
            lambda start: F.slice(values, start, size),
        )

    def scan_blocks(blocks: Column) -> Column:
        totals = transform(
            blocks,
            lambda block: aggregate(block, lit(0), lambda acc, n: combine(acc, n)),
        )
        prefixes = F.slice(scan(totals, lit(0)), 1, F.size(blocks))
        return flatten(
            zip_with(
                blocks,
                prefixes,
                lambda block, init: F.slice(scan(block, init), 2, F.size(block)),
            )
        )

    return array_prepend(let(let(numbers, split_blocks), scan_blocks), 0)


def last_element(values: Column) -> Column:
    return element_at(values, -1)


def count_leading(values: Column, predicate: Callable[[Column], Column]) -> Column:
    """Count the elements that satisfy `predicate` using binary search. All matching elements must come first."""

    def advance(count: Column, power: Column) -> Column:
        probe = count + call_function("shiftleft", lit(1), power)
        return when(
            (probe <= F.size(values)) & predicate(get(values, probe - 1)), probe
        ).otherwise(count)

    return aggregate(
        sequence(log2(F.size(values) + 1).cast("int"), lit(0)), lit(0), advance
    )


def split_into_pages(text: Column) -> Column:
    """Split a text into consecutive pages of up to `PAGE_CHARS` code points."""
    return regexp_extract_all(text, lit(f"(?s).{{1,{PAGE_CHARS}}}"), 0)


def substring_from_pages(pages: Column, start: Column, end: Column) -> Column:
    """Return the code points in `[start, end)`, clipped to the end of the text, reading only the pages needed."""
    first_page, last_page = (
        (offset / PAGE_CHARS).cast("int") for offset in (start, end)
    )
    page_text = array_join(
        F.slice(pages, first_page + 1, last_page - first_page + 1), ""
    )
    return substring(page_text, start % PAGE_CHARS + 1, end - start)


def replace_spans(
    text: Column, spans: Column, replacement: Callable[[Column], Column]
) -> Column:
    """Replace each span in the text with `replacement(span)`.

    `spans` are structs with a `start` and an exclusive `end` in code points, sorted by start. A span that overlaps
    an earlier one is merged into it and gets no replacement of its own.
    """

    def rebuild(sorted_spans: Column, pages: Column, max_ends: Column) -> Column:
        def build_segment(span: Column, i: Column) -> Column:
            preceding_text = substring_from_pages(pages, max_ends[i], span["start"])
            return when(
                span["start"] >= max_ends[i], concat(preceding_text, replacement(span))
            )

        return concat(
            array_join(transform(sorted_spans, build_segment), ""),
            substr(text, last_element(max_ends) + 1),
        )

    def apply_replacements(sorted_spans: Column) -> Column:
        max_ends = prefix_scan(sorted_spans["end"], greatest)
        edited = let(
            split_into_pages(text),
            lambda pages: let(
                max_ends, lambda ends: rebuild(sorted_spans, pages, ends)
            ),
        )
        return when(F.size(sorted_spans) > 0, edited).otherwise(text)

    return let(spans, apply_replacements)


def drop_covered_spans(spans: Column, covering_spans: Column) -> Column:
    """Drop the `spans` that are fully contained in any one of the `covering_spans`."""

    def filter_uncovered(intervals: Column, max_ends: Column) -> Column:
        def is_uncovered(span: Column) -> Column:
            return (
                span["end"]
                > max_ends[
                    count_leading(
                        intervals, lambda interval: interval["start"] <= span["start"]
                    )
                ]
            )

        return F.filter(spans, is_uncovered)

    bounds = sort_array(
        transform(covering_spans, lambda span: struct(span["start"], span["end"]))
    )
    return let(
        bounds,
        lambda intervals: let(
            prefix_scan(intervals["end"], greatest),
            lambda ends: filter_uncovered(intervals, ends),
        ),
    )
