"""Document fingerprints by consistent weighted sampling, in built-in functions only.

A text is a bag of lower-cased words, each weighted by its count. Every sample picks one (word, level) with the
gamma variates of Ioffe, "Improved Consistent Sampling, Weighted Minhash and L1 Sketching" (2010). Two texts agree
on a sample with a probability equal to their generalised Jaccard similarity: the sum of the lesser weights over
the sum of the greater ones.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    format_string,
    get,
    inline_outer,
    length,
    lit,
    lower,
    pmod,
    posexplode_outer,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from cardmart.llm.columns import let, null_to_empty

SAMPLES = 32

_HEX_DIGITS = 4
_UNIFORM_BITS = 21

# A text's heaviest term, and one in so many of the others, are drawn first. No higher rank than theirs can win.
_TERMS_PER_PROBE = 128


def weighted_fingerprints(
    docs: DataFrame,
    keys: Sequence[str] = ("doc_id",),
    text_column: str = "text",
    samples: int = SAMPLES,
) -> DataFrame:
    """The `keys` of each text, and its `fingerprint`: four hexadecimal digits per sample.

    Words are counted inside their row, and each task keeps only the best candidates of its texts, so one short row
    per text is shuffled however long it is. Likeness has a standard error of at most 1 / (2 √`samples`).

    Texts with the same words in any order get the same fingerprint, as do all that are null, empty or blank. Rows
    that are equal in keys and text give one row, and other columns are left out.
    """
    texts = docs.select(
        struct(*keys).alias("keys"), null_to_empty(text_column).alias("text")
    )
    bags = texts.select(
        "keys",
        xxhash64("text").alias("digest"),
        _bag_of_words(col("text")).alias("bag"),
    )
    terms = bags.withColumn("bounds", _rank_upper_bounds(samples)).select(
        "keys", "digest", "bounds", inline_outer("bag")
    )
    draws = terms.select("*", posexplode_outer("bounds").alias("sample", "bound"))
    candidates = _rank_and_prune_draws(draws).selectExpr(
        "keys", "digest", "sample", "float(rank) AS rank"
    )

    names = [f"sample{index}" for index in range(samples)]
    least = (
        expr(f"min(IF(sample = {index}, rank, NULL)) AS {name}")
        for index, name in enumerate(names)
    )
    winners = candidates.groupBy("keys", "digest").agg(*least)
    digits = (pmod(F.hash(name), lit(16**_HEX_DIGITS)) for name in names)
    return winners.select(
        *(col("keys")[key].alias(key) for key in keys if key != "fingerprint"),
        format_string(f"%0{_HEX_DIGITS}x" * samples, *digits).alias("fingerprint"),
    )


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """The share of samples on which two fingerprints agree, from 0 to 1; null if either is null."""
    starts = sequence(lit(1), length(left), lit(_HEX_DIGITS))
    agreed = F.filter(
        starts,
        lambda at: substring(left, at, _HEX_DIGITS)
        == substring(right, at, _HEX_DIGITS),
    )
    return when(left.isNotNull() & right.isNotNull(), size(agreed) / size(starts))


def _bag_of_words(text: Column) -> Column:
    """The `weight` of each distinct word, and its hash as `term`. Sorted, equal words form runs."""

    def runs(terms: Column) -> Column:
        def run(start: Column, end: Column) -> Column:
            return struct((end - start).alias("weight"), terms[start].alias("term"))

        def between(bounds: Column) -> Column:
            return transform(
                F.slice(bounds, 2, size(bounds)),
                lambda end, index: run(bounds[index], end),
            )

        places = sequence(lit(0), size(terms))
        return let(
            F.filter(places, lambda at: ~get(terms, at - 1).eqNullSafe(get(terms, at))),
            between,
        )

    words = regexp_extract_all(lower(text), lit(r"\S+"), 0)
    return let(sort_array(transform(words, lambda word: xxhash64(word))), runs)


def _rank_upper_bounds(samples: int) -> Column:
    """Per sample, a rank that the winner of the `bag` cannot exceed: a hair above the least among a few terms."""
    probes = f"array_append(slice(bag, 1, int(size(bag) DIV {_TERMS_PER_PROBE})), array_max(bag))"
    least = f"array_min(transform(probes, probe -> {_build_rank_sql('probe.term', 'probe.weight')[0]})) * 1.000001D"
    return expr(
        f"transform(array({probes}), probes -> transform(sequence(0, {samples - 1}), sample -> {least}))[0]"
    )


def _rank_and_prune_draws(draws: DataFrame) -> DataFrame:
    """Add the `rank`, of which the least wins a sample, and leave out the draws that lose to its `bound` already."""
    rank, weighted_floor = _build_rank_sql("term", "weight")
    may_win = f"{weighted_floor} <= bound * weight AND rank <= bound"
    return draws.withColumn("rank", expr(rank)).where(f"term IS NULL OR ({may_win})")


def _build_rank_sql(term: str, weight: str) -> tuple[str, str]:
    """SQL for Ioffe's `a` in a `sample`, and for a lower bound of it times the weight that needs no logarithm.

    A rank depends on the weight only through the level, so equal ranks mean the same term at the same level.
    """

    def uniform(stream: int, part: int) -> str:
        bits = f"shiftrightunsigned(xxhash64({term} ^ (shiftleft(sample, 1) | {stream})), {part * _UNIFORM_BITS})"
        return (
            f"((({bits} & {(1 << _UNIFORM_BITS) - 1}) + 0.5D) * {2.0**-_UNIFORM_BITS}D)"
        )

    # Minus the logarithm of a product of two uniforms is a Gamma(2, 1) variate.
    for_r, for_c = (
        f"({uniform(stream, 0)} * {uniform(stream, 1)})" for stream in (0, 1)
    )
    r = f"-ln{for_r}"
    c = f"-ln{for_c}"
    beta = uniform(0, 2)
    level = f"IF({weight} = 1, 0, floor(ln({weight}) / {r} + {beta}))"
    return f"{c} / exp({r} * ({level} - {beta} + 1))", f"(1 - {for_c}) * {for_r}"
