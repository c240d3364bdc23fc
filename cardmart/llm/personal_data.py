"""Detect and redact PII and the terms that disclose it, using only built-in Spark functions.

Regexes detect the protected entities (addresses and numbers), and corpus statistics identify the terms that disclose
them. An entity `e` discloses its information content, -log p(e), and a term `t` discloses their pointwise mutual
information (PMI), log p(e, t) / (p(e) p(t)). A term's disclosure score is the PMI divided by the information content,
and reaches 1 if the term never occurs without the entity (Sánchez and Batet, "C-sanitized", 2016).
"""

import math
import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from operator import add

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_except,
    array_intersect,
    array_join,
    bit_xor,
    ceil,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    exists,
    explode,
    expr,
    first,
    flatten,
    forall,
    get,
    greatest,
    inline,
    isnotnull,
    least,
    length,
    lit,
    ln,
    lower,
    lpad,
    md5,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    reverse,
    rpad,
    sha2,
    size,
    sort_array,
    split,
    transform,
    try_divide,
    upper,
    when,
    xxhash64,
    zip_with,
)

from cardmart.llm.columns import (
    let,
    null_to_empty,
    unique_column_name,
    with_struct_fields,
)
from cardmart.llm.corpus import read_table
from cardmart.llm.spans import (
    count_leading,
    substring_from_pages,
    drop_covered_spans,
    split_into_pages,
    replace_spans,
    prefix_scan,
)
from cardmart.operators.sieve import Sieve
from cardmart.operators.skew import find_skewed_keys, salted_join
from cardmart.sources.frames import broadcast_if_small, union_all
from cardmart.sources.scratch import spilled

# Span kinds for high-disclosure terms, named after the redaction applied.
GENERALISED, REMOVED = "generalised", "removed"

_TERM_CHAR = r"[\p{L}\p{N}\p{M}]"
_TERM = f"{_TERM_CHAR}++"
_SPANS_TYPE = "array<struct<kind: string, start: int, end: int, value: string>>"

# Maximum size, in 64-bit cells, of the broadcast Bloom filter that drops most terms before the shuffle.
_MAX_BLOOM_CELLS = 1 << 20

# A matched term counts as one broadcast row per this many bytes, so the row limit also bounds the size in bytes.
_NARROW_BYTES = 32

# Minimum support for distant terms: in a single text, a related term looks like any other word unique to that text.
_DISTANT_SUPPORT = 2

# Up to this many texts may mention the same person without sharing any term.
_FEW_TEXTS = 10


@dataclass(frozen=True)
class Detector:
    """Detects one kind of entity: the leftmost, non-overlapping matches of a Java regex `pattern` that pass `is_valid`.

    `may_occur` prefilters the texts to search. Matches with the same `identity` are treated as one entity.
    """

    kind: str
    pattern: str
    may_occur: Callable[[Column], Column] = isnotnull
    is_valid: Callable[[Column], Column] = isnotnull
    identity: Callable[[Column], Column] = lower


def _digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _passes_luhn(digits: Column) -> Column:
    def luhn_addend(digit: Column, index: Column) -> Column:
        product = digit.cast("int") * (index % 2 + 1)
        return when(product > 9, product - 9).otherwise(product)

    addends = transform(
        regexp_extract_all(reverse(digits), lit("[0-9]"), 0), luhn_addend
    )
    return aggregate(addends, lit(0), lambda acc, value: acc + value) % 10 == 0


# The possessive quantifiers and lookbehinds do not affect the matches. They keep matching linear on long character runs.
DETECTORS = (
    Detector(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        may_occur=lambda text: text.contains("@"),
    ),
    Detector(
        "ip",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        may_occur=lambda text: text.rlike(r"[0-9]\.[0-9]"),
        is_valid=lambda value: forall(
            split(value, r"\."), lambda octet: octet.cast("double") <= 255
        ),
    ),
    Detector(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        is_valid=lambda value: length(_digits(value)).between(13, 19)
        & _passes_luhn(value),
        identity=_digits,
    ),
    Detector(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        may_occur=lambda text: text.contains("+"),
        is_valid=lambda value: length(_digits(value)).between(9, 15),
        identity=_digits,
    ),
)


def phrase_detector(kind: str, phrases: Sequence[str]) -> Detector:
    """Build a case-insensitive detector for the given words or phrases, such as names or diagnoses."""
    alternation = "|".join(map(re.escape, sorted(phrases, key=len, reverse=True)))
    return Detector(kind, f"(?iu)(?<!{_TERM_CHAR})(?:{alternation})(?!{_TERM_CHAR})")


def personal_data_spans(spark: SparkSession, location: str) -> DataFrame:
    """Return each document's PII counts (email, IP, card, phone), entity and term spans, and sanitised text."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    kinds = [detector.kind for detector in DETECTORS]
    return sanitise(
        read_table(spark, location, "documents").select("doc_id", "text")
    ).select(
        "doc_id",
        *(size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}") for kind in kinds),
        sha2(format_spans(filter_spans(*kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
        "clean_text",
    )


def sanitise(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    detectors: Sequence[Detector] = DETECTORS,
    generalise_threshold: float = 0.95,
    remove_threshold: float = 1.0,
    min_bits: float = 10.0,
    min_share: float = 0.5,
    **disclosure_options,
) -> DataFrame:
    """Add `spans` (kind, start and exclusive end in code points) and the redacted `clean_text`.

    Each entity is replaced with a placeholder for its kind, such as `[EMAIL]`. Terms are redacted by their
    `term_disclosure` score wherever they occur, even in texts that do not mention the entity. A term that reaches
    `generalise_threshold` becomes `[NAME]`, `[NUMBER]` or `[WORD]`, and one that reaches `remove_threshold` is removed.
    Spans are ordered by detector and then by start, with term spans last. Overlapping spans of different kinds are
    replaced together.

    An address shared by many texts, as in a site footer, carries little information, so nearly all their words would
    count as disclosing it. A term must therefore also have a PMI of at least `min_bits`, and occur in `min_share` of
    the entity's texts beyond the first ten. The address itself is always replaced.

    A null text has no spans and stays null. Long texts are never truncated. IDs are only used to distribute the work
    and may be null or duplicated; identical texts get identical results.
    """
    text = null_to_empty(text_column)
    thresholds = {
        "at_least": min(generalise_threshold, remove_threshold),
        "min_bits": min_bits,
        "min_share": min_share,
    }
    disclosure = term_disclosure(
        docs, text_column, detectors, **thresholds, **disclosure_options
    )
    kind = (
        when(col("disclosure") >= remove_threshold, REMOVED)
        .otherwise(GENERALISED)
        .alias("kind")
    )
    risky_terms = spilled(disclosure.select("term", kind))

    key_column = unique_column_name(docs, "_row")
    terms_column = unique_column_name(docs, "_terms")
    row_key = xxhash64(id_column, text)
    candidates = spilled(
        _prefilter_terms(
            _explode_with_key(
                docs, key_column, row_key, explode(_terms(text)).alias("term")
            ),
            risky_terms,
        )
    )
    matched_terms = spilled(
        salted_join(
            candidates,
            risky_terms,
            find_skewed_keys(candidates, "term"),
            spread_by=[key_column],
        )
    )
    terms_by_doc = matched_terms.groupBy(key_column).agg(
        sort_array(collect_set(F.struct("term", "kind"))).alias(terms_column)
    )
    weighted_row_count = (
        matched_terms.agg(F.sum(ceil(octet_length("term") / _NARROW_BYTES))).first()[0]
        or 0
    )
    joined = docs.join(
        broadcast_if_small(terms_by_doc, weighted_row_count),
        row_key == col(key_column),
        "left",
    )

    def lookup_kind(term: Column) -> Column:
        entry = get(
            terms_column,
            count_leading(col(terms_column), lambda other: other["term"] < term),
        )
        return let(
            entry, lambda candidate: when(candidate["term"] == term, candidate["kind"])
        )

    def append_term_spans(entity_spans: Column) -> Column:
        term_spans = _find_spans(
            text, _TERM, lambda value: let(lower(value), lookup_kind)
        )
        return when(col(terms_column).isNull(), entity_spans).otherwise(
            concat(entity_spans, drop_covered_spans(term_spans, entity_spans))
        )

    def build_result(spans: Column) -> Column:
        edits = transform(
            spans,
            lambda s: F.struct(
                s["start"], s["end"], _replacement(s).alias("replacement")
            ),
        )
        return F.struct(
            transform(spans, lambda span: span.dropFields("value")).alias("spans"),
            replace_spans(
                col(text_column), sort_array(edits), lambda edit: edit["replacement"]
            ).alias("clean_text"),
        )

    return with_struct_fields(
        joined,
        let(let(find_entities(text, detectors), append_term_spans), build_result),
    ).drop(key_column, terms_column)


def find_entities(text: Column, detectors: Sequence[Detector] = DETECTORS) -> Column:
    """Return the `kind`, `start`, `end` and `value` of each entity in a non-null text, ordered by detector and start."""

    def detect_spans(detector: Detector) -> Column:
        spans = _find_spans(
            text,
            detector.pattern,
            lambda value: when(detector.is_valid(value), detector.kind),
        )
        return when(detector.may_occur(text), spans).otherwise(
            array().cast(_SPANS_TYPE)
        )

    return concat(*map(detect_spans, detectors))


def term_disclosure(
    docs: DataFrame,
    text_column: str = "text",
    detectors: Sequence[Detector] = DETECTORS,
    context_chars: int = 60,
    min_support: int = 1,
    at_least: float = -math.inf,
    min_bits: float = -math.inf,
    min_share: float = 0.0,
) -> DataFrame:
    """Return each lowercased `term` that co-occurs with an entity, with its maximum `disclosure` across entities.

    Terms, entities and entity-term pairs are counted by document frequency. Duplicate texts add no support to a pair.
    A term co-occurs with an entity if two distinct texts contain both at any distance, or if one text has them within
    `context_chars` of each other. A word that occurs nowhere else, such as a rare surname, therefore discloses the
    entity next to it. A `min_support` above 1 requires that many distinct texts regardless of distance.

    A pair is kept only if its disclosure reaches `at_least`, the term occurs in `min_share` of the entity's texts
    beyond the first ten, and their PMI reaches `min_bits`. An entity with few texts needs only one bit per text after
    the first, so that small corpora are protected too. Pairs ruled out by their marginal counts are never generated.
    """
    texts = docs.select(null_to_empty(text_column).alias("text"))
    information_content = ln(lit(texts.count()) / col("circle.texts"))

    def pmi(pair_texts: Column, pair_rows: Column) -> Column:
        return information_content + ln(
            try_divide(pair_texts, pair_texts + col("term_rows") - pair_rows)
        )

    def disclosure_score(pair_texts: Column, pair_rows: Column) -> Column:
        return when(
            information_content > 0, pmi(pair_texts, pair_rows) / information_content
        ).otherwise(0.0)

    def meets_thresholds(pair_texts: Column, pair_rows: Column) -> Column:
        pmi_bits = pmi(pair_texts, pair_rows) / math.log(2)
        meets_min_share = least(pair_texts, "term_rows") >= min_share * (
            col("circle.texts") - _FEW_TEXTS
        )
        meets_min_bits = pmi_bits >= least(col("circle.texts") - 1, lit(min_bits))
        return (
            meets_min_share
            & meets_min_bits
            & (disclosure_score(pair_texts, pair_rows) >= at_least)
        )

    entity_texts = spilled(_texts_with_entities(texts, detectors, context_chars))
    occurrences = _prefilter_terms(
        texts.select(explode(_terms(col("text"))).alias("term")),
        _explode_terms(entity_texts),
    )
    doc_frequencies = spilled(
        occurrences.groupBy("term").agg(count("*").alias("term_rows"))
    )
    # Upper bound for pruning: assume the term occurs in every text that mentions the entity.
    candidate_filter = meets_thresholds(
        col("circle.texts"), least("circle.rows", "term_rows")
    )
    observed_counts = col("both"), col("rows")
    pairs = _cooccurrence_counts(
        entity_texts, doc_frequencies, candidate_filter, min_support
    ).where(meets_thresholds(*observed_counts))
    return pairs.groupBy("term").agg(
        F.max(disclosure_score(*observed_counts)).alias("disclosure")
    )


def _texts_with_entities(
    texts: DataFrame, detectors: Sequence[Detector], context_chars: int
) -> DataFrame:
    """Return one row per distinct text that contains an entity.

    Each row has the text's `digest`, its number of `copies`, its entity-term `pairs` within `context_chars` and all
    its `terms`. `is_free` marks terms that also occur outside the entity spans, and so are not just part of an address.
    """
    text = col("text")

    def flag_terms(terms: Column, is_free: bool) -> Column:
        return transform(
            terms,
            lambda term: F.struct(term.alias("term"), lit(is_free).alias("is_free")),
        )

    def classify_terms(free_terms: Column) -> Column:
        return let(
            _terms(text),
            lambda all_terms: concat(
                flag_terms(array_intersect(all_terms, free_terms), True),
                flag_terms(array_except(all_terms, free_terms), False),
            ),
        )

    def build_rows(spans: Column) -> Column:
        context_pairs = let(
            split_into_pages(text),
            lambda pages: transform(
                spans,
                lambda span: _entity_term_pairs(pages, span, detectors, context_chars),
            ),
        )
        ranges = sort_array(
            transform(spans, lambda span: F.struct(span["start"], span["end"]))
        )
        terms = let(
            _terms(replace_spans(text, ranges, lambda _: lit(" "))), classify_terms
        )
        row = F.struct(
            md5(text).alias("digest"),
            _distinct_structs(flatten(context_pairs)).alias("pairs"),
            terms.alias("terms"),
        )
        return when(size(spans) > 0, array(row))

    rows = texts.select(inline(let(find_entities(text, detectors), build_rows)))
    first_aggs = (first(name).alias(name) for name in ("pairs", "terms"))
    return rows.groupBy("digest").agg(count("*").alias("copies"), *first_aggs)


def _cooccurrence_counts(
    entity_texts: DataFrame,
    doc_frequencies: DataFrame,
    candidate_filter: Column,
    min_support: int,
) -> DataFrame:
    """Count distinct texts (`both`) and total `rows` per co-occurring `circle` and `term` passing `candidate_filter`.

    A `circle` identifies the set of texts that mention an entity; entities with the same set share their counts. The
    longest text in a set is only checked for terms that are in the context window or occur in another of its texts,
    since no other term can have enough support. This avoids cross joining every address in an address book with all
    its words.
    """

    def join_frequencies(df: DataFrame, salt_column: str) -> DataFrame:
        return salted_join(
            df, doc_frequencies, find_skewed_keys(df, "term"), spread_by=[salt_column]
        )

    def join_entity_stats(df: DataFrame, salt_column: str) -> DataFrame:
        return salted_join(
            df, entity_stats, find_skewed_keys(df, "entity"), spread_by=[salt_column]
        )

    # Pairs are unique within a text. Each entity is also paired with the empty term, which is used to count its texts.
    exploded_pairs = entity_texts.withColumn("length", size("terms")).select(
        "digest", "copies", "length", inline("pairs")
    )
    mentions = exploded_pairs.where("term = ''")
    stats_struct = F.struct(
        count("*").alias("texts"),
        F.sum("copies").alias("rows"),
        F.max(F.struct("length", "digest"))["digest"].alias("longest"),
        bit_xor(xxhash64("digest")).alias("checksum"),
    )
    entity_stats = spilled(mentions.groupBy("entity").agg(stats_struct.alias("circle")))

    context_pairs = (
        exploded_pairs.where("term != ''")
        .groupBy("entity", "term")
        .count()
        .where(col("count") >= min_support)
    )
    context_pairs = join_entity_stats(
        spilled(join_frequencies(context_pairs, "entity")), "term"
    ).where(candidate_filter)

    other_texts = join_entity_stats(mentions, "digest").where(
        "digest != circle.longest"
    )
    other_texts = spilled(other_texts.select("digest", "circle").distinct())
    other_terms = spilled(
        join_frequencies(
            _explode_terms(entity_texts.join(other_texts, "digest", "left_semi")),
            "digest",
        )
    )
    other_pairs = salted_join(
        other_terms,
        other_texts,
        find_skewed_keys(other_terms, "digest"),
        also=candidate_filter,
        spread_by=["term"],
    )

    group_keys = ["circle", "term", "term_rows"]
    candidate_pairs = union_all(
        [
            other_pairs.select(*group_keys, "copies", "is_free"),
            context_pairs.selectExpr(*group_keys, "true AS is_near"),
        ]
    )
    agg_exprs = (
        "count(copies) AS both",
        "sum(copies) AS rows",
        "count_if(is_free) AS support",
        "any(is_near) AS is_near",
    )
    partial_counts = spilled(
        candidate_pairs.groupBy(*group_keys)
        .agg(*map(expr, agg_exprs))
        .withColumn("digest", col("circle.longest"))
    )
    totals = partial_counts.join(
        _prefilter_terms(_explode_terms(entity_texts), partial_counts),
        ["digest", "term"],
        "left",
    ).selectExpr(
        *group_keys,
        "both + int(copies IS NOT NULL) AS both",
        "coalesce(rows, 0) + coalesce(copies, 0) AS rows",
        "support + int(is_free IS TRUE) AS support",
        "is_near",
    )
    return totals.where(
        f"both > 0 AND (is_near OR support >= {max(_DISTANT_SUPPORT, min_support)})"
    )


def _explode_terms(entity_texts: DataFrame) -> DataFrame:
    return entity_texts.select("digest", "copies", inline("terms"))


def _explode_with_key(
    docs: DataFrame, key_column: str, key: Column, generator: Column
) -> DataFrame:
    """Add the key column, then apply `generator`. A single select would rehash the text for every generated row."""
    return docs.withColumn(key_column, key).select(key_column, generator)


def _terms(text: Column) -> Column:
    return array_distinct(regexp_extract_all(lower(text), lit(_TERM), 0))


def _distinct_structs(structs: Column) -> Column:
    """Deduplicate an array of structs by sorting, since `array_distinct` is quadratic for structs."""

    def drop_adjacent_duplicates(sorted_structs: Column) -> Column:
        return F.filter(
            sorted_structs,
            lambda struct, index: ~struct.eqNullSafe(get(sorted_structs, index - 1)),
        )

    return let(sort_array(structs), drop_adjacent_duplicates)


def _entity_term_pairs(
    pages: Column, span: Column, detectors: Sequence[Detector], context_chars: int
) -> Column:
    """Pair an entity with each complete term within `context_chars` of it, and with the empty term."""
    identity = coalesce(
        *(when(span["kind"] == d.kind, d.identity(span["value"])) for d in detectors)
    )
    context_start = greatest(span["start"] - context_chars - 1, lit(0))
    before = lpad(
        substring_from_pages(pages, context_start, span["start"]),
        context_chars + 1,
        " ",
    )
    after = rpad(
        substring_from_pages(pages, span["end"], span["end"] + context_chars + 1),
        context_chars + 1,
        " ",
    )
    # The window has one extra character on each side. Drop terms that touch it, as they may be truncated.
    context = regexp_replace(concat_ws(" ", before, after), rf"^{_TERM}|{_TERM}\z", "")
    terms = array_append(_terms(context), "")
    return let(
        concat_ws(":", span["kind"], identity),
        lambda entity: transform(
            terms, lambda term: F.struct(entity.alias("entity"), term.alias("term"))
        ),
    )


def _prefilter_terms(df: DataFrame, target_terms: DataFrame) -> DataFrame:
    """Use a Bloom filter to keep the rows whose `term` may be in `target_terms`. False positives are possible."""
    return Sieve.bloom(
        target_terms,
        "term",
        min(_MAX_BLOOM_CELLS, target_terms.select("term").distinct().count() + 1),
    ).caught(df)


def _find_spans(
    text: Column, pattern: str, classify: Callable[[Column], Column]
) -> Column:
    """Return a span for each match that `classify` assigns a kind. Offsets are prefix sums of match and gap lengths."""

    def has_kind(match: Column) -> Column:
        return match["kind"].isNotNull()

    def to_span(match: Column, end: Column) -> Column:
        start = end - length(match["value"])
        return when(
            has_kind(match),
            F.struct(
                match["kind"], start.alias("start"), end.alias("end"), match["value"]
            ),
        )

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(matches))
        offset_deltas = zip_with(
            gaps, matches, lambda gap, match: length(gap) + length(match["value"])
        )
        spans = zip_with(
            matches, F.slice(prefix_scan(offset_deltas, add), 2, size(matches)), to_span
        )
        return when(exists(matches, has_kind), F.filter(spans, has_kind)).otherwise(
            array().cast(_SPANS_TYPE)
        )

    values = regexp_extract_all(text, lit(pattern), 0)
    return let(
        transform(
            values,
            lambda value: F.struct(classify(value).alias("kind"), value.alias("value")),
        ),
        locate_matches,
    )


def _replacement(span: Column) -> Column:
    term_label = when(span["value"].rlike(r"\p{N}"), "NUMBER").when(
        span["value"].rlike(r"^\p{Lu}"), "NAME"
    )
    label = when(span["kind"] == GENERALISED, term_label.otherwise("WORD")).otherwise(
        upper(span["kind"])
    )
    return when(span["kind"] == REMOVED, "").otherwise(
        concat(lit("["), label, lit("]"))
    )
