"""Rule-based licence detection using only built-in Spark functions.

Each text is split into sentences, the legal sentences are normalised and mapped to IDs, and ordered rules are
matched against the ID sequence (German et al., "A Sentence-Matching Method for Automatic License
Identification of Source Code Files", 2010).
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    coalesce,
    concat,
    contains,
    create_map,
    element_at,
    exists,
    flatten,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    size,
    split,
    struct,
    transform,
    try_element_at,
    when,
)

from cardmart.functions.labels import first_matching_label
from cardmart.llm.columns import let, null_to_empty, with_struct_fields
from cardmart.llm.corpus import read_table
from cardmart.llm.license_rules import (
    BEFORE_SHORT_NAMES,
    CUES,
    FILLER,
    GRANT,
    LEGAL_PHRASES,
    LEGAL_STEMS,
    LEGAL_WORDS,
    LINE_OPENERS,
    NAMES,
    RULES,
    SENTENCES,
    SHORT_NAMES,
    TAGS,
    UNKNOWN_LICENSE,
    USAGE_CLASSES,
)

UNKNOWN = "unknown"

_COMMENT_MARKS = r"[ \t\r#*/;-]*+"
_SENTENCE_END = rf"(?<!\b[vV])[.!?]\s|\n{_COMMENT_MARKS}(?=\n|{'|'.join(LINE_OPENERS)})"
_LEGAL_PHRASE = rf"(?<![a-z])(?:{'|'.join(LEGAL_PHRASES)})".replace(
    " ", r"[^\p{L}0-9]++"
)

_ANY_NAME = "|".join(
    [
        *NAMES.values(),
        f"(?<= (?:{BEFORE_SHORT_NAMES}) )(?:{'|'.join(SHORT_NAMES.values())})",
    ]
)
_FILLERS = f"(?: (?:{FILLER})){{0,6}}"
_GRANT = (
    f"(?:{GRANT.replace('^', '(?<=^ )')})(?={_FILLERS}(?: [^ ]+)?{_FILLERS} (?:{_ANY_NAME}) )"
    f"|(?:is|are)(?= (?:{_ANY_NAME}) licensed )"
)
_ANY_WORDING = f"(?<= )(?:{'|'.join([*CUES.values(), *SENTENCES.values(), _ANY_NAME, _GRANT])})(?= )"
_LABEL = f"^{_FILLERS} (?:{_ANY_NAME})(?: (?:{CUES['or-later']}))?{_FILLERS} $"
_NAME_ID = "<[A-Z][^>]*>"

_TAG_ID = r"[a-z0-9]++(?:[.-][a-z0-9]++)*+\+?"
_TAG = rf"(?i)spdx-license-identifier:([ \t(]*{_TAG_ID}(?:[ )]+(?:and|or|with)[ (]+{_TAG_ID})*+)"

# Applied in order to the lowercased sentence.
_NORMALISATIONS = (
    ("licenc", "licens"),
    (r"(?<=[0-9])\+", " or later"),
    (r"(?:[^\p{L}0-9.©]|(?<![0-9])\.|\.(?![0-9]))++", " "),
    (r"(?: version| v|(?<=pl)v?) ?(?=[0-9])", " "),
    (r"(?<=[0-9])\.0\b", ""),
)


def document_licenses(spark: SparkSession, location: str) -> DataFrame:
    """Return each document's declared licences, usage class and supporting sentence IDs."""
    return scan_licenses(
        read_table(spark, location, "documents").select("doc_id", "text")
    ).select(
        "doc_id",
        array_join("licenses", ",").alias("licenses"),
        "usage",
        array_join("sentence_ids", ",").alias("sentence_ids"),
    )


def scan_licenses(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Add `sentence_ids`, the distinct `licenses` in order of appearance, and their `usage` class.

    A licence name counts if it follows a grant phrase, stands alone as a label, or appears in an SPDX tag.
    Otherwise its ID is `mention` or `denial`. With multiple licences, the most restrictive determines `usage`, even
    if they are offered as alternatives.

    An unrecognised legal sentence gets the ID `unknown` and interrupts a rule match, since it may change the licence.
    If no licence is found, `usage` is `unknown` when there is legal text and `none` otherwise, including for null or
    empty text. Each row is scanned independently and in full, so duplicates get the same result and no shuffle occurs.
    """

    def resolve_licenses(sentence_ids: Column) -> Column:
        licenses = when(size(sentence_ids) > 0, _apply_rules(sentence_ids)).otherwise(
            sentence_ids
        )
        return let(
            licenses, lambda license_ids: build_result(sentence_ids, license_ids)
        )

    def build_result(sentence_ids: Column, licenses: Column) -> Column:
        usage = when(size(sentence_ids) == 0, "none")
        for usage_class, pattern in USAGE_CLASSES.items():
            usage = usage.when(
                exists(licenses, lambda license_id: license_id.rlike(pattern)),
                usage_class,
            )
        return struct(
            sentence_ids.alias("sentence_ids"),
            licenses.alias("licenses"),
            usage.otherwise(UNKNOWN).alias("usage"),
        )

    return with_struct_fields(
        docs, let(_sentence_ids(null_to_empty(text_column)), resolve_licenses)
    )


def _has_legal_stem(text: Column) -> Column:
    stems = lit(list(LEGAL_STEMS))
    return let(
        lower(text), lambda lowered: exists(stems, lambda stem: contains(lowered, stem))
    )


def _may_be_legal(text: Column) -> Column:
    """Check for possible legal text. Return false only if no sentence in the text would get an ID."""
    return _has_legal_stem(text) | lower(text).rlike(_LEGAL_PHRASE)


def _sentence_ids(text: Column) -> Column:
    def extract_ids(sentence: Column) -> Column:
        return concat(
            _tag_ids(sentence), let(regexp_replace(sentence, _TAG, " "), _wording_ids)
        )

    sentences = F.filter(
        split(when(_may_be_legal(text), text).otherwise(""), _SENTENCE_END),
        _may_be_legal,
    )
    return flatten(transform(sentences, extract_ids))


def _normalise(sentence: Column) -> Column:
    sentence = concat(lit(" "), lower(sentence), lit(" "))
    for pattern, replacement in _NORMALISATIONS:
        sentence = regexp_replace(sentence, pattern, replacement)
    return sentence


def _tag_ids(sentence: Column) -> Column:
    """Return `tag:<licence>` for each licence in a sentence's SPDX expressions, ignoring `WITH` exceptions."""
    expressions = lower(array_join(regexp_extract_all(sentence, lit(_TAG)), " "))
    operands = regexp_replace(
        expressions, rf"[ )](?:with[ (]+{_TAG_ID}|(?:and|or)(?=[ (]))", " "
    )
    license_by_tag = create_map(
        *(lit(part) for entry in TAGS.items() for part in entry)
    )
    return transform(
        regexp_extract_all(operands, lit(_TAG_ID), 0),
        lambda tag: concat(
            lit("tag:"),
            coalesce(try_element_at(license_by_tag, tag), lit(UNKNOWN_LICENSE)),
        ),
    )


def _wording_ids(sentence: Column) -> Column:
    """Return the IDs of the phrases matched in a sentence, in order. Each grant, denial or "but" starts a clause."""

    def label_phrase(phrase: Column) -> Column:
        patterns = (
            CUES
            | SENTENCES
            | {name: f"{NAMES[name]}|{alias}" for name, alias in SHORT_NAMES.items()}
        )
        label = first_matching_label(
            {name: phrase.rlike(f"^(?:{regex})$") for name, regex in patterns.items()},
            "grant",
        )
        return concat(lit("<"), label, lit(">"))

    def resolve_clause(clause: Column) -> Column:
        replacement = when(clause.startswith("<denial>"), "<denial>").otherwise(
            "<mention>"
        )
        body = regexp_replace(clause, "^<(?:grant|denial|but)>", "")
        body = when(clause.startswith("<grant>"), body).otherwise(
            regexp_replace(body, _NAME_ID, replacement)
        )
        return regexp_extract_all(
            regexp_replace(body, "(?<!GPL-...>)<or-later>", ""), lit("<([^>]*)>")
        )

    def extract_ids(normalised: Column) -> Column:
        last_phrase = _normalise(element_at(split(sentence, r"[\n(,:|/](?!\W*\z)"), -1))
        implicit_grant = when(
            normalised.rlike(_LABEL) | last_phrase.rlike(_LABEL), "<grant>"
        ).otherwise("")
        phrase_labels = transform(
            regexp_extract_all(normalised, lit(_ANY_WORDING), 0), label_phrase
        )
        clauses = split(
            concat(implicit_grant, array_join(phrase_labels, "")),
            "(?=<(?:grant|denial|but)>)",
        )
        is_legal = normalised.rlike(f" (?:{LEGAL_WORDS}) ")
        matched_ids = flatten(transform(clauses, resolve_clause))
        return let(
            matched_ids,
            lambda ids: when((size(ids) == 0) & is_legal, lit([UNKNOWN])).otherwise(
                ids
            ),
        )

    return let(_normalise(sentence), extract_ids)


def _apply_rules(sentence_ids: Column) -> Column:
    """Serialise the IDs as `<id><id>...`, replace rule matches with `[licence]`, and return the distinct licences."""

    def build_pattern(steps: Sequence[str]) -> str:
        return "".join(
            f"(?:<{re.escape(step.rstrip('?'))}>){'?' * step.endswith('?')}"
            for step in steps
        )

    rules = lit(
        [
            ["<tag:([^>]*)>", "[$1]"],
            *([build_pattern(steps), f"[{name}]"] for name, steps in RULES),
        ]
    )
    sequence = concat(lit("<"), array_join(sentence_ids, "><"), lit(">"))
    rewritten = aggregate(
        rules, sequence, lambda acc, rule: regexp_replace(acc, rule[0], rule[1])
    )
    return array_distinct(regexp_extract_all(rewritten, lit(r"\[(.+?)\]")))
