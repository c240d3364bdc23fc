"""All texts, including the fuzzed ones, are synthetic test data."""

import os
import random
from collections import Counter
from hashlib import sha256
from itertools import accumulate, pairwise
from pathlib import Path

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from cardmart.llm.byte_tokenizers import (
    DEFAULT_BYTE_LEVEL,
    ByteLevelTokenizer,
    PieceTokenizer,
)
from cardmart.llm.piece_model import DEFAULT_MODEL
from cardmart.llm.token_alignment import (
    OUTPUTS,
    align_tokens,
    score_links,
    token_alignments,
)
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    generate_random_text,
    collect_sorted_by_id,
    documents,
    stored,
)

FRAGMENTS = [
    *"  \n\t\r'sa1.é日🙂\xa0 　\x85\x1c\x00",
    " the",
    "'ll",
    " Привет",
    "<|endoftext|>",
    "<s>",
    "<0x41>",
]


@pytest.fixture(scope="module")
def tokenizers():
    return ByteLevelTokenizer.load(), PieceTokenizer.load()


@pytest.fixture(scope="module")
def plainly():
    """Return a reference implementation that aligns whole texts byte by byte using the two tokenizer libraries."""
    tokenizer_dir = Path(os.environ["TOKENIZER_DIR"])
    hf_tokenizer = Tokenizer.from_file(str(tokenizer_dir / DEFAULT_BYTE_LEVEL))
    hf_tokenizer.encode_special_tokens = True
    sp_tokenizer = SentencePieceProcessor(str(tokenizer_dir / DEFAULT_MODEL))

    def piece_to_bytes(token_id):
        piece = sp_tokenizer.id_to_piece(token_id)
        return (
            bytes.fromhex(piece[3:5])
            if sp_tokenizer.is_byte(token_id)
            else piece.replace("▁", " ").encode()
        )

    def align(text):
        a, b = (
            (
                hf_tokenizer.encode(" " + text, add_special_tokens=False).ids,
                sp_tokenizer.encode(text),
            )
            if text
            else ([], [])
        )
        if b and b"".join(map(piece_to_bytes, b)) != (" " + text).encode():
            a, b = [], []
        a_widths = [len(hf_tokenizer.id_to_token(token_id)) for token_id in a]
        b_widths = [len(piece_to_bytes(token_id)) for token_id in b]
        byte_to_token = (
            [token for token, width in enumerate(widths) for _ in range(width)]
            for widths in (a_widths, b_widths)
        )
        a_ends, b_ends = (
            {end: n for n, end in enumerate(accumulate(widths), 1)}
            for widths in (a_widths, b_widths)
        )
        ends = [(a_ends[end], b_ends[end]) for end in a_ends if end in b_ends]
        groups = (
            f"{str(a[i:k])[1:-1]}|{str(b[j:l])[1:-1]}"
            for (i, j), (k, l) in pairwise([(0, 0), *ends])
        )
        links = sorted(set(zip(*byte_to_token, strict=True)))
        counts = {
            "n_a": len(a),
            "n_b": len(b),
            "n_groups": len(ends),
            "n_links": len(links),
        }
        serialized_groups = ";".join(groups).replace(" ", "")
        return counts | {
            "a_ids": a,
            "b_ids": b,
            "links": links,
            "group_ends": ends,
            "groups": serialized_groups,
        }

    def align_all(texts):
        rows = list(map(align, texts))
        pairs = [
            [(row["a_ids"][i], row["b_ids"][j]) for i, j in row["links"]]
            for row in rows
        ]
        counts = Counter(pair for doc_pairs in pairs for pair in doc_pairs)
        max_counts = {
            b: count
            for (_, b), count in sorted(counts.items(), key=lambda entry: entry[1])
        }
        for row, doc_pairs in zip(rows, pairs):
            row.update(
                count_sum=sum(map(counts.get, doc_pairs)),
                n_best=sum(counts[p] == max_counts[p[1]] for p in doc_pairs),
            )
        return rows

    return align_all


def test_links_groups_and_counts_match_bytewise_reference(spark, tokenizers, plainly):
    rng = random.Random(0)
    fuzzed_texts = [
        "".join(rng.choices(FRAGMENTS, k=rng.randrange(1, 25))) for _ in range(1500)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        " ",
        "a ▁ b",
        "twice",
        "twice",
        generate_random_text(rng, 60_000),
        *fuzzed_texts,
    ]
    docs_df = documents(spark, texts).selectExpr(
        "*", "1 AS links", "2 AS n_best", "3 AS row", "4 AS kept"
    )
    aligned_df = align_tokens(docs_df, *tokenizers, outputs=list(OUTPUTS))
    rows = collect_sorted_by_id(
        score_links(aligned_df, *tokenizers, max_common_pairs=40)
    )
    for text, row, expected in zip(texts, rows, plainly(texts), strict=True):
        assert {name: row[name] for name in expected} == expected, text
        assert (row.row, row.kept) == (3, 4)
    assert rows[texts.index("a ▁ b")].n_links == 0


def test_handles_texts_without_tokens_and_empty_tables(spark, tokenizers):
    docs_df = documents(spark, [None, "", "▁"], 3).union(
        spark.sql("SELECT 3, CAST(x'41ff' AS string)")
    )
    aligned_df = align_tokens(docs_df, *tokenizers, outputs=list(OUTPUTS)).drop("text")
    assert {
        (row.n_a, row.groups, row.count_sum)
        for row in score_links(aligned_df, *tokenizers).collect()
    } == {(0, "", 0)}
    assert score_links(aligned_df.limit(0), *tokenizers).collect() == []


def test_sample_corpus_alignments_match_reference(spark, data_root, plainly):
    folder = data_root / "sf0.001"
    texts = [
        doc["text"]
        for doc in sorted(stored(folder, "documents"), key=lambda doc: doc["doc_id"])
    ]
    for row, expected in zip(
        collect_sorted_by_id(token_alignments(spark, str(folder))),
        plainly(texts),
        strict=True,
    ):
        expected["groups_sha256"] = (
            expected["groups"] and sha256(expected["groups"].encode()).hexdigest()
        )
        assert list(row[1:]) == [
            expected[name] for name in row.asDict() if name != "doc_id"
        ]
