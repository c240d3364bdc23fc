import os
import random
import struct
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from cardmart.llm.pair_memo import PairCache
from cardmart.llm.piece_model import (
    DEFAULT_MODEL,
    NORMAL,
    UNKNOWN,
    UNUSED,
    USER_DEFINED,
    PieceModel,
)
from cardmart.llm.pieces import (
    Decoder,
    Encoder,
    VectorisedSegmenter,
    PieceAutomaton,
    Segmenter,
    decode_pieces,
    document_pieces,
    encode_pieces,
)
from cardmart.sources.frames import literal_frame
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    generate_random_text,
    collect_sorted_by_id,
    documents,
    stored,
)


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(
        model_file=str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL))
    )


@pytest.fixture(scope="module")
def model():
    return PieceModel.load()


@pytest.fixture(scope="module")
def coders(model):
    return Encoder(model), Decoder(model)


def encode_piece_entry(piece, score, piece_type):
    fields = (
        b"\x0a"
        + bytes([len(piece.encode())])
        + piece.encode()
        + b"\x15"
        + struct.pack("<f", score)
    )
    return b"\x0a" + bytes([len(fields) + 2]) + fields + bytes([0x18, piece_type])


@pytest.fixture(scope="module", params=["nmt_nfkc", "nfkc_cf"])
def extended(request, library, tmp_path_factory):
    """Add normalisation rules and user-defined symbols to the BPE model; return (SentencePiece, encoder, decoder)."""
    path = tmp_path_factory.mktemp("pieces") / "extended.model"
    symbols = b"".join(
        encode_piece_entry(symbol, 0, USER_DEFINED)
        for symbol in ("<sep>", "<sep>A", "▁<mask>", "①②")
    )
    normaliser = SentencePieceNormalizer(
        rule_name=request.param, add_dummy_prefix=True, escape_whitespaces=True
    )
    path.write_bytes(
        library.serialized_model_proto() + symbols + normaliser.serialized_model_proto()
    )
    model = PieceModel.load(str(path))
    return SentencePieceProcessor(model_file=str(path)), Encoder(model), Decoder(model)


def write_unigram_model(path, scores, piece_type=NORMAL):
    """Write a unigram model with the given piece scores and default settings, and return its path."""
    path.write_bytes(
        encode_piece_entry("<unk>", 0, UNKNOWN)
        + b"".join(encode_piece_entry(*entry, piece_type) for entry in scores.items())
    )
    return str(path)


@given(st.sets(st.text("ab", min_size=1, max_size=4)), st.text("abc", max_size=12))
def test_output_links_list_all_pieces_ending_at_each_position(pieces, text):
    pieces = sorted(pieces, key=len, reverse=True)
    automaton = PieceAutomaton({piece: index for index, piece in enumerate(pieces)})
    state = 0
    for end, char in enumerate(text, 1):
        state = automaton.step(state, char)
        chain = [state]
        while chain[-1]:
            chain.append(automaton.output[chain[-1]])
        matches = [
            pieces[automaton.piece[link]]
            for link in chain
            if automaton.piece[link] >= 0
        ]
        assert matches == [piece for piece in pieces if text[:end].endswith(piece)]


@settings(deadline=None, max_examples=300)
@given(st.lists(st.text() | st.text("  aeinrst=-.\n▁é", max_size=60), max_size=5))
def test_bpe_ids_match_sentencepiece_and_round_trip(library, coders, texts):
    encoder, decoder = coders
    ids = encoder.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == [library.encode(text) for text in texts]
    assert decoder.decode(ids).to_pylist() == [text.replace("▁", " ") for text in texts]


def test_merge_tie_breaking_on_repeated_spaces_matches_sentencepiece(library, coders):
    texts = [
        f"a{' ' * count}{suffix}" for count in range(70) for suffix in ("", "the", "1")
    ]
    assert coders[0].encode(pa.array(texts)).to_pylist() == library.encode(texts)


def test_unigram_ids_match_sentencepiece(tmp_path):
    rng = random.Random(0)
    multi_char_pieces = [
        rng.choice(["", "▁"]) + "".join(rng.choices("abcd", k=rng.randint(2, 4)))
        for _ in range(60)
    ]
    pieces = [*"▁abc", *multi_char_pieces]
    path = write_unigram_model(
        tmp_path / "unigram.model", {piece: -rng.uniform(1, 9) for piece in pieces}
    )
    texts = ["".join(rng.choices("aabbccd é", k=rng.randrange(30))) for _ in range(500)]
    model = PieceModel.load(path)
    actual = Encoder(model).encode(pa.array(texts)).to_pylist()
    expected = SentencePieceProcessor(model_file=path).encode(texts)
    # Permutations of the same pieces have equal scores, so floating-point rounding breaks the tie.
    assert [sorted(filter(None, ids)) for ids in actual] == [
        sorted(filter(None, ids)) for ids in expected
    ]
    assert sum(
        actual_ids == expected_ids for actual_ids, expected_ids in zip(actual, expected)
    ) > 0.98 * len(texts)


@pytest.mark.parametrize("is_bpe", [False, True])
def test_vectorised_segmenter_matches_scalar_with_tied_scores(is_bpe):
    rng = random.Random(3)
    pieces = sorted(
        {
            *"abc",
            *("".join(rng.choices("abcd", k=rng.randint(2, 4))) for _ in range(120)),
        }
    )
    scores = [-float(rng.randint(1, 3)) for _ in pieces]
    segmenter = Segmenter(
        PieceModel(
            ["<unk>", *pieces],
            [0.0, *scores],
            [UNKNOWN] + [NORMAL] * len(pieces),
            is_bpe,
        )
    )
    texts = [
        "".join(rng.choices(rng.choice(["abc", "ab", "abcdé"]), k=rng.randrange(60)))
        for _ in range(1500)
    ]
    packed_ids = VectorisedSegmenter(segmenter).segment(pa.array(texts)).to_pylist()
    assert [np.frombuffer(ids, np.int32).tolist() for ids in packed_ids] == list(
        map(segmenter.segment, texts)
    )


def test_pair_cache_handles_hash_collisions():
    cache = PairCache(lambda left, right: 100 * left + right, slot_bits=3)
    rng = np.random.default_rng(0)
    for _ in range(50):
        left, right = rng.integers(-1, 5, 40), rng.integers(0, 5, 40)
        assert cache(left, right).tolist() == (100 * left + right).tolist()


def test_long_mixed_text_matches_sentencepiece(library, coders):
    rng = random.Random(4)
    text = " ".join(
        [
            generate_random_text(rng, 60_000),
            "".join(rng.choices("aeinrst", k=5000)),
            "конец 🙂",
        ]
    )
    ids = coders[0].encode(pa.array([text]))
    assert ids.to_pylist() == [library.encode(text)] and coders[1].decode(
        ids
    ).to_pylist() == [text]


FRAGMENTS = [
    "<sep>",
    "<mask>",
    "<se",
    "e\u0323\u0302",
    "\u1100\u1161",
    "ｶﾞ",
    *"①②Aaﬁ½ßİ \t\u00a0\u0301\u200b\x00\x01",
]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.text() | st.lists(st.sampled_from(FRAGMENTS)).map("".join), max_size=5)
)
def test_normalisation_rules_and_user_defined_pieces_match_sentencepiece(
    extended, texts
):
    processor, encoder, decoder = extended
    expected = [processor.encode(text) for text in texts]
    ids = encoder.encode(pa.array([None, *texts], pa.string()))
    assert ids.to_pylist() == [None, *expected]
    assert decoder.decode(ids).to_pylist() == [None, *map(processor.decode, expected)]


def test_unigram_model_normalises_before_collapsing_whitespace(tmp_path):
    path = Path(
        write_unigram_model(
            tmp_path / "nfkc.model", {"▁": -1, "f": -2, "i": -2, "▁fi": -3, "<": -1}
        )
    )
    normaliser = SentencePieceNormalizer(
        rule_name="nmt_nfkc",
        add_dummy_prefix=True,
        escape_whitespaces=True,
        remove_extra_whitespaces=True,
    )
    path.write_bytes(
        path.read_bytes()
        + encode_piece_entry("<fi>", 0, USER_DEFINED)
        + normaliser.serialized_model_proto()
    )
    texts = ["\tﬁ \u00a0\nif<fi>ｆ\u3000", "\x01", "<<fi> fi>"]
    actual = Encoder(PieceModel.load(str(path))).encode(pa.array(texts)).to_pylist()
    assert actual == SentencePieceProcessor(model_file=str(path)).encode(texts)
    assert actual[:2] == [[4, 1, 3, 2, 6, 2], []]


def test_rejects_unsupported_models(tmp_path):
    with pytest.raises(ValueError, match="supported"):
        PieceModel.load(
            write_unigram_model(tmp_path / "custom.model", {"retired": 0}, UNUSED)
        )


def test_edge_case_texts_round_trip_exactly(spark, model, library):
    rows = collect_sorted_by_id(
        decode_pieces(encode_pieces(documents(spark, EDGE_CASE_TEXTS), model), model)
    )
    assert [row.decoded_text for row in rows] == EDGE_CASE_TEXTS
    assert [row.token_ids for row in rows] == [
        None,
        *library.encode(EDGE_CASE_TEXTS[1:]),
    ]
    assert [row.n_tokens for row in rows[:2]] == [0, 0]


def test_decodes_control_and_invalid_token_ids(spark, model, library):
    hello_ids = library.encode("Hello")
    id_lists = [[1, *hello_ids, 2], [3 + 0xC3], [-1, None, 99_999], [1], []]
    tokens_df = literal_frame(
        spark, enumerate(id_lists), {"doc_id": "bigint", "token_ids": "array<bigint>"}
    )
    assert [
        row.decoded_text
        for row in collect_sorted_by_id(decode_pieces(tokens_df, model))
    ] == ["Hello", "�", " ⁇ " * 3, "", ""]


def test_handles_empty_input_duplicate_rows_and_column_collisions(spark, model):
    docs = documents(spark, ["a"]).selectExpr(
        "*", "'old' AS token_ids", "'old' AS n_tokens"
    )
    assert encode_pieces(docs.limit(0), model).collect() == []
    assert [
        row.n_tokens for row in encode_pieces(docs.union(docs), model).collect()
    ] == [1, 1]


def test_sample_corpus_matches_sentencepiece(spark, data_root, library):
    sf_dir = data_root / "sf0.001"
    actual = {
        row.doc_id: (row.token_ids, row.round_trip)
        for row in document_pieces(spark, str(sf_dir)).collect()
    }
    assert actual == {
        doc["doc_id"]: (library.encode(doc["text"]), True)
        for doc in stored(sf_dir, "documents")
    }
