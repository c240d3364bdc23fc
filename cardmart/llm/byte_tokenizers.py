"""Tokenizers whose tokens map to byte sequences, loaded once on the driver and serialized to executors."""

import json
import re
from collections.abc import Callable
from dataclasses import dataclass
from itertools import chain
from typing import Protocol

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from cardmart.llm.batches import lengths_to_offsets
from cardmart.llm.piece_model import BYTE, DEFAULT_MODEL, PieceModel, tokenizer_file

DEFAULT_BYTE_LEVEL = "byte_bpe_50k.json"

# Encodes space-prefixed texts as lists of token ids, without special tokens.
Encoder = Callable[[list[str]], pa.ListArray]


class ByteTokenizer(Protocol):
    """`token_bytes` maps token ids to bytes. If `splits_at_words` is true, text can be encoded word by word."""

    token_bytes: list[bytes]
    splits_at_words: bool

    def encoder(self) -> Encoder: ...


@dataclass(frozen=True)
class ByteLevelTokenizer:
    """A byte-level BPE tokenizer in the JSON format of the `tokenizers` library."""

    definition: str
    token_bytes: list[bytes]
    splits_at_words: bool

    @classmethod
    def load(cls, path: str | None = None) -> "ByteLevelTokenizer":
        """Load a tokenizer file, by default from `TOKENIZER_DIR`."""
        config = json.loads(tokenizer_file(path, DEFAULT_BYTE_LEVEL).read_text("utf-8"))
        if (config["decoder"] or {}).get("type") != "ByteLevel":
            raise ValueError("this is not a byte-level tokenizer")
        alphabet = _byte_alphabet()
        added_tokens = config["added_tokens"]
        pre_tokenizer = config["pre_tokenizer"] or {}
        bytes_by_id = {token["id"]: token["content"].encode() for token in added_tokens}
        for token_text, token_id in config["model"]["vocab"].items():
            if token_id not in bytes_by_id:
                bytes_by_id[token_id] = bytes(alphabet[char] for char in token_text)
        is_plain_bpe = not config["normalizer"] and all(
            token["special"] for token in added_tokens
        )
        return cls(
            json.dumps(config | {"truncation": None, "padding": None}),
            [
                bytes_by_id.get(token_id, b"")
                for token_id in range(max(bytes_by_id) + 1)
            ],
            is_plain_bpe
            and pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer.get("use_regex", True),
        )

    def encoder(self) -> Encoder:
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.encode_special_tokens = True

        def encode(texts: list[str]) -> pa.ListArray:
            # Pass the texts as pre-tokenized input to encode each one independently in a single call.
            encoded = tokenizer.encode(
                texts, is_pretokenized=True, add_special_tokens=False
            )
            return _to_list_array(
                encoded.ids, np.bincount(encoded.word_ids, minlength=len(texts))
            )

        return encode


@dataclass(frozen=True)
class PieceTokenizer:
    """A SentencePiece tokenizer. If the model adds a dummy prefix, it replaces the text's leading space."""

    model: bytes
    adds_space: bool
    token_bytes: list[bytes]
    splits_at_words: bool

    @classmethod
    def load(cls, path: str | None = None) -> "PieceTokenizer":
        """Load a model file, by default from `TOKENIZER_DIR`."""
        model_path = tokenizer_file(path, DEFAULT_MODEL)
        model = PieceModel.load(str(model_path))
        pieces = zip(model.pieces, model.kinds)
        token_bytes = [
            bytes.fromhex(piece[3:5]) if kind == BYTE else piece.encode()
            for piece, kind in pieces
        ]
        is_plain_bpe = (
            model.is_bpe and not model.squeezes_spaces and not model.compiled_rules
        )
        spans_words = any(re.search("[^ ] ", piece) for piece in model.pieces)
        return cls(
            model_path.read_bytes(),
            model.adds_prefix,
            token_bytes,
            is_plain_bpe and not spans_words,
        )

    def encoder(self) -> Encoder:
        processor = SentencePieceProcessor(model_proto=self.model)

        def encode(texts: list[str]) -> pa.ListArray:
            encoded = processor.encode(
                [text[self.adds_space :] for text in texts], num_threads=1
            )
            return _to_list_array(
                list(chain.from_iterable(encoded)), list(map(len, encoded))
            )

        return encode


def _to_list_array(ids: list[int], lengths) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        lengths_to_offsets(lengths).astype(np.int32), pa.array(ids, pa.int32())
    )


def _byte_alphabet() -> dict[str, int]:
    """Map vocabulary characters to bytes. Visible Latin-1 bytes keep their code points; the rest use 256 and up."""
    remapped = [
        byte for byte in range(256) if not chr(byte).isprintable() or byte == 0x20
    ]
    return {
        chr(256 + remapped.index(byte) if byte in remapped else byte): byte
        for byte in range(256)
    }
