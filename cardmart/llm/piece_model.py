"""Load the pieces, scores and normalisation settings from a SentencePiece model file."""

import os
import struct
from collections import defaultdict
from dataclasses import dataclass
from io import BytesIO
from pathlib import Path

DEFAULT_MODEL = "piece_bpe_32k.model"

# The symbol SentencePiece uses to escape a space.
SPACE_MARK = "▁"

# Piece type and model type enum values from the SentencePiece protobuf schema.
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = range(1, 7)
UNIGRAM, BPE = 1, 2


def tokenizer_file(path: str | None, default_name: str) -> Path:
    """Return `path` if given, otherwise the path to `default_name` under `TOKENIZER_DIR`."""
    if not path and "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"give the tokenizer's path, or set TOKENIZER_DIR to the folder of {default_name}"
        )
    return Path(path or Path(os.environ["TOKENIZER_DIR"], default_name))


@dataclass(frozen=True)
class PieceModel:
    """A SentencePiece vocabulary and its settings. A piece's ID is its index, and spaces are stored unescaped."""

    pieces: list[str]
    scores: list[float]
    kinds: list[int]
    is_bpe: bool = False
    adds_prefix: bool = True
    squeezes_spaces: bool = False
    unknown_text: str = " ⁇ "
    compiled_rules: bytes = b""

    @classmethod
    def load(cls, path: str | None = None) -> "PieceModel":
        """Load a `.model` file, by default from `TOKENIZER_DIR`. The file is not needed on the executors.

        Supports unigram and BPE models, including normalisation rules and user-defined pieces. Raises `ValueError`
        for models with end-of-word markers, unused pieces or denormalisation rules.
        """
        model = _parse_message(tokenizer_file(path, DEFAULT_MODEL).read_bytes())
        entries = [_parse_message(entry) for entry in model[1]]
        trainer, normaliser, denormaliser = (
            _parse_message(b"".join(model[field])) for field in (2, 3, 5)
        )
        kinds = [_last(entry[3], NORMAL) for entry in entries]
        model_type = _last(trainer[3], UNIGRAM)
        whitespace_as_suffix = any(trainer[24])
        if (
            model_type not in (UNIGRAM, BPE)
            or whitespace_as_suffix
            or UNUSED in kinds
            or any(denormaliser[2])
        ):
            raise ValueError("this kind of SentencePiece model is not supported")
        return cls(
            pieces=[
                entry[1][-1].decode().replace(SPACE_MARK, " ") for entry in entries
            ],
            scores=[
                struct.unpack("<f", _last(entry[2], bytes(4)))[0] for entry in entries
            ],
            kinds=kinds,
            is_bpe=model_type == BPE,
            adds_prefix=bool(_last(normaliser[3], True)),
            squeezes_spaces=bool(_last(normaliser[4], True)),
            unknown_text=_last(trainer[44], cls.unknown_text.encode()).decode(),
            compiled_rules=_last(normaliser[2], b""),
        )

    def ids_of(self, kind: int) -> dict[str, int]:
        return {
            piece: index
            for index, piece in enumerate(self.pieces)
            if self.kinds[index] == kind
        }

    def symbols(self) -> list[str]:
        """Return the user-defined pieces, longest first. They are never normalised, split or merged."""
        return sorted(self.ids_of(USER_DEFINED), key=len, reverse=True)

    def surfaces(self) -> list[bytes]:
        """Return the decoded bytes (surface form) of each piece, indexed by ID."""

        def decode_piece(piece: str, kind: int) -> bytes:
            if kind == BYTE:
                return bytes.fromhex(piece[3:5])
            return {UNKNOWN: self.unknown_text, CONTROL: ""}.get(kind, piece).encode()

        return list(map(decode_piece, self.pieces, self.kinds))


def _last(values: list, default):
    return values[-1] if values else default


def _parse_message(data: bytes) -> dict[int, list]:
    """Parse a protobuf message into value lists keyed by field number: integers for varints, otherwise raw bytes."""
    stream, fields = BytesIO(data), defaultdict(list)
    while stream.tell() < len(data):
        field_number, wire_type = divmod(_read_varint(stream), 8)
        if wire_type == 0:
            fields[field_number].append(_read_varint(stream))
        else:
            fields[field_number].append(
                stream.read({1: 8, 5: 4}.get(wire_type) or _read_varint(stream))
            )
    return fields


def _read_varint(stream: BytesIO) -> int:
    byte = stream.read(1)[0]
    return byte if byte < 128 else byte - 128 + (_read_varint(stream) << 7)
