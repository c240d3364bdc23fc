"""SentencePiece encoding and decoding.

An Aho-Corasick automaton built from the vocabulary scans each text once. At each position, its output links list the
pieces that end there, and each match updates the best segmentation score up to that position: a single-pass Viterbi.
"""

import re
import sys
from collections import deque
from collections.abc import Mapping
from functools import cache, cached_property, lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cardmart.llm.batches import (
    batch_udf,
    strings_to_buffers,
    lengths_to_offsets,
    buffers_to_strings,
    to_struct_array,
    sum_segments,
)
from cardmart.llm.columns import with_struct_fields
from cardmart.llm.corpus import read_table
from cardmart.llm.pair_memo import PairCache
from cardmart.llm.piece_model import (
    BYTE,
    CONTROL,
    NORMAL,
    SPACE_MARK,
    UNKNOWN,
    USER_DEFINED,
    PieceModel,
)
from cardmart.llm.piece_rules import NormalisationRules
from cardmart.llm.stretches import adjacent_bytes, convert_segments_batched

# Subtracted from the lowest piece score to score an out-of-vocabulary character.
UNKNOWN_PENALTY = 10.0

# Maximum entries in each per-task cache (segmented words and adjacent-piece checks).
_CACHE_SIZE = 1 << 17
_IDS_PER_SLICE = 1 << 19
_NEG_INF = float("-inf")

# Longer strings are too rare to justify the overhead of array operations at each additional position.
_MAX_VECTORISED_CHARS = 48


def document_pieces(spark: SparkSession, location: str) -> DataFrame:
    """Return each document's token IDs, token count, and whether the IDs decode back to the original text."""
    docs = read_table(spark, location, "documents").select("doc_id", "text")
    return encode_pieces(docs, PieceModel.load()).drop("text")


def encode_pieces(
    docs: DataFrame, model: PieceModel, text_column: str = "text"
) -> DataFrame:
    """Add the SentencePiece `token_ids`, `n_tokens`, and `round_trip` (whether the IDs decode back to the text).

    A null text gets null IDs and an empty text gets an empty array; both have 0 tokens. Out-of-vocabulary characters
    fall back to UTF-8 bytes if the model has byte pieces, and to the unknown ID otherwise. Score ties are broken in
    favour of the longer last piece. Identical texts get identical IDs. If the model normalises a text, decoding
    returns the normalised form.
    """
    encoder, decoder = Encoder(model), Decoder(model)

    def encode_and_verify(texts: pa.Array) -> pa.StructArray:
        ids = encoder.encode(texts)
        return to_struct_array(
            token_ids=ids,
            n_tokens=pc.list_value_length(ids).fill_null(0).cast(pa.int64()),
            round_trip=pc.equal(decoder.decode(ids), texts).fill_null(True),
        )

    encode_udf = batch_udf(
        encode_and_verify, "token_ids array<int>, n_tokens bigint, round_trip boolean"
    )
    return with_struct_fields(docs, encode_udf(col(text_column).cast("string")))


def decode_pieces(
    df: DataFrame, model: PieceModel, ids_column: str = "token_ids"
) -> DataFrame:
    """Add `decoded_text`, which is null where the ID array is null.

    Control IDs are dropped, null or out-of-vocabulary IDs decode as unknown, and invalid UTF-8 bytes become
    U+FFFD. As in SentencePiece, a `▁` in the original text decodes to a space.
    """
    decode_udf = batch_udf(Decoder(model).decode, "string", _IDS_PER_SLICE)
    return df.withColumn("decoded_text", decode_udf(col(ids_column)))


class PieceAutomaton:
    """An Aho-Corasick automaton over the vocabulary. State 0 is the root.

    `piece[state]` is the ID of the piece that a state matches, or -1. `fail[state]` is the failure link to its longest
    proper suffix, and `output[state]` is the output link to its longest proper suffix that is a piece, or 0.
    """

    def __init__(self, ids: Mapping[str, int]):
        self.moves: list[dict[str, int]] = [{}]
        self.piece = [-1]
        for text, piece_id in ids.items():
            state = 0
            for char in text:
                state = self.moves[state].setdefault(char, len(self.moves))
                if state == len(self.moves):
                    self.moves.append({})
                    self.piece.append(-1)
            self.piece[state] = piece_id

        self.fail, self.output = [0] * len(self.moves), [0] * len(self.moves)
        queue = deque(self.moves[0].values())
        while queue:
            parent = queue.popleft()
            for char, state in self.moves[parent].items():
                suffix = self.fail[state] = self.step(self.fail[parent], char)
                self.output[state] = (
                    suffix if self.piece[suffix] >= 0 else self.output[suffix]
                )
                queue.append(state)

    def step(self, state: int, char: str) -> int:
        while state and char not in self.moves[state]:
            state = self.fail[state]
        return self.moves[state].get(char, 0)


class Segmenter:
    """Finds the highest-scoring segmentation of a string into a model's pieces.

    BPE scores are merge priorities rather than probabilities, so for BPE models a piece is accepted only if no merge
    would cross its boundary with the previous piece. The only remaining path is the one that BPE merging produces
    (Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023).
    """

    def __init__(self, model: PieceModel):
        self.model = model
        self.ids = model.ids_of(NORMAL)
        self.automaton = PieceAutomaton(self.ids)
        self.lengths = list(map(len, model.pieces))
        self.unknown_id = model.kinds.index(UNKNOWN)
        self.unknown_score = (
            min((model.scores[index] for index in self.ids.values()), default=0)
            - UNKNOWN_PENALTY
        )
        self.byte_ids = list(model.ids_of(BYTE).values())
        self.may_follow = (
            lru_cache(_CACHE_SIZE)(MergeOrder(model).keeps_apart)
            if model.is_bpe
            else None
        )
        self.symbol_ids = model.ids_of(USER_DEFINED)
        self.symbols = re.compile(f"({'|'.join(map(re.escape, model.symbols()))})")

    def segment(self, text: str) -> list[int]:
        """Return token IDs, splitting on user-defined pieces (leftmost-longest) and running Viterbi between them."""
        ids = []
        for part in self.symbols.split(text) if self.symbol_ids else [text]:
            ids += (
                [self.symbol_ids[part]]
                if part in self.symbol_ids
                else self._best_path(part)
            )
        return ids

    def _best_path(self, text: str) -> list[int]:
        step = self.automaton.step
        piece_at = self.automaton.piece
        output = self.automaton.output
        lengths = self.lengths
        scores = self.model.scores
        may_follow = self.may_follow
        # Per position: the best path score and the last piece on that path (-1 for an unknown character).
        best_scores, last_pieces = [0.0], [-1]
        state = 0
        for char in text:
            state = step(state, char)
            best_score, best_piece = _NEG_INF, -1
            match = state if piece_at[state] >= 0 else output[state]
            while match:
                piece = piece_at[match]
                start = -lengths[piece]
                score = best_scores[start] + scores[piece]
                if score > best_score and (
                    not may_follow or may_follow(last_pieces[start], piece)
                ):
                    best_score, best_piece = score, piece
                    if may_follow:
                        break  # BPE allows only one valid piece per position.
                match = output[match]
            is_unknown = best_piece < 0 if may_follow else char not in self.ids
            if is_unknown and best_scores[-1] + self.unknown_score > best_score:
                best_score = best_scores[-1] + self.unknown_score
                best_piece = -1
            best_scores.append(best_score)
            last_pieces.append(best_piece)
        return self._trace_back(text, last_pieces)

    def _trace_back(self, text: str, last_pieces: list[int]) -> list[int]:
        ids, end = [], len(text)
        while end:
            if last_pieces[end] >= 0:
                ids.append(last_pieces[end])
                end -= self.lengths[last_pieces[end]]
                continue
            end -= 1
            if self.byte_ids:
                ids.extend(self.byte_ids[byte] for byte in reversed(text[end].encode()))
            elif ids[-1:] != [self.unknown_id]:
                ids.append(self.unknown_id)
        return ids[::-1]


class VectorisedSegmenter:
    """Segments a batch of strings one position at a time, with the same results as `Segmenter`.

    The rare strings that are long, or contain a user-defined piece or an out-of-vocabulary character, fall back to
    the scalar segmenter.
    """

    def __init__(self, segmenter: Segmenter):
        automaton = segmenter.automaton
        self.symbols = segmenter.symbols if segmenter.symbol_ids else None
        self.alone = lru_cache(_CACHE_SIZE)(
            lambda text: np.array(segmenter.segment(text), np.int32).tobytes()
        )
        self.step = PairCache(
            lambda state, code_point: automaton.step(state, chr(code_point))
        )
        self.may_follow = segmenter.may_follow and PairCache(
            segmenter.may_follow.__wrapped__
        )
        self.piece_at = np.array(automaton.piece)
        self.output = np.array(automaton.output)
        self.lengths = np.array(segmenter.lengths)
        self.scores = np.array(segmenter.model.scores)
        self.is_piece = np.zeros(sys.maxunicode + 1, bool)
        self.is_piece[[ord(piece) for piece in segmenter.ids if len(piece) == 1]] = True

    def segment(self, texts: pa.Array) -> pa.Array:
        """Return each string's token IDs, packed as 32-bit integers."""
        code_points = np.frombuffer(
            strings_to_buffers(texts)[0].tobytes().decode().encode("utf-32-le"), "<i4"
        )
        text_lengths = pc.utf8_length(texts).to_numpy()
        offsets = lengths_to_offsets(text_lengths)
        needs_fallback = (text_lengths > _MAX_VECTORISED_CHARS) | (
            sum_segments(self.is_piece[code_points], offsets) < text_lengths
        )
        if self.symbols:
            needs_fallback |= np.array(
                [bool(self.symbols.search(text)) for text in texts.to_pylist()], bool
            )

        # Prepend a sentinel position to each string as the start of its paths.
        code_points = np.insert(code_points, offsets[:-1], 0)
        padded_offsets = lengths_to_offsets(text_lengths + 1)
        starts = padded_offsets[:-1][~needs_fallback]
        ends = padded_offsets[1:][~needs_fallback] - 1
        last_pieces = self._last_pieces(code_points, starts, ends)
        on_path = np.zeros(len(code_points), bool)
        while len(ends := ends[last_pieces[ends] >= 0]):
            on_path[ends] = True
            ends = ends - self.lengths[last_pieces[ends]]
        packed_ids = buffers_to_strings(
            last_pieces[on_path].view(np.uint8),
            4 * lengths_to_offsets(sum_segments(on_path, padded_offsets)),
            pa.binary(),
        )
        fallback_ids = pa.array(
            map(self.alone, texts.filter(needs_fallback).to_pylist()), pa.binary()
        )
        return pc.replace_with_mask(packed_ids, needs_fallback, fallback_ids)

    def _last_pieces(
        self, code_points: np.ndarray, positions: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Return the last piece of the best path at each index from `positions` up to `ends`, and -1 elsewhere."""
        best_scores = np.full(len(code_points), _NEG_INF)
        last_pieces = np.full(len(code_points), -1, np.int32)
        best_scores[positions] = 0
        states = np.zeros(len(positions), np.int32)
        while (is_active := positions < ends).any():
            positions = positions[is_active] + 1
            ends = ends[is_active]
            states = self.step(states[is_active], code_points[positions])
            match_ends = positions
            matches = np.where(self.piece_at[states] >= 0, states, self.output[states])
            while len(match_ends):
                pieces = self.piece_at[matches]
                starts = match_ends - self.lengths[pieces]
                scores = best_scores[starts] + self.scores[pieces]
                is_better = scores > best_scores[match_ends]
                matches = self.output[matches]
                if self.may_follow:
                    is_better &= self.may_follow(last_pieces[starts], pieces) > 0
                    matches[is_better] = (
                        0  # BPE allows only one valid piece per position.
                    )
                (
                    best_scores[match_ends[is_better]],
                    last_pieces[match_ends[is_better]],
                ) = (scores[is_better], pieces[is_better])
                match_ends = match_ends[matches > 0]
                matches = matches[matches > 0]
        return last_pieces


class MergeOrder:
    """Determines which BPE pieces can be adjacent. The highest-scoring pair merges first, the leftmost on a tie."""

    def __init__(self, model: PieceModel):
        self.pieces = model.pieces
        self.scores = {
            piece: model.scores[index] for piece, index in model.ids_of(NORMAL).items()
        }
        self.stages = cache(self._stages)

    def keeps_apart(self, previous_id: int, piece_id: int) -> bool:
        """Return whether both pieces form before any merge crosses their boundary. `previous_id` is -1 if absent."""
        left = self.stages(previous_id)
        right = self.stages(piece_id)
        if not right:
            return False
        left_index = right_index = 0
        while True:
            (_, tail, left_score), (head, _, right_score) = (
                left[left_index],
                right[right_index],
            )
            boundary_score = self.scores.get(tail + head, _NEG_INF)
            if boundary_score > left_score and boundary_score >= right_score:
                return False
            if left_score < right_score:
                right_index += 1
            elif left_score > _NEG_INF:
                left_index += 1
            else:
                return True

    def _stages(self, piece_id: int) -> list[tuple[str, str, float]]:
        """Return (first part, last part, next merge score) per merge stage, or an empty list for an unreachable piece."""
        # SPACE_MARK is the sentinel for "no piece": no piece contains it, so it never merges.
        parts = list(self.pieces[piece_id]) if piece_id >= 0 else [SPACE_MARK]
        stages = []
        while len(parts) > 1:
            scores = [
                self.scores.get(left + right, _NEG_INF)
                for left, right in pairwise(parts)
            ]
            merge_index = scores.index(max(scores))
            if scores[merge_index] == _NEG_INF:
                return []
            stages.append((parts[0], parts[-1], scores[merge_index]))
            parts[merge_index : merge_index + 2] = [
                parts[merge_index] + parts[merge_index + 1]
            ]
        return [*stages, (parts[0], parts[0], _NEG_INF)]


class Encoder:
    """Encodes batches of texts, splitting at boundaries no piece can span and tokenising each distinct segment once."""

    def __init__(self, model: PieceModel):
        self.model = model
        self.rules = (
            NormalisationRules(model.compiled_rules, model.symbols())
            if model.compiled_rules
            else None
        )
        self.adjacent = adjacent_bytes([*model.ids_of(NORMAL), *model.symbols()])
        # Without byte fallback, a run of unknown characters maps to a single ID, so it must not be split.
        if BYTE not in model.kinds:
            self.adjacent[:, np.arange(256) != ord(" ")] = True

    @cached_property
    def _segmenter(self) -> VectorisedSegmenter:
        return VectorisedSegmenter(Segmenter(self.model))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        id_bytes, offsets = convert_segments_batched(
            self._normalise(texts), self.adjacent, self._segmenter.segment
        )
        return pa.ListArray.from_arrays(
            (offsets // 4).astype(np.int32),
            id_bytes.view(np.int32),
            mask=texts.is_null(),
        )

    def _normalise(self, texts: pa.Array) -> pa.Array:
        raw_texts = texts.cast(pa.string())
        texts = self.rules.apply(raw_texts) if self.rules else raw_texts
        if self.model.squeezes_spaces:
            texts = pc.replace_substring_regex(pc.ascii_trim(texts, " "), " +", " ")
        if self.model.adds_prefix:
            # A text emptied by normalisation still gets the prefix space, unless trailing spaces are trimmed.
            is_empty = pc.equal(texts if self.model.squeezes_spaces else raw_texts, "")
            texts = pc.if_else(
                is_empty, texts, pc.binary_replace_slice(texts, 0, 0, " ")
            )
        return pc.replace_substring(texts, SPACE_MARK, " ")


class Decoder:
    """Decodes batches of token ID lists."""

    def __init__(self, model: PieceModel):
        surfaces = model.surfaces()
        strip_prefix = [
            model.adds_prefix and kind in (NORMAL, USER_DEFINED) for kind in model.kinds
        ]
        initial_surfaces = [
            surface.removeprefix(b" ") if strip else surface
            for surface, strip in zip(surfaces, strip_prefix)
        ]
        # A text's first piece is looked up in the second half, which omits the prefix space added during encoding.
        self.surfaces = pa.array(surfaces + initial_surfaces, pa.binary())
        self.is_visible = np.array(model.kinds) != CONTROL
        self.unknown_id = model.kinds.index(UNKNOWN)

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        vocab_size = len(self.is_visible)
        offsets = np.concatenate(
            [[0], np.cumsum(pc.list_value_length(id_lists).fill_null(0).to_numpy())]
        )
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        ids = np.where((0 <= ids) & (ids < vocab_size), ids, self.unknown_id)
        visible_positions = np.append(np.flatnonzero(self.is_visible[ids]), len(ids))
        first_positions = visible_positions[
            np.searchsorted(visible_positions, offsets[:-1])
        ]
        ids[first_positions[first_positions < offsets[1:]]] += vocab_size
        data, byte_offsets = strings_to_buffers(self.surfaces.take(ids))
        utf8_texts = buffers_to_strings(
            data, byte_offsets[offsets], pa.binary()
        ).to_pylist()
        is_null = id_lists.is_null().to_numpy(zero_copy_only=False)
        return pa.array(
            [text.decode(errors="replace") for text in utf8_texts],
            pa.string(),
            mask=is_null,
        )
