"""A SentencePiece model compiled to a weighted finite-state transducer from text to token ids.

Three transducers are lazily composed with each other and with the input:

- The normalizer rewrites characters, replaces spaces with the space marker, and prepends one.
- The lexicon is a trie with failure arcs. At each character it can emit any piece that ends there,
  or fall back to bytes for an out-of-vocabulary character. A model without byte fallback emits one
  unknown piece per run of such characters. A user-defined piece is the only arc over its span.
- The grammar assigns each piece a weight, given the previous piece.

Weights use the tropical semiring: they are summed along a path, and the shortest path is chosen.
In a unigram model, a piece's weight is its negated score. BPE scores only define merge priority,
so summing them would give a different segmentation than merging. However, a sequence of pieces is
a valid BPE segmentation if and only if every adjacent pair is, so the BPE grammar assigns infinite
weight to all other pairs.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyhouse.llm.arrays import RaggedArray, Spans, lengths_to_bounds
from tallyhouse.llm.piece_model import (
    BPE,
    BYTE,
    CONTROL,
    NORMAL,
    UNKNOWN,
    USER_DEFINED,
    PieceModel,
)
from tallyhouse.llm.piece_normalizer import SPACE_MARK, Normalizer, compile_alternation
from tallyhouse.llm.word_cache import WordCache

# Decoded text of the unknown piece, and the out-of-vocabulary penalty over the max piece weight.
_UNKNOWN_TEXT, _UNKNOWN_PENALTY = " ⁇ ", 10.0
_MAX_COMPILED_ARCS = 300_000


class PieceTransducer:
    """Encodes and decodes batches of text. `SPACE_MARK` is represented internally as a space."""

    def __init__(self, model: PieceModel) -> None:
        self._model = model
        self._spellings = pa.array(
            [_piece_to_bytes(text, kind) for text, _, kind in model.pieces]
        )
        self._texts = [text.replace(SPACE_MARK, " ") for text, _, _ in model.pieces] + [
            ""
        ]
        self._start = len(model.pieces)
        vocab = list(enumerate(model.pieces))
        self._ids = {
            self._texts[idx]: idx for idx, (_, _, kind) in vocab if kind == NORMAL
        }
        self._scores = {text: model.pieces[idx][1] for text, idx in self._ids.items()}
        self._bytes = {
            int(text[1:-1], 16): idx for idx, (text, _, kind) in vocab if kind == BYTE
        }
        self._unknown = [idx for idx, (_, _, kind) in vocab if kind == UNKNOWN]
        self._whole = {
            self._texts[idx]: [idx]
            for idx, (_, _, kind) in vocab
            if kind == USER_DEFINED
        }
        self._normalizer, self._any_whole = Normalizer(model), compile_alternation(
            self._whole
        )
        self._fallback_weight = _UNKNOWN_PENALTY - min(self._scores.values())
        self._prefixes = {
            text[:end] for text in self._ids for end in range(len(text) + 1)
        }
        self._spanned = _build_byte_pair_mask(self._ids)
        self._lexicon, self._grammar = _ArcCache(self._lexicon_arc), _ArcCache(
            self._grammar_arc
        )
        self._cache = WordCache(self._encode_words)

    def encode(self, texts: pa.Array) -> RaggedArray:
        """Encode each text to token ids."""
        normalized = RaggedArray.of(
            pa.array(map(self._normalizer, texts.to_pylist()), pa.string())
        )
        # All paths converge where no piece spans a byte pair, so each segment is searched separately.
        split_mask = np.zeros(len(normalized.values), bool)
        split_mask[1:] = ~self._spanned.take(_byte_pairs(normalized.values))
        for start, end in self._whole_pieces(normalized):
            split_mask[start : end + 1] = True
            split_mask[start + 1 : end] = False
        ids = self._cache.encode(
            normalized, Spans.runs(normalized, np.ones_like(split_mask), split_mask)
        )
        if self._bytes:
            return ids
        keep_mask = ~np.isin(ids.values, self._unknown)
        keep_mask[Spans.runs(ids, ~keep_mask).starts] = True
        return ids.keep(keep_mask)

    def decode(self, ids: pa.Array) -> list[str]:
        """Decode each list of token ids to text."""
        flat_ids = ids.flatten()
        in_vocab = pc.and_(
            pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(self._spellings))
        )
        piece_bytes = RaggedArray.of(
            self._spellings.take(pc.if_else(in_vocab, flat_ids, None))
        )
        data = piece_bytes.values.tobytes()
        bounds = piece_bytes.bounds[
            lengths_to_bounds(pc.list_value_length(ids).fill_null(0).to_numpy())
        ]
        texts = (
            data[start:end].decode(errors="replace") for start, end in pairwise(bounds)
        )
        return [text.removeprefix(" " * self._model.adds_prefix) for text in texts]

    def _whole_pieces(self, texts: RaggedArray) -> Iterator[tuple[int, int]]:
        """Yield the (start, end) byte offsets of user-defined pieces."""
        if self._any_whole:
            data = texts.values.tobytes()
            for start, end in pairwise(texts.bounds.tolist()):
                yield from (
                    match.span() for match in self._any_whole.finditer(data, start, end)
                )

    def _encode_words(self, words: list[str]) -> RaggedArray:
        ids, bounds = [], [0]
        for word in words:
            ids += self._whole.get(word) or self._shortest_path(word)
            bounds.append(len(ids))
        return RaggedArray(np.array(ids, np.int32), np.array(bounds))

    def _shortest_path(self, word: str) -> list[int]:
        """Return the token ids along the minimum-weight path for a word (Viterbi search).

        One state per position is enough: a unigram grammar ignores the previous piece, and under a
        BPE grammar only one finite-weight path reaches each position.
        """
        lexicon = self._lexicon
        grammar = self._grammar
        num_states = len(self._texts)
        is_bpe = self._model.model_type == BPE
        node = ""
        distances = [0.0]
        states = [self._start]
        backpointers = [None]
        for char in word:
            node, arcs = lexicon[node + char]
            min_distance = math.inf
            for arc in arcs:
                length, piece_id, _ = arc
                distance = (
                    distances[-length]
                    + grammar[states[-length] * num_states + piece_id]
                )
                if distance < min_distance:
                    min_distance, best_arc = distance, arc
                    if is_bpe:
                        break
            distances.append(min_distance)
            states.append(best_arc[1])
            backpointers.append(best_arc)

        ids, position = [], len(word)
        while position:
            length, _, reversed_ids = backpointers[position]
            ids += reversed_ids
            position -= length
        return ids[::-1]

    def _lexicon_arc(self, text: str) -> tuple[str, tuple]:
        """Given a trie prefix plus one character, return the next node and the pieces ending there.

        Each piece is a tuple of (length, grammar state, output ids in reverse order).
        """
        suffixes = [text[start:] for start in range(len(text) + 1)]
        arcs = [
            (len(suffix), self._ids[suffix], (self._ids[suffix],))
            for suffix in suffixes
            if suffix in self._ids
        ]
        if text[-1] not in self._ids:
            byte_ids = [
                self._bytes[byte] for byte in text[-1].encode()[::-1] if self._bytes
            ]
            arcs.append((1, self._start, byte_ids or self._unknown))
        return next(suffix for suffix in suffixes if suffix in self._prefixes), tuple(
            arcs
        )

    def _grammar_arc(self, pair_key: int) -> float:
        prev_piece, piece = (
            self._texts[idx] for idx in divmod(pair_key, len(self._texts))
        )
        if not piece:
            return self._fallback_weight
        if self._model.model_type != BPE:
            return -self._scores[piece]
        expected_pieces = [prev_piece, piece] if prev_piece else [piece]
        return 1.0 if self._merged(prev_piece + piece) == expected_pieces else math.inf

    def _merged(self, text: str) -> list[str]:
        """Apply BPE merges to the text of a piece pair, highest score first and leftmost on ties."""
        parts = list(text)
        while len(parts) > 1:
            scores = [
                self._scores.get(left + right, -math.inf)
                for left, right in pairwise(parts)
            ]
            if (best_score := max(scores)) == -math.inf:
                break
            idx = scores.index(best_score)
            parts[idx : idx + 2] = [parts[idx] + parts[idx + 1]]
        return parts


class _ArcCache(dict):
    """A cache of transducer arcs, compiled on first access and cleared when full."""

    def __init__(self, compile_arc: Callable[[Any], Any]) -> None:
        self._compile_arc = compile_arc

    def __missing__(self, key: Any) -> Any:
        if len(self) >= _MAX_COMPILED_ARCS:
            self.clear()
        self[key] = arc = self._compile_arc(key)
        return arc


def _byte_pairs(data: np.ndarray) -> np.ndarray:
    return data[:-1].astype(np.uint16) << 8 | data[1:]


def _build_byte_pair_mask(pieces: Iterable[str]) -> np.ndarray:
    """Build a mask of the byte pairs that can occur within a piece or a UTF-8 character."""
    mask = np.arange(1 << 16) & 0xC0 == 0x80
    # 0xFF never occurs in UTF-8, so pairs that include this separator are harmless.
    mask[
        _byte_pairs(np.frombuffer(b"\xff".join(map(str.encode, pieces)), np.uint8))
    ] = True
    return mask


def _piece_to_bytes(text: str, kind: int) -> bytes:
    if kind == BYTE:
        return bytes([int(text[1:-1], 16)])
    decoded = {UNKNOWN: _UNKNOWN_TEXT, CONTROL: ""}.get(
        kind, text.replace(SPACE_MARK, " ")
    )
    return decoded.encode()
