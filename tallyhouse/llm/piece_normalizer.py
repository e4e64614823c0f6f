"""Text normalization, the first stage of the SentencePiece transducer."""

from __future__ import annotations

import re
from collections.abc import Iterable

import numpy as np

from tallyhouse.llm.piece_model import USER_DEFINED, PieceModel

SPACE_MARK = "▁"
_REPEATED_SPACES_PATTERN = re.compile("  +")


class Normalizer:
    """Applies the model's character rules, then normalizes spaces. `SPACE_MARK` becomes a space.

    The normalizer is deterministic, so composing it with an input yields a single output.
    """

    def __init__(self, model: PieceModel) -> None:
        self._prefix = " " * model.adds_prefix
        self._collapses = model.collapses_spaces
        self._rules = (
            _CharacterMap(model.character_map) if model.character_map else None
        )
        self._spared = compile_alternation(
            text for text, _, kind in model.pieces if kind == USER_DEFINED
        )

    def __call__(self, text: str | None) -> str:
        if not text:
            return ""
        if self._rules:
            parts = (
                self._spared.split(text.encode()) if self._spared else [text.encode()]
            )
            parts[::2] = map(self._rules.rewrite, parts[::2])
            text = b"".join(parts).decode()
        if self._collapses:
            text = _REPEATED_SPACES_PATTERN.sub(" ", text.lstrip(" "))
        text = self._prefix + text.replace(SPACE_MARK, " ")
        return text.rstrip(" ") if self._collapses else text


def compile_alternation(literals: Iterable[str]) -> re.Pattern[bytes] | None:
    """Compile a regex that captures the longest matching literal. Return None for empty input."""
    longest_first = sorted(map(str.encode, literals), key=len, reverse=True)
    return (
        re.compile(b"(%s)" % b"|".join(map(re.escape, longest_first)))
        if longest_first
        else None
    )


class _CharacterMap:
    """Normalization rules (e.g. NFKC) as a byte automaton whose final states hold replacements.

    The serialized layout is the size of a double-array trie, its 32-bit units, then the
    replacement strings.
    """

    def __init__(self, charsmap: bytes) -> None:
        trie_end = 4 + int.from_bytes(charsmap[:4], "little")
        units = np.frombuffer(charsmap[4:trie_end], "<u4").astype(np.int64)
        # A state's outgoing arc for a byte is unit ``state ^ byte``, if its label equals the byte.
        self._labels = units & 0x800000FF
        self._is_final = (units & 0x100) > 0
        self._targets = np.arange(len(units)) ^ (units >> 10 << (units >> 6 & 8))
        self._output_starts = units & 0x7FFFFFFF
        self._outputs = charsmap[trie_end:]

    def rewrite(self, text: bytes) -> bytes:
        """Apply the rules using non-overlapping, leftmost-longest matching."""
        ends, offsets = self._longest_rules(text)
        starts = np.flatnonzero(ends)
        parts = []
        cursor = 0
        for start, end, offset in zip(
            starts.tolist(), ends[starts].tolist(), offsets[starts].tolist()
        ):
            if start >= cursor:
                parts += (
                    text[cursor:start],
                    self._outputs[offset : self._outputs.index(0, offset)],
                )
                cursor = end
        return b"".join([*parts, text[cursor:]])

    def _longest_rules(self, text: bytes) -> np.ndarray:
        """Find the longest matching rule at each byte position, vectorized over all positions.

        Return the match ends (0 for no match) and the offsets of their replacement strings.
        """
        # 0xFF never occurs in UTF-8, so it acts as a sentinel that ends every traversal.
        data = np.frombuffer(text + b"\xff", np.uint8)
        matches = np.zeros((2, len(text)), np.int64)
        starts = np.arange(len(text))
        states = self._targets[0]
        depth = 0
        while len(starts):
            next_bytes = data[starts + depth]
            arcs, depth = states ^ next_bytes, depth + 1
            has_arc = self._labels[arcs] == next_bytes
            starts, arcs = starts[has_arc], arcs[has_arc]
            states = self._targets[arcs]
            is_final = self._is_final[arcs]
            matches[:, starts[is_final]] = (
                starts[is_final] + depth,
                self._output_starts[states[is_final]],
            )
        return matches
