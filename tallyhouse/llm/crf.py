"""A linear-chain conditional random field that tags each token as inside or outside a span."""

from __future__ import annotations

import unicodedata
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import cycle, islice

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from tallyhouse.llm.arrays import (
    RaggedArray,
    Spans,
    lengths_to_bounds,
    combine_hashes,
    sigmoid,
    span_hashes,
)

# A word's features are the word itself and prefixes of these lengths, which related words share.
STEM_LENGTHS = (4, 5, 6, 7)
_HASH_BUCKETS = 1 << 19
_BIAS = _HASH_BUCKETS
_COUPLING = _HASH_BUCKETS + 1
_TOLERANCE = 1e-7
# Maps the code points of letters, marks and numbers to lowercase, and token separators to 0. The
# last entry covers all code points beyond the Basic Multilingual Plane.
_CASE_FOLD_TABLE = np.array(
    [
        ord(char.lower()[0]) if unicodedata.category(char)[0] in "LMN" else 0
        for char in map(chr, range(1 << 16))
    ],
    np.uint16,
)


@dataclass(frozen=True)
class Tokens:
    """A batch of tokenized texts, with ``spans`` given as code point offsets."""

    spans: Spans
    text_starts: np.ndarray
    # Each text's tokens as row indices into ``traits``, the word and stem hashes per distinct word.
    words: RaggedArray
    traits: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Tokens:
        """Tokenize texts into case-folded runs of letters and digits. Null texts have no tokens."""
        utf32 = RaggedArray.of(texts).values.tobytes().decode().encode("utf-32-le")
        bounds = lengths_to_bounds(pc.utf8_length(texts).fill_null(0).to_numpy())
        folded = RaggedArray(
            _CASE_FOLD_TABLE.take(np.frombuffer(utf32, "<u4"), mode="clip"), bounds
        )
        spans = Spans.runs(folded, folded.values > 0)
        word_ids, hashes = pd.factorize(spans.hashes(folded).values)

        word_to_token = np.empty(len(hashes), np.int64)
        word_to_token[word_ids] = np.arange(len(word_ids))
        starts = spans.starts[word_to_token]
        ends = spans.ends[word_to_token]
        stem_hashes = [
            combine_hashes(
                span_hashes(folded.values, starts, np.minimum(starts + length, ends)),
                length,
            )
            for length in STEM_LENGTHS
        ]
        feature_hashes = np.column_stack([hashes, *stem_hashes])
        return cls(
            spans, bounds[:-1], RaggedArray(word_ids, spans.bounds), feature_hashes
        )


@dataclass(frozen=True)
class ChainFeatures:
    """CRF input: the tokens' hashed feature indices and an adjacency mask."""

    words: np.ndarray
    # Per distinct word, the weight indices for its own token, the next token and the previous one.
    own: np.ndarray
    for_next: np.ndarray
    for_last: np.ndarray
    # Whether each token after the first belongs to the same text as the previous token.
    joined: np.ndarray

    @classmethod
    def of(cls, tokens: Tokens) -> ChainFeatures:
        hashes = (
            tokens.traits,
            combine_hashes(tokens.traits[:, 0], 1),
            combine_hashes(tokens.traits[:, 0], 2),
        )
        same_text = np.ones(len(tokens.words.values) + 1, bool)
        same_text[tokens.words.bounds] = False
        feature_indices = (
            (values % _HASH_BUCKETS).astype(np.int32) for values in hashes
        )
        return cls(tokens.words.values, *feature_indices, same_text[1:-1])


@dataclass(frozen=True)
class SpanTagger:
    """Scores a tag sequence by its inside tokens' features, plus a coupling for adjacent ones.

    With two tags, a bias and this coupling weight can express any transition matrix.
    """

    weights: np.ndarray

    def marginals(self, chain: ChainFeatures) -> np.ndarray:
        """Return each token's marginal probability of being inside a span, given its whole text."""
        return forward_backward(
            self._scores(chain), chain.joined, self.weights[_COUPLING]
        )[0]

    def gradient(self, chain: ChainFeatures, tags: np.ndarray) -> np.ndarray:
        """Compute the log-likelihood gradient: observed minus expected feature counts."""
        p_inside, p_pair = forward_backward(
            self._scores(chain), chain.joined, self.weights[_COUPLING]
        )
        errors = tags - p_inside
        vocab_size = len(chain.own)
        grad_own = np.repeat(
            np.bincount(chain.words, errors, vocab_size), chain.own.shape[1]
        )
        grad_next = np.bincount(chain.words[:-1], errors[1:] * chain.joined, vocab_size)
        grad_prev = np.bincount(chain.words[1:], errors[:-1] * chain.joined, vocab_size)
        indices = np.concatenate([chain.own.ravel(), chain.for_next, chain.for_last])
        gradient = np.zeros_like(self.weights)
        np.add.at(
            gradient,
            indices,
            np.concatenate([grad_own, grad_next, grad_prev], dtype=gradient.dtype),
        )
        gradient[_BIAS] = errors.sum()
        gradient[_COUPLING] = (tags[1:] & tags[:-1] & chain.joined).sum() - p_pair.sum()
        return gradient

    def _scores(self, chain: ChainFeatures) -> np.ndarray:
        weights = self.weights
        scores = (weights[chain.own].sum(axis=1) + weights[_BIAS])[chain.words]
        scores[1:] += weights[chain.for_next][chain.words[:-1]] * chain.joined
        scores[:-1] += weights[chain.for_last][chain.words[1:]] * chain.joined
        return scores


def forward_backward(
    scores: np.ndarray, same_text: np.ndarray, coupling: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the marginal probabilities that each token, and each adjacent pair, is in a span."""
    forward = _forward_messages(scores, same_text, coupling)
    backward = _forward_messages(scores[::-1].copy(), same_text[::-1].copy(), coupling)[
        ::-1
    ]
    p_inside = sigmoid(scores + forward + backward)
    return (
        p_inside,
        p_inside[1:] * sigmoid(scores + forward + coupling)[:-1] * same_text,
    )


def _forward_messages(
    scores: np.ndarray, same_text: np.ndarray, coupling: float
) -> np.ndarray:
    """Compute the contribution of all earlier tokens in the same text to each token's log odds.

    The recurrence is applied to all tokens at once, then repeated wherever the previous message
    changed. Changes decay along the chain, so it converges in few passes regardless of text length.
    """
    gain = np.expm1(coupling)
    messages = np.zeros_like(scores)
    messages[1:] = np.log1p(sigmoid(scores[:-1]) * gain) * same_text
    has_next = np.append(same_text, False)[: len(scores)]
    senders = np.flatnonzero((np.abs(messages) > _TOLERANCE) & has_next)
    while len(senders):
        new_messages = np.log1p(sigmoid(scores[senders] + messages[senders]) * gain)
        receivers = senders + 1
        changed = np.abs(new_messages - messages[receivers]) > _TOLERANCE
        messages[receivers] = new_messages
        senders = receivers[changed & has_next[receivers]]
    return messages


def fit_tagger(
    batches: Sequence[tuple[Tokens, np.ndarray]],
    steps: int = 100,
    learning_rate: float = 0.6,
) -> SpanTagger:
    """Maximize the likelihood of the per-token tags with AdaGrad, using one batch per step."""
    train_batches = [
        (ChainFeatures.of(tokens), tags) for tokens, tags in batches if len(tags)
    ]
    num_inside = sum(int(tags.sum()) for _, tags in train_batches)
    tagger = SpanTagger(np.zeros(_HASH_BUCKETS + 2, np.float32))
    if not num_inside:
        tagger.weights[_BIAS] = -60
        return tagger
    tagger.weights[_BIAS] = np.log(
        num_inside / sum(len(tags) for _, tags in train_batches)
    )
    squared_grad_sum = np.ones_like(tagger.weights)
    for chain, tags in islice(cycle(train_batches), max(steps, 2 * len(train_batches))):
        gradient = tagger.gradient(chain, tags)
        squared_grad_sum += gradient**2
        tagger.weights[:] += learning_rate * gradient / np.sqrt(squared_grad_sum)
    return tagger
