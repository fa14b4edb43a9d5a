"""Sparse feature hashing of byte n-grams, and a linear support vector machine trained on those features."""

from collections.abc import Sequence

import numpy as np

SparseVector = tuple[np.ndarray, np.ndarray]

_FEATURE_BITS = 16
NUM_FEATURES = 2**_FEATURE_BITS

_MAX_NGRAM_LENGTH = 4
_PIECE_BYTES = 2**16
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_NON_LETTERS_TO_SPACE = bytes(
    byte if byte > 127 or chr(byte).isalpha() else ord(" ") for byte in range(256)
)

_COST = 2.0
_EPOCHS = 12
_TOLERANCE = 0.05


def ngram_vector(text: str) -> SparseVector:
    """Return a unit vector as (indices, values), using the square roots of the relative 1- to 4-gram frequencies.

    Case is ignored, and non-letter ASCII characters are treated as word separators.
    """
    padded = np.frombuffer(
        f" {text} ".lower().encode().translate(_NON_LETTERS_TO_SPACE), np.uint8
    )
    is_letter = padded != ord(" ")
    text_bytes = padded[np.append(True, is_letter[1:] | is_letter[:-1])]
    # Sort-based counting is fastest for short texts. Long texts are counted chunk by chunk into a dense array.
    if len(text_bytes) <= _PIECE_BYTES:
        indices, counts = np.unique(_hashed_ngrams(text_bytes), return_counts=True)
    else:
        chunks = (
            _hashed_ngrams(text_bytes[start:])
            for start in range(0, len(text_bytes), _PIECE_BYTES)
        )
        dense_counts = sum(
            np.bincount(chunk, minlength=NUM_FEATURES) for chunk in chunks
        )
        indices = np.flatnonzero(dense_counts)
        counts = dense_counts[dense_counts > 0]
    return indices, np.sqrt(counts / counts.sum(), dtype=np.float32)


def _hashed_ngrams(text_bytes: np.ndarray) -> np.ndarray:
    """Return the feature indices of the n-grams that start in the first chunk of ``text_bytes``."""
    ngrams = [text_bytes[: _PIECE_BYTES + _MAX_NGRAM_LENGTH].astype(np.uint32)]
    for offset in range(1, _MAX_NGRAM_LENGTH):
        ngrams.append(ngrams[-1][:-1] << 8 | ngrams[0][offset:])
    codes = np.concatenate([ngram_codes[:_PIECE_BYTES] for ngram_codes in ngrams])
    return (codes * _HASH_MULTIPLIER >> 32 - _FEATURE_BITS).astype(np.uint16)


def margin(weights: np.ndarray, vector: SparseVector) -> float:
    """Return the signed decision value: the dot product of ``weights`` and ``vector``."""
    indices, values = vector
    return float((weights.take(indices) * values).sum())


def train_svm(
    examples: Sequence[tuple[SparseVector, bool]], rng: np.random.Generator
) -> np.ndarray:
    """Minimize the regularized hinge loss by dual coordinate descent (Hsieh et al., 2008)."""
    weights = np.zeros(NUM_FEATURES, np.float32)
    alphas = [0.0] * len(examples)
    for _ in range(_EPOCHS):
        max_step = 0.0
        for i in rng.permutation(len(examples)).tolist():
            (indices, values), is_positive = examples[i]
            sign = 1.0 if is_positive else -1.0
            new_alpha = min(
                max(alphas[i] + 1 - sign * margin(weights, (indices, values)), 0.0),
                _COST,
            )
            if step := new_alpha - alphas[i]:
                weights[indices] += sign * step * values
                alphas[i], max_step = new_alpha, max(max_step, abs(step))
        if max_step < _TOLERANCE:
            break
    return weights
