"""Binary quantization of rotated vectors, with guaranteed inner product bounds (after Gao and Long, 2024).

Each block of 64 components is randomly rotated and reduced to its sign bits, giving one code that represents a
unit vector. Its *alignment* is the inner product of that unit vector with the block it encodes, and the *residual*
is the norm of the total quantization error. A query's inner product with the codes takes a few popcounts. Its inner
product with the error is unknown, but is bounded by the Cauchy-Schwarz inequality.

One code leaves a residual of about 0.6 of the vector's norm, too much for pruning unless neighbours are very close.
The error is therefore rotated and quantized again. Each such *layer* shrinks the residual by the same factor.
"""

from typing import NamedTuple

import numpy as np

WORD_BITS = 64
QUERY_BITS = 6
LAYERS = 4
_MAX_QUANTIZATION_LEVEL = 2**QUERY_BITS - 1
# Well above float64 rounding error, relative to the product of the two norms.
_BOUND_TOLERANCE = 1e-6


class QuantizedVectors(NamedTuple):
    """``bits`` and ``alignment`` have shape (n_words * n_layers, n_vectors); ``residual`` has shape (n_vectors,)."""

    bits: np.ndarray
    alignment: np.ndarray
    residual: np.ndarray


def random_rotation(seed: int) -> np.ndarray:
    return np.linalg.qr(
        np.random.default_rng(seed).standard_normal((WORD_BITS, WORD_BITS))
    ).Q


def count_code_words(n_components: int) -> int:
    return max(-(-n_components // WORD_BITS), 1)


def _pack_bits(flags: np.ndarray) -> np.ndarray:
    return np.packbits(flags, axis=-1).view(np.uint64)[..., 0]


def encode(
    vectors: np.ndarray, rotation: np.ndarray, n_layers: int = LAYERS
) -> QuantizedVectors:
    """Quantize row vectors that are zero-padded to a multiple of ``WORD_BITS``. All-zero blocks get zero alignment."""
    residual = vectors.reshape(-1, WORD_BITS)
    bits, alignment = np.empty((len(residual), n_layers), np.uint64), np.empty(
        (len(residual), n_layers)
    )
    for layer in range(n_layers):
        rotated = residual @ rotation
        unit = np.where(rotated > 0, 1, -1) / WORD_BITS**0.5
        bits[:, layer], alignment[:, layer] = _pack_bits(rotated > 0), (
            unit * rotated
        ).sum(1)
        residual = rotated - alignment[:, [layer]] * unit
    bits, alignment, residual = (
        values.reshape(len(vectors), -1).T for values in (bits, alignment, residual)
    )
    return QuantizedVectors(bits, alignment, np.linalg.norm(residual, axis=0))


def _rotate_query_per_layer(
    query: np.ndarray, rotation: np.ndarray, n_codes: int
) -> np.ndarray:
    """Return one row per code: the corresponding query block under that layer's cumulative rotation."""
    rotated_queries = [query.reshape(-1, WORD_BITS)]
    for _ in range(n_codes // len(rotated_queries[0])):
        rotated_queries.append(rotated_queries[-1] @ rotation)
    return np.stack(rotated_queries[1:], axis=1).reshape(n_codes, WORD_BITS)


def score_bounds(
    query: np.ndarray, codes: QuantizedVectors, rotation: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return guaranteed lower and upper bounds on each encoded vector's inner product with the padded ``query``.

    The rotated query is quantized to ``QUERY_BITS`` bit planes, each with twice the weight of the next, so its inner
    product with a code follows from their Hamming distances. The query's quantization error also widens the bounds.
    """
    rotated = _rotate_query_per_layer(query, rotation, len(codes.bits))
    query_norm = np.linalg.norm(query)
    step = (
        np.abs(rotated).max(1, keepdims=True, initial=_BOUND_TOLERANCE)
        / _MAX_QUANTIZATION_LEVEL
    )
    levels = np.rint((rotated / step + _MAX_QUANTIZATION_LEVEL) / 2).astype(np.uint8)
    query_error = (
        np.linalg.norm(
            rotated - step * (2.0 * levels - _MAX_QUANTIZATION_LEVEL), axis=1
        )
        + _BOUND_TOLERANCE * query_norm
    )

    distances = np.zeros(codes.bits.shape, np.int16)
    for plane in reversed(range(QUERY_BITS)):
        distances += distances + np.bitwise_count(
            codes.bits ^ _pack_bits(levels >> plane & 1)[:, None]
        )
    dot_products = WORD_BITS * _MAX_QUANTIZATION_LEVEL - 2 * distances

    estimate = step[:, 0] / WORD_BITS**0.5 @ (dot_products * codes.alignment)
    error_bound = query_norm * codes.residual + query_error @ codes.alignment
    return estimate - error_bound, estimate + error_bound
