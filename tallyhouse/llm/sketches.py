"""MinHash signatures of word shingles, encoded as LSH band keys and an odd sketch (Mitzenmacher, Pagh and Pham, 2014).

Each MinHash sample flips one bit of the sketch. Samples shared by two texts cancel in the XOR of their
sketches, so its popcount measures only the samples that differ and is most precise at high similarity.
A second sketch, built from all shingles, gives a guaranteed lower bound: two sets differ in at least
as many shingles as their sketches differ in bits. This resolves borderline pairs of short texts.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
from xxhash import xxh3_64_intdigest, xxh3_128_digest

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SHINGLES_PER_BATCH = 512
_WHOLE_SKETCH_BITS = 1024


def split_words(text: bytes) -> list[bytes]:
    """Lowercase ASCII letters and split on ASCII whitespace."""
    return text.lower().split()


def build_shingle_set(text: bytes, width: int) -> set[tuple[bytes, ...]]:
    """Return the distinct ``width``-word shingles. A shorter text yields one shingle, or none if it has no words."""
    words = split_words(text)
    return set(zip(*(words[offset:] for offset in range(min(width, len(words))))))


class Sketcher:
    """Computes MinHash LSH band keys and odd sketches.

    Texts with Jaccard similarity ``s`` share a band with probability ``1 - (1 - s ** band_samples) ** bands``.
    """

    def __init__(self, width: int, bands: int, band_samples: int):
        self.width = width
        self.bands = bands
        self.samples = bands * band_samples
        self.bits = 64 * math.ceil(self.samples / 32)
        self._orders = np.random.default_rng(0).integers(
            0, 2**32, self.samples, np.uint32
        ) | np.uint32(1)
        self._slots = np.arange(self.samples, dtype=np.uint64) << np.uint64(32)

    def describe(self, text: bytes) -> tuple[int, bytes, np.ndarray, bytes, bytes]:
        """Return the shingle count, 128-bit fingerprint, band keys, MinHash sketch and sketch of all shingles."""
        shingles = self.hashed_shingles(text)
        signature = np.full(self.samples, 2**32 - 1, np.uint32)
        hashes32 = shingles.astype(np.uint32)[:, None] | np.uint32(1)
        for start in range(0, len(hashes32), _SHINGLES_PER_BATCH):
            np.minimum(
                signature,
                (hashes32[start : start + _SHINGLES_PER_BATCH] * self._orders).min(
                    axis=0
                ),
                out=signature,
            )
        sample_hashes = _mix_hashes(signature | self._slots)
        band_keys = sample_hashes.reshape(self.bands, -1).sum(axis=1).view(np.int64)
        sketches = _build_parity_sketch(sample_hashes, self.bits), _build_parity_sketch(
            shingles, _WHOLE_SKETCH_BITS
        )
        return len(shingles), xxh3_128_digest(shingles.tobytes()), band_keys, *sketches

    def most_odd_bits(self, similarity: float, num_stddevs: float = 5) -> float:
        """Return the expected sketch Hamming distance at ``similarity``, plus ``num_stddevs`` standard deviations."""
        differing_samples = 2 * self.samples * (1 - similarity)
        parity_bias = math.exp(-2 * differing_samples / self.bits)
        sampling_variance = (
            parity_bias**2 * 4 * self.samples * similarity * (1 - similarity)
        )
        collision_variance = max(
            self.bits * (1 - parity_bias**2) / 4 - differing_samples * parity_bias**2, 0
        )
        return self.bits * (1 - parity_bias) / 2 + num_stddevs * math.sqrt(
            sampling_variance + collision_variance
        )

    def hashed_shingles(self, text: bytes) -> np.ndarray:
        """Return the distinct shingles as sorted 64-bit hashes."""
        word_hashes = np.fromiter(map(xxh3_64_intdigest, split_words(text)), np.uint64)
        shingles = word_hashes
        for offset in range(1, min(self.width, len(word_hashes))):
            shingles = _mix_hashes(shingles[:-1]) + word_hashes[offset:]
        shingles = np.sort(_mix_hashes(shingles))
        return np.concatenate(
            [shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]]]
        )


def pairwise_hamming_distances(sketches: Sequence[bytes]) -> np.ndarray:
    """Return the matrix of Hamming distances (XOR popcounts) between all pairs of sketches."""
    distances = np.zeros((len(sketches), len(sketches)), np.uint16)
    for word in (
        np.frombuffer(b"".join(sketches), np.uint64).reshape(len(sketches), -1).T
    ):
        distances += np.bitwise_count(word[:, None] ^ word)
    return distances


def _build_parity_sketch(hashes: np.ndarray, num_bits: int) -> bytes:
    return np.packbits(
        np.bincount((hashes % np.uint64(num_bits)).astype(np.intp), minlength=num_bits)
        & 1
    ).tobytes()


def _mix_hashes(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * _HASH_MULTIPLIER
    return values ^ (values >> np.uint64(29))
