"""Executor-side word shingling: MinHash LSH half-keys, bitmap sketches and overlap bounds."""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tracktally.llm.texts import combine, hash_words, split_words
from tracktally.settings import SEED

FINGERPRINT_SCHEMA = (
    "size long, digest binary, lefts array<long>, rights array<long>, sketch binary"
)

_SHINGLE_BATCH_SIZE = 2048
_WORD_BATCH_SIZE = 1 << 18
_MIN_SKETCH_BITS = 256


@dataclass(frozen=True)
class SimilaritySettings:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    Texts are near-duplicates if the Jaccard similarity of their `shingle_words`-word shingle sets
    is at least `percent`. Each text has `n_halves` left and `n_halves` right half-keys of
    `half_rows` minhashes each, with one hash table per (left, right) combination. The defaults
    give 324 tables from 108 minhashes, whereas independent bands would need 1,944.
    """

    shingle_words: int = 5
    percent: int = 80
    n_halves: int = 18
    half_rows: int = 3
    seed: int = SEED

    def miss_probability(self) -> float:
        """Return the LSH false negative rate for pairs at the threshold (5e-6 by default)."""
        p_no_half_match = (1 - (self.percent / 100) ** self.half_rows) ** self.n_halves
        return 1 - (1 - p_no_half_match) ** 2

    def margin(self, total_size, symmetric_diff_size):
        """Return a margin that is non-negative only if two sets meet the Jaccard threshold."""
        return (100 - self.percent) * total_size - (
            100 + self.percent
        ) * symmetric_diff_size


def compute_fingerprints(
    texts: pa.Array, similarity: SimilaritySettings
) -> list[tuple]:
    """Return one `FINGERPRINT_SCHEMA` tuple per text.

    Equal shingle sets have equal digests. An empty set has a null digest.
    """
    n_minhashes = 2 * similarity.n_halves * similarity.half_rows
    rng = np.random.default_rng(similarity.seed)
    multipliers = rng.integers(0, 2**64, (n_minhashes, 1), np.uint64) | np.uint64(1)

    shingle_sets = list(hash_shingle_sets(texts, similarity.shingle_words))
    signatures = np.full((len(shingle_sets), n_minhashes), np.iinfo(np.uint64).max)
    for signature, shingles in zip(signatures, shingle_sets):
        for start in range(0, len(shingles), _SHINGLE_BATCH_SIZE):
            permuted = multipliers * shingles[start : start + _SHINGLE_BATCH_SIZE]
            np.minimum(signature, permuted.min(axis=1), out=signature)
    band_rows = np.split(signatures, similarity.half_rows, axis=1)
    half_keys = reduce(
        combine, band_rows, np.arange(2 * similarity.n_halves, dtype=np.uint64)
    )
    left_keys, right_keys = np.split(half_keys.view(np.int64), 2, axis=1)
    return [
        (
            (
                len(shingles),
                xxhash.xxh3_128_digest(shingles),
                left,
                right,
                _build_sketch(shingles),
            )
            if len(shingles)
            else (0, None, None, None, None)
        )
        for shingles, left, right in zip(shingle_sets, left_keys, right_keys)
    ]


def hash_shingle_sets(texts: pa.Array, n_words: int) -> Iterator[np.ndarray]:
    """Yield the sorted, distinct 64-bit shingle hashes of each text."""
    words, offsets = split_words(pc.ascii_lower(texts))
    # Zero-pad each text so that one shorter than `n_words` still produces a single shingle.
    padded = np.insert(hash_words(words), np.repeat(offsets[1:], n_words - 1), 0)
    n_windows = len(padded) - n_words + 1
    shingles = reduce(
        combine, (padded[shift : shift + n_windows] for shift in range(n_words))
    )
    for text_idx, (word_start, word_end) in enumerate(pairwise(offsets.tolist())):
        start = word_start + text_idx * (n_words - 1)
        n_shingles = max(
            word_end - word_start - n_words + 1, min(word_end - word_start, 1)
        )
        hashes = np.sort(shingles[start : start + n_shingles])
        yield np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])


def shingle_set(text: bytes, n_words: int) -> set[tuple[bytes, ...]]:
    """Return the set of unhashed word shingles in `text`."""
    words = text.lower().split()
    return set(zip(*(words[start:] for start in range(min(n_words, len(words))))))


def sketch_distance(first: bytes, second: bytes) -> int:
    """Return a lower bound on the size of the symmetric difference of two shingle sets."""
    width = min(len(first), len(second)) // 8
    return int(
        np.bitwise_count(
            _xor_fold_sketches([first], width) ^ _xor_fold_sketches([second], width)
        ).sum()
    )


def find_candidate_pairs(
    left: Sequence[tuple[int, bytes]],
    right: Sequence[tuple[int, bytes]],
    similarity: SimilaritySettings,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield left and right indices of (size, sketch) pairs passing the size and sketch filters."""
    left_sizes, right_sizes = (
        np.array([size for size, _ in side]) for side in (left, right)
    )
    for (left_width, left_idx), (right_width, right_idx) in product(
        _group_by_width(left), _group_by_width(right)
    ):
        smaller, larger = sorted(
            [left_sizes[left_idx], right_sizes[right_idx]], key=np.min
        )
        if 100 * smaller.max() < similarity.percent * larger.min():
            continue
        width = min(left_width, right_width)
        left_sketches = _xor_fold_sketches([left[i][1] for i in left_idx], width)
        right_sketches = _xor_fold_sketches(
            [right[j][1] for j in right_idx], width
        ).T.copy()
        batch_size = max(1, _WORD_BATCH_SIZE // right_sketches.size)
        for start in range(0, len(left_idx), batch_size):
            batch = slice(start, start + batch_size)
            hamming = np.bitwise_count(
                left_sketches[batch, :, None] ^ right_sketches
            ).sum(axis=1, dtype=np.int32)
            n_left = left_sizes[left_idx[batch], None]
            n_right = right_sizes[right_idx]
            min_diff = np.maximum(hamming, np.abs(n_left - n_right))
            i, j = np.nonzero(similarity.margin(n_left + n_right, min_diff) >= 0)
            yield left_idx[batch][i], right_idx[j]


def _build_sketch(shingles: np.ndarray) -> bytes:
    """Build a parity bitmap: each shingle flips one bit, so shared shingles cancel under XOR."""
    n_bits = max(_MIN_SKETCH_BITS, 2 << len(shingles).bit_length())
    flips = np.bincount(
        (shingles & np.uint64(n_bits - 1)).view(np.int64), minlength=n_bits
    )
    return np.packbits((flips & 1).astype(np.uint8)).tobytes()


def _xor_fold_sketches(sketches: Sequence[bytes], width: int) -> np.ndarray:
    words = np.frombuffer(b"".join(sketches), np.uint64).reshape(
        len(sketches), -1, width
    )
    return np.bitwise_xor.reduce(words, axis=1)


def _group_by_width(
    entries: Sequence[tuple[int, bytes]],
) -> list[tuple[int, np.ndarray]]:
    indices_by_width = defaultdict(list)
    for idx, (_, sketch) in enumerate(entries):
        indices_by_width[len(sketch) // 8].append(idx)
    return [(width, np.array(indices)) for width, indices in indices_by_width.items()]
