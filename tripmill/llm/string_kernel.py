"""Gap-weighted subsequence kernel for words, and an SVM trained on its Nyström approximation.

Two words are similar if they share many three-letter subsequences, each down-weighted by the number of
letters it skips (Lodhi et al., "Text classification using string kernels", 2002). This makes the
kernel robust to inserted or deleted letters. The kernel is normalised so that every word has
similarity 1 with itself.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

from tripmill.llm import arrays
from tripmill.llm.fitting import minimize

# Decay factor applied to a subsequence's weight for each skipped letter.
GAP_DECAY = 0.5

# Letters are encoded in seven bits: Latin letters get unique codes, all others are bucketed by code point modulo 64.
_ALPHABET_SIZE = 128
_LATIN = [*range(ord("a"), ord("z") + 1), *range(ord("ß"), ord("ÿ") + 1)]
_LATIN_CODES = np.array(
    [_LATIN.index(point) if point in _LATIN else len(_LATIN) for point in range(256)],
    np.int32,
)
_BEGIN, _END = 62, 63
# Longer words are split into pieces of this many letters, with 50% overlap.
_PIECE_LETTERS = 24
_SUBSEQUENCE_BATCH_SIZE = 1 << 17


class Words:
    """Words encoded for the kernel: lowercased, stripped of non-letters, and given boundary markers.

    Words are stored as pieces, and `owner` maps each piece to its word index. A word without letters has no pieces.
    """

    def __init__(self, words: Sequence[str]):
        lowered = [word.lower() for word in words]
        code_points = np.frombuffer("".join(lowered).encode("utf-32-le"), np.int32)
        is_letter = np.char.isalpha(code_points.view("U1"))
        num_letters = arrays.sum_segments(
            is_letter, arrays.sizes_to_offsets(np.fromiter(map(len, lowered), np.int64))
        )
        code_points = code_points[is_letter]
        self._codes = np.where(
            code_points < 256,
            _LATIN_CODES.take(code_points, mode="clip"),
            64 + code_points % 64,
        )

        stride = _PIECE_LETTERS // 2
        num_pieces = np.where(
            num_letters > _PIECE_LETTERS, (num_letters - 1) // stride, num_letters > 0
        )
        self.count = len(words)
        self.owner = arrays.segment_ids(num_pieces)
        piece_offsets = (
            arrays.concat_ranges(np.zeros_like(num_pieces), num_pieces) * stride
        )
        self._starts = arrays.sizes_to_offsets(num_letters)[self.owner] + piece_offsets
        self._sizes = np.minimum(
            num_letters[self.owner] - piece_offsets, _PIECE_LETTERS
        )

    def subsequences(
        self,
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """Yield piece ids, subsequence ids (one column per piece), weights and norms, batched by piece length."""
        for size in np.unique(self._sizes).tolist():
            positions = np.arange(size + 2)
            precedes = positions[:, None] < positions
            first, second, third = np.nonzero(precedes[:, :, None] & precedes)
            weights = (GAP_DECAY ** (third - first - 2)).astype(np.float32)
            same_size = np.flatnonzero(self._sizes == size)
            for piece_ids in np.array_split(
                same_size, -(-len(same_size) * len(weights) // _SUBSEQUENCE_BATCH_SIZE)
            ):
                codes = self._codes.take(
                    self._starts[piece_ids] + positions[:, None] - 1, mode="clip"
                )
                codes[0], codes[-1] = _BEGIN, _END
                subseq_ids = (
                    (codes * _ALPHABET_SIZE**2)[first]
                    + (codes * _ALPHABET_SIZE)[second]
                    + codes[third]
                )
                yield piece_ids, subseq_ids, weights, _kernel_norms(codes)

    def embedded(self, basis: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of piece ids and their unit feature vectors projected onto the subsequences in `basis`."""
        column_lookup = np.full(_ALPHABET_SIZE**3, len(basis), np.int32)
        column_lookup[basis] = np.arange(len(basis))
        for piece_ids, subseq_ids, weights, norms in self.subsequences():
            bins = column_lookup[subseq_ids] + np.arange(len(piece_ids)) * (
                len(basis) + 1
            )
            vectors = np.bincount(
                bins.ravel(),
                np.outer(weights, 1 / norms).ravel(),
                len(piece_ids) * (len(basis) + 1),
            )
            yield piece_ids, vectors.reshape(len(piece_ids), -1)[:, :-1].astype(
                np.float32
            )


def _kernel_norms(codes: np.ndarray) -> np.ndarray:
    """Compute sqrt(K(x, x)) for each column x, using dynamic programming over pairs of positions."""
    size = len(codes)
    gaps = np.arange(size)[:, None] - np.arange(size) - 1
    decay = np.tril(GAP_DECAY ** np.maximum(gaps, 0), -1).astype(np.float32)
    suffix_kernel = matches = (codes[:, None] == codes).astype(np.float32)
    for _ in range(2):
        suffix_kernel = matches * (
            decay @ (decay @ suffix_kernel.reshape(size, -1)).reshape(matches.shape)
        )
    return np.sqrt(suffix_kernel.sum(axis=(0, 1)))


class Landmarks:
    """Landmark words whose span approximates the kernel's full feature space."""

    def __init__(self, words: Sequence[str]):
        encoded = Words(words)
        self.basis = np.unique(
            np.concatenate(
                [subseq_ids.ravel() for _, subseq_ids, _, _ in encoded.subsequences()]
            )
        )
        self.vectors = np.zeros((len(encoded.owner), len(self.basis)), np.float32)
        for piece_ids, vectors in encoded.embedded(self.basis):
            self.vectors[piece_ids] = vectors

    def kernel(self, words: Words) -> np.ndarray:
        """Compute the kernel matrix between the pieces of `words` and the pieces of the landmarks."""
        similarities = np.zeros((len(words.owner), len(self.vectors)), np.float32)
        for piece_ids, vectors in words.embedded(self.basis):
            similarities[piece_ids] = vectors @ self.vectors.T
        return similarities

    def whitening(self) -> np.ndarray:
        """Return the landmark Gram matrix's inverse square root, which maps `kernel` rows to Nyström features."""
        eigvals, eigvecs = np.linalg.eigh(
            (self.vectors @ self.vectors.T).astype(np.float64)
        )
        return (eigvecs[:, eigvals > 1e-4] / np.sqrt(eigvals[eigvals > 1e-4])).astype(
            np.float32
        )


@dataclass(frozen=True)
class KernelMachine:
    """SVM decision function: `bias` plus a weighted sum of a word's similarities to the landmarks.

    The sum is linear in the word's subsequences, so it is stored as one weight per subsequence. This
    makes the cost of scoring independent of the number of landmarks.
    """

    subsequence_weights: np.ndarray
    bias: float

    @classmethod
    def constant(cls, margin: float) -> "KernelMachine":
        return cls(np.zeros(_ALPHABET_SIZE**3, np.float32), margin)

    def margins(self, words: Words) -> np.ndarray:
        """Return the maximum margin over each word's pieces, or -inf for a word without letters."""
        margins = np.full(words.count, -np.inf, np.float32)
        for piece_ids, subseq_ids, weights, norms in words.subsequences():
            np.maximum.at(
                margins,
                words.owner[piece_ids],
                weights @ self.subsequence_weights.take(subseq_ids) / norms,
            )
        return margins + np.float32(self.bias)


def fit_kernel_machine(
    words: Words, labels: np.ndarray, costs: np.ndarray, landmarks: Landmarks
) -> KernelMachine:
    """Fit a soft-margin SVM with squared hinge loss. `labels` are +1 or -1, and `costs` are per-word loss weights."""
    whitening = landmarks.whitening()
    features, labels, costs = (
        landmarks.kernel(words) @ whitening,
        labels[words.owner],
        costs[words.owner],
    )

    def objective(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        weights, bias = parameters[:-1], parameters[-1]
        slack = np.maximum(
            1 - labels * (features @ weights.astype(np.float32) + bias), 0
        )
        margin_gradient = -2 * costs * slack * labels
        gradient = np.append(
            weights + margin_gradient.astype(np.float32) @ features,
            margin_gradient.sum(),
        )
        return weights @ weights / 2 + costs @ slack**2, gradient

    parameters = minimize(objective, np.zeros(features.shape[1] + 1), max_steps=400)
    subsequence_weights = np.zeros(_ALPHABET_SIZE**3, np.float32)
    subsequence_weights[landmarks.basis] = (
        whitening @ parameters[:-1].astype(np.float32)
    ) @ landmarks.vectors
    return KernelMachine(subsequence_weights, float(parameters[-1]))
