"""A support vector machine for short strings, using a subsequence kernel and Nyström landmarks.

The kernel follows Lodhi et al., "Text Classification using String Kernels" (2002). Similarity is based on
shared three-character subsequences, each weighted by a factor of `decay` per skipped character. This keeps
variants such as "idxiot" close to "idiot".
"""

import itertools
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

STRING_BATCH_SIZE = 512
# Caps the size of the subsequence table. If the landmark alphabet is larger, several characters share a symbol.
MAX_SYMBOLS = 127


@dataclass(frozen=True)
class SubsequenceKernel:
    """Normalised kernel between input strings and fixed `landmarks`. Both string boundaries count as characters."""

    landmarks: Sequence[str]
    decay: float = 0.6

    def gram(self, strings: Sequence[str]) -> np.ndarray:
        """Return the Gram matrix, with one row per string and one column per landmark."""
        landmark_features = np.unique(
            np.concatenate(
                [
                    feature_ids.ravel()
                    for _, feature_ids, _ in self._features(self.landmarks)
                ]
            )
        )
        feature_to_row = np.zeros(self._cells, np.int32)
        feature_to_row[landmark_features] = np.arange(1, len(landmark_features) + 1)
        landmark_weights = np.zeros(
            (len(landmark_features) + 1, len(self.landmarks)), np.float32
        )
        for idx, feature_ids, weights in self._features(self.landmarks):
            np.add.at(
                landmark_weights, (feature_to_row[feature_ids], idx[:, None]), weights
            )
        gram = np.empty((len(strings), len(self.landmarks)))
        for batch in self._features(strings):
            for idx, feature_ids, weights in zip(*batch):
                gram[idx] = weights @ landmark_weights[feature_to_row[feature_ids]]
        return gram

    def folded(self, coefficients: np.ndarray) -> np.ndarray:
        """Precompute one weight per subsequence so that `apply` returns `gram(strings) @ coefficients`."""
        weight_table = np.zeros(self._cells, np.float32)
        for indices, feature_ids, weights in self._features(self.landmarks):
            np.add.at(
                weight_table,
                feature_ids,
                weights * coefficients[indices, None].astype(np.float32),
            )
        return weight_table

    def apply(self, weight_table: np.ndarray, strings: Sequence[str]) -> np.ndarray:
        """Score strings using weights from `folded`. The cost per string is independent of the landmark count."""
        scores = np.empty(len(strings), np.float32)
        for indices, feature_ids, weights in self._features(strings):
            scores[indices] = np.einsum(
                "ij,ij->i", weight_table.take(feature_ids), weights
            )
        return scores

    @property
    def _alphabet(self) -> np.ndarray:
        return np.array(sorted(map(ord, set(" ".join(["", *self.landmarks])))))

    @property
    def _cells(self) -> int:
        return (min(len(self._alphabet), MAX_SYMBOLS) + 1) ** 3

    def _features(
        self, strings: Sequence[str]
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield string indices, subsequence feature IDs and weights for each batch of equal-length strings."""
        alphabet = self._alphabet
        base = min(len(alphabet), MAX_SYMBOLS) + 1
        symbol_lookup = np.zeros(alphabet[-1] + 2, np.int32)
        symbol_lookup[alphabet] = np.arange(len(alphabet)) % MAX_SYMBOLS + 1
        for indices, code_points in _group_by_length(strings):
            first, second, third = np.array(
                list(itertools.combinations(range(code_points.shape[1]), 3))
            ).T
            gap_weights = (self.decay ** (third - first - 2)).astype(np.float32)
            for start in range(0, len(indices), STRING_BATCH_SIZE):
                batch_slice = slice(start, start + STRING_BATCH_SIZE)
                symbols = symbol_lookup.take(code_points[batch_slice], mode="clip")
                feature_ids = (
                    (symbols * base**2)[:, first]
                    + (symbols * base)[:, second]
                    + symbols[:, third]
                )
                yield indices[batch_slice], feature_ids, gap_weights / self._norms(
                    code_points[batch_slice]
                )[:, None]

    def _norms(self, code_points: np.ndarray) -> np.ndarray:
        """Return sqrt(K(s, s)) per string, summing left times right match weights over matching middle characters."""
        gaps = np.subtract.outer(*[np.arange(code_points.shape[1])] * 2) - 1
        gap_weights = np.where(gaps >= 0, self.decay ** np.abs(gaps), 0).astype(
            np.float32
        )
        matches = (code_points[:, :, None] == code_points[:, None, :]).astype(
            np.float32
        )
        left_weights = gap_weights @ matches @ gap_weights.T.copy()
        right_weights = gap_weights.T.copy() @ matches @ gap_weights
        return np.sqrt(np.einsum("nij,nij->n", matches * left_weights, right_weights))


@dataclass(frozen=True)
class KernelMachine:
    """A fitted kernel SVM. Margins are roughly >= 1 for the positive class and <= -1 for the negative class."""

    kernel: SubsequenceKernel
    table: np.ndarray
    bias: float

    @classmethod
    def fit(
        cls,
        kernel: SubsequenceKernel,
        strings: Sequence[str],
        labels: np.ndarray,
        sample_weights: np.ndarray,
    ):
        """Minimise the squared hinge loss, weighted by `sample_weights`, in the space spanned by the landmarks."""
        eigenvalues, eigenvectors = np.linalg.eigh(kernel.gram(kernel.landmarks))
        whitening = eigenvectors[:, eigenvalues > 1e-4] / np.sqrt(
            eigenvalues[eigenvalues > 1e-4]
        )
        features = np.column_stack(
            [kernel.gram(strings) @ whitening, np.ones(len(strings))]
        )
        weights = _fit_linear_svm(features, labels, sample_weights)
        return cls(kernel, kernel.folded(whitening @ weights[:-1]), float(weights[-1]))

    def margins(self, strings: Sequence[str]) -> np.ndarray:
        return self.kernel.apply(self.table, strings) + self.bias


def _fit_linear_svm(
    features: np.ndarray, labels: np.ndarray, sample_weights: np.ndarray
) -> np.ndarray:
    """Fit by repeated ridge regression on the support vectors (finite Newton method, Keerthi and DeCoste 2005)."""

    def loss(weights: np.ndarray) -> float:
        return (
            weights @ weights
            + sample_weights @ np.maximum(0, 1 - labels * (features @ weights)) ** 2
        )

    weights = np.zeros(features.shape[1])
    while True:
        is_support = labels * (features @ weights) < 1
        weighted_features = features[is_support].T * sample_weights[is_support]
        ridge_solution = np.linalg.solve(
            weighted_features @ features[is_support] + np.eye(len(weights)),
            weighted_features @ labels[is_support],
        )
        next_weights = min(
            (
                weights + (ridge_solution - weights) / 2**halvings
                for halvings in range(8)
            ),
            key=loss,
        )
        if loss(next_weights) >= loss(weights) * (1 - 1e-6):
            return weights
        weights = next_weights


def _group_by_length(strings: Sequence[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Group strings by length and yield their indices and code points, padded with a space on each side."""
    lengths = np.fromiter(map(len, strings), np.int64, len(strings))
    padded = np.array(strings, dtype=str)
    code_points = padded.view(np.uint32).reshape(-1, padded.itemsize // 4)
    for length in np.unique(lengths):
        indices = np.flatnonzero(lengths == length)
        yield indices, np.pad(
            code_points[indices, :length], ((0, 0), (1, 1)), constant_values=ord(" ")
        )
