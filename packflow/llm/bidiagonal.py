"""Compute the singular values and right singular vectors of a small triangular factor.

Householder reflections reduce it to bidiagonal form. The dqds iteration (Fernando and Parlett,
"Accurate singular values and differential qd algorithms", 1994) finds every singular value to high
relative accuracy, and a twisted factorisation (Dhillon and Parlett, "Orthogonal eigenvectors and
relative gaps", 2004) gives each singular vector in linear time. ``q`` and ``e`` are the squared
diagonal and superdiagonal entries of the bidiagonal matrix.
"""

import numpy as np

_EPSILON = float(np.finfo(float).eps)
_NEGLIGIBLE = _EPSILON**2
_SHIFT_ATTEMPTS = 6
_CLUSTER_ITERATIONS = 3
_CLUSTER_WIDTH = 2.0**-42


def bidiagonalise(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Factor a square matrix as U B V'. Return B's diagonal and superdiagonal, and orthogonal V."""
    work = matrix.astype(float)
    right = np.eye(len(matrix))
    for step in range(len(work) - 1):
        reflector = _householder_vector(work[step:, step])
        work[step:, step:] -= np.outer(2 * reflector, reflector @ work[step:, step:])
        reflector = _householder_vector(work[step, step + 1 :])
        for columns in (work[step:, step + 1 :], right[:, step + 1 :]):
            columns -= np.outer(columns @ reflector, 2 * reflector)
    return work.diagonal().copy(), work.diagonal(1).copy(), right


def squared_singular_values(diagonal: np.ndarray, upper: np.ndarray) -> np.ndarray:
    """Return the squared singular values of a bidiagonal matrix in descending order.

    Each dqds transform subtracts a shift from all values, until the matrix deflates to 1x1 blocks.
    """
    eigenvalues = []
    blocks = [((diagonal**2).tolist(), (upper**2).tolist(), 0.0)]
    while blocks:
        q, e, total_shift = blocks.pop()
        upper_bound = min(q)
        while e and (k := _find_negligible_entry(q, e, total_shift)) is None:
            q, e, shift, upper_bound = _shifted_dqds_step(q, e, upper_bound)
            total_shift += shift
        if e:
            blocks += [
                (q[: k + 1], e[:k], total_shift),
                (q[k + 1 :], e[k + 1 :], total_shift),
            ]
        else:
            eigenvalues.append(total_shift + q[0])
    return np.sort(eigenvalues)[::-1]


def right_singular_vectors(
    diagonal: np.ndarray, upper: np.ndarray, eigenvalues: np.ndarray
) -> np.ndarray:
    """Return orthonormal right singular vectors, as columns, for positive squared singular values.

    Repeated values would all yield the same vector, so the later ones use inverse iteration with a
    slightly perturbed shift, orthogonalising against the previous vectors.
    """
    vectors = np.zeros((len(eigenvalues), len(diagonal)))
    rng = np.random.default_rng(0)
    for i, eigenvalue in enumerate(eigenvalues):
        basis = vectors[:i]
        vector = _orthogonalise(
            _TwistedFactorisation(diagonal, upper, eigenvalue).null_vector(), basis
        )
        if np.linalg.norm(vector) < 0.9:
            factors = _TwistedFactorisation(
                diagonal, upper, eigenvalue * (1 + _CLUSTER_WIDTH)
            )
            vector = rng.standard_normal(len(diagonal))
            for _ in range(_CLUSTER_ITERATIONS):
                vector = _orthogonalise(factors.solve(vector), basis)
        vectors[i] = vector / np.linalg.norm(vector)
    return vectors.T


def _householder_vector(vector: np.ndarray) -> np.ndarray:
    """Return the unit normal that reflects ``vector`` onto the first axis; 0 if already aligned."""
    if not vector[1:].any():
        return np.zeros(len(vector))
    normal = vector / np.abs(vector).max()
    normal[0] += np.copysign(np.linalg.norm(normal), normal[0])
    return normal / np.linalg.norm(normal)


def _find_negligible_entry(
    q: list[float], e: list[float], total_shift: float
) -> int | None:
    """Return an index where ``e`` can be zeroed without losing relative accuracy, or None."""
    pivot = q[-1]
    for i in reversed(range(len(e))):
        if e[i] <= _NEGLIGIBLE * max(total_shift, pivot):
            return i
        pivot = q[i] * (pivot / (pivot + e[i]))
    return None


def _shifted_dqds_step(
    q: list[float], e: list[float], upper_bound: float
) -> tuple[list, list, float, float]:
    """Apply one transform, shifting by just under the smallest value (at most ``upper_bound``).

    Returns the new arrays, the shift and the next upper bound. A negative pivot means the shift was
    too large. If it is the final pivot, it also bounds the overshoot.
    """
    shift = upper_bound
    for _ in range(_SHIFT_ATTEMPTS):
        new_q, new_e, pivot = _dqds_transform(q, e, shift)
        if pivot >= 0:
            return new_q, new_e, shift, pivot
        corrected = (
            (shift + pivot) * (1 - 4 * _EPSILON) if len(new_q) == len(q) else 0.0
        )
        shift = max(corrected, shift / 4)
    new_q, new_e, pivot = _dqds_transform(q, e, 0.0)
    return new_q, new_e, 0.0, pivot


def _dqds_transform(
    q: list[float], e: list[float], shift: float
) -> tuple[list, list, float]:
    """Return the shifted arrays and their minimum pivot, stopping early at a negative pivot."""
    new_q, new_e = [], []
    min_pivot = pivot = q[0] - shift
    for current_e, next_q in zip(e, q[1:]):
        if pivot < 0:
            return new_q, new_e, pivot
        total = pivot + current_e
        new_q.append(total)
        new_e.append(next_q * (current_e / total))
        pivot = next_q * (pivot / total) - shift
        min_pivot = min(min_pivot, pivot)
    return [*new_q, pivot], new_e, min_pivot


class _TwistedFactorisation:
    """Factors ``B'B - value * I`` from both ends towards the row with the smallest residual."""

    def __init__(self, diagonal: np.ndarray, upper: np.ndarray, value: float):
        q, e, value = (diagonal**2).tolist(), (upper**2).tolist(), float(value)
        size = len(q)
        off_diagonal = (diagonal[:-1] * upper).tolist()

        def clamp_pivot(pivot: float) -> float:
            return pivot if abs(pivot) > _EPSILON * value else _EPSILON * value

        def pivot_ratio(auxiliary: float, entry: float) -> float:
            """Return ``auxiliary / pivot``, adjusting ``auxiliary`` if the pivot was clamped."""
            pivot = clamp_pivot(entry + auxiliary)
            return (auxiliary if pivot == entry + auxiliary else pivot - entry) / pivot

        forward = [-value] * size
        backward = [q[-1] - value] * size
        for top, bottom in zip(range(size - 1), reversed(range(size - 1))):
            forward[top + 1] = e[top] * pivot_ratio(forward[top], q[top]) - value
            backward[bottom] = (
                q[bottom] * pivot_ratio(backward[bottom + 1], e[bottom]) - value
            )
        residuals = np.add(forward, backward) + value
        self._twist = twist = int(np.abs(residuals).argmin())
        above = range(twist)
        below = range(twist + 1, size)
        pivots = [q[row] + forward[row] for row in above] + [float(residuals[twist])]
        self._pivots = [
            *map(clamp_pivot, pivots),
            *(clamp_pivot(e[row - 1] + backward[row]) for row in below),
        ]
        row_pairs = [(row, row + 1) for row in above] + [
            (row, row - 1) for row in reversed(below)
        ]
        self._steps = [
            (a, b, off_diagonal[min(a, b)] / self._pivots[a]) for a, b in row_pairs
        ]

    def null_vector(self) -> np.ndarray:
        """Return the unit vector with zero residual in every row except the twist index."""
        return self.solve(np.arange(len(self._pivots)) == self._twist)

    def solve(self, rhs: np.ndarray) -> np.ndarray:
        """Solve the factored system for ``rhs`` and normalise the solution to unit length."""
        values = rhs.astype(float).tolist()
        for row, inner, multiplier in self._steps:
            values[inner] -= multiplier * values[row]
        values = [value / pivot for value, pivot in zip(values, self._pivots)]
        for row, inner, multiplier in reversed(self._steps):
            values[row] -= multiplier * values[inner]
        scaled = np.divide(values, max(map(abs, values)))
        return scaled / np.linalg.norm(scaled)


def _orthogonalise(vector: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """Return the component of ``vector`` orthogonal to the orthonormal rows of ``basis``."""
    for _ in range(2):
        vector = vector - basis.T @ (basis @ vector)
    return vector
