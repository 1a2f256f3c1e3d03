"""Leading eigenvalues of a symmetric matrix by spectrum slicing.

By Sylvester's law, the factors L D L' of ``matrix - shift`` have as many positive
pivots as the matrix has eigenvalues above the shift.  Such counts isolate each
eigenvalue in an interval of its own; Rayleigh quotient iteration then converges
to it, and counts on both sides confirm its number.
"""

from __future__ import annotations

import numpy as np

#: Pivots of size one are taken unless this share of the largest other entry is larger (Bunch and Parlett).
PIVOT_SHARE = (1 + 17 ** 0.5) / 8
#: Eigenvalues closer than this share of the largest count as equal, and smaller ones as zero.
RESOLUTION = 1e-12


def count_above(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues of ``matrix`` exceed ``shift``."""
    rest = matrix - shift * np.eye(len(matrix))
    found = 0
    while len(rest):
        sizes = np.abs(rest)
        diagonal = int(np.argmax(np.diag(sizes)))
        np.fill_diagonal(sizes, 0)
        pair = divmod(int(np.argmax(sizes)), len(rest))
        if abs(rest[diagonal, diagonal]) >= PIVOT_SHARE * sizes[pair]:
            if rest[diagonal, diagonal] == 0:
                break  # nothing but zeros is left
            at = [diagonal]
            found += int(rest[diagonal, diagonal] > 0)
        else:
            at = list(pair)  # such a block has one eigenvalue of each sign
            found += 1
        others = np.delete(np.arange(len(rest)), at)
        side = rest[np.ix_(others, at)]
        rest = rest[np.ix_(others, others)] - side @ np.linalg.solve(rest[np.ix_(at, at)], side.T)
        rest = (rest + rest.T) / 2
    return found


def leading_eigenpairs(matrix: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Up to ``most`` positive eigenvalues in falling order, and their unit vectors as columns.

    ``matrix`` has no negative eigenvalues.  Equal eigenvalues get orthogonal
    vectors.  Eigenvalues that rounding cannot tell from zero are left out.
    """
    bound = float(np.abs(matrix).sum(axis=1).max(initial=0)) * (1 + RESOLUTION)
    values: list[float] = []
    vectors = np.zeros((len(matrix), 0))
    for number in range(1, min(most, count_above(matrix, RESOLUTION * bound) if bound else 0) + 1):
        value, vector = _numbered(matrix, number, RESOLUTION * bound, bound, vectors)
        values.append(value)
        vectors = np.column_stack([vectors, vector])
    return np.array(values), vectors


def _numbered(matrix, number, low, high, known):
    """Eigenvalue ``number`` from above, known to lie between ``low`` and ``high``, and its vector."""
    width = RESOLUTION * high
    above_low, above_high = count_above(matrix, low), 0
    while True:
        alone = above_low == number and above_high == number - 1
        if alone or high - low <= width:
            value, vector = _refined(matrix, (low + high) / 2, known)
            # The counts on both sides of the value confirm its number.
            if high - low <= width or (count_above(matrix, value + width) < number <= count_above(matrix, value - width)):
                return value, vector
        middle = (low + high) / 2
        above = count_above(matrix, middle)
        if above >= number:
            low, above_low = middle, above
        else:
            high, above_high = middle, above


def _refined(matrix, shift, known):
    """The eigenpair that Rayleigh quotient iteration reaches from ``shift``, apart from the ``known`` vectors."""
    vector = _apart(np.random.default_rng(known.shape[1]).standard_normal(len(matrix)), known)
    best = np.inf, shift, vector
    for step in range(50):
        try:
            solved = np.linalg.solve(matrix - shift * np.eye(len(matrix)), vector)
        except np.linalg.LinAlgError:
            solved = np.array([np.inf])
        if not np.isfinite(solved).all():  # the shift is an eigenvalue to the last bit
            shift += np.spacing(np.abs(matrix).max())
            continue
        vector = _apart(solved / np.abs(solved).max(), known)
        value = float(vector @ matrix @ vector)
        error = float(np.linalg.norm(matrix @ vector - value * vector))
        if step > 3 and error >= best[0]:
            break
        best = min(best, (error, value, vector), key=lambda found: found[0])
        if step > 1:  # first settle on the eigenvalue next to the given shift
            shift = value
    return best[1], best[2]


def _apart(vector, known):
    """The unit vector along the part of ``vector`` that is orthogonal to the columns of ``known``."""
    for _ in range(2):
        vector = vector / np.linalg.norm(vector)
        vector = vector - known @ (known.T @ vector)
    return vector / np.linalg.norm(vector)
