"""Exact leading eigenvalues of a whole-number scatter matrix, with eigenvectors.

The characteristic polynomial is found modulo many primes, each by reduction
to Hessenberg form, and put together by Chinese remaindering.  All roots of
such a polynomial are real, so the sign changes of its coefficients, after a
shift by ``a``, count the roots beyond ``a`` exactly.  Halving intervals by
these counts separates the roots; each is then halved to :data:`ROOT_BITS`.
An eigenvector spans the null space of matrix minus root and is found by
inverse iteration, with residuals taken in whole numbers.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import SparkSession

from deskqa.session import ensure_importable

# Bits of the greatest root; far more than a double holds.
ROOT_BITS = 120
# Roots that agree in this many leading bits share one eigenspace.
CLUSTER_BITS = 46
PRIMES_PER_TASK = 16


class Component(NamedTuple):
    value: float
    share: float
    vector: np.ndarray


def primes_below(limit: int, bits: int) -> list[int]:
    """The greatest primes below ``limit`` (up to 2**31) whose product has more than ``bits`` bits."""
    small = [p for p in range(2, math.isqrt(limit) + 1) if all(p % q for q in range(2, math.isqrt(p) + 1))]
    found, product_bits, top = [], 0.0, limit
    while product_bits <= bits + 1:
        bottom = top - (1 << 16)
        sieve = np.ones(top - bottom, bool)
        for p in small:
            sieve[-bottom % p::p] = False
        for prime in (bottom + np.flatnonzero(sieve))[::-1].tolist():
            found.append(prime)
            product_bits += math.log2(prime)
            if product_bits > bits + 1:
                break
        top = bottom
    return found


def polynomial_modulo(matrix: np.ndarray, prime: int) -> np.ndarray:
    """Coefficients of det(xI - matrix) modulo ``prime``, constant first."""
    h = (matrix % prime).astype(np.int64)
    size = len(h)
    for k in range(1, size - 1):
        below = np.flatnonzero(h[k:, k - 1])
        if not len(below):
            continue
        if pivot := below[0]:
            h[[k, k + pivot]] = h[[k + pivot, k]]
            h[:, [k, k + pivot]] = h[:, [k + pivot, k]]
        factors = h[k + 1:, k - 1] * pow(int(h[k, k - 1]), -1, prime) % prime
        h[k + 1:] = (h[k + 1:] - factors[:, None] * h[k] % prime) % prime
        h[:, k] = (h[:, k] + (h[:, k + 1:] * factors % prime).sum(axis=1)) % prime
    leading = np.zeros((size + 1, size + 1), np.int64)
    leading[0, 0] = 1
    for m in range(size):
        # Products of the entries under the diagonal link column m to all smaller leading blocks.
        weights, chain = np.zeros(m + 1, np.int64), 1
        for i in range(m, -1, -1):
            weights[i] = int(h[i, m]) * chain % prime
            chain = chain * int(h[i, i - 1]) % prime if i else 0
        leading[m + 1, 1:] = leading[m, :-1]
        leading[m + 1] = (leading[m + 1] - (leading[:m + 1] * weights[:, None] % prime).sum(axis=0)) % prime
    return leading[size]


def characteristic_polynomial(spark: SparkSession, matrix: np.ndarray) -> list[int]:
    """Coefficients of det(xI - matrix), constant first; primes are dealt over tasks.

    ``matrix`` holds Python integers and has no negative eigenvalue.
    """
    ensure_importable(spark)
    size, trace = len(matrix), int(np.trace(matrix))
    mean = max(1.0, math.log2(trace or 1) - math.log2(size))
    bits = max(math.log2(math.comb(size, k)) + k * mean for k in range(size + 1)) + 8
    primes = primes_below(1 << 31, math.ceil(bits))

    def run(batches):
        for batch in batches:
            yield pd.DataFrame({"prime": batch["prime"], "coefficients": [
                polynomial_modulo(matrix, prime).tolist() for prime in batch["prime"].tolist()]})

    rows = spark.createDataFrame([(p,) for p in primes], "prime bigint").repartition(
        -(-len(primes) // PRIMES_PER_TASK)).mapInPandas(run, "prime bigint, coefficients array<bigint>").collect()
    product = math.prod(primes)
    total = [0] * (size + 1)
    for row in rows:
        rest = product // row.prime
        unit = rest * pow(rest, -1, row.prime)
        total = [t + c * unit for t, c in zip(total, row.coefficients)]
    return [c - product if (c := t % product) > product // 2 else c for t in total]


def roots_beyond(polynomial: list[int], point: int) -> int:
    """How many roots are greater than ``point``, repeated ones counted as often."""
    shifted = list(polynomial)
    for k in range(len(shifted) - 1):
        for j in range(len(shifted) - 2, k - 1, -1):
            shifted[j] += point * shifted[j + 1]
    signs = [c > 0 for c in shifted if c]
    return sum(a != b for a, b in zip(signs, signs[1:]))


def _positive_at(polynomial: list[int], point: int) -> bool:
    value = 0
    for coefficient in reversed(polynomial):
        value = value * point + coefficient
    return value > 0


def greatest_roots(polynomial: list[int], count: int, top: int) -> list[int]:
    """The ``count`` greatest positive roots, falling and rounded up to whole numbers; none exceeds ``top``."""
    found = []
    intervals = [(0, top, roots_beyond(polynomial, 0), 0)]
    while intervals and len(found) < count:
        # Of (low, high], with the numbers of roots beyond low and beyond high; the highest interval comes last.
        low, high, beyond_low, beyond_high = intervals.pop()
        inside = beyond_low - beyond_high
        if inside == 1:
            # The sign of the polynomial just above its nth root is that of (-1)**(n - 1).
            above = beyond_high % 2 == 0
            while high - low > 1:
                middle = (low + high) // 2
                low, high = (low, middle) if _positive_at(polynomial, middle) == above else (middle, high)
        if inside and high - low <= 1:
            found += [high] * inside
        elif inside:
            middle = (low + high) // 2
            beyond = roots_beyond(polynomial, middle)
            intervals += [(low, middle, beyond_low, beyond), (middle, high, beyond, beyond_high)]
    return found[:count]


def _solve(matrix: np.ndarray, inverse: np.ndarray, scale: int, right: np.ndarray) -> np.ndarray:
    """matrix @ x = scale * right in whole numbers, by correcting a double solution with exact residuals."""
    x = np.zeros(len(right), object)
    for _ in range(8):
        rest = scale * right - matrix @ x
        size = max(abs(int(r)) for r in rest)
        if not size:
            break
        shift = max(0, size.bit_length() - 60)
        step = inverse @ np.array([int(r) >> shift for r in rest], np.float64)
        small = 60 - math.frexp(np.abs(step).max())[1]
        x = x + np.array([(int(math.ldexp(s, small)) << shift) >> small for s in step.tolist()], object)
    return x


def null_vector(matrix: np.ndarray, root: int, earlier: list[np.ndarray], seed: int) -> np.ndarray:
    """Unit vector that ``matrix - root`` maps to nothing, at right angles to ``earlier`` ones."""
    size = len(matrix)
    near = root + (root >> 42) + 1
    shifted = matrix - near * np.eye(size, dtype=int).astype(object)
    inverse = np.linalg.inv(shifted.astype(np.float64))
    vector = np.random.default_rng(seed).normal(size=size)
    for _ in range(30):
        for other in earlier:
            vector = vector - (vector @ other) * other
        vector /= np.linalg.norm(vector)
        whole = np.array([int(v * 2 ** 62) for v in vector.tolist()], object)
        solved = _solve(shifted, inverse, abs(near - root), whole)
        after = np.array([float(v) for v in solved])
        after /= np.linalg.norm(after)
        after *= np.sign(after @ vector)
        moved, vector = np.abs(after - vector).max(), after
        if moved < 1e-16:
            break
    for other in earlier:
        vector = vector - (vector @ other) * other
    return vector / np.linalg.norm(vector)


def leading_components(spark: SparkSession, scatter: np.ndarray, divisor: int, count: int) -> list[Component]:
    """Leading eigenvalues of ``scatter / divisor``, their share of the trace and unit eigenvectors.

    ``scatter`` is symmetric, holds Python integers and has no negative
    eigenvalue.  Only positive eigenvalues are returned, so there may be
    fewer than ``count``.
    """
    trace = int(np.trace(scatter)) if len(scatter) else 0
    if not trace:
        return []
    polynomial = characteristic_polynomial(spark, scatter)
    bits = max(0, ROOT_BITS - trace.bit_length())
    scaled = [c << bits * (len(scatter) - k) for k, c in enumerate(polynomial)]
    matrix, found = scatter * (1 << bits), []
    roots = greatest_roots(scaled, count, trace << bits)
    for k, root in enumerate(roots):
        shared = [found[j].vector for j in range(k) if roots[j] - root <= root >> CLUSTER_BITS]
        found.append(Component(root / (divisor << bits), root / (trace << bits), null_vector(matrix, root, shared, k)))
    return found
