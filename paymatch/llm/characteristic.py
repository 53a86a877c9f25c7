"""Eigenvalues and eigenvectors of an integer matrix from its exact characteristic polynomial.

The polynomial is computed modulo many primes and put together by Chinese
remaindering, so no digit is lost. Its roots are all real and not negative for a
scatter matrix, so the number of roots above a value is exactly the number of sign
changes of the polynomial shifted there. Halving intervals by that count encloses
each root as tightly as wanted, however close or equal the roots are.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from math import comb, isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

#: Binary digits that separate the ends of a root's interval from the matrix's trace.
ROOT_BITS = 160
#: Primes that one task handles together.
TASK_PRIMES = 16


def large_primes() -> Iterator[int]:
    """Primes below 2**31, falling; products of two residues fit 64 bits."""
    small = [p for p in range(3, isqrt(1 << 31) + 1, 2) if all(p % q for q in range(3, isqrt(p) + 1, 2))]
    return (n for n in range((1 << 31) - 1, 1 << 30, -2) if all(n % p for p in small))


def _hessenberg(h: np.ndarray, primes: np.ndarray) -> None:
    """Bring each matrix to Hessenberg form by similar steps, modulo its prime."""
    which, p = np.arange(len(h)), primes[:, None]
    for m in range(1, h.shape[1] - 1):
        pivot = m + (h[:, m:, m - 1] != 0).argmax(axis=1)
        h[which, pivot], h[which, m] = h[which, m].copy(), h[which, pivot].copy()
        h[which, :, pivot], h[which, :, m] = h[which, :, m].copy(), h[which, :, pivot].copy()
        inverse = np.array([pow(int(x), -1, int(q)) if x else 0 for x, q in zip(h[:, m, m - 1], primes)])
        factor = h[:, m + 1:, m - 1] * inverse[:, None] % p
        h[:, m + 1:] = (h[:, m + 1:] - factor[:, :, None] * h[:, m, None] % p[:, :, None]) % p[:, :, None]
        h[:, :, m] = (h[:, :, m] + (h[:, :, m + 1:] * factor[:, None] % p[:, :, None]).sum(axis=2)) % p


def polynomials_modulo(matrices: np.ndarray, primes: np.ndarray) -> np.ndarray:
    """Characteristic polynomial of each matrix modulo its prime; the constant comes first."""
    h, size = matrices.copy(), matrices.shape[1]
    _hessenberg(h, primes)
    p = primes[:, None]
    found = np.zeros((size + 1, len(primes), size + 1), np.int64)
    found[0, :, 0] = 1
    for k in range(1, size + 1):
        found[k, :, 1:] = found[k - 1, :, :-1]
        found[k] = (found[k] - h[:, k - 1, k - 1, None] * found[k - 1] % p) % p
        chain = np.ones(len(primes), np.int64)
        for i in range(k - 1, 0, -1):
            chain = chain * h[:, i, i - 1] % primes
            found[k] = (found[k] - (chain * h[:, i - 1, k - 1] % primes)[:, None] * found[i - 1] % p) % p
    return found[size]


def characteristic_polynomial(spark: SparkSession, matrix: Sequence[Sequence[int]]) -> list[int]:
    """Coefficients of a positive semidefinite integer matrix's polynomial, constant first.

    Their size is bounded by the trace, which tells how many primes are needed.
    Spark deals the primes out to its tasks.
    """
    size, trace = len(matrix), sum(matrix[i][i] for i in range(len(matrix)))
    bound = max(comb(size, k) * (trace // size + 1) ** k for k in range(size + 1))
    primes, product = [], 1
    for prime in large_primes():
        if product > bound:
            break
        primes.append(prime)
        product *= prime
    rows = [[str(x) for x in row] for row in matrix]

    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        whole = np.array([[int(x) for x in row] for row in rows], object)
        for batch in batches:
            own = batch["prime"].to_numpy()
            for i in range(0, len(own), TASK_PRIMES):
                part = own[i:i + TASK_PRIMES]
                residues = np.stack([(whole % int(p)).astype(np.int64) for p in part])
                yield pa.RecordBatch.from_arrays([pa.array(part), pa.array(list(polynomials_modulo(residues, part)))], ["prime", "rest"])

    dealt = spark.createDataFrame([(p,) for p in primes], "prime long").repartition(len(primes) // TASK_PRIMES + 1)
    rests = {row["prime"]: row["rest"] for row in dealt.mapInArrow(reduce, "prime long, rest array<long>").collect()}
    shares = {p: product // p * pow(product // p, -1, p) for p in primes}
    sizes = [sum(rests[p][k] * share for p, share in shares.items()) for k in range(size + 1)]
    # The signs alternate, as no root is negative.
    return [(s if (size - k) % 2 == 0 else -s) % product * (1 if (size - k) % 2 == 0 else -1) for k, s in enumerate(sizes)]


def _roots_above(polynomial: list[int], value: int) -> int:
    """How many roots exceed ``value``, each as often as it occurs."""
    shifted = list(polynomial)
    for i in range(len(shifted) - 1):
        for j in range(len(shifted) - 2, i - 1, -1):
            shifted[j] += value * shifted[j + 1]
    signs = [c > 0 for c in shifted if c]
    return sum(a != b for a, b in zip(signs[:-1], signs[1:]))


def largest_roots(polynomial: list[int], count: int) -> list[tuple[int, int]]:
    """The largest ``count`` roots with repetition, as fractions (numerator, denominator) from above."""
    size = len(polynomial) - 1
    trace = -polynomial[-2]
    spare = max(0, ROOT_BITS - trace.bit_length())
    scaled = [c << spare * (size - k) for k, c in enumerate(polynomial)]
    roots, high = [], (trace << spare) + 1
    for place in range(1, count + 1):
        low = -1
        while high - low > 1:
            middle = (low + high) // 2
            low, high = (middle, high) if _roots_above(scaled, middle) >= place else (low, middle)
        roots.append((high, 1 << spare))
    return roots


def null_vectors(matrix: np.ndarray, values: Sequence[float], rounds: int = 4) -> np.ndarray:
    """A unit eigenvector for each of the falling eigenvalues, by inverse iteration.

    Each is kept at right angles to those before, so equal eigenvalues get a basis
    of their common space.
    """
    size = len(matrix)
    start, found = np.random.default_rng(1), np.zeros((0, size))
    nudge = np.spacing(max(values)) * size
    for value in values:
        shifted = matrix - (value + nudge) * np.eye(size)
        vector = start.standard_normal(size)
        for _ in range(rounds):
            vector = np.linalg.solve(shifted, vector)
            for _ in range(2):
                vector -= found.T @ (found @ vector)
            vector /= np.linalg.norm(vector)
        found = np.vstack([found, vector])
    return found
