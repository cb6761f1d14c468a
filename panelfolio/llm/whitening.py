"""Whitening of integer vectors by the exact characteristic polynomial of their scatter.

Spark sums the integer products of all vectors.  What follows depends on the
number of dimensions only: the scatter's characteristic polynomial comes from
Hessenberg reduction modulo many primes and Chinese remaindering; sign changes
of the shifted polynomial count its roots, which are real, so bisection isolates
them in exact arithmetic; inverse iteration with many digits gives the null
space of each root, the component.  Nothing is rounded before the components
are, so correlated or far off-centre vectors lose no digits.
"""

from __future__ import annotations

import decimal
import math
from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelfolio.llm.steps import ROW, settle
from panelfolio.store import TableStore

MOST_COMPONENTS = 32
# Binary digits after the point of an eigenvalue of the integer scatter.
ROOT_BITS = 96
DIGITS = 80
EXACT_FLOAT = 2**53


def integer_matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(len(column), -1)


def exact_gram(x: np.ndarray) -> np.ndarray:
    """``x.T @ x`` as Python integers, by floating point where that is exact."""
    largest = int(np.abs(x).max(initial=0))
    if largest * largest * len(x) < EXACT_FLOAT:
        return (x.T.astype(np.float64) @ x.astype(np.float64)).astype(np.int64).astype(object)
    whole = x.astype(object)
    return whole.T @ whole


def usable_vectors(vectors: DataFrame, column: str) -> DataFrame:
    """Rows whose array is not null, not empty, has no null entry, and has the usual length (of several, the shortest)."""
    whole = vectors.where((F.size(column) > 0) & ~F.exists(column, lambda x: x.isNull()))
    length = whole.agg(F.mode(F.size(column), True)).first()[0]
    return whole.where(F.size(column) == (length or 0))


def scatter(vectors: DataFrame, column: str) -> tuple[int, list[int], np.ndarray]:
    """Number of vectors n, their sum s, and the exact n * sum(x x') - s s'.

    Tasks add up products around a common vector, which keeps the numbers small
    and does not change the result.
    """
    first = vectors.select(column).first()
    if first is None:
        return 0, [], np.zeros((0, 0), object)
    around, d = np.array(first[0], np.int64), len(first[0])
    upper = np.triu_indices(d)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, total, products = 0, np.zeros(d, object), np.zeros((d, d), object)
        for batch in batches:
            if len(batch):
                x = integer_matrix(batch[column]) - around
                n, total, products = n + len(x), total + x.sum(axis=0).astype(object), products + exact_gram(x)
        values = [n, *total, *products[upper]]
        yield pa.RecordBatch.from_arrays([pa.array(range(len(values)), pa.int32()), pa.array([Decimal(int(v)) for v in values], pa.decimal128(38, 0))], ["i", "v"])

    rows = vectors.select(column).mapInArrow(add_up, "i int, v decimal(38,0)").groupBy("i").agg(F.sum("v").alias("v")).collect()
    values = [int(v) for _, v in sorted((r.i, r.v) for r in rows)]
    n, total = values[0], np.array(values[1 : d + 1], object)
    products = np.zeros((d, d), object)
    products[upper] = values[d + 1 :]
    products = products + products.T - np.diag(np.diag(products))
    return n, [int(t) + n * int(a) for t, a in zip(total, around, strict=True)], n * products - np.outer(total, total)


def primes_below(limit: int, bits: int) -> list[int]:
    """The largest primes below ``limit`` whose product has over ``bits`` binary digits."""
    small = [p for p in range(2, math.isqrt(limit) + 1) if all(p % q for q in range(2, math.isqrt(p) + 1))]
    found, have, high = [], 0.0, limit
    while have <= bits:
        low = high - 1_000_000
        alive = np.ones(high - low, bool)
        for p in small:
            alive[-low % p :: p] = False
        for p in reversed((np.nonzero(alive)[0] + low).tolist()):
            found.append(p)
            have += math.log2(p) - 1e-9
            if have > bits:
                return found
        high = low
    return found


def polynomials_modulo(matrix: np.ndarray, primes: list[int]) -> np.ndarray:
    """Characteristic polynomials of an integer matrix modulo each prime, lowest power first, leading 1."""
    d, p = len(matrix), np.array(primes, np.int64)
    a = np.stack([(matrix % q).astype(np.int64) for q in primes])
    each = np.arange(len(primes))
    for k in range(d - 2):  # similarity transforms that clear the column below the subdiagonal
        pivot = k + 1 + np.argmax(a[:, k + 1 :, k] != 0, axis=1)
        swap = a[each, pivot].copy()
        a[each, pivot], a[:, k + 1] = a[:, k + 1].copy(), swap
        swap = a[each, :, pivot].copy()
        a[each, :, pivot], a[:, :, k + 1] = a[:, :, k + 1].copy(), swap
        inverse = np.array([pow(int(v), -1, q) if v else 0 for v, q in zip(a[:, k + 1, k], primes, strict=True)], np.int64)
        factor = a[:, k + 2 :, k] * inverse[:, None] % p[:, None]
        a[:, k + 2 :] = (a[:, k + 2 :] - factor[:, :, None] * a[:, None, k + 1] % p[:, None, None]) % p[:, None, None]
        for i in range(k + 2, d):
            a[:, :, k + 1] = (a[:, :, k + 1] + factor[:, i - k - 2, None] * a[:, :, i]) % p[:, None]
    known = [np.zeros((len(primes), d + 1), np.int64)]
    known[0][:, 0] = 1
    for k in range(1, d + 1):  # expand the determinant of the leading k x k part along its last column
        last = known[k - 1]
        new = np.zeros_like(last)
        new[:, 1:] = last[:, :-1]
        new = (new - a[:, k - 1, k - 1, None] * last) % p[:, None]
        below = np.ones(len(primes), np.int64)
        for i in range(k - 1, 0, -1):
            below = below * a[:, i, i - 1] % p
            new = (new - (below * a[:, i - 1, k - 1] % p)[:, None] * known[i - 1]) % p[:, None]
        known.append(new)
    return known[d]


def characteristic_polynomial(matrix: np.ndarray) -> list[int]:
    """The exact polynomial det(t - matrix) of a positive semidefinite integer matrix, lowest power first."""
    d, trace = len(matrix), sum(int(v) for v in np.diag(matrix))
    # No coefficient exceeds (1 + trace) ** d; one more digit holds the sign.
    primes = primes_below(2**31, d * (trace + 1).bit_length() + 2)
    remainders = polynomials_modulo(matrix, primes)
    product = math.prod(primes)
    weights = [(product // q) * pow(product // q, -1, q) for q in primes]
    found = [sum(int(r) * w for r, w in zip(column, weights, strict=True)) % product for column in remainders.T]
    return [c - product if c > product // 2 else c for c in found]


def roots_above(polynomial: list[int], point: int) -> int:
    """How many roots of a polynomial with real roots only exceed ``point``: the sign changes of p(t + point)."""
    c = polynomial[:]
    for i in range(len(c) - 1):
        for j in range(len(c) - 2, i - 1, -1):
            c[j] += point * c[j + 1]
    signs = [v > 0 for v in c if v]
    return sum(a != b for a, b in zip(signs, signs[1:]))


def value_at(polynomial: list[int], point: int) -> int:
    total = 0
    for c in reversed(polynomial):
        total = total * point + c
    return total


def largest_roots(polynomial: list[int], most: int, bits: int = ROOT_BITS) -> list[tuple[int, int]]:
    """The largest positive roots in units of 2**-bits, rounded down, with how many roots lie there; largest first."""
    d = len(polynomial) - 1
    found: list[tuple[int, int]] = []
    top = 1 << max(0, -polynomial[d - 1]).bit_length()  # the sum of the roots is an upper bound
    positive = roots_above(polynomial, 0)
    waiting = [(0, top, positive, 0)]  # roots over low up to high: those over low, less those over high
    while waiting and sum(n for _, n in found) < most:
        low, high, over_low, over_high = waiting.pop()
        if over_low == over_high:
            continue
        if over_low - over_high == 1 or high - low == 1:
            found += refine(polynomial, low, high, over_low - over_high, bits)
            continue
        middle = (low + high) // 2
        over = roots_above(polynomial, middle)
        waiting += [(low, middle, over_low, over), (middle, high, over, over_high)]
    return found


def refine(polynomial: list[int], low: int, high: int, n: int, bits: int) -> list[tuple[int, int]]:
    """Place the ``n`` roots over ``low`` up to ``high`` to ``bits`` digits after the point."""
    d = len(polynomial) - 1
    fine = [c << (bits * (d - i)) for i, c in enumerate(polynomial)]
    spans, found = [(low << bits, high << bits, n)], []
    while spans:
        low, high, n = spans.pop()
        if n == 1:
            found.append((single_root(fine, low, high), 1))
        elif n and high - low == 1:
            found.append((low, n))
        elif n:
            middle = (low + high) // 2
            upper = roots_above(fine, middle) - roots_above(fine, high)
            spans += [(low, middle, n - upper), (middle, high, upper)]
    return found


def single_root(fine: list[int], low: int, high: int) -> int:
    """The only root over ``low`` up to ``high``, rounded down, by the sign of the exact values between them."""
    above = value_at(fine, high)
    if not above:
        return high
    while high - low > 1:
        middle = (low + high) // 2
        value = value_at(fine, middle)
        if not value:
            return middle
        low, high = (low, middle) if (value > 0) == (above > 0) else (middle, high)
    return low


def null_space(matrix: np.ndarray, root: int, n: int, bits: int = ROOT_BITS) -> np.ndarray:
    """``n`` orthonormal vectors (rows) that ``matrix`` stretches by ``root`` / 2**bits, by inverse iteration."""
    d = len(matrix)
    with decimal.localcontext(decimal.Context(prec=DIGITS)):
        tiny = Decimal(2) ** -(2 * bits)
        rows = np.array([[Decimal(int(v)) for v in row] for row in matrix], object)
        rows[np.diag_indices(d)] -= Decimal(root) / Decimal(2) ** bits
        draws = np.random.default_rng(0).integers(-999, 1000, (d, n))
        right = np.array([[Decimal(int(v)) for v in row] for row in draws], object)
        for k in range(d):
            pivot = k + int(np.argmax(np.abs(rows[k:, k])))
            rows[[k, pivot]], right[[k, pivot]] = rows[[pivot, k]], right[[pivot, k]]
            if not rows[k, k]:
                rows[k, k] = tiny
            factor = rows[k + 1 :, k] / rows[k, k]
            rows[k + 1 :] -= factor[:, None] * rows[k]
            right[k + 1 :] -= factor[:, None] * right[k]
        for k in range(d - 1, -1, -1):
            right[k] = (right[k] - rows[k, k + 1 :] @ right[k + 1 :]) / rows[k, k]
        found: list[np.ndarray] = []
        for vector in right.T:
            vector = vector / max(abs(v) for v in vector)
            for _ in range(2):
                for other in found:
                    vector = vector - (vector @ other) * other
            found.append(vector / (vector @ vector).sqrt())
        return np.array(found, object).astype(np.float64)


@dataclass(frozen=True)
class Whitening:
    """What turns vectors into whitened ones: their number and sum, and components (rows) with their eigenvalues."""

    n: int
    total: list[int]
    components: np.ndarray
    eigenvalues: np.ndarray
    explained: np.ndarray


def fit(vectors: DataFrame, column: str, most: int = MOST_COMPONENTS) -> Whitening:
    """Components of all ``vectors``, arrays of equally many longs, by falling eigenvalue of their covariance.

    Directions in which the vectors do not vary have no component.
    """
    n, total, matrix = scatter(vectors, column)
    trace = sum(int(v) for v in np.diag(matrix))
    if not trace:
        return Whitening(n, total, np.zeros((0, len(total))), np.zeros(0), np.zeros(0))
    roots = largest_roots(characteristic_polynomial(matrix), most)
    components = np.concatenate([null_space(matrix, root, k) for root, k in roots])[:most]
    values = [root for root, k in roots for _ in range(k)][:most]
    return Whitening(n, total, components, np.array([v / (n * n << ROOT_BITS) for v in values]),
                     np.array([v / (trace << ROOT_BITS) for v in values]))


def whiten(store: TableStore, vectors: DataFrame, column: str = "x", most: int = MOST_COMPONENTS) -> DataFrame:
    """The other columns of ``vectors`` with what whitening makes of ``column``, an array of longs.

    Adds ``n``, the number of vectors; ``deviation``, the exact squared distance
    of n times the vector from the sum of all; ``whitened`` and ``explained``,
    a value for each component; and ``identity_error``, how far the covariance of
    the whitened values is from the identity at most.  These replace columns of
    the same names.  Vectors that are null or empty, hold a null or have another
    length than most are left out; repeated ones count each time.  Without
    vectors or any variation there are no components, and ``whitened`` is empty.
    """
    usable = usable_vectors(vectors, column)
    model = fit(usable, column, most)
    added = ["n", "deviation", "whitened", "explained", "identity_error"]
    kept = [c for c in vectors.columns if c not in [*added, column]]
    n, total, count = model.n, np.array(model.total, object), len(model.components)
    scaled = model.components.T / np.sqrt(model.eigenvalues)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            x = integer_matrix(batch[column])
            largest = n * int(np.abs(x).max()) + max(abs(t) for t in model.total)
            off = n * x - total.astype(np.int64) if largest < 2**62 else n * x.astype(object) - total
            widest = int(np.abs(off).max())
            if widest * widest * x.shape[1] >= 2**62:
                off = off.astype(object)
            far = (off * off).sum(axis=1)
            values = (off / n).astype(np.float64) @ scaled
            whitened = pa.ListArray.from_arrays(np.arange(len(x) + 1, dtype=np.int32) * count, pa.array(values.ravel()))
            yield pa.RecordBatch.from_arrays([batch["row"], pa.array([Decimal(int(v)) for v in far], pa.decimal128(38, 0)), whitened], ["row", "deviation", "whitened"])

    packed = usable.select(F.struct(F.lit(0).alias(ROW), *(F.col(f"`{c}`") for c in kept)).alias("row"), column)
    schema = packed.select("row").schema.add("deviation", T.DecimalType(38, 0)).add("whitened", T.ArrayType(T.DoubleType()))
    table = settle(store, packed.mapInArrow(project, schema), "whitened")
    return table.select(
        *(F.col(f"row.`{c}`") for c in kept), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
        F.lit(model.explained.tolist()).cast("array<double>").alias("explained"),
        F.lit(identity_error(table, count)).cast("double").alias("identity_error"))


def identity_error(table: DataFrame, count: int) -> float | None:
    """The largest entry of the covariance of ``whitened``, less the identity."""
    if not count:
        return None

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((count + 1, count + 1))
        for batch in batches:
            w = batch["whitened"].flatten().to_numpy(zero_copy_only=False).reshape(len(batch), count)
            w = np.hstack([w, np.ones((len(w), 1))])
            sums += w.T @ w
        yield pa.RecordBatch.from_arrays([pa.array(range(sums.size), pa.int32()), pa.array(sums.ravel())], ["i", "v"])

    rows = table.select("whitened").mapInArrow(add_up, "i int, v double").groupBy("i").agg(F.sum("v").alias("v")).collect()
    sums = np.array([v for _, v in sorted((r.i, r.v) for r in rows)]).reshape(count + 1, count + 1)
    mean = sums[-1, :-1] / sums[-1, -1]
    return float(np.abs(sums[:-1, :-1] / sums[-1, -1] - np.outer(mean, mean) - np.eye(count)).max())
