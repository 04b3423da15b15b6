"""Whitening of embeddings from the exact characteristic polynomial of their scatter.

Vectors are rounded to whole numbers, so their scatter matrix is one of exact integers.
Its characteristic polynomial is computed modulo many primes, each by reduction to
Hessenberg form, and put together by Chinese remaindering.  The polynomial has only real
roots, so the sign changes of its shifted coefficients tell how many lie above a point.
That isolates the largest ones, which are then narrowed down to 120 bits.  The vectors
of the components come from inverse iteration in long decimal arithmetic.
"""

from __future__ import annotations

import decimal
from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coinfold.llm.common import stored

#: Whole numbers of this many bits are the largest that take part.
ENTRY_BITS = 40
ROOT_BITS = 120
DIGITS = decimal.Context(prec=100)


def rounded(vector: Column, scale: int) -> Column:
    """Entries times ``scale``, rounded down; null unless all are finite and of at most 40 bits."""
    usable = F.forall(vector, lambda c: F.coalesce(F.abs(c.cast("double") * scale) < float(2**ENTRY_BITS), F.lit(False)))
    return F.when(usable & (F.size(vector) > 0), F.transform(vector, lambda c: F.floor(c.cast("double") * scale)))


def exact_sums(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The matrix product of whole numbers, as Python integers."""
    bound = int(np.abs(left).max(initial=0)) * int(np.abs(right).max(initial=0)) * max(1, left.shape[1])
    if bound < 2**53:
        return (left.astype(float) @ right.astype(float)).astype(np.int64).astype(object)
    return left.astype(object) @ right.astype(object)


def scatter(fit: DataFrame, size: int) -> tuple[int, np.ndarray, np.ndarray]:
    """Number of vectors, sums of their entries, and their scatter times that number."""

    def summed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total: np.ndarray | int = 0
        for part in batches:
            if len(part):
                x = np.stack(part["x"].to_list())
                x = np.hstack([np.ones((len(x), 1), np.int64), x])
                total = total + exact_sums(x.T, x)
        if not isinstance(total, int):
            yield pd.DataFrame({"place": np.arange(total.size), "value": [str(v) for v in total.ravel()]})

    rows = fit.select("x").mapInPandas(summed, "place int, value string").groupBy("place").agg(
        F.sum(F.col("value").cast("decimal(38,0)")).alias("value")).collect()
    products = np.zeros((size + 1) ** 2, object)
    for row in rows:
        products[row.place] = int(row.value)
    products = products.reshape(size + 1, size + 1)
    n, sums = products[0, 0], products[0, 1:]
    return n, sums, n * products[1:, 1:] - np.outer(sums, sums)


def primes_below(limit: int, product: int) -> list[int]:
    """The largest primes below ``limit`` whose product exceeds ``product``."""
    sieve = np.ones(int(limit**0.5) + 2, bool)
    sieve[:2] = False
    for k in range(2, int(len(sieve) ** 0.5) + 1):
        sieve[k * k::k] = False
    small, found, number = np.nonzero(sieve)[0], [], limit - 1 + limit % 2
    while product > 0:
        if (number % small).all():
            found.append(number)
            product //= number
        number -= 2
    return found


def polynomials(matrix: np.ndarray, primes: np.ndarray) -> np.ndarray:
    """Coefficients of det(x - matrix) modulo each prime, highest power first."""
    p, size = primes.astype(np.int64), len(matrix)
    h = np.stack([(matrix % int(q)).astype(np.int64) for q in p])
    every, p1, p2 = np.arange(len(p)), p[:, None], p[:, None, None]

    def inverse(values: np.ndarray) -> np.ndarray:
        return np.array([pow(int(v), -1, int(q)) if v else 0 for v, q in zip(values, p)], np.int64)

    for k in range(size - 2):
        # Bring an entry other than zero below the diagonal, then clear the rest of the column.
        pivot = k + 1 + (h[:, k + 1:, k] != 0).argmax(axis=1)
        h[every, k + 1], h[every, pivot] = h[every, pivot], h[every, k + 1]
        h[every, :, k + 1], h[every, :, pivot] = h[every, :, pivot], h[every, :, k + 1]
        factor = h[:, k + 2:, k] * inverse(h[:, k + 1, k])[:, None] % p1
        h[:, k + 2:] = (h[:, k + 2:] - factor[:, :, None] * h[:, k + 1][:, None] % p2) % p2
        h[:, :, k + 1] = (h[:, :, k + 1] + (h[:, :, k + 2:] * factor[:, None] % p2).sum(axis=2)) % p1
    # Polynomials of the leading blocks, lowest power first.
    found = np.zeros((size + 1, len(p), size + 1), np.int64)
    found[0, :, 0] = 1
    for k in range(size):
        found[k + 1, :, 1:] = found[k, :, :-1]
        found[k + 1] -= h[:, k, k, None] * found[k] % p1
        below = np.ones(len(p), np.int64)
        for row in range(k - 1, -1, -1):
            below = below * h[:, row + 1, row] % p
            found[k + 1] -= (h[:, row, k] * below % p)[:, None] * found[row] % p1
        found[k + 1] %= p1
    return found[size][:, ::-1]


def characteristic_polynomial(spark: SparkSession, matrix: np.ndarray) -> list[int]:
    """Exact coefficients for a matrix without negative eigenvalues; the primes are dealt to tasks."""
    size = len(matrix)
    # No coefficient is larger than those of the polynomial with all roots at their mean.
    primes = primes_below(2**31, 2 * (2 + int(np.trace(matrix)) // size) ** size)

    def solved(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in batches:
            if len(part):
                yield part.assign(rest=list(polynomials(matrix, part["prime"].to_numpy())))

    tasks = min(len(primes), spark.sparkContext.defaultParallelism)
    rows = spark.createDataFrame([(q,) for q in primes], "prime long").repartition(tasks) \
        .mapInPandas(solved, "prime long, rest array<long>").collect()
    modulus, coefficients = 1, [0] * (size + 1)
    for row in rows:
        step = pow(modulus, -1, row.prime)
        coefficients = [c + modulus * ((r - c) * step % row.prime) for c, r in zip(coefficients, row.rest)]
        modulus *= row.prime
    return [c - modulus if 2 * c > modulus else c for c in coefficients]


def roots_above(polynomial: list[int], point: int) -> int:
    """Number of roots above ``point``, if all are real: sign changes after a shift to it."""
    shifted = polynomial[:]
    for end in range(len(shifted), 1, -1):
        for k in range(1, end):
            shifted[k] += point * shifted[k - 1]
    signs = [c > 0 for c in shifted if c]
    return sum(a != b for a, b in zip(signs, signs[1:]))


def largest_roots(polynomial: list[int], number: int, bound: int) -> list[int]:
    """The largest roots, each rounded up to a whole number; all lie from 0 to ``bound``."""
    found = []
    for place in range(1, number + 1):
        low, high, above_low, above_high = -1, bound, len(polynomial) - 1, 0
        while high - low > 1:
            middle = (low + high) // 2
            if above_low - above_high > 1:
                above = roots_above(polynomial, middle)
            else:
                # One root is left between the two, so the sign tells on which side it is.
                value = 0
                for c in polynomial:
                    value = value * middle + c
                above = above_high + int(value != 0 and (value < 0) != (above_high % 2 == 1))
            if above >= place:
                low, above_low = middle, above
            else:
                high, above_high = middle, above
        found.append(high)
    return found


def null_vector(matrix: np.ndarray, root: Decimal, others: list[np.ndarray], seed: int) -> np.ndarray:
    """Unit vector that the matrix only stretches by ``root``, at right angles to ``others``."""
    size = len(matrix)
    rows = np.array([[DIGITS.create_decimal(int(v)) for v in row] for row in matrix], object)
    rows[np.arange(size), np.arange(size)] -= root
    tiny = max(abs(root), Decimal(1)) * Decimal(10) ** (10 - DIGITS.prec)
    vector = np.array([Decimal(int(v)) for v in np.random.default_rng(seed).integers(1, 1000, size)], object)
    for _ in range(3):
        a = np.column_stack([rows, vector])
        for k in range(size):
            pivot = k + int(np.abs(a[k:, k]).argmax())
            a[[k, pivot]] = a[[pivot, k]]
            a[k, k] = a[k, k] if abs(a[k, k]) > tiny else tiny
            a[k + 1:] -= np.outer(a[k + 1:, k] / a[k, k], a[k])
        for k in range(size - 1, -1, -1):
            vector[k] = (a[k, size] - (a[k, k + 1:size] @ vector[k + 1:] if k + 1 < size else 0)) / a[k, k]
        for _ in range(2):
            vector = vector / (vector @ vector).sqrt()
            for other in others:
                vector = vector - (vector @ other) * other
        vector = vector / (vector @ vector).sqrt()
    return vector


@dataclass
class Whitening:
    """Number of fitted vectors, their sums, and the directions, deviations and shares of the components."""

    n: int
    sums: np.ndarray
    directions: np.ndarray
    deviations: np.ndarray
    explained: list[float]

    def centred(self, vectors: list[np.ndarray]) -> np.ndarray:
        """Vectors times n without the sums, exact."""
        x = np.stack(vectors)
        if self.n * int(np.abs(x).max()) + max(abs(s) for s in self.sums) < 2**62:
            return self.n * x - self.sums.astype(np.int64)
        return self.n * x.astype(object) - self.sums

    def whitened(self, centred: np.ndarray) -> np.ndarray:
        return (centred / self.n).astype(float) @ self.directions.T / self.deviations


def fit(vectors: DataFrame, size: int, components: int) -> Whitening:
    """Learn the components with variance, at most ``components``, from different vectors ``x``."""
    n, sums, matrix = scatter(vectors, size)
    trace = int(np.trace(matrix))
    if not trace:
        return Whitening(n, sums, np.zeros((0, size)), np.zeros(0), [])
    shift = max(0, ROOT_BITS - trace.bit_length())
    polynomial = [c << shift * k for k, c in enumerate(characteristic_polynomial(vectors.sparkSession, matrix))]
    with decimal.localcontext(DIGITS):
        roots = [Decimal(r) / (1 << shift) for r in largest_roots(polynomial, min(components, size), trace << shift)]
        # The rest of a root without variance is less than one unit.
        roots = [r for r in roots if r * (1 << shift) > 1]
        found: list[np.ndarray] = []
        for k, root in enumerate(roots):
            found.append(null_vector(matrix, root, found, k))
        return Whitening(n, sums, np.array(found, float), np.array([float(r.sqrt() / n) for r in roots]),
                         [float(r / trace) for r in roots])


def identity_error(vectors: DataFrame, model: Whitening) -> float | None:
    """Largest difference of the whitened vectors' covariance from the identity matrix."""
    k = len(model.explained)
    if not k:
        return None

    def summed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((k + 1, k + 1))
        for part in batches:
            if len(part):
                w = model.whitened(model.centred(part["x"].to_list()))
                w = np.hstack([np.ones((len(w), 1)), w])
                total += w.T @ w
        yield pd.DataFrame({"place": np.arange(total.size), "value": total.ravel()})

    rows = vectors.select("x").mapInPandas(summed, "place int, value double").groupBy("place").agg(F.sum("value").alias("v")).collect()
    products = np.array([r.v for r in sorted(rows)]).reshape(k + 1, k + 1) / model.n
    return float(np.abs(products[1:, 1:] - np.outer(products[0, 1:], products[0, 1:]) - np.eye(k)).max())


def whiten(rows: DataFrame, components: int = 4, scale: int = 256) -> DataFrame:
    """Whitened values of each vector, one row for each of the largest ``components``.

    ``rows`` has vec_id and vector.  Entries are multiplied by ``scale`` and rounded down.
    The components are those of all different rounded vectors, each counted once.  Vectors
    that are null or empty, hold null or non-finite entries or some of more than 40 bits,
    or have another length than most, take no part.  Repeated rows and null ids stay.
    Returns vec_id, component (from 1, by falling variance), n (fitted vectors), deviation
    (squared distance of n times the vector from the sums; null beyond 64 bits), whitened,
    explained (share of the variance) and identity_error (how far the covariance of the
    whitened values is from the identity).  Components without variance have no rows.
    """
    rows = rows.select("vec_id", rounded(F.col("vector"), scale).alias("x")).where("x is not null")
    most = rows.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    rows = rows.where(F.size("x") == (most.size if most else 0))
    vectors = stored(rows.select("x").distinct())
    model = fit(vectors, most.size if most else 1, components)
    error = identity_error(vectors, model)

    @F.pandas_udf("struct<deviation:long,whitened:array<double>>")
    def apply(x: pd.Series) -> pd.DataFrame:
        if not len(x):
            return pd.DataFrame({"deviation": [], "whitened": []})
        centred = model.centred(x.to_list())
        if int(np.abs(centred).max()) ** 2 * centred.shape[1] >= 2**63:
            centred = centred.astype(object)
        deviation = [int(d) if d < 2**63 else None for d in (centred * centred).sum(axis=1)]
        return pd.DataFrame({"deviation": pd.array(deviation, "Int64"), "whitened": list(model.whitened(centred))})

    shares = F.array(*[F.lit(e) for e in model.explained]).cast("array<double>")
    return rows.select("vec_id", apply("x").alias("own")).select(
        "vec_id", "own.deviation", F.posexplode("own.whitened").alias("place", "whitened")).select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation", "whitened",
        F.get(shares, "place").alias("explained"), F.lit(error).cast("double").alias("identity_error"))
