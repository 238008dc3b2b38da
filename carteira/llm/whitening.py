"""Whitening of embeddings by exact principal components.

Vector entries become whole numbers (64 steps to the unit), so the scatter matrix of
any number of vectors is summed without rounding.  Its characteristic
polynomial is exact too: tasks reduce the matrix to Hessenberg form modulo
primes, and the Chinese remainder theorem joins their coefficients.  A symmetric
matrix has real roots only, for which Descartes' rule of signs counts exactly
how many lie above a number; bisection then isolates and refines every root.
Inverse iteration, close to the null space of the matrix less the root, gives
the component of each.

The driver holds matrices of the embedding's dimension, never vectors.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal, localcontext

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

STEPS = 64
#: Roots are found to this many binary places.
ROOT_BITS = 64
DIGITS = 50


@dataclass
class Whitening:
    """Count and sums of the fitted whole-number vectors, and unit components by falling variance."""

    count: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    explained: np.ndarray

    def centred(self, vectors: np.ndarray) -> np.ndarray:
        """``count`` times each vector's distance from the mean, exactly."""
        fits = self.count * max(1, int(np.abs(vectors).max(initial=0))) < 1 << 62
        return self.count * (vectors if fits else vectors.astype(object)) - (self.sums.astype(np.int64) if fits else self.sums)

    def whitened(self, vectors: np.ndarray) -> np.ndarray:
        return (self.centred(vectors).astype(float) / self.count) @ (self.components / np.sqrt(self.variances))


def whole_vectors(rows: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """(vec_id, vector) of the rows whose vectors have finite entries only; entries as whole steps, rounded down."""
    vector = F.col(vector_column).cast("array<double>")
    broken = F.exists(vector, lambda entry: entry.isNull() | F.isnan(entry) | (F.abs(entry) == float("inf")))
    return rows.where(vector.isNotNull() & (F.size(vector) > 0) & ~broken).select(
        F.col(id_column).alias("vec_id"), F.transform(vector, lambda entry: F.floor(entry * STEPS)).alias("vector")
    )


def by_dimension(batch: pa.RecordBatch) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """A batch's rows of each vector length, with their vectors as a matrix."""
    sizes = pc.list_value_length(batch["vector"])
    for size in pc.unique(sizes).to_pylist():
        part = batch.filter(pc.equal(sizes, size))
        yield part, part["vector"].flatten().to_numpy().reshape(-1, size)


def exact_products(vectors: np.ndarray) -> np.ndarray:
    """Sums over all rows of the products of each two entries, the last entry being 1."""
    vectors = np.column_stack([vectors, np.ones(len(vectors), dtype=np.int64)])
    if int(np.abs(vectors).max()) ** 2 * len(vectors) < 1 << 53:
        products = vectors.astype(float)
        return (products.T @ products).astype(np.int64).astype(object)
    return vectors.T.astype(object) @ vectors.astype(object)


def scatter(vectors: DataFrame) -> tuple[int, np.ndarray, np.ndarray]:
    """Count, sums and count² times the covariance, exactly, of the vectors of the commonest length."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for _, matrix in by_dimension(batch):
                totals[matrix.shape[1]] = totals.get(matrix.shape[1], 0) + exact_products(matrix)
        for size, total in totals.items():
            upper = total[np.triu_indices(size + 1)]
            yield pa.record_batch(
                {
                    "size": pa.array(np.full(len(upper), size), pa.int32()),
                    "entry": pa.array(np.arange(len(upper)), pa.int32()),
                    "total": pa.array(list(map(Decimal, upper)), pa.decimal128(38, 0)),
                }
            )

    sums = vectors.select("vector").mapInArrow(add, "size int, entry int, total decimal(38,0)").groupBy("size", "entry").agg(F.sum("total").alias("total")).collect()
    if not sums:
        return 0, np.zeros(0, dtype=object), np.zeros((0, 0), dtype=object)
    totals: dict[int, dict[int, int]] = {}
    for row in sums:
        totals.setdefault(row["size"], {})[row["entry"]] = int(row["total"])
    size = max(totals, key=lambda size: (totals[size][len(totals[size]) - 1], size))
    products = np.zeros((size + 1, size + 1), dtype=object)
    products[np.triu_indices(size + 1)] = [totals[size][entry] for entry in range(len(totals[size]))]
    products = np.triu(products) + np.triu(products, 1).T
    count, own = products[-1, -1], products[-1, :-1]
    return count, own, count * products[:-1, :-1] - np.outer(own, own)


def primes_below(limit: int, bits: float) -> list[int]:
    """The largest primes below ``limit``, enough that their product has ``bits`` bits."""
    found: list[int] = []
    while bits > 0:
        limit -= 1
        # These three bases tell all primes below 2**32.
        if limit % 2 and all(passes_fermat(limit, base) for base in (2, 7, 61)):
            found.append(limit)
            bits -= math.log2(limit)
    return found


def passes_fermat(number: int, base: int) -> bool:
    """The Miller-Rabin test of one odd number in one base."""
    twos = ((number - 1) & (1 - number)).bit_length() - 1
    power = pow(base, (number - 1) >> twos, number)
    return power in (1, number - 1) or any(pow(base, (number - 1) >> twos << step, number) == number - 1 for step in range(1, twos))


def polynomials_modulo(matrix: np.ndarray, primes: np.ndarray) -> np.ndarray:
    """Coefficients of the characteristic polynomial modulo each prime, constant first."""
    size, lanes = len(matrix), np.arange(len(primes))
    p = primes[:, None]
    h = np.stack([(matrix % int(prime)).astype(np.int64) for prime in primes])
    for k in range(1, size - 1):
        pivot = k + (h[:, k:, k - 1] != 0).argmax(axis=1)
        h[lanes, pivot], h[:, k] = h[:, k].copy(), h[lanes, pivot]
        h[lanes, :, pivot], h[:, :, k] = h[:, :, k].copy(), h[lanes, :, pivot]
        inverse = np.array([pow(int(value), -1, int(prime)) if value else 0 for value, prime in zip(h[:, k, k - 1], primes, strict=True)])
        factors = h[:, k + 1 :, k - 1] * inverse[:, None] % p
        h[:, k + 1 :] = (h[:, k + 1 :] - factors[:, :, None] * h[:, None, k] % p[:, None]) % p[:, None]
        h[:, :, k] = (h[:, :, k] + (h[:, :, k + 1 :] * factors[:, None] % p[:, None]).sum(axis=2)) % p
    # Of each leading block, from that of the blocks before it.
    known = np.zeros((size + 1, len(primes), size + 1), dtype=np.int64)
    known[0, :, 0] = 1
    for k in range(size):
        known[k + 1, :, 1:] = known[k, :, :-1]
        known[k + 1] = (known[k + 1] - h[:, k, k, None] * known[k] % p) % p
        path = np.ones(len(primes), dtype=np.int64)
        for start in range(k - 1, -1, -1):
            path = path * h[:, start + 1, start] % primes
            known[k + 1] = (known[k + 1] - (path * h[:, start, k] % primes)[:, None] * known[start] % p) % p
    return known[size]


def characteristic_polynomial(spark: SparkSession, matrix: np.ndarray) -> list[int]:
    """Exact coefficients, constant first, for a matrix without negative roots."""
    size = len(matrix)
    # No coefficient exceeds their sum without signs, which is largest for equal roots.
    primes = primes_below(1 << 31, size * math.log2(1 + -(-int(np.trace(matrix)) // size)) + 2)

    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = np.array([primes[number] for number in batch["id"].to_pylist()])
            if len(own):
                yield pa.record_batch({"prime": pa.array(own), "rest": pa.array(polynomials_modulo(matrix, own).tolist(), pa.list_(pa.int64()))})

    tasks = min(len(primes), spark.sparkContext.defaultParallelism)
    rests = spark.range(0, len(primes), 1, tasks).mapInArrow(reduce, "prime long, rest array<long>").collect()
    whole = math.prod(primes)
    shares = [(whole // row["prime"]) * pow(whole // row["prime"], -1, row["prime"]) for row in rests]
    joined = [sum(share * row["rest"][power] for share, row in zip(shares, rests, strict=True)) % whole for power in range(size + 1)]
    return [value - whole if 2 * value > whole else value for value in joined]


def roots_above(polynomial: list[int], number: int) -> int:
    """How many roots of a polynomial with real roots only are greater than ``number``."""
    shifted = list(polynomial)
    for start in range(len(shifted) - 1):
        for power in range(len(shifted) - 2, start - 1, -1):
            shifted[power] += number * shifted[power + 1]
    signs = [value > 0 for value in shifted if value]
    return sum(a != b for a, b in zip(signs, signs[1:], strict=False))


def value_at(polynomial: list[int], number: int) -> int:
    value = 0
    for coefficient in reversed(polynomial):
        value = value * number + coefficient
    return value


def real_roots(polynomial: list[int], most: int, bits: int = ROOT_BITS) -> list[tuple[int, int]]:
    """(root, multiplicity) of the ``most`` greatest roots, falling, in units of 2 ** -``bits``, rounded up.

    The polynomial has whole coefficients and no root that is negative or not real.
    """
    size = len(polynomial) - 1
    scaled = [coefficient << bits * (size - power) for power, coefficient in enumerate(polynomial)]
    found: list[tuple[int, int]] = []
    # Roots are in (low, high]; the first number counts those above low, the second those above high.
    spans = [(-1, abs(scaled[-2]), size, 0)]
    while spans and sum(multiplicity for _, multiplicity in found) < most:
        low, high, over_low, over_high = spans.pop()
        if over_low == over_high:
            continue
        if over_low - over_high == 1:
            found.append((refined(scaled, low, high), 1))
        elif high - low == 1:
            found.append((high, over_low - over_high))
        else:
            middle = (low + high) // 2
            over_middle = roots_above(scaled, middle)
            spans += (low, middle, over_low, over_middle), (middle, high, over_middle, over_high)
    return found


def refined(polynomial: list[int], low: int, high: int) -> int:
    """The only root in (low, high], rounded up."""
    end = value_at(polynomial, high)
    while end and high - low > 1:
        middle = (low + high) // 2
        value = value_at(polynomial, middle)
        if not value:
            return middle
        if (value > 0) == (end > 0):
            high = middle
        else:
            low = middle
    return high


def null_vectors(matrix: np.ndarray, root: int, multiplicity: int) -> np.ndarray:
    """Unit vectors that the matrix stretches by ``root``, found by inverse iteration with ``DIGITS`` digits."""
    with localcontext() as context:
        context.prec = DIGITS
        size = len(matrix)
        decimals = np.vectorize(lambda value: Decimal(int(value)), otypes=[object])
        shifted = decimals(matrix) - np.diag([Decimal(root) / (1 << ROOT_BITS)] * size)
        least = max(Decimal(1), max(map(abs, shifted.ravel()))) * Decimal(10) ** (10 - DIGITS)
        chance = np.random.default_rng(0)
        vectors = decimals(chance.integers(1, 1000, (size, multiplicity)))
        swaps, factors = [], []
        for k in range(size):
            pivot = k + int(np.abs(shifted[k:, k]).argmax())
            shifted[[k, pivot]] = shifted[[pivot, k]]
            if abs(shifted[k, k]) < least:
                shifted[k, k] = least
            swaps.append(pivot)
            factors.append(shifted[k + 1 :, k] / shifted[k, k])
            shifted[k + 1 :, k:] -= np.outer(factors[k], shifted[k, k:])
        for _ in range(4):
            for k in range(size):
                vectors[[k, swaps[k]]] = vectors[[swaps[k], k]]
                vectors[k + 1 :] -= np.outer(factors[k], vectors[k])
            for k in range(size - 1, -1, -1):
                vectors[k] = (vectors[k] - shifted[k, k + 1 :] @ vectors[k + 1 :]) / shifted[k, k]
            for own in range(multiplicity):
                for other in range(own):
                    vectors[:, own] -= (vectors[:, own] @ vectors[:, other]) * vectors[:, other]
                vectors[:, own] /= (vectors[:, own] @ vectors[:, own]).sqrt()
        return vectors.astype(float)


def fit_whitening(vectors: DataFrame, most: int = 32) -> Whitening | None:
    """Components of all ``vectors`` (see ``whole_vectors``), ``most`` at most; None if there are no vectors.

    Vectors of other lengths than the commonest are not fitted.  Directions
    without any variance are no components.
    """
    spark = vectors.sparkSession
    count, sums, matrix = scatter(vectors)
    if not count:
        return None
    roots = [(root, multiplicity) for root, multiplicity in real_roots(characteristic_polynomial(spark, matrix), most) if root]
    if not roots:
        return Whitening(count, sums, np.zeros((len(sums), 0)), np.zeros(0), np.zeros(0))

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number in batch["id"].to_pylist():
                yield pa.record_batch({"id": pa.array([number]), "vectors": pa.array([null_vectors(matrix, *roots[number]).T.ravel().tolist()], pa.list_(pa.float64()))})

    solved = spark.range(0, len(roots), 1, min(len(roots), spark.sparkContext.defaultParallelism)).mapInArrow(solve, "id long, vectors array<double>").collect()
    components = np.concatenate([np.reshape(row["vectors"], (-1, len(sums))) for row in sorted(solved, key=lambda row: row["id"])])[:most].T
    values = [root for root, multiplicity in roots for _ in range(multiplicity)][:most]
    unit = 1 << ROOT_BITS
    total = int(np.trace(matrix)) * unit
    return Whitening(count, sums, components, np.array([root / (unit * count * count) for root in values]), np.array([root / total for root in values]))


def identity_error(vectors: DataFrame, model: Whitening) -> float:
    """Largest absolute entry of the whitened vectors' covariance less the identity."""
    size = model.components.shape[1]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            for _, matrix in by_dimension(batch):
                if matrix.shape[1] == len(model.sums):
                    whitened = model.whitened(matrix)
                    total += whitened.T @ whitened
        yield pa.record_batch({"entry": pa.array(np.arange(size * size), pa.int32()), "total": pa.array(total.ravel())})

    sums = vectors.select("vector").mapInArrow(add, "entry int, total double").groupBy("entry").agg((F.sum("total") / model.count).alias("covariance"))
    unit = F.when(F.col("entry") % (size + 1) == 0, 1.0).otherwise(0.0)
    return sums.agg(F.max(F.abs(F.col("covariance") - unit))).first()[0] or 0.0


def whiten(vectors: DataFrame, model: Whitening | None) -> DataFrame:
    """(vec_id, deviation, whitened) of all vectors of the fitted length.

    ``whitened`` lists the vector's distance from the mean along each component,
    in standard deviations.  ``deviation`` is the squared length of count times the
    whole vector's distance from the mean, exactly.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, matrix in by_dimension(batch):
                if model is not None and matrix.shape[1] == len(model.sums):
                    centred = model.centred(matrix)
                    fits = centred.dtype != object and float(np.abs(centred).max()) ** 2 * len(model.sums) < 1 << 62
                    squares = ((centred if fits else centred.astype(object)) ** 2).sum(axis=1)
                    deviation = pa.array(squares).cast(pa.decimal128(38, 0)) if fits else pa.array(list(map(Decimal, squares)), pa.decimal128(38, 0))
                    yield pa.record_batch({"vec_id": part["vec_id"], "deviation": deviation, "whitened": pa.array(model.whitened(matrix).tolist(), pa.list_(pa.float64()))})

    return vectors.mapInArrow(scan, f"vec_id {vectors.schema['vec_id'].dataType.simpleString()}, deviation decimal(38,0), whitened array<double>")


def whiten_embeddings(rows: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", most: int = 32) -> DataFrame:
    """(vec_id, component, n, deviation, whitened, explained, identity_error): a row for each vector and component.

    ``n`` vectors were fitted; ``explained`` is the component's share of all
    variance; ``identity_error`` tells how far the covariance of all results is
    from the identity.  Rows whose vector is null or empty, or holds a null or an
    entry that is not finite, are left out, as are vectors of other lengths than
    the commonest.  Without variance there are no components and no rows.
    Repeated rows count, and come back, each by itself.
    """
    vectors = whole_vectors(rows, id_column, vector_column)
    model = fit_whitening(vectors, most)
    components = 0 if model is None else model.components.shape[1]
    error = identity_error(vectors, model) if components else 0.0
    listed = whiten(vectors, model).select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
    shares: Column = F.array(*[F.lit(float(share)) for share in ([] if model is None else model.explained)]).cast("array<double>")
    return listed.select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(0 if model is None else model.count).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(shares, F.col("place")).alias("explained"),
        F.lit(error).alias("identity_error"),
    )
