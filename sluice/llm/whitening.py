"""Principal components of embeddings and the embeddings in whitened coordinates.

Golub-Kahan-Lanczos bidiagonalisation of the centred rows A: products A v and A' u alternate, and what they share with
earlier vectors is removed, until the singular values of the small matrix between them are those of A. Vectors come in
blocks, so that a pass over the rows advances several at once and repeated singular values are found as well. A left
vector has an entry for each row, but is A w for a w of one entry for each dimension; only such short vectors leave the
tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.llm.tables import stored

COMPONENTS = 8
BLOCK = 8  # vectors that a pass advances
BLOCK_BYTES = 4 << 20
TOLERANCE = 1e-14  # of the largest singular value
BOUND = 1 << 40
COLUMNS = ("vec_id long, component int, n long, deviation decimal(38,0), whitened double, explained double, "
           "identity_error double")


def _blocks(batches) -> Iterator[pa.RecordBatch]:
    """Vectors of one width as rows of a matrix; those with missing entries are left out."""
    for batch in batches:
        vectors = batch.column("vector")
        filled = vectors.flatten().is_null().to_numpy(zero_copy_only=False)
        sizes = vectors.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes)
        gaps = np.append(0, np.cumsum(filled))
        usable = vectors.is_valid().to_numpy(zero_copy_only=False) & (gaps[ends] == gaps[ends - sizes])
        values = vectors.flatten().fill_null(0).to_numpy(zero_copy_only=False)
        for width in np.unique(sizes[usable]).tolist():
            rows = np.flatnonzero(usable & (sizes == width))
            for part in np.array_split(rows, 1 + len(rows) * width * 8 // BLOCK_BYTES):
                matrix = np.clip(values[(ends - sizes)[part][:, None] + np.arange(width)], -BOUND, BOUND)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([width], pa.int32()), pa.array([len(part)], pa.int64()),
                     pa.array([batch.column("vec_id").take(pa.array(part)).to_pylist()], pa.list_(pa.int64())),
                     pa.array([matrix.astype("<i8").tobytes()], pa.binary())], ["width", "count", "vec_id", "matrix"])


class Centre:
    """The mean of n whole-numbered vectors with sums S, as a whole and a fractional part."""

    def __init__(self, n: int, sums: list[int]):
        self.n = n
        self.whole = np.array([s // n for s in sums], np.int64)
        self.rest = np.array([s % n for s in sums], np.int64)

    def matrix(self, data: bytes) -> np.ndarray:
        return np.frombuffer(data, "<i8").reshape(-1, len(self.whole)) - self.whole

    def centred(self, data: bytes) -> np.ndarray:
        return self.matrix(data) - self.rest / self.n

    def deviations(self, data: bytes) -> list[int]:
        """Each row's sum of (n x - S) ** 2, in numbers of any size where 64 bits don't hold it."""
        x = self.matrix(data)
        largest = self.n * (int(np.abs(x).max(initial=0)) + 1)
        x = x if largest ** 2 * len(self.whole) < 1 << 63 else x.astype(object)
        return ((x * self.n - self.rest) ** 2).sum(axis=1).tolist()


def _summed(blocks: DataFrame, size: int, of: Callable[[bytes], np.ndarray]) -> np.ndarray:
    """The sum over all blocks of `size` numbers that `of` computes from a block."""
    def task(batches) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size)
        for batch in batches:
            for data in batch.column("matrix"):
                total += of(data.as_py())
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size)), pa.array(total)], ["at", "value"])

    found = blocks.select("matrix").mapInArrow(task, "at long, value double").groupBy("at").agg(F.sum("value").alias("value"))
    total = np.zeros(size)
    for row in found.collect():
        total[row["at"]] = row["value"]
    return total


def _fresh(known: np.ndarray, proposed: np.ndarray, least: float, rng: np.random.Generator) -> np.ndarray:
    """Orthonormal columns without a share in the known ones; random ones stand in for those with nothing left."""
    columns = known
    for column in proposed.T:
        for column in (column, *rng.standard_normal((9, len(column)))):
            size = np.linalg.norm(column)
            for _ in range(3):
                column = column - columns @ (columns.T @ column)
            if np.linalg.norm(column) > max(least, 1e-12 * size):
                columns = np.column_stack([columns, column / np.linalg.norm(column)])
                break
    return columns[:, known.shape[1]:]


def singular_vectors(blocks: DataFrame, centre: Centre, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest singular values of the centred rows, at most `count`, and their right vectors as columns."""
    width = len(centre.whole)
    rng = np.random.default_rng(0)
    right, left, back = (np.empty((width, 0)) for _ in range(3))  # v; w with u = A w; A' u
    new = _fresh(right, rng.standard_normal((width, min(BLOCK, width))), 0, rng)
    largest = 0.0
    while True:
        right = np.column_stack([right, new])
        # without the share that the block before has in A v
        images = new - left @ (back.T @ new)
        for _ in range(2):
            known, size = left.shape[1], images.shape[1]
            both = np.column_stack([left, images])

            def products(data: bytes) -> np.ndarray:
                rows = centre.centred(data)
                u = rows @ both
                return np.concatenate([(u.T @ u[:, known:]).ravel(), (rows.T @ u[:, known:]).ravel()])

            found = _summed(blocks, (known + size + width) * size, products).reshape(-1, size)
            shared, gram, returned = np.split(found, [known, known + size])
            images, returned = images - left @ shared, returned - back @ shared
            power, turn = np.linalg.eigh(gram - shared.T @ shared)
            largest = max(largest, float(power.max(initial=0)) ** 0.5)
            some = power > (1e-13 * largest) ** 2
            turn = turn[:, some] / np.sqrt(power[some])
            images, returned = images @ turn, returned @ turn
            if not some.any():
                break
        left, back = np.column_stack([left, images]), np.column_stack([back, returned])
        p, values, q = np.linalg.svd(back.T @ right, full_matrices=False)
        vectors = right @ q.T
        wrong = np.linalg.norm(back @ p - vectors * values, axis=0)[:count]
        if right.shape[1] == width or (len(wrong) == count and wrong.max() <= TOLERANCE * largest):
            kept = values[:count] > 1e-12 * largest
            return values[:count][kept], vectors[:, :count][:, kept]
        new = _fresh(right, returned, 1e-13 * largest, rng)[:, :width - right.shape[1]]


def _totals(batches) -> Iterator[pa.RecordBatch]:
    """Exact column sums of a task's blocks by width; at -1, the number of rows."""
    sums: dict[tuple[int, int], int] = {}
    for batch in batches:
        for width, data in zip(batch.column("width").to_pylist(), batch.column("matrix")):
            matrix = np.frombuffer(data.as_py(), "<i8").reshape(-1, width)
            for at, value in enumerate([len(matrix), *matrix.sum(axis=0).tolist()], -1):
                sums[width, at] = sums.get((width, at), 0) + value
    if sums:
        yield pa.RecordBatch.from_arrays(
            [pa.array([w for w, _ in sums], pa.int32()), pa.array([at for _, at in sums], pa.int32()),
             pa.array([Decimal(v) for v in sums.values()], pa.decimal128(38, 0))], ["width", "at", "value"])


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Whitened coordinates of whole-numbered vectors (vec_id, vector), one row for each vector and principal component.

    Components are numbered from 1 by falling variance, and `whitened` is the centred vector's coordinate on one, divided
    by its standard deviation; `explained` is the component's share of all variance. `deviation` is the vector's squared
    distance from the mean times n squared, exactly, with n the number of vectors. `identity_error` says how far the
    coordinates' covariance is from the identity at most.

    Vectors that are missing, empty or have missing entries are left out, as are those whose width is not the most common
    one (the largest of equally common ones). Entries beyond 2 ** 40 count as that. Repeated rows count each time. There
    are no rows for components without variance, so none at all if all vectors are equal. Multiply real numbers by a scale
    and round them first: whole numbers have the same mean in whatever order they are added. Other columns are ignored.

    The rows are stored once, in blocks. Each pass over them gives Spark's driver sums of (width + vectors so far) x 8
    numbers, whatever the number of rows.
    """
    session = vectors.sparkSession
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("vector").cast("array<long>"))
    blocks = stored(rows.where("size(vector) > 0").mapInArrow(
        _blocks, "width int, count long, vec_id array<long>, matrix binary"), "whitening")
    common = blocks.groupBy("width").agg(F.sum("count").alias("n")).orderBy(F.desc("n"), F.desc("width")).first()
    if common is None:
        return session.createDataFrame([], COLUMNS)
    blocks = blocks.where(F.col("width") == common["width"])
    sums = blocks.select("width", "matrix").mapInArrow(_totals, "width int, at int, value decimal(38,0)").groupBy("at").agg(
        F.sum("value").alias("value"))
    sums = {r["at"]: int(r["value"]) for r in sums.collect()}
    centre = Centre(sums[-1], [sums[i] for i in range(common["width"])])
    trace = _summed(blocks, 1, lambda data: (centre.centred(data) ** 2).sum(keepdims=True).ravel())[0]
    if not trace:
        return session.createDataFrame([], COLUMNS)

    values, directions = singular_vectors(blocks, centre, components)
    scaled = directions / values * centre.n ** 0.5
    count = len(values)

    def moments(data: bytes) -> np.ndarray:
        z = centre.centred(data) @ scaled
        return np.concatenate([z.sum(axis=0), (z.T @ z).ravel()])

    found = _summed(blocks, count + count * count, moments) / centre.n
    covariance = found[count:].reshape(count, count) - np.outer(found[:count], found[:count])
    error = float(np.abs(covariance - np.eye(count)).max())
    explained = values ** 2 / trace

    def coordinates(batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, data in zip(batch.column("vec_id"), batch.column("matrix")):
                data = data.as_py()
                whitened = centre.centred(data) @ scaled
                n = len(whitened)
                deviations = pa.array([Decimal(d) for d in centre.deviations(data)], pa.decimal128(38, 0))
                each = pa.array(np.repeat(np.arange(n), count))
                yield pa.RecordBatch.from_arrays(
                    [ids.values.take(each), pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), n)),
                     pa.array(np.full(n * count, centre.n)), deviations.take(each), pa.array(whitened.ravel()),
                     pa.array(np.tile(explained, n)), pa.array(np.full(n * count, error))],
                    ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return blocks.select("vec_id", "matrix").mapInArrow(coordinates, COLUMNS)
