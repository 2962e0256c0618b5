"""Whitening of embeddings along their leading principal components.

The components are eigenvectors of the covariance, found by a Jacobi-Davidson
method that never forms it: the cluster computes products of the centred vectors
with a few directions at a time. Each step solves the projected correction
equations of all open components by a few MINRES steps side by side, adds what
it finds to the search space, and takes the best vectors in that space
(Rayleigh-Ritz). Components are locked, leading ones first, once their residual
is within double precision.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlens.llm.text_arrays import texts_of
from claimlens.llm.work import written

COMPONENTS = 16
#: Residuals up to this share of the largest eigenvalue are rounding errors.
PRECISION = 100 * np.finfo(float).eps
INNER_STEPS = 5
#: The search space restarts from its best vectors when it has so many times the directions wanted.
WIDEST = 8

Product = Callable[[np.ndarray], np.ndarray]


def minres(product: Product, right: np.ndarray, steps: int) -> np.ndarray:
    """Approximate solutions x of product(x) = right for a symmetric product, each column by itself."""
    x, before, w0, w1 = (np.zeros_like(right) for _ in range(4))
    beta = np.linalg.norm(right, axis=0)
    tiny = np.finfo(float).tiny
    v, eta = right / np.maximum(beta, tiny), beta
    beta, (c0, c1), (s0, s1) = np.zeros_like(eta), np.ones((2, len(eta))), np.zeros((2, len(eta)))
    for _ in range(steps):
        image = product(v)
        alpha = (v * image).sum(axis=0)
        image = image - alpha * v - beta * before
        after = np.linalg.norm(image, axis=0)
        turned = c1 * alpha - c0 * s1 * beta
        one, two, three = np.hypot(turned, after), s1 * alpha + c0 * c1 * beta, s0 * beta
        going = one > 0
        one = np.where(going, one, 1)
        c0, c1, s0, s1 = c1, np.where(going, turned / one, 1), s1, np.where(going, after / one, 0)
        w0, w1 = w1, (v - three * w0 - two * w1) / one * going
        x = x + c1 * eta * w1
        eta, before, beta = -s1 * eta, v, after
        v = image / np.maximum(after, tiny) * (after > 0)
    return x


def _apart(directions: np.ndarray, *spaces: np.ndarray) -> np.ndarray:
    """An orthonormal basis of what ``directions`` add to ``spaces``, which are orthonormal themselves."""
    directions = directions / np.maximum(np.linalg.norm(directions, axis=0), np.finfo(float).tiny)
    for _ in range(2):
        for space in spaces:
            directions = directions - space @ (space.T @ directions)
    left, size, _ = np.linalg.svd(directions, full_matrices=False)
    left = left[:, size > 1e-10]
    for space in spaces:
        left = left - space @ (space.T @ left)
    return np.linalg.qr(left)[0]


def leading_eigenpairs(product: Product, size: int, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues of a symmetric, positive semidefinite product, falling, and their unit eigenvectors as columns."""
    wanted = min(wanted, size)
    locked, values = np.zeros((size, 0)), np.zeros(0)
    basis = _apart(np.random.default_rng(1).normal(size=(size, min(size, wanted + wanted // 2))))
    images = product(basis)
    while True:
        least = basis.T @ images
        found, turn = np.linalg.eigh((least + least.T) / 2)
        found, turn = found[::-1], turn[:, ::-1]
        basis, images = basis @ turn, images @ turn
        open_ = wanted - len(values)
        residual = images[:, :open_] - basis[:, :open_] * found[:open_]
        residual = residual - locked @ (locked.T @ residual)
        top = max([*values, *found[:1], np.finfo(float).tiny])
        # Nothing is left to add once the space is whole.
        whole = basis.shape[1] + len(values) == size
        done = (np.linalg.norm(residual, axis=0) <= PRECISION * top) | whole
        lock = int(np.argmin(np.append(done, False)))
        locked, values = np.hstack([locked, basis[:, :lock]]), np.append(values, found[:lock])
        if len(values) == wanted:
            order = np.argsort(-values, kind="stable")
            return values[order], locked[:, order]
        basis, images, found, residual = basis[:, lock:], images[:, lock:], found[lock:], residual[:, lock:]
        if basis.shape[1] >= WIDEST * wanted:
            basis = _apart(basis[:, : 2 * wanted], locked)
            images = product(basis)
        targets = np.hstack([locked, basis[:, : residual.shape[1]]])
        rest = ~done[lock:]
        shift = found[: residual.shape[1]][rest]
        project = lambda x: x - targets @ (targets.T @ x)
        corrections = minres(lambda x: project(product(project(x)) - project(x) * shift), -project(residual[:, rest]), INNER_STEPS)
        new = _apart(corrections, locked, basis)
        if not new.shape[1]:
            new = _apart(np.random.default_rng(basis.shape[1]).normal(size=(size, wanted)), locked, basis)
        basis, images = np.hstack([basis, new]), np.hstack([images, product(new)])


def _stepped(width: int, scale: int, shift: int):
    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pc.fill_null(pc.equal(pc.list_value_length(batch.column("vector")), width), False))
            entries = batch.column("vector").flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, width)
            steps = np.floor(scale * entries) + shift
            fine = (np.abs(steps) < 2.0**62).all(axis=1)  # false for what isn't a number
            offsets = np.arange(fine.sum() + 1, dtype=np.int32) * (8 * width)
            body = pa.py_buffer(np.ascontiguousarray(steps[fine].astype(np.int64)))
            yield pa.RecordBatch.from_arrays([batch.column("id").filter(pa.array(fine)), pa.BinaryArray.from_buffers(pa.binary(), len(offsets) - 1, [None, pa.py_buffer(offsets), body])], names=["id", "x"])

    return step


def _matrix(batch: pa.RecordBatch, width: int) -> np.ndarray:
    return texts_of(batch.column("x")).data.view(np.int64).reshape(-1, width)


def _total(rows: DataFrame, width: int, part: Callable[[np.ndarray], np.ndarray], kind: str = "double") -> np.ndarray:
    """Sum over all batches of the array that ``part`` makes of each; only the sum reaches the driver."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                made = part(_matrix(batch, width))
                total = made if total is None else total + made
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], names=["place", "value"])

    sums = rows.mapInArrow(partial, f"place long, value {kind}").groupBy("place").agg(F.sum("value").alias("value")).toArrow()
    return sums.sort_by("place").column("value").to_numpy()


def whitened(vectors: DataFrame, components: int = COMPONENTS, scale: int = 64, shift: int = 1_000_000, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """A row for each input row and component: the id, ``component``, ``n``, ``deviation``, ``whitened``, ``explained`` and ``identity_error``.

    Entries are cut to steps first: x = floor(scale * entry) + shift. Mean and
    covariance are those of the ``n`` distinct x vectors. ``whitened`` is a
    vector's distance from the mean along the component, in standard deviations;
    ``explained`` the component's share of the whole variance; ``deviation`` the
    sum of (n * x - sum of the distinct vectors) squared, null if it exceeds a long;
    ``identity_error`` how far the covariance of ``whitened`` is from the
    identity at most, over all pairs of components.

    Vectors that are null, hold entries that are null, not finite or too large
    for a long, or have another length than most, are left out. Components without
    variance are left out too, so equal vectors alone give no rows. Rows and ids may
    repeat; other columns are ignored, whatever their names; an empty table gives no rows.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col(id_column).alias("id"), F.col(vector_column).cast("array<double>").alias("vector")).where("vector is not null")
    kind = rows.schema["id"].dataType.simpleString()
    shape = f"{id_column} {kind}, component int, n long, deviation long, whitened double, explained double, identity_error double"
    width = rows.groupBy(F.size("vector").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    if not width or not width[0]:
        return spark.createDataFrame([], shape)
    width = width[0]
    steps = written(rows.mapInArrow(_stepped(width, scale, shift), f"id {kind}, x binary"), "steps")
    fit = written(steps.select("x").distinct(), "fit")
    n = fit.count()
    if not n:
        return spark.createDataFrame([], shape)
    sums = _total(fit, width, lambda x: x.sum(axis=0), "long")

    def centred(x: np.ndarray) -> np.ndarray:
        return (n * x - sums) / n

    def product(directions: np.ndarray) -> np.ndarray:
        def part(x: np.ndarray) -> np.ndarray:
            y = centred(x)
            return y.T @ (y @ directions)

        return _total(fit, width, part).reshape(directions.shape) / n

    variance = _total(fit, width, lambda x: np.square(centred(x)).sum(keepdims=True).ravel())[0] / n
    values, axes = leading_eigenpairs(product, width, components)
    used = values > PRECISION * variance
    values, axes = values[used], axes[:, used]
    k = len(values)
    if not k:
        return spark.createDataFrame([], shape)
    scores = axes / np.sqrt(values)

    def moments(x: np.ndarray) -> np.ndarray:
        z = centred(x) @ scores
        return np.vstack([z.T @ z, z.sum(axis=0)])

    moment = _total(fit, width, moments).reshape(k + 1, k) / n
    error = float(np.abs(moment[:k] - np.outer(moment[k], moment[k]) - np.eye(k)).max())

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch, width)
            away = n * x - sums
            # Whole numbers wrap around, so the sum is right wherever it fits.
            deviation = pa.array(np.square(away).sum(axis=1), mask=np.square(away.astype(float)).sum(axis=1) >= 2.0**63)
            each = np.repeat(np.arange(len(x)), k)
            same = lambda value, kind: pa.array(np.full(len(each), value, kind))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(pa.array(each)), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))), same(n, np.int64), deviation.take(pa.array(each)),
                 pa.array((away / n @ scores).ravel()), pa.array(np.tile(values / variance, len(x))), same(error, np.float64)],
                names=[id_column, "component", "n", "deviation", "whitened", "explained", "identity_error"],
            )

    return steps.mapInArrow(project, shape)
