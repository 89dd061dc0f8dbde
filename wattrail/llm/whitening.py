"""Whitens embeddings: projects them on their principal components and gives each of these variance 1.

Spark adds up the mean and the covariance of all vectors. The covariance has one row and
column for each dimension, whatever the number of vectors, so its components are found
in one place: the polar factor of the covariance less a shift is +1 on the components
above the shift and -1 on those below. That splits the space in two, and each part is
split further until only single components are left. They are then sent to all tasks.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

EPS = np.finfo(float).eps
#: Where the mean eigenvalue is itself one, the shift moves by a part of their spread.
SHIFTS = (0, 0.11, -0.11, 0.23, -0.23, 0.37, -0.37)


def polar_factor(a: np.ndarray) -> np.ndarray | None:
    """The orthogonal polar factor of a square matrix, by dynamically weighted Halley iteration on QR factors.

    None for a matrix so close to a singular one that its factor is uncertain.
    """
    n = len(a)
    x, one = a / np.linalg.norm(a), np.eye(n)
    try:
        low = 1 / np.linalg.norm(np.linalg.inv(x))  # a lower bound of the singular values
    except np.linalg.LinAlgError:
        return None
    if not low > 1e-10:
        return None
    while True:
        square, before = low * low, x
        d = np.cbrt(4 * (1 - square) / square**2)
        a0 = np.sqrt(1 + d) + np.sqrt(8 - 4 * d + 8 * (2 - square) / (square * np.sqrt(1 + d))) / 2
        b0 = (a0 - 1) ** 2 / 4
        c0 = a0 + b0 - 1
        q, _ = np.linalg.qr(np.vstack((np.sqrt(c0) * x, one)))
        x = b0 / c0 * x + (a0 - b0 / c0) / np.sqrt(c0) * (q[:n] @ q[n:].T)
        low = min(1.0, low * (a0 + b0 * square) / (1 + c0 * square))
        # Convergence is cubic: after a step this small, the next one would change nothing.
        if 1 - low < 10 * EPS and np.linalg.norm(x - before) < np.cbrt(EPS):
            return x


def components(covariance: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, falling, and unit eigenvectors (as columns) of a symmetric matrix, by spectral division.

    Where eigenvalues are equal to working precision, any directions of their subspace will do.
    """
    rng = np.random.default_rng(0)
    tiny = len(covariance) * EPS * np.linalg.norm(covariance)
    parts, done = [np.eye(len(covariance))] if len(covariance) else [], []
    while parts:
        basis = parts.pop()
        own, one = basis.T @ covariance @ basis, np.eye(basis.shape[1])
        own = (own + own.T) / 2
        n, mean = len(own), np.trace(own) / len(own)
        spread = np.linalg.norm(own - mean * one) / np.sqrt(n)
        if spread <= tiny:
            done.append(basis)
            continue
        for shift in SHIFTS:
            sign = polar_factor(own - (mean + shift * spread) * one)
            above = 0 if sign is None else round((n + np.trace(sign)) / 2)
            if 0 < above < n:
                break
        else:
            raise ArithmeticError("no shift divides the subspace")
        # The projectors on both subspaces turn random directions into a basis of each.
        q = rng.standard_normal((n, n))
        for _ in range(2):
            upper, lower = (q + sign @ q)[:, :above], (q - sign @ q)[:, above:]
            q, _ = np.linalg.qr(np.hstack((np.linalg.qr(upper)[0], np.linalg.qr(lower)[0])))
        parts += [basis @ q[:, :above], basis @ q[:, above:]]
    vectors = np.hstack(done) if done else np.empty((0, 0))
    values = np.einsum("ij,ij->j", vectors, covariance @ vectors)
    order = np.argsort(-values, kind="stable")
    return values[order], vectors[:, order]


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    """The vectors as rows; missing components are 0."""
    if all(len(v) == width for v in vectors):
        return np.stack(vectors.to_numpy())
    return np.stack([np.pad(v, (0, width - len(v))) for v in vectors])


def moments(vectors: DataFrame) -> tuple[int, np.ndarray, np.ndarray]:
    """Number, sums and covariance (divisor: their number) of the rows of ``v``, an array column.

    Sums of integers are exact. Every task centres its vectors and adds up their products,
    so only one small matrix for each task is shuffled.
    """
    n = vectors.count()
    sums = np.array([r["s"] for r in vectors.select(F.posexplode("v").alias("at", "x")).groupBy("at").agg(F.sum("x").alias("s")).orderBy("at").collect()])
    width = len(sums)

    def products(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((width, width))
        for batch in batches:
            if len(batch):
                centred = _matrix(batch["v"], width) - sums / n
                total += centred.T @ centred
        yield pd.DataFrame({"at": np.arange(width * width), "x": total.ravel()})

    cells = vectors.select("v").mapInPandas(products, "at long, x double").groupBy("at").agg(F.sum("x").alias("s")).orderBy("at").collect()
    return n, sums, np.array([r["s"] for r in cells]).reshape(width, width) / max(n, 1)


def whiten(vectors: DataFrame, n_components: int = 32) -> DataFrame:
    """Whitens the vectors in the array column ``v``, one row for each vector and component.

    Keeps all other columns and adds ``component`` (from 1, by falling variance), ``n``
    (number of vectors), ``deviation`` (squared length of n * v less the sum of all vectors;
    exact for whole numbers, null if it exceeds 64 bits), ``whitened`` (the centred vector's
    part along the component, in standard deviations), ``explained`` (the component's share
    of all variance) and ``identity_error`` (how far the covariance of all whitened vectors
    is from the identity at most). These replace any columns of the same names.

    ``v`` has no null. Shorter vectors count as padded with 0. A component without variance
    has null for ``whitened``. No vectors give no rows.
    """
    vectors = vectors.drop("component", "n", "deviation", "whitened", "explained", "identity_error")
    n, sums, covariance = moments(vectors)
    values, directions = components(covariance)
    shown = min(n_components, len(values))
    varied = int((values[:shown] > len(values) * EPS * np.abs(values).max(initial=0)).sum())
    scaled = directions[:, :varied] / np.sqrt(values[:varied])

    @F.pandas_udf("deviation long, whitened array<double>")
    def project(column: pd.Series) -> pd.DataFrame:
        v = _matrix(column, len(sums))
        far = n * v - sums
        # 64-bit sums wrap around, so the result is right wherever it fits; a rough sum shows where.
        fits = (far.astype(float) ** 2).sum(axis=1) < 2.0**63
        deviation = pd.Series((far.astype(np.int64) ** 2).sum(axis=1), dtype="Int64").where(fits)
        return pd.DataFrame({"deviation": deviation, "whitened": list((v - sums / n) @ scaled)})

    white = vectors.withColumn("__white", project("v"))
    _, _, identity = moments(white.select(F.col("__white.whitened").alias("v"))) if varied else (0, 0, np.empty((0, 0)))
    error = float(np.abs(identity - np.eye(varied)).max(initial=0))
    shares = values[:shown] / np.trace(covariance) if varied else np.full(shown, np.nan)
    own = [c for c in vectors.columns if c != "v"]
    listed = F.array(*(F.struct(F.lit(i + 1), F.lit(float(share))) for i, share in enumerate(shares))).cast(
        "array<struct<component: int, explained: double>>")
    return (white.select(*own, "__white", F.explode(listed).alias("__component"))
            .select(*own, "__component.component", F.lit(n).cast("long").alias("n"), "__white.deviation",
                    F.get("__white.whitened", F.col("__component.component") - 1).alias("whitened"),
                    F.nanvl("__component.explained", F.lit(None)).alias("explained"), F.lit(error).alias("identity_error")))
