"""Whitening of vectors by Golub-Kahan-Lanczos bidiagonalisation of their centred rows."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mensa.llm.storage import saved

_BLOCK = 8192  # vectors in one row of the packed table
_EPS = np.finfo(np.float64).eps


@dataclass(frozen=True)
class Whitening:
    """What was fitted: ``n`` vectors, their exact sums, and the components with their variances.

    ``components`` holds one unit vector per row, by falling variance.  ``total_variance`` is that of
    all dimensions together.
    """

    n: int
    sums: list[int]
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    @property
    def middle(self) -> tuple[np.ndarray, np.ndarray]:
        """The mean as nearest whole numbers and what remains, so that rows are centred without loss."""
        whole = [(2 * s + self.n) // (2 * self.n) for s in self.sums]
        return np.array(whole, np.int64), np.array([(s - w * self.n) / self.n for s, w in zip(self.sums, whole)])

    def explained(self) -> np.ndarray:
        """Share of the total variance along each component."""
        return self.variances / self.total_variance


def fit_whitening(vectors: DataFrame, column: str = "vector", components: int = 8, seed: int = 0) -> Whitening:
    """The strongest ``components`` of the vectors' covariance, to double precision.

    ``column`` holds whole numbers (``array<bigint>``, such as fixed-point values), so that sums are
    exact and don't depend on how the rows are dealt.  Null vectors, those with null entries and those
    of another length than most are left out.  With fewer directions of any variance than asked for,
    there are fewer components; without vectors, none.

    Each step is one pass over the rows.  A task multiplies its centred rows X by the latest right
    vector, and sends the products' share of Xᵀu and their inner products with all earlier left
    vectors.  Left vectors are as long as the table, so they are never stored: each is X times a short
    vector, made again from the rows.  Both sides are fully reorthogonalised.  The steps end when the
    residuals of the wanted components reach rounding error.  If a step finds no new direction, as with
    equal variances, the next begins at a random one.
    """
    rows = vectors.select(F.col(column).alias("vector")).where(F.forall("vector", lambda x: x.isNotNull()))
    lengths = rows.where(F.size("vector") > 0).groupBy(F.size("vector").alias("size")).count()
    most = lengths.orderBy(F.desc("count"), F.desc("size")).first()
    if most is None:
        return Whitening(0, [], np.zeros((0, 0)), np.zeros(0), 0.0)
    size = most["size"]
    packed = saved(rows.where(F.size("vector") == size).mapInPandas(_pack, "block binary, n long, sums array<long>"), "packed")
    totals = packed.select("n", F.posexplode("sums").alias("place", "s")).groupBy("place").agg(F.sum("n"), F.sum("s"))
    totals = sorted(totals.collect())
    n, sums = totals[0][1], [s for _, _, s in totals]
    whole, rest = Whitening(n, sums, np.zeros((0, size)), np.zeros(0), 0.0).middle

    def product(right: np.ndarray, earlier: np.ndarray) -> tuple[np.ndarray, np.ndarray, float]:
        """``Xᵀu``, ``Uᵀu`` and ``uᵀu`` for ``u = X right`` and ``U = X earlier``."""

        def part(x: np.ndarray) -> np.ndarray:
            u = x @ right
            return np.concatenate([u @ x, u @ (x @ earlier), [u @ u]])

        sums = _summed(packed, whole, rest, part, size + earlier.shape[1] + 1)
        return sums[:size], sums[size:-1], float(sums[-1])

    total = _summed(packed, whole, rest, lambda x: np.array([np.square(x).sum()]), 1)[0]
    v, values = _bidiagonalised(product, size, components, float(total), np.random.default_rng(seed))
    return Whitening(n, sums, v, values / n, float(total) / n)


def _bidiagonalised(
    product: Callable, size: int, wanted: int, total: float, random: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Right singular vectors of X, as rows, and squared singular values, by falling value."""
    right, left, images = (np.zeros((size, 0)) for _ in range(3))  # V, W with U = XW, and XᵀU
    small = np.zeros((size + 1, size + 1))  # the bidiagonal matrix UᵀXV
    tiny = size * _EPS * np.sqrt(total)
    beta, following = 0.0, _orthogonal(random.standard_normal(size), right)
    values, q = np.zeros(0), np.zeros((0, 0))
    for k in range(size if total > 0 else 0):
        right = np.column_stack([right, following])
        short = following - (beta * left[:, -1] if k else 0)
        image, inner, square = product(short, left)
        short, image = short - left @ inner, image - images @ inner
        alpha = np.sqrt(max(square - inner @ inner, 0))
        small[k, k] = alpha
        if alpha <= tiny:
            left, images = (np.column_stack([x, np.zeros(size)]) for x in (left, images))
            onward = np.zeros(size)
        else:
            left, images = np.column_stack([left, short / alpha]), np.column_stack([images, image / alpha])
            onward = images[:, -1] - alpha * following
        for _ in range(2):
            onward = onward - right @ (right.T @ onward)
        beta = np.linalg.norm(onward)
        p, values, q = np.linalg.svd(small[: k + 1, : k + 1])
        if k + 1 == size:
            break
        if beta <= tiny:
            # All directions found so far are closed; what they leave of the variance decides whether to go on.
            if total - np.square(values).sum() <= tiny * np.sqrt(total):
                break
            beta, following = 0.0, _orthogonal(random.standard_normal(size), right)
            continue
        if k + 1 > wanted and (beta * np.abs(p[k, :wanted]) <= 4 * _EPS * values[0]).all():
            break
        following = onward / beta
        small[k, k + 1] = beta
    kept = values[:wanted] > tiny
    return (right @ q.T).T[:wanted][kept], np.square(values[:wanted][kept])


def _orthogonal(vector: np.ndarray, to: np.ndarray) -> np.ndarray:
    for _ in range(2):
        vector = vector - to @ (to.T @ vector)
    return vector / np.linalg.norm(vector)


def _pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Vectors side by side in few rows, which later passes read fast."""
    for batch in batches:
        for at in range(0, len(batch), _BLOCK):
            x = np.stack(batch["vector"].iloc[at : at + _BLOCK].to_list()).astype(np.int64)
            yield pd.DataFrame({"block": [x.tobytes()], "n": [len(x)], "sums": [x.sum(0)]})


def _summed(packed: DataFrame, whole: np.ndarray, rest: np.ndarray, part: Callable, width: int) -> np.ndarray:
    """Sum over all blocks of ``part`` of their centred rows; each task adds up its own blocks first."""

    def parts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(width)
        for batch in batches:
            for block in batch["block"]:
                x = np.frombuffer(block, np.int64).reshape(-1, len(whole))
                total += part((x - whole).astype(np.float64) - rest)
        yield pd.DataFrame({"part": [total]})

    sums = packed.select("block").mapInPandas(parts, "part array<double>").select(F.posexplode("part"))
    return np.array([s for _, s in sorted(sums.groupBy("pos").agg(F.sum("col")).collect())])


def whiten(vectors: DataFrame, model: Whitening, column: str = "vector") -> DataFrame:
    """``vectors`` with ``whitened``: its place on each component, in standard deviations from the mean.

    ``squared_distance`` is the sum over dimensions of ``(n x - S)²``, exact, with the ``n`` and sums
    ``S`` of the fit: the squared distance from the mean, times n².  Vectors that the fit would leave out
    have null in both.  Other columns stay; columns with these two names are replaced.
    """
    n, (whole, rest) = model.n, model.middle if model.n else (np.zeros(0, np.int64), np.zeros(0))
    left = [s - n * int(w) for s, w in zip(model.sums, whole)]  # n x - S = n (x - whole) - left
    constant = sum(s * s for s in left)
    scaled = (model.components / np.sqrt(model.variances)[:, None]).T

    @F.pandas_udf("whitened array<double>, squared_distance decimal(38,0)")
    def measured(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        from decimal import Decimal

        for batch in batches:
            fits = [v is not None and len(v) == len(whole) > 0 for v in batch]
            out = pd.DataFrame({"whitened": [None] * len(batch), "squared_distance": [None] * len(batch)}, dtype=object)
            if any(fits):
                y = np.stack(batch[fits].to_list()).astype(np.int64) - whole
                squares = np.square(y).sum(1).astype(object)
                products = (y @ np.array(left, np.int64)).astype(object)
                rows = np.flatnonzero(fits)
                out["whitened"] = pd.Series(list((y - rest) @ scaled), rows).reindex(range(len(batch)))
                out["squared_distance"] = pd.Series(
                    [Decimal(d) for d in n * n * squares - 2 * n * products + constant], rows, dtype=object
                ).reindex(range(len(batch)))
            yield out.where(out.notna(), None)

    full = F.when(F.forall(column, lambda x: x.isNotNull()), F.col(column))
    others = [c for c in vectors.columns if c not in ("whitened", "squared_distance")]
    rows = vectors.select(F.struct("*").alias("row"), measured(full).alias("measured"))
    return rows.select(*(F.col("row").getField(c).alias(c) for c in others), "measured.whitened", "measured.squared_distance")


def identity_error(whitened: DataFrame, column: str = "whitened") -> float:
    """Largest absolute entry of the covariance of the whitened vectors minus the identity; 0 without any."""

    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                x = np.stack(batch["x"].to_list())
                yield pd.DataFrame({"n": [len(x)], "sums": [x.sum(0)], "products": [(x.T @ x).ravel()]})

    rows = whitened.select(F.col(column).alias("x")).where("size(x) > 0")
    parts = saved(rows.mapInPandas(sums, "n long, sums array<double>, products array<double>"), "products")
    n = parts.agg(F.sum("n")).first()[0]
    if not n:
        return 0.0
    sums, products = (
        np.array([r[1] for r in sorted(parts.select(F.posexplode(c)).groupBy("pos").agg(F.sum("col")).collect())]) / n
        for c in ("sums", "products")
    )
    covariance = products.reshape(len(sums), -1) - np.outer(sums, sums)
    return float(np.abs(covariance - np.eye(len(sums))).max(initial=0))
