"""Logistic risk models for many training periods, fitted together.

The model of each month learns from all earlier months, so most rows serve many models. Rows are encoded
once, and every pass over them gives the loss and gradient of all models that are still being fitted.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.ml.feature import StringIndexer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightlens.operators.features import CATEGORICAL, LABEL, STANDARDIZED
from freightlens.sources.tables import write_table

# A model is fitted once its log-likelihood is about this close to the best: far less than the data can tell apart.
TOLERANCE = 1e-6


def _design(rows: pd.DataFrame, widths: list[int], scale: np.ndarray) -> np.ndarray:
    """Model inputs: a constant, a slot for each category (NULL has none), and the scaled numbers."""
    last = 1 + sum(widths)
    x = np.zeros((len(rows), last + len(STANDARDIZED) + 1))
    x[:, 0] = 1
    start = 1
    for name, width in zip(CATEGORICAL, widths):
        code = rows[name].to_numpy()
        x[np.arange(len(rows)), np.where(code < width, start + code, x.shape[1] - 1)] = 1
        start += width
    x[:, last:-1] = rows[STANDARDIZED].to_numpy() / scale
    return x[:, :-1]


def _summed(rows: DataFrame, partial: Callable[[pd.DataFrame], np.ndarray]) -> np.ndarray:
    """The sum of the arrays that ``partial`` makes of the batches of rows, added up in the tasks."""

    def add(batches):
        total = None
        for batch in batches:
            if len(batch):
                total = partial(batch) if total is None else total + partial(batch)
        if total is not None:
            yield pd.DataFrame({"sums": [total.tobytes()]})

    return rows.mapInPandas(add, "sums binary").rdd.map(lambda r: np.frombuffer(r.sums)).treeReduce(np.add)


def _periods(rows: DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The months, and up to and with each of them: the rows of either class, and the numbers' deviations (0 becomes 1)."""
    moments = [f(c).alias(f"{f.__name__}_{c}") for f in (F.avg, F.var_pop) for c in STANDARDIZED]
    found = rows.groupBy("month").agg(F.count_if(F.col(LABEL) == 0), F.count_if(F.col(LABEL) == 1), *moments).orderBy("month").collect()
    table = np.array([tuple(r) for r in found], dtype=float).reshape(len(found), 3 + len(moments))
    classes, (means, variances) = table[:, 1:3].cumsum(axis=0), np.split(table[:, 3:], 2, axis=1)
    n, mean, squares, deviations = 0.0, np.zeros(len(STANDARDIZED)), np.zeros(len(STANDARDIZED)), []
    for rows_now, mean_now, variance in zip(table[:, 1:3].sum(axis=1), means, variances):
        apart = mean_now - mean if n else 0 * mean
        squares = squares + variance * rows_now + apart**2 * n * rows_now / (n + rows_now)
        mean = mean + apart * rows_now / (n + rows_now) if n else mean_now
        n += rows_now
        deviations.append(np.sqrt(squares / n))
    deviations = np.array(deviations).reshape(-1, len(STANDARDIZED))
    return np.array([r.month for r in found], dtype=np.int64), classes, np.where(deviations == 0, 1.0, deviations)


def _fit(rows: DataFrame, months: np.ndarray, classes: np.ndarray, penalty: np.ndarray, start: np.ndarray, design, max_passes: int) -> np.ndarray:
    """Coefficients of the model of each month, by BFGS steps from the inverse curvatures ``start``.

    ``classes`` counts the training rows of each class, which weigh the same in total.
    """
    weights = classes.sum(axis=1, keepdims=True) / (2 * classes)

    def evaluate(some: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        before, weight, coefficients = months[some], weights[some].T, at.T

        def partial(batch: pd.DataFrame) -> np.ndarray:
            x, y = design(batch), batch[LABEL].to_numpy()
            odds = x @ coefficients
            w = weight[y] * (batch["month"].to_numpy()[:, None] < before)
            small, y = np.exp(-np.abs(odds)), y[:, None]
            loss = np.log1p(small) + np.maximum(odds, 0) - y * odds
            chance = np.where(odds >= 0, 1, small) / (1 + small)
            return np.vstack([(w * loss).sum(axis=0), x.T @ (w * (chance - y))]).ravel()

        sums = _summed(rows.where(F.col("month") < int(before.max())), partial).reshape(-1, len(some))
        if not np.isfinite(sums).all():
            raise ValueError("the model can't learn from numbers that are infinite or NaN")
        return sums[0] + (penalty[some] * at**2).sum(axis=1) / 2, sums[1:].T + penalty[some] * at

    found, inverse, open_ = np.zeros_like(penalty), start.copy(), np.arange(len(months))
    loss, slope = evaluate(open_, found)
    step = -np.einsum("mij,mj->mi", inverse, slope)
    for _ in range(max_passes):
        open_ = open_[-(slope[open_] * step[open_]).sum(axis=1) > TOLERANCE]
        if not len(open_):
            break
        new_loss, new_slope = evaluate(open_, found[open_] + step[open_])
        for m, f, g in zip(open_, new_loss, new_slope):
            if f > loss[m] + 1e-4 * slope[m] @ step[m] + 1e-12 * abs(loss[m]):
                step[m] /= 2
                continue
            moved, change = step[m], g - slope[m]
            if (curve := moved @ change) > 0:
                bent = inverse[m] @ change
                inverse[m] += np.outer(moved, moved) * (1 + change @ bent / curve) / curve
                inverse[m] -= (np.outer(bent, moved) + np.outer(moved, bent)) / curve
            found[m], loss[m], slope[m] = found[m] + moved, f, g
            step[m] = -inverse[m] @ g
    return found


def score_each_month(features: DataFrame, folder: str, c: float = 1.0, max_passes: int = 1000) -> tuple[DataFrame, dict[int, int]]:
    """Score the rows of each ``month`` (a whole number) with a logistic model of all earlier months.

    The models are those of :func:`freightlens.operators.models.fit_logistic`: balanced classes, a slot for each
    category, standardized numbers and a penalty of strength 1 / ``c``. Standardizing changes nothing but how much a
    number's coefficient is penalized, so the rows are the same for all models. Months are left out until earlier ones
    hold both classes. Returns month, label and probability, stored in ``folder``, and each model's training rows.
    """
    codes = [f"__idx_{name}" for name in CATEGORICAL]
    indexer = StringIndexer(inputCols=CATEGORICAL, outputCols=codes, handleInvalid="keep", stringOrderType="alphabetAsc").fit(features)
    numbers = [F.col(name).cast("double").alias(name) for name in STANDARDIZED]
    encoded = indexer.transform(features).select("month", LABEL, *[F.col(i).cast("int").alias(n) for i, n in zip(codes, CATEGORICAL)], *numbers)
    rows = write_table(encoded, f"{folder}/encoded")
    months, classes, deviations = _periods(rows)
    able = [i for i in range(1, len(months)) if classes[i - 1].min() > 0]
    if not able:
        return rows.sparkSession.createDataFrame([], f"month long, {LABEL} int, probability double"), {}
    widths, scale, everything = [len(labels) for labels in indexer.labelsArray], deviations[-1], classes[-1]
    before = np.array(able) - 1

    def design(batch: pd.DataFrame) -> np.ndarray:
        return _design(batch, widths, scale)

    def products(batch: pd.DataFrame) -> np.ndarray:
        x = design(batch)
        of_month = (batch["month"].to_numpy()[:, None] == months).astype(float)
        return np.vstack([x.T @ (x / everything[batch[LABEL].to_numpy()][:, None]), of_month.T @ x]).ravel()

    size = 1 + sum(widths) + len(STANDARDIZED)
    sums = _summed(rows, products).reshape(-1, size)
    curvature, held = sums[:size], sums[size:].cumsum(axis=0)
    penalty = np.full((len(able), size), 1 / c)
    penalty[:, 0] = 0
    penalty[:, -len(STANDARDIZED):] = (deviations[before] / scale) ** 2 / c
    # The curvature at the start, taken from all rows, fits a model once categories are as frequent as in its own rows.
    n = classes[before].sum(axis=1)
    share = np.ones((len(able), size))
    slots = slice(1, size - len(STANDARDIZED))
    share[:, slots] = np.sqrt(held[before][:, slots] / held[-1][slots] * everything.sum() / n[:, None])
    start = np.stack([np.linalg.inv(k / 8 * curvature * np.outer(s, s) + np.diag(p)) for k, s, p in zip(n, share, penalty)])
    coefficients = _fit(rows, months[able], classes[before], penalty, start, design, max_passes)

    def score(batches):
        for batch in batches:
            own = coefficients[np.searchsorted(months[able], batch["month"].to_numpy())]
            odds = np.einsum("ij,ij->i", design(batch), own)
            yield pd.DataFrame({"month": batch["month"], LABEL: batch[LABEL], "probability": 1 / (1 + np.exp(-odds))})

    scored = rows.where(F.col("month") >= int(months[able[0]])).mapInPandas(score, f"month long, {LABEL} int, probability double")
    return write_table(scored, f"{folder}/scores"), {int(months[i]): int(k) for i, k in zip(able, n)}
