"""How well past seasons predict the next one: one logistic regression per expanding window.

The model for a season learns from all rows of earlier seasons, with means and
deviations of these rows only. All models are fitted in shared passes: a Newton step
reads the rows once, and each task adds up the loss, gradient and Hessian of every
model that may see a row. Models that have converged take no part in later passes.

Rows stay unscaled. Since scaling is linear, a model's weights on scaled inputs
become weights on the stored ones, and its sums are scaled back on Spark's driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.operators.classify import binary_scores, complete_rows
from touchline.operators.features import FEATURE_COLUMNS, NUMERIC_COLUMNS
from touchline.operators.preprocess import fit_one_hot
from touchline.session import stored


@dataclass
class _Window:
    """The model for ``season``; ``scaling`` turns stored inputs (and a constant 1) into scaled ones."""

    season: str
    n_train: int
    scaling: np.ndarray
    weights: np.ndarray = field(init=False)
    terms: tuple[float, np.ndarray, np.ndarray] | None = None
    step: np.ndarray | None = None
    share: float = 1.0
    done: bool = False

    def __post_init__(self) -> None:
        self.weights = np.zeros(len(self.scaling))

    def trial(self) -> np.ndarray:
        return self.weights if self.step is None else self.weights - self.share * self.step

    def stored_weights(self, weights: np.ndarray) -> np.ndarray:
        return self.scaling.T @ weights

    def take(self, loss: float, gradient: np.ndarray, hessian: np.ndarray) -> None:
        """Judge the trial by its sums: halve the step, go there and plan the next one, or stop."""
        at = self.trial()
        loss = loss + 0.5 * float(at @ at)
        if self.terms is not None and loss > self.terms[0] + 1e-12 * max(1.0, abs(self.terms[0])) and self.share > 1e-6:
            self.share /= 2
            return
        moved = np.inf if self.step is None else np.max(np.abs(self.share * self.step))
        gradient = self.scaling @ gradient + at
        hessian = self.scaling @ hessian @ self.scaling.T + np.eye(len(at))
        self.weights, self.terms, self.share = at, (loss, gradient, hessian), 1.0
        self.step = np.linalg.solve(hessian, gradient)
        self.done = bool(moved < 1e-10 or np.max(np.abs(gradient)) < 1e-9 * max(1.0, abs(loss)))


def _windows(rows: DataFrame, inputs: list[str]) -> list[_Window]:
    """A window for every season with rows in an earlier one, scaled by the rows before it."""
    moments = [f(c).alias(f"{name}_{c}") for c in NUMERIC_COLUMNS for name, f in (("mean", F.avg), ("var", F.var_pop))]
    seasons = rows.groupBy("season").agg(F.count(F.lit(1)).alias("n"), *moments).orderBy("season").collect()  # one row a season
    n, mean, squares = 0, np.zeros(len(NUMERIC_COLUMNS)), np.zeros(len(NUMERIC_COLUMNS))
    found = []
    for s in seasons:
        if n:
            deviation = np.sqrt(squares / n)
            scaling = np.eye(len(inputs) + 1)
            for i, c in enumerate(NUMERIC_COLUMNS):
                at = inputs.index(c)
                scaling[at, at] = 1 / deviation[i] if deviation[i] else 0.0
                scaling[at, -1] = -mean[i] * scaling[at, at]
            found.append(_Window(s["season"], n, scaling))
        own = np.array([s[f"mean_{c}"] for c in NUMERIC_COLUMNS])
        total = n + s["n"]
        squares += s["n"] * np.array([s[f"var_{c}"] for c in NUMERIC_COLUMNS]) + (own - mean) ** 2 * n * s["n"] / total
        mean, n = mean + (own - mean) * s["n"] / total, total
    return found


def _sums(inputs: list[str], models: list[tuple[int, str, np.ndarray]]):
    """Sums of every model's loss, gradient and Hessian (upper triangle) over the rows of a task."""
    d = len(inputs) + 1
    upper = np.triu_indices(d)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            batch = batch.sort_values("season")
            seasons = batch["season"].to_numpy(dtype=str)
            x = np.c_[batch[inputs].to_numpy(dtype="float64"), np.ones(len(batch))]
            y = np.where(batch["label"].to_numpy() == 1, 1.0, -1.0)
            for number, season, weights in models:
                seen = int(np.searchsorted(seasons, season))  # rows of earlier seasons
                if not seen:
                    continue
                xs, ys = x[:seen], y[:seen]
                margin = ys * (xs @ weights)
                p = 0.5 * (1.0 - np.tanh(0.5 * margin))
                hessian = (xs * (p * (1.0 - p))[:, None]).T @ xs
                part = np.r_[np.logaddexp(0.0, -margin).sum(), -(xs.T @ (ys * p)), hessian[upper]]
                sums[number] = sums.get(number, 0.0) + part
        for number, part in sums.items():
            yield pd.DataFrame({"model": np.int32(number), "position": np.arange(len(part), dtype="int32"), "value": part})

    return run


def _fit(rows: DataFrame, inputs: list[str], windows: list[_Window], max_passes: int) -> None:
    d = len(inputs) + 1
    upper = np.triu_indices(d)
    for _ in range(max_passes):
        open_windows = {i: w for i, w in enumerate(windows) if not w.done}
        if not open_windows:
            return
        models = [(i, w.season, w.stored_weights(w.trial())) for i, w in open_windows.items()]
        sums = {i: np.zeros(1 + d + len(upper[0])) for i in open_windows}
        for r in (rows.mapInPandas(_sums(inputs, models), "model int, position int, value double")
                  .groupBy("model", "position").agg(F.sum("value").alias("value")).collect()):
            sums[r["model"]][r["position"]] = r["value"]
        for i, w in open_windows.items():
            hessian = np.zeros((d, d))
            hessian[upper] = sums[i][1 + d:]
            w.take(float(sums[i][0]), sums[i][1:1 + d], hessian + np.triu(hessian, 1).T)
    if not all(w.done for w in windows):
        raise RuntimeError(f"a season's model did not converge in {max_passes} passes")


def season_backtest(features: DataFrame, max_passes: int = 100) -> DataFrame:
    """Per season, scores of a home-win model that learned from all earlier seasons.

    Rows with a missing feature take no part. ``baseline`` is the accuracy of always
    predicting a home win. The first season has no earlier one and no row. A form
    value that a model has not seen has the weight 0 in it, as its penalty alone
    decides, so later seasons never change an earlier model.
    """
    spark = features.sparkSession
    features = stored(features.select("season", "label", *FEATURE_COLUMNS), "match-features")
    hot = fit_one_hot(features)
    inputs = [*NUMERIC_COLUMNS, *hot.output_columns]
    complete = complete_rows(features, [*NUMERIC_COLUMNS, *hot.vocab])
    rows = hot.transform(complete, keep=["season", "label", *NUMERIC_COLUMNS])
    windows = _windows(rows, inputs)
    _fit(rows, inputs, windows, max_passes)
    models = spark.createDataFrame([(w.season, w.n_train, w.stored_weights(w.weights).tolist()) for w in windows],
                                   "season string, n_train bigint, weights array<double>")
    margin = F.col("weights")[len(inputs)]
    for i, c in enumerate(inputs):
        margin = margin + F.col(c) * F.col("weights")[i]
    predicted = rows.join(models, "season").select("season", "n_train", "label", F.when(margin > 0, 1).otherwise(0).alias("prediction"))
    sizes = predicted.groupBy("season").agg(F.count(F.lit(1)).alias("n_test"), F.avg("label").alias("baseline"))
    return (binary_scores(predicted, ["season", "n_train"]).join(sizes, "season")
            .select("season", "n_train", "n_test", "f1", "accuracy", "baseline"))
