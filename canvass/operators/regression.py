"""Constrained least-squares regression for estimating transition rates."""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canvass.operators import numerics

TOLERANCE_PER_ROW = 1e-7


def fit_transition_matrices(df: DataFrame, key: str) -> DataFrame:
    """For each integer ``key``, fit the transition matrix that best maps the ``x`` vectors to the ``y`` vectors.

    Each task reduces its rows to the moment matrix X'[X Y], and Spark sums these partial results. The solver
    receives only the sum, whose size is independent of the row count.

    Returns:
        ``key``, the indices ``i`` into x and ``j`` into y, and a non-negative ``rate``. The rates for each
        ``i`` sum to 1.
    """

    def compute_partial_moments(
        batches: Iterator[pd.DataFrame],
    ) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for key_value, group_pdf in batch.groupby(key):
                x = np.stack(group_pdf["x"])
                moments = x.T @ np.hstack([x, np.stack(group_pdf["y"])])
                i, j = np.indices(moments.shape).reshape(2, -1)
                yield pd.DataFrame(
                    {
                        key: key_value,
                        "i": i,
                        "j": j,
                        "moment": moments.ravel(),
                        "n_rows": len(group_pdf),
                    }
                )

    def solve_rates(moments_pdf: pd.DataFrame) -> pd.DataFrame:
        moments = moments_pdf.pivot(index="i", columns="j", values="moment").to_numpy()
        xtx, xty = np.hsplit(moments, [len(moments)])
        rates = numerics.solve_row_stochastic_least_squares(
            xtx, xty, TOLERANCE_PER_ROW * moments_pdf["n_rows"].iloc[0]
        )
        i, j = np.indices(rates.shape).reshape(2, -1)
        return pd.DataFrame(
            {key: moments_pdf[key].iloc[0], "i": i, "j": j, "rate": rates.ravel()}
        )

    return (
        df.select(key, "x", "y")
        .mapInPandas(
            compute_partial_moments,
            f"{key} int, i int, j int, moment double, n_rows bigint",
        )
        .groupBy(key, "i", "j")
        .agg(F.sum("moment").alias("moment"), F.sum("n_rows").alias("n_rows"))
        .groupBy(key)
        .applyInPandas(solve_rates, f"{key} int, i int, j int, rate double")
    )
