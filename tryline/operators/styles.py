"""How match stats vary together: teams on a map of playing styles, and lines of stats that don't fit.

The tables are reduced to means and covariances of twelve stats in one
aggregation; only that 12 x 12 table is worked on outside Spark.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tryline.schemas import CORRELATION_STATS


def moments(rows: DataFrame, stats: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Means and sample covariances of columns; NaN where there are too few values."""
    size = len(stats)
    cells = [(i, j) for i in range(size) for j in range(i, size)]
    row = rows.agg(*[F.avg(c).alias(f"m{i}") for i, c in enumerate(stats)],
                   *[F.covar_samp(stats[i], stats[j]).alias(f"c{i}_{j}") for i, j in cells]).first()
    values = np.array([np.nan if v is None else v for v in row], float)
    spread = np.zeros((size, size))
    for (i, j), v in zip(cells, values[size:]):
        spread[i, j] = spread[j, i] = v
    return values[:size], spread


def playing_styles(averages: DataFrame, styles: int = 3) -> tuple[DataFrame, list[tuple]]:
    """team and its place on each style, and the weights: (style, share of variance, stat, weight).

    Styles are the leading principal components of the twelve standardised team
    averages, with the weight of greatest size positive. Teams without a name or without one of the averages are left out. A stat that
    doesn't vary counts as 0 for all.
    """
    stats = CORRELATION_STATS
    rows = averages.where(" AND ".join(f"{c} IS NOT NULL" for c in ["team", *stats])).select("team", *[F.col(c).cast("double").alias(c) for c in stats])
    mean, spread = moments(rows, stats)
    deviation = np.sqrt(np.nan_to_num(np.diag(spread)))
    varies = deviation > 1e-9 * np.maximum(np.abs(np.nan_to_num(mean)), 1e-9)
    scale = np.where(varies, deviation, 1.0)
    values, directions = np.linalg.eigh(np.where(np.outer(varies, varies), np.nan_to_num(spread), 0) / np.outer(scale, scale))
    values, directions = values[::-1][:styles], directions[:, ::-1][:, :styles]
    directions = directions * np.sign(directions[np.abs(directions).argmax(axis=0), np.arange(styles)])
    share = np.clip(values, 0, None) / max(varies.sum(), 1)
    standard = [(F.col(c) - float(m)) / float(s) if v else F.lit(0.0) for c, m, s, v in zip(stats, mean, scale, varies)]
    place = [sum((x * float(w) for x, w in zip(standard, directions[:, k])), F.lit(0.0)).alias(f"style_{k + 1}") for k in range(styles)]
    weights = [(k + 1, float(share[k]), c, float(w)) for k in range(styles) for c, w in zip(stats, directions[:, k])]
    return rows.select("team", *place), weights


def style_weights(spark: SparkSession, weights: list[tuple]) -> DataFrame:
    return spark.createDataFrame(weights, "style int, share_of_variance double, stat string, weight double")


def unusual_stat_lines(stats: DataFrame) -> DataFrame:
    """game_key, team, distance, top_stat and missing: how far each row of twelve stats is from what the others suggest.

    distance takes into account which stats go together (Mahalanobis). A NULL counts as the mean and in
    ``missing``. Stats that don't vary are left out; distance is NULL if none is left or one follows exactly from
    others. top_stat is the stat furthest from its mean in standard deviations, the
    least name of equal ones, and NULL if all equal their means.
    """
    names = CORRELATION_STATS
    rows = stats.select("game_key", "team", *[F.col(c).cast("double").alias(c) for c in names])
    means = rows.agg(*[F.avg(c).alias(c) for c in names]).first()
    filled = rows.select("game_key", "team", sum(F.col(c).isNull().cast("int") for c in names).alias("missing"),
                         *[F.coalesce(c, F.lit(means[c])).alias(c) for c in names])
    _, spread = moments(filled, names)
    deviation = np.sqrt(np.nan_to_num(np.diag(spread)))
    kept = [i for i, c in enumerate(names) if means[c] is not None and deviation[i] > 1e-9 * max(abs(means[c]), 1e-9)]
    scaled = {i: (F.col(names[i]) - means[names[i]]) / float(deviation[i]) for i in kept}
    distance, top = F.lit(None).cast("double"), F.lit(None).cast("string")
    if kept:
        correlation = spread[np.ix_(kept, kept)] / np.outer(deviation[kept], deviation[kept])
        if np.linalg.eigvalsh(correlation)[0] > 1e-9:
            # d' S^-1 d as a sum of squares, which needs no more than twelve terms each
            root = np.linalg.inv(np.linalg.cholesky(correlation))
            squares = [sum(scaled[i] * float(w) for i, w in zip(kept, line) if w) for line in root]
            distance = F.sqrt(sum(q * q for q in squares))
        ranked = F.array_sort(F.array(*[F.struct((-F.abs(scaled[i])).alias("size"), F.lit(names[i]).alias("stat")) for i in kept]))
        first = F.get(ranked, F.lit(0))
        top = F.when(first["size"] < 0, first["stat"])
    return filled.select("game_key", "team", distance.alias("distance"), top.alias("top_stat"), "missing")
