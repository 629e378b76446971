"""Natural-break classes (Jenks / Fisher optimal grouping) for map shading.

For each measure, k classes of consecutive sorted values minimise the total
within-class sum of squared deviations, every repeat of a value counted
(Fisher, "On Grouping for Maximum Homogeneity", 1958).

Work split:

* Spark reduces each measure to its distinct values with counts (one grouped
  aggregation), or on request to geometric bins of relative width ``rel_width``,
  cut at quantiles too so that close values keep apart. A bin holds count, sum, sum
  of squares, minimum and maximum, and the result is flagged approximate.
* ``applyInPandas`` then solves one measure per group on those rows. The
  solver is the dynamic program over suffixes with divide-and-conquer
  optimisation (the optimal split point is monotone for this cost), run level
  by level in NumPy: O(k * m * log m) for m distinct values or bins.

Among equally good partitions the one with the smaller break values first is
taken.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, IntegerType, LongType, StructField, StructType

from areastats.functions import title_case

# The grouped solver runs in Python workers; ship this module's code with it so
# executors need only NumPy and pandas, not an installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

DEFAULT_CLASSES = 11
# Relative width of the geometric bins of the approximate path.
BIN_REL_WIDTH = 1e-3


# ---------------------------------------------------------------------------
# Solver (NumPy, one measure)


class _Costs:
    """Within-class sum of squares of bins i..j, without ever subtracting large sums.

    Prefix sums would lose a narrow class beside a very large value. Here, bins are
    halved again and again, and each half keeps the mean and the sum of squares of every run that
    starts at its middle. Any range is one run to the left and one to the right of
    some middle, and the squares of two runs together only add up.
    """

    def __init__(self, n: np.ndarray, mean: np.ndarray, squares: np.ndarray):
        self.squares = squares
        self.count = np.append(0.0, np.cumsum(n))
        depth = max(1, int(len(n) - 1).bit_length())
        padded = np.zeros((3, 1 << depth))
        padded[:, : len(n)] = n, mean, squares
        self.runs = np.empty((depth, 2, 1 << depth))
        for level in range(depth):
            half = 1 << level
            blocks = padded.reshape(3, -1, 2, half)
            runs = self.runs[level].reshape(2, -1, 2, half)
            runs[:, :, 0] = self._outward(blocks[:, :, 0, ::-1])[:, :, ::-1]
            runs[:, :, 1] = self._outward(blocks[:, :, 1])

    @staticmethod
    def _outward(bins: np.ndarray) -> np.ndarray:
        """Mean and sum of squares of the first 1, 2, 3, ... bins of each row, about the first one's mean."""
        n, mean, squares = bins
        off = mean - mean[:, :1]
        count, total = np.cumsum(n, axis=1), np.cumsum(n * off, axis=1)
        shift = total / np.maximum(count, 1.0)
        return np.stack([mean[:, :1] + shift, np.maximum(np.cumsum(squares + n * off * off, axis=1) - total * shift, 0.0)])

    def __call__(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        level = np.frexp((i ^ j).astype(float))[1] - 1
        middle = (j >> np.maximum(level, 0)) << np.maximum(level, 0)
        left, right = self.count[middle] - self.count[i], self.count[j + 1] - self.count[middle]
        mean_left, squares_left = self.runs[level, 0, i], self.runs[level, 1, i]
        mean_right, squares_right = self.runs[level, 0, j], self.runs[level, 1, j]
        apart = (mean_right - mean_left) ** 2 * (left * right / np.maximum(left + right, 1.0))
        return np.where(i == j, self.squares[j], squares_left + squares_right + apart)


def _layer(cost: _Costs, prev: np.ndarray, m: int, j: int) -> np.ndarray:
    """E_j(i) = min over t of cost(i, t) + E_{j-1}(t + 1), for i in 0..m-j.

    Divide and conquer over i, one recursion level per NumPy pass: the
    leftmost optimal t is non-decreasing in i.
    """
    last = m - j  # largest start index and largest split point
    out = np.full(m, np.inf)
    seg = np.array([[0, last, 0, last]], dtype=np.int64)  # lo, hi, optlo, opthi
    while len(seg):
        lo, hi, olo, ohi = seg.T
        mid = (lo + hi) // 2
        a = np.maximum(mid, olo)
        b = np.minimum(ohi, last)
        lens = b - a + 1
        starts = np.repeat(mid, lens)
        offs = np.arange(lens.sum()) - np.repeat(np.cumsum(lens) - lens, lens)
        ts = np.repeat(a, lens) + offs
        vals = cost(starts, ts) + prev[ts + 1]
        first = np.cumsum(lens) - lens
        mins = np.minimum.reduceat(vals, first)
        big = np.iinfo(np.int64).max
        cand = np.where(vals <= np.repeat(mins, lens), ts, big)
        best_t = np.minimum.reduceat(cand, first)
        out[mid] = mins
        left = np.stack([lo, mid - 1, olo, best_t], axis=1)[lo <= mid - 1]
        right = np.stack([mid + 1, hi, best_t, ohi], axis=1)[mid + 1 <= hi]
        seg = np.concatenate([left, right])
    return out


def solve_breaks(n: np.ndarray, mean: np.ndarray, squares: np.ndarray, k: int) -> list[int]:
    """Last bin index of each of the k optimal classes (bins sorted ascending).

    ``squares`` is each bin's own sum of squared deviations from its ``mean``. Ties go to the partition with the smaller breaks first.
    """
    m = len(n)
    if k < 1 or m < k:
        raise ValueError("need at least k bins")
    cost = _Costs(n, mean, squares)
    idx = np.arange(m)
    layers = [None, cost(idx, np.full(m, m - 1))]
    for j in range(2, k + 1):
        prev = np.append(layers[j - 1], np.inf)
        layers.append(_layer(cost, prev, m, j))
    ends = []
    i = 0
    for j in range(k, 1, -1):
        ts = np.arange(i, m - j + 1)
        vals = cost(np.full(len(ts), i), ts) + layers[j - 1][ts + 1]
        t = int(ts[np.argmax(vals <= vals.min() * (1 + 1e-9))])  # equal but for rounding
        ends.append(t)
        i = t + 1
    ends.append(m - 1)
    return ends


def breaks_of_values(values: np.ndarray, counts: np.ndarray, k: int) -> list[float]:
    """Jenks breaks of distinct sorted values with counts: the minimum, then each class maximum."""
    order = np.argsort(values, kind="stable")
    v, c = values[order].astype(float), counts[order].astype(float)
    ends = solve_breaks(c, v, np.zeros(len(v)), k)
    return [float(v[0])] + [float(v[e]) for e in ends]


# ---------------------------------------------------------------------------
# Spark jobs


def cutpoint_schema(keys: list[StructField]) -> StructType:
    return StructType(
        keys
        + [
            StructField("class_no", IntegerType()),
            StructField("lo", DoubleType()),
            StructField("hi", DoubleType()),
            StructField("approximate", BooleanType()),
            StructField("n_values", LongType()),
        ]
    )


def _solver(key_names: list[str], k: int):
    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("bmin", kind="stable")
        n = pdf["n"].to_numpy(float)
        bmin = pdf["bmin"].to_numpy(float)
        bmax = pdf["bmax"].to_numpy(float)
        total = pdf["total"].to_numpy(float)
        sumsq = pdf["sumsq"].to_numpy(float)
        # Moments relative to each bin's minimum.
        s_rel = total - n * bmin
        q_rel = np.maximum(sumsq - 2 * bmin * total + n * bmin * bmin, 0.0)
        # A bin of one value has no spread, whatever rounding left in its sums.
        mean = np.where(bmin == bmax, bmin, bmin + s_rel / n)
        squares = np.where(bmin == bmax, 0.0, np.maximum(q_rel - s_rel * s_rel / n, 0.0))
        keys = {c: pdf[c].iloc[0] for c in key_names}
        if len(n) < k:
            return pd.DataFrame(columns=[*key_names, "class_no", "lo", "hi", "approximate", "n_values"])
        ends = solve_breaks(n, mean, squares, k)
        his = [float(bmax[e]) for e in ends]
        approximate = bool(pdf["approximate"].any())
        rows = []
        for c in range(k):
            rows.append(
                {
                    **keys,
                    "class_no": c + 1,
                    "lo": his[c - 1] if c > 0 else None,
                    "hi": his[c] if c < k - 1 else None,
                    "approximate": approximate,
                    "n_values": int(n.sum()),
                }
            )
        return pd.DataFrame(rows)

    return solve


def value_bins(
    long_values: DataFrame, keys: list[str], *, rel_width: float = BIN_REL_WIDTH, force_bins: bool = False,
    least_bins: int = DEFAULT_CLASSES,
) -> DataFrame:
    """Per measure, its distinct values with counts, or geometric bins on request.

    Returns ``keys + (bmin, bmax, n, total, sumsq, approximate, m)`` where m is
    the measure's number of distinct values. The values are read once: the
    first aggregation gives distinct values with counts (partially combined
    before the shuffle), and both the per-measure sizes and the bins are
    aggregations of that much smaller result. A measure with ``least_bins``
    distinct values gets that many bins at least.
    """
    distinct = long_values.groupBy(*keys, "value").agg(F.count("*").alias("_c"))
    quantiles = [i / (2 * least_bins) for i in range(1, 2 * least_bins)]
    cuts = F.percentile_approx("value", quantiles) if force_bins else F.array()
    sizes = distinct.groupBy(*keys).agg(F.count("*").alias("m"), cuts.alias("_cuts"))
    # One row per measure: bounded by the number of measures, not by the data.
    with_m = distinct.join(F.broadcast(sizes), keys)
    v, c = F.col("value"), F.col("_c")
    bin_key = v
    if force_bins:
        width = F.when(v == 0, F.lit(0)).otherwise(F.floor(F.log(F.abs(v)) / F.log1p(F.lit(rel_width))))
        bin_key = F.struct(F.signum(v), width, F.size(F.filter("_cuts", lambda cut: cut < v)))
    return with_m.groupBy(*keys, bin_key.alias("_bin")).agg(
        F.min(v).alias("bmin"),
        F.max(v).alias("bmax"),
        F.sum(c).alias("n"),
        F.sum(v * c).alias("total"),
        F.sum(v * v * c).alias("sumsq"),
        F.lit(force_bins).alias("approximate"),
        F.max("m").alias("m"),
    ).drop("_bin")


def natural_breaks(
    long_values: DataFrame, keys: list[str], k: int = DEFAULT_CLASSES, *, rel_width: float = BIN_REL_WIDTH, force_bins: bool = False
) -> DataFrame:
    """k natural-break classes per group of ``keys`` over column ``value``.

    Returns ``keys + (class_no, lo, hi, approximate, n_values)``: ``lo`` is the
    previous class's maximum (NULL for class 1), ``hi`` the class maximum (NULL
    for class k). Groups with fewer than k distinct values give no rows.
    """
    bins = value_bins(long_values, keys, rel_width=rel_width, force_bins=force_bins, least_bins=k)
    bins = bins.filter(F.col("m") >= k)
    key_fields = [f for f in long_values.schema.fields if f.name in keys]
    key_fields = [next(f for f in key_fields if f.name == kname) for kname in keys]
    return bins.groupBy(*keys).applyInPandas(_solver(keys, k), cutpoint_schema(key_fields))


def skipped_measures(long_values: DataFrame, keys: list[str], k: int = DEFAULT_CLASSES) -> DataFrame:
    """Groups with fewer than k distinct values, which get no classes."""
    m = long_values.groupBy(*keys).agg(F.count_distinct("value").alias("distinct_values"))
    return m.filter(F.col("distinct_values") < k)


def set_name(project: Column | str, measure: Column | str, prefix: str = "cutpoints") -> Column:
    """Name of a cutpoint set: ``cutpoints_{project}_{Measure}`` with the measure title-cased."""
    p = F.col(project) if isinstance(project, str) else project
    return F.concat_ws("_", F.lit(prefix), p, title_case(measure))


def classify(values: DataFrame, cutpoints: DataFrame, keys: list[str], k: int = DEFAULT_CLASSES) -> DataFrame:
    """Class number of every value: lo < value <= hi, open at both ends.

    Each set's class maxima become k - 1 columns of one row per set, joined
    on the set keys; the class is one plus the number of maxima below the
    value, a plain column expression.
    """
    his = cutpoints.groupBy(*keys).agg(
        *[F.max(F.when(F.col("class_no") == i, F.col("hi"))).alias(f"_hi{i}") for i in range(1, k)]
    )
    # One row per cutpoint set: bounded by the number of measures.
    j = values.join(F.broadcast(his), keys)
    above = sum((F.when(F.col("value") > F.col(f"_hi{i}"), 1).otherwise(0) for i in range(1, k)), F.lit(0))
    return j.withColumn("class_no", (above + 1).cast("int")).drop(*[f"_hi{i}" for i in range(1, k)])


def breaks_to_intervals(breaks: DataFrame, keys: list[str], legacy: bool = False) -> DataFrame:
    """Pair each break with the next, per set of ``(keys, i, value)`` breaks (i from 0).

    The default gives k intervals with exact bounds and open ends. ``legacy``
    gives every break paired with the next (k + 1 intervals, the last open),
    bounds truncated to integers and a zero lower bound left open.
    """
    from pyspark.sql import Window

    w = Window.partitionBy(*keys).orderBy("i")
    nxt = F.lead("value").over(w)
    n = F.count("*").over(Window.partitionBy(*keys))
    b = breaks.withColumn("_next", nxt).withColumn("_n", n)
    if legacy:
        lo = F.col("value").cast("long").cast("double")
        hi = F.col("_next").cast("long").cast("double")
        return b.select(*keys, (F.col("i") + 1).alias("class_no"), F.when(lo != 0, lo).alias("lo"), hi.alias("hi"))
    inner = b.filter(F.col("_next").isNotNull())
    return inner.select(
        *keys,
        (F.col("i") + 1).alias("class_no"),
        F.when(F.col("i") > 0, F.col("value")).alias("lo"),
        F.when(F.col("i") < F.col("_n") - 2, F.col("_next")).alias("hi"),
    )


def cutpoint_documents(cutpoints: DataFrame, value_format: str = "Number") -> DataFrame:
    """One ``CategoryFilters`` XML document per cutpoint set: ``(set_name, document)``.

    Open bounds are empty attributes. A set has k rows, so the grouping is bounded.
    """

    def text(c: str) -> Column:
        return F.coalesce(F.col(c).cast("string"), F.lit(""))

    filters = cutpoints.groupBy("set_name").agg(
        F.sort_array(F.collect_list(F.struct("class_no", text("lo").alias("_from"), text("hi").alias("_to")))).alias("_f")
    )
    body = F.struct(
        F.col("set_name").alias("_name"),
        F.lit(value_format).alias("_valueFormat"),
        F.struct(F.transform("_f", lambda x: F.struct(x["_from"].alias("_from"), x["_to"].alias("_to"))).alias("Filter")).alias("FilterSet"),
    )
    return filters.select("set_name", F.to_xml(body, {"rowTag": "CategoryFilters"}).alias("document"))
