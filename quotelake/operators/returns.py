"""Daily returns from vendor history and the analytics built on them.

Daily data has one row per symbol and trading day, so per-symbol windows here hold
at most one row per day of the covered span; they do not grow with the tick volume.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quotelake.session import ship_library

from quotelake.operators.bars import normalize_bars
from quotelake.operators.components import connected_components


def daily_returns(history: DataFrame) -> DataFrame:
    """Split-aware close-to-close return per symbol and trading day.

    close is the day's close when all its non-null closes agree, else null;
    split_ratio is the day's largest Stock_Splits (1 when 0 or null);
    ret = close * split_ratio / prev_close - 1, null without a positive prev_close.
    """
    bars = normalize_bars(history, keep_splits=True).where(F.col("date").isNotNull())
    days = bars.groupBy("symbol", "date").agg(
        F.when(F.min("close") == F.max("close"), F.max("close")).alias("close"),
        F.max("Stock_Splits").alias("_split"),
    )
    w = Window.partitionBy("symbol").orderBy("date")
    split = F.when(F.coalesce(F.col("_split"), F.lit(0.0)) == 0, F.lit(1.0)).otherwise(F.col("_split"))
    prev = F.lag("close").over(w)
    return (
        days.withColumns({"prev_close": prev, "split_ratio": split})
        .withColumn(
            "ret",
            F.when(
                F.col("close").isNotNull() & (F.col("prev_close") > 0),
                F.col("close") * F.col("split_ratio") / F.col("prev_close") - 1,
            ),
        )
        .select("symbol", "date", "close", "prev_close", "split_ratio", "ret")
    )


def _distance(a: Column | str, b: Column | str) -> Column:
    """How many times larger the larger of two ratios is."""
    return F.greatest(a, b) / F.least(a, b)


def split_audit(history: DataFrame, jump: float = 1.75, tolerance: float = 1.25) -> DataFrame:
    """Recorded splits and large price jumps, each checked against the other.

    Closes of neighbouring days with a price are compared; splits recorded on days without
    one count for the next day that has one. ``finding`` is ``confirmed`` (the price moved as
    recorded), ``no_jump`` (the prices were adjusted already), ``mismatch`` (it moved in
    another way) or ``unrecorded`` (it moved by ``jump`` times or more without a split).
    """
    bars = normalize_bars(history, keep_splits=True).where(F.col("date").isNotNull())
    split = F.when((F.col("Stock_Splits") > 0) & ~F.isnan("Stock_Splits"), F.col("Stock_Splits"))
    days = bars.groupBy("symbol", "date").agg(
        F.when(F.min("close") == F.max("close"), F.max("close")).alias("close"), F.max(split).alias("split")
    )
    in_time = Window.partitionBy("symbol").orderBy("date")
    priced = F.coalesce(F.col("close") > 0, F.lit(False))
    spans = days.withColumn("span", F.count_if(priced).over(in_time.rowsBetween(Window.unboundedPreceding, -1)))
    recorded = F.coalesce(F.product("split").over(Window.partitionBy("symbol", "span")), F.lit(1.0))
    pairs = (
        spans.withColumn("recorded", recorded)
        .where(priced)
        .withColumns({"prev_date": F.lag("date").over(in_time), "prev_close": F.lag("close").over(in_time)})
        .where(F.col("prev_date").isNotNull())
        .withColumn("price_ratio", F.col("prev_close") / F.col("close"))
    )
    from_split, from_none = _distance("price_ratio", "recorded"), _distance("price_ratio", F.lit(1.0))
    finding = (
        F.when(F.col("recorded") == 1, "unrecorded")
        .when((from_split > tolerance) & (from_none > tolerance), "mismatch")
        .when(from_split <= from_none, "confirmed")
        .otherwise("no_jump")
    )
    return pairs.where((F.col("recorded") != 1) | (from_none >= jump)).select(
        "symbol", "prev_date", "date", "prev_close", "close", "price_ratio", "recorded", finding.alias("finding")
    )


def split_adjusted_history(history: DataFrame) -> DataFrame:
    """Every bar restated in today's share terms: prices divided and volume multiplied
    by the product of the symbol's later splits."""
    bars = normalize_bars(history, keep_splits=True).where(F.col("date").isNotNull())
    splits = bars.groupBy("symbol", "date").agg(
        F.max(F.when(F.col("Stock_Splits") != 0, F.col("Stock_Splits"))).alias("_split")
    )
    later = Window.partitionBy("symbol").orderBy("date").rowsBetween(1, Window.unboundedFollowing)
    factors = splits.withColumn("factor", F.coalesce(F.product("_split").over(later), F.lit(1.0))).drop("_split")
    adj = bars.join(factors, ["symbol", "date"], "left")
    return adj.select(
        "symbol",
        "date",
        "factor",
        *[(F.col(c) / F.col("factor")).alias(c) for c in ("open", "high", "low", "close")],
        F.round(F.col("volume") * F.col("factor")).cast("bigint").alias("volume"),
    )


def rolling_volatility(returns: DataFrame, window: int = 20) -> DataFrame:
    """Sample standard deviation of the last ``window`` daily returns, when all are present."""
    w = Window.partitionBy("symbol").orderBy("date").rowsBetween(-(window - 1), 0)
    n = F.count("ret").over(w)
    return returns.select(
        "symbol",
        "date",
        n.cast("int").alias("n"),
        F.when(n == window, F.stddev_samp("ret").over(w)).alias("vol20"),
    )


def top_movers(returns: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` highest and lowest returns per date, ranked 1..k, ties by symbol.

    A rank filter over a window lets Spark cut each date to k rows before the
    shuffle (window group limit), so a date's full cross-section never moves.
    """
    rets = returns.where(F.col("ret").isNotNull()).select("date", "symbol", "ret")
    out = []
    for direction, order in (("up", F.col("ret").desc()), ("down", F.col("ret").asc())):
        w = Window.partitionBy("date").orderBy(order, F.col("symbol").asc())
        out.append(
            rets.withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= k)
            .select("date", F.lit(direction).alias("direction"), F.col("rank").cast("int"), "symbol", "ret")
        )
    return out[0].unionByName(out[1])


def market_beta(returns: DataFrame, min_dates: int = 20) -> DataFrame:
    """Least-squares fit of each symbol's return on the equal-weighted market return.

    market(d) is the mean return of all symbols on d (one row per date, so the join
    side is bounded by the calendar). Fits use the dates where the symbol has a
    return; beta, alpha and r2 are null when the market is constant there.
    """
    rets = returns.where(F.col("ret").isNotNull()).select("symbol", "date", "ret")
    market = rets.groupBy("date").agg(F.avg("ret").alias("mkt"))
    joined = rets.join(market, "date")
    stats = joined.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("ret").alias("_my"),
        F.avg("mkt").alias("_mx"),
        F.covar_pop("ret", "mkt").alias("_cov"),
        F.var_pop("mkt").alias("_vx"),
        F.var_pop("ret").alias("_vy"),
    )
    ok = F.col("_vx") > 0
    beta = F.when(ok, F.col("_cov") / F.col("_vx"))
    r2 = F.when(ok & (F.col("_vy") > 0), F.col("_cov") * F.col("_cov") / (F.col("_vx") * F.col("_vy")))
    return stats.where(F.col("n") >= min_dates).select(
        "symbol",
        "n",
        (F.col("_my") - beta * F.col("_mx")).alias("alpha"),
        beta.alias("beta"),
        r2.cast("double").alias("r2"),
    )


# ---- pairwise correlation by blocks -------------------------------------------------

_CORR_SCHEMA = T.StructType(
    [
        T.StructField("symbol_a", T.StringType()),
        T.StructField("symbol_b", T.StringType()),
        T.StructField("n", T.LongType()),
        T.StructField("corr", T.DoubleType()),
    ]
)


def _block_correlations(min_common: int, n_dates: int):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        def matrix(side: pd.DataFrame) -> tuple[list[str], np.ndarray]:
            symbols = side["symbol"].tolist()
            m = np.full((len(symbols), n_dates), np.nan)
            for i, (idx, vals) in enumerate(zip(side["idx"], side["vals"])):
                m[i, np.asarray(idx, dtype=np.int64)] = np.asarray(vals, dtype=np.float64)
            return symbols, m

        a_rows = pdf[pdf["side"] == 0]
        b_rows = pdf[pdf["side"] == 1]
        diagonal = bool(pdf["diagonal"].iloc[0])
        if diagonal:
            b_rows = a_rows
        sa, A = matrix(a_rows)
        sb, B = matrix(b_rows)
        ma, mb = ~np.isnan(A), ~np.isnan(B)
        a0, b0 = np.where(ma, A, 0.0), np.where(mb, B, 0.0)
        fa, fb = ma.astype(np.float64), mb.astype(np.float64)
        n = fa @ fb.T
        sx, sy = a0 @ fb.T, fa @ b0.T
        sxx, syy = (a0 * a0) @ fb.T, fa @ (b0 * b0).T
        sxy = a0 @ b0.T
        with np.errstate(invalid="ignore", divide="ignore"):
            vx = n * sxx - sx * sx
            vy = n * syy - sy * sy
            cov = n * sxy - sx * sy
            # A series that is constant over the common dates has zero spread up to
            # rounding; treat spreads at rounding level as zero.
            tol_x = 1e-12 * np.maximum(n * sxx, 1e-300)
            tol_y = 1e-12 * np.maximum(n * syy, 1e-300)
            corr = np.where((vx > tol_x) & (vy > tol_y), cov / np.sqrt(vx * vy), np.nan)
        corr = np.clip(corr, -1.0, 1.0)
        ia, ib = np.nonzero(n >= min_common)
        names_a = np.asarray(sa, dtype=object)[ia]
        names_b = np.asarray(sb, dtype=object)[ib]
        keep = names_a != names_b
        lo = np.where(names_a < names_b, names_a, names_b)
        hi = np.where(names_a < names_b, names_b, names_a)
        out = pd.DataFrame(
            {"symbol_a": lo[keep], "symbol_b": hi[keep], "n": n[ia, ib][keep].astype(np.int64), "corr": corr[ia, ib][keep]}
        )
        if diagonal:
            out = out.drop_duplicates(["symbol_a", "symbol_b"])
        return out

    return run


def return_correlations(returns: DataFrame, min_common: int = 20, block_size: int = 256) -> DataFrame:
    """Pearson correlation of daily returns for every pair of symbols with at least
    ``min_common`` common dates.

    Each symbol becomes one vector over the covered dates (dates are bounded by the
    time span). Symbols are hashed into blocks of about ``block_size``; every pair of
    blocks meets once in a task, where masked matrix products give all pairwise counts
    and moments at once. No row is ever emitted per pair per date.
    """
    ship_library(returns.sparkSession)
    spark = returns.sparkSession
    rets = returns.where(F.col("ret").isNotNull()).select("symbol", "date", "ret")
    dates = rets.select("date").distinct().withColumn("idx", F.row_number().over(Window.orderBy("date")) - 1)
    n_dates = dates.count()
    n_symbols = rets.select("symbol").distinct().count()
    if n_dates == 0 or n_symbols < 2:
        return spark.createDataFrame([], _CORR_SCHEMA)
    n_blocks = max(1, math.ceil(n_symbols / block_size))
    vectors = (
        rets.join(dates, "date")
        .groupBy("symbol")
        .agg(F.sort_array(F.collect_list(F.struct("idx", "ret"))).alias("_v"))
        .select(
            "symbol",
            F.col("_v.idx").alias("idx"),
            F.col("_v.ret").alias("vals"),
            F.pmod(F.xxhash64("symbol"), F.lit(n_blocks)).alias("block"),
        )
    )
    blocks = spark.range(n_blocks).select(F.col("id").alias("bi"))
    pairs = blocks.select("bi", F.explode(F.sequence(F.col("bi"), F.lit(n_blocks - 1))).alias("bj")).withColumn(
        "pair", F.col("bi") * n_blocks + F.col("bj")
    )
    side_a = pairs.join(vectors, pairs.bi == vectors.block).select("pair", F.lit(0).alias("side"), "symbol", "idx", "vals", (F.col("bi") == F.col("bj")).alias("diagonal"))
    side_b = (
        pairs.where(F.col("bi") != F.col("bj"))
        .join(vectors, pairs.bj == vectors.block)
        .select("pair", F.lit(1).alias("side"), "symbol", "idx", "vals", F.lit(False).alias("diagonal"))
    )
    result = side_a.unionByName(side_b).groupBy("pair").applyInPandas(_block_correlations(min_common, n_dates), _CORR_SCHEMA)
    return result.withColumn("corr", F.when(~F.isnan("corr"), F.col("corr")))


def correlated_symbol_groups(correlations: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Symbols joined by chains of pairs with corr >= ``threshold``; group_id is the
    component's smallest symbol, size its number of symbols."""
    links = correlations.where(F.col("corr") >= threshold).select(F.col("symbol_a").alias("a"), F.col("symbol_b").alias("b"))
    groups = connected_components(links).withColumnRenamed("root", "group_id")
    sizes = groups.groupBy("group_id").agg(F.count(F.lit(1)).alias("size"))
    return groups.join(sizes, "group_id").select(F.col("node").alias("symbol"), "group_id", "size")


def return_clusters(returns: DataFrame, k: int = 8, seed: int = 7, min_dates: int = 10) -> DataFrame:
    """K-means clusters of symbols by the shape of their daily return series.

    Each symbol with at least ``min_dates`` returns becomes a vector over the covered
    dates, standardised to zero mean and unit variance (missing days count as the
    mean), so clusters group co-moving symbols regardless of volatility. Symbols with
    fewer returns are listed with a null cluster and distance. Spark ML's
    distributed k-means does the fit. Returns symbol, cluster, dates and the distance
    to the cluster centre.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.functions import array_to_vector, vector_to_array

    rets = returns.where(F.col("ret").isNotNull()).select("symbol", "date", "ret")
    dates = rets.select("date").distinct().withColumn("idx", F.row_number().over(Window.orderBy("date")) - 1)
    n_dates = dates.count()
    stats = rets.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("dates"), F.avg("ret").alias("_mu"), F.stddev_pop("ret").alias("_sd")
    )
    z = (
        rets.join(stats.where(F.col("dates") >= min_dates), "symbol")
        .join(dates, "date")
        .withColumn("_z", F.when(F.col("_sd") > 0, (F.col("ret") - F.col("_mu")) / F.col("_sd")).otherwise(F.lit(0.0)))
    )
    vec = z.groupBy("symbol", "dates").agg(F.map_from_entries(F.collect_list(F.struct("idx", "_z"))).alias("_m"))
    dense = vec.select(
        "symbol",
        "dates",
        array_to_vector(
            F.transform(F.sequence(F.lit(0), F.lit(max(n_dates - 1, 0))), lambda i: F.coalesce(F.col("_m")[i], F.lit(0.0)))
        ).alias("features"),
    )
    short = stats.where(F.col("dates") < min_dates).select(
        "symbol", F.lit(None).cast("int").alias("cluster"), "dates", F.lit(None).cast("double").alias("distance")
    )
    n_symbols = dense.count()
    if n_symbols == 0:
        return short
    model = KMeans(k=min(k, n_symbols), seed=seed, featuresCol="features", predictionCol="cluster").fit(dense)
    centres = returns.sparkSession.createDataFrame(
        [(i, [float(x) for x in c]) for i, c in enumerate(model.clusterCenters())], "cluster int, centre array<double>"
    )
    assigned = model.transform(dense).join(F.broadcast(centres), "cluster")
    diff = F.zip_with(vector_to_array("features"), F.col("centre"), lambda a, b: (a - b) * (a - b))
    return assigned.select(
        "symbol",
        F.col("cluster").cast("int"),
        "dates",
        F.sqrt(F.aggregate(diff, F.lit(0.0), lambda acc, x: acc + x)).alias("distance"),
    ).unionByName(short)
