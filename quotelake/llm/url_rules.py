"""Judge URLs by host and path rules with a sort-merge range join.

Turning a host around, as in ``org.example`` for ``example.org``, makes a rule a prefix:
it covers one interval of the sorted keys ``reversed host, path``. Intervals of prefixes
are nested or apart. So one sweep over the sorted keys needs just a stack of the rules
that are open, and the top of the stack is the longest rule that fits.

A rule holds for subdomains too, so a URL takes part once for each parent domain of its
host. Each distinct URL is judged once. The keys are cut into ranges of equal weight; a rule
is copied to each range that its interval touches. A host with a third of all URLs is
spread over many ranges.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelake.llm.words import fold_case
from quotelake.session import ship_library

# Sampled keys per range that fix the range borders, and the part of a key that is kept.
SAMPLES_PER_RANGE = 50
BORDER_CHARS = 200
LAST_CHAR = "\U0010ffff"


def _after_scheme(url: Column) -> Column:
    return F.when(F.contains(url, F.lit("://")), F.substring(url, F.instr(url, "://") + 3, F.length(url))).otherwise("")


def url_host(url: Column) -> Column:
    """From the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased."""
    return fold_case(F.regexp_extract(_after_scheme(url), "^[^/?#]*", 0))


def url_path(url: Column) -> Column:
    """From the host's end up to ``?``, ``#`` or the end."""
    return F.regexp_extract(_after_scheme(url), "^[^/?#]*([^?#]*)", 1)


def _key(labels: Column, path: Column) -> Column:
    """Reversed host and path, with a separator that sorts first and stands in neither."""
    host = F.array_join(F.reverse(labels), ".")
    return F.concat(F.translate(host, "\0", "\1"), F.lit("\0"), F.translate(path, "\0", "\1"))


def _in_ranges(rows: DataFrame, borders: list[str], last: Column) -> DataFrame:
    """Adds ``part``: the ranges that the interval from ``key`` to ``last`` touches."""

    def locate(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in frames:
            f["low"] = [bisect_right(borders, k) for k in f["key"]]
            f["high"] = [bisect_right(borders, k) for k in f.pop("_last")]
            yield f

    placed = rows.withColumn("_last", last)
    located = placed.mapInPandas(locate, placed.drop("_last").withColumns({"low": F.lit(0), "high": F.lit(0)}).schema)
    return located.withColumn("part", F.explode(F.sequence("low", "high"))).drop("low", "high")


def _sweep(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Rows in key order; rules come before the URLs that they cover."""
    open_rules: list[tuple] = []
    for f in frames:
        found = []
        for key, url, rule, verdict, host_length in f[["key", "url", "rule", "verdict", "host_length"]].itertuples(
            index=False, name=None
        ):
            while open_rules and not key.startswith(open_rules[-1][0]):
                open_rules.pop()
            if url is None:
                open_rules.append((key, rule, verdict, host_length))
            elif open_rules:
                found.append((url, *open_rules[-1][1:]))
        yield pd.DataFrame(found, columns=["url", "rule", "verdict", "host_length"])


def _judged(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Distinct URLs (column url) that a rule fits, with the longest rule."""
    parts = int(urls.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    labels = F.split(url_host(F.col("url")), "[.]")
    keys = (
        urls.distinct()
        .select("url", labels.alias("labels"), url_path(F.col("url")).alias("path"))
        .where("labels[0] != '' or size(labels) > 1")
        .select("url", "labels", "path", F.posexplode("labels").alias("skip", "_"))
        .select(
            # The URL at the end keeps apart the many URLs of one page.
            F.concat(
                _key(F.slice("labels", F.col("skip") + 1, F.size("labels")), F.col("path")), F.lit("\0"), "url"
            ).alias("key"),
            "url",
            *[F.lit(None).cast(kind).alias(c) for c, kind in (("rule", "string"), ("verdict", "string"), ("host_length", "int"))],
        )
    )
    sampled = urls.select("url").distinct().count()
    share = min(1.0, parts * SAMPLES_PER_RANGE / max(1, sampled))
    sample = sorted(r[0] for r in keys.sample(share, seed=1).select(F.left("key", F.lit(BORDER_CHARS))).collect())
    borders = sorted({sample[i * len(sample) // parts] for i in range(1, parts)}) if sample else []
    listed = rules.groupBy("host", "path").agg(F.max("verdict").alias("verdict")).select(
        _key(F.split("host", "[.]"), F.col("path")).alias("key"),
        F.lit(None).cast("string").alias("url"),
        F.concat("host", "path").alias("rule"),
        "verdict",
        F.length("host").alias("host_length"),
    )
    both = _in_ranges(listed, borders, F.concat("key", F.lit(LAST_CHAR))).unionByName(
        _in_ranges(keys, borders, F.col("key"))
    )
    fits = (
        both.repartitionById(len(borders) + 1, F.col("part"))
        .sortWithinPartitions("key", F.col("url").asc_nulls_first())
        .mapInPandas(_sweep, "url string, rule string, verdict string, host_length int")
    )
    best = F.max(F.struct(F.length("rule"), "host_length", "rule", "verdict")).alias("best")
    return fits.groupBy("url").agg(best).select("url", "best.rule", "best.verdict")


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow") -> DataFrame:
    """The rows with host, path, rule and verdict.

    ``rules`` has the columns host, path and verdict. A rule fits a URL of its host or a
    subdomain whose path starts with the rule's. The longest fitting rule wins, and of
    equally long ones that with the longer host. ``rule`` is host and path of that rule,
    null if none fits; then the verdict is ``default``. A null url, or one without
    ``://``, has an empty host and path and no rule. A rule that is listed twice counts
    once, with the verdict that sorts last ("block" beats "allow"); one with a null host
    or path is left out. Repeated rows are all kept. Columns of those four names are
    replaced.
    """
    ship_library(pages.sparkSession)
    judged = _judged(pages.select(F.col(url).alias("url")).where("url is not null"), rules.dropna(subset=["host", "path"]))
    judged = judged.select(F.col("url").alias("_url"), F.struct("rule", "verdict").alias("_best"))
    return (
        pages.join(judged, F.col(url) == F.col("_url"), "left")
        .withColumns(
            {
                "host": F.coalesce(url_host(F.col(url)), F.lit("")),
                "path": F.coalesce(url_path(F.col(url)), F.lit("")),
                "rule": F.col("_best.rule"),
                "verdict": F.coalesce("_best.verdict", F.lit(default)),
            }
        )
        .drop("_url", "_best")
    )
