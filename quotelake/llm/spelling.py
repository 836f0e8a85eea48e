"""Group the spelling variants of a corpus: words one edit apart, led by the common one.

Two words one edit apart share most of their bigrams. Bigrams are ordered from rare to
common, and the first three of a word are its prefix. Of these, two that do not overlap are
its pivots; one edit destroys one of them at most. So of two near words, the one whose prefix
ends earlier in that order has a pivot that also lies in the other's prefix, at the same
place or one beside it. An edit after the first pivot leaves all letters up to its end as
they are, and any other edit leaves all letters from the second pivot on. Of the rest of the
word, one half stays too. So candidates come from an equality join on word length, place and
those letters; each pair is then verified.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotelake.llm.words import fold_case
from quotelake.session import written

LETTERS = "[A-Za-z\\u00C0-\\u00FF]+"
# How much longer the other word is, for another letter, a letter more and a letter less.
_EDITS = (0, 1, -1)


def count_words(docs: DataFrame, text: str = "text", least_letters: int = 5, least_count: int = 3) -> DataFrame:
    """Every word (``word``) of the texts with its occurrences (``n``), if it is long and
    common enough. A word is a run of letters up to U+00FF; only A-Z are lower-cased."""
    words = F.regexp_extract_all(fold_case(F.col(text)), F.lit(LETTERS), F.lit(0))
    counted = docs.select(F.explode(words).alias("word")).where(F.length("word") >= least_letters).groupBy("word")
    return counted.agg(F.count("*").alias("n")).where(F.col("n") >= least_count)


def _grams(words: DataFrame) -> DataFrame:
    """Each word's bigrams with their place, as an array from rare to common."""
    bigram = lambda i: F.struct(F.substring("word", i + 1, 2).alias("gram"), i.alias("at"))
    placed = words.select("word", F.explode(F.transform(F.sequence(F.lit(0), F.length("word") - 2), bigram)).alias("g"))
    placed = placed.select("word", "g.gram", "g.at")
    # There are no more bigrams than pairs of letters, so their counts are always small.
    common = F.broadcast(placed.groupBy("gram").agg(F.count("*").alias("common")))
    ordered = F.array_sort(F.collect_list(F.struct("common", "gram", "at")))
    return placed.join(common, "gram").groupBy("word").agg(ordered.alias("grams"))


def _pivots(prefix: Column) -> Column:
    """The two bigrams of a prefix of three that do not overlap and are rarest together.

    The best pair that ends at a bigram is that bigram with the rarest one before it that
    leaves it room; the best of these pairs wins.
    """
    by_place = F.array_sort(F.transform(prefix, lambda g: F.struct(g["at"].alias("at"), g["common"].alias("common"), g["gram"].alias("gram"))))
    pair = lambda a, b: F.when(
        by_place[b]["at"] - by_place[a]["at"] >= 2,
        F.struct((by_place[a]["common"] + by_place[b]["common"]).alias("cost"), F.array(by_place[a], by_place[b]).alias("pair")),
    )
    return F.least(pair(0, 1), pair(0, 2), pair(1, 2))["pair"]


def near_words(words: DataFrame) -> DataFrame:
    """Every pair (``word``, ``other``) of words that one inserted, deleted or replaced letter
    turns into each other, in both directions. ``words`` has each word once, of four letters
    or more."""
    third = F.struct(F.col("grams")[2]["common"].alias("common"), F.col("grams")[2]["gram"].alias("gram"))
    grams = written(_grams(words).select("word", F.length("word").alias("letters"), "grams", third.alias("last")), "grams")
    # A bigram that occurs again after the third place counts as in the prefix.
    in_prefix = F.filter("grams", lambda g: F.struct(g["common"].alias("common"), g["gram"].alias("gram")) <= F.col("last"))

    def keys(g: Column, before: bool, longer: int) -> list[Column]:
        """Keys of a bigram after which (``before``) or ahead of which the edit lies. They are
        made of the letters that stay, and of the other word's length and its bigram's place."""
        letters, at = F.col("letters") + longer, g["at"] + (0 if before else longer)
        rest = letters - at - 2 if before else at
        half = F.greatest(F.floor((rest - 1) / 2).cast("int"), F.lit(0))
        if before:
            stays, halves = F.substring("word", F.lit(1), at + 2), (F.substring("word", at + 3, half), F.right(F.col("word"), half))
        else:
            stays = F.substring("word", g["at"] + 1, F.col("letters"))
            halves = (F.substring("word", F.lit(1), half), F.substring("word", g["at"] + 1 - half, half))
        return [F.xxhash64(letters, at, F.lit(before), F.lit(i), stays, part) for i, part in enumerate(halves)]

    g = F.col("g")
    index = grams.select("word", "letters", F.explode(in_prefix).alias("g")).select(
        F.col("word").alias("other"), F.explode(F.array(*keys(g, True, 0), *keys(g, False, 0))).alias("key")
    )
    pivots = grams.select("word", "letters", _pivots(F.slice("grams", 1, 3)).alias("g"))
    probes = pivots.select(
        "word", F.explode(F.array(*[k for i, before in enumerate((True, False)) for n in _EDITS for k in keys(g[i], before, n)])).alias("key")
    )
    found = (
        probes.join(index, "key")
        .where((F.col("word") != F.col("other")) & (F.levenshtein("word", "other", 1) == 1))
        .select(F.least("word", "other").alias("word"), F.greatest("word", "other").alias("other"))
        .distinct()
    )
    return found.select(F.explode(F.array(F.struct("word", "other"), F.struct(F.col("other").alias("word"), F.col("word").alias("other")))).alias("p")).select("p.*")


def _roots(forms: DataFrame) -> DataFrame:
    """Follows each word's form to the last one. Every step at least doubles the count, so
    steps that double their reach are soon done."""
    reach = written(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        beyond = reach.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        further = written(reach.join(beyond, "root", "left"), "roots")
        reach = further.select("word", F.coalesce("_next", "root").alias("root"))
        if further.where(F.col("_next").isNotNull()).isEmpty():
            return reach


def group_variants(words: DataFrame, least_ratio: int = 2) -> DataFrame:
    """The form that each word (``word``, ``n``) is taken for a variant of.

    A word's form is its near word of largest ``n``, the first in code-point order at ties, if
    it occurs at least ``least_ratio`` times (two or more) as often; else null. ``root`` is the
    last form that a word's form leads to, or the word itself. ``n_near`` counts near words, and
    ``form_n`` is the form's ``n``. An empty table gives no rows.
    """
    words = written(words.select("word", "n"), "words")
    others = words.select(F.col("word").alias("other"), F.col("n").alias("other_n"))
    best = F.min(F.struct((-F.col("other_n")).alias("less"), "other"))
    near = near_words(words).join(others, "other").groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    common = -F.col("best.less") >= least_ratio * F.col("n")
    variants = words.join(near, "word", "left").select(
        "word",
        F.when(common, F.col("best.other")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"),
        F.when(common, -F.col("best.less")).alias("form_n"),
    )
    variants = written(variants, "variants")
    roots = _roots(variants.where(F.col("form").isNotNull()))
    return variants.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )


def spelling_variants(docs: DataFrame, text: str = "text") -> DataFrame:
    """``group_variants`` over the words of all texts. A null text has no words, repeated rows
    count each, and columns other than ``text`` take no part, whatever their names."""
    return group_variants(count_words(docs, text))
