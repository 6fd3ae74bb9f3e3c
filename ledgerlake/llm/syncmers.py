"""Document fingerprints from closed syncmers of words.

Of a text's runs of five words, those are chosen as anchors whose word of least hash is the first or
the last. Whether a run is chosen depends on its own words alone, so an edit changes only the anchors
that it touches, and passages that two texts share have the same anchors in both.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.llm.tables import without

RUN = 5
WHITE_SPACE = r"[\x20\x09-\x0D]+"


def _words(text: Column) -> Column:
    trimmed = F.regexp_replace(F.coalesce(text, F.lit("")), rf"\A{WHITE_SPACE}|{WHITE_SPACE}\z", "")
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(
        F.split(trimmed, WHITE_SPACE, -1))


def with_anchors(docs: DataFrame, texts: dict[str, str]) -> DataFrame:
    """For each column name in ``texts``, add the anchors of that text under the name it maps to.

    Anchors are 32-bit numbers in the order of the text, repeats included. A text of which
    no run is chosen, as of fewer than five words, has one anchor for all of it; one without words has none.
    """
    hashes = docs.select("*", *(F.transform(_words(F.col(t)), lambda w: F.xxhash64(w)).alias(f"{a}_words")
                                for t, a in texts.items()))

    def anchors(words: Column) -> Column:
        def edge_is_least(i: Column) -> Column:
            return F.array_min(F.slice(words, i, RUN)) == F.least(F.get(words, i - 1), F.get(words, i + RUN - 2))

        starts = F.filter(F.sequence(F.lit(1), F.size(words) - RUN + 1), edge_is_least)
        runs = F.transform(starts, lambda i: F.xxhash64(F.slice(words, i, RUN)).bitwiseAND(0xFFFFFFFF))
        return F.when(F.size(words) >= RUN, runs).otherwise(F.array().cast("array<bigint>"))

    def or_whole(chosen: Column, words: Column) -> Column:
        return F.when((F.size(chosen) == 0) & (F.size(words) > 0), F.array(
            F.xxhash64(words).bitwiseAND(0xFFFFFFFF))).otherwise(chosen)

    chosen = hashes.select("*", *(anchors(F.col(f"{a}_words")).alias(a) for a in texts.values()))
    return chosen.select(*docs.columns, *(or_whole(F.col(a), F.col(f"{a}_words")).alias(a) for a in texts.values()))


def likeness(left: Column, right: Column) -> Column:
    """Share of distinct anchors that both texts have, 0 to 1; two texts without anchors are alike."""
    either = F.size(F.array_union(left, right))
    return F.when(either == 0, F.lit(1.0)).otherwise(F.size(F.array_intersect(left, right)) / either)


def as_text(anchors: Column) -> Column:
    """Eight hexadecimal digits for each anchor."""
    return F.lower(F.array_join(F.transform(anchors, lambda a: F.lpad(F.hex(a), 8, "0")), ""))


def with_next(docs: DataFrame, order: str, value: str, name: str, groups: int) -> DataFrame:
    """Add ``value`` of the row that follows by ``order`` as ``name``; the first follows the last.

    Rows are dealt into ``groups`` ranges of about equal size, so no task sorts them all. Only the
    first row of each range is passed on to the range before it.
    """
    bounds = docs.agg(F.percentile_approx(order, [i / groups for i in range(1, groups)] or [0.5], 10 * groups)
                      ).first()[0] or []
    place = F.lit(0)
    if bounds:
        cuts = F.array(*(F.lit(b) for b in sorted(set(bounds))))
        place = F.coalesce(F.size(F.filter(cuts, lambda b: b < F.col(order))), F.lit(0))
    dealt = docs.select(place.alias("range"), F.col(order).alias("place"), F.col(value).alias("value"),
                        F.struct(*without(docs, name)).alias("row"))
    following = F.lead(F.struct("value")).over(Window.partitionBy("range").orderBy("place", "value"))
    # one row for each range from here on
    heads = dealt.groupBy("range").agg(F.min(F.struct("place", "value"))["value"].alias("head"))
    first = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    heads = heads.select("range", F.struct(F.coalesce(
        F.lead(F.struct("head")).over(Window.orderBy("range")), F.first(F.struct("head")).over(first))["head"]
        .alias("value")).alias("head"))
    return (dealt.withColumn("next", following).join(heads, "range")
            .select("row.*", F.coalesce("next", "head")["value"].alias(name)))
