"""Pseudonyms for personal data that keep their format.

Card, phone and social security numbers, internet addresses and dates are validated and then
permuted by a keyed Feistel network within the values of their format. The same value always gets
the same pseudonym and no two values share one, so records stay linked across documents, and a
holder of the key can reverse it. An e-mail address, which is no number, gets a keyed hash instead.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.matching import replaced

ROUNDS = 8

_EDGE, _END = r"(?<![A-Za-z0-9.])", r"(?![A-Za-z0-9])"
#: Each starts only where a longer run of its characters doesn't, so long texts take linear time.
PATTERNS = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++\.[A-Za-z0-9.-]*[A-Za-z0-9]",
    "address": _EDGE + r"[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}(?!\.?[A-Za-z0-9])",
    "date": _EDGE + r"(?<![-/])(?:[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{2}/[0-9]{2}/[0-9]{4})(?![-/]?[A-Za-z0-9])",
    "social": _EDGE + r"(?<!-)[0-9]{3}-[0-9]{2}-[0-9]{4}(?!-?[A-Za-z0-9])",
    "phone": r"(?<![A-Za-z0-9])\+[1-9](?:[ .-]?[0-9]){7,14}" + _END
             + "|" + _EDGE + r"(?<!-)(?:\([0-9]{3}\) ?|[0-9]{3}[.-])[0-9]{3}[.-][0-9]{4}(?!-?[A-Za-z0-9])",
}
#: Groups of digits, 13 or more in all, up to where something else starts. Cards are looked for inside.
PATTERNS["card"] = (_EDGE + r"(?=[0-9](?:[ -]?[0-9]){12})[0-9]++" + _END
                    + r"(?:[ -](?!" + "|".join(PATTERNS.values()) + r")[0-9]++" + _END + ")*+")
ANY = "|".join(PATTERNS.values())

#: How cards are mostly written; these go before other ways to group the digits.
USUAL_CARD = r"^[ -]?(?:[0-9]{13,19}|[0-9]{4}(?:[ -][0-9]{4}){3}|[0-9]{4}[ -][0-9]{6}[ -][0-9]{4,5})$"

#: The calendar repeats after 400 years, which have 189 * 773 days.
FIRST_DAY, DAY_FACTORS = "1800-01-01", (189, 773)
DATE_FORMATS = {"-": "yyyy-MM-dd", "/": "MM/dd/yyyy"}


def permuted(left: Column, lefts: Column, right: Column, rights: Column, key: Column, kind: str
             ) -> Column:
    """Struct (left, right): a keyed permutation of the pairs below ``lefts`` and ``rights``."""
    def mixed(value: Column, turn: Column) -> Column:
        digest = F.sha2(F.concat_ws("|", key, F.lit(kind), turn, lefts, rights, value), 256)
        return F.conv(F.substring(digest, 1, 15), 16, 10).cast("long")

    def turn(pair: Column, n: Column) -> Column:
        new = (pair["left"] + mixed(pair["right"], n)) % lefts
        return F.struct(new.alias("left"), pair["right"].alias("right"))

    def back(pair: Column, n: Column) -> Column:
        new = (pair["right"] + mixed(pair["left"], n)) % rights
        return F.struct(pair["left"].alias("left"), new.alias("right"))

    pair = "struct<left:bigint,right:bigint>"
    return F.aggregate(
        F.array(*map(F.lit, range(ROUNDS))),
        F.struct(left.cast("long").alias("left"), right.cast("long").alias("right")).cast(pair),
        lambda p, n: F.when(n % 2 == 0, turn(p, n)).otherwise(back(p, n)).cast(pair))


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _permuted_digits(digits: Column, key: Column, kind: str) -> Column:
    """Another string of as many digits, 2 to 18."""
    half = F.floor(F.length(digits) / 2).cast("int")
    rest = F.length(digits) - half
    power = lambda n: F.rpad(F.lit("1"), n + 1, "0").cast("long")
    new = permuted(F.substring(digits, F.lit(1), half), power(half),
                   F.substring(digits, half + 1, rest), power(rest), key, kind)
    return F.concat(F.lpad(new["left"].cast("string"), half, "0"),
                    F.lpad(new["right"].cast("string"), rest, "0"))


def _refilled(shape: Column, digits: Column) -> Column:
    """``shape`` with its digits replaced in turn by ``digits``."""
    return F.array_join(F.transform(F.sequence(F.lit(1), F.length(shape)), lambda i: F.when(
        F.substring(shape, i, F.lit(1)).between("0", "9"),
        F.substring(digits, F.length(_digits(F.substring(shape, F.lit(1), i))), F.lit(1))
    ).otherwise(F.substring(shape, i, F.lit(1)))), "")


def _card(found: Column, key: Column) -> Column:
    """All digits but the last are permuted; the last is the one that makes the number valid."""
    digits = _digits(found)
    body = _permuted_digits(F.substring(digits, F.lit(1), F.length(digits) - 1), key, "card")
    check = F.filter(F.array(*(F.lit(str(i)) for i in range(10))),
                     lambda c: F.call_function("luhn_check", F.concat(body, c)))[0]
    return _refilled(found, F.concat(body, check))


def _cards(found: Column, key: Column) -> Column:
    """Replace the valid cards in a run of digit groups, which can have other numbers beside them."""
    def bound(value: Column, use: Callable[[Column], Column]) -> Column:
        return F.get(F.transform(F.array(value), use), F.lit(0))

    def in_groups(groups: Column) -> Column:
        def joined(first: Column, n: Column) -> Column:
            return F.array_join(F.slice(groups, first, n), "")

        def valid(text: Column) -> Column:
            return F.length(_digits(text)).between(13, 19) & F.call_function("luhn_check", _digits(text))

        def longest(accept: Callable[[Column], Column]) -> Column:
            """For each group, how many from there on are a card; 0 for none."""
            return F.transform(F.sequence(F.lit(1), F.size(groups)), lambda i: F.coalesce(F.array_max(F.filter(
                F.sequence(F.lit(1), F.least(F.lit(19), F.size(groups) - i + 1)),
                lambda n: accept(joined(i, n)))), F.lit(0)))

        def chosen(sizes: Column) -> Column:
            """Cards from left to right, each with the first group after the one before."""
            kind = "struct<next:int,cards:array<struct<after:int,first:int,n:int>>>"
            return F.aggregate(
                F.sequence(F.lit(1), F.size(groups)), F.struct(F.lit(1), F.array()).cast(kind),
                lambda done, i: F.when((i < done["next"]) | (F.get(sizes, i - 1) == 0), done).otherwise(F.struct(
                    (i + F.get(sizes, i - 1)).alias("next"),
                    F.concat(done["cards"], F.array(F.struct(
                        done["next"].alias("after"), i.alias("first"), F.get(sizes, i - 1).alias("n"))))
                    .alias("cards")).cast(kind)))

        def rewritten(done: Column) -> Column:
            return F.concat(F.array_join(F.transform(done["cards"], lambda c: F.concat(
                joined(c["after"], c["first"] - c["after"]), _card(joined(c["first"], c["n"]), key))), ""),
                joined(done["next"], F.size(groups) - done["next"] + 1))

        usual = longest(lambda text: text.rlike(USUAL_CARD) & valid(text))
        return bound(bound(usual, lambda sizes: F.when(F.array_max(sizes) > 0, sizes).otherwise(longest(valid))),
                     lambda sizes: bound(chosen(sizes), rewritten))

    return bound(F.regexp_extract_all(found, F.lit("[ -]?[0-9]+"), F.lit(0)), in_groups)


def _phone(found: Column, key: Column) -> Column:
    """The last seven digits are permuted; country and area stay."""
    digits = _digits(found)
    kept = F.length(digits) - 7
    return _refilled(found, F.concat(F.substring(digits, F.lit(1), kept),
                                     _permuted_digits(F.substring(digits, kept + 1, F.lit(7)), key, "phone")))


def _social(found: Column, key: Column) -> Column:
    """Areas 001 to 899 but 666, groups 01 to 99 and serials 0001 to 9999 are in use."""
    area, group, serial = (F.substring(found, a, n).cast("long") for a, n in ((1, 3), (5, 2), (8, 4)))
    valid = area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0)
    new = permuted((area - F.when(area > 666, 2).otherwise(1)) * 99 + group - 1, F.lit(898 * 99),
                   serial - 1, F.lit(9999), key, "social")
    number = F.floor(new["left"] / 99)
    return F.when(valid, F.format_string(
        "%03d-%02d-%04d", number + F.when(number >= 665, 2).otherwise(1),
        new["left"] % 99 + 1, new["right"] + 1))


def _address(found: Column, key: Column) -> Column:
    part = [F.split(found, r"\.")[i].cast("long") for i in range(4)]
    new = permuted(part[0] * 256 + part[1], F.lit(65536), part[2] * 256 + part[3], F.lit(65536),
                   key, "address")
    return F.when(F.greatest(*part) < 256, F.concat_ws(
        ".", *(x for side in (new["left"], new["right"]) for x in (F.floor(side / 256), side % 256))))


def _date(found: Column, key: Column) -> Column:
    """Real days from 1800 to 2199 stay in that time."""
    out = F.lit(None).cast("string")
    first, (lefts, rights) = F.lit(FIRST_DAY).cast("date"), DAY_FACTORS
    for mark, layout in DATE_FORMATS.items():
        day = F.datediff(F.try_to_date(found, layout), first)
        new = permuted(F.floor(day / rights), F.lit(lefts), day % rights, F.lit(rights), key, "date")
        moved = F.date_add(first, (new["left"] * rights + new["right"]).cast("int"))
        out = F.when(F.contains(found, F.lit(mark)) & day.between(0, lefts * rights - 1),
                     F.date_format(moved, layout)).otherwise(out)
    return out


def _email(found: Column, key: Column) -> Column:
    """Equal addresses stay equal, and so do equal domains; letter case doesn't count."""
    name = lambda text, n: F.substring(F.sha2(F.concat_ws("|", key, F.lit("email"), F.lower(text)), 256), 1, n)
    return F.concat(F.lit("u"), name(found, 16), F.lit("@d"),
                    name(F.substring_index(found, "@", -1), 8), F.lit(".example"))


def pseudonym(found: Column, key: Column) -> Column:
    """What stands in for a match of ANY; the match itself where it isn't valid."""
    whole = lambda kind: found.rlike(f"^(?:{PATTERNS[kind]})$")
    new = (F.when(F.contains(found, F.lit("@")), _email(found, key))
           .when(whole("address"), _address(found, key))
           .when(whole("date"), _date(found, key))
           .when(whole("social"), _social(found, key))
           .when(whole("phone"), _phone(found, key))
           .when(whole("card"), _cards(found, key)))
    return F.coalesce(new, found)


def pseudonymise(docs: DataFrame, key: str) -> DataFrame:
    """Replace personal data in ``text``; null and empty texts and all other columns stay.

    Whoever knows ``key`` can reverse the pseudonyms of numbers. It is part of the query plan, so
    keep plans and event logs as safe as the key.
    """
    text = F.col("text")
    new = F.when(text.rlike("[0-9@]"), replaced(text, ANY, lambda m: pseudonym(m, F.lit(key))))
    return docs.withColumn("text", F.coalesce(new, text))
