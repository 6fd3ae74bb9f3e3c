"""Finding credentials in documents through an inverted index of trigrams.

Most rules can only match a text that holds certain three-letter strings. Those are derived from
the rule's regular expression, as a Boolean query over an index from trigrams to documents, and only
the documents that the index returns are searched. A rule without such strings searches all.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from re import _constants as op
from re import _parser as regex_parser

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.matching import spans
from ledgerlake.llm.tables import without


@dataclass(frozen=True)
class Rule:
    """What to look for. A match counts if its group ``group`` has ``least`` characters or more."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?"""
                   r"([A-Za-z0-9+/_.=-]+)", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 20),
    Rule("hex", r"[0-9a-f]{24,}"),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("hosting_token", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("chat_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("payment_key", r"[rs]k_live_[A-Za-z0-9]{16,}"),
    Rule("map_key", r"AIza[A-Za-z0-9_-]{35}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{5,}"),
)

#: Alternatives are followed up to this many strings; beyond it they count as unknown text.
MOST_STRINGS = 64

#: All clauses must hold; a clause holds if a text has every trigram of one of its sets.
Query = list[list[frozenset[str]]]


def _strings(parsed: Iterable, clauses: Query) -> set[str] | None:
    """All strings that an expression can match, or None if they are too many. Clauses for what
    it must contain are added on the way."""
    runs, exact = {""}, True

    def end_run() -> None:
        nonlocal runs, exact
        if min(map(len, runs)) >= 3:
            clauses.append([frozenset(s[i:i + 3] for i in range(len(s) - 2)) for s in sorted(runs)])
        runs, exact = {""}, False

    for code, value in parsed:
        if code is op.LITERAL:
            found: set[str] | None = {chr(value).lower()}
        elif code is op.IN and all(c is op.LITERAL for c, _ in value):
            found = {chr(v).lower() for _, v in value}
        elif code is op.SUBPATTERN:
            found = _strings(value[3], clauses)
        elif code is op.BRANCH:
            each = [_strings(branch, []) for branch in value[1]]
            found = None if None in each else set().union(*each)
        elif code is op.MAX_REPEAT and value[:2] == (0, 1):
            inner = _strings(value[2], [])
            found = None if inner is None else {"", *inner}
        elif code is op.AT:
            found = {""}
        else:
            found = None
        if found is None or len(found) * len(runs) > MOST_STRINGS:
            end_run()
        else:
            runs = {a + b for a in runs for b in found}
    if not exact:
        end_run()
        return None
    return runs


def trigram_query(pattern: str) -> Query:
    """What the lower-cased text must hold for ``pattern`` to match; no clauses: nothing certain."""
    clauses: Query = []
    whole = _strings(regex_parser.parse(pattern), clauses)
    if whole and min(map(len, whole)) >= 3:
        clauses.append([frozenset(s[i:i + 3] for i in range(len(s) - 2)) for s in sorted(whole)])
    return clauses


def trigram_index(docs: DataFrame, trigrams: Iterable[str]) -> DataFrame:
    """Postings (trigram, doc_id) of those trigrams in the lower-cased texts."""
    lowered = docs.select("doc_id", F.lower("text").alias("text"))
    held = F.array_compact(F.array(*(
        F.when(F.contains(F.col("text"), F.lit(t)), F.lit(t)) for t in sorted(trigrams))))
    return lowered.select("doc_id", F.explode(held).alias("trigram"))


def candidates(docs: DataFrame, queries: dict[str, Query]) -> DataFrame:
    """For each doc_id that the index returns, the ``kinds`` that its text may match."""
    terms = [(t, kind, c, s, len(trigrams)) for kind, query in queries.items()
             for c, clause in enumerate(query) for s, trigrams in enumerate(clause) for t in trigrams]
    if not terms:
        return docs.select("doc_id", F.array().cast("array<string>").alias("kinds")).limit(0)
    postings = trigram_index(docs, {t[0] for t in terms}).repartition("doc_id")
    asked = docs.sparkSession.createDataFrame(
        terms, "trigram string, kind string, clause int, choice int, needed int")
    wanted = docs.sparkSession.createDataFrame(
        [(kind, len(query)) for kind, query in queries.items()], "kind string, clauses int")
    # both tables have a row or a few for each rule, so they fit every task
    return (postings.join(F.broadcast(asked), "trigram")
            .groupBy("doc_id", "kind", "clause", "choice", "needed")
            .agg(F.count_distinct("trigram").alias("held")).where("held = needed")
            .groupBy("doc_id", "kind").agg(F.count_distinct("clause").alias("clauses"))
            .join(F.broadcast(wanted), ["kind", "clauses"])
            .groupBy("doc_id").agg(F.collect_set("kind").alias("kinds")))


def _found(text: Column, rule: Rule, place: int) -> Column:
    """Sortable structs of a rule's matches."""
    kind = "array<struct<start:int,place:int,end:int,kind:string>>"
    if rule.least > 1:
        measured = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(rule.group))
        both = F.zip_with(spans(text, rule.pattern), measured, lambda s, m: F.struct(
            s["start"].alias("start"), s["end"].alias("end"), F.length(m).alias("size")))
        both = F.filter(both, lambda x: x["size"] >= rule.least)
    else:
        both = spans(text, rule.pattern)
    return F.transform(both, lambda s: F.struct(
        s["start"].alias("start"), F.lit(place).alias("place"), s["end"].alias("end"),
        F.lit(rule.kind).alias("kind"))).cast(kind)


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Add ``secrets``: array of (start, place, end, kind) by start, then place of the rule.

    Start and end count characters, end exclusive. Matches of one rule don't overlap; those of
    different rules may. A null or empty text has none. Rows that share a doc_id are searched for
    what any of them may hold, so repeated and null ids are safe.
    """
    queries = {r.kind: trigram_query(r.pattern) for r in rules}
    maybe = candidates(docs, {k: q for k, q in queries.items() if q})
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"),
                       F.struct(*without(docs, "secrets")).alias("doc"))
    maybe = maybe.withColumnRenamed("doc_id", "maybe_id")
    joined = rows.join(maybe, F.col("doc_id").eqNullSafe(F.col("maybe_id")), "left")
    none = F.array().cast("array<struct<start:int,place:int,end:int,kind:string>>")
    text = F.col("text")
    found = [_found(text, r, i) if not queries[r.kind] else
             F.when(F.array_contains("kinds", r.kind), _found(text, r, i)).otherwise(none)
             for i, r in enumerate(rules)]
    return joined.select("doc.*", F.array_sort(F.concat(*found)).alias("secrets"))


def listed(secrets: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
