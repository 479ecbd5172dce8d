"""Find passwords, keys and other credentials in texts, with an inverted index of trigrams.

Each rule is a regular expression. From it follows a condition on trigrams, the strings of
three characters that every match must contain: all of some, and one of others. An index
lists the texts that hold each of those trigrams; intersecting and joining its lists gives
the few texts in which a rule can match at all, and only those are searched. A rule whose
matches need no trigram, such as a run of hexadecimal digits, is searched for in all texts.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.sources.state import materialise, new_state_root

#: Texts in one row of the index
BLOCK = 4096
#: Parts into which the rows of one text are split, so that a text in much of the corpus is no load for one task
SALTS = 32
#: Alternatives of a string that are followed one by one
FEW = 64


@dataclass(frozen=True)
class Rule:
    """What to look for. The value is a group of the pattern (0: all of it) and has a least length."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


#: Credentials by the forms in which their issuers and common configuration files write them
RULES = (
    Rule("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 6),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 20),
    Rule("hex", r"[0-9a-f]{24,}"),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
    Rule("code_host", r"gh[oprsu]_[A-Za-z0-9]{36,}"),
    Rule("chat", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("payment", r"[rs]k_live_[A-Za-z0-9]{16,}"),
    Rule("url_login", r"://[A-Za-z0-9_.%+-]{1,64}:[A-Za-z0-9_.%+-]{1,64}@[A-Za-z0-9]"),
)

#: A trigram, or "and" or "or" with conditions; None holds for every text.
Condition = str | tuple | None


def _all(conditions: list[Condition]) -> Condition:
    parts = [c[1:] if isinstance(c, tuple) and c[0] == "and" else (c,) for c in conditions if c is not None]
    needed = sorted({x for part in parts for x in part}, key=repr)
    return ("and", *needed) if len(needed) > 1 else needed[0] if needed else None


def _any(conditions: list[Condition]) -> Condition:
    if None in conditions:
        return None
    # A condition that asks for more than another one adds nothing to it.
    flat = {c: _trigrams(c) for c in conditions if isinstance(c, str) or not any(isinstance(x, tuple) for x in c)}
    found = [c for c in set(conditions) if not any(flat[d] < flat.get(c, set()) for d in flat)]
    found.sort(key=repr)
    return ("or", *found) if len(found) > 1 else found[0]


def _strings(items) -> set[str] | None:
    """All strings in lower case that a parsed expression matches, if they are few."""
    out = {""}
    for op, value in items:
        name = str(op)
        if name == "LITERAL":
            found = {chr(value).lower()}
        elif name == "IN" and all(str(o) == "LITERAL" for o, _ in value):
            found = {chr(v).lower() for _, v in value}
        elif name == "SUBPATTERN":
            found = _strings(value[3])
        elif name == "BRANCH":
            parts = [_strings(b) for b in value[1]]
            found = None if None in parts else set().union(*parts)
        elif name == "MAX_REPEAT" and value[1] == 1:
            found = _strings(value[2])
            found = found if found is None or value[0] else found | {""}
        elif name == "AT":
            found = {""}
        else:
            found = None
        if found is None or len(out) * len(found) > FEW:
            return None
        out = {a + b for a in out for b in found}
    return out


def _condition(items) -> Condition:
    needed: list[Condition] = []
    run: list = []

    def flush() -> None:
        strings = _strings(run) or {""}
        needed.append(_any([_all([s[i : i + 3] for i in range(len(s) - 2)]) for s in strings]))
        run.clear()

    for item in items:
        if _strings([*run, item]) is not None:
            run.append(item)
            continue
        flush()
        if _strings([item]) is not None:
            run.append(item)
            continue
        name, value = str(item[0]), item[1]
        if name == "SUBPATTERN":
            needed.append(_condition(value[3]))
        elif name == "BRANCH":
            needed.append(_any([_condition(b) for b in value[1]]))
        elif name == "MAX_REPEAT" and value[0] > 0:
            needed.append(_condition(value[2]))
    flush()
    return _all(needed)


def trigram_condition(pattern: str) -> Condition:
    """The trigrams, in lower case, that a text must hold for the pattern to match in it."""
    return _condition(re._parser.parse(pattern))


def _trigrams(condition: Condition) -> set[str]:
    if isinstance(condition, tuple):
        return set().union(*map(_trigrams, condition[1:]))
    return {condition} if condition else set()


def _texts(condition: Condition, index: Column) -> Column:
    """Keys of the texts that meet a condition, by a map from trigrams to keys."""
    if isinstance(condition, str):
        return F.coalesce(F.element_at(index, F.lit(condition)), F.array().cast("array<long>"))
    return reduce(F.array_intersect if condition[0] == "and" else F.array_union, [_texts(c, index) for c in condition[1:]])


def spans(text: Column, rule: Rule, number: int) -> Column:
    """Start, rule number and end of the rule's matches, in characters: leftmost first, none overlapping.

    The text between matches is what splitting at them leaves, so lengths add up to places.
    """
    pattern = F.lit(rule.pattern)
    found = F.arrays_zip(
        F.split(text, rule.pattern, -1).alias("gap"), F.regexp_extract_all(text, pattern, F.lit(0)).alias("match"),
        F.regexp_extract_all(text, pattern, F.lit(rule.group)).alias("value"))
    place = F.struct(F.lit(0).alias("start"), F.lit(number).alias("rule"), F.lit(0).alias("end"))

    def step(done: Column, x: Column) -> Column:
        start = done["at"] + F.length(x["gap"])
        end = start + F.length(x["match"])
        new = F.array(F.struct(start.alias("start"), F.lit(number).alias("rule"), end.alias("end")))
        long_enough = F.length(x["value"]) >= rule.least
        return F.struct(end.alias("at"), F.when(long_enough, F.concat(done["spans"], new)).otherwise(done["spans"]).alias("spans"))

    matches = F.filter(found, lambda x: x["match"].isNotNull())  # the last gap has no match after it
    return F.aggregate(matches, F.struct(F.lit(0).alias("at"), F.slice(F.array(place), 1, 0).alias("spans")), step, lambda done: done["spans"])


def candidates(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """For each text in which a rule with a trigram condition may match: ``key`` (a hash of it) and ``rules`` (their numbers)."""
    spark = docs.sparkSession
    folder = new_state_root(spark, "secrets")
    conditions = {i: c for i, r in enumerate(rules) if (c := trigram_condition(r.pattern)) is not None}
    wanted = F.array(*map(F.lit, sorted(set().union(*map(_trigrams, conditions.values())))))
    # The array of one binds the lower-case text, so that it is made once and not for each trigram.
    held = F.transform(F.array(F.lower("text")), lambda t: F.filter(wanted, lambda g: F.contains(t, g)))[0]
    texts = materialise(spark, docs.select(F.xxhash64("text").alias("key"), held.alias("held")).filter("size(held) > 0"), f"{folder}/held")
    blocks = max(1, texts.count() // BLOCK)
    lists = texts.select(F.pmod("key", F.lit(blocks)).alias("block"), "key", F.explode("held").alias("trigram"))
    lists = lists.groupBy("block", "trigram").agg(F.collect_set("key").alias("keys"))
    index = lists.groupBy("block").agg(F.map_from_entries(F.collect_list(F.struct("trigram", "keys"))).alias("index"))
    index = materialise(spark, index, f"{folder}/index")
    found = F.array(*[F.struct(F.lit(i).alias("rule"), _texts(c, F.col("index")).alias("keys")) for i, c in conditions.items()])
    found = index.select(F.inline(found)).select("rule", F.explode("keys").alias("key"))
    return materialise(spark, found.groupBy("key").agg(F.collect_set("rule").alias("rules")), f"{folder}/candidates")


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """One row per document: ``doc_id`` and ``spans``, each with ``kind``, ``start`` and ``end`` (in characters,
    exclusive), in order of start and then of the rules.

    Null and empty texts have none. Matches of one rule don't overlap; those of different rules may.
    Repeated rows are searched apart.
    """
    salt = F.pmod(F.xxhash64("doc_id"), F.lit(SALTS))
    salted = candidates(docs, rules).select(F.col("key").alias("_key"), "rules", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("_salt"))
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    rows = rows.join(salted, (F.xxhash64("text") == F.col("_key")) & (salt == F.col("_salt")), "left")
    found = []
    for i, rule in enumerate(rules):
        matches = spans(F.col("text"), rule, i)
        free = trigram_condition(rule.pattern) is None
        found.append(matches if free else F.when(F.array_contains("rules", i), matches).otherwise(F.array()))
    kinds = F.array(*[F.lit(r.kind) for r in rules])
    ordered = F.array_sort(F.concat(*found))
    return rows.select("doc_id", F.transform(ordered, lambda s: F.struct(
        F.element_at(kinds, s["rule"] + 1).alias("kind"), s["start"].alias("start"), s["end"].alias("end"))).alias("spans"))


def as_text(found: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
