"""Finding secrets in documents through a trigram index.

Each rule is a regular expression. From it follow trigrams that every match must contain: a
choice of sets, of which one must be present in full. The index lists the documents that
contain each such trigram (its postings). Intersecting the postings of a set gives the only
documents that a rule has to be matched against. A rule without such trigrams is matched
against all documents.
"""

import re
from collections.abc import Callable
from dataclasses import dataclass
from re import _constants as node
from re import _parser as parser

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesrecon.llm.shared import small_side, staged


@dataclass(frozen=True)
class Rule:
    """A kind of secret: matches of ``pattern`` whose group ``group`` is ``least`` characters
    or longer. Base rules count for the base digest."""

    kind: str
    pattern: str
    least: int = 1
    group: int = 0
    base: bool = False


#: What follows a private key's first line: all up to its last line or, if that is missing,
#: header lines, long runs of base64 and a shorter run that ends a line. Runs may be quoted,
#: commented or parted by written-out line breaks. Possessive, as keys can be long.
_BREAK = r"""(?:[ \t\r\n"'>#*]|\\[nr])*+"""
KEY_BODY = (r"(?:(?:[^-]++|-(?!----))*+-----END [A-Z ]{0,40}PRIVATE KEY-----"
            rf"|(?:{_BREAK}(?:Proc-Type|DEK-Info):[^\r\n\\]*+)*+(?:{_BREAK}[A-Za-z0-9+/=]{{20,}}+)*+"
            rf"(?:{_BREAK}[A-Za-z0-9+/=]++(?=[ \t]*+(?![^\r\n])))?+)")

#: Base rules first; the others are published token formats.
RULES = (
    Rule("assign", r"(?i)(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?"
                   r"([A-Za-z0-9+/_.=-]+)", 8, 2, True),
    Rule("access", r"AKIA[A-Z0-9]+", 16, 0, True),
    Rule("hex", r"[0-9a-f]{32,}", 32, 0, True),
    Rule("private_key", r"-----BEGIN [A-Z ]{0,40}PRIVATE KEY-----" + KEY_BODY),
    Rule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"xox[abeoprs]-[A-Za-z0-9-]{10,}"),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"),
)


def _literals(tree) -> list[list[str]]:
    """Ways to match a parsed pattern, each the pieces of fixed text that it must contain.

    A piece ends where the pattern allows more than a few characters. ``""`` separates pieces.
    """
    ways = [[""]]

    def then(options: list[list[str]]) -> None:
        nonlocal ways
        ways = [[*a[:-1], a[-1] + b[0], *b[1:]] for a in ways for b in options]

    gap = [["", ""]]
    for kind, value in tree:
        if kind is node.LITERAL:
            then([[chr(value)]])
        elif kind is node.SUBPATTERN:
            then(_literals(value[-1]))
        elif kind is node.BRANCH:
            then([way for branch in value[1] for way in _literals(branch)])
        elif kind in (node.MAX_REPEAT, node.MIN_REPEAT):
            least, most, inner = value
            if (least, most) == (0, 1) and len(inner) == 1 and inner[0][0] is node.LITERAL:
                then([[""], *_literals(inner)])
            else:
                for _ in range(min(least, 3)):
                    then(_literals(inner))
                if most != least or least > 3:
                    then(gap)
        elif kind is not node.AT:
            then(gap)
        if len(ways) > 100:  # too many ways to be worth an index
            return gap
    return ways


def trigram_query(pattern: str) -> list[set[str]] | None:
    """The lower-cased trigram sets of which a match contains one in full; None if a match
    need not contain any trigram."""
    sets = {frozenset(p.lower()[i:i + 3] for p in way for i in range(len(p) - 2))
            for way in _literals(parser.parse(pattern))}
    if frozenset() in sets:
        return None
    return sorted((set(s) for s in sets if not any(o < s for o in sets)), key=sorted)


def postings(docs: DataFrame, trigrams: list[str]) -> DataFrame:
    """The index: ``trigram`` and the ``doc_id`` and ``text_hash`` of each text containing it."""
    text = F.lower("text")
    present = F.array_compact(F.array(*[
        F.when(F.contains(text, F.lit(t)), F.lit(t)) for t in trigrams]))
    return docs.where(F.col("text").isNotNull()).select(
        "doc_id", F.xxhash64("text").alias("text_hash"), F.explode(present).alias("trigram"))


def candidates(docs: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """The texts that can match a rule with trigrams: ``doc_id, text_hash, kinds``."""
    queries = {r.kind: q for r in rules if (q := trigram_query(r.pattern)) is not None}
    terms = [(kind, k, len(s), t) for kind, q in queries.items() for k, s in enumerate(q)
             for t in sorted(s)]
    index = postings(docs, sorted({t[-1] for t in terms}))
    asked = docs.sparkSession.createDataFrame(terms, "kind string, way int, n int, trigram string")
    both = index.join(F.broadcast(asked), "trigram").groupBy(
        "doc_id", "text_hash", "kind", "way", "n").agg(
        F.count_distinct("trigram").alias("seen"))
    return both.where("seen = n").groupBy("doc_id", "text_hash").agg(
        F.collect_set("kind").alias("kinds"))


#: Values that are merged at a time when running through an array, and characters of a text's blocks.
RUN, BLOCK = 256, 2048


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once, also where ``use`` needs it for every element."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def running(values: Column, merge: Callable[[Column, Column], Column]) -> Column:
    """What all integers before each place of an array merge to, from 0 on.

    Whole runs of values are merged first, so that a place needs only the runs before its own and what
    its own run has before it.
    """
    fold = lambda part: F.aggregate(part, F.lit(0), merge)
    run = lambda i: F.floor(i / RUN).cast("int")

    def each(v: Column) -> Column:
        runs = F.transform(F.sequence(F.lit(0), run(F.size(v))), lambda j: fold(F.slice(v, j * RUN + 1, F.lit(RUN))))
        before = bound(runs, lambda r: F.transform(r, lambda _, j: fold(F.slice(r, F.lit(1), j))))
        return bound(before, lambda start: F.transform(v, lambda _, i: merge(
            F.get(start, run(i)), fold(F.slice(v, run(i) * RUN + 1, i % RUN)))))

    return bound(values, each)


def rule_spans(text: Column, rule: Rule, order: int) -> Column:
    """A rule's matches, leftmost and non-overlapping, as structs ``start, order, end, kind`` in
    code points, end exclusive; too short ones are dropped after matching.

    The text between the matches and the matches themselves add up to the text, which gives the
    places.
    """
    pattern, sizes = F.lit(rule.pattern), lambda parts: F.transform(parts, F.length)
    parts = F.struct(
        sizes(F.split(text, rule.pattern, -1)).alias("between"),
        sizes(F.regexp_extract_all(text, pattern, F.lit(0))).alias("whole"),
        sizes(F.regexp_extract_all(text, pattern, F.lit(rule.group))).alias("held"))

    def spans(p: Column) -> Column:
        both = F.transform(p["whole"], lambda n, i: n + F.get(p["between"], i))
        places = F.arrays_zip(running(both, lambda x, y: x + y).alias("at"), p["whole"].alias("whole"),
                              p["held"].alias("held"), F.slice(p["between"], F.lit(1), F.size(p["whole"])).alias("between"))
        return F.transform(F.filter(places, lambda m: m["held"] >= rule.least), lambda m: F.struct(
            (m["at"] + m["between"]).alias("start"), F.lit(order).alias("order"),
            (m["at"] + m["between"] + m["whole"]).alias("end"), F.lit(rule.kind).alias("kind")))

    return bound(parts, spans)


SPANS = "array<struct<start: int, order: int, end: int, kind: string>>"


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES,
                 name: str = "secret_spans") -> DataFrame:
    """All columns of ``docs`` and ``secret_spans`` (or another ``name``): every match, by start and then in the order
    of the rules, as structs ``start, order, end, kind``.

    A NULL text has none. Repeated rows each get their spans. Columns of ``docs`` named like
    the helper columns here are kept, and one of the same name as the result is replaced.
    """
    names = [f"c{k}" for k in range(len(docs.columns))]
    plain = docs.toDF(*names)
    at = {c: names[k] for k, c in enumerate(docs.columns)}
    slim = docs.select("doc_id", "text")
    can = staged(candidates(slim, rules), "candidates")
    text = F.coalesce(F.col(at["text"]), F.lit(""))
    same = F.col(at["doc_id"]).eqNullSafe(F.col("doc_id")) & (
        F.xxhash64(at["text"]) == F.col("text_hash"))
    none = F.array().cast(SPANS)
    spans = [F.when(F.lit(True) if trigram_query(r.pattern) is None
                    else F.array_contains("kinds", r.kind),
                    F.when(F.regexp_like(text, F.lit(r.pattern)), rule_spans(text, r, k)))
             for k, r in enumerate(rules)]
    every = F.array_sort(F.flatten(F.array(*[F.coalesce(s, none) for s in spans])))
    return plain.join(small_side(can), same, "left").select(
        *[F.col(names[k]).alias(c) for k, c in enumerate(docs.columns) if c != name],
        every.alias(name))


def redact_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by its kind in angle brackets.

    Overlapping matches are replaced together, under the kind of the first. What is kept is cut out of
    blocks of the text, since a place far behind in a text takes long to find.
    """
    name = "secret_spans" + "_" * max(map(len, docs.columns))  # no column of docs

    def clean(p: Column) -> Column:
        def cut(start: Column, end: Column) -> Column:
            first, last = F.floor(start / BLOCK).cast("int"), F.floor(end / BLOCK).cast("int")
            own = F.array_join(F.slice(p["blocks"], first + 1, last - first + 1), "")
            return F.when(end > start, F.substring(own, start % BLOCK + 1, end - start)).otherwise("")

        marked = F.transform(F.arrays_zip(p["spans"].alias("span"), p["done"].alias("done")), lambda x: F.concat(
            cut(x["done"], x["span"]["start"]), F.when(x["span"]["start"] >= x["done"], F.concat(
                F.lit("<"), x["span"]["kind"], F.lit(">"))).otherwise("")))
        rest = cut(F.array_max(F.transform(p["spans"], lambda s: s["end"])), p["size"])
        return F.concat(F.array_join(marked, ""), rest)

    text, spans = F.col("text"), F.col(name)
    blocks = F.transform(F.sequence(F.lit(0), F.floor(F.length(text) / BLOCK).cast("int")),
                         lambda k: F.substring(text, k * BLOCK + 1, F.lit(BLOCK)))
    parts = F.struct(spans.alias("spans"), running(F.transform(spans, lambda s: s["end"]),
                                                         lambda x, y: F.greatest(x, y)).alias("done"),
                     blocks.alias("blocks"), F.length(text).alias("size"))
    found = find_secrets(docs, rules, name)
    return found.withColumn("text", F.when(F.size(name) > 0, bound(parts, clean)).otherwise(text)).drop(name)


def secrets_report(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """One row per document: ``doc_id``, the number of matches of each base rule, the SHA-256 of
    the base spans, and all ``spans``, both written ``kind:start:end`` and comma-joined."""
    base = [r.kind for r in rules if r.base]
    written = lambda spans: F.array_join(F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    of = lambda kind: F.filter("secret_spans", lambda s: s["kind"] == kind)
    return find_secrets(docs.select("doc_id", "text"), rules).select(
        "doc_id", *[F.size(of(k)).cast("long").alias(f"n_{k}") for k in base],
        F.sha2(written(F.filter("secret_spans", lambda s: s["kind"].isin(base))), 256)
        .alias("base_sha256"), written(F.col("secret_spans")).alias("spans"))
