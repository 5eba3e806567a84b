"""Finding secrets in texts with a trigram index.

Each rule is a regular expression.  From it follows which trigrams a text must
hold to match at all, as a choice of trigram sets ("password" needs "pas",
"ass", ...; "token" needs "tok", "oke", "ken").  One pass over the texts
writes the postings of these trigrams, the postings are intersected, and the
expression runs only on the texts that remain.  Rules without such trigrams,
such as long hexadecimal numbers, scan every text.

Everything is built from Spark's own functions.  Postings hold keys, not
texts, and are counted per text, so a trigram that occurs almost everywhere
costs no task more than its share.

Defined results: null texts are empty and hold nothing; rows with a null key
have no postings, so every rule scans them; repeated rows each get their spans.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable
from dataclasses import dataclass
from re import _constants as op
from re import _parser as parser

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtrends.llm.joins import join_small
from tagtrends.operators.lineage import cut


@dataclass(frozen=True)
class Rule:
    """Leftmost matches of ``pattern`` whose ``group`` has at least ``characters`` characters."""

    kind: str
    pattern: str
    group: int = 0
    characters: int = 1


# Runs of one character class say their least length in the pattern itself: a
# run that is too short can't hold a longer one.  An assignment's value can
# hold the next keyword, so its length is checked after matching.
BASE_RULES = (
    Rule(
        "assign",
        r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        characters=12,
    ),
    Rule("access", r"AKIA[A-Z0-9]{14,}"),
    Rule("hex", r"[0-9a-f]{16,}"),
)
MORE_RULES = (
    Rule("forge", r"gh[oprsu]_[A-Za-z0-9]{36,}"),
    Rule("webtoken", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"),
    Rule("private", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"),
)
RULES = BASE_RULES + MORE_RULES
# Exact strings that a part of a pattern may stand for before it counts as open.
CHOICES = 64
# Code points of a text that are taken together when secrets are cut out of it.
BLOCK = 1024
REPLACEMENT = "[secret]"


def _exact(items) -> set[str] | None:
    """All strings, in lower case, that a parsed sequence matches, or None if they are many."""
    strings = {""}
    for item in items:
        options = _options(*item)
        if options is None or len(strings) * len(options) > CHOICES:
            return None
        strings = {a + b for a in strings for b in options}
    return strings


def _options(kind, value) -> set[str] | None:
    if kind is op.LITERAL:
        return {chr(value).lower()}
    if kind is op.IN and all(part is op.LITERAL for part, _ in value):
        return {chr(code).lower() for _, code in value}
    if kind is op.SUBPATTERN:
        return _exact(value[-1])
    if kind is op.BRANCH:
        branches = [_exact(branch) for branch in value[1]]
        return None if None in branches else set().union(*branches)
    if kind is op.MAX_REPEAT and value[1] == 1:
        once = _exact(value[2])
        return None if once is None else once | ({""} if value[0] == 0 else set())
    return None


def trigram_choices(pattern: str) -> list[frozenset[str]]:
    """Sets of lower-case trigrams; a text that matches holds all trigrams of at least one set.

    The list is empty if the pattern requires no trigram.
    """
    runs, run = [], {""}
    for item in parser.parse(pattern):
        options = _options(*item)
        if options is None or len(run) * len(options) > CHOICES:
            runs.append(run)
            run = options or {""}
        else:
            run = {a + b for a in run for b in options}
    choices = {frozenset()}
    for strings in [*runs, run]:
        sets = {frozenset(s[i : i + 3] for i in range(len(s) - 2)) for s in strings}
        sets = {one for one in sets if not any(other < one for other in sets)}
        if frozenset() not in sets and len(choices) * len(sets) <= CHOICES:
            choices = {a | b for a, b in itertools.product(choices, sets)}
    return sorted((one for one in choices if one), key=sorted)


def trigram_postings(df: DataFrame, key: str, text: str, trigrams: list[str]) -> DataFrame:
    """The inverted index for ``trigrams``: one row (``_gram``, ``_key``) per trigram that a text holds."""
    folded = df.filter(F.col(key).isNotNull()).select(F.col(key).alias("_key"), F.lower(text).alias("_folded"))
    held = F.array(*[F.when(F.contains("_folded", F.lit(gram)), gram) for gram in trigrams])
    return folded.select("_key", F.explode(F.array_compact(held)).alias("_gram"))


def candidates(df: DataFrame, key: str, text: str, rules: tuple[Rule, ...]) -> DataFrame:
    """One row per key that may match: ``_key`` and the array ``_kinds`` of rules to try."""
    terms = [
        (rule.kind, f"{rule.kind} {number}", gram, len(grams))
        for rule in rules
        for number, grams in enumerate(trigram_choices(rule.pattern))
        for gram in grams
    ]
    wanted = df.sparkSession.createDataFrame(terms, "_kind string, _choice string, _gram string, _needed int")
    postings = trigram_postings(df, key, text, sorted({gram for _, _, gram, _ in terms}))
    return (
        postings.distinct()
        .join(F.broadcast(wanted), "_gram")
        .groupBy("_key", "_kind", "_choice", "_needed")
        .count()
        .filter("count = _needed")
        .groupBy("_key")
        .agg(F.collect_set("_kind").alias("_kinds"))
    )


def _running(items: Column, most: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Each item of an array combined with all items before it; ``most`` is at least their number.

    Every round looks twice as far back, so the work grows hardly faster than
    the array.
    """

    def look_back(state: Column, power: Column) -> Column:
        def join(item: Column, at: Column) -> Column:
            earlier = F.get(state, at - F.pow(F.lit(2), power).cast("int"))
            return F.when(earlier.isNull(), item).otherwise(combine(earlier, item))

        return F.transform(state, join)

    return F.aggregate(F.sequence(F.lit(0), F.ceil(F.log2(most + 1)).cast("int")), items, look_back)


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def rule_spans(text: Column, rule: Rule, place: int) -> Column:
    """The rule's spans in ``text``: structs of start, the rule's place, end and kind.

    Splitting a text by a pattern gives what lies between the matches, so the
    lengths of both add up to each match's position in code points.
    """
    pattern = F.lit(rule.pattern)
    matches = F.regexp_extract_all(text, pattern, F.lit(0))
    values = F.regexp_extract_all(text, pattern, F.lit(rule.group)) if rule.group else matches
    parts = F.arrays_zip(matches.alias("found"), values.alias("value"), F.split(text, rule.pattern, -1).alias("gap"))
    sizes = F.transform(
        F.filter(parts, lambda part: part["found"].isNotNull()),
        lambda part: F.struct(
            (F.length(part["gap"]) + F.length(part["found"])).alias("end"),
            F.length(part["found"]).alias("length"),
            (F.length(part["value"]) >= rule.characters).alias("kept"),
        ),
    )
    ends = _running(sizes, F.length(text), lambda a, b: F.struct((a["end"] + b["end"]).alias("end"), b["length"], b["kept"]))
    return F.transform(
        F.filter(ends, lambda match: match["kept"]),
        lambda match: F.struct(
            (match["end"] - match["length"]).alias("start"), F.lit(place).alias("place"), match["end"].alias("end"), F.lit(rule.kind).alias("kind")
        ),
    )


def find_secrets(df: DataFrame, key: str, text: str, rules: tuple[Rule, ...] = RULES, out: str = "secrets") -> DataFrame:
    """Adds ``out``: the spans of all rules by start, then in order of the rules."""
    tried = cut(candidates(df, key, text, rules))
    rows = df.select(F.struct("*").alias("_row"), F.col(key).alias("_key"), F.coalesce(F.col(text), F.lit("")).alias("_text"))
    joined = join_small(rows, tried, "_key", "left")
    words = F.col("_text")
    found = []
    for place, rule in enumerate(rules):
        if trigram_choices(rule.pattern):
            worthwhile = F.array_contains("_kinds", rule.kind) | F.col("_key").isNull()
        else:
            worthwhile = words.rlike(rule.pattern)
        found.append(F.when(worthwhile, rule_spans(words, rule, place)))
    spans = F.array_sort(F.flatten(F.array_compact(F.array(*found))))
    return joined.select("_row", spans.alias("_spans")).select("_row.*", "_spans").drop(out).withColumnRenamed("_spans", out)


def redact(text: str, spans: str) -> Column:
    """The text with every span, or chain of overlapping spans, replaced by ``REPLACEMENT``.

    Finding a position means counting code points from the start, so the text
    is divided into blocks first, and what lies between the spans is taken
    from those.
    """
    blocks = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{BLOCK}}}"), F.lit(0))

    def piece(blocks: Column, start: Column, end: Column) -> Column:
        first = F.floor(start / BLOCK).cast("int")
        count = F.greatest(F.ceil(end / BLOCK).cast("int") - first, F.lit(0))
        return F.substring(F.array_join(F.slice(blocks, first + 1, count), ""), start % BLOCK + 1, end - start)

    def rebuild(parts: Column) -> Column:
        def replaced(span: Column, at: Column) -> Column:
            done = F.coalesce(F.get(parts["reach"], at - 1), F.lit(0))
            return F.when(span["start"] >= done, F.concat(piece(parts["blocks"], done, span["start"]), F.lit(REPLACEMENT)))

        rest = piece(parts["blocks"], F.element_at(parts["reach"], -1), F.length(text))
        return F.concat(F.array_join(F.transform(F.col(spans), replaced), ""), rest)

    reach = _running(F.transform(spans, lambda span: span["end"]), F.size(spans), F.greatest)
    return F.when(F.size(spans) > 0, _once(F.struct(blocks.alias("blocks"), reach.alias("reach")), rebuild)).otherwise(F.col(text))


def _written(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"])), ",")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many secrets of each base kind every document holds, and where all secrets are."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    found = find_secrets(documents, "doc_id", "text").select("doc_id", "secrets")

    def of_kind(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda span: span["kind"] == kind)).cast("long")

    base = F.filter("secrets", lambda span: span["place"] < len(BASE_RULES))
    return found.select(
        "doc_id",
        *[of_kind(rule.kind).alias(f"n_{rule.kind}") for rule in BASE_RULES],
        F.sha2(_written(base), 256).alias("base_sha256"),
        _written(F.col("secrets")).alias("spans"),
    )
