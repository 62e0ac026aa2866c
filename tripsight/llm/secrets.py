"""Find credentials in texts with patterns, helped by an inverted index of trigrams.

From each pattern follow trigrams that every match must contain, as
alternatives of which one must be there in full. Intersected postings of these
trigrams give the documents worth the pattern's costly search. Patterns
without such trigrams are searched for everywhere.
"""

from __future__ import annotations

from re import _parser as regex_parser  # the standard library's own reading of a pattern
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripsight.llm.components import with_possible_match


class SecretRule(NamedTuple):
    """A pattern whose matches count if the given group has so many characters at least."""

    kind: str
    pattern: str
    group: int = 0
    at_least: int = 0


BASE_RULES = [
    SecretRule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    SecretRule("access", r"AKIA[A-Z0-9]+", 0, 16),
    SecretRule("hex", r"[0-9a-f]{32,}"),
]
MORE_RULES = [
    SecretRule("private_key", r"-----BEGIN [A-Z ]{0,40}PRIVATE KEY-----"),
    SecretRule("code_host", r"gh[opsu]_[A-Za-z0-9]{36,}"),
    SecretRule("chat_app", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
]


def _runs(parsed, most: int = 64) -> list[set[str]]:
    """The stretches of a pattern that have a few possible texts, each as the set of these."""
    runs = [{""}]
    for kind, what in parsed:
        kind, then = str(kind), None
        if kind == "LITERAL":
            then = [{chr(what)}]
        elif kind == "SUBPATTERN":
            then = _runs(what[3])
        elif kind == "BRANCH":
            ways = [_runs(way) for way in what[1]]
            then = [set().union(*(way[0] for way in ways))] if all(len(way) == 1 for way in ways) else None
        elif kind == "IN" and all(str(k) == "LITERAL" for k, _ in what):
            then = [{chr(c) for _, c in what}]
        elif kind == "MAX_REPEAT" and what[:2] == (0, 1) and str(what[2][0][0]) == "LITERAL":
            then = [{"", chr(what[2][0][1])}]
        if then and len(runs[-1]) * len(then[0]) <= most:
            runs[-1] = {a + b for a in runs[-1] for b in then[0]}
            runs += then[1:]
        else:
            runs.append({""})
    return runs


def trigram_query(pattern: str) -> list[frozenset[str]]:
    """Alternatives of lower-case trigrams; a match has all of one alternative. Empty if none are mandatory."""
    best = max(_runs(regex_parser.parse(pattern)), key=lambda run: min(map(len, run)))
    if min(map(len, best)) < 3:
        return []
    return sorted({frozenset(t[i:i + 3] for i in range(len(t) - 2)) for t in map(str.lower, best)}, key=sorted)


def candidates(docs: DataFrame, rules: list[SecretRule], key: str, text: str) -> DataFrame:
    """Keys of the documents whose trigrams allow a match of some rule that has mandatory trigrams.

    The index has postings of just the trigrams that the rules ask for; these are as few as the rules are.
    """
    asked = [(r.kind, n, t, len(way)) for r in rules for n, way in enumerate(trigram_query(r.pattern)) for t in sorted(way)]
    asked = docs.sparkSession.createDataFrame(asked, "kind string, way int, trigram string, needed int")
    trigrams = sorted({t for r in rules for way in trigram_query(r.pattern) for t in way})
    lower = docs.select(key, F.lower(F.col(text)).alias("lower"))
    held = F.array_compact(F.array(*(F.when(F.contains("lower", F.lit(t)), F.lit(t)) for t in trigrams)))
    postings = lower.select(key, F.explode(held).alias("trigram"))
    whole = postings.join(F.broadcast(asked), "trigram").groupBy(key, "kind", "way", "needed").agg(F.count_distinct("trigram").alias("n"))
    return whole.where("n = needed").select(key).distinct()


def rule_spans(text: Column, rule: SecretRule, order: int) -> Column:
    """The rule's leftmost, non-overlapping matches as (start, order, end, kind); code points, end exclusive.

    Match positions follow from the lengths of the matches and of the text between them.
    """
    pattern = F.lit(rule.pattern)
    parts = F.arrays_zip(F.regexp_extract_all(text, pattern, F.lit(0)).alias("match"),
                         F.regexp_extract_all(text, pattern, F.lit(rule.group)).alias("value"),
                         F.split(text, rule.pattern, -1).alias("gap"))
    none = F.array().cast("array<struct<start:int,order:int,end:int,kind:string>>")

    def step(done: Column, part: Column) -> Column:
        start = done["at"] + F.length(part["gap"])
        end = start + F.coalesce(F.length(part["match"]), F.lit(0))
        span = F.struct(start.alias("start"), F.lit(order).alias("order"), end.alias("end"), F.lit(rule.kind).alias("kind"))
        counts = F.length(part["value"]) >= rule.at_least
        return F.struct(end.alias("at"), F.when(counts, F.concat(done["spans"], F.array(span))).otherwise(done["spans"]).alias("spans"))

    spans = F.aggregate(parts, F.struct(F.lit(0).alias("at"), none.alias("spans")), step, lambda done: done["spans"])
    return F.when(text.rlike(rule.pattern), spans).otherwise(none)


def with_secrets(docs: DataFrame, rules: list[SecretRule], key: str = "doc_id", text: str = "text") -> DataFrame:
    """Add secrets to every row: the spans found, ordered by start and then by rule.

    A null text has none. Keys are integers and may repeat; each row is searched
    itself. Candidates are marked by a bit filter, so texts aren't shuffled, and
    the few wrong marks only cost a search.
    """
    joined = with_possible_match(docs, key, candidates(docs, rules, key, text), key, "candidate")
    spans = [rule_spans(F.col(text), r, n) if not trigram_query(r.pattern)
             else F.when(F.col("candidate"), rule_spans(F.col(text), r, n)) for n, r in enumerate(rules)]
    none = F.array().cast("array<struct<start:int,order:int,end:int,kind:string>>")
    joined = joined.withColumn("secrets", F.array_sort(F.concat(*(F.coalesce(s, none) for s in spans))))
    return joined.drop("candidate")


def redacted(text: str, spans: str, mark: str = "[secret]") -> Column:
    """The text with its spans replaced by a mark; spans that overlap get one mark."""

    def step(done: Column, span: Column) -> Column:
        fresh = span["start"] >= done["at"]
        kept = F.substring(F.col(text), done["at"] + 1, span["start"] - done["at"])
        return F.struct(F.greatest(done["at"], span["end"]).alias("at"),
                        F.when(fresh, F.concat(done["out"], kept, F.lit(mark))).otherwise(done["out"]).alias("out"))

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    masked = F.aggregate(spans, start, step, lambda done: F.concat(done["out"], F.substring(F.col(text), done["at"] + 1, F.length(F.col(text)))))
    return F.when(F.size(spans) > 0, masked).otherwise(F.col(text))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def find_secrets(spark, data_dir: str) -> DataFrame:
    """Secrets in every document: counts of the base kinds, a digest of their spans, and all spans.

    Spans read kind:start:end, joined by commas.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    found = with_secrets(docs, BASE_RULES + MORE_RULES).select("doc_id", "secrets")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base = F.filter("secrets", lambda s: s["order"] < len(BASE_RULES))
    return found.select("doc_id", *(count(r.kind) for r in BASE_RULES), F.sha2(_listed(base), 256).alias("base_sha256"),
                        _listed(F.col("secrets")).alias("spans"))
