"""Finding and redacting personal data with SQL functions alone.

Fixed rules find e-mail addresses, IP addresses, card numbers and phone numbers. Those are the seeds of a bootstrap in
the manner of Snowball (Agichtein and Gravano, 2000). Every token that looks like an identifier is an instance, and the
one or two words before it are its patterns. Patterns are scored by their instances and instances by their patterns, in
turn, so that "reach me at" learns from well-formed numbers to find one in a format that no rule knows.
"""

from __future__ import annotations

import operator
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.corpus import CheckpointFunction, scratch, stored
from tillhouse.llm.expressions import gaps_between, let, prefix_scan
from tillhouse.operators.joins import join_dimension

DISCOVERED_KIND = "identifier"

_SPANS_TYPE = "array<struct<kind: string, start: int, end: int>>"
# A token with a digit, "@" or "_" in it. Groups of digits may also be parted by spaces and brackets.
_IDENTIFIER_PATTERN = r"(?<![\p{L}\w.@+%-])[+(]?(?=[\w.%+-]*?[0-9@_])\w++(?:(?:[.@+%/-]|(?<=[0-9])[ ().-]{1,2}(?=[0-9]))\w++)*+"
_IDENTIFIER_HINT_PATTERN = "[0-9@_]"
_LAST_TWO_WORDS_PATTERN = (
    r"(?<!\p{L})(?:(\p{L}++)\P{L}++)?(\p{L}++)[^\p{L}\p{N}]{1,4}\z"
)
_CONTEXT_CHARACTERS = 80


@dataclass(frozen=True)
class DetectionRule:
    """A pattern, a cheaper `hint` that every text with a match contains, and the test that a match must pass."""

    pattern: str
    hint: str
    valid: Callable[[Column], Column]


@dataclass(frozen=True)
class BootstrapConfig:
    """How readily contexts are trusted.

    A pattern needs `min_instances` distinct instances of `min_length` characters, and must be followed by one in
    `min_selectivity` of all its occurrences in the corpus, which rules out words like "the". Its confidence is the
    smoothed mean of its instances', and from `min_confidence` on it vouches for all of them in the next step.
    """

    min_length: int = 6
    min_instances: int = 3
    min_selectivity: float = 0.5
    min_confidence: float = 0.5
    iterations: int = 3


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_ip_address(value: Column) -> Column:
    return F.forall(
        F.split(value, r"\."),
        lambda part: F.coalesce(part.try_cast("int") <= 255, F.lit(False)),
    )


def _is_card_number(value: Column) -> Column:
    def passes_luhn(digits: Column) -> Column:
        def add(total: Column, place: Column) -> Column:
            weighted = F.substring(digits, -place, F.lit(1)).cast("int") * (
                2 - place % 2
            )
            return total + F.when(weighted > 9, weighted - 9).otherwise(weighted)

        checksum = F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add)
        return F.when(F.length(digits).between(13, 19), checksum % 10 == 0).otherwise(
            False
        )

    return let(_extract_digits(value), passes_luhn)


# The look-behinds and possessive repeats change no match. They keep time linear and the stack flat on long runs.
DETECTION_RULES = {
    "email": DetectionRule(
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "@",
        lambda _: F.lit(True),
    ),
    "ip": DetectionRule(
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", r"[0-9]\.[0-9]", _is_ip_address
    ),
    "card": DetectionRule(
        r"[0-9](?:[ -]?[0-9])++", r"[0-9][ 0-9-]{12}", _is_card_number
    ),
    "phone": DetectionRule(
        r"\+[0-9][ ().0-9-]+[0-9]",
        r"\+[0-9]",
        lambda value: F.length(_extract_digits(value)).between(9, 15),
    ),
}


def find_rule_spans(text: Column) -> Column:
    """The spans (`kind`, `start`, `end`) that the fixed rules find, by rule and then by start.

    Each rule takes its leftmost matches that do not overlap, and drops those that fail its test. Positions count
    code points from 0, and the end is exclusive.
    """

    def found_by(kind: str, rule: DetectionRule) -> Column:
        valid = F.filter(
            _find_matches(text, rule.pattern), lambda match: rule.valid(match["value"])
        )
        spans = F.transform(
            valid, lambda match: _make_span(F.lit(kind), match["start"], match["end"])
        )
        return F.when(text.rlike(rule.hint), spans).otherwise(
            F.array().cast(_SPANS_TYPE)
        )

    return F.concat(*[found_by(kind, rule) for kind, rule in DETECTION_RULES.items()])


def find_personal_data(
    docs: DataFrame,
    bootstrap: BootstrapConfig = BootstrapConfig(),
    seeds: DataFrame | None = None,
) -> DataFrame:
    """Add `spans`: those of `rule_spans`, followed by the identifiers that learnt patterns discover, by start.

    `seeds` may list further known identifiers in a column `value`. Texts of any length are searched whole, and a null
    or empty one has no spans. Every row is kept, repeated ones and those with null ids too, and equal texts get equal
    spans. A column named `spans` is replaced, and the others pass through.
    """
    texts = docs.select("text")
    digest = F.unhex(F.sha2("text", 256))
    with scratch(docs.sparkSession) as keep:
        mentions = keep(_extract_mentions(texts, digest, bootstrap.min_length))
        known = mentions.filter("by_rule").select("value")
        known = known if seeds is None else known.union(seeds.select("value"))
        graph = _build_pattern_graph(texts, mentions, bootstrap, keep)
        trusted = _learn_trusted_patterns(
            graph, known.distinct(), bootstrap, keep
        ).select("pattern")
        unknown = mentions.filter(~F.col("by_rule")).withColumn(
            "pattern", F.explode("patterns")
        )
        spans = F.sort_array(
            F.collect_set(
                _make_span(F.lit(DISCOVERED_KIND), F.col("start"), F.col("end"))
            )
        )
        discovered = stored(
            join_dimension(unknown, trusted, "pattern")
            .groupBy("digest")
            .agg(spans.alias("discovered"))
        )
    rows = docs.drop("spans").select(F.struct("*").alias("row"), digest.alias("digest"))
    all_spans = F.concat(
        find_rule_spans(F.col("row.text")),
        F.coalesce("discovered", F.array().cast(_SPANS_TYPE)),
    )
    return join_dimension(rows, discovered, "digest", "left", broadcast=True).select(
        "row.*", all_spans.alias("spans")
    )


def redact(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind, as in `[EMAIL]`. Overlapping spans become one, named by the first.

    A text without spans, a null one too, stays as it is.
    """

    def reaching(ordered: Column) -> Column:
        """Each span extended to the furthest end so far, so that one that overlaps leaves no gap before it."""
        ends = prefix_scan(ordered["end"], F.greatest)
        return F.zip_with(
            ordered,
            ends,
            lambda span, end: _make_span(span["kind"], span["start"], end),
        )

    def rewritten(both: Column) -> Column:
        characters = both["characters"]
        hidden = both["hidden"]

        def kept_then_marker(gap: Column, at: Column) -> Column:
            kept = F.array_join(
                F.slice(characters, gap["start"] + 1, gap["end"] - gap["start"]), ""
            )
            marker = F.concat(
                F.lit("["), F.upper(F.get(hidden, at)["kind"]), F.lit("]")
            )
            return F.when(gap["start"] <= gap["end"], F.concat_ws("", kept, marker))

        return F.array_join(
            F.transform(gaps_between(hidden, F.size(characters)), kept_then_marker), ""
        )

    by_start = F.transform(
        spans,
        lambda span: F.struct(
            *[span[name].alias(name) for name in ("start", "end", "kind")]
        ),
    )
    both = F.struct(
        F.split(text, "").alias("characters"),
        let(F.sort_array(by_start), reaching).alias("hidden"),
    )
    return F.when(F.size(spans) > 0, let(both, rewritten)).otherwise(text)


def _make_span(kind: Column, start: Column, end: Column) -> Column:
    return F.struct(kind.alias("kind"), start.alias("start"), end.alias("end"))


def _find_matches(text: Column, pattern: str) -> Column:
    """`value`, `start`, `end` and the text `before` each match, back to the match before it."""

    def located(parts: Column) -> Column:
        values, gaps = parts["values"], parts["gaps"]
        ends = prefix_scan(
            F.transform(values, lambda value, at: F.length(gaps[at]) + F.length(value)),
            operator.add,
        )
        return F.transform(
            ends,
            lambda end, at: F.struct(
                values[at].alias("value"),
                (end - F.length(values[at])).alias("start"),
                end.alias("end"),
                gaps[at].alias("before"),
            ),
        )

    values = F.regexp_extract_all(text, F.lit(pattern), 0)
    gaps = F.split(text, pattern)
    return let(F.struct(values.alias("values"), gaps.alias("gaps")), located)


def _context_patterns(second_last: Column, last: Column) -> Column:
    """The last word, and the last two words, before some place. One that does not exist is null."""
    return F.array(last, F.concat(second_last, F.lit(" "), last))


def _extract_mentions(texts: DataFrame, digest: Column, min_length: int) -> DataFrame:
    """Every token that looks like an identifier: where it is, its patterns, and whether a rule knows it."""
    text, value = F.col("text"), F.col("value")
    hinted = texts.filter(text.rlike(_IDENTIFIER_HINT_PATTERN)).withColumn(
        "digest", digest
    )
    found = hinted.select(
        "digest", F.inline_outer(_find_matches(text, _IDENTIFIER_PATTERN))
    ).filter(F.length(value) >= min_length)
    context = F.lower(F.right("before", F.lit(_CONTEXT_CHARACTERS)))
    words = [
        F.nullif(F.regexp_extract(context, _LAST_TWO_WORDS_PATTERN, group), F.lit(""))
        for group in (1, 2)
    ]
    by_rule = F.size(find_rule_spans(value)) > 0
    patterns = F.array_compact(_context_patterns(*words))
    return found.select(
        "digest",
        "start",
        "end",
        "value",
        by_rule.alias("by_rule"),
        patterns.alias("patterns"),
    )


def _build_pattern_graph(
    texts: DataFrame,
    mentions: DataFrame,
    bootstrap: BootstrapConfig,
    keep: CheckpointFunction,
) -> DataFrame:
    """The distinct pairs of `pattern` and `value`, for the patterns that are common and selective enough."""
    edges = keep(
        mentions.select(F.explode("patterns").alias("pattern"), "value")
        .groupBy("pattern", "value")
        .count()
    )
    counted = edges.groupBy("pattern").agg(
        F.sum("count").alias("mentions"), F.count("*").alias("instances")
    )
    common = keep(counted.filter(F.col("instances") >= bootstrap.min_instances))

    split = texts.select(F.split(F.lower("text"), r"\P{L}+").alias("words"))
    words = split.select("words", F.posexplode_outer("words").alias("at", "word"))
    everywhere = words.select(
        F.explode(
            _context_patterns(F.get("words", F.col("at") - 1), F.col("word"))
        ).alias("pattern")
    )
    occurrences = join_dimension(
        everywhere, common.select("pattern"), "pattern", "left_semi", broadcast=True
    )
    rated = common.join(occurrences.groupBy("pattern").count(), "pattern")
    selective = rated.filter(
        F.col("mentions") >= bootstrap.min_selectivity * F.col("count")
    ).select("pattern")
    return keep(join_dimension(edges, selective, "pattern").select("pattern", "value"))


def _learn_trusted_patterns(
    graph: DataFrame,
    seeds: DataFrame,
    bootstrap: BootstrapConfig,
    keep: CheckpointFunction,
) -> DataFrame:
    """`pattern` and `confidence` of the patterns that are trusted after the last iteration."""
    certain = seeds.withColumn("belief", F.lit(1.0))

    def scored_by(instances: DataFrame) -> DataFrame:
        # Decimals add up to the same in any order.
        confidence = F.sum(F.col("belief").cast("decimal(10, 9)")).cast("double") / (
            F.count("*") + 1
        )
        scored = (
            join_dimension(graph, instances, "value", "left")
            .groupBy("pattern")
            .agg(confidence.alias("confidence"))
        )
        return keep(scored.filter(F.col("confidence") >= bootstrap.min_confidence))

    trusted = scored_by(certain)
    for _ in range(bootstrap.iterations - 1):
        if trusted.isEmpty():
            break
        # An instance is wrong only if every pattern that vouches for it is.
        belief = 1 - F.product(1 - F.col("confidence"))
        vouched = (
            join_dimension(graph, trusted, "pattern")
            .groupBy("value")
            .agg(belief.alias("belief"))
        )
        trusted = scored_by(
            certain.unionByName(vouched)
            .groupBy("value")
            .agg(F.max("belief").alias("belief"))
        )
    return trusted
