"""Detect license statements with prioritized regex rules, using only column expressions and no shuffle.

A single pass over each text finds its keywords, and only rules with those keywords are evaluated, so the cost of a
text without keywords doesn't depend on the number of rules. Many keywords are common words, so a second prefilter
skips a rule's regex unless the text also contains its required literals.
"""

import re
from collections.abc import Mapping, Sequence
from functools import partial
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_intersect,
    array_max,
    array_min,
    coalesce,
    collate,
    concat,
    exists,
    flatten,
    forall,
    greatest,
    lit,
    regexp_replace,
    rlike,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    trim,
    upper,
    when,
    zip_with,
)

from tallyhouse.llm.columns import let, json_literal, sanitize_text, with_struct_fields
from tallyhouse.llm.license_rules import RULES, LicenseRule

# Phrases that always produce their label, regardless of overlapping rule matches.
BASE_PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
BASE_CONFIDENCE = 0.9

# Word separators: all non-alphanumeric ASCII. Java matches enumerated characters faster than ranges.
_SEPARATOR_PATTERN = "[{}]+".format(
    "".join(rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum())
)
_RULES_SCHEMA = """array<struct<
    label: string, keyword: string, pattern: string, confidence: double, priority: int, pieces: array<array<string>>>>"""
# Limit pattern expansion, since each `|` can double the number of alternatives.
_MAX_ALTERNATIVES = 8


def scan_licenses(
    docs: DataFrame,
    rules: Sequence[LicenseRule] = RULES,
    phrases: Mapping[str, str] = BASE_PHRASES,
) -> DataFrame:
    """Scan the full `text` of each row and add license detection columns.

    - `n_words`: the word count.
    - `n_base`, `base_labels`: the number of `phrases` matches and their distinct labels.
    - `first_word`, `last_word`: the start positions of the first and last phrase match, or null if there are none.
    - `detections`: rule matches as (start, end, label, confidence), end exclusive. A match is suppressed if it is
      contained in a longer one, or if it partially overlaps or has the same span as a match of an earlier rule.
    - `labels`: the sorted, distinct labels of phrase matches and detections.
    - `score`: the highest confidence among phrase matches and detections, or 0 if there are none.

    Word positions are zero-based, and matching ignores ASCII case. Null text is treated as empty, and duplicate rows
    get identical results. Existing columns with these names are overwritten; all others are preserved.
    """
    all_rules = [
        *rules,
        *(
            _build_phrase_rule(phrase.split(), label)
            for phrase, label in phrases.items()
        ),
    ]

    def summarize_matches(n_words: Column, matches: Column) -> Column:
        phrase_matches = F.filter(
            matches, lambda match: match["priority"] >= len(rules)
        )
        detections = let(
            F.filter(matches, lambda match: match["priority"] < len(rules)),
            _suppress_overlapping_matches,
        )
        return let(
            phrase_matches,
            lambda spans: let(detections, partial(_build_summary, n_words, spans)),
        )

    def scan_text(folded_text: Column, words: Column) -> Column:
        matches = let(
            _filter_candidate_rules(all_rules, folded_text, words),
            partial(_find_all_matches, sanitize_text()),
        )
        return let(matches, partial(summarize_matches, size(words) - 2))

    # Pad both ends so that every text splits into its words plus exactly two empty strings.
    padded = concat(lit(" "), _fold_case(sanitize_text()), lit(" "))
    return with_struct_fields(
        docs,
        let(
            padded,
            lambda text: let(split(text, _SEPARATOR_PATTERN), partial(scan_text, text)),
        ),
    )


def _fold_case(text: Column) -> Column:
    """Uppercase the text for word counting and rule prefiltering.

    Unlike the slower `translate`, this also converts non-ASCII letters. Uppercasing is context-independent, and the
    collation makes it independent of the JVM locale.
    """
    return collate(upper(collate(text, "UNICODE")), "UTF8_BINARY")


def _build_phrase_rule(words: list[str], label: str) -> LicenseRule:
    return LicenseRule(
        label, max(words, key=len), " ".join(map(re.escape, words)), BASE_CONFIDENCE
    )


def _build_summary(n_words: Column, places: Column, detections: Column) -> Column:
    all_matches = concat(places, detections)
    output_detections = transform(
        detections, lambda match: match.dropFields("priority")
    )
    return struct(
        n_words.cast("bigint").alias("n_words"),
        size(places).cast("bigint").alias("n_base"),
        array_min(places["start"]).cast("bigint").alias("first_word"),
        array_max(places["start"]).cast("bigint").alias("last_word"),
        sort_array(array_distinct(places["label"])).alias("base_labels"),
        sort_array(array_distinct(all_matches["label"])).alias("labels"),
        coalesce(array_max(all_matches["confidence"]), lit(0.0)).alias("score"),
        output_detections.alias("detections"),
    )


def _extract_required_literals(pattern: str) -> list[list[str]]:
    """Return the uppercase ASCII alphanumeric literals required by each alternative of a pattern, longest first.

    Patterns with flags, lookarounds, most escapes, or too many alternatives yield no required literals.
    """
    simplified = re.sub(r"[*+]|\{[0-9,]+}", "?", re.sub(r"\\S|\[[\w-]+]", ".", pattern))
    if (
        "(?" in simplified
        or simplified.count("|") > _MAX_ALTERNATIVES
        or not re.fullmatch(r"[\w .|()?]*", simplified)
    ):
        return [[]]
    return [
        sorted(re.findall("[A-Z0-9]+", text.upper()), key=len, reverse=True)
        for text in _expand_alternatives(simplified)
    ]


def _expand_alternatives(pattern: str) -> list[str]:
    """Expand a pattern of only groups, `|` and `?`, innermost group first, replacing optional parts with a dot."""
    if not (group := re.search(r"\(([^()]*)\)(\?*)", pattern)):
        return re.sub(r"[\w .]\?+", ".", pattern).split("|")
    choices = ["."] if group[2] else group[1].split("|")
    variants = (
        pattern[: group.start()] + choice + pattern[group.end() :] for choice in choices
    )
    return sorted(
        {text for variant in variants for text in _expand_alternatives(variant)}
    )


def _filter_candidate_rules(
    rules: Sequence[LicenseRule], folded_text: Column, words: Column
) -> Column:
    """Return the rules with their keyword in `words` and all required literals of an alternative in `folded_text`."""
    rule_records = [
        {
            **rule._asdict(),
            "keyword": rule.keyword.upper(),
            "pattern": f"(?<![^ ])(?:{rule.pattern})(?![^ ])",
            "priority": priority,
            "pieces": _extract_required_literals(rule.pattern),
        }
        for priority, rule in enumerate(rules)
    ]

    def is_candidate(keywords: Column, rule: Column) -> Column:
        has_literals = exists(
            rule["pieces"],
            lambda literals: forall(
                literals, lambda literal: folded_text.contains(literal)
            ),
        )
        return array_contains(keywords, rule["keyword"]) & has_literals

    def select_candidates(keywords: Column) -> Column:
        candidates = F.filter(
            json_literal(rule_records, _RULES_SCHEMA),
            lambda rule: is_candidate(keywords, rule),
        )
        return when(size(keywords) > 0, candidates).otherwise(array())

    all_keywords = json_literal(
        sorted({rule["keyword"] for rule in rule_records} - {""}), "array<string>"
    )
    return let(array_intersect(words, all_keywords), select_candidates)


def _find_all_matches(text: Column, tried: Column) -> Column:
    """Return all matches of the candidate rules in `tried`, sorted by start position."""
    normalized = translate(
        trim(regexp_replace(text, _SEPARATOR_PATTERN, " ")),
        ascii_uppercase,
        ascii_lowercase,
    )
    matches_per_rule = let(
        normalized,
        lambda line: transform(tried, lambda rule: _find_rule_matches(rule, line)),
    )
    return when(size(tried) > 0, sort_array(flatten(matches_per_rule))).otherwise(
        array()
    )


def _find_rule_matches(rule: Column, normalized_text: Column) -> Column:
    """Return a rule's matches as word spans.

    Matches are located by wrapping them in angle brackets, which never occur in normalized text.
    """

    def extract_spans(words: Column) -> Column:
        starts = array_compact(
            transform(words, lambda word, index: when(word.startswith("<"), index))
        )
        ends = array_compact(
            transform(words, lambda word, index: when(word.endswith(">"), index + 1))
        )
        rule_fields = [
            rule[name].alias(name) for name in ("priority", "label", "confidence")
        ]
        return zip_with(
            starts,
            ends,
            lambda start, end: struct(
                start.alias("start"), end.alias("end"), *rule_fields
            ),
        )

    marked_words = split(
        regexp_replace(normalized_text, rule["pattern"], lit("<$0>")), " "
    )
    return when(
        rlike(normalized_text, rule["pattern"]), let(marked_words, extract_spans)
    ).otherwise(array())


def _suppress_overlapping_matches(matches: Column) -> Column:
    """Resolve overlaps in the sorted `matches`, preferring the enclosing match, then the earlier rule.

    Matches of the same rule never overlap, so overlapping matches are at most (longest match) x (rules that matched)
    array positions apart. This keeps the cost linear even for text made up entirely of license statements.
    """

    def suppresses(other: Column, match: Column) -> Column:
        covers = (other["start"] <= match["start"]) & (match["end"] <= other["end"])
        is_covered = (match["start"] <= other["start"]) & (other["end"] <= match["end"])
        overlaps = (other["start"] < match["end"]) & (match["start"] < other["end"])
        return overlaps & when(covers != is_covered, covers).otherwise(
            other["priority"] < match["priority"]
        )

    def drop_suppressed(radius: Column) -> Column:
        def should_keep(match: Column, index: Column) -> Column:
            neighbors = F.slice(
                matches, greatest(index - radius, lit(0)) + 1, 2 * radius + 1
            )
            return ~exists(neighbors, lambda other: suppresses(other, match))

        return F.filter(matches, should_keep)

    max_match_length = array_max(
        transform(matches, lambda match: match["end"] - match["start"])
    )
    return let(
        max_match_length * size(array_distinct(matches["priority"])), drop_suppressed
    )
