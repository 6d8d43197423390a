"""License detection with ordered regex rules. Uses only DataFrame functions and requires no shuffle.

A single-pass keyword prefilter selects the rules to run, so most texts are matched against few or none of
the hundreds of patterns. Overlaps are then resolved: a match suppresses any lower-priority match it overlaps
and any equal-priority match it contains. For example, "GNU Lesser General Public License, version 3" is
labeled LGPL 3.0, rather than unversioned LGPL or GPL.
"""

import json
import string
from collections import defaultdict
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waymark.llm.frames import text_or_empty
from waymark.llm.license_rules import CONFIDENCE, RULES, Rule

# Words are split on non-alphanumeric ASCII characters.
_WORD_SEPARATOR = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
KEYWORD_SEPARATOR = " |v?[0-9]+"


def _let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once no matter how often ``func`` references it."""
    return F.transform(F.array(value), func)[0]


def _json_literal(value: object, data_type: str) -> Column:
    return F.from_json(F.lit(json.dumps(value)), data_type)


def _normalize_words(text: Column | str) -> Column:
    """Lower-case ASCII letters and join the words with single spaces, adding a leading and a trailing space."""
    padded = F.regexp_replace(
        F.concat(F.lit(" "), text_or_empty(text), F.lit(" ")), _WORD_SEPARATOR, " "
    )
    return F.translate(padded, string.ascii_uppercase, string.ascii_lowercase)


def _count_spaces(words: Column) -> Column:
    return F.octet_length(words) - F.octet_length(F.replace(words, F.lit(" ")))


def _candidate_rule_indices(words: Column, rules: Sequence[Rule]) -> Column:
    """Return the indices of the rules with at least one keyword in ``words``."""
    indices_by_keyword = defaultdict(list)
    for index, rule in enumerate(rules):
        for keyword in rule.keywords:
            indices_by_keyword[keyword].append(index)
    keyword_map = _json_literal(indices_by_keyword, "map<string, array<int>>")
    matched_keywords = F.array_intersect(
        F.split(words, KEYWORD_SEPARATOR), F.map_keys(keyword_map)
    )
    return F.array_distinct(
        F.flatten(F.transform(matched_keywords, lambda keyword: keyword_map[keyword]))
    )


def _find_matches(words: Column, rules: Sequence[Rule]) -> Column:
    """Return all matches of the candidate rules, sorted by start, then descending length, then rule index."""
    rule_table = _json_literal(
        [
            {
                "rule": index,
                "label": rule.label,
                "priority": rule.evidence,
                "confidence": CONFIDENCE[rule.evidence],
                "pattern": f" (?:{rule.pattern})(?= )",
            }
            for index, rule in enumerate(rules)
        ],
        "array<struct<rule: int, label: string, priority: int, confidence: double, pattern: string>>",
    )

    def match_rule(rule: Column) -> Column:
        def build_match(start: Column, length: Column) -> Column:
            fields = (
                rule[name].alias(name)
                for name in ("rule", "label", "priority", "confidence")
            )
            span = start.alias("start"), (start + length).alias("end")
            match = F.struct(*span, *fields, F.lit(False).alias("suppressed"))
            return F.struct(
                F.array(start, -length, rule["rule"]).alias("order"),
                match.alias("match"),
            )

        # Insert "!" before each match's leading space. The index of a token ending in "!" is the match's word offset.
        tokens = F.split(F.regexp_replace(words, rule["pattern"], "!$0"), " ")
        starts = F.array_compact(
            F.transform(tokens, lambda token, index: F.when(token.endswith("!"), index))
        )
        return _let(
            F.transform(F.regexp_extract_all(words, rule["pattern"], 0), _count_spaces),
            lambda lengths: F.when(
                F.size(lengths) > 0, F.zip_with(starts, lengths, build_match)
            ).otherwise(F.array()),
        )

    candidate_rules = F.transform(
        _candidate_rule_indices(words, rules), lambda index: rule_table[index]
    )
    return F.sort_array(F.flatten(F.transform(candidate_rules, match_rule)))["match"]


def _exclusive_prefix_max(values: Column) -> Column:
    """Return the maximum before each element, or null if none. The stride doubles each pass, so this is O(n log n)."""

    def apply_stride(acc: Column, stride: Column) -> Column:
        return F.transform(
            acc, lambda value, index: F.greatest(value, F.get(acc, index - stride))
        )

    def scan(array: Column) -> Column:
        strides = F.filter(
            _json_literal([1 << bit for bit in range(31)], "array<int>"),
            lambda x: x < F.size(array),
        )
        return F.aggregate(
            strides,
            F.transform(array, lambda _, index: F.get(array, index - 1)),
            apply_stride,
        )

    return _let(values, scan)


def _suppress(
    matches: Column, bounds: Column, should_suppress: Callable[[Column, Column], Column]
) -> Column:
    def flag_match(match: Column, bound: Column) -> Column:
        return match.withField(
            "suppressed",
            match["suppressed"] | should_suppress(match, bound).eqNullSafe(True),
        )

    return F.zip_with(matches, bounds, flag_match)


def _suppress_lower_priority(matches: Column, priority: Column) -> Column:
    """Suppress lower-priority matches that overlap an unsuppressed match of the given priority."""

    def map_active(func: Callable[[Column], Column]) -> Column:
        return F.transform(
            matches,
            lambda match: F.when(
                (match["priority"] == priority) & ~match["suppressed"], func(match)
            ),
        )

    prev_ends = _exclusive_prefix_max(map_active(lambda match: match["end"]))
    next_starts = F.reverse(
        _exclusive_prefix_max(F.reverse(map_active(lambda match: -match["start"])))
    )
    flagged = _suppress(
        matches,
        prev_ends,
        lambda match, end: (match["priority"] < priority) & (match["start"] < end),
    )
    return _suppress(
        flagged,
        next_starts,
        lambda match, start: (match["priority"] < priority) & (match["end"] > -start),
    )


def _suppress_contained(matches: Column) -> Column:
    """Suppress matches that are contained in an unsuppressed match."""
    ends = F.transform(
        matches, lambda match: F.when(~match["suppressed"], match["end"])
    )
    return _suppress(
        matches, _exclusive_prefix_max(ends), lambda match, end: match["end"] <= end
    )


def _resolve_overlaps(matches: Column) -> Column:
    priorities = F.sort_array(F.array_distinct(matches["priority"]), asc=False)
    return F.aggregate(
        priorities, matches, _suppress_lower_priority, _suppress_contained
    )


def detect_licenses(text: Column | str, rules: Sequence[Rule] = RULES) -> Column:
    """Detect licenses in the full text and return a struct of (n_words, matches, labels, score).

    Each match is (start, end, rule, label, priority, confidence, suppressed). Spans are zero-based word offsets
    with an exclusive end, and ``rule`` is an index into ``rules``. Each rule yields leftmost, non-overlapping
    matches, and ties go to the earlier rule. ``labels`` holds the sorted, distinct labels of the unsuppressed
    matches, and ``score`` is their maximum confidence. Null or empty text has no words, no matches and a score of 0.
    """

    def summarize(words: Column, matches: Column) -> Column:
        active_matches = F.filter(
            matches, lambda match: ~match["suppressed"] & match["label"].isNotNull()
        )
        return F.struct(
            (_count_spaces(words) - 1).cast("long").alias("n_words"),
            matches.alias("matches"),
            F.sort_array(F.array_distinct(active_matches["label"])).alias("labels"),
            F.coalesce(F.array_max(active_matches["confidence"]), F.lit(0.0)).alias(
                "score"
            ),
        )

    def scan(words: Column) -> Column:
        return _let(
            _let(_find_matches(words, rules), _resolve_overlaps),
            lambda matches: summarize(words, matches),
        )

    return _let(_normalize_words(text), scan)


def scan_licenses(
    docs: DataFrame,
    text_col: str = "text",
    result_col: str = "licenses",
    rules: Sequence[Rule] = RULES,
) -> DataFrame:
    """Add the ``detect_licenses`` result to every row, including duplicates. Empty input yields empty output.

    Other columns pass through, including nulls. An existing ``result_col`` column is overwritten.
    """
    return docs.withColumn(result_col, detect_licenses(text_col, rules))
