"""The license notices in these tests are synthetic."""

import random
import re
import string

import pytest
from hypothesis import Phase, given, settings
from hypothesis import strategies as st

from tests.helpers import collect_sorted_rows
from tests.llm.corpus import assert_extras_unchanged, create_documents_df
from waymark.llm.license_rules import RULES, Evidence, Rule
from waymark.llm.licenses import KEYWORD_SEPARATOR, scan_licenses

NOTICES = {
    "Released under the MIT License.": ["mit"],
    "Licensed under the Apache License, Version 2.0.": ["apache-2.0"],
    "See http://www.apache.org/licenses/LICENSE-2.0": ["apache-2.0"],
    "This work is licensed under the GNU General Public License, version 3.": [
        "gpl-3.0"
    ],
    "GNU Lesser General Public License v2.1": ["lgpl-2.1"],
    "the Affero General Public Licence": ["agpl"],
    "GPLv2 or later; the manual is under the GFDL 1.3": [
        "gfdl-1.3",
        "gpl-2.0-or-later",
    ],
    "GNU General Public License as published by\n * the Free Software Foundation, either version 3 of the License, or"
    "\n * (at your option) any later version.": ["gpl-3.0-or-later"],
    "// SPDX-License-Identifier: BSD-3-Clause-Clear": ["bsd-3-clause-clear"],
    "Licensed under CC BY-NC 4.0.": ["cc-by-nc-4.0"],
    "Creative Commons Attribution-NonCommercial-ShareAlike 3.0 Unported": [
        "cc-by-nc-sa-3.0"
    ],
    "Sous licence Creative Commons Attribution - Pas de Modification 4.0": [
        "cc-by-nd-4.0"
    ],
    "# Permission is hereby granted, free of charge, to any\n# person obtaining a copy of this software": [
        "mit"
    ],
    "Données sous Licence Ouverte 2.0. TOUS DROITS RÉSERVÉS": [
        "all-rights-reserved",
        "etalab-2.0",
    ],
    "This is not licensed under the GNU General Public License but under the MPL 2.0": [
        "mpl-2.0"
    ],
    "Er kam mit dem Zug. We submit licenses to the general public and run Apache 2.4 with artistic license.": [],
}


def brute_force_matches(text, rules):
    """Return (start, end, rule index, suppressed) tuples by running every rule and resolving overlaps pairwise."""
    lowered = text.translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )
    normalized = " ".join(
        ["", *re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered), ""]
    )
    matches = [
        (
            normalized.count(" ", 0, match.start()),
            normalized.count(" ", 0, match.end()),
            rule_idx,
        )
        for rule_idx, rule in enumerate(rules)
        for match in rule.pattern.finditer(normalized)
    ]
    accepted = []
    for start, end, rule_idx in sorted(
        matches, key=lambda m: (-rules[m[2]].evidence, m[0] - m[1], m[2])
    ):
        if not any(
            a <= start
            and end <= b
            or a < end
            and start < b
            and rules[other_idx].evidence > rules[rule_idx].evidence
            for a, b, other_idx in accepted
        ):
            accepted.append((start, end, rule_idx))
    return sorted((*match, match not in accepted) for match in matches)


def assert_equals_brute_force(spark, texts, rules):
    results = collect_sorted_rows(
        scan_licenses(create_documents_df(spark, enumerate(texts)), rules=rules),
        "doc_id",
        "licenses.matches",
    )
    compiled_rules = [
        rule._replace(pattern=re.compile(f" (?:{rule.pattern})(?= )")) for rule in rules
    ]
    for text, (_, matches) in zip(texts, results, strict=True):
        assert sorted(
            (*match[:3], match[-1]) for match in matches
        ) == brute_force_matches(text, compiled_rules), text


@pytest.fixture(scope="module")
def phrases():
    """Generate (rule, phrase) samples from each rule's pattern with its lookarounds removed."""
    samples = []
    for rule in RULES:

        @settings(
            max_examples=6, derandomize=True, deadline=None, phases=[Phase.generate]
        )
        @given(
            st.just(rule),
            st.from_regex(
                re.sub(r"\(\?<?[=!][^)]*\)", "", rule.pattern), fullmatch=True
            ),
        )
        def collect_samples(source_rule, phrase):
            samples.append((source_rule, phrase))

        collect_samples()
    return samples


def test_every_match_contains_a_rule_keyword(phrases):
    assert len(RULES) > 500
    assert [
        phrase
        for rule, phrase in phrases
        if not {*rule.keywords} & {*re.split(KEYWORD_SEPARATOR, phrase)}
    ] == []


def test_keyword_prefiltered_scan_matches_brute_force(spark, phrases):
    shuffled = random.Random(5).sample([phrase for _, phrase in phrases], len(phrases))
    texts = [
        ", ".join(shuffled[start : start + 12]).title()
        for start in range(0, len(shuffled), 12)
    ]
    assert_equals_brute_force(spark, texts + list(NOTICES), RULES)


def test_dense_overlaps_are_resolved_by_priority_then_containment_then_order(spark):
    rng = random.Random(6)
    patterns = [" ".join(rng.choices("abc", k=rng.randint(1, 4))) for _ in range(30)]
    rules = [
        Rule(
            pattern, rng.choice(list(Evidence)[: len(pattern)]), (pattern[0],), pattern
        )
        for pattern in patterns
    ]
    assert_equals_brute_force(
        spark, [" ".join(rng.choices("abc", k=length)) for length in range(60)], rules
    )


def test_notices_get_their_most_specific_label(spark):
    scanned_df = scan_licenses(create_documents_df(spark, enumerate(NOTICES)))
    assert dict(collect_sorted_rows(scanned_df, "text", "licenses.labels")) == NOTICES
    assert_extras_unchanged(scanned_df)
    assert scan_licenses(create_documents_df(spark, [])).collect() == []
