"""Tests for secret scanning. All keys, passwords and hosts are synthetic test data."""

import hashlib
import random
import re

from tests.helpers import collect_sorted_rows
from tests.llm.corpus import create_documents_df, native_only
from waymark.llm.credentials import RULES, SECRET, scan_secrets

FAKE_ACCESS_KEY = "AKIA" + "EXAMPLE0" * 2
FAKE_SECRET_KEY = "madeUp0Key/ForThe1Test+OnlyNotReal234567"
STRONG_RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 20),
    "hex": ("[0-9a-f]+", 0, 24),
}


def find_secrets(spark, texts):
    with native_only(spark):
        spans = dict(
            scan_secrets(create_documents_df(spark, enumerate(texts))).collect()
        )
    return [
        [(span.kind, text[span.start : span.end]) for span in spans[index]]
        for index, text in enumerate(texts)
    ]


def test_weak_matches_require_complementary_match_in_same_scope(spark):
    cases = {
        f"alone {FAKE_SECRET_KEY} here": [],
        "user=anne at https://db.example.org": [],
        f"pwd=hunter2 {FAKE_SECRET_KEY}": [],
        f"{FAKE_ACCESS_KEY}\n{FAKE_SECRET_KEY}": [
            ("access", FAKE_ACCESS_KEY),
            ("opaque", FAKE_SECRET_KEY),
        ],
        f"{FAKE_ACCESS_KEY}\n \n{FAKE_SECRET_KEY}": [("access", FAKE_ACCESS_KEY)],
        f"{FAKE_ACCESS_KEY}\n[other]\n{FAKE_SECRET_KEY}": [("access", FAKE_ACCESS_KEY)],
        f"{FAKE_ACCESS_KEY}{' ' * 200}{FAKE_SECRET_KEY}": [
            ("access", FAKE_ACCESS_KEY),
            ("opaque", FAKE_SECRET_KEY),
        ],
        f"{FAKE_ACCESS_KEY}{' ' * 201}{FAKE_SECRET_KEY}": [
            ("access", FAKE_ACCESS_KEY),
            ("opaque", FAKE_SECRET_KEY),
        ],
        "😀 Server=db.example:5432;User=anne;Pwd=hu!2": [
            ("endpoint", "db.example:5432"),
            ("account", "anne"),
            ("passphrase", "hu!2"),
        ],
        "see postgres://anne:hunter2@db.example/app": [
            ("account", "anne"),
            ("passphrase", "hunter2"),
            ("endpoint", "db.example"),
        ],
        f"login: anne, api_key={FAKE_SECRET_KEY}": [
            ("account", "anne"),
            ("assign", FAKE_SECRET_KEY),
        ],
    }
    assert dict(zip(cases, find_secrets(spark, list(cases)))) == cases


def test_credential_linking_matches_brute_force_pairwise_comparison(spark):
    def brute_force_secrets(text):
        scope_boundaries = [
            match.start()
            for match in re.finditer(
                r"\n[\t\r ]*+(?:\n|\[[^\]\n]+\][\t\r ]*(?=\n))", text
            )
        ]
        candidates = sorted(
            (
                match.start(rule.group),
                rule_index,
                match.end(),
                rule,
                sum(offset <= match.start(rule.group) for offset in scope_boundaries),
            )
            for rule_index, rule in enumerate(RULES)
            for match in re.finditer(
                re.sub(r"\(\?<!hostname[^)]*\)", "", rule.pattern), text, re.ASCII
            )
            if len(match[rule.group]) >= rule.min_length
        )
        findings = {}
        for start, _, end, rule, scope in candidates:
            roles = {
                other_rule.role
                for other_start, _, other_end, other_rule, other_scope in candidates
                if other_scope == scope and (other_end <= start or other_start >= end)
            }
            is_linked = (
                bool(roles - {SECRET}) if rule.role == SECRET else SECRET in roles
            )
            if (
                rule.strong
                or is_linked
                and all(span[1:] != (start, end) for span in findings)
            ):
                findings[rule.kind, start, end] = rule.kind, text[start:end]
        return list(findings.values())

    rng = random.Random(21)
    fragments = [
        FAKE_ACCESS_KEY,
        FAKE_SECRET_KEY,
        "user=anne",
        "pwd=hunter2",
        "host=db.example",
        "ftp://a1:secret@b2",
        "token=",
        "\n\n",
    ]
    texts = [
        " ".join(rng.choices([*fragments, "\n[section]\n", "é"], k=rng.randrange(12)))
        for _ in range(300)
    ]
    assert find_secrets(spark, texts) == [brute_force_secrets(text) for text in texts]


def test_detects_secrets_regardless_of_length_or_distance_within_scope(spark):
    long_key = "z" * 100_000 + "Z9"
    filler = "\nretries = 3" * 2_000
    cases = {
        f"{FAKE_ACCESS_KEY} {FAKE_SECRET_KEY * 3}==": [
            ("access", FAKE_ACCESS_KEY),
            ("opaque", f"{FAKE_SECRET_KEY * 3}=="),
        ],
        f"{long_key} {FAKE_ACCESS_KEY}": [
            ("opaque", long_key),
            ("access", FAKE_ACCESS_KEY),
        ],
        f"[db]\nuser=anne{filler}\npwd=hunter2": [
            ("account", "anne"),
            ("passphrase", "hunter2"),
        ],
        f"[db]\nuser=anne{filler}\n[mail]\npwd=hunter2": [],
        f"user={FAKE_SECRET_KEY * 3}": [],
        f"user=anne\n[{'long heading ' * 50}]\npwd=hunter2": [],
        f"pwd=hunter2 host=jdbc:{'x' * 99}://db.example": [
            ("passphrase", "hunter2"),
            ("endpoint", "db.example"),
        ],
    }
    assert find_secrets(spark, list(cases)) == list(cases.values())


def test_scan_handles_edge_case_rows_and_many_secrets(spark):
    many_secrets_text = "user=anne token=abcdef " * 5_000
    rows = [
        (None, FAKE_ACCESS_KEY),
        (1, FAKE_ACCESS_KEY),
        (1, FAKE_ACCESS_KEY),
        (1, "clean"),
        (2, None),
        (3, ""),
        (4, many_secrets_text),
        (5, "z" * 500_000),
    ]
    counts = [
        (doc_id, len(spans))
        for doc_id, spans in collect_sorted_rows(
            scan_secrets(create_documents_df(spark, rows))
        )
    ]
    assert counts == [
        (None, 1),
        (1, 0),
        (1, 1),
        (1, 1),
        (2, 0),
        (3, 0),
        (4, 10_000),
        (5, 0),
    ]
    assert scan_secrets(create_documents_df(spark, [])).count() == 0
