"""Tests for secret scanning. All credentials in this file are fake."""

import hashlib
import random
import re

from tests.llm.corpus import EDGE_CASE_TEXTS, collect_sorted_by_id, documents
from tripmill.llm.queries import secret_findings
from tripmill.llm.secret_scan import BASE_RULES, DEFAULT_RULES, Rule, scan_secrets
from tripmill.toolkit.frames import create_local_df

HEX_DIGITS = "0123456789abcdef"
REFERENCE_RULES = [
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    ("access", r"AKIA[A-Z0-9]+", 0, 18),
    ("hex", r"[0-9a-f]+", 0, 16),
]


def brute_force(text):
    findings = [
        (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
        for rule_index, (kind, pattern, group, min_length) in enumerate(REFERENCE_RULES)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return ",".join(span for _, _, span in sorted(findings))


def scan(spark, cache_path, history, rules=BASE_RULES):
    versions_df = create_local_df(
        spark, history, "path string, commit int, text string"
    )
    result = scan_secrets(versions_df, str(cache_path), ["path", "commit"], rules)
    findings = [
        (*row.place, [tuple(finding) for finding in row.findings])
        for row in result.findings.collect()
    ]
    return sorted(findings, key=str), result.scanned_blobs, result.scanned_pairs


def test_spans_match_brute_force(spark, tmp_path):
    rng = random.Random(1)
    fragments = ["Token", "api_KEY", "ſecret", "secret", " = ", ":", '"']
    fragments += ["AKIA", "X7" * 6, "XY", HEX_DIGITS, HEX_DIGITS[1:], "😀", " ", "\n"]
    texts = ["".join(rng.choices(fragments, k=25)) for _ in range(300)] + [
        *EDGE_CASE_TEXTS,
        "f" * 500_000,
        f"{HEX_DIGITS} " * 20_000,
    ]
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    rows = collect_sorted_by_id(secret_findings(spark, str(tmp_path)))
    expected = list(map(brute_force, texts))
    assert [row.spans for row in rows] == expected
    assert [row.base_sha256 for row in rows] == [
        hashlib.sha256(spans.encode()).hexdigest() for spans in expected
    ]
    assert [row[1:4] for row in rows] == [
        tuple(spans.count(rule[0]) for rule in REFERENCE_RULES) for spans in expected
    ]


def test_scans_only_new_blobs_and_rule_versions(spark, tmp_path):
    cache_path = tmp_path / "the [ledger]"
    hex_findings = [("hex", 4, 20)]
    history = [
        ("a", 1, f"key {HEX_DIGITS}"),
        ("a", 2, "key removed"),
        ("copy", 2, f"key {HEX_DIGITS}"),
    ]
    assert scan(spark, cache_path, history) == (
        [("a", 1, hex_findings), ("a", 2, []), ("copy", 2, hex_findings)],
        2,
        6,
    )

    history += [
        ("a", 3, f"key {HEX_DIGITS}"),
        ("b", 3, None),
        (None, None, ""),
        (None, None, ""),
    ]
    findings, *scan_counts = scan(spark, cache_path, history)
    assert (
        scan_counts == [1, 3]
        and len(findings) == 7
        and ("a", 3, hex_findings) in findings
    )
    assert scan(spark, cache_path, history) == (findings, 0, 0)

    updated_findings, *scan_counts = scan(
        spark, cache_path, history, [*BASE_RULES[:2], Rule("hex", "[0-9]{10,}")]
    )
    assert scan_counts == [3, 3] and ("copy", 2, [("hex", 4, 14)]) in updated_findings
    assert scan(spark, cache_path, history) == (findings, 0, 0)


def test_detects_known_credential_formats():
    samples = {
        "private_key": "-----BEGIN RSA PRIVATE KEY-----\nbWFkZSB1cA==\n-----END RSA PRIVATE KEY-----",
        "jwt": "eyJtYWRlIjoidXAifQ.eyJtYWRlIjoidXAifQ.bWFkZXVw",
        "url_password": "://made:up@",
        "github_token": "ghp_" + "MadeUp" * 6,
        "slack_token": "xoxb-made-up-token",
        "bearer": "Bearer " + "MadeUp" * 4,
    }
    for kind, sample in samples.items():
        spans_by_kind = {
            rule.kind: spans
            for rule in DEFAULT_RULES
            if (spans := rule.spans(f"see {sample} here"))
        }
        assert spans_by_kind == {kind: [(4, 4 + len(sample))]}
