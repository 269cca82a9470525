"""All credentials in this module are synthetic test data."""

import base64
import hashlib
import re
import zlib

from hypothesis import given, settings
from hypothesis import strategies as st

from broadloom.llm.secret_scan import (
    BASE58,
    BASE62,
    BASE_DETECTORS,
    DETECTORS,
    SecretScanner,
    find_secrets,
    redact_secrets,
)
from tests.llm.support import EDGE_CASE_TEXTS, collect_sorted, make_documents

TEXT_FRAGMENTS = [
    "PassWord",
    "secret",
    "toKen",
    "api_key",
    "ſecret",
    "=",
    " ",
    ":",
    '"',
    "AKIA",
    "B7" * 4,
    "0a" * 6,
    "é\U0001f9f6",
]


def encode_base_n(number: int, alphabet: str) -> str:
    return (
        encode_base_n(number // len(alphabet), alphabet)
        + alphabet[number % len(alphabet)]
        if number
        else ""
    )


@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join))
@settings(deadline=None, max_examples=500)
def test_prefiltered_scan_matches_plain_regex_search(text):
    assign_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    expected = [
        ("assign", *match.span())
        for match in re.finditer(assign_pattern, text)
        if len(match[2]) >= 6
    ]
    expected += [
        ("access", *match.span())
        for match in re.finditer("AKIA[A-Z0-9]+", text)
        if len(match[0]) >= 20
    ]
    expected += [
        ("hex", *match.span())
        for match in re.finditer("[0-9a-f]+", text)
        if len(match[0]) >= 24
    ]
    assert SecretScanner(BASE_DETECTORS).spans(text) == sorted(
        expected, key=lambda span: span[1]
    )


def test_token_detection_requires_valid_checksum_or_header():
    body = "MadeUpForThisTest".ljust(30, "x")
    payload = b"\x80" + bytes(range(32))
    payload_with_checksum = (
        payload + hashlib.sha256(hashlib.sha256(payload).digest()).digest()[:4]
    )
    tokens = {
        "github": "ghp_"
        + body
        + encode_base_n(zlib.crc32(body.encode()), BASE62).zfill(6),
        "wallet": encode_base_n(int.from_bytes(payload_with_checksum), BASE58),
        "jwt": base64.urlsafe_b64encode(b'{"alg":"HS256"}').decode()
        + ".madeUpBody."
        + "x" * 20,
    }
    scanner = SecretScanner(DETECTORS)
    for kind, token in tokens.items():
        assert scanner.spans(f"é {token}!") == [(kind, 2, 2 + len(token))]
        assert scanner.spans(f"é {token[:5]}Z{token[6:]}!") == []


def test_edge_case_and_long_texts(spark):
    long_text = "é " * 300_000 + "f" * 100_000
    rows = collect_sorted(
        find_secrets(
            make_documents(
                spark, [*EDGE_CASE_TEXTS, long_text, long_text], [0, 1, 2, 3, 4, 5, 5]
            )
        )
    )
    assert [list(map(tuple, row.spans)) for row in rows] == [[]] * 5 + [
        [("hex", 600_000, 700_000)]
    ] * 2
    assert find_secrets(make_documents(spark, [])).collect() == []


def test_redaction_merges_overlapping_spans(spark):
    documents = make_documents(
        spark, [f"a token={'0f' * 16}xyz, b", None, "password: no"]
    )
    redacted_df = redact_secrets(documents)
    assert redacted_df.columns == documents.columns
    assert [row.text for row in collect_sorted(redacted_df)] == [
        "a [SECRET], b",
        None,
        "password: no",
    ]
