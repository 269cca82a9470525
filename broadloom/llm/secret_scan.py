"""Detect and redact credentials in text.

Aho-Corasick automata prefilter the text for keywords that can start a secret. A detector's regex is evaluated only
at those positions, and tokens that include a checksum are reported only if the checksum is valid.
"""

import base64
import hashlib
import json
import re
import string
import zlib
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from broadloom.llm.text import select_texts

# Alphabets used to encode token checksums.
BASE62 = string.digits + string.ascii_uppercase + string.ascii_lowercase
BASE58 = "123456789ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz"

# Maps lowercase hex digits to "h" and all other bytes to a space, so keyword search also finds unprefixed hex keys.
HEX_SHAPE_TABLE = bytes(
    ord("h" if chr(byte) in "0123456789abcdef" else " ") for byte in range(256)
)

SPANS_TYPE = pa.list_(
    pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
)


def _decode_base_n(digits: str, alphabet: str) -> int:
    return sum(
        alphabet.index(digit) * len(alphabet) ** power
        for power, digit in enumerate(reversed(digits))
    )


def _has_crc32(match: re.Match) -> bool:
    return zlib.crc32(match["body"].encode()) == _decode_base_n(
        match["checksum"], BASE62
    )


def _has_double_sha256(match: re.Match) -> bool:
    raw = _decode_base_n(match[0], BASE58).to_bytes(len(match[0])).lstrip(b"\0")
    return hashlib.sha256(hashlib.sha256(raw[:-4]).digest()).digest()[:4] == raw[-4:]


def _has_jwt_header(match: re.Match) -> bool:
    try:
        return bool(match["rest"]) and "alg" in json.loads(
            base64.urlsafe_b64decode(match["header"] + "==")
        )
    except (ValueError, RecursionError):
        return False


@dataclass(frozen=True)
class Detector:
    """Detection rule for one kind of secret.

    Every match of ``pattern`` must start with one of the ``keywords``, ignoring case. Keywords must be lowercase.
    If ``by_shape`` is set, they are matched against the text translated with ``HEX_SHAPE_TABLE`` instead.
    """

    kind: str
    keywords: tuple[str, ...]
    pattern: str
    is_valid: Callable[[re.Match], bool] = bool
    by_shape: bool = False


BASE_DETECTORS = (
    Detector(
        "assign",
        ("password", "passwd", "secret", "token", "apikey", "api_key"),
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        lambda match: len(match[2]) >= 6,
    ),
    Detector("access", ("akia",), r"AKIA[A-Z0-9]+", lambda match: len(match[0]) >= 20),
    Detector("hex", ("h" * 24,), r"[0-9a-f]+", by_shape=True),
)

# Published token formats.
DETECTORS = (
    *BASE_DETECTORS,
    Detector(
        "github",
        ("ghp_", "gho_", "ghu_", "ghs_", "ghr_"),
        r"\bgh[pousr]_(?P<body>[A-Za-z0-9]{30})(?P<checksum>[A-Za-z0-9]{6})\b",
        _has_crc32,
    ),
    Detector(
        "npm",
        ("npm_",),
        r"\bnpm_(?P<body>[A-Za-z0-9]{30})(?P<checksum>[A-Za-z0-9]{6})\b",
        _has_crc32,
    ),
    Detector(
        "wallet",
        ("5h", "5j", "5k", "xprv"),
        rf"\b(?:5[HJK][{BASE58}]{{49}}|xprv[{BASE58}]{{107}})\b",
        _has_double_sha256,
    ),
    Detector(
        "jwt",
        ("eyj",),
        r"\b(?P<header>eyJ[\w-]+)(?P<rest>\.[\w-]{8,}\.[\w-]{16,})?",
        _has_jwt_header,
    ),
    Detector(
        "slack", ("xoxa-", "xoxb-", "xoxp-"), r"\bxox[abp]-[0-9]{8,}-[A-Za-z0-9-]{16,}"
    ),
    Detector("stripe", ("sk_live_", "rk_live_"), r"\b[sr]k_live_[A-Za-z0-9]{24,}"),
    Detector(
        "private_key",
        ("-----begin ",),
        r"-----BEGIN ([A-Z ]*PRIVATE KEY)-----[A-Za-z0-9+/=\s\\]{32,}+-----END \1-----",
    ),
)


class SecretScanner:
    """Scanner that compiles the detectors once and reuses them for every text in a task."""

    def __init__(self, detectors: Sequence[Detector]):
        self.detectors = detectors
        self.patterns = [
            re.compile(detector.pattern, re.ASCII) for detector in detectors
        ]
        self.automata = {
            detector.by_shape: ahocorasick.Automaton() for detector in detectors
        }
        for detector_idx, detector in enumerate(detectors):
            automaton = self.automata[detector.by_shape]
            for keyword in detector.keywords:
                automaton.add_word(
                    keyword, [*automaton.get(keyword, []), (len(keyword), detector_idx)]
                )
        for automaton in self.automata.values():
            automaton.make_automaton()

    def _hits(self, text: str) -> Iterator[tuple[int, int]]:
        # Encode one byte per code point so offsets in the normalized text match those in the original.
        ascii_bytes = text.encode("ascii", "replace")
        for by_shape, automaton in self.automata.items():
            normalized = (
                ascii_bytes.translate(HEX_SHAPE_TABLE)
                if by_shape
                else ascii_bytes.lower()
            )
            for last_pos, entries in automaton.iter(normalized.decode()):
                for length, detector_idx in entries:
                    yield last_pos + 1 - length, detector_idx

    def spans(self, text: str) -> list[tuple[str, int, int]]:
        """Return each detector's leftmost non-overlapping matches, excluding those that fail validation.

        Results are ordered by start offset, then by detector.
        """
        secret_spans = []
        next_start = [0] * len(self.detectors)
        for start, detector_idx in sorted(self._hits(text)):
            if start >= next_start[detector_idx] and (
                match := self.patterns[detector_idx].match(text, start)
            ):
                next_start[detector_idx] = match.end()
                if self.detectors[detector_idx].is_valid(match):
                    secret_spans.append(
                        (self.detectors[detector_idx].kind, start, match.end())
                    )
        return secret_spans

    def redacted(self, text: str, marker: str) -> str:
        parts, cursor = [], 0
        for _, start, end in self.spans(text):
            if start >= cursor:
                parts += [text[cursor:start], marker]
            cursor = max(cursor, end)
        return "".join([*parts, text[cursor:]])


def _apply_scan_udf(
    scan_fn: Callable,
    arrow_type: pa.DataType,
    schema: str,
    detectors: Sequence[Detector],
) -> Column:
    def scan_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scanner = SecretScanner(detectors)
        for texts in batches:
            yield pa.array(
                (
                    scan_fn(scanner, text.as_py()) if text.is_valid else None
                    for text in texts
                ),
                arrow_type,
            )

    return arrow_udf(scan_batches, schema)("text")


def find_secrets(
    documents: DataFrame, detectors: Sequence[Detector] = DETECTORS
) -> DataFrame:
    """Return ``doc_id`` and secret ``spans`` (``kind``, ``start``, ``end``) for each input row, without a shuffle.

    Offsets are in code points and ``end`` is exclusive. Spans are ordered by start offset, then by detector; spans of
    different kinds may overlap. Texts are never truncated, and null or empty texts produce no spans.
    """
    spans = _apply_scan_udf(
        SecretScanner.spans,
        SPANS_TYPE,
        "array<struct<kind: string, start: int, end: int>>",
        detectors,
    )
    return select_texts(documents).select("doc_id", spans.alias("spans"))


def redact_secrets(
    documents: DataFrame,
    marker: str = "[SECRET]",
    detectors: Sequence[Detector] = DETECTORS,
) -> DataFrame:
    """Replace secrets in ``text`` with ``marker``, using a single marker for overlapping secrets.

    All rows and columns are preserved, and null texts stay null.
    """
    redacted_text = _apply_scan_udf(
        lambda scanner, text: scanner.redacted(text, marker),
        pa.string(),
        "string",
        detectors,
    )
    return documents.withColumn("text", redacted_text)
