"""Finding credentials in text.

Three patterns catch credentials of known form. Beyond them, long strings of
key-like characters are measured: a window slides over the string, and where the
Shannon entropy of its characters is as high as in random text, the string is
reported. The counts behind the entropy change by one character in and one out,
so a window costs the same whatever its length.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_right
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

ASSIGN, ACCESS, HEX, RANDOM = "assign", "access", "hex", "random"
KINDS = (ASSIGN, ACCESS, HEX, RANDOM)

_ASSIGNMENT = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE | re.ASCII,
)
_ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]+")
_HEX_RUN = re.compile(r"[0-9a-f]{16,}")
_KEYWORDS = (b"password", b"passwd", b"secret", b"token", b"apikey", b"api_key")
_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
_DIGIT = re.compile(r"[0-9]")
# What may name the kind of a string right before it, as in "sha1=".
_LABEL = re.compile(r"[A-Za-z0-9]{1,8}[-=_]\Z")


@dataclass(frozen=True)
class CharacterClass:
    """Characters that a kind of key is made of, and how random keys of it look.

    ``mixed`` patterns must all occur in a string for it to be a candidate;
    ``bits`` is the least entropy of ``window`` characters in a row. With ``throughout``,
    the random part itself must match ``mixed``, not only the string: a long word with a
    number behind it is no key.
    """

    name: str
    characters: str
    window: int
    bits: float
    mixed: tuple[str, ...]
    throughout: bool = False


# A random window of 20 base-64 characters has 4.1 bits on average, words have about 3.2.
# A random window of 32 hexadecimal digits has 3.6 bits on average.
# Of random keys of 32 characters in one letter case, 99 in 100 have a window above the limit.
CLASSES = (
    CharacterClass("base64", "A-Za-z0-9+/_=-", 20, 3.8, ("[A-Z]", "[a-z]", "[0-9]")),
    CharacterClass("upper hex", "A-F0-9", 32, 3.2, ("[A-F]", "[0-9]")),
    CharacterClass("upper case", "A-Z0-9", 20, 3.6, ("[A-Z]", "[0-9]"), throughout=True),
    CharacterClass("lower case", "a-z0-9", 20, 3.65, ("[a-z]", "[0-9]"), throughout=True),
)

# Strings that look random and are no secrets: UUIDs, digests with their
# algorithm's name, and the alphabet.
ALLOWED = (
    r"[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}",
    r"(md5|sha1|sha256|sha384|sha512)[-=_]?[A-Za-z0-9+/=]+",
    r".*(ABCDEFGHIJKLM|abcdefghijklm|0123456789).*",
)


def random_windows(text: str, window: int, bits: float) -> list[tuple[int, int]]:
    """The merged spans of ``text`` covered by windows of at least ``bits`` entropy."""
    if len(text) < window:
        return []
    weight = [0.0] + [c * math.log2(c) for c in range(1, window + 1)]
    most = (math.log2(window) - bits) * window + 1e-9
    counts: dict[str, int] = {}
    total = 0.0
    spans: list[tuple[int, int]] = []
    for end, char in enumerate(text, 1):
        n = counts.get(char, 0)
        total += weight[n + 1] - weight[n]
        counts[char] = n + 1
        if end < window:
            continue
        start = end - window
        if total <= most:
            if spans and start <= spans[-1][1]:
                spans[-1] = (spans[-1][0], end)
            else:
                spans.append((start, end))
        n = counts[text[start]]
        total -= weight[n] - weight[n - 1]
        counts[text[start]] = n - 1
    return spans


class Taken:
    """Places of a text that spans cover already, as separate stretches in order."""

    def __init__(self, spans: Sequence[tuple[int, int]]):
        self.starts: list[int] = []
        self.ends: list[int] = []
        for start, end in sorted(spans):
            if self.ends and start <= self.ends[-1]:
                self.ends[-1] = max(end, self.ends[-1])
            else:
                self.starts.append(start)
                self.ends.append(end)

    def take(self, start: int, end: int) -> bool:
        """Cover a stretch if all of it is free."""
        at = bisect_right(self.starts, start)
        if at and self.ends[at - 1] > start or at < len(self.starts) and self.starts[at] < end:
            return False
        self.starts.insert(at, start)
        self.ends.insert(at, end)
        return True


class Scanner:
    """Finds the spans of one text; holds the compiled patterns."""

    def __init__(self, classes: Sequence[CharacterClass], allowed: Sequence[str]):
        self.classes = [
            (re.compile(f"[{c.characters}]{{{c.window},}}"), c, [re.compile(m) for m in c.mixed]) for c in classes
        ]
        self.allowed = re.compile("|".join(f"(?:{a})" for a in allowed)) if allowed else None

    def is_allowed(self, text: str, start: int, end: int) -> bool:
        """Whether the allow-list has the string, alone or with the label before it."""
        if self.allowed is None:
            return False
        label = _LABEL.search(text, max(0, start - 9), start)
        return any(self.allowed.fullmatch(text, s, end) for s in (start, label.start() if label else start))

    def patterns(self, text: str) -> list[tuple[int, int, str]]:
        """Credentials of known form as ``(start, end, kind)``, by start."""
        found = []
        lowered = text.encode().translate(_LOWER)
        if any(word in lowered for word in _KEYWORDS):
            found += [(*m.span(), ASSIGN) for m in _ASSIGNMENT.finditer(text) if len(m[2]) >= 12]
        if "AKIA" in text:
            found += [(*m.span(), ACCESS) for m in _ACCESS_KEY.finditer(text) if len(m[0]) >= 18]
        found += [(*m.span(), HEX) for m in _HEX_RUN.finditer(text)]
        return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))

    def random_strings(self, text: str, known: list[tuple[int, int, str]]) -> list[tuple[int, int, str]]:
        """High-entropy spans outside the ``known`` ones and the allow-list."""
        if not _DIGIT.search(text):
            return []
        taken, found = Taken([(s, e) for s, e, _ in known]), []
        for candidates, kind, mixed in self.classes:
            for match in candidates.finditer(text):
                string = match[0]
                if not all(m.search(string) for m in mixed) or self.is_allowed(text, *match.span()):
                    continue
                for start, end in random_windows(string, kind.window, kind.bits):
                    if kind.throughout and not all(m.search(string, start, end) for m in mixed):
                        continue
                    span = match.start() + start, match.start() + end
                    if taken.take(*span):
                        found.append((*span, RANDOM))
        return found


def find_secrets(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    classes: Sequence[CharacterClass] = CLASSES,
    allowed: Sequence[str] = ALLOWED,
) -> DataFrame:
    """The credentials in each text.

    Returns one row for each row of ``docs``, repeated rows included: ``key``,
    ``spans`` (array of ``kind, start, end`` in code points, end exclusive, by
    start and then kind) and the counts ``n_assign``, ``n_access``, ``n_hex``
    and ``n_random``. A null or empty text has no spans. Other columns are
    neither read nor returned.

    ``allowed`` patterns suppress random strings that they match whole; they
    never suppress credentials of known form.
    """
    source = docs.select(docs[key].alias("key"), docs[text].alias("text"))
    key_type = source.schema["key"].dataType.simpleString()

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = Scanner(classes, allowed)
        span = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
        for batch in batches:
            rows = []
            for value in batch.column("text"):
                value = value.as_py() or ""
                known = scanner.patterns(value)
                spans = sorted(known + scanner.random_strings(value, known), key=lambda s: (s[0], KINDS.index(s[2])))
                rows.append([{"kind": k, "start": s, "end": e} for s, e, k in spans])
            counts = [pa.array([sum(s["kind"] == kind for s in r) for r in rows], pa.int64()) for kind in KINDS]
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), pa.array(rows, span), *counts],
                ["key", "spans", *(f"n_{kind}" for kind in KINDS)],
            )

    counts = ", ".join(f"n_{kind} bigint" for kind in KINDS)
    found = source.mapInArrow(
        scan, f"key {key_type}, spans array<struct<kind: string, start: bigint, end: bigint>>, {counts}"
    )
    return found.withColumnRenamed("key", key)


def joined_spans(spans: str) -> str:
    """SQL for spans written as ``kind:start:end`` with commas between."""
    return f"array_join(transform({spans}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The credentials of each document, with a digest of those of known form."""
    found = find_secrets(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return found.selectExpr(
        "doc_id",
        "n_assign",
        "n_access",
        "n_hex",
        f"sha2({joined_spans(f"filter(spans, s -> s.kind != '{RANDOM}')")}, 256) AS base_sha256",
        f"{joined_spans('spans')} AS spans",
        "n_random",
    )
