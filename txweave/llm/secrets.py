"""Secrets in texts: known key formats, and credential values that are hard to guess.

Three fixed patterns find assignments such as ``token = ...``, cloud access
keys and long hexadecimal strings. Values that follow the name of a credential
and aren't covered by these are rated by the cheapest way to guess them: dynamic programming
splits a value into common words, dates, repeats, keyboard walks and spans of
brute force, and adds up what each part costs. Cheap values are placeholders or
plain words; the others are reported as well.
"""

from __future__ import annotations

import math
import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txweave.llm.batches import small_batches, texts
from txweave.sources.tables import read_table

KINDS = ("assign", "access", "hex", "guess")
ASSIGN = re.compile(
    r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
ASSIGN_NAMES = ("password", "passwd", "secret", "token", "api")
LEAST_ASSIGNED = 6

# All names of credentials, and the value after them. A value may be the next name, so the search goes on before it.
CREDENTIAL = re.compile(
    r"""(?ai:passphrase|passcode|password|passwd|pass|pwd|secret|token|api_?key|credentials?|auth|access_key|private_key|client_key)"""
    r"""(?=["']?\s*(?::|=>?)\s*["']?([^\s"',;<>|]{6,}))""")
CREDENTIAL_NAMES = ("pass", "pwd", "credential", "auth", "_key", *ASSIGN_NAMES)
# Values that take fewer guesses than ten to this power are no secrets.
LEAST_COST = 9.0
# Words that people use in passwords and placeholders, most used first.
COMMON_WORDS = (
    "password", "admin", "welcome", "login", "user", "test", "secret", "master", "dragon", "monkey", "love", "letmein",
    "football", "baseball", "sunshine", "princess", "shadow", "summer", "winter", "spring", "autumn", "hello", "freedom",
    "computer", "internet", "example", "changeme", "default", "guest", "root", "server", "system", "token", "access",
    "your", "here", "value", "placeholder", "demo", "sample", "company", "office", "home", "account", "money", "happy",
    "flower", "soccer", "hockey", "tiger", "eagle", "cookie", "cheese", "coffee", "orange", "banana", "purple", "silver",
    "golden", "michael", "daniel", "jordan", "thomas", "robert", "jessica", "ashley", "charlie", "jennifer", "this", "the",
)
WORD_COST = {w: math.log10(i + 2) for i, w in enumerate(COMMON_WORDS)}
KEY_ROWS = ("1234567890", "qwertyuiop", "asdfghjkl", "zxcvbnm", "abcdefghijklmnopqrstuvwxyz")
NEXT_KEYS = {a + b for row in KEY_ROWS for a, b in [*zip(row, row[1:]), *zip(row[1:], row)]}
DATE = re.compile(r"(?:19|20)\d\d(?:[-/.]?(?:0[1-9]|1[0-2])(?:[-/.]?(?:0[1-9]|[12]\d|3[01]))?)?"
                  r"|(?:0[1-9]|[12]\d|3[01])[-/.]?(?:0[1-9]|1[0-2])[-/.]?(?:19|20)\d\d")
YEARS = 130
# Letters that often follow each letter in English. A span of such pairs is taken for words of a large dictionary.
FOLLOWERS = {
    "a": "bcdefgiklmnprstuvwxyz", "b": "abeijlorstuy", "c": "acehiklorstuy", "d": "adegilmnorsuvwy",
    "e": "abcdefghilmnopqrstuvwxy", "f": "aefilorstuy", "g": "aeghilnorsuy", "h": "aeilmnorstuy", "i": "abcdefgklmnoprstuvxz",
    "j": "aeou", "k": "aeilnosy", "l": "abcdefgiklmopstuvy", "m": "abeimnopsuy", "n": "acdefghijklmnopqrstuvwxy",
    "o": "abcdefghijklmnoprstuvwxy", "p": "aehilmoprstuy", "q": "u", "r": "abcdefghiklmnoprstuvwy", "s": "abcefhiklmnopqstuwy",
    "t": "aceghilmnorstuwyz", "u": "abcdefgilmnoprstxyz", "v": "aeioy", "w": "adehilnorsy", "x": "acehiptuy",
    "y": "abcdeilmnoprstw", "z": "aeilosuyz",
}
PLAIN_WORD_COST = 5.0
# Longer spans are several words.
LONGEST_WORD = 14
# Guessing how a value is put together costs this for each part.
PART_COST = 0.3


def _character_cost(c: str) -> float:
    size = 10 if c.isdigit() else 26 if c.isalpha() and c.islower() else 52 if c.isalpha() else 33
    return math.log10(size if c.isascii() else 10_000)


def guess_cost(value: str) -> float:
    """Ten to this power guesses find the value; linear in its length."""
    lower, n = value.lower(), len(value)
    if len(lower) != n:
        lower = value
    best = [0.0] + [math.inf] * n
    run = walk = plain = 1  # characters up to here that repeat, follow each other on a keyboard, or read like a word
    dates: dict[int, list[int]] = {}
    for start in range(n):
        if lower[start].isdigit() and (m := DATE.match(lower, start)):
            dates.setdefault(m.end(), []).append(start)
    for end in range(1, n + 1):
        cost = best[end - 1] + _character_cost(value[end - 1])
        if end > 1:
            run = run + 1 if lower[end - 1] == lower[end - 2] else 1
            walk = walk + 1 if lower[end - 2:end] in NEXT_KEYS else 1
            same_word = lower[end - 1] in FOLLOWERS.get(lower[end - 2], "") and (value[end - 2].isupper() or value[end - 1].islower())
            plain = plain + 1 if same_word else 1
        if run >= 3:
            cost = min(cost, best[end - run] + _character_cost(value[end - 1]) + math.log10(run) + PART_COST)
        if walk >= 3:
            cost = min(cost, best[end - walk] + math.log10(len(KEY_ROWS) * 10 * 2) + math.log10(walk) + PART_COST)
        for start in dates.get(end, ()):
            days = 1 if end - start == 4 else 12 if end - start < 8 else 365
            cost = min(cost, best[start] + math.log10(YEARS * days) + PART_COST)
        for length in range(3, min(end, 12) + 1):
            word = lower[end - length:end]
            if word in WORD_COST:
                cased = 0.0 if value[end - length:end].islower() else 0.5
                cost = min(cost, best[end - length] + WORD_COST[word] + cased + PART_COST)
        if plain > 3:
            cost = min(cost, best[end - min(plain, LONGEST_WORD)] + PLAIN_WORD_COST + PART_COST)
        best[end] = cost
    return best[n]


def secret_spans(text: str) -> list[tuple[int, int, int, float | None]]:
    """``start, end, kind, cost`` in code points, by start and then kind; cost only where it was rated."""
    found = [(m.start(), m.end(), 2, None) for m in HEX.finditer(text)]
    if "AKIA" in text:
        found += [(m.start(), m.end(), 1, None) for m in ACCESS.finditer(text)]
    lower = text.lower()
    if any(name in lower for name in ASSIGN_NAMES):
        found += [(m.start(), m.end(), 0, None) for m in ASSIGN.finditer(text) if len(m[2]) >= LEAST_ASSIGNED]
    if any(name in lower for name in CREDENTIAL_NAMES):
        for m in CREDENTIAL.finditer(text):
            start, end = m.span(1)
            if any(a < end and start < b for a, b, *_ in found):
                continue
            if (cost := guess_cost(m[1])) >= LEAST_COST:
                found.append((start, end, 3, cost))
    return sorted(found, key=lambda s: (s[0], s[2]))


def find_secrets(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """``doc_id, secrets`` of every row: an array of ``kind, start, end, cost``, empty where there is none.

    A null text counts as empty; other columns are ignored; repeated rows stay.
    """
    item = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("cost", pa.float64())])

    def run(batches):
        for batch in small_batches(batches):
            rows = [[{"kind": KINDS[k], "start": a, "end": b, "cost": c} for a, b, k, c in secret_spans(t)]
                    for t in texts(batch.column("text"))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(rows, pa.list_(item))], ["doc_id", "secrets"])

    rows = docs.select(F.col(doc_id).cast("bigint").alias("doc_id"), F.col(text).cast("string").alias("text"))
    return rows.mapInArrow(run, "doc_id bigint, secrets array<struct<kind string, start bigint, end bigint, cost double>>")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and places of the secrets in all whole documents, as ``kind:start:end`` lists."""
    found = find_secrets(read_table(spark, tables_dir, "documents"))
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    of_kind = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("bigint")
    return found.select(
        "doc_id", *[of_kind(k).alias(f"n_{k}") for k in KINDS[:3]],
        F.sha2(written(F.filter("secrets", lambda s: s["kind"] != "guess")), 256).alias("base_sha256"),
        written(F.col("secrets")).alias("spans"))
