"""Secrets in texts: fixed patterns, and credential values that would be costly to guess.

Three patterns find assignments to credential names, access key ids and long hex strings. Wider
credential contexts ("pwd is ...", "Authorization: Bearer ...", a password in a URL) name
values that may be anything from a placeholder to a key. Each such value is priced like a
password cracker would: the cheapest way to build it from listed words, dates, repeats,
keyboard walks and brute force, found by dynamic programming. Costly values are secrets.
"""

from __future__ import annotations

import math
import re
from bisect import bisect, bisect_left

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.texts import map_rows, read_documents, spread_scan, whole_text

ASSIGN = re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")

#: Credential contexts; group 1 is the value.
CONTEXTS = [
    re.compile(r"""\b(?:pass(?:word|wd|phrase|code)?|pwd|secret|token|credentials?|(?:api|access|private|secret)[ _-]?key)["']?[ \t]{0,3}(?:\bis\b|\bwas\b|=>|:=|[:=])[ \t]{0,3}["'`]?([^\s"'`,;<>|]+)""", re.A | re.I),
    re.compile(r"""\b(?:bearer|basic)[ \t]{1,3}([A-Za-z0-9+/_.=~-]+)""", re.A | re.I),
    re.compile(r"""\b[a-z][a-z0-9+.-]{1,15}://[^\s/:@]{1,64}:([^\s/@]+)@""", re.A | re.I),
]
#: A text without any of these has no credential context.
HINTS = ("pass", "pwd", "secret", "token", "credential", "key", "bearer", "basic", "://")

#: Words that open most lists of common passwords, the most frequent first.
COMMON_PASSWORD_WORDS = """password qwerty admin welcome login letmein dragon monkey master secret
shadow sunshine princess football baseball superman batman iloveyou trustno starwars freedom whatever
hello charlie michael jordan jennifer hunter ranger thomas robert daniel jessica ashley michelle summer
winter spring autumn flower cheese computer internet samsung google test guest root user default changeme
example sample dummy placeholder your token key value here none null undefined redacted hidden removed
access account server system database oracle mysql public private pass word love angel lucky money
happy killer soccer hockey tiger purple orange yellow silver golden diamond""".split()
KEY_ROWS = ["1234567890", "qwertyuiop", "asdfghjkl", "zxcvbnm", "abcdefghijklmnopqrstuvwxyz", "qazwsxedcrfvtgbyhnujmikolp"]
LOOK_ALIKES = str.maketrans("4@310$57!", "aaeiosstl")
DATE = re.compile(r"(?:19|20)\d\d(?:[-/._]?[01]?\d(?:[-/._]?[0-3]?\d)?)?|[0-3]?\d[-/._][01]?\d[-/._](?:(?:19|20)\d\d|\d\d)")
REPEAT = re.compile(r"(.{1,8}?)\1+")
LETTERS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
WALKS = {row[i:i + 3] for r in KEY_ROWS for row in (r, r[::-1]) for i in range(len(row) - 2)}
UNLISTED_WORD = 5.0


def brute_force(text: str) -> float:
    """Decimal logarithm of the guesses that trying every character takes."""
    return sum(1.0 if c.isdigit() else 1.415 if c.isascii() and c.isalpha() else 1.52 for c in text)


def guess_cost(value: str, words: dict[str, int] | None = None) -> float:
    """Decimal logarithm of the guesses of the cheapest segmentation of ``value``.

    Segments are listed words (their rank, doubled for capitals and for digits in place of
    letters), other runs of letters in ordinary case (a word from a long list), dates, repeats
    of up to eight characters, keyboard or alphabet walks, and single brute-force characters.
    ``words`` maps words to ranks. The empty value costs 0.
    """
    words = RANKS if words is None else words
    low, n = value.lower(), len(value)
    plain, longest = low.translate(LOOK_ALIKES), max(map(len, words), default=0)
    parts: dict[int, list[tuple[int, float]]] = {}

    def offer(start: int, end: int, cost: float) -> None:
        parts.setdefault(start, []).append((end, cost))

    for i in range(n):
        for j in range(i + 3, min(n, i + longest) + 1):
            rank = words.get(low[i:j]) or 2 * words.get(plain[i:j], 0)
            if rank:
                offer(i, j, math.log10(rank * (1 if value[i:j] == low[i:j] else 2) + 1))
        if m := DATE.match(value, i):
            offer(i, m.end(), 4.6)
        j = i + 3
        while low[j - 3:j] in WALKS:
            offer(i, j, 2.0 + math.log10(j - i))
            j += 1
    for m in REPEAT.finditer(value):
        offer(m.start(), m.end(), brute_force(m[1]) + math.log10((m.end() - m.start()) // len(m[1])))
    for m in LETTERS.finditer(value):
        if m.end() - m.start() >= 4:
            offer(m.start(), m.end(), UNLISTED_WORD)
    best = [0.0] + [math.inf] * n
    for i in range(n):
        for end, cost in [(i + 1, brute_force(value[i])), *parts.get(i, ())]:
            best[end] = min(best[end], best[i] + cost)
    return best[n]


RANKS = {w: k + 1 for k, w in enumerate(COMMON_PASSWORD_WORDS)}


def secrets_in(text: str, least_cost: float = 9.0) -> list[dict]:
    """The secrets of one text as spans in code points, by start, then kind.

    Kinds are ``assign``, ``access`` and ``hex`` for the patterns, and ``guess`` for values of
    credential contexts whose guess cost reaches ``least_cost``, unless other spans cover them whole.
    """
    found = []
    low = text.lower()
    if any(h in low for h in HINTS):
        found += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if len(m[0]) >= 20]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    if any(h in low for h in HINTS):
        taken: list[tuple[int, int]] = []  # spans so far, merged where they overlap
        for a, _, b in sorted(found):
            if taken and a < taken[-1][1]:
                taken[-1] = (taken[-1][0], max(b, taken[-1][1]))
            else:
                taken.append((a, b))
        for pattern in CONTEXTS:
            for m in pattern.finditer(text):
                a, b = m.span(1)
                first, last = bisect(taken, a, key=lambda t: t[1]), bisect_left(taken, b, key=lambda t: t[0])
                over = taken[first:last]
                covered = len(over) == 1 and over[0][0] <= a and b <= over[0][1]
                if not covered and guess_cost(m[1]) >= least_cost:
                    found.append((a, 3, b))
                    taken[first:last] = [(min(a, *(t[0] for t in over)), max(b, *(t[1] for t in over)))] if over else [(a, b)]
    kinds = ("assign", "access", "hex", "guess")
    return [{"kind": kinds[k], "start": a, "end": b} for a, k, b in sorted(found)]


SPANS = "array<struct<kind:string,start:int,end:int>>"


def find_secrets(docs: DataFrame, column: str = "text") -> DataFrame:
    """Add ``secrets``, the spans that :func:`secrets_in` finds in each whole text.

    Null and empty texts have none. A column of ``docs`` named ``secrets`` is replaced.
    """
    plain = docs.select(*[c for c in docs.columns if c.lower() != "secrets"])

    def make():
        def work(rows: list[dict]) -> list[dict]:
            for row in rows:
                row["secrets"] = secrets_in(row[column] or "")
            return rows

        return work

    ddl = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in plain.schema), f"secrets {SPANS}"])
    return map_rows(plain, make, ddl)


def redact_secrets(docs: DataFrame, column: str = "text", mark: str = "[secret]") -> DataFrame:
    """``docs`` with every secret in ``column`` replaced by ``mark``; other rows are unchanged."""
    def make():
        def work(rows: list[dict]) -> list[dict]:
            for row in rows:
                text, at, kept = row[column], 0, []
                for span in secrets_in(text or ""):
                    if span["start"] >= at:
                        kept += [text[at:span["start"]], mark]
                    at = max(at, span["end"])
                if kept:
                    row[column] = "".join(kept) + text[at:]
            return rows

        return work

    return map_rows(docs, make, ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema))


def document_secrets(spark: SparkSession, tables: str) -> DataFrame:
    """Counts, positions and a digest of the secrets in every document."""
    docs = read_documents(spark, tables).select("doc_id", whole_text().alias("text"))
    found = find_secrets(spread_scan(docs))

    def count(kind: str):
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return found.select(
        "doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"), count("hex").alias("n_hex"),
        F.sha2(listed(F.filter("secrets", lambda s: s["kind"] != "guess")).cast("binary"), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"))
