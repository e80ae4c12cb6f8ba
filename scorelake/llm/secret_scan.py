"""Secrets in texts: fixed patterns, and a battery of randomness tests for the rest.

Long runs of key characters that no pattern names are tested as well.  Each run is
taken to be in the narrowest encoding that has all its characters (hexadecimal,
base32, letters and digits of one case or both, or base64).  Under the hypothesis that it is ordinary writing, letters are
used unevenly, character classes seldom change and consonants follow vowels; three
tests give the chance that writing looks so even, so mixed and so free of order:

* chi-squared distance of the characters from a uniform alphabet,
* the number of runs of characters of one class (upper case, lower case, digits),
* serial correlation of vowels with the next character.

The three chances are combined, and the Benjamini-Hochberg rule is applied to all
runs of the corpus in classes of like length, since short runs are the most frequent
and tell the least.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorelake.llm.workspace import Workspace

ASSIGN = re.compile(r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{32,}")
NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")
KINDS = ("assign", "access", "hex", "random")
LEAST_ASSIGN, LEAST_ACCESS = 8, 16

CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
# From the narrowest alphabet to the widest.  Hyphens only part the groups of a key in one case.
ENCODINGS = ((re.compile(r"[0-9a-f]+|[0-9A-F]+"), 16), (re.compile(r"[a-z]+|[A-Z]+"), 26),
             (re.compile(r"[a-z2-7]+|[A-Z2-7]+"), 32), (re.compile(r"[a-z0-9]+|[A-Z0-9]+"), 36))
MIXED_ENCODINGS = ((re.compile(r"[A-Za-z]+"), 52), (re.compile(r"[A-Za-z0-9]+"), 62))
# What writing looks like: excess of its letter frequencies over a uniform alphabet (sum of
# squares times alphabet size, less 1), chance that the character class changes, and that a
# vowel's neighbour is a consonant.
WRITING_EXCESS = {16: 1.2, 26: 0.7, 32: 1.1, 36: 1.4, 52: 2.4, 62: 3.1, 64: 3.2}
WRITING_CHANGES = 0.06
WRITING_ALTERNATES = 0.62
UNEVEN = 5  # standard deviations
FALSE_SHARE = 0.001
SCALE = 10  # chances are counted in tenths of powers of ten
LENGTH_CLASSES = (20, 28, 40, 64, 128)


def base_spans(text: str) -> list[tuple[int, int, str]]:
    """(start, kind number, end) of the fixed patterns, in code points."""
    lower, found = text.lower(), []
    if any(name in lower for name in NAMES):
        found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[1]) >= LEAST_ASSIGN]
    found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if m.end() - m.start() >= LEAST_ACCESS]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(found)


def _normal_below(x: float) -> float:
    return 0.5 * math.erfc(-x / math.sqrt(2))


def encoding(run: str) -> tuple[str, int]:
    """The characters of ``run`` that carry its value, and the size of the alphabet they are from."""
    body = run.rstrip("=")
    joined = body.replace("-", "")
    for text, encodings in ((joined, ENCODINGS), (body, MIXED_ENCODINGS)):
        for pattern, size in encodings:
            if pattern.fullmatch(text):
                return text, size
    return body, 64


def chance_of_writing(run: str) -> float:
    """How likely ordinary writing is to look as random as ``run`` (0 to 1)."""
    body, alphabet = encoding(run)
    n = len(body)
    if n < 2:
        return 1.0
    chi = alphabet / n * sum(body.count(c) ** 2 for c in set(body)) - n
    if chi - (alphabet - 1) > UNEVEN * math.sqrt(2 * (alphabet - 1)):
        return 1.0  # far too uneven to be random
    excess = n * WRITING_EXCESS[alphabet]  # a non-central chi-squared variable, nearly normal
    even = _normal_below((chi - (alphabet - 1) - excess) / math.sqrt(2 * (alphabet - 1 + 2 * excess)))
    # a capital before a small letter begins a word, as in camelCase, and counts as small
    kinds = [1 if c.isdigit() else 2 if c.isupper() and not after.islower() else 3 for c, after in zip(body, body[1:] + " ")]
    changes = sum(a != b for a, b in zip(kinds, kinds[1:]))
    mixed = _at_least(changes, n - 1, WRITING_CHANGES)
    vowels = [c in "aeiouyAEIOUY" for c in body]
    pairs = sum(vowels[:-1])
    alternate = sum(a and not b for a, b in zip(vowels, vowels[1:])) if pairs else 0
    orderless = 1.0 if not pairs else _normal_below(
        (alternate + 0.5 - pairs * WRITING_ALTERNATES) / math.sqrt(pairs * WRITING_ALTERNATES * (1 - WRITING_ALTERNATES)))
    # Fisher's sum over three tests: a chi-squared variable with six degrees of freedom
    half = -sum(math.log(max(p, 1e-300)) for p in (even, mixed, orderless))
    return min(1.0, math.exp(-half) * (1 + half + half * half / 2))


def _at_least(k: int, n: int, p: float) -> float:
    """Chance of ``k`` or more successes in ``n`` trials."""
    if k <= n * p:
        return 1.0
    term = math.exp(math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1)
                    + k * math.log(p) + (n - k) * math.log1p(-p))
    total = term
    for i in range(k, n):
        term *= (n - i) / (i + 1) * p / (1 - p)
        total += term
        if term < total * 1e-9:
            break
    return min(1.0, total)


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        base, runs = [], []
        for text in batch["text"]:
            text = text.as_py() or ""
            known = base_spans(text)
            starts, reached = [a for a, _, _ in known], [0, *accumulate((b for _, _, b in known), max)]
            base.append([{"start": a, "kind": k, "end": b} for a, k, b in known])
            runs.append([{"start": m.start(), "end": m.end(), "size_class": sum(len(m[0]) >= x for x in LENGTH_CLASSES),
                          "power": min(3000, int(-SCALE * math.log10(max(chance_of_writing(m[0]), 1e-300))))}
                         for m in CANDIDATE.finditer(text)
                         if reached[bisect_left(starts, m.end())] <= m.start()])
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], pa.array(base, _BASE), pa.array(runs, _RUNS)], ["doc_id", "base", "runs"])


_BASE = pa.list_(pa.struct([("start", pa.int64()), ("kind", pa.int32()), ("end", pa.int64())]))
_RUNS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("size_class", pa.int32()), ("power", pa.int32())]))
SCANNED = ("doc_id bigint, base array<struct<start:bigint,kind:int,end:bigint>>, "
           "runs array<struct<start:bigint,end:bigint,size_class:int,power:int>>")


def false_discovery_limits(counts: list[tuple[int, int, int]], share: float = FALSE_SHARE) -> dict[int, int]:
    """Benjamini-Hochberg for each class, from counted (class, power, runs).

    ``power`` is a chance as tenths of negative powers of ten, rounded towards 1.
    Returns the least power to accept; classes with nothing to accept are missing.
    """
    limits = {}
    for group in {g for g, _, _ in counts}:
        powers = sorted(((p, n) for g, p, n in counts if g == group), reverse=True)
        tests, seen = sum(n for _, n in powers), 0
        for power, n in powers:
            seen += n
            if 10 ** (-power / SCALE) <= share * seen / tests:
                limits[group] = power
    return limits


def find_secrets(docs: DataFrame, false_share: float = FALSE_SHARE) -> DataFrame:
    """Spans of secrets in every whole text (null: empty), one row per input row.

    Returns doc_id and spans, an array of (start, kind, end) in code points, sorted by
    start and then kind: ``assign`` a value given to a name like password or token,
    ``access`` an access key id, ``hex`` a long hexadecimal number, and ``random`` a
    run that the tests find too random for writing, with at most ``false_share``
    expected mistakes among them.
    """
    scanned = Workspace(docs.sparkSession, "secrets").save(docs.select("doc_id", "text").mapInArrow(_scan, SCANNED))
    counts = scanned.select(F.explode("runs").alias("r")).groupBy("r.size_class", "r.power").count().collect()
    limits = false_discovery_limits([tuple(row) for row in counts], false_share)
    # class 0 stands for none, so that the map is never empty
    least = F.create_map(*[F.lit(x) for item in {0: 0, **limits}.items() for x in item])
    random = F.transform(
        F.filter("runs", lambda r: F.coalesce(r["power"] >= F.element_at(least, r["size_class"]), F.lit(False))),
        lambda r: F.struct(r["start"].alias("start"), F.lit(3).alias("kind"), r["end"].alias("end")))
    names = F.array(*map(F.lit, KINDS))
    return scanned.select("doc_id", F.transform(
        F.array_sort(F.concat("base", random)),
        lambda s: F.struct(s["start"].alias("start"), F.element_at(names, s["kind"] + 1).alias("kind"),
                           s["end"].alias("end"))).alias("spans"))


def secret_report(docs: DataFrame) -> DataFrame:
    """Per document, counts of each kind and the spans as text (``kind:start:end``, comma-joined),
    with a SHA-256 of those that the fixed patterns found."""
    spans = find_secrets(docs)
    written = lambda column: F.array_join(F.transform(
        column, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return spans.select("doc_id", *map(count, KINDS[:3]),
                        F.sha2(written(F.filter("spans", lambda s: s["kind"] != "random")), 256).alias("base_sha256"),
                        written("spans").alias("spans"), count("random"))
