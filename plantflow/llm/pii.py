"""Personal data in texts: e-mail and IP addresses, card and phone numbers.

Plain patterns with checks (part ranges, digit counts, Luhn sums) find the
certain spans. A semi-Markov conditional random field adds those that the
patterns miss: it scores whole candidate spans by their features and chooses
boundaries and kinds of a region together by dynamic programming over spans of
bounded length. Only spans that keep a kind's rules are candidates: cards need a
valid check digit, and phone numbers without + must not look like dates or
grouped numbers. The field is fitted on regions of up to 200 characters in which
the patterns leave no doubt. Regions with a match that failed its check, or with
other numbers of 7 or more digits, are not used, as these may be personal data.
Phone numbers are also shown to it as written at home, without + and country code.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantflow.llm.common import share_of
from plantflow.llm.flat import small_batches, texts_of

KINDS = ("email", "ip", "card", "phone")
Span = tuple[int, int, str]

_PATTERNS = {
    "ip": re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+)(?:\.[0-9]+)(?:\.[0-9]+)"),
    "card": re.compile(r"[0-9](?:[\x20-]?[0-9])+"),
    "phone": re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"),
}
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_HINT = re.compile(r"[0-9@]")
_WITH_HINT = re.compile(r"[0-9@]\S*(?: \S*[0-9@]\S*)*")
_TOKEN = re.compile(r"\w+|[^\w\s]")
_EDGE = ".,;:!?\"'<>[]{}|*#$%&"
MAX_TOKENS = 16
_LONG_NUMBER = re.compile(r"[0-9](?:[\x20().-]{0,2}[0-9]){6,}")
_LOCAL_PHONE = re.compile(r"\(?[0-9][\x20().0-9-]+[0-9]")
_NOT_A_PHONE = re.compile(r"[0-9]+|[0-9]{1,3}(?:[\x20.][0-9]{3})+|(?:[0-9]{4}([.-])[0-9]{2}\1[0-9]{2}|[0-9]{2}([.-])[0-9]{2}\2[0-9]{4})(?:\x20.*)?")
_COUNTRY_CODE = re.compile(r"\+[0-9]{1,3}\x20")


def luhn(digits: str) -> bool:
    """True if the digits' Luhn sum is divisible by ten."""
    d = [int(c) for c in reversed(digits)]
    return (sum(d[::2]) + sum(x * 2 - 9 * (x > 4) for x in d[1::2])) % 10 == 0


def _holds(kind: str, found: str) -> bool:
    if kind == "ip":
        return all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 and (len(p) <= 3 or not p[:-3].strip("0")) for p in found.split("."))
    digits = re.sub(r"[^0-9]", "", found)
    return 16 <= len(digits) <= 19 and luhn(digits) if kind == "card" else 8 <= len(digits) <= 15


def _possible(kind: str, region: str, a: int, b: int) -> bool:
    """True if a span keeps the rules of its kind, whatever its spelling."""
    span = region[a:b]
    if kind == "email":
        return "@" in span.strip("@")
    if kind == "ip":
        return span.count(".") == 3 and re.fullmatch(r"[0-9.]+", span) is not None and all(span.split(".")) and _holds("ip", span)
    digits = sum(c.isdigit() for c in span)
    if any(c.isalpha() for c in span) or digits < 9:
        return False
    if re.search(r"[0-9][\x20-]?\Z", region[max(0, a - 2) : a]) or re.match(r"[\x20-]?[0-9]", region[b : b + 2]):
        return False  # a piece of a longer number
    if kind == "card":
        return _holds("card", span)
    if span[0] == "+":
        return _holds("phone", span)
    return digits <= 15 and span.count("(") == span.count(")") and bool(_LOCAL_PHONE.fullmatch(span)) and not _NOT_A_PHONE.fullmatch(span)


def at_home(region: str, spans: list[Span]) -> tuple[str, list[Span]] | None:
    """A region whose only span is a phone number, with its country code left out."""
    if len(spans) == 1 and spans[0][2] == "phone" and (code := _COUNTRY_CODE.match(region, spans[0][0])):
        a, b = spans[0][0], spans[0][1] - len(code[0])
        shorter = region[:a] + region[code.end() :]
        if _possible("phone", shorter, a, b):
            return shorter, [(a, b, "phone")]
    return None


def email_spans(text: str) -> Iterator[tuple[int, int]]:
    """Matches of an address pattern, looked for from each @, so that long runs of letters take no extra time."""
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        if start < at and (domain := _DOMAIN.match(text, at + 1)):
            end = domain.end()
            yield start, end
        at = text.find("@", max(end, at + 1))


def certain_spans(text: str) -> tuple[list[Span], list[Span]]:
    """Matches of each kind's pattern, by kind and start, and those that only just failed their kind's check."""
    good, doubtful = [(a, b, "email") for a, b in email_spans(text)], []
    for kind, pattern in _PATTERNS.items():
        if kind == "phone" and "+" not in text:
            continue
        for m in pattern.finditer(text):
            if _holds(kind, m[0]):
                good.append((m.start(), m.end(), kind))
            elif kind == "ip" or sum(c.isdigit() for c in m[0]) >= 12:
                doubtful.append((m.start(), m.end(), kind))
    return good, doubtful


def regions(text: str) -> Iterator[tuple[int, str]]:
    """Start and text of each run of words that have a digit or an @."""
    end = 0
    for m in _WITH_HINT.finditer(text):
        start = m.start()
        while start > end and not text[start - 1].isspace():
            start -= 1
        end = m.end()
        yield start, text[start:end]


def tokens(region: str) -> list[tuple[int, int]]:
    return [m.span() for m in _TOKEN.finditer(region)]


def _features(region: str, a: int, b: int) -> list[str]:
    """What a whole span looks like, and what touches it."""
    span = region[a:b]
    digits = sum(c.isdigit() for c in span)
    shape = re.sub(r"[0-9]+", "9", re.sub(r"[^\W\d_]+", "a", span))
    before, after = region[a - 1 : a], region[b : b + 1]
    joined = "b" * (before != "" and before not in " " + _EDGE) + "a" * (after != "" and after not in " " + _EDGE)
    return [
        f"digits={min(digits, 20)}", f"shape={shape[:24]}", f"marks={''.join(sorted(set(re.sub(r'[0-9a ]', '', shape))))[:8]}",
        f"letters={any(c.isalpha() for c in span)}", f"first={shape[:1]}", f"last={shape[-1:]}", f"joined={joined}",
        f"parts={min(len(re.findall('[0-9]+', span)), 6)}", f"plain={digits == len(span)}&{min(digits, 20)}",
    ]


class SpanField:
    """A semi-Markov field over the spans of a region; tokens outside spans score 0."""

    def __init__(self, weights: dict[tuple[str, str], float] | None = None):
        self.weights = weights or {}

    def _arcs(self, region: str) -> tuple[list[tuple[int, int]], list[tuple[int, int, str, list[str]]]]:
        at = tokens(region)
        arcs = []
        for i in range(len(at)):
            for j in range(i, min(len(at), i + MAX_TOKENS)):
                a, b = at[i][0], at[j][1]
                if not _HINT.search(region, a, b):
                    continue
                kinds = [k for k in KINDS if _possible(k, region, a, b)]
                if kinds:
                    features = _features(region, a, b)
                    arcs += [(i, j + 1, k, features) for k in kinds]
        return at, arcs

    def _score(self, kind: str, features: list[str]) -> float:
        return self.weights.get((kind, ""), 0.0) + sum(self.weights.get((kind, f), 0.0) for f in features)

    def fit(self, regions: list[tuple[str, list[Span]]], passes: int = 8, rate: float = 0.5, decay: float = 1e-4) -> "SpanField":
        """Raise the conditional likelihood of the given spans by stochastic gradient steps."""
        squares: dict[tuple[str, str], float] = {}
        prepared = [(*self._arcs(r), {(a, b, k) for a, b, k in spans}) for r, spans in regions]
        for _ in range(passes):
            for at, arcs, truth in prepared:
                n = len(at)
                score = np.array([self._score(k, f) for _, _, k, f in arcs])
                ahead, back = np.full(n + 1, -np.inf), np.full(n + 1, -np.inf)
                ahead[0] = back[n] = 0.0
                ending, starting = [[] for _ in range(n + 1)], [[] for _ in range(n + 1)]
                for x, (i, j, _, _) in enumerate(arcs):
                    ending[j].append(x)
                    starting[i].append(x)
                for j in range(1, n + 1):
                    ahead[j] = np.logaddexp.reduce([ahead[j - 1], *(ahead[arcs[x][0]] + score[x] for x in ending[j])])
                for i in range(n - 1, -1, -1):
                    back[i] = np.logaddexp.reduce([back[i + 1], *(back[arcs[x][1]] + score[x] for x in starting[i])])
                for x, (i, j, kind, features) in enumerate(arcs):
                    wanted = (at[i][0], at[j - 1][1], kind) in truth
                    error = wanted - np.exp(ahead[i] + score[x] + back[j] - ahead[n])
                    if abs(error) > 1e-3:
                        for f in ("", *features):
                            g = error - decay * self.weights.get((kind, f), 0.0)
                            squares[kind, f] = squares.get((kind, f), 1e-2) + g * g
                            self.weights[kind, f] = self.weights.get((kind, f), 0.0) + rate * g / squares[kind, f] ** 0.5
        return self

    def best(self, region: str) -> list[Span]:
        """The likeliest spans of a region (Viterbi over spans of at most ``MAX_TOKENS`` tokens)."""
        at, arcs = self._arcs(region)
        into: list[list] = [[] for _ in range(len(at) + 1)]
        for i, j, kind, features in arcs:
            if (s := self._score(kind, features)) > 0:
                into[j].append((i, s, kind))
        score, step = [0.0] * (len(at) + 1), [None] * (len(at) + 1)
        for j in range(1, len(at) + 1):
            score[j] = score[j - 1]
            for i, s, kind in into[j]:
                if score[i] + s > score[j]:
                    score[j], step[j] = score[i] + s, (i, kind)
        spans, j = [], len(at)
        while j:
            if step[j]:
                i, kind = step[j]
                spans.append((at[i][0], at[j - 1][1], kind))
                j = i
            else:
                j -= 1
        return spans[::-1]


def find_spans(text: str, field: SpanField) -> tuple[list[Span], list[Span]]:
    """The certain spans of a text, and these with the spans that the field adds beside them."""
    if not _HINT.search(text):
        return [], []
    base, _ = certain_spans(text)
    taken = sorted((a, b) for a, b, _ in base)
    added, i = [], 0
    for start, region in regions(text):
        while i < len(taken) and taken[i][1] <= start:
            i += 1
        near = [t for t in taken[i : i + 1 + len(region)] if t[0] < start + len(region)] if i < len(taken) else []
        for a, b, kind in field.best(region):
            if all(start + b <= x or y <= start + a for x, y in near):
                added.append((start + a, start + b, kind))
    order = {k: n for n, k in enumerate(KINDS)}
    return base, sorted(base + added, key=lambda s: (order[s[2]], s[0]))


def fit_field(docs: DataFrame, key: str = "doc_id", text: str = "text", sample_docs: int = 20_000, sample_regions: int = 1500) -> SpanField:
    """Fit a field on at most ``sample_regions`` regions of about ``sample_docs`` documents."""

    def clear(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for t in texts_of(batch.column(0)):
                for _, region in regions(t):
                    if len(region) <= 200:
                        good, doubtful = certain_spans(region)
                        inside = [g for g in good if not any(o is not g and o[0] <= g[0] and g[1] <= o[1] for o in good)]
                        doubtful += [(*m.span(), "") for m in _LONG_NUMBER.finditer(region)]
                        if all(any(g[0] <= d[0] and d[1] <= g[1] for g in inside) for d in doubtful):
                            found.append((region, inside))
            yield pa.RecordBatch.from_arrays(
                [pa.array([r for r, _ in found], pa.string()), pa.array([[{"a": a, "b": b, "kind": k} for a, b, k in s] for _, s in found], pa.list_(pa.struct([("a", pa.int32()), ("b", pa.int32()), ("kind", pa.string())])))],
                names=["region", "spans"],
            )

    some = docs.where(share_of(F.col(key), min(1.0, sample_docs / max(1, docs.count())))).select(text)
    rows = some.mapInArrow(clear, "region string, spans array<struct<a: int, b: int, kind: string>>").distinct()
    rows = rows.orderBy(F.xxhash64("region"), "region").limit(sample_regions).collect()
    known = [(r.region, [(s.a, s.b, s.kind) for s in r.spans]) for r in rows]
    return SpanField().fit(known + [home for k in known if (home := at_home(*k))])


def personal_data(docs: DataFrame, field: SpanField, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``key``, certain (pattern spans) and spans (all), as arrays of (kind, start, end).

    Offsets count code points, ends are exclusive; spans are ordered by kind
    as in ``KINDS``, then by start. A NULL text counts as empty. Other columns
    are neither read nor returned.
    """
    span = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
    rows = lambda spans: [{"kind": k, "start": a, "end": b} for a, b, k in spans]

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, 1):
            found = [find_spans(t, field) for t in texts_of(batch.column(1))]
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array([rows(f[i]) for f in found], span) for i in (0, 1))], names=[key, "certain", "spans"])

    kind = "array<struct<kind: string, start: int, end: int>>"
    return docs.select(key, text).mapInArrow(find, f"`{key}` {docs.schema[key].dataType.simpleString()}, certain {kind}, spans {kind}")


def mask(text: str, spans: list[Span]) -> str:
    """Replace each span by its kind in brackets; overlapping spans become one."""
    out, end = [], 0
    for a, b, kind in sorted(spans):
        if a >= end:
            out += [text[end:a], f"[{kind.upper()}]"]
        end = max(end, b)
    return "".join(out) + text[end:]


def mask_personal_data(docs: DataFrame, field: SpanField, text: str = "text") -> DataFrame:
    """The same rows and columns with personal data masked in ``text``; NULL stays NULL."""
    at = docs.columns.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, at):
            new = [None if t is None else mask(t, find_spans(t, field)[1]) for t in batch.column(at).to_pylist()]
            yield batch.set_column(at, text, pa.array(new, pa.string()))

    return docs.mapInArrow(run, docs.schema)
