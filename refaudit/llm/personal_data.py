"""Personal data in texts: exact patterns, and a conditional random field for what they miss.

Patterns find e-mail addresses, IP addresses, payment card numbers and
international phone numbers.  People also write addresses out ("name at host dot
com") and phone numbers without a country code; a linear-chain conditional random
field over word shapes finds those.  It is trained on the driver from a small
table of marked sentences, and decodes all candidate passages of a batch at once
with Viterbi's algorithm in numpy.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from refaudit.llm.common import sliced, text_of

BASE_KINDS = ("email", "ip", "card", "phone")
#: What the random field adds.
LEARNED_KINDS = ("spelled_email", "local_phone")
LABELS = ("O", *(f"{part}-{kind}" for kind in LEARNED_KINDS for part in "BI"))

# Marked sentences, made up for training: [text]{kind} marks a span; {n} stands for a random digit.
SENTENCES = (
    "please call [{n}{n}{n}-{n}{n}{n}-{n}{n}{n}{n}]{local_phone} before noon",
    "reach us at [({n}{n}{n}) {n}{n}{n}-{n}{n}{n}{n}]{local_phone} or come by",
    "my number is [{n}{n}{n} {n}{n}{n} {n}{n}{n}{n}]{local_phone} , thanks",
    "Tel. [0{n}{n} {n}{n}{n}{n} {n}{n}{n}{n}]{local_phone} during the day",
    "fax [0{n}{n}{n}/{n}{n}{n}{n}{n}{n}]{local_phone} for orders",
    "ring [{n}{n}{n}.{n}{n}{n}.{n}{n}{n}{n}]{local_phone} today",
    "the shop answers [{n}{n}{n}-{n}{n}{n}-{n}{n}{n}{n}]{local_phone} until six",
    "[{n}{n}{n}-{n}{n}{n}-{n}{n}{n}{n}]{local_phone} , ask for the owner",
    "leave word under [({n}{n}{n}) {n}{n}{n}-{n}{n}{n}{n}]{local_phone} .",
    "write to [anna.smith at example dot com]{spelled_email} for details",
    "contact [info (at) example (dot) org]{spelled_email} about it",
    "mail [j.doe [at] example [dot] net]{spelled_email} soon",
    "ask [support AT shop DOT example DOT com]{spelled_email} for help",
    "the reply came from [team{n} at example dot org]{spelled_email} yesterday",
    "we met at {n} and left at {n}{n} .",
    "it happened on {n}{n}{n}{n}-{n}{n}-{n}{n} in the north",
    "version {n}.{n}.{n} fixes {n}{n} faults",
    "the total was {n}{n}{n} , {n}{n}{n} more than before",
    "order {n}{n}{n}{n}{n}{n}{n}{n}{n}{n}{n}{n}{n}{n}{n}{n} was sent",
    "numbers {n}{n}{n}{n} {n}{n}{n}{n} and {n}{n} stand in the list",
    "look at the dot on page {n}{n}{n} of the book",
    "between {n}{n}{n}{n} and {n}{n}{n}{n} it grew by {n}{n}.{n} %",
    "the score was {n}-{n} after {n}{n} minutes",
    "chapter {n}{n} , lines {n}{n}{n}-{n}{n}{n} and {n}{n}{n}",
    "a price of {n}{n}.{n}{n} at the dot of noon",
    "write to name@example.com or {n}{n}.{n}{n}.{n}{n}.{n}{n} now",
    "Of. 12 the and {n}{n}{n}{n}{n}{n}{n} thion , erst at it .",
    "id {n}{n}{n}-{n}{n}-{n}{n}{n}{n}{n} of part {n}{n}{n}{n}/{n}{n}",
    "+{n} ({n}{n}{n}) {n}{n}{n}-{n}{n}{n}{n} is the office",
)

_MARK = re.compile(r"\[((?:[^\[\]]|\[[a-z]+\])+)\]\{([a-z_]+)\}")
_WORD = re.compile(r"\S+")
_HINT = re.compile(r"[0-9@]|(?i:\bdot\b)")
_GAP = re.compile(r"\s+")
#: Words on either side of a hint that are looked at with it; an address has fewer before its first "dot".
AROUND = 8
_AHEAD = re.compile(rf"(\S*+)(?:\s++\S++){{0,{AROUND}}}+")
_KNOWN = frozenset(("at", "dot", "tel", "phone", "call", "fax", "mail", "number", "to"))

# --- exact patterns -----------------------------------------------------------

_HOST = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL_CHARS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Matches of local part, @ and dotted host, found from the @ so that long words cost nothing."""
    end = 0
    for m in _HOST.finditer(text):
        start = m.start()
        while start > end and text[start - 1] in _LOCAL_CHARS:
            start -= 1
        if start < m.start():
            end = m.end()
            yield start, end


def luhn(digits: str) -> bool:
    """Whether the last digit is the right check digit."""
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def base_spans(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of the exact patterns, leftmost and without overlap per kind, in the order of BASE_KINDS."""
    found = [("email", *span) for span in _emails(text)] if "@" in text else []
    for m in _IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in m[0].split(".")):
            found.append(("ip", *m.span()))
    for m in _CARD.finditer(text):
        digits = re.sub("[ -]", "", m[0]) if len(m[0]) < 40 else ""
        if 16 <= len(digits) <= 19 and luhn(digits):
            found.append(("card", *m.span()))
    for m in _PHONE.finditer(text) if "+" in text else ():
        if 8 <= sum(c.isdigit() for c in m[0]) <= 15:
            found.append(("phone", *m.span()))
    return found


# --- the conditional random field ---------------------------------------------

@lru_cache(maxsize=100_000)
def shape(word: str) -> str:
    """A word with its letters as a or A and each run of digits as its length, up to five; known words as themselves."""
    plain = word.lower().strip("()[].,:;")
    if plain in _KNOWN:
        return plain
    letters = re.sub(r"[^\W\d_]+", lambda m: "A" if m[0].isupper() else "a", word[:40])
    return re.sub(r"\d+", lambda m: str(min(len(m[0]), 5)), letters)[:24]


def features(words: list[str]) -> np.ndarray:
    """Six hashed features of each word: its shape, those around it, and the pairs with its neighbours."""
    s = ["<", "<", *map(shape, words), ">", ">"]
    rows = [
        (f"0{s[i]}", f"-{s[i - 1]}", f"+{s[i + 1]}", f"={s[i - 1]} {s[i]}", f"_{s[i]} {s[i + 1]}", f"*{s[i + 1]} {s[i + 2]}")
        for i in range(2, len(s) - 2)
    ]
    return np.array([[zlib.crc32(f.encode("utf-8", "replace")) % FEATURES for f in row] for row in rows], np.int64)


#: Slots that features are hashed to.
FEATURES = 1 << 13


def _sentence(template: str, rng: np.random.Generator) -> tuple[list[str], list[int]]:
    """Words and labels of a marked sentence with fresh digits."""
    text = re.sub(r"\{n\}", lambda _: str(rng.integers(10)), template)
    words, labels, at = [], [], 0
    for m in _MARK.finditer(text):
        outside, inside = text[at : m.start()].split(), m[1].split()
        first = LABELS.index(f"B-{m[2]}")
        words += outside + inside
        labels += [0] * len(outside) + [first] + [first + 1] * (len(inside) - 1)
        at = m.end()
    rest = text[at:].split()
    return words + rest, labels + [0] * len(rest)


def _padded(rows: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    size = np.array([len(r) for r in rows])
    out = np.zeros((len(rows), size.max(), rows[0].shape[1]), np.int64)
    for i, r in enumerate(rows):
        out[i, : len(r)] = r
    return out, size


def _logsum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis)) + top.squeeze(axis)


@lru_cache(maxsize=1)
def train(copies: int = 12, rounds: int = 60, rate: float = 0.3, decay: float = 1e-3) -> tuple[np.ndarray, np.ndarray]:
    """(feature weights, transition weights) by gradient ascent on the likelihood of the marked sentences."""
    rng = np.random.default_rng(1)
    table = [_sentence(t, rng) for t in SENTENCES for _ in range(copies)]
    x, size = _padded([features(w) for w, _ in table])
    y = _padded([np.array(l)[:, None] for _, l in table])[0][:, :, 0]
    n, steps, k = len(x), x.shape[1], len(LABELS)
    real = np.arange(steps) < size[:, None]
    weights, moves = np.zeros((FEATURES, k)), np.zeros((k, k))
    scale = [np.full_like(weights, 1e-6), np.full_like(moves, 1e-6)]
    hot = np.eye(k)[y] * real[:, :, None]
    moved = np.einsum("nti,ntj->ij", hot[:, :-1], hot[:, 1:])
    for _ in range(rounds):
        scores = weights[x].sum(2)
        ahead, back = np.zeros((n, steps, k)), np.zeros((n, steps, k))
        ahead[:, 0] = scores[:, 0]
        for t in range(1, steps):
            ahead[:, t] = np.where(real[:, t, None], _logsum(ahead[:, t - 1, :, None] + moves, 1) + scores[:, t], ahead[:, t - 1])
        total = _logsum(ahead[:, -1], 1)
        for t in range(steps - 2, -1, -1):
            after = _logsum(moves + (scores[:, t + 1] + back[:, t + 1])[:, None, :], 2)
            back[:, t] = np.where(real[:, t + 1, None], after, 0)
        chance = np.exp(ahead + back - total[:, None, None]) * real[:, :, None]
        grad = np.zeros_like(weights)
        np.add.at(grad, x, ((hot - chance)[:, :, None, :]) * real[:, :, None, None])
        pair = np.exp(ahead[:, :-1, :, None] + moves + (scores[:, 1:] + back[:, 1:])[:, :, None, :] - total[:, None, None, None])
        steps_grad = moved - (pair * real[:, 1:, None, None]).sum((0, 1))
        for value, g, held in ((weights, grad / n, scale[0]), (moves, steps_grad / n, scale[1])):
            g = g - decay * value
            held += g * g
            value += rate * g / np.sqrt(held)
    return weights, moves


def viterbi(rows: list[np.ndarray], weights: np.ndarray, moves: np.ndarray) -> list[np.ndarray]:
    """Best labels of several word sequences, given by their features, decoded side by side."""
    x, size = _padded(rows)
    scores = weights[x].sum(2)
    best, back = scores[:, 0], np.zeros(scores.shape, np.int8)
    for t in range(1, x.shape[1]):
        step = best[:, :, None] + moves
        going = (t < size)[:, None]
        back[:, t] = np.where(going, step.argmax(1), np.arange(len(LABELS)))
        best = np.where(going, step.max(1) + scores[:, t], best)
    path = np.zeros(x.shape[:2], np.int64)
    path[:, -1] = best.argmax(1)
    for t in range(x.shape[1] - 1, 0, -1):
        path[:, t - 1] = back[np.arange(len(x)), t, path[:, t]]
    return [p[:n] for p, n in zip(path, size)]


def _context_start(text: str, at: int, least: int) -> int:
    """Start of the word AROUND words before the one at `at`, or `least` if that comes first."""
    size = 16 * AROUND
    while True:
        start = max(least, at - size)
        gaps = list(_GAP.finditer(text, start, at))
        if len(gaps) > AROUND:
            return gaps[-AROUND - 1].end()
        if start == least:
            return least
        size *= 4


def passages(text: str, longest: int = 200, overlap: int = 80) -> Iterator[tuple[list[re.Match], range]]:
    """Runs of whole words around every digit, @ and "dot": outside them there is nothing to find.

    A run has at most `longest` words, which bounds the decoder's memory; longer
    passages give several runs that overlap.  With each run comes the range of its
    words at which its spans may start: half the overlap lies before and behind,
    so a span belongs to one run, which holds it whole with its surroundings.
    """
    spans: list[list[int]] = []
    seen = 0
    for m in _HINT.finditer(text):
        if m.start() < seen:
            continue
        ahead = _AHEAD.match(text, m.start())
        seen = ahead.end(1)
        before = spans[-1][1] if spans else 0
        start = before if m.start() < before else _context_start(text, m.start(), before)
        if spans and start == before:
            spans[-1][1] = ahead.end()
        else:
            spans.append([start, ahead.end()])
    for start, end in spans:
        words = list(_WORD.finditer(text, start, end))
        at = 0
        while True:
            last = at + longest >= len(words)
            run = words[at : at + longest]
            yield run, range(overlap // 2 if at else 0, len(run) if last else longest - overlap // 2)
            if last:
                break
            at += longest - overlap


def _learned_spans(words: list[re.Match], labels: np.ndarray, starts: range) -> Iterator[tuple[str, int, int]]:
    """Spans of a labelled run of words that start in `starts` and have the parts their kind needs."""
    at = 0
    while at < len(words):
        kind, end = LABELS[labels[at]][2:], at + 1
        if kind:
            while end < len(words) and LABELS[labels[end]] == f"I-{kind}":
                end += 1
            start, stop = words[at].start(), words[end - 1].end()
            text = words[at].string[start:stop]
            stop -= len(text) - len(text.rstrip(".,:;!?"))
            plain = text.lower()
            whole = 7 <= sum(c.isdigit() for c in text) <= 12 and not any(c.isalpha() for c in text) if kind == "local_phone" else re.search(r"\bat\b.*\bdot\b", plain)
            if whole and at in starts:
                yield kind, start, stop
        at = end


def find_personal_data(docs: DataFrame) -> DataFrame:
    """One row per document with all spans of personal data in its whole text.

    `base` lists the spans of the exact patterns and `learned` those that the
    random field adds where no pattern matched, each as structs of kind, start
    and end in code points (end exclusive).  A null or empty text has none;
    repeated rows each return; an empty table gives no row.
    """
    model = train()
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches):
            base, learned, runs = [], [], []
            for i, text in enumerate(batch.column(1).to_pylist()):
                base.append(base_spans(text))
                learned.append([])
                runs += [(i, *run) for run in passages(text)]
            for start in range(0, len(runs), 2_000):
                part = runs[start : start + 2_000]
                for (i, words, starts), labels in zip(part, viterbi([features([w[0] for w in ws]) for _, ws, _ in part], *model)):
                    if labels.any():
                        taken = base[i] + learned[i][-1:]
                        learned[i] += [s for s in _learned_spans(words, labels, starts) if all(s[2] <= b or s[1] >= e for _, b, e in taken)]
            columns = [pa.array([[dict(zip(("kind", "start", "end"), s)) for s in spans] for spans in c], pa.list_(span)) for c in (base, learned)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=["doc_id", "base", "learned"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_of().alias("text"))
    kind = "array<struct<kind:string,start:bigint,end:bigint>>"
    return rows.mapInArrow(scan, f"doc_id long, base {kind}, learned {kind}")
