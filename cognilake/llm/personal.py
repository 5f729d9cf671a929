"""Find and mask personal data: e-mail addresses, IP addresses, card and phone numbers.

Fixed patterns find the plain forms.  A character-level tagger, trained on labelled lines that this module
writes, adds forms that the patterns miss, such as national phone numbers or addresses with spaces.  It
reads overlapping windows of the whole text.  Each character has its tag from the window in which it lies most
central, and spans are read from the tags of the whole text, so no window cuts one off.  Pattern matches always
stay.  Every span must hold an at sign or at least four digits, so only windows with either, and those beside
an at sign, need decoding.

Defined results for odd input: null and empty texts have no spans; positions count code points.
"""

from __future__ import annotations

import random
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cognilake.llm.batches import annotate, free_name, share, text_bytes
from cognilake.llm.tagger import Tagger

KINDS = ("email", "ip", "card", "phone")
_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A number that holds a match starts it, so the look-behind only saves repeated tries on long numbers.
_PATTERNS = {"ip": re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]+){3}"), "card": re.compile(r"[0-9](?:[ -]?[0-9])+"),
             "phone": re.compile(r"\+[0-9][ ().0-9-]+[0-9]")}
_DIGITS = re.compile("[0-9]")

#: Characters per window of the training lines.
WINDOW = 64
#: Characters per window that is read, and how far the next one starts from the last.
READ, STRIDE = 256, 128
#: Windows decoded at once.
WINDOWS = 1024


def _luhn(digits: list[str]) -> bool:
    values = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(v // 10 + v % 10 for v in values) % 10 == 0


def holds(kind: str, found: str) -> bool:
    """Whether a candidate has what its kind demands: address parts, digit counts, check digit."""
    digits = _DIGITS.findall(found)
    if kind == "email":
        return "@" in found
    if kind == "ip":
        parts = [p.lstrip("0") for p in re.findall("[0-9]+", found)]
        return len(parts) == 4 and all(len(p) < 4 and int(p or 0) < 256 for p in parts)
    return 14 <= len(digits) <= 19 and _luhn(digits) if kind == "card" else 10 <= len(digits) <= 15


def pattern_spans(text: str) -> list[tuple[int, int, str]]:
    """``(start, end, kind)`` of the plain forms, leftmost and without overlap within a kind."""
    spans, free, at = [], 0, text.find("@")
    while at >= 0:
        start = free + len(text[free:at].rstrip(_LOCAL))
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            spans.append((start, domain.end(), "email"))
        free = domain.end() if domain else at + 1
        at = text.find("@", free)
    for kind, pattern in _PATTERNS.items():
        spans += [(m.start(), m.end(), kind) for m in pattern.finditer(text) if holds(kind, m[0])]
    return in_order(spans)


def in_order(spans: list[tuple[int, int, str]]) -> list[tuple[int, int, str]]:
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[2]), s[1]))


def symbols(text: str) -> np.ndarray:
    """One symbol per character: lower-case ASCII, one for all digits and one for the rest."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    return _SYMBOLS[np.minimum(codes, 128)]


_SYMBOLS = np.arange(129)
_SYMBOLS[65:91] += 32
_SYMBOLS[48:58] = 48


def _line(draw: random.Random) -> tuple[str, list[tuple[int, int, str]]]:
    """A line of invented words with labelled personal data and with numbers that are none."""
    d = lambda n: "".join(draw.choice("0123456789") for _ in range(n))
    word = lambda: "".join(draw.choice("eeaaionnrtshldcumfpgéüñ") for _ in range(draw.randrange(2, 11)))
    latin = lambda: "".join(draw.choice("abcdefghiklmnoprstuvw") for _ in range(draw.randrange(2, 9)))
    hexa = lambda n: "".join(draw.choice("0123456789abcdef") for _ in range(n))
    byte = lambda: str(draw.randrange(256))

    def email():
        name = draw.choice([latin(), f"{latin()}.{latin()}", f"{latin()}.{d(2)}", f"{latin()}_{d(3)}"])
        host = draw.choice([f"{latin()}.com", f"{latin()}{d(1)}.{latin()}.org", f"{latin()}-{latin()}.net"])
        return name + draw.choice(["@", "@", " @ ", "@ ", " @"]) + host

    def card():
        cut = draw.choice(["", " ", "-", "."])
        return cut.join(d(4) for _ in range(4))

    def phone():
        cut = draw.choice(" -.")
        return draw.choice([f"+{d(1)} ({d(3)}) {d(3)}-{d(4)}", f"({d(3)}) {d(3)}-{d(4)}", f"+{d(2)} {d(3)} {d(7)}",
                            f"{d(3)}{cut}{d(3)}{cut}{d(4)}", f"0{d(3)}/{d(7)}", f"00{d(2)} {d(3)} {d(4)} {d(3)}"])

    real = {"email": email, "ip": lambda: draw.choice([".", ".", " . "]).join(byte() for _ in range(4)), "card": card, "phone": phone}
    other = [lambda: hexa(draw.randrange(8, 41)), lambda: f"20{d(2)}-{d(2)}-{d(2)} {d(2)}:{d(2)}:{d(2)}", lambda: d(draw.randrange(1, 13)),
             lambda: f"{d(1)}.{d(1)}.{d(2)}", lambda: f"${d(3)}.{d(2)}", lambda: "AKIA" + hexa(16).upper(), lambda: f"password={hexa(18)}",
             lambda: f"@{latin()}", lambda: f"{d(2)}.{d(2)}.20{d(2)}", lambda: f'token = "{hexa(40)}"', lambda: f"{d(3)}-{d(2)}"]
    text, spans = "", []
    while len(text) < 40 * WINDOW:
        text += " ".join(word() for _ in range(draw.randrange(1, 8))) + draw.choice([" ", " ", " ", ", ", ".\n", ": "])
        if draw.random() < 0.5:
            kind = draw.choice(KINDS)
            made = real[kind]()
            spans.append((len(text), len(text) + len(made), kind))
            text += made
        else:
            text += draw.choice(other)()
        text += draw.choice([" ", " ", ", ", ". ", "\n"])
    return text, spans


def labelled_windows(lines: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Windows of invented lines as symbols, with a tag per character: 0, or 2k + 1 to open kind k, then 2k + 2."""
    draw, windows, labels = random.Random(seed), [], []
    for _ in range(lines):
        text, spans = _line(draw)
        tags = np.zeros(len(text), np.int64)
        for start, end, kind in spans:
            tags[start:end] = 2 * KINDS.index(kind) + 2
            tags[start] -= 1
        codes, first = symbols(text), draw.randrange(WINDOW)
        many = (len(text) - first) // WINDOW
        windows.append(codes[first:first + many * WINDOW].reshape(many, WINDOW))
        labels.append(tags[first:first + many * WINDOW].reshape(many, WINDOW))
    order = np.random.default_rng(seed).permutation(sum(map(len, windows)))
    return np.concatenate(windows)[order], np.concatenate(labels)[order]


@lru_cache(1)
def trained_tagger(lines: int = 400, steps: int = 450) -> Tagger:
    """The tagger fitted to ``lines`` labelled lines; the same on every run."""
    return Tagger(len(_SYMBOLS), 2 * len(KINDS) + 1).train(*labelled_windows(lines, 17), steps=steps)


def tag_spans(texts: list[str], tagger: Tagger) -> list[list[tuple[int, int, str]]]:
    """Spans that the tagger finds in each text, read from the joined tags of its windows."""
    windows, places, joined = [], [], [np.zeros(len(text), np.int8) for text in texts]
    for number, text in enumerate(texts):
        codes = symbols(text)
        count = max(0, -(-(len(codes) - READ) // STRIDE)) + 1
        padded = np.zeros((count - 1) * STRIDE + READ, np.int64)
        padded[:len(codes)] = codes
        view = np.lib.stride_tricks.sliding_window_view(padded, READ)[::STRIDE]
        signs = np.pad((view == 64).any(1), 1)
        worth = np.flatnonzero(signs[:-2] | signs[1:-1] | signs[2:] | ((view == 48).sum(1) > 3))
        windows.append(view[worth])
        near = np.diff(worth, prepend=-2, append=count + 1) == 1
        places += zip([number] * len(worth), (worth * STRIDE).tolist(), near[:-1].tolist(), near[1:].tolist())
    stacked, edge = np.concatenate(windows) if places else np.zeros((0, READ), np.int64), (READ - STRIDE) // 2
    for k in range(0, len(places), WINDOWS):
        for (number, first, before, after), tags in zip(places[k:k + WINDOWS], tagger.decode(stacked[k:k + WINDOWS])):
            # Half of what two windows share comes from each.
            start, end = edge * before, READ - edge * after
            own = joined[number][first + start:first + end]
            own[:] = tags[start:start + len(own)]
    return [_read_tags(text, tags) for text, tags in zip(texts, joined)]


def _read_tags(text: str, tags: np.ndarray) -> list[tuple[int, int, str]]:
    """Spans of a text with a tag per character: an odd tag opens a span, the next even one goes on with it."""
    spans, starts = [], np.flatnonzero(tags % 2 == 1)
    changes = np.append(np.flatnonzero(np.diff(tags)) + 1, len(tags))
    for start in starts.tolist():
        end, inner = start + 1, tags[start] + 1
        if end < len(tags) and tags[end] == inner:
            end = int(changes[np.searchsorted(changes, end, side="right")])
        kind = KINDS[(inner - 1) // 2]
        if holds(kind, text[start:end]):
            spans.append((start, end, kind))
    return spans


def without_overlap(spans: set, fixed: list[tuple[int, int, str]]) -> list[tuple[int, int, str]]:
    """The longest spans that overlap neither each other nor a fixed one."""
    taken, kept = bytearray(max((s[1] for s in [*spans, *fixed]), default=0)), []
    for start, end, _ in fixed:
        taken[start:end] = b"\1" * (end - start)
    for start, end, kind in sorted(spans, key=lambda s: (s[0] - s[1], s)):
        if 1 not in taken[start:end]:
            kept.append((start, end, kind))
            taken[start:end] = b"\1" * (end - start)
    return kept


def find_spans(texts: pa.Array, tagger: Tagger) -> tuple[list, list]:
    """Pattern spans and added spans of each text, reading only texts that hold a digit or an at sign."""
    data, offsets = text_bytes(texts)
    seen = np.concatenate([[0], np.cumsum((data == 64) | ((data >= 48) & (data < 58)))])
    rows = np.flatnonzero(seen[offsets[1:]] > seen[offsets[:-1]])
    fixed, added = ([[] for _ in range(len(texts))] for _ in range(2))
    own = texts.take(pa.array(rows)).to_pylist()
    for row, text, tagged in zip(rows.tolist(), own, tag_spans(own, tagger)):
        fixed[row] = pattern_spans(text)
        added[row] = in_order(without_overlap(set(tagged), fixed[row]))
    return fixed, added


_SPAN = T.ArrayType(T.StructType([T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType()),
                                  T.StructField("kind", T.StringType())]))


def _records(spans: list) -> list:
    return [[dict(zip(("start", "end", "kind"), s)) for s in row] for row in spans]


def find_personal_data(docs: DataFrame, text: str = "text", name: str = "personal", keep: list[str] | None = None) -> DataFrame:
    """Add the struct ``name``: spans found by ``patterns`` and spans ``added`` by the tagger, each in order."""
    tagger = share(docs.sparkSession, trained_tagger())

    def work():
        model = tagger()
        return lambda texts: [_records(spans) for spans in find_spans(texts, model)]

    return annotate(docs, text, work, T.StructType([T.StructField("patterns", _SPAN), T.StructField("added", _SPAN)]), name, keep)


def mask(text: str, spans: list[tuple[int, int, str]]) -> str:
    """The text with each span replaced by its kind in angle brackets; overlapping spans become one."""
    out, at = [], 0
    for start, end, kind in in_order(spans):
        if start >= at:
            out += [text[at:start], f"<{kind.upper()}>"]
        at = max(at, end)
    return "".join([*out, text[at:]])


def mask_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """The documents with personal data in ``text`` masked; a null text stays null, other columns stay as they are."""
    tagger, name = share(docs.sparkSession, trained_tagger()), free_name(docs, "masked")

    def work():
        model = tagger()

        def masked(texts: pa.Array) -> list:
            found = [a + b for a, b in zip(*find_spans(texts, model))]
            rows = [i for i, spans in enumerate(found) if spans]
            if not rows:
                return [texts]
            changed = np.zeros(len(texts), bool)
            changed[rows] = True
            new = [mask(t, found[i]) for i, t in zip(rows, texts.take(pa.array(rows)).to_pylist())]
            return [pa.compute.replace_with_mask(texts, pa.array(changed), pa.array(new, texts.type))]
        return masked

    made = annotate(docs, text, work, T.StructType([T.StructField("text", T.StringType())]), name)
    return made.select(*(F.col(name)["text"].alias(c) if c == text else c for c in docs.columns))
