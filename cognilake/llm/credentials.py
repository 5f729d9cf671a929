"""Find secrets in text: fixed patterns for known forms, and strings that look random by their entropy.

A candidate is a long run of the characters that keys are written in.  For each character class a window
slides over the candidate's stretches of that class; its Shannon entropy is kept up to date by the counts
of the character that enters and the one that leaves.  Windows above the class's threshold join to a span,
unless the candidate is on the allow-list of harmless forms.  Pattern matches always stay.

Defined results for odd input: null and empty texts have no spans; positions count code points.
"""

from __future__ import annotations

import math
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from cognilake.llm.batches import annotate, text_bytes
from cognilake.llm.words import split_words

KINDS = ("assign", "access", "hex", "entropy")
_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A | re.I)
_ACCESS = re.compile("AKIA[A-Z0-9]+")
_HEX = re.compile("[0-9a-f]{16,}")
_NAMES = "(?i)password|passwd|secret|token|api_?key|akia"

#: Characters per window.
WINDOW = 20
_KEY_LETTERS = "A-Za-z0-9+/_=-"
_CANDIDATE = re.compile(f"(?<![{_KEY_LETTERS}])[{_KEY_LETTERS}]{{{WINDOW},}}")
#: Character classes with the entropy in bits that windows of random strings of the class exceed.
CLASSES = [(re.compile(f"[{letters}]{{{WINDOW},}}"), bits) for letters, bits in
           [("0-9a-f", 2.9), ("0-9A-F", 2.9), ("0-9a-z", 3.5), ("0-9A-Z", 3.5), (_KEY_LETTERS, 3.75)]]
#: Letters written like words: in one case, or capitals that open words, with a short acronym at either end.  A long
#: run in one case with five consonant sounds in a row is none; an h is often mute.
_WORD = (f"(?!(?=[A-Z]?[a-z]{{{WINDOW}}}|[A-Z]{{{WINDOW}}})[A-Za-z]*?(?i:(?>sch|[cpst]h|ck|pf|[bcdfgjklmnpqrstvwxz]){{5}}))"
         "(?:[a-z]+|[A-Z]+|(?:[A-Z]{2,5}|[a-z]+)?(?:[A-Z][a-z]{2,})+(?:[A-Z]{2,5})?|[A-Z][a-z])")
_PART = f"(?>(?:{_WORD}|[0-9]{{1,8}})(?![A-Za-z0-9]))"
#: Harmless forms: words and short numbers joined by signs, UUIDs, and fillers.
ALLOWED = (re.compile(f"{_PART}(?:[-_/=+]++{_PART})*+[-_/=+]*"),
           re.compile(r"(?i)[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}"), re.compile(r"(?i).*(?:example|placeholder|x{6}|abcdefgh).*"))

_HEX_BYTE, _KEY_BYTE = np.zeros(256, bool), np.zeros(256, bool)
_HEX_BYTE[[*range(48, 58), *range(97, 103)]] = True
_KEY_BYTE[[*range(48, 58), *range(65, 91), *range(97, 123), *b"+/_=-"]] = True


def pattern_spans(text: str) -> list[tuple[int, int, str]]:
    """``(start, end, kind)`` of assigned secrets, access keys and long hexadecimal strings."""
    spans = [(*m.span(), "assign") for m in _ASSIGN.finditer(text) if len(m[2]) >= 12]
    spans += [(*m.span(), "access") for m in _ACCESS.finditer(text) if len(m[0]) >= 18]
    return in_order(spans + [(*m.span(), "hex") for m in _HEX.finditer(text)])


def in_order(spans: list[tuple[int, int, str]]) -> list[tuple[int, int, str]]:
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[2]), s[1]))


#: A window holds one character more for a moment, while the next one enters.
_TERM = [0.0, *(n * math.log2(n) for n in range(1, WINDOW + 2))]


def random_stretches(text: str, least: float) -> list[tuple[int, int]]:
    """Ranges covered by windows whose entropy is at least ``least`` bits a character."""
    counts, total, found = dict.fromkeys(text, 0), 0.0, []
    for at, entering in enumerate(text):
        counts[entering] += 1
        total += _TERM[counts[entering]] - _TERM[counts[entering] - 1]
        if at >= WINDOW:
            leaving = text[at - WINDOW]
            counts[leaving] -= 1
            total += _TERM[counts[leaving]] - _TERM[counts[leaving] + 1]
        if at >= WINDOW - 1 and math.log2(WINDOW) - total / WINDOW >= least - 1e-9:
            start = at - WINDOW + 1
            if found and start <= found[-1][1]:
                found[-1] = (found[-1][0], at + 1)
            else:
                found.append((start, at + 1))
    return found


def entropy_spans(text: str, allowed: tuple[re.Pattern, ...] = ALLOWED) -> list[tuple[int, int, str]]:
    """Random-looking stretches of the candidates that no allowed form describes; stretches that touch join."""
    spans = []
    for candidate in _CANDIDATE.finditer(text):
        if any(form.fullmatch(candidate[0]) for form in allowed):
            continue
        ranges = sorted((candidate.start() + run.start() + a, candidate.start() + run.start() + b)
                        for letters, bits in CLASSES for run in letters.finditer(candidate[0])
                        for a, b in random_stretches(run[0], bits))
        first = len(spans)
        for start, end in ranges:
            if len(spans) > first and start <= spans[-1][1]:
                spans[-1] = (spans[-1][0], max(end, spans[-1][1]), "entropy")
            else:
                spans.append((start, end, "entropy"))
    return spans


def _worth_reading(texts: pa.Array) -> np.ndarray:
    """Rows with a secret's name, 16 hexadecimal characters in a row, or a candidate."""
    data, offsets = text_bytes(texts)
    named = np.asarray(pc.fill_null(pc.match_substring_regex(texts, _NAMES), False).to_numpy(zero_copy_only=False), bool)
    for inside, least in ((_HEX_BYTE, 16), (_KEY_BYTE, WINDOW)):
        starts, ends, rows = split_words(data, offsets, inside)
        named[rows[ends - starts >= least]] = True
    return np.flatnonzero(named)


def find_secrets(docs: DataFrame, text: str = "text", name: str = "secrets", keep: list[str] | None = None,
                 allowed: tuple[re.Pattern, ...] = ALLOWED) -> DataFrame:
    """Add the struct ``name``: spans found by ``patterns`` and spans ``added`` for their entropy, each in order."""
    span = T.ArrayType(T.StructType([T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType()),
                                     T.StructField("kind", T.StringType())]))

    def search(texts: pa.Array) -> list:
        fixed, added = ([[] for _ in range(len(texts))] for _ in range(2))
        rows = _worth_reading(texts)
        for row, own in zip(rows.tolist(), texts.take(pa.array(rows)).to_pylist()):
            known = pattern_spans(own)
            covered = bytearray(len(own))
            for start, end, _ in known:
                covered[start:end] = b"\1" * (end - start)
            more = [s for s in entropy_spans(own, allowed) if 1 not in covered[s[0]:s[1]]]
            fixed[row], added[row] = ([dict(zip(("start", "end", "kind"), s)) for s in x] for x in (known, more))
        return [fixed, added]

    return annotate(docs, text, lambda: search, T.StructType([T.StructField("patterns", span), T.StructField("added", span)]), name, keep)
