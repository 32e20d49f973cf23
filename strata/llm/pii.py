"""Personal data: exact patterns for the plain forms, a conditional random field for the disguised ones.

Four kinds are found: e-mail addresses, IP addresses, payment cards and phone numbers.  Plain forms follow
fixed patterns and checks.  Around every digit, ``@`` and bracketed "at", the text is cut into tokens, and a
linear-chain conditional random field over their word shapes marks further spans, such as phone numbers
without a country code or "name (at) example (dot) com".
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from functools import lru_cache
from importlib.resources import files

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from strata.llm import crf

KINDS = ("email", "ip", "card", "phone")
LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
ADDRESS = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
TOKEN = re.compile(r"[^\W\d_]+|\d+|\S")
HINT = re.compile(r"[0-9@]|[\[(]\s?at\s?[\])]", re.I)
AT_SIGN = re.compile(r"@|[\[(]\s?at\s?[\])]", re.I)
FEWEST_DIGITS = {"ip": 1, "card": 12, "phone": 7}
SPAN = re.compile(r"\[(email|ip|card|phone)\|((?:[^\[\]]|\[[a-z]+\])+)\]")
REACH = 40  # characters of context around a hint
CUES = frozenset("at dot call phone tel telefon fax mobile number mail write contact card visa host server".split())
SPANS = "array<struct<kind:string,start:int,end:int,added:boolean>>"

Span = tuple[str, int, int]


def _luhn(digits: str) -> bool:
    twice = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(twice)) % 10 == 0


def plain_spans(text: str) -> list[Span]:
    """Spans that match the fixed patterns, leftmost and non-overlapping within each kind."""
    found: list[Span] = []
    at, last = text.find("@"), 0
    while at >= 0:
        before = text[last:at]
        start = last + len(before.rstrip(LOCAL_PART))
        match = DOMAIN.match(text, at) if start < at else None
        if match:
            found.append(("email", start, match.end()))
            last = match.end()
        else:
            last = at  # no address crosses an "@" that fails
        at = text.find("@", max(last, at + 1))
    for match in ADDRESS.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in match[0].split(".")):
            found.append(("ip", *match.span()))
    for match in CARD.finditer(text):
        if match.end() - match.start() >= 16:
            digits = match[0].replace(" ", "").replace("-", "")
            if 16 <= len(digits) <= 19 and _luhn(digits):
                found.append(("card", *match.span()))
    if "+" in text:
        for match in PHONE.finditer(text):
            if 8 <= sum(c.isdigit() for c in match[0]) <= 15:
                found.append(("phone", *match.span()))
    return found


def _shape(token: str) -> str:
    if token[0].isdigit():
        return f"9{min(len(token), 12)}"
    if token[0].isalpha():
        return ("A" if token[0].isupper() else "a") + ("A" if token[1:2].isupper() else "a" if len(token) > 1 else "")
    return token


def token_features(tokens: Sequence[str], glued: Sequence[bool]) -> list[list[str]]:
    """Features of each token: word shapes around it, cue words, and whether white space precedes it."""
    shapes = ["<", "<", *map(_shape, tokens), ">", ">"]
    lower = [t.lower() for t in tokens]
    out = []
    for i, word in enumerate(lower):
        names = [f"{d}{shapes[i + 2 + d]}" for d in (-2, -1, 0, 1, 2)]
        names += [f"p{shapes[i + 1]}{shapes[i + 2]}", f"n{shapes[i + 2]}{shapes[i + 3]}", f"g{glued[i]}{shapes[i + 2]}", "1"]
        names += [f"w{d}{lower[i + d]}" for d in (-2, -1, 0, 1) if 0 <= i + d < len(lower) and lower[i + d] in CUES]
        out.append(names)
    return out


def _tokens(text: str, start: int, end: int) -> tuple[list[tuple[int, int]], list[list[str]]]:
    spans = [m.span() for m in TOKEN.finditer(text, start, end)]
    glued = [a > start and not text[a - 1].isspace() for a, _ in spans]
    return spans, token_features([text[a:b] for a, b in spans], glued)


def read_examples(lines: Iterable[str]) -> list[tuple[list[list[str]], list[str]]]:
    """Training sequences from lines with ``[kind|span]`` marks; empty lines and ``#`` comments are skipped."""
    examples = []
    for line in lines:
        if not line.strip() or line.startswith("#"):
            continue
        text, marks, last = "", [], 0
        for match in SPAN.finditer(line):
            text += line[last:match.start()]
            marks.append((match[1], len(text), len(text) + len(match[2])))
            text += match[2]
            last = match.end()
        text += line[last:].rstrip("\n")
        spans, features = _tokens(text, 0, len(text))
        labels = [next((("B-" if a == s else "I-") + kind for kind, s, e in marks if s <= a < e), "O") for a, _ in spans]
        examples.append((features, labels))
    return examples


@lru_cache(maxsize=1)
def default_tagger() -> crf.Chain:
    """The tagger trained on the labelled table that comes with the library."""
    return crf.train(read_examples((files("strata.llm") / "pii_examples.txt").read_text("utf-8").splitlines()))


def _windows(text: str) -> list[tuple[int, int]]:
    """Ranges of text around digits and "at" signs, widened to whole tokens; near ones are merged."""
    out: list[list[int]] = []
    at = 0
    while match := HINT.search(text, at):
        start, end = max(0, match.start() - REACH), min(len(text), match.end() + REACH)
        while start > 0 and text[start - 1].isalnum():
            start -= 1
        while end < len(text) and text[end].isalnum():
            end += 1
        if out and start <= out[-1][1]:
            out[-1][1] = end
        else:
            out.append([start, end])
        at = max(match.end(), end - REACH)
    return [(a, b) for a, b in out]


def _possible(kind: str, found: str) -> bool:
    """Whether a tagged span has what its kind cannot lack, and no letters where its kind has none."""
    if kind == "email":
        return AT_SIGN.search(found) is not None
    return sum(c in "0123456789" for c in found) >= FEWEST_DIGITS[kind] and (kind == "ip" or not any(map(str.isalpha, found)))


def find_spans(chain: crf.Chain, texts: Sequence[str]) -> list[list[tuple[str, int, int, bool]]]:
    """All spans of each text by kind and start; ``True`` marks those that the tagger added.

    A tagged span is added only where it touches no plain span and holds what its kind cannot lack: an "at"
    sign for an address, enough digits for the others, and no letters in a card or phone number.
    """
    plain = [plain_spans(t) for t in texts]
    places = [(i, *_tokens(t, a, b)) for i, t in enumerate(texts) for a, b in _windows(t)]
    added: list[list[Span]] = [[] for _ in texts]
    for (i, spans, _), labels in zip(places, crf.decode(chain, [f for _, _, f in places])):
        open_kind = None
        for (a, b), label in zip(spans, labels):
            if label.startswith("B-"):
                added[i].append((label[2:], a, b))
            elif label.startswith("I-") and open_kind == label[2:]:
                added[i][-1] = (*added[i][-1][:2], b)
            open_kind = None if label == "O" or label.startswith("I-") and open_kind != label[2:] else label[2:]
    out = []
    for text, own, more in zip(texts, plain, added):
        free = [m for m in more if _possible(m[0], text[m[1]:m[2]])
                and not any(m[1] < e and s < m[2] for _, s, e in own)]
        out.append(sorted([(*s, False) for s in own] + [(*s, True) for s in free], key=lambda s: (KINDS.index(s[0]), *s[1:])))
    return out


def personal_data(text: Column, chain: crf.Chain | None = None) -> Column:
    """Column of spans (kind, start, end, added) for a text column, in code points with an exclusive end.

    Spans are ordered by kind (email, ip, card, phone), then start.  NULL and empty texts have none.
    """
    chain = chain or default_tagger()

    @F.pandas_udf(SPANS)
    def spans(texts: pd.Series) -> pd.Series:
        names = ("kind", "start", "end", "added")
        return pd.Series([[dict(zip(names, s)) for s in row] for row in find_spans(chain, texts.fillna("").tolist())])

    return spans(text)


def redact(text: Column, chain: crf.Chain | None = None) -> Column:
    """The text with every personal span replaced by its kind in angle brackets; overlapping spans become one.

    NULL stays NULL, and texts without personal data come back unchanged.
    """
    chain = chain or default_tagger()

    @F.pandas_udf("string")
    def clean(texts: pd.Series) -> pd.Series:
        whole = texts.fillna("").tolist()
        out = []
        for original, text, spans in zip(texts, whole, find_spans(chain, whole)):
            parts, last = [], 0
            for kind, start, end, _ in sorted(spans, key=lambda s: s[1:3]):
                if start >= last:
                    parts += [text[last:start], f"<{kind}>"]
                last = max(last, end)
            out.append("".join([*parts, text[last:]]) if spans else original)
        return pd.Series(out, dtype=object)

    return clean(text)
