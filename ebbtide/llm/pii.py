"""Personal data in whole texts: e-mail and IP addresses, card and telephone numbers, also disguised ones.

Plain identifiers are found first. Then homoglyphs, spelled digits and "at" and "dot" are rewritten, keeping the source
position of each character; what is found only in the rewritten text is mapped back to the source.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
Span = tuple[int, int, int]  # start, number of the kind, end

DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
# Starting only at the first digit of a run changes no match and keeps long runs linear.
ADDRESS = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

# Cyrillic and Greek letters, and the Latin letters they look like.
LOOKALIKES = dict(zip("авеіјкмнорсԛѕтухАВЕІЈКМНОРСЅТУХαικνορτυχΑΒΕΖΗΙΚΜΝΟΡΤΥΧ",
                      "abeijkmhopcqstyxABEIJKMHOPCSTYXaiKvoptuxABEZHIKMNOPTYX", strict=True))
DIGITS = {"zero": "0", "oh": "0", "one": "1", "two": "2", "three": "3", "four": "4", "five": "5", "six": "6",
          "seven": "7", "eight": "8", "nine": "9"}
_DIGIT = "|".join(DIGITS)
_DOT = r"\s{0,3}[(\[{<]\s{0,3}(?:dot|\.)\s{0,3}[)\]}>]\s{0,3}|\s{1,3}dot\s{1,3}"
SPELLED = re.compile(rf"\b(?:{_DIGIT})(?:[\s-]{{1,3}}(?:{_DIGIT}|[0-9]+)\b){{3}}", re.I)
REWRITE = re.compile(rf"(?P<at>\s{{0,3}}[(\[{{<]\s{{0,3}}(?:at|@)\s{{0,3}}[)\]}}>]\s{{0,3}}"
                     rf"|(?<=\w)\s{{1,3}}at\s{{1,3}}(?=[a-z0-9-]{{1,63}}(?:{_DOT})))|(?P<dot>{_DOT})", re.I)
BRACKETED = re.compile(r"[(\[{<]\s{0,3}\.")
NUMBERS = re.compile(rf"(?P<plus>\bplus\s{{1,3}}(?=(?:{_DIGIT}|[0-9]+)\b))|\b(?P<digit>{_DIGIT})\b", re.I)


def _luhn(digits: str) -> bool:
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def find_plain(text: str) -> list[Span]:
    """Identifiers as they stand in a text: leftmost, not overlapping within a kind."""
    found, end = [], 0
    for match in DOMAIN.finditer(text) if "@" in text else ():
        start = at = match.start()
        while start > end and text[start - 1] in LOCAL:
            start -= 1
        if start < at:
            end = match.end()
            found.append((start, 0, end))
    for match in ADDRESS.finditer(text):
        parts = [part.lstrip("0") for part in match[0].split(".")]
        if all(len(part) < 3 or len(part) == 3 and part <= "255" for part in parts):
            found.append((match.start(), 1, match.end()))
    for match in CARD.finditer(text):
        if match.end() - match.start() >= 14:
            digits = match[0].replace(" ", "").replace("-", "")
            if 14 <= len(digits) <= 19 and _luhn(digits):
                found.append((match.start(), 2, match.end()))
    for match in PHONE.finditer(text) if "+" in text else ():
        if 10 <= sum(map(str.isdigit, match[0])) <= 15:
            found.append((match.start(), 3, match.end()))
    return sorted(found)


def _plain_letters(text: str) -> str:
    """The text with look-alikes, full-width and styled characters as plain ones, character by character."""
    def plain(char: str) -> str:
        folded = LOOKALIKES.get(char) or unicodedata.normalize("NFKC", char)
        return folded if len(folded) == 1 and folded.isascii() else char
    table = {ord(char): plain(char) for char in set(text) if ord(char) > 0xFF}
    return text.translate(table) if table else text


class Rewriting:
    """A text being rewritten, with the source start and end of each of its characters."""

    def __init__(self, text: str):
        self.text = text
        self.starts = np.arange(len(text))
        self.ends = self.starts + 1

    def replace(self, pattern: re.Pattern, meaning) -> None:
        """Put meaning(match), one character, in the place of every match."""
        parts, starts, ends, done = [], [], [], 0
        for match in pattern.finditer(self.text):
            start, end = match.span()
            parts += [self.text[done:start], meaning(match)]
            starts += [self.starts[done:start], self.starts[start:start + 1]]
            ends += [self.ends[done:start], self.ends[end - 1:end]]
            done = end
        if done:
            self.text = "".join([*parts, self.text[done:]])
            self.starts = np.concatenate([*starts, self.starts[done:]])
            self.ends = np.concatenate([*ends, self.ends[done:]])


def find_disguised(text: str, plain: list[Span]) -> list[Span]:
    """Identifiers that only the rewritten text shows, at their source positions, apart from plain ones."""
    letters = text if text.isascii() else _plain_letters(text)
    lower = letters.lower()
    possible = "@" in letters or "at" in lower or "dot" in lower or BRACKETED.search(letters)
    dotted = REWRITE.search(letters) if possible else None
    spelled = SPELLED.search(letters)
    if letters == text and not dotted and not spelled:
        return []
    work = Rewriting(letters)
    if dotted:
        work.replace(REWRITE, lambda match: "@" if match["at"] else ".")
    if spelled:
        work.replace(NUMBERS, lambda match: "+" if match["plus"] else DIGITS[match["digit"].lower()])
    taken = [[(start, end) for start, kind, end in plain if kind == number] for number in range(len(KINDS))]
    found = []
    for start, kind, end in find_plain(work.text):
        source = int(work.starts[start]), int(work.ends[end - 1])
        if not any(source[0] < b and a < source[1] for a, b in taken[kind]):
            found.append((source[0], kind, source[1]))
    return found


def written(spans: list[Span]) -> str:
    """Spans as kind:start:end, by start and kind, joined by commas."""
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in sorted(spans))


def find_personal_data(text: str = "text") -> Column:
    """Column of structs with the arrays plain and disguised of (kind, start, end) in code points, end exclusive.

    A null or empty text has none. Spans of different kinds may overlap.
    """
    spans = "array<struct<kind: string, start: int, end: int>>"

    @F.pandas_udf(f"plain {spans}, disguised {spans}")
    def find(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        named = lambda found: [{"kind": KINDS[kind], "start": start, "end": end} for start, kind, end in found]
        for batch in batches:
            rows = []
            for text in batch:
                plain = find_plain(text or "")
                rows.append((named(plain), named(sorted(find_disguised(text, plain)) if text else [])))
            yield pd.DataFrame(rows, columns=["plain", "disguised"])
    return find(F.col(text))
