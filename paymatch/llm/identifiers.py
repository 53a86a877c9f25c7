"""Find and mask e-mail addresses, IP addresses, card and phone numbers.

Plain identifiers are found in the text as it stands. Disguised ones are found
in a normalised copy: look-alike characters, spelled-out digits and written
"at" and "dot" are rewritten, and every character of the copy remembers the
source characters it came from. Spans always refer to the source text, in
characters, with exclusive ends.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, IntegerType, StringType, StructType

from paymatch.llm.storage import read_table

KINDS = ("email", "ip", "card", "phone")
SPANS = ArrayType(StructType().add("kind", StringType()).add("start", IntegerType())
                  .add("end", IntegerType()).add("disguised", BooleanType()))

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# Characters that look like another one, as (look-alikes, what they stand for).
LOOK_ALIKES = [
    ("АВЕКМНОРСТХаеорсухіјѕ", "ABEKMHOPCTXaeopcyxijs"),
    ("ΑΒΕΖΗΙΚΜΝΟΡΤΥΧο", "ABEZHIKMNOPTYXo"),
    ("‐‑‒–—−", "------"),
    ("․。﹒", "..."),
    ("﹫", "@"),
    ("   ", "   "),
]
#: Full-width forms stand for the ASCII characters 0x21 to 0x7E in order.
PLAIN = {0xFF01 + i: 0x21 + i for i in range(94)} | {
    ord(a): ord(b) for like, plain in LOOK_ALIKES for a, b in zip(like, plain)}
DISGUISED = re.compile("[" + "".join(map(chr, PLAIN)) + "]")

DIGIT_WORDS = {"zero": "0", "oh": "0", "one": "1", "two": "2", "three": "3", "four": "4",
               "five": "5", "six": "6", "seven": "7", "eight": "8", "nine": "9"}
_WORD = "(?:" + "|".join(DIGIT_WORDS) + ")"
#: Two or more spelled digits in a row, perhaps after "plus".
SPELLED = re.compile(rf"(?<!\w)(?:plus[ -]+)?{_WORD}(?:[ ,-]+{_WORD})+(?!\w)", re.I)
SPELLED_PART = re.compile(rf"plus|{_WORD}", re.I)
#: A separator in brackets, or a bare "dot" between words. Blanks before it are only
#: read from their first one on, so that a long run of them takes linear time.
WRITTEN_DOT = re.compile(r"(?<!\s)\s*+[\[({<]\s*(?:dot|punkt|punto|point)\s*[\])}>]\s*|(?<=\w)\s+dot\s+(?=\w)", re.I)
BRACKETED_AT = re.compile(r"(?<!\s)\s*+[\[({<]\s*(?:at|arroba|@)\s*[\])}>]\s*", re.I)
#: A bare "at" counts only before a domain whose dots were written out.
BARE_AT = re.compile(r"(?<=[\w.%+-])\s+at\s+(?=[A-Za-z0-9-]+\x00)", re.I)


class Span(NamedTuple):
    kind: str
    start: int
    end: int


def luhn(digits: str) -> bool:
    """Whether the digits pass the check-sum of card numbers."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def emails(text: str) -> Iterator[Span]:
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in LOCAL:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            done = domain.end()
            yield Span("email", start, done)
        at = text.find("@", max(done, at + 1))


def plain_spans(text: str) -> list[Span]:
    """Identifiers written plainly, by kind and then by start."""
    found = list(emails(text))
    found += [Span("ip", *m.span()) for m in IP.finditer(text)
              if all(len(part.lstrip("0")) < 4 and int(part.lstrip("0") or 0) < 256 for part in m[0].split("."))]
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 16:
            digits = m[0].replace(" ", "").replace("-", "")
            if 16 <= len(digits) <= 19 and luhn(digits):
                found.append(Span("card", *m.span()))
    if "+" in text:
        found += [Span("phone", *m.span()) for m in PHONE.finditer(text) if 8 <= sum(c.isdigit() for c in m[0]) <= 15]
    return found


class Tape:
    """A rewritten text whose characters know the source span they came from."""

    def __init__(self, text: str) -> None:
        self.text = text
        self.starts = range(len(text))
        self.ends = range(1, len(text) + 1)
        self.changed = False

    def rewrite(self, pattern: re.Pattern, write: Callable[[re.Match], list[tuple[int, int, str]]]) -> None:
        """Replace each match by the characters that ``write`` gives with their places in the text."""
        out, starts, ends, done = [], [], [], 0
        for match in pattern.finditer(self.text):
            out.append(self.text[done:match.start()])
            starts += self.starts[done:match.start()]
            ends += self.ends[done:match.start()]
            for first, last, character in write(match):
                out.append(character)
                starts.append(self.starts[first])
                ends.append(self.ends[last - 1])
            done = match.end()
        if done:
            self.text, self.changed = "".join(out) + self.text[done:], True
            self.starts, self.ends = [*starts, *self.starts[done:]], [*ends, *self.ends[done:]]


def _digits(match: re.Match) -> list[tuple[int, int, str]]:
    return [(match.start() + m.start(), match.start() + m.end(), DIGIT_WORDS.get(m[0].lower(), "+"))
            for m in SPELLED_PART.finditer(match[0])]


def disguised_spans(text: str, plain: list[Span]) -> list[Span]:
    """Identifiers that only show once disguises are undone, beside the ``plain`` ones.

    Where only part of an identifier was disguised, the rest may pass for a plain
    one; the whole is found here and contains it.
    """
    tape = Tape(text)
    if not text.isascii() and DISGUISED.search(text):
        tape.text, tape.changed = text.translate(PLAIN), True
    tape.rewrite(SPELLED, _digits)
    tape.rewrite(WRITTEN_DOT, lambda m: [(*m.span(), "\x00")])
    tape.rewrite(BRACKETED_AT, lambda m: [(*m.span(), "@")])
    if "\x00" in tape.text:
        tape.rewrite(BARE_AT, lambda m: [(*m.span(), "@")])
        tape.text = tape.text.replace("\x00", ".")
    if not tape.changed:
        return []
    taken: dict[str, list[Span]] = {}
    for span in plain:
        taken.setdefault(span.kind, []).append(span)
    found = [Span(kind, tape.starts[a], tape.ends[b - 1]) for kind, a, b in plain_spans(tape.text)]
    new = lambda s, t: s.end <= t.start or t.end <= s.start or (s.start <= t.start and t.end <= s.end and s != t)
    return [s for s in found if all(new(s, t) for t in taken.get(s.kind, []))]


def masked(text: str, spans: list[Span]) -> str:
    """The text with each identifier replaced by its kind in angle brackets."""
    out, done = [], 0
    for span in sorted(spans, key=lambda s: (s.start, -s.end)):
        if span.start >= done:
            out += [text[done:span.start], f"<{span.kind.upper()}>"]
        done = max(done, span.end)
    return "".join(out) + text[done:]


def all_spans(text: str) -> list[dict]:
    """Every identifier with its kind and place, by kind and then start; ``disguised`` ones were not written plainly."""
    plain = plain_spans(text)
    hidden = disguised_spans(text, plain)
    found = [(KINDS.index(s.kind), s.start, s.end, False) for s in plain] + [(KINDS.index(s.kind), s.start, s.end, True) for s in hidden]
    return [{"kind": KINDS[k], "start": a, "end": b, "disguised": d} for k, a, b, d in sorted(found)]


@F.pandas_udf(SPANS)
def identifiers(texts: pd.Series) -> pd.Series:
    """The identifiers of each whole text; a null or empty text has none."""
    return pd.Series([all_spans(text) if isinstance(text, str) else [] for text in texts])


@F.pandas_udf(StringType())
def without_identifiers(texts: pd.Series) -> pd.Series:
    """Each text with its identifiers masked; a null text stays null."""
    def mask(text: str) -> str:
        plain = plain_spans(text)
        spans = plain + disguised_spans(text, plain)
        return masked(text, spans) if spans else text

    return pd.Series([mask(text) if isinstance(text, str) else None for text in texts], dtype=object)


def identifier_report(spark: SparkSession, root: str) -> DataFrame:
    """Identifiers of every document: counts and digest of the plain ones, and all spans as text."""
    documents = read_table(spark, root, "documents").select("doc_id", "text")
    found = documents.select("doc_id", identifiers("text").alias("found"))
    plain = F.filter("found", lambda s: ~s["disguised"])
    count = lambda kind: F.size(F.filter(plain, lambda s: s["kind"] == kind)).cast("long")
    line = lambda spans: F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))
    return found.select("doc_id", *(count(kind).alias(f"n_{kind}") for kind in KINDS),
                        F.sha2(line(plain), 256).alias("base_sha256"), line(F.col("found")).alias("spans"))
