"""Personal data in texts: plain and disguised e-mail addresses, IP addresses, card and phone numbers.

Plain identifiers are found in the text as it stands. For disguised ones the text is rewritten - look-alike
letters, invisible characters, spelled digits, "(at)" and "dot" - while every rewritten stretch keeps its
place in the source. Identifiers found in the rewritten text are then mapped back to source characters.
"""

from __future__ import annotations

import re
from bisect import bisect_right

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
Span = tuple[str, int, int]

LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A match can only begin where a run of digits begins, which keeps long digit runs linear.
IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
DIGIT = re.compile(r"[0-9]")

# Cyrillic and Greek letters that look like Latin ones, and what they look like.
LOOK_ALIKES = str.maketrans(
    "АВЕКМНОРСТХаеорсухіјѕԁԛԝΑΒΕΖΗΙΚΜΝΟΡΤΥΧοαν",
    "ABEKMHOPCTXaeopcyxijsdqwABEZHIKMNOPTYXoav",
)
# Full-width forms stand a fixed distance from their ASCII characters.
LOOK_ALIKES |= {code: code - 0xFEE0 for code in range(0xFF01, 0xFF5F)}
LOOK_ALIKE = re.compile(f"[{''.join(map(chr, LOOK_ALIKES))}]")
INVISIBLE = "­​‌‍⁠﻿"

DIGIT_WORDS = ("zero", "one", "two", "three", "four", "five", "six", "seven", "eight", "nine")
_WORD = f"(?:{'|'.join(DIGIT_WORDS)})"
# White space counts from where it begins only, so that a long run of it is looked at once.
_SPACE = r"(?:(?<!\s)\s*+|(?<=\s))"
_AT = rf"(?:{_SPACE}[\[({{<]\s*+(?:at|arroba|@)\s*+[\])}}>]\s*+)"
_DOT = rf"(?:{_SPACE}[\[({{<]\s*+(?:dot|point|punkt|punto)\s*+[\])}}>]\s*+|(?<!\s)\s++dot\s++)"
# An address may follow the word "at", as in "reach me at jo dot roe@example.com"; then it stands for no sign.
_ADDRESS = rf"[a-z0-9._%+-]++(?:{_DOT}[a-z0-9._%+-]++)*+(?:@|{_AT})"
REWRITES = re.compile(
    rf"(?P<none>[{INVISIBLE}]+)"
    rf"|(?P<at>{_AT}"
    rf"|(?<!\s)\s++at\s++(?!{_ADDRESS})(?=[a-z0-9-]+(?:(?:\.[a-z0-9-]+)*{_DOT})[a-z0-9-]))"
    rf"|(?P<dot>{_DOT}(?=[a-z0-9]))"
    rf"|(?P<digits>\b(?:plus[ -])?{_WORD}(?:[ -]{_WORD})+\b)",
    re.IGNORECASE,
)
# Cheap signs, one of which is in every text that REWRITES can match.
BRACKETED = re.compile(r"[\[({<]\s*(?:at|arroba|@|dot|point|punkt|punto)", re.IGNORECASE)
INVISIBLE_ANY = re.compile(f"[{INVISIBLE}]")
SPELLED = re.compile(rf"\sdot\s|{_WORD}[ -]{_WORD}\b")


def _may_be_disguised(text: str) -> bool:
    return (
        SPELLED.search(text.lower()) is not None
        or BRACKETED.search(text) is not None
        or (not text.isascii() and INVISIBLE_ANY.search(text) is not None)
    )


def _emails(text: str) -> list[Span]:
    found, limit, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > limit and text[start - 1] in LOCAL_PART:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            limit = domain.end()
            found.append(("email", start, limit))
        at = text.find("@", max(at + 1, limit))
    return found


def _is_ip(match: str) -> bool:
    return all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in match.split("."))


def _is_card(match: str) -> bool:
    digits = [int(c) for c in reversed(match) if c.isdigit()]
    doubled = (sum(divmod(2 * d, 10)) for d in digits[1::2])
    return 13 <= len(digits) <= 19 and (sum(digits[::2]) + sum(doubled)) % 10 == 0


def _is_phone(match: str) -> bool:
    return 9 <= sum(map(str.isdigit, match)) <= 15


def plain_spans(text: str) -> list[Span]:
    """(kind, start, end) of identifiers written out plainly, by kind and start."""
    found = _emails(text)
    if DIGIT.search(text):
        found += [("ip", *m.span()) for m in IP.finditer(text) if _is_ip(m[0])]
        found += [("card", *m.span()) for m in CARD.finditer(text) if len(m[0]) < 38 and _is_card(m[0])]
        if "+" in text:
            found += [("phone", *m.span()) for m in PHONE.finditer(text) if _is_phone(m[0])]
    return found


def _replacement(match: re.Match) -> str:
    if match.lastgroup == "digits":
        words = re.split("[ -]", match[0].lower())
        return "".join("+" if w == "plus" else str(DIGIT_WORDS.index(w)) for w in words)
    return {"none": "", "at": "@", "dot": "."}[match.lastgroup]


def rewrite(text: str) -> tuple[str, list[tuple[int, int, int, int]]]:
    """The text without disguises, and (new start, new end, source start, source end) of each change."""
    parts, changes, source, length = [], [], 0, 0
    for match in REWRITES.finditer(text):
        parts += [text[source : match.start()], new := _replacement(match)]
        start = length + match.start() - source
        length, source = start + len(new), match.end()
        changes.append((start, length, *match.span()))
    return "".join([*parts, text[source:]]), changes


def disguised_spans(text: str, plain: list[Span]) -> list[Span]:
    """Identifiers that show, or show whole, only in the rewritten text, as spans of the source text.

    A plain span may be a fragment of one, so only what lies within a plain span of its kind is left out.
    """
    like = text.translate(LOOK_ALIKES) if not text.isascii() and LOOK_ALIKE.search(text) else text
    new, changes = rewrite(like) if _may_be_disguised(like) else (like, [])
    if new == text:
        return []
    new_starts, found = [c[0] for c in changes], []

    def source(position: int, is_end: bool) -> int:
        i = bisect_right(new_starts, position - is_end) - 1
        if i < 0:
            return position
        start, end, old_start, old_end = changes[i]
        if position - is_end < end:
            return old_end if is_end else old_start
        return old_end + position - end

    for kind, start, end in plain_spans(new):
        start, end = source(start, False), source(end, True)
        if not any(k == kind and s <= start and end <= e for k, s, e in plain):
            found.append((kind, start, end))
    return found


def find_spans(text: str | None) -> tuple[list[Span], list[Span]]:
    """Plain and disguised identifiers of one text; null has none."""
    plain = plain_spans(text or "")
    return plain, disguised_spans(text or "", plain)


_SPANS = "array<struct<kind: string, start: int, end: int>>"
_ARROW_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))


def detect(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add `personal`: `plain` and `disguised` spans, in code points with exclusive ends.

    Null and empty texts have no spans. A column named `personal` is replaced.
    """

    @F.arrow_udf(f"plain {_SPANS}, disguised {_SPANS}")
    def spans(texts: pa.Array) -> pa.Array:
        rows = [find_spans(t.as_py()) for t in texts]
        columns = [
            pa.array([[dict(zip(("kind", "start", "end"), s)) for s in row[i]] for row in rows], _ARROW_SPANS)
            for i in (0, 1)
        ]
        return pa.StructArray.from_arrays(columns, ["plain", "disguised"])

    return docs.withColumn("personal", spans(F.col(text_col)))


def redact_text(text: str | None) -> str | None:
    """The text with each identifier replaced by its kind in brackets; overlapping ones become one."""
    plain, disguised = find_spans(text)
    parts, at = [], 0
    for kind, start, end in sorted(plain + disguised, key=lambda s: (s[1], -s[2])):
        if start >= at:
            parts += [text[at:start], f"[{kind.upper()}]"]
        at = max(at, end)
    return "".join([*parts, text[at:]]) if parts else text


def redact(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The documents with personal data in their text replaced by placeholders; null stays null."""

    @F.arrow_udf("string")
    def masked(texts: pa.Array) -> pa.Array:
        return pa.array([redact_text(t.as_py()) for t in texts], pa.string())

    return docs.withColumn(text_col, masked(F.col(text_col)))


def personal_data_report(found: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Per document: plain identifiers by kind, their digest, and all spans as kind:start:end."""

    def listed(spans):
        order = F.create_map(*(F.lit(x) for i, kind in enumerate(KINDS) for x in (kind, i)))
        keyed = F.transform(spans, lambda s: F.struct(order[s["kind"]], s["start"], s["end"], s["kind"].alias("kind")))
        text = F.transform(
            F.array_sort(keyed), lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))
        )
        return F.array_join(text, ",")

    kinds = F.transform("personal.plain", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in KINDS]
    return found.select(
        id_col,
        *counts,
        F.sha2(listed(F.col("personal.plain")).cast("binary"), 256).alias("base_sha256"),
        listed(F.concat("personal.plain", "personal.disguised")).alias("spans"),
    )
