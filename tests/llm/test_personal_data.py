"""Plain identifiers against plain patterns, and disguised ones back in the source text.

All addresses and numbers are made up for these tests.
"""

import random
import re
import time

import pytest

from tests.llm.rows import documents
from tillroll.llm import personal_data

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    total = sum(d if i % 2 == 0 else d * 2 - 9 * (d > 4) for i, d in enumerate(reversed(digits)))
    return total % 10 == 0


def brute_force(text):
    found = []
    for kind, pattern in PATTERNS.items():
        for match in re.finditer(pattern, text):
            digits = [int(c) for c in match[0] if c.isdigit()]
            right = {
                "email": True,
                "ip": kind == "ip" and all(int(part) <= 255 for part in match[0].split(".")),
                "card": 13 <= len(digits) <= 19 and luhn(digits),
                "phone": 9 <= len(digits) <= 15,
            }[kind]
            if right:
                found.append((kind, *match.span()))
    return found


def test_plain_spans_equal_the_patterns():
    rng = random.Random(6)
    for alphabet in ("aB1.25+@_- 0(", "0123456789 -+", "a@.b_%1"):
        for _ in range(20_000):
            text = "".join(rng.choice(alphabet) for _ in range(rng.randint(0, 40)))
            assert personal_data.plain_spans(text) == brute_force(text)


@pytest.mark.parametrize("text, kind, span", [
    ("write to jane.roe (at) example (dot) com now", "email", "jane.roe (at) example (dot) com"),
    ("jane at example dot com", "email", "jane at example dot com"),
    ("mail jаne@exаmple.com", "email", "jаne@exаmple.com"),
    ("call plus four nine one five one two three four five six seven now", "phone",
     "plus four nine one five one two three four five six seven"),
    ("host １０.0.0.1 up", "ip", "１０.0.0.1"),
])
def test_disguised_spans_map_back(text, kind, span):
    plain, disguised = personal_data.find_spans(text)
    assert plain == [] and [(k, text[s:e]) for k, s, e in disguised] == [(kind, span)]


@pytest.mark.parametrize("text, kind, fragment", [
    ("jоhn.smith@example.com", "email", "hn.smith@example.com"),
    ("jane@example.cоm", "email", "jane@example.c"),
    ("john dot smith@example.com", "email", "smith@example.com"),
    ("+49 151 2345 six seven eight", "phone", "+49 151 2345"),
])
def test_half_disguised_spans_are_found_whole(text, kind, fragment):
    for before in ("", "reach me at "):
        plain, disguised = personal_data.find_spans(f"{before}{text} today")
        start, at = len(before), len(before) + text.index(fragment)
        assert plain == [(kind, at, at + len(fragment))]
        assert disguised == [(kind, start, start + len(text))]
        assert personal_data.redact_text(f"{before}{text} today") == f"{before}[{kind.upper()}] today"


def test_spans_within_a_plain_one_are_not_repeated():
    text = "one-two@example.com, jane@example.com and x (at) y.z"
    plain, disguised = personal_data.find_spans(text)
    assert [text[s:e] for _, s, e in plain] == ["one-two@example.com", "jane@example.com"]
    assert [text[s:e] for _, s, e in disguised] == ["x (at) y.z"]


@pytest.mark.parametrize("text", ["look at example.com", "the at the dot", "one or two seven", "", None, "1" * 100_000])
def test_clean_texts_stay(text):
    assert personal_data.find_spans(text) == ([], []) and personal_data.redact_text(text) == text


def test_report_and_redaction(spark):
    docs = documents(spark, ["a@b.c, 10.0.0.1 and x (at) y.z", None, ""])
    rows = personal_data.personal_data_report(personal_data.detect(docs)).orderBy("doc_id").collect()
    assert rows[0]["spans"] == "email:0:5,email:20:30,ip:7:15" and rows[0]["n_email"] == 1 and rows[2]["spans"] == ""
    texts = [r["text"] for r in personal_data.redact(docs).orderBy("doc_id").collect()]
    assert texts == ["[EMAIL], [IP] and [EMAIL]", None, ""]


@pytest.mark.parametrize("blank", [" ", "\t", "\n"])
@pytest.mark.parametrize("sign", ["(at)", " dot ", " at ", "[ dot ]", "jo at roe dot com"])
def test_long_runs_of_white_space_take_linear_time(blank, sign):
    # A made-up text padded like some web pages.
    text = f"x{blank * 200_000}{sign}{blank * 200_000}y"
    start = time.process_time()
    personal_data.rewrite(text)
    personal_data.disguised_spans(text, [])
    assert time.process_time() - start < 2
