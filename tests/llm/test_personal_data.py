"""Personal data in texts against the patterns as they are written, and disclosing terms against plain counting.

All names, addresses and numbers here are made up.
"""

import math
import random
import re

import pytest

from diaryfuse.llm.personal_data import KINDS, base_spans, find_personal_data, sanitised

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    total = 0
    for place, digit in enumerate(reversed(digits)):
        value = int(digit) * (1 + place % 2)
        total += value - 9 * (value > 9)
    return total % 10 == 0


def expected(text):
    found = []
    for kind, pattern in PATTERNS.items():
        for match in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", match[0])
            if (kind == "email" or kind == "ip" and all(int(p) <= 255 for p in match[0].split("."))
                    or kind == "card" and 12 <= len(digits) <= 19 and luhn(digits) or kind == "phone" and 9 <= len(digits) <= 15):
                found.append((match.start(), KINDS.index(kind), match.end()))
    return sorted(found)


def test_forms():
    draw = random.Random(1)
    pieces = ["a", "b-", ".", "@", "@x.io", "1", "25", "256", "0001", ".7", "+", "+1 (", ") ", "-", " ", "é", "_", "4111 1111 1111 1111", "5500005555555559", "\n"]
    for _ in range(20_000):
        text = "".join(draw.choices(pieces, k=draw.randrange(1, 14)))
        assert base_spans(text) == expected(text), text


def test_long_runs_take_no_longer_for_each_character():
    for text in ("a" * 300_000, "1" * 300_000, "@b.c" * 80_000, "+1" + "(" * 300_000, "1." * 150_000, "a@" * 100_000):
        base_spans(text)


def sentence(draw, n):
    return " ".join("".join(draw.choices("abcdefgh", k=6)) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Jo Quill's address stands near the name in three texts; a fourth has the name alone. Copies have an address too."""
    draw = random.Random(2)
    texts = [f"{sentence(draw, 40)} write to Quillane {how} jo.q@mail.example or 4471 {sentence(draw, 30)}" for how in ("at", "under", "by")]
    texts += [f"{sentence(draw, 20)} Quillane was there {sentence(draw, 20)}", None, "", "no one"]
    copied = f"{sentence(draw, 60)} office@copy.example {sentence(draw, 60)}"
    texts += [copied] * 5 + [copied.replace("office", "Office") + f" {word}" for word in ("one", "two", "three")]
    texts += [f"write to {sentence(draw, 40)} or by {i}@once.example at" for i in range(60)]
    return list(enumerate(texts))


def test_terms_that_disclose_an_address(docs_of, rows):
    found = {r.doc_id: [(r.text[s.start:s.end], KINDS[s.kind]) for s in r.spans] for r in find_personal_data(docs_of(rows), keep_text=True).collect()}
    assert len(found) == len(rows)
    for doc in range(3):
        assert found[doc] == [("Quillane", "term"), ("jo.q@mail.example", "email"), ("4471", "term")]
    assert found[3] == [("Quillane", "term")]
    for doc, text in rows[4:]:
        assert [kind for _, kind in found[doc]] == ["email"] * len(expected(text or ""))


def test_threshold(docs_of, rows):
    share = math.log(len(rows) * 3 / (3 * 4)) / math.log(len(rows) / 3)  # the name is in four texts, near the address in three
    count = lambda limit: sum(s.kind == 4 for s in find_personal_data(docs_of(rows), limit=limit).where("doc_id = 3").first().spans)
    assert (count(share - 0.001), count(share + 0.001)) == (1, 0)


def test_sanitised_text(docs_of, rows):
    found = {r.doc_id: r.text for r in find_personal_data(docs_of(rows), keep_text=True).select("doc_id", sanitised().alias("text")).collect()}
    assert "write to [term] at [email] or 4000 " in found[0]
    assert "Quill" not in "".join(found.values()) and "@" not in "".join(found.values())


def test_odd_rows(docs_of):
    rows = [(None, "a@b.example"), (None, "a@b.example"), (1, "x"), (1, "+49 30 1234567"), (2, None), (3, "word " * 50_000)]
    found = find_personal_data(docs_of(rows).withColumnRenamed("source", "terms")).collect()
    assert sorted((r.doc_id or 0, len(r.spans)) for r in found) == [(0, 1), (0, 1), (1, 0), (1, 1), (2, 0), (3, 0)]
    assert find_personal_data(docs_of([])).count() == 0
