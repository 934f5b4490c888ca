import random
import re

from dinelake.llm.personal import KINDS, find_personal_data, sanitised, values
from tests.llm.helpers import by_id, documents

#: Invented addresses and numbers.
PARTS = ["a.b+c@mail.example.com", "@", "x@y", "a@b.c_d@e.f", "1.2.3.4", "999.1.1.1", "1.2.3.4.5.6.7.8", "4111 1111 1111 1111", "4111-1111-1111-1112", "378282246310005", "+1 (555) 010-9999", "+49 30 12", "+1", "é", "word", " ", "\n", "-", ".", "0"]
BASE = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(p) <= 255 for p in s.split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda s: luhn(re.sub("[^0-9]", "", s))),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 9 <= len(re.sub("[^0-9]", "", s)) <= 15),
}


def luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return 12 <= len(digits) <= 19 and sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def plain(text):
    return sorted((m.start(), k, m.end()) for k, (p, ok) in enumerate(BASE.values()) for m in re.finditer(p, text) if ok(m[0]))


def test_values_match_plain_patterns():
    rng = random.Random(2)
    texts = ["", *PARTS, *("".join(rng.choice(PARTS) for _ in range(rng.randint(2, 12))) for _ in range(4000))]
    assert all(values(text) == plain(text) for text in texts)
    for long in ("x" * 300_000 + "@", "1" * 300_000, "+1" + " " * 300_000, "1." * 150_000):
        values(long)


def test_telling_words_are_found_in_all_documents(spark):
    rng = random.Random(3)
    other = lambda: " ".join(rng.choice(["common", "usual", "frequent", "words"]) for _ in range(20))
    texts = [f"{other()} goldsmith write to jo@example.org now {other()}" for _ in range(6)]
    texts += [f"{other()} clerk call +1 (555) 010-9999" for _ in range(6)] + [f"the clerk {other()}" for _ in range(90)] + [None, "", "jo@example.org"]
    found = by_id(find_personal_data(documents(spark, texts)))
    assert len(found) == len(texts)
    words = {i: {texts[i - 1][s["start"] : s["end"]] for s in r["found"] if s["kind"] == "term"} for i, r in found.items()}
    assert all("goldsmith" in words[i] and "common" not in words[i] for i in range(1, 7))
    assert not any("clerk" in own for own in words.values())
    assert [s["kind"] for s in found[105]["found"]] == ["email"] and set(KINDS) > {"email"}
    clean = by_id(sanitised(documents(spark, texts)))
    assert "[email]" in clean[1]["clean_text"] and "goldsmith" not in clean[1]["clean_text"] and clean[103]["clean_text"] == ""
    assert sanitised(documents(spark, texts).limit(0)).count() == 0


def test_words_tell_values_that_stand_in_one_document_only(spark):
    """The names and addresses are made up for the test."""
    other = "common usual words " * 20
    texts = [f"ng heads the desk {other} person{i}@clinic.example.org" for i in range(6)]
    texts += [f"{other} later ng said so, and Ng left", *(f"the desk heads {other}" for _ in range(90))]
    found = by_id(find_personal_data(documents(spark, texts)))
    words = {i: [texts[i - 1][s["start"] : s["end"]] for s in r["found"] if s["kind"] == "term"] for i, r in found.items()}
    assert all(words[i] == ["ng"] for i in range(1, 7))  # short, and far from the address
    assert words[7] == ["ng", "Ng"]  # in a document without any address
    assert not any(words[i] for i in range(8, 98))
    clean = by_id(sanitised(documents(spark, texts)))
    assert not re.search(r"\bng\b", " ".join(r["clean_text"] for r in clean.values()), re.IGNORECASE)
