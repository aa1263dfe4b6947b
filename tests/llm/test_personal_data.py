"""Personal data against plain patterns, and identifiers that only their contexts give away.  All of it is made up."""

import hashlib
import random
import re

from shopwire.llm import personal_data

SCHEMA = "doc_id long, text string, row string, tokens string"
FORMS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def valid(kind, text):
    digits = [int(c) for c in text if c in "0123456789"]
    if kind == "ip":
        return all(int(p) <= 255 for p in text.split("."))
    if kind == "phone":
        return 8 <= len(digits) <= 15
    doubled = [sum(divmod(2 * d, 10)) if i % 2 else d for i, d in enumerate(reversed(digits))]
    return kind == "email" or (16 <= len(digits) <= 19 and sum(doubled) % 10 == 0)


def by_form(text):
    return [(k, *m.span()) for k, (kind, form) in enumerate(FORMS.items()) for m in re.finditer(form, text or "") if valid(kind, m.group())]


def test_forms_match_plain_patterns():
    rng = random.Random(5)
    pieces = ["a.b", "@", "x-1", ".com", "..", "+1 (212) 555-0100", "+", "10.0.0.256", "192.168.1.7", "4111 1111 1111 1111", "4111111111111112", "0000000000000000", "1", "-", " ", "é", "\n", ".", "007.1.1.1", "%", "("]
    for _ in range(4000):
        text = "".join(rng.choices(pieces, k=rng.randrange(12)))
        assert personal_data.known_forms(text) == by_form(text), text


def test_long_runs_take_no_time():
    for text in ("a" * 300_000, "1" * 300_000, "1." * 150_000, "@" * 300_000, "a@" * 150_000, "+1" + "(" * 300_000):
        assert list(personal_data._candidates(text, personal_data.known_forms(text))) is not None


def test_contexts_reveal_other_identifiers(spark):
    told = [f"Please phone me on +1 (212) 555-01{i:02d} before noon." for i in range(10, 20)]
    hidden = "Ölaf said: please phone me on 555-0177 before noon."
    clean = "Version 2.0 has 14 parts, and 555-0177 of them are blue."
    texts = [*told, told[0], hidden, clean, None, "", "1"]
    docs = spark.createDataFrame([(i // 2 * 2 if i > 13 else i, t, "x", "y") for i, t in enumerate(texts)], SCHEMA)
    got = personal_data.personal_data_report(docs).collect()
    assert len(got) == len(texts)
    for r, text in zip(sorted(got, key=lambda r: (r["doc_id"], r["spans"])), texts):
        names = list(FORMS)
        base = [f"{names[k]}:{a}:{b}" for k, a, b in by_form(text)]
        assert [r[f"n_{n}"] for n in names] == [sum(x.startswith(n) for x in base) for n in names]
        assert r["base_sha256"] == hashlib.sha256(",".join(base).encode()).hexdigest()
        start = hidden.index("555-0177")
        assert r["spans"] == (f"phone:{start}:{start + 8}" if text == hidden else ",".join(base))


def test_copies_of_a_text_prove_nothing(spark):
    docs = spark.createDataFrame([(i, "call me on +1 (212) 555-0100 now", "", "") for i in range(9)] + [(9, "call me on 17 now", "", "")], SCHEMA)
    assert {r["spans"] for r in personal_data.personal_data_report(docs).collect()} == {"phone:11:28", ""}


def test_no_documents(spark):
    assert personal_data.personal_data_report(spark.createDataFrame([], SCHEMA)).count() == 0
