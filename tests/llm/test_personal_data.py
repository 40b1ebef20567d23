"""Personal data against plain Python; all identifiers are made up for the test."""

from __future__ import annotations

import hashlib
import random
import re
import time

from pyspark.sql import functions as F

from txwait.llm.personal_data import find_personal_data, personal_data_report, without_personal_data

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(d):
    return sum(sum(divmod(int(c) * (1 + i % 2), 10)) for i, c in enumerate(reversed(d))) % 10 == 0


def valid(kind, match):
    digits = re.sub("[^0-9]", "", match)
    return {"email": lambda: True, "ip": lambda: all(int(x) <= 255 for x in match.split(".")),
            "card": lambda: 16 <= len(digits) <= 19 and luhn(digits), "phone": lambda: 8 <= len(digits) <= 15}[kind]()


def brute_force(text):
    return [(k, m.start(), m.end()) for k, p in PATTERNS.items() for m in re.finditer(p, text or "") if valid(k, m[0])]


TEXTS = [
    None, "", "no data", "a@b.c@d.e x@y a.b+c@d-e.f.g. é\U0001f600 é@x.yy a@b.c_d@e.f", "1.2.3.4 256.1.1.1 1.2.3.4.5.6.7.8 0001.2.3.255 12.3.4",
    "4111 1111 1111 1111, 4111-1111-1111-1111 41111111111111112 4111  1111 1111 1111 -4111 1111 1111 1111- 7",
    "+1 (743) 555-3824 +12 +1234567 +12345678. +1234567890123456 ++49 30 1234567-", "1 2 3 4 " * 9000, "9" * 30_000, "x" * 60_000 + "@", "@" * 500,
    "+" + "1 " * 5000, "1." * 5000, "call +1 743 555 3824 or mail me@example.org from 10.0.0.1",
]


def as_tuples(spans):
    return [tuple(s) for s in spans]


def test_identifiers_equal_plain_python(spark):
    rng = random.Random(2)
    texts = TEXTS + ["".join(rng.choices("12 4.-+@a(", k=rng.randint(1, 60))) for _ in range(1500)]
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in enumerate(texts)], "doc_id long, text string, start int, term string").repartition(4)
    rows = find_personal_data(docs).collect()
    assert len(rows) == len(texts) and rows[0].term == "x"
    for r in rows:
        assert as_tuples(r.personal_spans) == brute_force(texts[r.doc_id])


def test_report_of_a_whole_table(spark, data_root):
    folder = str(data_root / "sf0.01")
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    rows = personal_data_report(spark, folder).collect()
    assert len(rows) == len(texts)
    for r in rows:
        base = brute_force(texts[r.doc_id])
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [sum(k == x for k, _, _ in base) for x in PATTERNS]
        listed = ",".join(f"{k}:{a}:{b}" for k, a, b in base)
        assert r.base_sha256 == hashlib.sha256(listed.encode()).hexdigest()
        assert r.spans.startswith(listed)


def test_terms_that_give_an_identifier_away(spark):
    """A made-up name always stands beside one address; common words stand there too, but everywhere else as well."""
    rng = random.Random(4)
    common = [f"{a}{b}" for a in ("lo", "mi", "ta", "ne") for b in ("rem", "dus", "kel", "von")]
    words = lambda n: " ".join(rng.choices(common, k=n))
    rows = [(i, f"{words(5)} Zebulon {words(2)} z.q@example.org {words(8)}. {words(1)} zebulon! {words(5)}") for i in range(12)]
    rows += [(100 + i, f"{words(20)} other{i}@example.org {words(20)}") for i in range(50)]
    copied = f"{words(6)} copied sentence about quokkas q@example.org {words(6)}"
    rows += [(200 + i, copied) for i in range(30)]
    rows += [(300 + i, words(40)) for i in range(300)] + [(999, "zebulon without the address")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    texts = dict(rows)
    found = {r.doc_id: [texts[r.doc_id][s.start:s.end] for s in r.personal_spans if s.kind == "term"] for r in find_personal_data(docs).collect()}
    assert all(found[i] == ["Zebulon", "zebulon"] for i in range(12))
    assert not any(found[i] for i in found if i >= 12)
    clean = {r.doc_id: r.text for r in without_personal_data(docs).collect()}
    assert all("ebulon" not in clean[i] and "[email]" in clean[i] for i in range(12))
    assert clean[999] == texts[999]


def test_names_in_fixed_bylines_and_far_headings_are_found(spark):
    """Made-up people: one in a byline of fixed words, one named only in the heading, one whose address begins the text's second word."""
    rng = random.Random(5)
    common = [f"{a}{b}" for a in ("lo", "mi", "ta", "ne") for b in ("rem", "dus", "kel", "von")]
    words = lambda n: " ".join(rng.choices(common, k=n))
    rows = [(i, f"{words(30)} Jane Doe jane@x.example {words(30)}") for i in range(8)]
    rows += [(100 + i, f"Ng Quill\n{words(80)}\nn.q@y.example") for i in range(8)]
    rows += [(200 + i, f"Zora: zora@z.example {words(30)}") for i in range(8)]
    rows += [(300 + i, words(40)) for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    clean = {r.doc_id: r.text for r in without_personal_data(docs).collect()}
    for i in range(8):
        assert not re.search("jane|doe", clean[i], re.I) and "[email]" in clean[i]
        assert clean[100 + i].startswith(" \n") and clean[100 + i].endswith("\n[email]")
        assert clean[200 + i].startswith(": [email] ")
    assert all(clean[i] == text for i, text in rows if i >= 300)


def test_signed_articles_keep_what_they_are_about(spark):
    """Made-up articles of one author on one subject: the author's name goes, the subject stays."""
    rng = random.Random(6)
    common = [f"{a}{b}" for a in ("lo", "mi", "ta", "ne") for b in ("rem", "dus", "kel", "von")]
    words = lambda n: " ".join(rng.choices(common, k=n))
    openings = ["Photosynthesis in Chloroplasts\n", "Photosynthesis begins. ", "On photosynthesis. ", "", "Photosynthesis and more: ", ""]
    rows = [(i, f"{start}{words(20)} photosynthesis in chloroplasts {words(30)} of chloroplasts {words(20)}\nIda Quist, i.q@x.example")
            for i, start in enumerate(openings)]
    rows += [(100 + i, words(40)) for i in range(1500)]
    clean = {r.doc_id: r.text for r in without_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    for i, text in rows:
        assert clean[i] == text.replace("Ida Quist, i.q@x.example", " , [email]")


def test_identifiers_of_the_same_texts_are_told_by_the_same_names(spark):
    """A made-up directory in several orders: every entry's name is found, though all entries are counted as one."""
    rng = random.Random(7)
    entries = [f"Name{chr(97 + i)} n{i}@x.example" for i in range(20)]
    rows = [(i, "\n".join(rng.sample(entries, 20))) for i in range(8)] + [(100 + i, f"plain text {i}") for i in range(500)]
    clean = {r.doc_id: r.text for r in without_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert all(clean[i] == "\n".join([" [email]"] * 20) for i in range(8))


def test_very_many_identifiers_in_one_text(spark):
    """40,000 made-up addresses in one text take seconds, as time doesn't grow with their square."""
    text = " ".join(f"é u{i}@x.example" for i in range(40_000))
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    started = time.monotonic()
    assert without_personal_data(docs).first().text == " ".join(["é [email]"] * 40_000)
    assert time.monotonic() - started < 60


def test_replacement_of_overlapping_spans(spark):
    docs = spark.createDataFrame([(1, "a +4111 1111 1111 1111 b me@1.2.3.4 c"), (None, None), (2, "")], "doc_id long, text string")
    got = {r.doc_id: r.text for r in without_personal_data(docs).collect()}
    assert got == {1: "a +[card] b [email] c", None: None, 2: ""}
    assert without_personal_data(docs.filter(F.lit(False))).count() == 0
