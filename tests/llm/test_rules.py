"""Quality rules and URL filtering against plain Python."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from txwait.llm.quality_rules import apply_quality_rules, host_failure_rates, judged_documents
from txwait.llm.url_filter import CONTEXT, DEFAULT_RULES, filter_urls, judged_urls, log_ratios


def measure(text):
    w = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    runs = [tuple(w[i:i + 5]) for i in range(len(w) - 4)]
    seen = Counter(runs)
    covered = {j for i, r in enumerate(runs) if seen[r] > 1 for j in range(i, i + 5)}
    joined = "".join(w)
    return (len(w), len(joined), len(re.findall(r"[#*$%&|<>]", joined)), len(lines) - len(set(lines)), len(covered),
            len(w) < 10 or 100 * len(covered) > 20 * len(w))


TEXTS = [None, "", " \n\t", "one two three four five", "a b c d e a b c d e", "same " * 40, "x # | <b> \U0001f600 é\n\nx\nx \nx\n",
         "a b c d e f " + " ".join(f"w{i}" for i in range(60)) + " a b c d e f", "\r\n a\x0bb\x0cc\u00a0d"]


def test_measures(spark):
    docs = spark.createDataFrame([(i, t, "h", 5) for i, t in enumerate(TEXTS)], "doc_id long, text string, source string, n_words int")
    for r in apply_quality_rules(docs).collect():
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) == measure(TEXTS[r.doc_id])


def test_measures_of_a_whole_table(spark, small_dir):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()}
    rows = judged_documents(spark, small_dir).collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) == measure(texts[r.doc_id])
        assert r.kept == (not r.base_failed)  # no source is mostly bad here


def test_hosts_that_mostly_fail_are_dropped(spark):
    good = " ".join(f"word{i}" for i in range(30))
    rows = [(i, "bad " * 50, "spam.example") for i in range(95)] + [(95 + i, good, "spam.example") for i in range(5)]
    rows += [(1000 + i, good, f"h{i % 20}") for i in range(400)] + [(5000, "short", "tiny.example"), (5001, good, "tiny.example"), (None, good, None)]
    verdicts = {(r.doc_id, r.host): r for r in apply_quality_rules(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert not any(r.kept for (_, h), r in verdicts.items() if h == "spam.example")
    assert verdicts[5001, "tiny.example"].host_rate < 0.5 and verdicts[5001, "tiny.example"].kept  # one failure of two is little evidence
    assert verdicts[None, None].kept
    assert all(r.kept for (_, h), r in verdicts.items() if h and h.startswith("h"))


@pytest.mark.parametrize("small", [20, 1000])
def test_a_large_bad_host_is_found_among_any_number_of_small_ones(spark, small):
    """Small hosts have ten documents of which one fails; one host has a third of all rows, and nine of ten fail."""
    few = spark.range(10 * small).select(F.concat(F.lit("h"), F.floor(F.col("id") / 10)).alias("host"), (F.col("id") % 10 == 0).alias("base_failed"))
    many = spark.range(5 * small).select(F.lit("large").alias("host"), (F.col("id") % 10 != 0).alias("base_failed"))
    rates = {r.host: r.rate for r in host_failure_rates(few.unionAll(many)).collect()}
    assert rates.pop("large") > 0.8
    assert len(rates) == small and max(rates.values()) < 0.2


def test_empty_tables(spark):
    assert apply_quality_rules(spark.createDataFrame([], "doc_id long, text string, source string")).count() == 0
    assert filter_urls(spark.createDataFrame([], "page_id long, url string")).count() == 0


def judge(url):
    if url is None or "://" not in url:
        return "", "", None
    rest = url.split("://", 1)[1]
    host = re.match(r"[^/?#]*", rest)[0]
    path = re.match(r"[^?#]*", rest[len(host):])[0]
    host = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in host)
    fits = []
    for verdict, rule in DEFAULT_RULES:
        h, p = rule.split("/", 1)
        if (host == h or host.endswith("." + h)) and path.startswith("/" + p):
            fits.append((len(rule), rule, verdict))
    return host, path, max(fits)[1:] if fits else None


def test_rules_of_a_whole_table(spark, data_root):
    folder = str(data_root / "sf0.01")
    urls = {r.page_id: r.url for r in spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url").collect()}
    rows = judged_urls(spark, folder).collect()
    assert len(rows) == len(urls)
    for r in rows:
        host, path, rule = judge(urls[r.page_id])
        assert (r.host, r.path, r.rule) == (host, path, rule and rule[0])
        assert r.verdict == rule[1] if rule else r.verdict in ("allow", "block")


def test_models_learn_from_the_rules(spark):
    """Half of the invented good and bad addresses are outside the rules' domains: the models must tell these apart."""
    words = ["garden", "kitchen", "travel", "history"], ["casino", "jackpot", "poker", "xxxbet"]
    rows, truth = [], {}
    for i in range(400):
        bad = i % 2
        word = words[bad][i // 2 % 4]
        domain = "net" if i % 3 == 0 else ("com/de" if bad else "com/fr")
        host, _, path = domain.partition("/")
        rows.append((i, f"https://{word}{i}.example.{host}/{path + '/' if path else ''}{word}?q=1"))
        truth[i] = "block" if bad else "allow"
    got = filter_urls(spark.createDataFrame(rows, "page_id long, url string")).filter("rule is null").collect()
    assert len(got) > 100 and sum(r.verdict == truth[r.page_id] for r in got) > 0.95 * len(got)


def test_ratios_are_those_of_a_plain_count(spark):
    rng = random.Random(3)
    rows = [(i, "".join(rng.choice("abя/") for _ in range(rng.randint(0, 12))), rng.choice(["allow", "block", None])) for i in range(60)]
    seen = {"allow": Counter(), "block": Counter()}
    grams = set()
    for _, shown, verdict in rows:
        text = "\x02" * CONTEXT + shown + "\x03"
        for end in range(CONTEXT + 1, len(text) + 1):
            grams.add(text[end - CONTEXT - 1:end])
            for size in range(CONTEXT + 2):  # every context's length, and the context without its next character
                if verdict:
                    seen[verdict][text[end - size:end]] += size > 0
                    seen[verdict]["before", text[end - 1 - size:end - 1]] += size <= CONTEXT
    characters = len({g[-1] for g in grams})

    def probability(verdict, gram, less):
        shorter = probability(verdict, gram[1:], less) if len(gram) > 1 else 1 / characters
        total = {v: seen[v]["before", gram[:-1]] for v in seen}
        if sum(total.values()) < 3:
            return shorter
        return (max(seen[verdict][gram] - less, 0) + 5 * shorter) / (max(total[verdict] - less, 0) + 5)

    got = log_ratios(spark.createDataFrame(rows, "address long, shown string, verdict string")).collect()
    assert {r.gram for r in got} == grams and len(got) == len(grams)
    for r in got:
        for value, a, b in (r.ratio, 0, 0), (r.allow_ratio, 1, 0), (r.block_ratio, 0, 1):
            assert value == pytest.approx(math.log(probability("allow", r.gram, a) / probability("block", r.gram, b)), abs=1e-9)


@pytest.mark.parametrize(("good", "bad"), [
    (["casbah", "asilum", "single", "inoyle"], "casino"),  # together they hold every three letters of the blocked word
    (["садовод", "история"], "рулетка"),
])
def test_a_word_of_blocked_addresses_decides_new_ones(spark, good, bad):
    """Invented addresses that differ in one word only; those under net are decided by no rule."""
    rows = [(i, f"https://h{i}.example.com/{'de' if i % 2 else 'fr'}/{bad if i % 2 else good[i // 2 % len(good)]}") for i in range(400)]
    rows += [(1000 + i, f"https://h{i}.example.net/{bad if i % 2 else good[i // 2 % len(good)]}") for i in range(100)]
    got = filter_urls(spark.createDataFrame(rows, "page_id long, url string")).filter("rule is null").collect()
    assert len(got) == 100
    assert all(r.verdict == ("block" if r.page_id % 2 else "allow") for r in got)


def test_odd_addresses(spark):
    urls = [None, "", "no scheme", "http://", "HTTP://WWW.Example.ORG", "x://a.org/b://c?d", "http://é.org/\n/x#y", "http://notorg/", "http://org/"]
    schema = "page_id long, url string, score string, gram int"
    got = filter_urls(spark.createDataFrame([(None, u, "s", i) for i, u in enumerate(urls)], schema)).collect()
    expected = [judge(u) for u in urls]
    assert sorted(((r.host, r.path, r.rule) for r in got), key=str) == sorted(((h, p, x and x[0]) for h, p, x in expected), key=str)
    assert {r.verdict for r in got} == {"allow"}  # the rules gave no example to block
