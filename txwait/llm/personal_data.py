r"""Personal data in texts: direct identifiers, and the terms that give them away.

E-mail addresses, IP addresses, card numbers and phone numbers are found by
their form. But a text can disclose a removed identifier by other words, such as
the name that always stands beside an address. How much a term t tells of an
identifier e is their pointwise mutual information over the corpus,

    PMI(t; e) = log( p(t, e) / (p(t) p(e)) ),

and what there is to know of e is its information content, -log p(e). A term
discloses e when it gives away at least the share ``disclosure`` of that content.
Disclosing terms are marked wherever they stand in a document that has e, and
can be replaced there together with it.

Terms count wherever they stand in a document with e, such as a name in the
heading over an address in the signature. Copied passages would make all their
words look telling, so a term also needs evidence in several documents that
have e in different surroundings, and more than chance brings about.

All steps are SQL expressions and joins. Texts are shuffled only if the terms
found are too many to broadcast.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txwait.llm.tables import written
from txwait.sources.tables import read_table

SPANS = "array<struct<kind:string,start:int,end:int>>"
_LOCAL = "[A-Za-z0-9._%+-]"
_BYTE = "0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """Whether a string of digits has the check digit of a card number."""
    def add(total: Column, i: Column) -> Column:
        digit = F.substring(digits, F.length(digits) - i, F.lit(1)).cast("int") * (1 + i % 2)
        return total + digit - F.when(digit > 9, 9).otherwise(0)

    return F.aggregate(F.sequence(F.lit(0), F.length(digits) - 1), F.lit(0), add) % 10 == 0


def _is_card(match: Column) -> Column:
    digits = _digits(match)
    return F.when(F.length(digits).between(16, 19), passes_luhn(digits)).otherwise(False)


#: Kind, pattern, a cheap test for texts worth searching, and what a match must fulfil. A local part or number is
#: entered at its start only, or where the last match ended, so long runs of letters or digits take linear time.
KINDS: tuple[tuple[str, str, str, Callable[[Column], Column]], ...] = (
    ("email", rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+", "@", lambda m: F.lit(True)),
    ("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", r"[0-9]\.[0-9]++\.[0-9]++\.[0-9]",
     lambda m: m.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$")),
    ("card", r"[0-9][0-9\x20-]+", r"[0-9](?:[\x20-]?[0-9]){15}", _is_card),
    ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", r"\+[0-9]", lambda m: F.length(_digits(m)).between(8, 15)),
)


def _by_runs(items: Column, work: Callable[[Column, Column], Column]) -> Column:
    """``work(earlier items, run)`` for each run of items, runs being about as long as they are many.

    Work that copies what it has gathered for each item then copies little, and
    the time for n items grows as n ** 1.5 at most.
    """
    def cut(all_items: Column) -> Column:
        width = F.greatest(F.ceil(F.sqrt(F.size(all_items))), F.lit(1)).cast("int")
        return F.transform(F.sequence(F.lit(0), F.greatest(F.size(all_items) - 1, F.lit(0)), width),
                           lambda i: work(F.slice(all_items, F.lit(1), i), F.slice(all_items, i + 1, width)))

    return F.transform(F.array(items), cut)[0]  # bound to a name, so that the items are worked out once


def find_spans(text: Column, kind: str, pattern: Column, valid: Callable[[Column], Column]) -> Column:
    """Places of the pattern's matches that are ``valid``, in order: code points from 0, the end exclusive."""
    parts = F.zip_with(F.split(text, pattern, -1), F.regexp_extract_all(text, pattern, F.lit(0)), lambda gap, match: F.struct(
        F.length(gap).alias("gap"), (F.length(gap) + F.coalesce(F.length(match), F.lit(0))).alias("size"),
        (match.isNotNull() & valid(match)).alias("valid")))

    def step(state: Column, part: Column) -> Column:
        end = state["at"] + part["size"]
        span = F.struct(F.lit(kind).alias("kind"), (state["at"] + part["gap"]).alias("start"), end.alias("end"))
        found = F.when(part["valid"], F.concat(state["found"], F.array(span).cast(SPANS))).otherwise(state["found"])
        return F.struct(end.alias("at"), found.alias("found"))

    def spans(earlier: Column, run: Column) -> Column:
        start = F.aggregate(earlier["size"], F.lit(0), lambda total, size: total + size)
        return F.aggregate(run, F.struct(start.alias("at"), F.array().cast(SPANS).alias("found")), step, lambda state: state["found"])

    return F.flatten(_by_runs(parts, spans))


def identifier_spans(text: Column) -> Column:
    """Spans of all kinds of direct identifiers, by kind and then by place."""
    found = []
    for kind, pattern, worth, valid in KINDS:
        # a separator counts within a card number only between two digits; others are masked, which keeps all places
        searched = F.regexp_replace(text, r"[\x20-](?![0-9])|(?<![0-9])[\x20-]", "_") if kind == "card" else text
        found.append(F.when(text.rlike(worth), find_spans(searched, kind, F.lit(pattern), valid)).otherwise(F.array().cast(SPANS)))
    return F.concat(*found)


def _outside_addresses(text: Column) -> Column:
    return F.when(text.contains("@"), F.regexp_replace(text, KINDS[0][1], " ")).otherwise(text)


def _written_words(text: Column) -> Column:
    """(term, as_name) of all words outside e-mail addresses; terms are in lower case, and as_name adds up to over 0 for names.

    A capital counts 2 and a small initial -1. The capital of a word that opens
    a sentence and goes on in small letters says nothing. Words of scripts
    without capitals count as names.
    """
    outside = _outside_addresses(text)
    words = F.transform(F.split(outside, r"[^\p{L}\p{N}]+"), lambda w: F.struct(F.lower(w).alias("term"), F.when(
        w != F.lower(w), 2).when(w != F.upper(w), -1).otherwise(2).alias("as_name")))
    openers = F.regexp_extract_all(outside, F.lit(r"(?:^|[.!?\n])[^\p{L}\p{N}\n]*+(\p{Lu}[\p{L}\p{N}]*+)(?=[ \t]++\p{Ll})"), F.lit(1))
    return F.concat(words, F.transform(openers, lambda w: F.struct(F.lower(w).alias("term"), F.lit(-2).alias("as_name"))))


def disclosing_terms(texts: DataFrame, disclosure: float = 0.8, least_evidence: int = 3, reach: int = 80) -> DataFrame:
    """(doc_id, text_key, terms): the terms of each document that give away an identifier in it.

    A term is a word of letters outside e-mail addresses. It needs at least
    ``least_evidence`` documents whose ``reach`` characters on both sides of the
    identifier differ. Its frequency is counted over all documents.

    What a person writes about can tell as much of their address as their name
    does, but is what the text is for. So a term must also be written like a
    name, mostly with a capital, in the documents that have the identifier.
    Where a language gives all nouns a capital, they pass for names.

    Identifiers that stand in exactly the same texts, like the entries of a
    copied directory, are told by the same terms and are counted as one.
    """
    spans = texts.withColumn("spans", identifier_spans(F.col("text"))).filter(F.size("spans") > 0)
    low, high = (lambda run: F.greatest(F.array_min(run["start"]) - reach, F.lit(0))), (lambda run: F.array_max(run["end"]) + reach)
    stretches = spans.select("doc_id", "text_key", F.explode(_by_runs(F.col("spans"), lambda _, run: F.struct(
        run.alias("spans"), low(run).alias("low"), F.substring("text", low(run) + 1, high(run) - low(run)).alias("part")))).alias("of")).select(
        "doc_id", "text_key", "of.low", "of.part", F.explode("of.spans").alias("s"))
    start, end = F.col("s.start") - F.col("low"), F.col("s.end") - F.col("low")
    near = written(stretches.select(
        "doc_id", "text_key", F.lower(F.substring("part", start + 1, end - start)).alias("identifier"),
        F.xxhash64(F.substring("part", F.greatest(start - reach, F.lit(0)) + 1, F.least(start, F.lit(reach))),
                   F.substring("part", end + 1, F.lit(reach))).alias("around")), "identifiers")
    holders = near.select("identifier", "doc_id", "text_key").distinct()
    new = near.groupBy("identifier", "around").agg(F.min("text_key").alias("text_key")).select("identifier", "text_key").distinct()
    held = written(holders.groupBy("identifier", "text_key").agg(F.count("*").alias("copies")).join(
        new.withColumn("new", F.lit(1)), ["identifier", "text_key"], "left"), "held-identifiers")
    place = [F.col("text_key"), F.coalesce("new", F.lit(0))]
    identifiers = written(held.groupBy("identifier").agg(
        F.concat_ws(":", F.count("*"), F.bit_xor(F.xxhash64(*place)), F.bit_xor(F.xxhash64(F.lit("again"), *place))).alias("places"),
        F.sum("copies").alias("with_identifier"), F.count("new").alias("n")).filter(F.col("n") >= least_evidence).drop("n"), "varied-identifiers")
    groups = identifiers.groupBy("places").agg(F.min("identifier").alias("identifier"), F.first("with_identifier").alias("with_identifier"))
    in_texts = written(held.join(groups, "identifier").select("places", "text_key", "copies", "new"), "identifier-groups")

    distinct_terms = F.array_distinct(F.split(F.lower(_outside_addresses(F.col("text"))), r"[^\p{L}\p{N}]+"))
    words = written(texts.select(F.explode(distinct_terms).alias("term")).groupBy("term").agg(F.count("*").alias("with_term")), "words")
    used = texts.join(in_texts.select("text_key").distinct(), "text_key", "left_semi").dropDuplicates(["text_key"]).select(
        "text_key", F.explode(_written_words(F.col("text"))).alias("word")).groupBy("text_key", F.col("word.term").alias("term")).agg(
        F.sum("word.as_name").alias("as_name")).filter(F.col("term").rlike(r"^\p{L}+$"))
    together = used.join(in_texts, "text_key").groupBy("places", "term").agg(
        F.sum("copies").alias("together"), F.count("new").alias("evidence"), F.sum("as_name").alias("as_name")).filter(
        (F.col("evidence") >= least_evidence) & (F.col("as_name") > 0))
    documents, tried = texts.count(), max(words.count(), 1)
    pmi = F.log(F.col("together") * documents / (F.col("with_term") * F.col("with_identifier")))
    telling = together.join(words, "term").join(groups.drop("identifier"), "places").filter(
        (pmi >= disclosure * F.log(documents / F.col("with_identifier"))) & (F.col("evidence") * pmi >= math.log(tried))).filter(
        F.col("with_identifier") < documents).select("places", "term")
    return holders.join(identifiers.select("identifier", "places"), "identifier").select("doc_id", "text_key", "places").distinct().join(
        telling, "places").groupBy("doc_id", "text_key").agg(F.sort_array(F.collect_set("term")).alias("terms"))


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **thresholds) -> DataFrame:
    """Every input row with all its columns and ``personal_spans``: kind, start and end of what to protect.

    Kinds are email, ip, card, phone and, for disclosing terms, term; spans come
    by kind, then by place. Spans of different kinds may overlap. Null and empty
    texts have none. Rows may repeat, and ids may repeat or be null.
    ``thresholds`` are those of ``disclosing_terms``.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    texts = docs.select(F.col(id_col).cast("string").alias("doc_id"), F.xxhash64(text).alias("text_key"), text.alias("text"))
    terms = written(disclosing_terms(texts, **thresholds), "telling-terms").select(
        F.col("doc_id").alias("_told_id"), F.col("text_key").alias("_told_key"), F.col("terms").alias("_told_terms"))
    pattern = F.concat(F.lit(r"(?iu)(?<![\p{L}\p{N}])(?:"), F.array_join("_told_terms", "|"), F.lit(r")(?![\p{L}\p{N}])"))
    told = F.when(F.size("_told_terms") > 0, find_spans(text, "term", pattern, lambda m: F.lit(True))).otherwise(F.array().cast(SPANS))
    same = F.col(id_col).cast("string").eqNullSafe(F.col("_told_id")) & (F.xxhash64(text) == F.col("_told_key"))
    return docs.join(terms, same, "left").withColumn("personal_spans", F.concat(identifier_spans(text), told)).drop(
        "_told_id", "_told_key", "_told_terms")


def without_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **thresholds) -> DataFrame:
    """The input rows with identifiers in the text generalised to their kind, as in ``[email]``, and disclosing terms removed.

    Where spans overlap, the first one's kind stands for all of them, and of those with one start the longest one's. A null text stays null.
    """
    found = find_personal_data(docs, id_col, text_col, **thresholds)
    text = F.col(text_col)

    def step(state: Column, span: Column) -> Column:
        shown = F.when(span["kind"] == "term", "").otherwise(F.concat(F.lit("["), span["kind"], F.lit("]")))
        new = F.concat(state["out"], F.substring(state["part"], state["at"] - state["first"] + 1, span["start"] - state["at"]), shown)
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), F.when(span["start"] >= state["at"], new).otherwise(state["out"]).alias("out"),
                        state["first"].alias("first"), state["part"].alias("part"))

    def replaced(earlier: Column, run: Column) -> Column:
        first = F.coalesce(F.array_max(earlier["end"]), F.lit(0))
        part = F.substring(text, first + 1, F.array_max(run["end"]) - first)
        start = F.struct(first.alias("at"), F.lit("").alias("out"), first.alias("first"), part.alias("part"))
        return F.aggregate(run, start, step, lambda state: state["out"])

    by_place = F.array_sort(F.transform("personal_spans", lambda s: F.struct(
        s["start"].alias("start"), (-s["end"]).alias("before"), s["end"].alias("end"), s["kind"].alias("kind"))))
    end = F.array_max(F.col("personal_spans")["end"])
    clean = F.concat(F.array_join(_by_runs(by_place, replaced), ""), F.substring(text, end + 1, F.length(text)))
    return found.withColumn(text_col, F.when(F.size("personal_spans") > 0, clean).otherwise(text)).drop("personal_spans")


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's identifiers counted by kind, a digest of their spans, and all spans with those of disclosing terms."""
    found = find_personal_data(read_table(spark, data_dir, "documents")).select("doc_id", "personal_spans")
    base = F.filter("personal_spans", lambda s: s["kind"] != "term")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    kinds = F.transform("personal_spans", lambda s: s["kind"])
    counts = [(F.size("personal_spans") - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{k}") for k, *_ in KINDS]
    return found.select("doc_id", *counts, F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("personal_spans")).alias("spans"))
