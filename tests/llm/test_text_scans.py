"""Quality rules, classifier, license and secret scans against plain versions. All secrets here are made up."""

from __future__ import annotations

import random
import re
import string
import tracemalloc
from collections import Counter

import pytest
from pyspark.sql import functions as F

from jobmart.llm import license_scan, quality_classifier, quality_rules, secret_scan

SPACE = r"\x20\x09-\x0D"


def plain_counts(text: str | None) -> tuple[int, int, int, int, int]:
    text = text or ""
    words = re.findall(f"[^{SPACE}]+", text)
    windows = [tuple(words[k : k + 8]) for k in range(len(words) - 7)]
    often = Counter(windows)
    repeated = {k + j for k, x in enumerate(windows) if often[x] > 1 for j in range(8)}
    lines = [x for x in text.split("\n") if re.search(f"[^{SPACE}]", x)]
    symbols = len(re.findall(r"[#*$%&|<>]", text))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated)


def test_measures_equal_plain_counts(spark, corpus, odd):
    passage = "one two three four five six seven eight nine"
    texts = [f"{passage} x {passage}\n{passage}\r\n\n \n{passage}", "a " * 50, "a\nb\na\nb\na", "é|#<> é", f"{passage} " * 9]
    made = spark.createDataFrame(list(enumerate(texts, 5000)), "doc_id long, text string")
    for docs in (corpus, odd, made):
        texts_by_id = {r.doc_id: r.text for r in docs.collect()}
        for r in quality_rules.apply_rules(docs).collect():
            expected = plain_counts(texts_by_id[r.doc_id])
            assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == expected
            assert r.base_failed == (expected[0] < 20 or 100 * expected[4] > 30 * expected[0])
            assert r.kept <= (not r.base_failed) and r.kept == (not r.broken)


def test_verdicts_filter_and_follow_the_table(corpus, odd):
    judged = quality_rules.apply_rules(corpus)
    assert judged.where("kept").count() + judged.where("NOT kept").count() == 200
    assert judged.where("n_words >= 20 AND NOT kept").count() == 0  # ordinary prose stays
    strict = quality_rules.apply_rules(corpus, (quality_rules.Rule("n_words", high=100),))
    assert strict.where("kept").count() == strict.where("n_words BETWEEN 20 AND 100").count()
    assert quality_rules.apply_rules(odd.limit(0)).count() == 0


def test_prose_of_other_languages_stays(spark):
    russian = "Утром старый мастер открыл окно и долго смотрел на реку за садом. Вода была тихая, и лодки стояли у берега. "
    chinese = "\n".join(f"第{k}天早上老人打开窗户看着花园后面的河水很久没有说话" for k in range(60))
    rows = [("ru", russian + "\n".join(f"{russian[k:]} {k}" for k in (7, 19)), "ru"), ("zh", chinese, "zh")]
    keywords = " ".join(f"cheap{k} shoes{k}" for k in range(60))  # made up: a list of search terms
    rows += [("list", keywords, "en"), ("untagged", keywords, None)]
    docs = spark.createDataFrame(rows, "doc_id string, text string, lang string")
    broken = {r.doc_id: set(r.broken) - {"repeat_word_percent"} for r in quality_rules.apply_rules(docs, lang="lang").collect()}
    assert broken == {"ru": set(), "zh": set(), "list": {"stop_word_ratio"}, "untagged": set()}


def junk(text: str, kind: int) -> str:
    words = text.split()
    if kind == 0:
        return " ".join(x + random.Random(x).choice(["%%%", "$$$", "***"]) for x in words)
    return text.upper() if kind == 1 else " ".join(x for x in words for _ in range(5))


@pytest.fixture(scope="module")
def labelled(spark, prose_rows):
    rows = [(k, junk(x, k % 3) if k % 2 else x, 1 - k % 2) for k, x in prose_rows]
    return spark.createDataFrame(rows, "doc_id long, text string, quality int")


def test_classifier_tells_held_out_junk_from_prose(labelled, odd, monkeypatch):
    monkeypatch.setattr(quality_classifier, "EPOCHS", 12)
    held = quality_classifier.held_out(F.col("doc_id"))
    model = quality_classifier.fit(labelled, labelled.where(~held))
    scored = labelled.where(held).withColumn("score", quality_classifier.quality_score(F.col("text"), model))
    right = scored.where((F.col("score") >= 0.5).cast("int") == F.col("quality")).count()
    assert right >= 0.9 * scored.count() > 30
    scores = [r[0] for r in odd.select(quality_classifier.quality_score(F.col("text"), model)).collect()]
    assert len(scores) == odd.count() and all(0 <= x <= 1 for x in scores) and scores[0] == scores[1] == scores[2]


def test_classifier_without_labels_is_undecided(labelled):
    model = quality_classifier.fit(labelled, labelled.limit(0))
    assert {r[0] for r in labelled.select(quality_classifier.quality_score(F.col("text"), model)).collect()} == {0.5}


def test_features_of_many_distinct_words_take_little_memory():
    texts = [" ".join(f"word{k}" for k in range(start, start + 1000)) for start in range(0, 200_000, 1000)]
    tracemalloc.start()
    try:
        found = quality_classifier.features(texts)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak < 150e6
    alone = quality_classifier.features(texts[-1:])
    assert all((x == y).all() for x, y in zip(found[-1], alone[0], strict=True))


def plain_phrases(text: str | None) -> list[tuple[int, str]]:
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    found = []
    for x in license_scan.PHRASES:
        phrase = x.words.split()
        found += [(k, x.label) for k in range(len(words)) if words[k : k + len(phrase)] == phrase]
    return sorted(found)


def test_license_phrases_equal_plain_search(spark, odd):
    rng = random.Random(9)
    parts = ["under the", "MIT", "license", "Apache License,", "version 2.0", "cc-by-nc", "é", "CC BY", "NC\n", "Under THE mit License."]
    rows = [(k, " ".join(rng.choice(parts) for _ in range(30))) for k in range(300)]
    found = license_scan.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    for (_, text), r in zip(rows, sorted(found, key=lambda r: r.doc_id), strict=True):
        assert sorted((x.first_word, x.label) for x in r.base) == plain_phrases(text)
    assert all(r.spans == [] and r.score == 0 for r in license_scan.scan_licenses(odd).collect())
    assert license_scan.scan_licenses(odd.limit(0)).count() == 0


def telling_places(notice: license_scan.Notice) -> set[int]:
    """Places of the characters that tell a license from others, with the spaces around whole words."""
    words = f" {notice.words} "
    spans = [(words.index(x), words.index(x) + len(x)) for x in notice.telling]
    spans += [m.span() for m in re.finditer("[0-9]+", words)]
    return {k - 1 for a, b in spans for k in range(a, b)}


def test_notices_are_found_with_up_to_their_errors():
    rng = random.Random(10)
    for notice in license_scan.NOTICES:
        for errors in range(notice.errors + 1):
            typed = list(notice.words)
            for at in rng.sample(sorted({*range(len(typed))} - telling_places(notice)), errors):
                typed[at] = "" if rng.random() < 0.3 and typed[at] != " " else "q"
            found = license_scan.scan(f"Some words first. {''.join(typed)}. And more.")
            best = [x for x in found["spans"] if x["label"] == notice.label and x["errors"] <= errors]
            assert best and found["score"] >= 1 - errors / len(notice.words)
        for at in telling_places(notice) & {*range(len(notice.words))}:
            typed = f"{notice.words[:at]}q{notice.words[at + 1 :]}"
            assert all(x["errors"] == 0 for x in license_scan.scan(typed)["spans"])


@pytest.mark.parametrize(
    ("text", "labels"),
    [
        ("Licensed under CC BY 4.0", set()),
        ("Licensed under CC BY-SA 4.0", set()),
        ("Licensed under CC BY-ND 4.0", set()),
        ("Licenced under CC BY-NC 4.0", {"cc-by-nc"}),
        ("Creative Commons Attribution, commercial", set()),
        ("Creative Commons Attribution-Non-Comercial", {"cc-by-nc"}),
        ("GNU General Public License version 2", set()),
        ("GNU Lesser General Public License version 3", set()),
        ("GNU Affero General Public License version 3", set()),
        ("GNU General Public Licence, version 3.0", {"gpl-3"}),
        ("Licensed under the Apache License, version 1.1", set()),
        ("Licenced under the Apache Licence, version 2.0", {"apache-2"}),
        ("Released under the MIT-0 license", set()),
        ("Released under the NIT license", set()),
        ("Relesed under the MIT license", {"mit"}),
        ("Distributed under the MIT licence", {"mit"}),
        ("Available under the BSD licence", set()),
        ("See the Apache Licence, version 2.0", {"apache-2"}),
        ("See the Apache Licence, version 1.1", set()),
        ("Terms: CCBY-NC", {"cc-by-nc"}),
        ("Terms: CC BY-ND", set()),
        ("Vitamin C by NC", set()),
    ],
)
def test_similar_licenses_are_told_apart(text, labels):
    assert {x["label"] for x in license_scan.scan(f"Some words. {text}. And more.")["spans"]} == labels


GRANT = "Permission is hereby granted, free of charge, to any person obtaining a copy of"
USE = "Redistribution and use in source and binary forms, with or without modification, are permitted provided that"


@pytest.mark.parametrize(
    ("text", "labels"),
    [
        (f'{GRANT} this software and associated documentation files (the "Software"), to deal in the Software without restriction, including', {"mit"}),
        (f"{GRANT} the Font Software, to use, study, copy, merge, embed, modify, redistribute, and sell modified copies", set()),
        (f'{GRANT} the Unicode data files and any associated documentation (the "Data Files") or Unicode software', set()),
        (f'{GRANT} this software and associated documentation files (the "Software"), to deal with the Software without restriction', set()),
        (f"{USE} the following conditions are met: Neither the name of the holder may be used to endorse products", {"bsd"}),
        (f'{USE} {"these conditions are met. " * 40} Products derived from this software may not be called "Apache"', set()),
    ],
)
def test_licenses_with_shared_wordings_are_told_apart(text, labels):
    assert {x["label"] for x in license_scan.scan(text)["spans"]} == labels


def test_places_in_texts_full_of_notices():
    found = license_scan.scan("cc by nc " * 20_000)
    assert [(x["first_word"], x["last_word"]) for x in found["base"]] == [(3 * k, 3 * k + 2) for k in range(20_000)]
    assert found["spans"] == found["base"]


def test_exact_phrases_are_listed_once():
    found = license_scan.scan("Available under the MIT license.")
    assert found["spans"] == found["base"] == [{"label": "mit", "first_word": 1, "last_word": 4, "errors": 0}]


KEYWORDS = "|".join("".join(f"[{c}{c.upper()}]" if c.isalpha() else c for c in x) for x in ("password", "passwd", "secret", "token", "api_?key"))
PLAIN_FORMS = {
    "assign": re.compile(rf"""(?:{KEYWORDS})["']?\x20*[:=]\x20*["']?(?P<value>[A-Za-z0-9+/_.=-]+)"""),
    "access": re.compile("(?P<value>AKIA[A-Z0-9]+)"),
    "hex": re.compile("(?P<value>[0-9a-f]+)"),
}


def plain_secrets(text: str | None) -> list[tuple[int, int, str, int]]:
    least = {"assign": 6, "access": 20, "hex": 24}
    return sorted(
        (m.start(), rank, kind, m.end())
        for rank, (kind, form) in enumerate(PLAIN_FORMS.items())
        for m in form.finditer(text or "")
        if len(m["value"]) >= least[kind]
    )


def test_known_secrets_equal_plain_search(spark, odd, corpus):
    rng = random.Random(11)
    parts = ["token", "PassWord", "api_key", "apikey", "=", ": ", "'", '"', " ", "é", "AKIA", "ABCDEFGH12345678", "0123abcdef", "deadbeef", "x", "."]
    rows = [(k, "".join(rng.choice(parts) for _ in range(25))) for k in range(500)]
    for docs in (spark.createDataFrame(rows, "doc_id long, text string"), odd, corpus):
        texts = {r.doc_id: r.text for r in docs.collect()}
        for r in secret_scan.find_secrets(docs).collect():
            assert [tuple(x) for x in r.base] == plain_secrets(texts[r.doc_id])
            assert {tuple(x) for x in r.base} <= {tuple(x) for x in r.spans}
    assert secret_scan.find_secrets(odd.limit(0)).count() == 0


def test_random_strings_stand_out_from_words(spark):
    rng, letters = random.Random(12), string.ascii_letters + string.digits
    words = "international considerable representation nothing people government understanding".split()
    rows = [("random", "see " + "".join(rng.choice(letters) for _ in range(n))) for n in (24, 32, 64) for _ in range(60)]
    rows += [("words", "see " + rng.choice("-_/").join(rng.choice(words) for _ in range(4))) for _ in range(200)]
    rows += [("numbers", "see 1234567890123456789012"), ("marks", "-" * 60)]
    found = secret_scan.find_secrets(spark.createDataFrame(rows, "doc_id string, text string"))
    share = {r.doc_id: r.found for r in found.groupBy("doc_id").agg(F.avg((F.size("spans") > 0).cast("int")).alias("found")).collect()}
    assert share["random"] > 0.9 and share["words"] < 0.01 and share["numbers"] == share["marks"] == 0


def test_paths_names_and_addresses_are_no_secrets(spark):
    rng = random.Random(13)
    words = "client server request handler config session upload index table column parser default value user error".split()

    def some(least: int, most: int) -> list[str]:
        return [rng.choice(words) for _ in range(rng.randint(least, most))]

    rows = [("path", f"/srv/{'/'.join(some(3, 6))}{rng.randrange(100)}.py") for _ in range(1000)]
    rows += [("camel", "".join(x.title() for x in some(4, 7))) for _ in range(1000)]
    rows += [("snake", "_".join(some(4, 7))) for _ in range(1000)]
    rows += [("web", f"https://{rng.choice(words)}.example/{'-'.join(some(3, 6))}/{rng.randrange(10**6)}") for _ in range(1000)]
    found = secret_scan.find_secrets(spark.createDataFrame(rows, "doc_id string, text string"))
    wrong = {r.doc_id: r["count"] for r in found.where("size(spans) > size(base)").groupBy("doc_id").count().collect()}
    assert all(n <= 10 for n in wrong.values())


def test_texts_full_of_secrets(spark):
    """Made-up secrets: known forms that hold or touch candidates, and random strings between them."""
    rng, letters = random.Random(14), string.ascii_letters + string.digits
    lone = ["".join(rng.choice(letters) for _ in range(40)) for _ in range(700)]
    forms = ["token: abcdefghijabcdefghijabc.defghijabcdefghijabcdefg", "xxxxxxxxxxxxxxxsecret=abcdefgh", "é passwd = short12"]
    text = "".join(f"é {rng.choice(forms)} {x}, " for x in lone)
    table = spark.createDataFrame([(1, text)], "doc_id long, text string")
    r = secret_scan.find_secrets(table).select("*", secret_scan.masked().alias("masked")).first()
    assert [tuple(x) for x in r.base] == plain_secrets(text)
    extra = [text[x.start : x.end] for x in r.spans if x.kind == "random"]
    assert set(extra) <= set(lone) and len(extra) > 690
    expected, at = "", 0
    for x in r.spans:
        if x.start > at or not at:
            expected += text[at : x.start] + secret_scan.MASK
        at = max(at, x.end)
    assert r.masked == expected + text[at:]


def test_masks_cover_spans_that_overlap(spark):
    value = "0123456789abcdef01234567"
    rows = [(1, f"é token = {value} b {value}"), (2, "nothing"), (3, "secret=abcdefgh")]
    found = secret_scan.find_secrets(spark.createDataFrame(rows, "doc_id long, text string"))
    masks = {r.doc_id: r.text for r in found.select("doc_id", secret_scan.masked().alias("text")).collect()}
    assert masks == {1: "é [SECRET] b [SECRET]", 2: "nothing", 3: "[SECRET]"}
