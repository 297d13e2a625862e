"""License phrases against a plain search over words."""

import re

from farebox.llm.license_rules import license_rules
from farebox.llm.licenses import GATES, PHRASES, run_licenses, scan_licenses


def _brute(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    found = []
    for phrase, label in PHRASES.items():
        p = phrase.split()
        found += [(label, i, i + len(p)) for i in range(len(words)) if words[i : i + len(p)] == p]
    return len(words), sorted(found)


TEXTS = [
    None, "", "...", "Released under the MIT License.", "CC BY-NC cc by nc 4.0; É cc by ncé", "under the mit license " * 300,
    "Licensed under the Apache License, Version 2.0 (the License)", "x " * 50_000 + "cc-by-nc", "This program is free software under the terms of the GNU General Public License",
]


def test_phrases_equal_plain_search(spark):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, phrases string")
    rows = {r.doc_id: r for r in scan_licenses(docs).collect()}
    for i, text in enumerate(TEXTS):
        assert (rows[i].n_words, sorted((p.label, p.start, p.end) for p in rows[i].phrases)) == _brute(text), i
    labels = lambda i: {d.label for d in rows[i].detections}
    assert labels(3) == {"mit"} and labels(6) == {"apache-2"} and labels(8) == {"gpl"} and not labels(2)
    assert [(d.start, d.end) for d in rows[6].detections] == [(0, 8)]
    assert scan_licenses(docs.limit(0)).count() == 0
    assert scan_licenses(docs.union(docs)).exceptAll(scan_licenses(docs)).exceptAll(scan_licenses(docs)).count() == 0


def _examples(pattern):
    """Texts that a pattern matches: every choice of its groups, character classes and optional characters."""
    part = re.search(r"\(\?:([^()]*)\)(\?|\{1,12\})?|\[([a-z0-9]+)\]|([a-z0-9 ])\?", pattern)
    if not part:
        return {pattern}
    group, times, chars, char = part.groups()
    choices = group.split("|") if group is not None else list(chars or char)
    if times == "?" or char:
        choices.append("")
    return set().union(*(_examples(pattern[: part.start()] + choice + pattern[part.end() :]) for choice in choices))


def test_keywords_and_gates_pass_every_match():
    for label, _, keyword, pattern in license_rules():
        assert len(keyword) >= 3, (label, pattern)
        for example in _examples(pattern.removeprefix("(?<= )").removesuffix("(?= )").replace("[^ ]+", "x").replace(r"\d", "4")):
            words = f" {example} "
            assert re.search(pattern, words) and keyword in words and any(gate in words for gate in GATES), (label, example)


def test_names_without_the_word_license(spark):
    texts = {
        "Creative Commons Attribution-ShareAlike 4.0 International": {"cc-by-sa"}, "Creative Commons Zero": {"cc0"},
        "released under the X11 license": {"mit"}, "the Expat license": {"mit"}, "Released under the MIT.": {"mit"},
        "License: MIT": {"mit"}, "MIT OR Apache-2.0": {"mit", "apache-2"}, "Apache-2.0 or MIT": {"mit", "apache-2"},
        "GNU General Public License mit Ausnahme, gilt mit allen Rechten": {"gpl"}, "Perl and X11 need no license": set(),
    }
    docs = spark.createDataFrame([(text,) for text in texts], "text string")
    assert {r.text: {d.label for d in r.detections} for r in scan_licenses(docs).collect()} == texts


def test_rules_and_digest(spark, data_root):
    assert len(license_rules()) >= 300
    rows = run_licenses(spark, f"{data_root}/sf0.001").collect()
    assert all((r.n_base > 0) == (r.first_word is not None) and set(r.base_labels.split(",")) - {""} <= set(r.labels.split(",")) for r in rows)
