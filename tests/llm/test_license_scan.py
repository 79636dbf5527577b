import re

from vitrina.llm import license_scan as ls

# Notices made up for the test.
TEXTS = [
    None, "", "no notice here", "Released under the MIT License. mit/license!", "MIT\n\nLICENSE smit license mit licenses",
    "GNU Lesser General Public License, version 2.1", "SPDX-License-Identifier: Apache-2.0", "apache license " * 3000,
    "émit license K general public license", "All Rights Reserved.",
]


def base_by_hand(text):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    hits = [(i, label) for phrase, label in ls.PHRASES.items() for i in range(len(words))
            if words[i : i + len(phrase.split())] == phrase.split()]
    places = [i for i, _ in hits]
    return len(words), len(hits), min(places, default=None), max(places, default=None), sorted({x for _, x in hits})


def test_phrases_equal_plain_loops(documents):
    got = ls.scan(documents(*enumerate(TEXTS))).orderBy("doc_id").collect()
    assert [(r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) for r in got] == [base_by_hand(t) for t in TEXTS]


def test_stronger_detections_hide_what_they_hold():
    rules = ls.signature_rules()
    assert [d.label for d in ls.detect("gnu lesser general public license version 2 1", rules)] == ["lgpl-2.1"]
    assert [(d.start, d.end, d.label) for d in ls.detect("x released under the mit license y", rules)] == [(1, 6, "mit")]
    assert ls.detect("the quick brown fox", rules) == []


def test_every_pattern_names_its_keyword():
    """Else the keyword would hide texts that the pattern matches."""
    for rule in ls.signature_rules():
        assert rule.keyword in rule.pattern.pattern


def test_job_columns(documents, as_folder, spark):
    got = {r.doc_id: r for r in ls.license_notices(spark, as_folder(documents=documents(*enumerate(TEXTS)))).collect()}
    assert (got[3].base_labels, got[3].labels, got[3].score) == ("mit", "mit", 0.95)
    assert (got[2].base_labels, got[2].labels, got[2].score) == ("", "", 0.0)
    assert got[6].labels == "apache-2.0"


def test_short_notices(documents):
    """Notices made up for the test, worded as projects usually do."""
    notices = {
        "GPLv3": "gpl-3.0", "released under the GPL": "gpl", "MIT licensed": "mit", "CC BY-SA 4.0": "cc-by-sa", "License: Apache-2.0": "apache-2.0",
        "License: MIT": "mit", "Released under MIT.": "mit", "GNU GPL v2 or later": "gpl-2.0", "LGPL-2.1-or-later": "lgpl-2.1", "AGPLv3": "agpl-3.0",
        "BSD-3-Clause": "bsd-3-clause", "MPL 2.0": "mpl-2.0", "EPL-2.0": "epl-2.0", "CC-BY-NC-ND 3.0": "cc-by-nc-nd", "CC BY 4.0": "cc-by", "licensed under CC BY": "cc-by", "sent with cc by mail": "", "Apache 2": "apache-2.0",
        "under the same terms as Perl itself": "perl", "licensed under ISC": "isc", "er kam mit dem Hund": "", "a submit button is available": "",
    }
    got = ls.scan(documents(*enumerate(notices))).orderBy("doc_id").collect()
    assert {t: ",".join(d.label for d in r.detections) for t, r in zip(notices, got, strict=True)} == notices


def test_empty_table(documents):
    assert ls.scan(documents((1, "mit license")).limit(0)).count() == 0
