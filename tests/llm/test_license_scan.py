import re

from tripmart.llm import license_scan
from tripmart.llm.license_rules import rules
from tripmart.llm.queries import license_labels
from tests.llm import corpus

STATEMENTS = {
    "Licensed under CC BY-NC 4.0.": "cc-by,cc-by-nc-4.0",
    "under the GNU General Public License, version 3.": "gpl,gpl-3.0",
    "Licensed under the Apache License, Version 2.0": "apache,apache-2.0",
    "Released under the MIT License. cc by cc by": "cc-by,mit",
    "SPDX-License-Identifier: LGPL-2.1-or-later": "lgpl-2.1",
    "the BSD 3-Clause License or the Mozilla Public License 2.0": "bsd-3-clause,mpl-2.0",
    "Commit licenses, élicence": "",
    "gnu general public licenseé and the cc0 license": "cc0-1.0",
}


def base(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", corpus.ascii_lower(text or ""))
    found = [(i, label) for phrase, label in license_scan.PHRASES.items() for i in range(len(words))
             if words[i:i + len(phrase.split())] == phrase.split()]
    places = [i for i, _ in found]
    return (len(words), len(found), min(places, default=None), max(places, default=None),
            ",".join(sorted({label for _, label in found})))


def test_phrases_and_labels(spark, tmp_path):
    data = corpus.rows() + [(3000 + i, f"Some {s}\nMIT\tLicense" if i % 2 else s, "en", "s", 1)
                            for i, s in enumerate(STATEMENTS)]
    root = corpus.written(spark, data, tmp_path)
    got = {r.doc_id: r for r in license_labels(spark, root).collect()}
    assert len(got) == len(data)
    for i, text, *_ in data:
        r = got[i]
        assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == base(text), text
        assert 0 <= r.score <= 1 and (r.score > 0) == bool(r.labels)
        assert set(r.base_labels.split(",")) - {""} <= set(r.labels.split(","))
    for i, (text, labels) in enumerate(STATEMENTS.items()):
        want = set(labels.split(",")) | ({"mit"} if i % 2 else set())
        assert set(got[3000 + i].labels.split(",")) - {""} == want - {""}, text


def test_rules_need_their_keywords():
    """A rule's own name must not be hidden by its keyword."""
    assert len(rules()) > 300
    for text, label in {"mozilla public license 1 1": "mpl-1.1", "zlib license": "zlib",
                        "spdx license identifier isc": "isc", "published under cc0 1 0": "cc0-1.0",
                        "creative commons attribution share alike 4 0": "cc-by-sa-4.0"}.items():
        assert [d.label for d in license_scan.detect(text)] == [label]


def test_short_statements():
    for text, label in {
            "code is bsd 3 clause": "bsd-3-clause", "this is gplv3": "gpl-3.0", "lgplv3": "lgpl-3.0",
            "agplv3 or later": "agpl-3.0", "gplv2": "gpl-2.0", "lgpl 2 1": "lgpl-2.1", "lgplv2": "lgpl-2.0",
            "spdx license identifier mit": "mit", "licensed under mit": "mit",
            "spdx license identifier mit 0": "mit-0", "licensed under apache2": "apache-2.0"}.items():
        assert [d.label for d in license_scan.detect(text)] == [label], text


def test_every_license_is_found_by_its_identifier():
    for label in {r.label for r in rules()}:
        text = "spdx license identifier " + label.replace("mit-expat", "expat").replace("-", " ").replace(".", " ")
        assert label in [d.label for d in license_scan.detect(text)], text


def test_license_texts():
    """Each license's own opening words, as they stand after normalisation."""
    bsd = ("redistribution and use in source and binary forms with or without modification are permitted "
           "provided that the following conditions are met 1 redistributions must retain the notice ")
    for text, label in {
            "permission is hereby granted free of charge to any person obtaining a copy of this software and": "mit",
            "permission to use copy modify and or distribute this software for any purpose with or without fee "
            "is hereby granted": "isc",
            bsd: "bsd-2-clause", bsd + "3 neither the name of the holder nor": "bsd-3-clause",
            bsd + "3 all advertising materials mentioning features 4 neither the name of": "bsd-4-clause",
            "this is free and unencumbered software released into the public domain": "unlicense",
            "under the terms of the gnu general public license as published by the free software foundation "
            "either version 3 of the license": "gpl-3.0",
            "creative commons cc0 1 0 universal": "cc0-1.0", "cc0 1 0 universal": "cc0-1.0"}.items():
        assert [d.label for d in license_scan.detect(text)] == [label], text


def test_many_statements_in_one_text():
    statements = ["licensed under mit", "the bsd 3 clause license", "gplv3", "see the apache license 2 0"]
    text = " and ".join(statements * 5000)
    found = license_scan.detect(text)
    assert [d.label for d in found] == ["mit", "bsd-3-clause", "gpl-3.0", "apache-2.0"] * 5000
    assert len(license_scan.phrase_places(text)) == 5000


def test_empty_table(spark, tmp_path):
    assert license_labels(spark, corpus.written(spark, [], tmp_path)).count() == 0
