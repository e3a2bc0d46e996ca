import re

import pytest

from kicau.llm import licence
from tests.llm.rows import ODD, SCHEMA, documents, prose


def plain_scan(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    found = [
        (k, label) for phrase, label in licence.NOTICES.items()
        for k in range(len(words)) if words[k : k + len(phrase.split())] == phrase.split()
    ]
    starts = [k for k, _ in found]
    return len(words), len(found), min(starts, default=None), max(starts, default=None), ",".join(sorted({x for _, x in found}))


def test_base_notices_match_a_word_by_word_search(spark):
    texts = [*ODD, "Under the MIT License. under-the-mit licenses", "under the mit license under the mit license",
             "Apache License,\nVersion 2.0; CC BY-NC 4.0", "éunder the mit license", "cc  by\tnc" * 3,
             f"{prose(1, 5000)} apache license version 2 {prose(2, 5000)}", "cc by nc"]
    docs = documents(spark, texts)
    found = {r.doc_id: r for r in licence.scan(docs).collect()}
    for row in docs.collect():
        r = found[row.doc_id]
        assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == plain_scan(row.text)
        assert set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(","))
        assert 0 <= r.score <= 1


@pytest.mark.parametrize(("expression", "labels", "freedom"), [
    ("MIT", {"mit"}, 0.9),
    ("MIT OR GPL-2.0-only AND CC-BY-NC-4.0", {"mit", "gpl-2", "cc-by-nc"}, 0.9),
    ("(MIT OR GPL-2.0-only) AND CC-BY-NC-4.0", {"mit", "gpl-2", "cc-by-nc"}, 0.2),
    ("GPL-3.0-or-later WITH Classpath-exception-2.0 OR Apache-2.0 */", {"gpl-3", "apache-2"}, 0.9),
    ("((MIT AND", {"mit"}, 0.9),
    ("Own-Terms-1.0.", {"own-terms-1.0"}, 0.1),
    ("MIT MIT GPL", {"mit"}, 0.9),
    (") OR MIT", set(), 0.0),
    ("", set(), 0.0),
])
def test_expressions(expression, labels, freedom):
    assert licence.evaluate(expression) == (labels, freedom)


def test_identifier_tags_add_labels(spark):
    docs = documents(spark, ["// SPDX-License-Identifier: MIT OR Apache-2.0\nx = 1", "spdx license identifier", "GNU General Public License, version 3"])
    assert [(r.n_base, r.base_labels, r.labels) for r in licence.scan(docs).orderBy("doc_id").collect()] == [
        (0, "", "apache-2,mit"), (0, "", ""), (0, "", "gpl-3")]
    assert licence.scan(spark.createDataFrame([], SCHEMA)).count() == 0
    assert licence.scan(docs.selectExpr("*", "1 as id", "2 as labels")).count() == 3


def test_identifiers_match_as_a_whole():
    wanted = {
        "MIT": "mit", "MITNFA": "mitnfa", "CC-BY-4.0": "cc-by", "CC-BY-3.0-US": "cc-by", "CC-BY-ND-4.0": "cc-by-nd", "CC-BY-NC-SA-4.0": "cc-by-nc",
        "GPL-2.0-or-later": "gpl-2", "GPL-3.0+": "gpl-3", "LGPL-2.1-only": "lgpl", "Apache-2.0.": "apache-2", "ISC": "isc", "EPL-2.0": "epl", "CC0-1.0": "public-domain",
    }
    assert {k: licence.evaluate(k)[0] for k in wanted} == {k: {v} for k, v in wanted.items()}
