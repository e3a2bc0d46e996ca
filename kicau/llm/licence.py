"""Licence notices and identifier tags in whole texts."""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kicau.llm.texts import slices, whole

# Notice phrases whose words stand one after the other, with their labels.
NOTICES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
MORE_NOTICES = {
    "gnu general public license version 2": "gpl-2",
    "gnu general public license version 3": "gpl-3",
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl-3",
    "mozilla public license version 2": "mpl-2",
    "bsd 3 clause license": "bsd-3-clause",
    "bsd 2 clause license": "bsd-2-clause",
    "released into the public domain": "public-domain",
}
TAG = "spdx license identifier"

# Labels of identifiers, which may be followed by a version, a country, and "only", "or later" or "+".
IDENTIFIERS = {
    "cc-by": "cc-by", "cc-by-sa": "cc-by-sa", "cc-by-nd": "cc-by-nd", "cc-by-nc": "cc-by-nc", "cc-by-nc-sa": "cc-by-nc", "cc-by-nc-nd": "cc-by-nc",
    "cc0": "public-domain", "unlicense": "public-domain", "0bsd": "public-domain",
    "apache-2": "apache-2", "bsd-3-clause": "bsd-3-clause", "bsd-2-clause": "bsd-2-clause", "isc": "isc", "zlib": "zlib", "mit": "mit",
    "mpl-2": "mpl-2", "epl": "epl", "agpl-3": "agpl-3", "lgpl": "lgpl", "gpl-3": "gpl-3", "gpl-2": "gpl-2",
}
IDENTIFIER_END = r"(?:[-.]?\d+(?:\.\d+)*(?:-[a-z]{2,3})?)?(?:-only|-or-later|\+)?"
# How freely a text may be reused under each label, from 0 to 1; other labels count as 0.1.
FREEDOM = {
    "public-domain": 1.0, "mit": 0.9, "bsd-2-clause": 0.9, "bsd-3-clause": 0.9, "apache-2": 0.9, "isc": 0.9, "zlib": 0.9, "cc-by": 0.8,
    "mpl-2": 0.6, "epl": 0.5, "cc-by-sa": 0.5, "lgpl": 0.5, "gpl-2": 0.4, "gpl-3": 0.4, "agpl-3": 0.3, "cc-by-nd": 0.2, "cc-by-nc": 0.2,
}
STRENGTH = {"or": 1, "and": 2, "with": 3}
SEPARATORS = bytes(b if b >= 0x80 or chr(b).isdigit() or chr(b).islower() else ord(chr(b).lower()) if chr(b).isupper() else 32 for b in range(256))
EXPRESSION = re.compile(r"(?i)spdx-license-identifier\s*:[ \t]*([^\n\r]*)")
RESULT = (
    "id long, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double"
)


def evaluate(expression: str) -> tuple[set[str], float]:
    """Labels and freedom of a licence expression such as ``(MIT OR GPL-2.0) AND CC-BY-4.0``.

    A shunting-yard parser: "or" leaves the choice of the freer side, "and" binds to
    the stricter one, "with" adds an exception to the licence before it. Reading ends
    where the text stops being an expression; an open bracket closes there.
    """
    values: list[tuple[set[str], float]] = []
    waiting: list[str] = []

    def apply() -> None:
        (right, free), kind = values.pop(), waiting.pop()
        left, other = values.pop()
        values.append((left, other) if kind == "with" else (left | right, max(free, other) if kind == "or" else min(free, other)))

    operand = True
    for word in re.findall(r"[\w.+-]+|\S", expression.lower()):
        if operand and word == "(":
            waiting.append(word)
        elif operand and re.match(r"\w", word) and word not in STRENGTH:
            word = word.rstrip(".")
            label = next((v for k, v in IDENTIFIERS.items() if re.fullmatch(re.escape(k) + IDENTIFIER_END, word)), word)
            values.append(({label}, FREEDOM.get(label, 0.1)))
            operand = False
        elif not operand and word in STRENGTH:
            while waiting and waiting[-1] != "(" and STRENGTH[waiting[-1]] >= STRENGTH[word]:
                apply()
            waiting.append(word)
            operand = True
        elif not operand and word == ")" and "(" in waiting:
            while waiting[-1] != "(":
                apply()
            waiting.pop()
        else:
            break
    while waiting and operand:  # an operator or bracket without its right side
        operand = waiting.pop() == "("
    while waiting:
        if waiting[-1] == "(":
            waiting.pop()
        else:
            apply()
    return values[0] if values else (set(), 0.0)


def scan(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Find licence notices and identifier tags in every whole text.

    A-Z are lower-cased; words are runs of letters a-z, digits and non-ASCII characters.
    Base figures come from NOTICES: how often their words stand in a row, and the first and
    last start (words from 0, null without any). ``labels`` adds further notices and the licences of
    identifier tags. ``score`` says how freely the text may be reused: the
    strictest of all its notices and expressions, 0 without any. Null texts
    count as empty. Returns one row for every input row.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        phrases = ahocorasick.Automaton()
        for phrase, found in {**{k: (v, True) for k, v in NOTICES.items()}, **{k: (v, False) for k, v in MORE_NOTICES.items()}, TAG: (None, False)}.items():
            phrases.add_word(f" {phrase} ", (len(phrase) + 1, *found))
        phrases.make_automaton()
        for batch in slices(batches, "text"):
            rows = [_scan(phrases, raw) for raw in batch.column("text").cast(pa.binary()).to_pylist()]
            columns = [pa.array([r[k] for r in rows], kind) for k, kind in enumerate([pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64()])]
            yield pa.RecordBatch.from_arrays([batch.column("id"), *columns], [c.split()[0] for c in RESULT.split(", ")])

    rows = docs.select(F.col(id).cast("long").alias("id"), whole(text).alias("text"))
    return rows.mapInArrow(search, RESULT).withColumnRenamed("id", id)


def _scan(phrases: ahocorasick.Automaton, raw: bytes) -> tuple:
    words = raw.translate(SEPARATORS).split()
    line = (b" " + b" ".join(words) + b" ").decode("latin-1")
    places, base, labels, free = [], set(), set(), []
    for end, (length, label, is_base) in phrases.iter(line):
        if label is None:
            for expression in EXPRESSION.findall(raw.decode()) if "" not in labels else ():
                found, freedom = evaluate(expression)
                labels |= found
                free += [freedom] if found else []
            labels.add("")
            continue
        labels.add(label)
        free.append(FREEDOM[label])
        if is_base:
            base.add(label)
            places.append(end - length)
    starts = [line.count(" ", 0, place) for place in (min(places), max(places))] if places else [None, None]
    return len(words), len(places), *starts, ",".join(sorted(base)), ",".join(sorted(labels - {""})), min(free, default=0.0)
