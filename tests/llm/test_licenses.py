import random
import re

import pytest

from leadlens.llm.license_templates import PHRASES, TEMPLATES
from leadlens.llm.licenses import Automaton, scan_licenses
from leadlens.llm.queries import license_report
from tests.llm.support import BLANK_TEXTS, documents, plain_words
from tests.support import read_records, collect_sorted_tuples


def reference_phrase_stats(text):
    words = plain_words(text)
    matches = [
        (start, label)
        for label, phrase in PHRASES
        for start in range(len(words))
        if words[start : start + len(phrase.split())] == phrase.split()
    ]
    starts = [start for start, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


def test_query_finds_all_phrase_occurrences(spark, data_dir):
    expected = sorted(
        (row["doc_id"], *reference_phrase_stats(row["text"]))
        for row in read_records(data_dir, "documents")
    )
    assert [
        row[:6] for row in collect_sorted_tuples(license_report(spark, data_dir))
    ] == expected


def test_automata_agree_with_equivalent_regexes(spark):
    patterns = {
        "a [[b]] c": "ab??c",
        "[[c]] a <<any:2>> b b": "a.{0,2}?bb",
        "b [[a [[c c]] <<any:1>>]] a [[b]]": "b(a(cc)??.??)??a",
    }
    rng = random.Random(0)
    sequences = ["".join(rng.choices("abc", k=size % 12)) for size in range(300)]
    docs = documents(spark, enumerate(map(", ".join, sequences)))
    for row in scan_licenses(
        docs, [(template, template) for template in patterns], phrases=()
    ).collect():
        expected = {
            (template, match.start())
            for template, pattern in patterns.items()
            for match in re.finditer(f"(?={pattern})", sequences[row.doc_id])
        }
        assert {(match.label, match.start) for match in row.matches} == expected


def test_mandatory_wording_must_match_exactly(spark):
    bsd_text = re.sub("<<bullet:1>>", "1.", dict(TEMPLATES)["bsd-3-clause"]).replace(
        "<<holder:12>>", "Some Made-Up Ltd"
    )
    cases = {
        bsd_text.upper(): "bsd-3-clause",
        bsd_text.replace("are permitted", "are not permitted"): "",
        "filler " * 300_000 + "Released under the MIT License.": "mit",
        "Licensed under CC BY-NC 4.0.": "cc-by,cc-by-nc-4.0",
        "under the GNU Lesser General Public License, version 2.1": "gpl,lgpl-2.1",
        "all rights": "",
        "reserved": "",
    }
    rows = sorted(
        scan_licenses(
            documents(spark, enumerate(cases)).coalesce(1).sort("doc_id")
        ).collect()
    )
    assert [row.labels for row in rows] == list(cases.values())
    assert 1 > rows[0].score > rows[2].score > rows[1].score == 0


def test_returns_one_result_per_input_row(spark):
    rows = [*((1, text) for text in BLANK_TEXTS), (None, "CC-BY, cc by")]
    blank_result = (1, 0, 0, None, None, "", "", 0.0)
    expected = [
        (None, 4, 2, 0, 2, "cc-by", "cc-by", 0.4),
        blank_result,
        blank_result,
        blank_result,
    ]
    assert (
        collect_sorted_tuples(scan_licenses(documents(spark, rows)).drop("matches"))
        == expected
    )
    assert scan_licenses(documents(spark, [])).collect() == []


@pytest.mark.parametrize("template", ["a [[b", "a ]]", "[[a]] <<x:3>>", "a <<x>>"])
def test_rejects_malformed_templates(template):
    with pytest.raises(ValueError):
        Automaton.compile(template)
