"""License detection tests using synthetic notices and malformed SPDX tags."""

import pytest

from ratemill.llm.license_expressions import evaluate_expression
from ratemill.llm.licenses import drop_restricted, scan_licenses
from tests.helpers import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    split_words,
    prose,
    with_clashing_columns,
)


@pytest.mark.parametrize(
    ("line", "text", "restriction"),
    [
        ("MIT", "mit", 0.2),
        ("Apache-2.0 */ and so on", "apache-2", 0.2),
        ("GPL-3.0-only OR MIT. And more", "gpl-3 OR mit", 0.2),
        (
            "MIT or GPL-2.0-or-later and CC-BY-NC-4.0",
            "mit OR gpl-2+ AND cc-by-nc-4",
            0.2,
        ),
        ("(MIT OR GPL-2.0+) AND CC-BY-NC-4.0", "(mit OR gpl-2+) AND cc-by-nc-4", 1.0),
        (
            "MIT AND GPL-2.0 WITH Classpath-exception",
            "mit AND gpl-2 WITH classpath-exception",
            0.5,
        ),
        ("((LGPL-2.1))) rest", "lgpl-2.1", 0.5),
        ("LicenseRef-Own", "licenseref-own", 0.8),
    ],
)
def test_normalizes_and_scores_expressions(line, text, restriction):
    assert (evaluate_expression(line).text, evaluate_expression(line).restriction) == (
        text,
        restriction,
    )


@pytest.mark.parametrize(
    "line", ["", "OR MIT", "MIT AND", "(MIT", "()", "(MIT OR ISC) WITH x"]
)
def test_rejects_malformed_expressions(line):
    with pytest.raises(ValueError):
        evaluate_expression(line)


def test_notices_and_tags_match_on_word_boundaries(spark):
    cases = {
        "Released UNDER the\n  MIT-License.": (["mit"], 0.2, [1]),
        "thunder the mit license; under the mit licenses; cc by ncé": ([], 0.0, []),
        "cc by nc cc by nc, Apache License Version 2": (
            ["apache-2", "cc-by-nc"],
            1.0,
            [0, 3, 6],
        ),
        "GNU General Public License, version 3": (["gpl-3"], 0.7, [0, 0]),
        "é // SPDX-License-Identifier: GPL-3.0 OR MIT\nAND x": (
            ["gpl-3", "mit"],
            0.2,
            [1],
        ),
        "SPDX-License-Identifier: ( SPDX-License-Identifier: ISC": (
            ["isc", "unreadable-tag"],
            0.8,
            [0, 3],
        ),
        f"{prose(0, 50_000)} all rights reserved": (
            ["all-rights-reserved"],
            1.0,
            [50_000],
        ),
        "under the": ([], 0.0, []),
        "mit license": ([], 0.0, []),
    }
    docs = with_clashing_columns(documents(spark, list(cases), partitions=1))
    findings_df = scan_licenses(docs.sortWithinPartitions("doc_id"))
    assert findings_df.select("labels", "score", "places.word").collect() == list(
        cases.values()
    )
    allowed_df = drop_restricted(docs)
    assert allowed_df.dtypes == docs.dtypes
    assert sorted(row.doc_id for row in allowed_df.collect()) == [0, 1, 4, 7, 8]


def test_edge_case_rows_have_no_findings(spark):
    texts = EDGE_CASE_TEXTS * 2
    ids = [None, *range(6)] * 2
    expected = [
        (doc_id, len(split_words(text)), [], [], None, 0.0)
        for doc_id, text in zip(ids, texts)
    ]
    assert_same_rows(scan_licenses(documents(spark, texts, ids)), expected)


def test_evaluates_expression_with_many_licenses():
    names = [*(f"own-{i}" for i in range(50_000)), "mit"]
    terms = evaluate_expression(" OR ".join(names))
    assert (terms.text, terms.licenses, terms.restriction) == (
        " OR ".join(names),
        set(names),
        0.2,
    )
