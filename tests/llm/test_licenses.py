import random
import re

import pytest

from openbell.llm import plans, sql
from openbell.llm.license_automata import WordAutomaton, tokenize_license_text
from openbell.llm.licenses import find_licenses
from tests.helpers import assert_same_rows, plan_text
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_dataframe,
    query,
    add_clashing_columns,
    write_corpus,
)

# Public BSD license text with a fictitious copyright holder.
BSD = """Redistribution and use in source and binary forms, with or without modification, are
permitted provided that the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions
and the following disclaimer.
* Redistributions in binary form must reproduce the above copyright notice, this list of conditions
and the following disclaimer in the documentation and/or other materials provided with the
distribution. {} THIS SOFTWARE IS PROVIDED BY EXAMPLE WIDGETS LTD "AS IS" """
ENDORSEMENT = """3. Neither the name of Example Widgets nor the names of its contributors may be
used to endorse or promote products derived from this software without specific prior written
permission."""
NOTICES = {
    "Released under the MIT License.": ("mit", 0.8),
    "mit_license, MIT\nLICENSE and the Apache-License": ("apache,mit", 0.5),
    "Licensed under the Apache License, Version 2.0.": ("apache,apache-2.0", 0.8),
    "under the GNU General Public License, version 3.": ("gpl,gpl-3", 0.8),
    "under the terms of the GNU Affero General Public Licence v3": ("agpl-3", 0.8),
    "Licensed under CC BY-NC 4.0.": ("cc-by-nc", 0.8),
    "permit license, mit licensed, émit license, mit\xa0license": ("", 0.0),
    BSD.format(""): ("bsd-2-clause", 1.0),
    BSD.format(ENDORSEMENT): ("bsd-3-clause", 1.0),
    BSD.format("").replace("must retain", "need not retain"): ("", 0.0),
    EDGE_CASE_TEXTS[-1] + " All rights reserved": ("all-rights-reserved", 0.8),
}


@pytest.fixture(scope="module")
def notices_dir(tmp_path_factory):
    return write_corpus(
        tmp_path_factory.mktemp("c"), documents=enumerate([*NOTICES, *EDGE_CASE_TEXTS])
    )


@pytest.mark.parametrize("folder", ["data_dir", "notices_dir"])
def test_license_name_positions_match_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    actual_df = plans.scan_licenses(spark, data_dir).drop("labels", "score")
    assert_same_rows(actual_df.collect(), query(data_dir, sql.LICENSE_NAME_POSITIONS))


def test_templates_match_only_allowed_variants(spark, notices_dir):
    scanned_df = plans.scan_licenses(spark, notices_dir)
    actual = [(row.labels, row.score) for row in sorted(scanned_df.collect())]
    assert actual == [*NOTICES.values(), *[("", 0.0)] * len(EDGE_CASE_TEXTS)]
    assert plan_text(scanned_df).count("mapped(") == 1


def test_automaton_matches_equivalent_regex():
    automaton = WordAutomaton(
        "a <<beginOptional>>b <<beginOptional>>c c<<endOptional>> b<<endOptional>>"
        "<<var;name=x;words=1-3;match=[bd]>> c"
    )
    pattern = re.compile("a(b(cc)?b)?[bd]{1,3}c")
    rng = random.Random(0)
    for _ in range(3000):
        letters = "".join(rng.choices("abbccd", k=14))
        expected = [match.span() for match in pattern.finditer(letters)]
        assert automaton.spans(tokenize_license_text(" ".join(letters))) == expected


def test_match_includes_leading_and_trailing_optional_regions():
    markup = "<<beginOptional>>a<<endOptional>> b <<beginOptional>>c<<endOptional>>"
    assert WordAutomaton(markup).spans(tokenize_license_text("a b c c b")) == [
        (0, 3),
        (4, 5),
    ]


@pytest.mark.parametrize(
    "markup",
    [
        "a <<beginOptional>> b",
        "a <<endOptional>>",
        "a <<x>>",
        "",
        "a <<var;name=x;words=2-1>>",
    ],
)
def test_rejects_invalid_markup(markup):
    with pytest.raises(ValueError):
        WordAutomaton(markup)


def test_preserves_input_rows_and_other_columns(spark):
    docs = add_clashing_columns(make_dataframe(spark, [(None, "the MIT license")] * 2))
    rows = (
        find_licenses(docs).select("doc_id", "score", "n_words", "licenses").collect()
    )
    assert_same_rows(rows, [(None, "kept", 3, [("mit", "name", 0.5, 1, 3)])] * 2)
    assert find_licenses(docs.limit(0)).collect() == []
