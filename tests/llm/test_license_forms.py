"""Usual ways to state a licence, and texts that state none; the sentences are made up for the test."""

import re

from tapwire.llm.license_scan import rules, scan_licenses

FORMS = {
    "Dedicated under CC0 1.0 by its author": "cc0", "CC-0": "cc0", "Affero General Public License v3": "agpl", "see GPLv3 for details": "gpl", "LGPL-2.1-or-later": "lgpl",
    "license = Apache-2.0": "apache", "BSD-3-Clause": "bsd", "the 2-clause BSD": "bsd", "MPL-2.0": "mpl", "SPDX-License-Identifier: MIT": "mit",
    "SPDX-License-Identifier: GPL-2.0-only": "gpl", "SPDX-License-Identifier: Unheard-1.0": "spdx", "Creative Commons Attribution 4.0": "cc-by",
    "a general rule for public documents": "", "the apache helicopter has 2 seats": "", "clause 3 of the contract": "",
}


def test_usual_forms_are_found(spark):
    got = {r.doc_id: r.labels for r in scan_licenses(spark.createDataFrame(list(enumerate(FORMS)), "doc_id long, text string")).collect()}
    assert {text: got[i] for i, text in enumerate(FORMS)} == FORMS


def test_every_pattern_can_only_match_with_its_keyword():
    for keyword, _, _, pattern in rules():
        # Without optional groups, every alternative must still name the keyword.
        while (shorter := re.sub(r"\(\?:[^()]*\)\?", "", pattern)) != pattern:
            pattern = shorter
        assert all(keyword in part for part in re.sub(r"\(\?:[^()]*\)", "", pattern).split("|")), (keyword, pattern)
