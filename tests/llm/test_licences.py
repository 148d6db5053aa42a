"""Licence notices with held-out wordings are classified by family. The short notices here are synthetic."""

import re
from itertools import pairwise
from pathlib import Path

import numpy as np
import pytest

from billwright.llm.licences import LicenceModel, scan_licences, train_licence_model
from tests.llm.support import create_corpus_df, sort_rows, make_edge_case_rows

NOTICES = {
    "Our code is MIT licensed, so enjoy it.": "MIT",
    "# Permission is hereby granted, free of charge, to any person\n# obtaining a copy of this software and associated "
    'documentation files (the "Software")': "MIT",
    '// Licenced under the Apache Licence, Version 2.0 (the "License");\n// see NOTICE': "Apache",
    "You should have received a copy of the GNU General Public License along with it.": "GPL",
    "Covered by the GNU Lesser General Public License, version 2.1 or later.": "LGPL",
    "This server runs under the GNU Affero General Public License.": "AGPL",
    "Photo by Ana, CC BY-SA 4.0": "CC-BY-SA",
    "Photo by Ana, CC BY-NC 4.0": "CC-BY-NC",
    "Photo by Ana, CC BY 4.0": "CC-BY",
    "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.": "MPL",
    "© 2021 Example Ltd. ALL RIGHTS RESERVED": "proprietary",
    "Licensed under the Friendly Badger License.": "unknown",
    "Released under the Common Development and Distribution License.": "unknown",
    "Wombat Public License\n\nThis license is short.\n\nIt differs from the GNU General Public License.": "unknown",
    "This tool is not licensed under the GPL.": "unknown",
    "It is not released under the GPL-3.0, but under the MIT License.": "MIT",
    "His license was taken away after the accident.": "unknown",
    "Er kam mit dem Zug.": "none",
    "ER KAM MIT DEM ZUG!": "none",
    "She studied at MIT.": "none",
    "The ISC met on Monday.": "none",
}


@pytest.fixture(scope="module")
def model(spark, data_dir):
    docs_df = spark.read.parquet(str(data_dir / "sf0.1/documents.parquet"))
    return train_licence_model(
        docs_df.unionByName(
            create_corpus_df(spark, make_edge_case_rows()), allowMissingColumns=True
        )
    )


def test_classifies_held_out_notices_and_edge_cases(spark, model):
    rows = make_edge_case_rows(*NOTICES)
    scanned_df = scan_licences(create_corpus_df(spark, rows), model)
    assert sort_rows(scanned_df.select("doc_id", "licence").collect()) == sort_rows(
        (doc_id, NOTICES.get(text, "none")) for doc_id, text in rows
    )
    assert "Python" not in scanned_df._jdf.queryExecution().executedPlan().toString()


def test_detects_licence_names_without_licensing_keywords(spark, model):
    expected_families = {
        "This code is under Apache-2.0.": ["Apache"],
        "License\n\nBSD-3-Clause": ["BSD"],
        "License\n\nMIT": ["MIT"],
        "mpl 2.0": ["MPL"],
        "EPL-2.0": ["EPL"],
        "This code is under ISC.": ["ISC"],
        "The Apache helicopter landed.": [],
        "SPDX-License-Identifier: MIT OR Apache-2.0": ["Apache", "MIT"],
        "Use it under the MIT License or the GPL.": ["GPL", "MIT"],
        "Copyright 2020 Example.\nAll rights reserved.\n\nUse is governed by a BSD-style license.": [
            "BSD"
        ],
    }
    scanned_rows = (
        scan_licences(
            create_corpus_df(spark, list(enumerate(expected_families))), model
        )
        .orderBy("doc_id")
        .collect()
    )
    assert [row.families for row in scanned_rows] == list(expected_families.values())


def test_full_licence_text_is_not_classified_as_a_licence_it_mentions(spark, model):
    expected = {
        "GPL-2": "GPL",
        "GPL-3": "GPL",
        "LGPL-2.1": "LGPL",
        "LGPL-3": "LGPL",
        "Apache-2.0": "Apache",
        "BSD": "BSD",
        "MPL-2.0": "MPL",
        "CC0-1.0": "public-domain",
        "GFDL-1.3": "unknown",
        "Artistic": "unknown",
    }
    paths = [Path("/usr/share/common-licenses", name) for name in expected]
    if not all(map(Path.exists, paths)):
        pytest.skip("This system does not have the texts of the common licences.")
    scanned_rows = scan_licences(
        create_corpus_df(spark, list(enumerate(path.read_text() for path in paths))),
        model,
    ).collect()
    assert {
        name: row.licence
        for name, row in zip(expected, sorted(scanned_rows), strict=True)
    } == expected


def test_probabilities_match_reference_softmax(spark, model):
    texts = [
        text
        for text, licence in NOTICES.items()
        if licence != "none" and not re.search(r"\n| not | or ", text)
    ]
    for row in scan_licences(
        create_corpus_df(spark, list(enumerate(texts))), model
    ).collect():
        words = re.findall(r"[^\W_]+", texts[row.doc_id].lower())
        ngrams = {*words, *map(" ".join, pairwise(words))} & set(model.weights)
        exp_logits = np.exp(
            np.sum([model.intercepts, *map(model.weights.get, ngrams)], axis=0)
        )
        assert row.notices[0].predicted == model.classes[exp_logits.argmax()]
        assert row.notices[0].probability == pytest.approx(
            exp_logits.max() / exp_logits.sum()
        )


def test_breaks_ties_by_family_name(spark):
    weights = {"b": [0, 99, 0], "a": [0, 0, 99]}
    templates = {"A": [["a"]], "B": [["b"]]}
    confident_model = LicenceModel(
        ["unknown", "B", "A"], [0, -50, -50], weights, templates
    )
    # The second notice has the same weight as the third and sixth combined.
    text = "\n\n".join(f"license {name}" for name in "xbaxxa")
    assert scan_licences(create_corpus_df(spark, [(1, text)]), confident_model).first()[
        1:3
    ] == ("A", ["A", "B"])


def test_detects_custom_licence_names_without_licensing_keywords(spark):
    docs_df = create_corpus_df(
        spark,
        [(1, "This code is under Badger-1.1."), (2, "A badger crossed the road.")],
    )
    scanned_df = scan_licences(
        docs_df, train_licence_model(docs_df, {"Badger": ["Badger-1.1"]}, {})
    )
    assert dict(scanned_df.select("doc_id", "licence").collect()) == {
        1: "Badger",
        2: "none",
    }


def test_every_paragraph_of_a_long_text_is_scanned(spark, model):
    text = (
        "Released under the ISC License.\n"
        + "Some words.\n" * 5000
        + "Figures are licensed under CC BY-ND 4.0."
    )
    (row,) = scan_licences(create_corpus_df(spark, [(1, text)]), model).collect()
    assert row.families == ["CC-BY-ND", "ISC"] and [
        notice.paragraph_no for notice in row.notices
    ] == [1, 5002]


def test_prediction_without_template_match_is_not_confirmed(spark, model):
    (row,) = scan_licences(
        create_corpus_df(spark, [(1, "Licensed under the Eclipse Public rules.")]),
        model,
    ).collect()
    assert (row.licence, row.notices[0].predicted, row.notices[0].confirmed) == (
        "unknown",
        "EPL",
        False,
    )


def test_empty_table(spark):
    empty_df = create_corpus_df(spark, [])
    assert scan_licences(
        empty_df, train_licence_model(empty_df, {"A": ["the A License"]}, {})
    ).isEmpty()
