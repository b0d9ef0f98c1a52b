"""Tests for the license classifier on synthetic notices that are not in its training data."""

import re
import textwrap

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from salesnest.llm import queries
from salesnest.llm.licenses import default_model, fit_license_model, scan_licenses
from salesnest.llm.licenses.classifier import WORD_PATTERN, bigrams
from salesnest.llm.licenses.notices import TEMPLATES
from tests.llm.corpus import (
    documents,
    make_df,
    collect_ordered_column,
    make_numbered_documents,
    generate_prose,
)
from tests.support import assert_rows_equal, get_executed_plan, collect_rows

HELD_OUT = {
    "Use of this source code is governed by an MIT license found in the root folder.": "MIT",
    '# Licensed to you under the Apache License, Version 2.0 (the "License");': "Apache",
    "You may share it on the conditions of the GNU General Public License as published.": "GPL",
    "The library falls under the GNU Lesser General Public License, edition 2.1.": "LGPL",
    "Our server code is covered by the GNU Affero General Public License.": "AGPL",
    "This file is subject to the terms of the Mozilla Public License, v. 2.0.": "MPL",
    "// SPDX-License-Identifier: BSD-3-Clause": "BSD",
    "Photo by a neighbour, CC BY-SA 3.0, cropped": "CC-BY-SA",
    "Slides shared as CC BY-NC-SA 2.5 for teaching": "CC-BY-NC",
    "Open access under a Creative Commons Attribution 4.0 International License": "CC-BY",
    "© 1999 THE HARBOUR PRESS — ALL RIGHTS RESERVED": "proprietary",
    "The dataset carries a public domain dedication.": "public-domain",
    "Er kam mit dem Zug und ging mit ihr.": "unknown",
    "My fishing license expired, so all plans are off.": "unknown",
    "The Apache lived on the plains; the general public knew little.": "unknown",
    "Shared under the Orchard Community License, version 9.": "unknown",
}


def test_classifies_held_out_notices(spark):
    actual = collect_ordered_column(
        scan_licenses(make_numbered_documents(spark, HELD_OUT), default_model()),
        "license",
    )
    assert dict(zip(HELD_OUT, actual)) == HELD_OUT


@pytest.mark.parametrize("line_break", ["\n", "\r\n", "\n * "])
def test_detects_notices_regardless_of_line_wrapping(spark, line_break):
    cases = [
        (
            line_break.join(
                textwrap.wrap(f"{'lantern ' * num_prefix_words}{text}", 72)
            ),
            family,
        )
        for text, family in HELD_OUT.items()
        for num_prefix_words in range(9)
    ]
    scanned_df = scan_licenses(
        make_numbered_documents(spark, [text for text, _ in cases]), default_model()
    )
    assert collect_ordered_column(scanned_df, "license") == [
        family for _, family in cases
    ]


def test_short_lines_and_complete_sentences_are_not_merged(spark):
    lines = [
        "SPDX-License-Identifier: Apache-2.0",
        "The drawings of the harbour are released under the MIT License.",
        "The photographs of the orchard are shared as CC BY-SA 4.0",
        "",
        "All rights reserved",
    ]
    row = scan_licenses(
        make_numbered_documents(spark, ["\n".join(lines)]), default_model()
    ).first()
    assert row.families == ["Apache", "CC-BY-SA", "MIT", "proprietary"]


def test_spark_probabilities_match_numpy_reference(spark):
    model = default_model()
    actual = collect_ordered_column(
        scan_licenses(
            make_numbered_documents(spark, HELD_OUT), model, min_probability=0
        ),
        "notices",
    )
    assert np.argmax(model.bias) == 0
    for text, notices in zip(HELD_OUT, actual):
        ngrams = {
            *re.findall(WORD_PATTERN, text.lower()),
            *bigrams(text),
        } & model.weights.keys()
        exp_logits = np.exp(
            np.sum([model.bias, *map(model.weights.get, ngrams)], axis=0)
        )
        expected = [
            (
                model.families[exp_logits.argmax()],
                pytest.approx(exp_logits.max() / exp_logits.sum()),
            )
        ]
        assert [notice[1:3] for notice in notices] == (
            expected if exp_logits.argmax() else []
        )


def test_prediction_is_unconfirmed_without_template_match(spark):
    row = scan_licenses(
        make_numbered_documents(spark, ["GNU, or Lesser General LGPL"]), default_model()
    ).first()
    assert [(notice.family, notice.confirmed) for notice in row.notices] == [
        ("LGPL", False)
    ]
    assert row.license == "unknown"


def test_handles_edge_cases_and_column_name_conflicts(spark):
    long_text = f"All rights reserved.\n{generate_prose(200_000)}\nReleased under the MIT License."
    docs = documents(
        spark, [(1, None), (2, ""), (2, ""), (None, long_text), (3, "CC0 1.0\nCC0 1.0")]
    )
    scanned_df = scan_licenses(docs.withColumn("families", lit(1)), default_model())
    expected = [
        (1, []),
        (2, []),
        (2, []),
        (None, ["MIT", "proprietary"]),
        (3, ["public-domain"]),
    ]
    assert_rows_equal(scanned_df.select("doc_id", "families"), expected)
    assert scan_licenses(make_numbered_documents(spark, []), default_model()).isEmpty()


def test_learns_new_license_family_from_labeled_paragraphs(spark):
    license_name = "Orchard Community License"
    rows = [
        (f"{generate_prose(4, seed)} {license_name}", "orchard") for seed in range(40)
    ]
    rows += [(generate_prose(8, seed), None) for seed in range(40)] + [(None, None)]
    labeled_df = make_df(spark, rows, "paragraph string, family string")
    model = fit_license_model(labeled_df, TEMPLATES | {"orchard": [license_name]})
    assert (
        collect_ordered_column(
            scan_licenses(make_numbered_documents(spark, HELD_OUT), model), "license"
        )[-1]
        == "orchard"
    )


def test_scans_sample_corpus_without_python_udfs_or_shuffles(spark, sample_data):
    data_dir = str(sample_data / "sf0.01")
    scanned_df = queries.license_notices(spark, data_dir)
    assert not re.search("Python|Arrow|Exchange", get_executed_plan(scanned_df))
    docs = queries.read_table(spark, data_dir, "documents")
    expected_ids = collect_rows(
        docs.filter(col("text").rlike("(?i)licen|rights reserved")), "doc_id"
    )
    assert_rows_equal(
        scanned_df.filter("license != 'unknown'").select("doc_id"), expected_ids
    )
