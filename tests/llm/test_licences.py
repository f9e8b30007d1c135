"""Tests for licence detection, using synthetic notices whose wording is not in the classifier's training data."""

from __future__ import annotations

import re
import textwrap

import pytest

from spreadloom.llm.licences import fit_licence_model, with_licences
from tests.llm.support import make_documents, edge_case_rows, random_text
from tests.support import make_df, collect_sorted_rows

UNSEEN_LICENCE_CASES = {
    "The code may be used under the MIT licence.": ["mit"],
    "Our library is open source (Apache License 2.0), see the repository.": ["apache"],
    "It ships under the GNU Lesser General Public License, version 3.": ["lgpl"],
    "You may copy it under the GNU General Public License, version 2 or later.": [
        "gpl"
    ],
    "The server is covered by the GNU Affero General Public License.": ["agpl"],
    "// SPDX-License-Identifier: BSD-3-Clause": ["bsd"],
    "Photo by a reader, CC BY-SA 4.0": ["cc-by-sa"],
    "Figures are shared under CC BY 4.0.": ["cc-by"],
    "These notes are offered under CC BY-NC-SA 4.0.": ["cc-by-nc"],
    "© 2031 Example Press. ALL RIGHTS RESERVED.": ["proprietary"],
    "This work is licensed under the Fernhill Community License.": ["unknown"],
    "Wir fahren mit dem Rad.": [],
    "A professor at MIT released a study of public transport.": [],
    "Two Apache helicopters flew over the harbour.": [],
    "You need a fishing license for the lake, and all boats must be reserved.": [],
}
# Unlike the synthetic notices, these are quoted from the published licences.
GNU_HEADER_TEMPLATE = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {}General "
    "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
    "option) any later version."
)
PUBLISHED_LICENCE_TEXTS = {
    "bsd": "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
    "that the following conditions are met:",
    "mit": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
    'associated documentation files (the "Software"), to deal in the Software without restriction, including without '
    "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
    "Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:",
    "gpl": GNU_HEADER_TEMPLATE.format(""),
    "lgpl": GNU_HEADER_TEMPLATE.format("Lesser "),
    "agpl": GNU_HEADER_TEMPLATE.format("Affero "),
}


@pytest.fixture(scope="module")
def model(spark):
    extra_examples = [("none", "an example"), (None, "x"), ("mit", None)]
    return fit_licence_model(
        spark, make_df(spark, extra_examples, "family string, text string")
    )


def test_classifies_unseen_notices_without_false_positives(spark, model):
    result = with_licences(
        make_documents(spark, enumerate(UNSEEN_LICENCE_CASES)), model
    )
    assert dict(result.select("text", "licences").collect()) == UNSEEN_LICENCE_CASES


def test_scans_every_paragraph_of_long_document(spark, model):
    paragraphs = [
        "Released under the MIT License.",
        *[random_text(50, seed) for seed in range(2000)],
        "All rights reserved.",
    ]
    [row] = with_licences(
        make_documents(spark, [(1, "\n".join(paragraphs * 2))]), model
    ).collect()
    assert row.licences == ["mit", "proprietary"]
    assert [notice.paragraph_no for notice in row.notices] == [0, 2001, 2002, 4003]
    assert all(
        notice.probability > 0.9 and notice.similarity == 1 for notice in row.notices
    )


def test_classifies_hard_wrapped_licences(spark, model):
    expected = {
        newline.join(textwrap.wrap(text, width)): [family]
        for family, text in PUBLISHED_LICENCE_TEXTS.items()
        for width in (25, 40, 60, 70, 80)
        for newline in ("\n", "\r\n", "\n * ")
    }
    result = with_licences(make_documents(spark, enumerate(expected)), model)
    assert dict(result.select("text", "licences").collect()) == expected


def test_consecutive_wrapped_licences_produce_one_notice_each(spark, model):
    lines = [
        "All rights reserved.",
        *textwrap.wrap(PUBLISHED_LICENCE_TEXTS["gpl"], 70),
        *textwrap.wrap(PUBLISHED_LICENCE_TEXTS["bsd"], 70),
    ]
    [row] = with_licences(
        make_documents(spark, [(1, "\n".join(lines))]), model
    ).collect()
    assert [notice[:2] for notice in row.notices] == [
        (0, "proprietary"),
        (1, "gpl"),
        (5, "bsd"),
    ]


def test_family_is_unknown_below_template_similarity_threshold(spark, model):
    docs = make_documents(
        spark,
        [
            (
                1,
                "Permission is hereby granted, free of charge, to any person obtaining a copy",
            )
        ],
    )
    [strict], [lenient] = (
        with_licences(docs, model, min_similarity).first().notices
        for min_similarity in (0.75, 0.4)
    )
    assert (strict.predicted, strict.family, lenient.family) == (
        "mit",
        "unknown",
        "mit",
    )


def test_flags_only_sample_documents_with_licence_line(spark, model, sample_dir):
    result = with_licences(spark.read.parquet(f"{sample_dir}/documents.parquet"), model)
    licence_flags = result.selectExpr(
        "text RLIKE 'License|rights reserved'", "size(licences) > 0"
    )
    assert collect_sorted_rows(licence_flags.distinct()) == [
        (False, False),
        (True, True),
    ]


def test_edge_case_rows_have_no_licence_and_plan_has_no_python_udf_or_shuffle(
    spark, model, capsys
):
    result = with_licences(make_documents(spark, edge_case_rows()).checkpoint(), model)
    assert collect_sorted_rows(result.select("licences", "notices")) == [
        ([], [])
    ] * len(edge_case_rows())
    result.explain()
    assert not re.search("Python|Arrow|Pandas|Exchange", capsys.readouterr().out)
    assert with_licences(make_documents(spark, []), model).collect() == []
