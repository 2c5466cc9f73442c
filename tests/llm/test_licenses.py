import random
import re
from importlib import metadata
from itertools import pairwise

import numpy as np
import pytest

from groundtime.llm.license_catalogue import read_full_texts
from groundtime.llm.licenses import (
    CATALOGUE,
    LicenseModel,
    classify_paragraphs,
    scan_licenses,
    train_license_model,
)
from tests.llm.corpus import documents, generate_text

# Synthetic notices whose wording does not appear in the training data.
HELD_OUT_NOTICES = {
    "This project is licensed under the MIT licence - see the LICENSE file for details.": "MIT",
    "Copyright 2020 Acme. All rights reserved. Licensed under the MIT License.": "MIT",
    '# Licensed under the Apache License, Version 2.0 (the "License");\n# you may not use it otherwise.': "Apache",
    "// SPDX-License-Identifier: GPL-2.0-or-later": "GPL",
    "The program is distributed under the terms of the GNU General\nPublic License, version 2.": "GPL",
    "Our library is released under the GNU Lesser General Public License v2.1.": "LGPL",
    "The server is available under the GNU Affero General Public License.": "AGPL",
    "Code released under the BSD 3-Clause License by the authors.": "BSD",
    "This add-on is licensed under the Mozilla Public License 2.0.": "MPL",
    "Author: Acme\nLicence: MIT": "MIT",
    "The game is licensed under GPLv3 or later.": "GPL",
    "Photo licensed under CC BY 2.0.": "CC-BY",
    "Text is available under the Creative Commons Attribution-ShareAlike License; more terms may apply.": "CC-BY-SA",
    "This chart is licensed under CC BY-NC 3.0.": "CC-BY-NC",
    "The song is released under CC BY-ND 3.0.": "CC-BY-ND",
    "The data are released under CC0.": "public-domain",
    "© 2019 Acme Inc. ALL RIGHTS RESERVED": "proprietary",
}
NO_KNOWN_LICENCE = [
    "Wir fahren mit dem Zug.",
    "The MIT campus is open to the general public.",
    "An Apache helicopter landed.",
    "This tool is not licensed under the MIT License.",
    "This code is no longer licensed under the MIT License.",
    "Licensed under the Acme Community License.",
    "You need a license to fish here, and the best spots are reserved.",
]


@pytest.fixture(scope="module")
def model(spark):
    return train_license_model(spark)


def test_classifies_held_out_notices_without_false_positives(spark, model):
    assert not set(HELD_OUT_NOTICES) & {
        text for texts in CATALOGUE.values() for text in texts
    }
    rng = random.Random(0)
    expected = HELD_OUT_NOTICES | dict.fromkeys(NO_KNOWN_LICENCE, "unknown")
    rows = [
        (doc_id, f"{generate_text(rng, 90)}\n\n{text}\n\n{generate_text(rng, 50)}")
        for doc_id, text in enumerate(expected)
    ]
    results = sorted(scan_licenses(documents(spark, rows), model).collect())
    assert dict(zip(expected, (row.license for row in results))) == expected


def test_non_notices_are_unknown_and_reworded_notice_is_unconfirmed(spark, model):
    mention = "I once read the GNU Affero General Public License."
    texts = [
        *NO_KNOWN_LICENCE[:3],
        mention,
        "Licensed under GNU's Affero General Public License.",
    ]
    *non_notices, reworded = sorted(
        classify_paragraphs(documents(spark, list(enumerate(texts))), model).collect()
    )
    assert [(row.family, row.probability > 0.5) for row in non_notices] == [
        ("unknown", True)
    ] * 4
    assert (reworded.family, reworded.confirmed) == ("AGPL", False)


def test_scan_handles_edge_cases_and_multiple_notices(
    spark, model, odd_rows, no_documents
):
    two_notices = (
        "Released under the MIT License.\nSome text.\nLicensed under CC BY-NC 4.0."
    )
    rows = [
        *odd_rows,
        (1, two_notices),
        (1, two_notices),
        (None, "All rights reserved."),
        (2, odd_rows[3][1] + "\n\n" + two_notices),
    ]
    scanned_df = scan_licenses(documents(spark, rows), model)
    assert "Python" not in scanned_df._jdf.queryExecution().executedPlan().toString()
    results = {row.doc_id: row for row in scanned_df.collect()}
    assert set(results) == {doc_id for doc_id, _ in rows}
    assert [(notice.paragraph, notice.family) for notice in results[1].notices] == [
        (0, "MIT"),
        (2, "CC-BY-NC"),
    ]
    assert [notice.probability for notice in results[1].notices] == [
        notice.probability for notice in results[2].notices
    ]
    licensed = {
        doc_id: row.families
        for doc_id, row in results.items()
        if row.license != "unknown"
    }
    assert licensed == {
        1: ["CC-BY-NC", "MIT"],
        2: ["CC-BY-NC", "MIT"],
        None: ["proprietary"],
    }
    assert scan_licenses(no_documents, model).collect() == []


def test_detects_exactly_the_notices_in_sample_corpus(spark, model, small_dir):
    markers = {
        "MIT L": "MIT",
        "Apache": "Apache",
        "GNU Gen": "GPL",
        "BY-NC": "CC-BY-NC",
        "rights res": "proprietary",
    }
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    expected = {
        doc.doc_id: sorted(
            family for marker, family in markers.items() if marker in doc.text
        )
        for doc in docs.collect()
    }
    assert {
        row.doc_id: row.families for row in scan_licenses(docs, model).collect()
    } == expected


def test_full_license_files_resolve_to_one_family(spark, model):
    """Installed packages' license files are not in the training data; the full texts share passages with each other."""
    packages = {
        "pytest": "MIT",
        "pluggy": "MIT",
        "py4j": "BSD",
        "xxhash": "BSD",
        "hypothesis": "MPL",
    }
    texts = [
        (family, text)
        for family, versions in read_full_texts().items()
        for text in versions
    ]
    for package, family in packages.items():
        texts += [
            (family, file.read_text())
            for file in metadata.files(package)
            if file.name.startswith("LICENSE")
        ]
    results = sorted(
        scan_licenses(
            documents(spark, list(enumerate(text for _, text in texts))), model
        ).collect()
    )
    assert [(row.license, row.families) for row in results] == [
        (family, [family]) for family, _ in texts
    ]


def test_paragraph_scores_match_reference_softmax_and_template_similarity(spark, model):
    texts = [
        text for text in [*HELD_OUT_NOTICES, *NO_KNOWN_LICENCE] if "\n" not in text
    ]
    results = sorted(
        classify_paragraphs(
            documents(spark, list(enumerate(texts)) * 2), model
        ).collect()
    )
    vocabulary = list(model.weights)
    for text, row in zip(texts, results, strict=True):
        words = re.findall(r"[^\W_]+", text.lower().replace("licenc", "licens"))
        ngrams = {*words, *map(" ".join, pairwise(words))} & set(vocabulary)
        odds = np.exp(
            np.sum(
                [model.intercepts, *(model.weights[ngram] for ngram in ngrams)], axis=0
            )
        )
        p_unknown = 1 / (
            1 + np.exp(model.slope * np.log(odds[:-1].sum() / odds[-1]) + model.shift)
        )
        probabilities = dict(
            zip(model.families, (1 - p_unknown) * odds[:-1] / odds[:-1].sum()),
            unknown=p_unknown,
        )
        family = max(probabilities, key=probabilities.get)
        templates = [
            template["features"] for template in model.templates.get(family, [])
        ]
        similarity = max(
            (
                np.mean([vocabulary[i] in ngrams for i in features])
                for features in templates
            ),
            default=0,
        )
        assert row.family == family
        assert (row.probability, row.similarity) == pytest.approx(
            (probabilities[family], similarity)
        )


def test_tie_on_support_and_odds_selects_first_notice(spark):
    weights = {"red ink": [9.0, 0.0, 0.0], "blue ink": [0.0, 9.0, 0.0]}
    templates = {
        family: [{"features": [i], "fits": [family]}]
        for i, family in enumerate(["red", "blue"])
    }
    tied_model = LicenseModel(["red", "blue"], [0.0] * 3, weights, 1.0, 0.0, templates)
    docs = documents(spark, [(1, "Red ink.\nBlue ink."), (2, "Blue ink.\nRed ink.")])
    results = sorted(scan_licenses(docs, tied_model).collect())
    assert [(row.license, row.families) for row in results] == [
        ("red", ["blue", "red"]),
        ("blue", ["blue", "red"]),
    ]


def test_read_full_texts_infers_family_from_file_name(tmp_path):
    for name in ["CC-BY-4.0.txt", "CC-BY-SA-4.0.txt", "CC0-1.0", "EPL-1.0", "EPL-2.0"]:
        (tmp_path / name).write_text(name)
    assert read_full_texts(str(tmp_path)) == {
        "CC-BY": ["CC-BY-4.0.txt"],
        "CC-BY-SA": ["CC-BY-SA-4.0.txt"],
        "public-domain": ["CC0-1.0"],
        "EPL": ["EPL-1.0", "EPL-2.0"],
    }
