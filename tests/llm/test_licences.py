import textwrap

import pytest

from jobmill.llm.licence_notices import LOOKALIKES, NOTICES
from jobmill.llm.licences import (
    LicenceTrainingConfig,
    classify_paragraphs,
    fit_licence_model,
    scan_licences,
)
from jobmill.storage.workspace import Workspace
from tests.comparison import collect_rows
from tests.llm.corpus import documents, generate_text, uses_python_worker

# Synthetic examples held out from training.
HELD_OUT_LICENCES = {
    "This project is released under the MIT license, see the file COPYING.": "MIT",
    'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file otherwise.': "Apache",
    "This work is licensed under the GNU General Public License, version 2.": "GPL",
    "The code is licensed under the GNU Lesser General Public License.": "LGPL",
    "Our server is licensed under the GNU Affero General Public License": "AGPL",
    "Photos are licensed under CC BY-SA 3.0": "CC-BY-SA",
    "licensed under cc by-nc 2.5": "CC-BY-NC",
    "Copyright 2020 Example Ltd. ALL RIGHTS RESERVED": "proprietary",
    "He was released from MIT hospital.": "unknown",
    "Human rights are not reserved for some.": "unknown",
    "Licensed under the Frobnitz License, Version 2.0.": "unknown",
    "Released under the Zlib License.": "unknown",
}


@pytest.fixture(scope="module")
def model(spark):
    rows = [(doc_id, generate_text(doc_id, 20)) for doc_id in range(300)]
    rows += [(None, "a"), (300, None), (301, "All rights reserved.")]
    with Workspace(spark) as workspace:
        return fit_licence_model(documents(spark, rows), workspace)


def predict_licences(spark, model, texts):
    predictions = collect_rows(
        scan_licences(documents(spark, list(enumerate(texts))), model),
        "doc_id",
        "licence",
    )
    return {text: licence for text, (_, licence) in zip(texts, predictions)}


def test_distinguishes_standard_notices_from_lookalikes(spark, model):
    expected = {
        text: family
        for family, texts in (NOTICES | {"unknown": LOOKALIKES}).items()
        for text in texts
    }
    assert predict_licences(spark, model, expected) == expected


def test_classifies_held_out_examples(spark, model):
    assert predict_licences(spark, model, HELD_OUT_LICENCES) == HELD_OUT_LICENCES


def test_returns_one_row_per_edge_case_document(spark, model):
    wrapped_notice = textwrap.indent(textwrap.fill(NOTICES["LGPL"][-1], 30), "# ")
    two_notices = (
        f"{generate_text(1)}.\nAll rights reserved.\r\nReleased under the MIT License."
    )
    rows = [
        (1, None),
        (2, ""),
        (3, f"{generate_text(2, 60_000)} {wrapped_notice}"),
        (4, two_notices),
        (4, two_notices),
        (None, NOTICES["BSD"][0]),
    ]
    scan_results = scan_licences(documents(spark, rows), model)
    assert not uses_python_worker(scan_results)
    expected = [
        (None, ["BSD"]),
        (1, []),
        (2, []),
        (3, ["LGPL"]),
        *[(4, ["MIT", "proprietary"])] * 2,
    ]
    assert collect_rows(scan_results, "doc_id", "families") == expected


def test_prediction_without_matching_notice_text_is_unconfirmed(spark, model):
    scrambled_docs = documents(
        spark,
        [(1, "Intro.\n" + " ".join(reversed(" ".join(NOTICES["Apache"]).split())))],
    )
    paragraphs = classify_paragraphs(scrambled_docs, model)
    assert collect_rows(paragraphs, "paragraph_no", "family", "confirmed") == [
        (1, "Apache", False)
    ]
    assert collect_rows(
        scan_licences(scrambled_docs, model), "licence", "unconfirmed"
    ) == [("unknown", 1)]


def test_trains_on_custom_notices_with_empty_corpus(spark, workspace):
    config = LicenceTrainingConfig(
        notices={"house": ["Shared under the house rules of the example club."]},
        variants=8,
    )
    custom_model = fit_licence_model(documents(spark, []), workspace, config)
    assert scan_licences(documents(spark, []), custom_model).isEmpty()
    expected = {
        "shared under the house rules of the example club": "house",
        "a house": "unknown",
    }
    assert predict_licences(spark, custom_model, expected) == expected
