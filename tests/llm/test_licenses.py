import re

import pytest

from playledger.llm import licenses, queries
from playledger.llm.license_templates import TEMPLATES, LicenseTemplate
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    write_documents,
    documents,
    generate_text,
    read_rows,
    uses_python_udf,
    with_conflicting_columns,
)

PHRASES = {
    "mit": "mit license",
    "apache": "apache license",
    "gpl": "general public license",
}
MIT_NOTICE = next(
    re.sub("[{}]", "", template.text)
    for template in TEMPLATES
    if template.name == "mit-notice"
)
NEAR_MISSES = [
    "MIT License",
    "license MIT",
    "mit\n\n--LICENSE; the Apache_License, general public public license",
    "mit licenses, submit license, mit licenseé, mit x license, MİT license",
    "mit mit license license apache license general public license mit",
    "public license",
    "mit license " * 5000,
]


def expected_phrase_matches(text):
    words = re.findall(licenses.WORD_PATTERN, (text or "").encode().lower().decode())
    matches = [
        (start, label)
        for label, phrase in PHRASES.items()
        for start in range(len(words))
        if words[start : start + phrase.count(" ") + 1] == phrase.split()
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


@pytest.mark.parametrize("corpus", ["sample", "odd", "empty"])
def test_license_name_detection_matches_brute_force(
    spark, sample_dir, tmp_path, corpus
):
    texts = EDGE_CASE_TEXTS + NEAR_MISSES if corpus == "odd" else []
    data_dir = sample_dir if corpus == "sample" else write_documents(tmp_path, texts)
    scanned_df = queries.license_scan(spark, data_dir)
    rows = scanned_df.collect()
    expected = {
        row["doc_id"]: expected_phrase_matches(row["text"])
        for row in read_rows(data_dir)
    }
    assert {row.doc_id: tuple(row)[1:6] for row in rows} == expected
    for row in rows:
        assert set(row.base_labels.split(",")) - {""} <= set(row.labels.split(","))
        assert 0.7 <= row.score <= 1 if row.labels else row.score == 0
    assert not uses_python_udf(scanned_df)


def test_notice_matching_tolerates_edits_but_requires_key_phrases(spark):
    cases = {
        "whole": f"{generate_text(1, 20)} {MIT_NOTICE}",
        "edited": MIT_NOTICE.replace("any person", "any kind human being").replace(
            "merge,", ""
        ),
        "key phrase gone": MIT_NOTICE.replace(
            "without restriction", "with one restriction"
        ),
        "phrases alone": f"Permission is hereby granted {generate_text(2, 23)} without restriction",
        "out of order": " ".join(sorted(MIT_NOTICE.split())),
    }
    scanned_df = licenses.scan_licenses(documents(spark, list(cases.values()))).orderBy(
        "doc_id"
    )
    matches_by_case = dict(
        zip(cases, (row.license_scan.matches for row in scanned_df.collect()))
    )
    assert [tuple(match) for match in matches_by_case.pop("whole")] == [
        (20, "mit-notice", "mit", 1.0)
    ]
    (edited_match,) = matches_by_case.pop("edited")
    assert 0.7 <= edited_match.score <= 1
    assert not any(matches_by_case.values())


def test_each_template_matches_its_own_text(spark):
    texts = [re.sub("[{}]", "", template.text) for template in TEMPLATES]
    for row in licenses.scan_licenses(documents(spark, texts)).collect():
        scores = {match.template: match.score for match in row.license_scan.matches}
        assert scores[TEMPLATES[row.doc_id].name] == 1


def test_handles_duplicate_rows_null_ids_and_extra_columns(spark):
    docs_df = with_conflicting_columns(
        documents(spark, [(None, "CC BY-NC 4.0")] * 2), "license_scan"
    )
    scanned_df = licenses.scan_licenses(docs_df)
    assert scanned_df.columns == docs_df.columns
    assert [row.license_scan.matches[0].label for row in scanned_df.collect()] == [
        "cc-by-nc"
    ] * 2


def test_rejects_template_without_key_phrase(spark):
    with pytest.raises(ValueError, match="no key phrase"):
        licenses.scan_licenses(
            documents(spark, []), [LicenseTemplate("bare", "bare", "no braces")]
        )
