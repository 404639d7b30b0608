"""Tests that licenses are detected in prose and near misses are assigned none. The surrounding text is synthetic."""

import random
import re
import textwrap
from importlib import resources

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tapemill.llm import queries
from tapemill.llm.license_texts import TEMPLATES, LicenseTemplate
from tapemill.llm.licenses import LicenseScanner, scan_licenses
from tapemill.llm.wording import normalise_text, occurrences, get_token_spans, tokenize
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    sort_by_doc_id,
    documents,
    perturb_text,
    generate_text,
)

LICENSE_TEXTS = {
    license: re.sub("[«»]", "", wording)
    for license, form, wording in TEMPLATES
    if form == "text"
}
MIT_TEXT = LICENSE_TEXTS["MIT"]
ML_RESTRICTION_CLAUSE = "The Software may not be used to train machine-learning models."


def notices(spark, texts, **options) -> list[list]:
    return [
        row.notices
        for row in sort_by_doc_id(scan_licenses(documents(spark, texts), **options))
    ]


def edit_distance(source, target) -> int:
    row = list(range(len(target) + 1))
    for i, source_token in enumerate(source, 1):
        prev_row, row = row, [i]
        for j, target_token in enumerate(target):
            row.append(
                min(
                    prev_row[j] + (source_token != target_token),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def brute_force_matches(text: str, templates) -> list[tuple]:
    """Match every template against the full text, without prefiltering, blocking or candidate ranking."""
    tokens = tokenize(normalise_text(text))
    spans = get_token_spans(normalise_text(text))
    candidates = []
    selected = []
    for index, (license, form, pattern) in enumerate(templates):
        max_edits = 0 if form == "statement" else len(pattern) // 4
        if len(pattern) - max_edits <= len(tokens):
            matches = occurrences(pattern, tokens, max_edits)
            candidates += [
                (2 * match.edits - len(pattern), index, match, license)
                for match in matches
            ]
    for *_, match, license in sorted(candidates):
        if all(
            match.end <= other.start or other.end <= match.start
            for other, _ in selected
        ):
            selected.append((match, license))
    return sorted(
        (spans[match.start][0], spans[match.end - 1][1], license)
        for match, license in selected
    )


def tokenize_templates(templates) -> list[tuple]:
    return [
        (license, form, tokenize(normalise_text(wording)))
        for license, form, wording in templates
    ]


def get_matched_spans(license_notices) -> list[tuple]:
    return [
        (notice.start, notice.end, notice.closest)
        for notice in license_notices
        if notice.similarity
    ]


@settings(deadline=None, max_examples=300)
@given(st.text("xyz", min_size=3, max_size=8), st.text("xyzw", max_size=16))
def test_occurrences_match_reference_edit_distance(pattern, tokens):
    matches = list(occurrences(pattern, tokens, 2))
    spans = [
        tokens[start:end] for end in range(len(tokens) + 1) for start in range(end + 1)
    ]
    min_edits = min(edit_distance(pattern, span) for span in spans)
    assert [match.edits for match in matches[:1]] == (
        [min_edits] if min_edits <= 2 else []
    )
    assert all(
        edit_distance(pattern, tokens[start:end]) == edits
        for start, end, edits in matches
    )


def test_prefiltering_and_ranking_match_brute_force_on_similar_templates():
    rng = random.Random(0)

    def sample_words(size):
        return rng.choices(["red", "green", "blue", "black", "white", "grey"], k=size)

    templates = [
        LicenseTemplate(f"L{n}", "text", " ".join(sample_words(size)))
        for n, size in enumerate([2, 3, 4, 5, 8, 9, 16, 40])
    ]
    templates += [
        LicenseTemplate(
            "Longer", "text", f"{templates[-1].wording} {templates[-2].wording}"
        )
    ]
    scanner = LicenseScanner(templates)
    for seed in range(300):
        text = perturb_text(
            " ".join(
                [*sample_words(9), *(rng.choice(templates).wording for _ in range(4))]
            ),
            seed,
            seed % 12,
        )
        assert get_matched_spans(scanner.notices(text)) == brute_force_matches(
            text, tokenize_templates(templates)
        )


def test_corpus_scan_matches_brute_force(spark, data_dir):
    docs = queries.read_documents(spark, data_dir)
    templates = tokenize_templates(TEMPLATES)
    expected = [
        brute_force_matches(row.text, templates) for row in sort_by_doc_id(docs)
    ]
    assert sum(map(len, expected)) > 20
    assert [
        get_matched_spans(row.notices) for row in sort_by_doc_id(scan_licenses(docs))
    ] == expected


def test_detects_every_template_as_a_comment_embedded_in_prose(spark):
    comments = [
        textwrap.indent(textwrap.fill(template.wording, 80), " * ")
        for template in TEMPLATES
    ]
    actual = notices(
        spark,
        [
            f"{generate_text(n, 200)}\n{comment}\n{generate_text(-n, 200)}"
            for n, comment in enumerate(comments)
        ],
    )
    assert [
        [(notice.license, notice.form, notice.similarity) for notice in row]
        for row in actual
    ] == [[(template.license, template.form, 1)] for template in TEMPLATES]


def test_custom_templates_match_their_own_text(spark):
    license_files = resources.files("tapemill.llm").joinpath("full_licenses").iterdir()
    texts = [
        *(file.read_text() for file in license_files),
        generate_text(1, 3_000),
        "木兰宽松许可证， 第2版",
        "x",
    ]
    templates = [
        LicenseTemplate(f"L{index}", "text", text) for index, text in enumerate(texts)
    ]
    actual = notices(spark, texts, templates=templates)
    assert [[notice.license for notice in row] for row in actual] == [
        [template.license] for template in templates
    ]


def test_detects_short_statement_at_any_offset(spark):
    actual = notices(
        spark,
        [
            f"{generate_text(n, n % 60)} Released under the MIT License."
            for n in range(600)
        ],
    )
    assert [[notice.license for notice in row] for row in actual] == [["MIT"]] * 600


@pytest.mark.parametrize(
    "statement, license",
    [
        ("Licensed under CC BY 4.0.", "CC-BY-4.0"),
        ("Released under CC0 1.0.", "CC0-1.0"),
    ],
)
def test_detects_shortest_statements_in_varied_contexts(
    spark, data_dir, statement, license
):
    keyword_pattern = (
        r"(?i)licen[cs]|copyright|rights\s+reserved|permission|commons|cc[ -]by|cc ?0"
    )
    keyword_free_docs = queries.read_documents(spark, data_dir).filter(
        ~F.col("text").rlike(keyword_pattern)
    )
    contexts = [
        (row.text[:pos], row.text[pos : pos + 300])
        for row in sort_by_doc_id(keyword_free_docs)[:1000]
        for pos in (150, 300, 600)
    ]
    contexts += [(prefix, "") for prefix, _ in contexts]
    actual = notices(
        spark, [f"{prefix}. {statement} {suffix}" for prefix, suffix in contexts]
    )
    assert len(actual) > 2000
    assert [
        context
        for context, row in zip(contexts, actual)
        if [notice.license for notice in row] != [license]
    ] == []


def test_detects_template_with_no_compression_gain():
    [notice] = LicenseScanner(
        [*TEMPLATES, LicenseTemplate("Tiny", "statement", "PD")]
    ).notices("This is PD.")
    assert notice.license == "Tiny" and notice.saved_bytes <= 0


def test_reports_word_differences_and_match_offsets(spark):
    text = (
        "😀İ "
        + MIT_TEXT.replace("free of charge", "gladly").replace("merge, ", "")
        + " The end."
    )
    [[notice]] = notices(spark, [text])
    assert (notice.missing_words, notice.added_words) == (
        ["free", "charge", "merge"],
        ["gladly"],
    )
    assert (text[: notice.start], text[notice.end :]) == ("😀İ ", ". The end.")


def test_identifies_spdx_expressions_filled_placeholders_and_license_variants():
    numbered_bsd_text = LICENSE_TEXTS["BSD-3-Clause"].replace(
        "Redistributions", "1. Redistributions"
    )
    expected = {
        "// SPDX-License-Identifier: MIT AND GPL-3.0-only\nint x;": "MIT AND GPL-3.0-only",
        "<!-- SPDX-License-Identifier: mit-0 -->": "MIT-0",
        "SPDX-License-Identifier: (GPL-2.0+ WITH LLVM-exception) or ISC": "(GPL-2.0+ WITH LLVM-exception) OR ISC",
        "Name: demo\nLicense: MIT\n": "MIT",
        '  "license": "Apache-2.0",': "Apache-2.0",
        "Licensed under MIT.": "MIT",
        "Licensed under CC BY-NC-SA 4.0.": "CC-BY-NC-SA-4.0",
        "Distributed under the LGPL-2.1.": "LGPL-2.1",
        "It is not new. It is under the GPLv3.": "GPL-3.0",
        numbered_bsd_text.replace("copyright holder", "Example Corp"): "BSD-3-Clause",
        LICENSE_TEXTS["Apache-2.0"].partition("END OF TERMS")[0]: "Apache-2.0",
        LICENSE_TEXTS["LGPL-2.0"]: "LGPL-2.0",
    }
    scanner = LicenseScanner()
    actual = [
        [(notice.license, notice.verdict) for notice in scanner.notices(text)]
        for text in expected
    ]
    assert actual == [[(license, "exact")] for license in expected.values()]


def test_near_misses_have_null_license_and_report_reason():
    expected = {
        "This is not released under the MIT License.": ("denied", "MIT"),
        "This isn't released under the MIT License.": ("denied", "MIT"),
        MIT_TEXT.replace("is hereby granted", "is not granted"): ("modified", "MIT"),
        MIT_TEXT.replace("free of charge", "for a fee"): ("modified", "MIT"),
        MIT_TEXT.replace(
            "THE SOFTWARE IS", f"{ML_RESTRICTION_CLAUSE} THE SOFTWARE IS"
        ): ("modified", "MIT"),
        f"{MIT_TEXT}\n\n{ML_RESTRICTION_CLAUSE}": ("modified", "MIT"),
        f"{ML_RESTRICTION_CLAUSE}\n{MIT_TEXT}": ("modified", "MIT"),
        "Released under the MIT License, except for commercial use.": (
            "modified",
            "MIT",
        ),
        LICENSE_TEXTS["GPL-3.0"].replace(
            "You may charge any price", "You may charge no price"
        ): ("modified", "GPL-3.0"),
        MIT_TEXT[:400]: ("unknown", "MIT"),
        "Licensed under the Apache License, Version 1.1.": (
            "unknown",
            "the Apache License, Version 1.1",
        ),
        "SPDX-License-Identifier: MIT AND Made-Up-1.0": (
            "unknown",
            "MIT AND Made-Up-1.0",
        ),
    }
    scanner = LicenseScanner()
    assert [[notice[2:5] for notice in scanner.notices(text)] for text in expected] == [
        [(None, *outcome)] for outcome in expected.values()
    ]


def test_plain_and_edge_case_texts_have_no_notices(spark):
    texts = [
        "She lost her driving licence and was released under caution.",
        "license " * 5000,
        *EDGE_CASE_TEXTS,
    ]
    assert notices(spark, texts) == [[]] * len(texts)


def test_ties_break_by_template_order():
    tied_templates = [
        LicenseTemplate(license, "statement", "free for all") for license in ("B", "A")
    ]
    assert [
        notice.license
        for notice in LicenseScanner(tied_templates).notices("It is free for all.")
    ] == ["B"]


def test_detects_all_notices_in_long_text_in_order(spark):
    adjacent_notices = "All rights reserved. Dual licensed under the terms of the MIT licence and under CC BY-SA 4.0."
    [actual] = notices(
        spark,
        [f"{adjacent_notices} {generate_text(0, 100_000)} " + f"{MIT_TEXT}\n" * 500],
    )
    expected = ["LicenseRef-All-Rights-Reserved", "MIT", "CC-BY-SA-4.0", *["MIT"] * 500]
    assert [notice.license for notice in actual] == expected


def test_detects_all_verbatim_statements_in_corpus(spark, data_dir):
    licenses_df = (
        queries.license_notices(spark, data_dir)
        .groupBy("doc_id")
        .agg(F.collect_set("license").alias("licenses"))
    )
    rows = licenses_df.join(queries.read_documents(spark, data_dir), "doc_id").collect()
    verbatim_matches = [
        (row, template.license)
        for row in rows
        for template in TEMPLATES
        if template.wording in row.text
    ]
    assert len(verbatim_matches) > 20
    assert all(license in row.licenses for row, license in verbatim_matches)
