"""Tests that LSH banding finds every license notice accepted by exact containment. Modified notices are synthetic."""

import re
from random import Random

import pytest

from meterhouse.llm.license_templates import ALL_RIGHTS_RESERVED, TEMPLATES
from meterhouse.llm.licenses import ROWS_PER_BAND, compute_num_bands, scan_licenses
from meterhouse.llm.queries import license_notices
from tests.comparison import assert_same_rows
from tests.llm.corpus import documents, make_numbered_documents, prose


def words_of(text: str) -> list[str]:
    return re.findall(r"[^\W_]+", text.lower())


def containment(template: str, text: str) -> float:
    template_shingles, text_shingles = (
        {tuple(words[pos : pos + 5]) for pos in range(len(words) - 4)}
        for words in map(words_of, (template, text))
    )
    return len(template_shingles & text_shingles) / len(template_shingles)


@pytest.mark.parametrize("similarity", [0.15, 0.5, 0.9])
def test_uses_minimum_bands_for_target_false_negative_rate(similarity):
    num_bands = compute_num_bands(similarity, 1e-6)
    band_miss_prob = 1 - similarity**ROWS_PER_BAND
    assert band_miss_prob**num_bands <= 1e-6 < band_miss_prob ** (num_bands - 1)


def test_each_template_matches_at_any_offset_and_outranks_similar_templates(spark):
    texts = [
        f"{prose(offset, offset)}\n * {text.upper()}\n{prose(-offset, 30)}"
        for offset, (_, text) in enumerate(TEMPLATES)
    ]
    expected = [
        [(offset, offset + len(words_of(text)), spdx, 1.0)]
        for offset, (spdx, text) in enumerate(TEMPLATES)
    ]
    assert [
        row.notices
        for row in sorted(
            scan_licenses(make_numbered_documents(spark, texts)).collect()
        )
    ] == expected


def test_modified_notices_match_iff_containment_meets_threshold(spark):
    rng = Random(0)
    templates = [(f"L{size}", prose(size, size)) for size in (9, 30, 55, 110)]
    texts = []
    for seed in range(120):
        words = rng.choice(templates)[1].split()
        for _ in range(rng.randint(0, 4)):
            pos = rng.randrange(len(words))
            words[pos : pos + rng.randint(0, 1)] = ["altered"] * rng.randint(0, 1)
        texts.append(f"{prose(1000 + seed, seed)} {' '.join(words)}")
    scores_by_doc = [
        [(name, containment(template, text)) for name, template in templates]
        for text in texts
    ]
    expected = [
        [(name, score) for name, score in doc_scores if score >= 0.8]
        for doc_scores in scores_by_doc
    ]
    rows = sorted(
        scan_licenses(make_numbered_documents(spark, texts), templates).collect()
    )
    assert 30 < sum(map(len, expected)) < 110
    assert [
        [(notice.license, notice.containment) for notice in row.notices] for row in rows
    ] == expected


def test_finds_multiple_notices_in_duplicate_rows_and_at_end_of_long_text(spark):
    text = f"All rights reserved. {prose(1, 50_000)} Released under the MIT License. All rights reserved"
    for row in scan_licenses(documents(spark, [(None, text), (None, text)])).collect():
        assert row.licenses == [ALL_RIGHTS_RESERVED, "MIT"] and [
            notice.start for notice in row.notices
        ] == [0, 50_003, 50_008]


def test_finds_no_licenses_in_edge_case_rows(awkward_docs, awkward_rows):
    assert_same_rows(
        scan_licenses(awkward_docs), [(doc_id, [], []) for doc_id, _ in awkward_rows]
    )


def test_license_notices_match_substring_search_on_sample(
    spark, sample_dir, sample_texts
):
    normalized_templates = [
        (spdx, f" {' '.join(words_of(template))} ") for spdx, template in TEMPLATES
    ]
    expected = [
        (
            doc_id,
            ",".join(
                sorted(
                    {
                        spdx
                        for spdx, template in normalized_templates
                        if template in normalized_text
                    }
                )
            ),
        )
        for doc_id, text in sample_texts.items()
        for normalized_text in [f" {' '.join(words_of(text))} "]
    ]
    assert any(licenses for _, licenses in expected)
    assert_same_rows(
        license_notices(spark, sample_dir).select("doc_id", "licenses"), expected
    )
