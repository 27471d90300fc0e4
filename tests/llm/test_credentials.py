"""Tests for credential detection and redaction. Low-confidence matches need context. All credentials are fake."""

import hashlib
import time

import pytest

from meterhouse.llm.credentials import redact_credentials, scan_credentials
from meterhouse.llm.queries import credential_spans
from tests.comparison import assert_same_rows
from tests.llm.brute_force import certain_secrets
from tests.llm.corpus import make_numbered_documents

ACCESS_KEY = "AKIA" + "MADEUP00" * 2
HIGH_ENTROPY_SECRET = "aB3dE5fG7hJ9kL1mN2pQ4rS6tU8vW0xY/zC+HiKo"
HEX_SECRET = "0123456789abcdef" * 2


def listed(spans) -> list[str]:
    return [f"{span.kind}:{span.start}:{span.end}" for span in spans]


def test_detects_high_confidence_secrets_at_pattern_boundaries(spark):
    texts = [
        f'\U0001f600 API_KEY" : "{HEX_SECRET}" x{ACCESS_KEY}Z {ACCESS_KEY[:-1]} {HEX_SECRET[:23]} {HEX_SECRET.upper()}',
        f"token=abcde passwd=abcdef secret=token=abcdef apikey\t=abcdef to\u212aen=abcdef Password={ACCESS_KEY}",
        "secret=token: abcdefgh password=äbcdefgh",
    ]
    rows = sorted(scan_credentials(make_numbered_documents(spark, texts)).collect())
    high_confidence_spans = [
        [span for span in row.spans if span.kind in ("assign", "access", "hex")]
        for row in rows
    ]
    assert list(map(listed, high_confidence_spans)) == list(map(certain_secrets, texts))


def test_assignment_span_includes_key_but_only_value_is_redacted(spark, tmp_path):
    docs_df = make_numbered_documents(
        spark, [f'\U0001f600 Token = "{HEX_SECRET}" passwd=short']
    )
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    spans = "assign:2:43,hex:11:43"
    expected = [(0, 1, 0, 1, hashlib.sha256(spans.encode()).hexdigest(), spans)]
    assert_same_rows(credential_spans(spark, str(tmp_path)), expected)
    assert (
        redact_credentials(docs_df, placeholder="?").first().text
        == '\U0001f600 Token = "?" passwd=short'
    )


def test_low_confidence_matches_require_complementary_match_in_scope(spark):
    cases = {
        f"the checksum is {HIGH_ENTROPY_SECRET}": [],
        "user = alice\nhost = db.example.org": [],
        f"pwd = hunter22 and {HIGH_ENTROPY_SECRET}": [],
        f"{ACCESS_KEY}\n{HIGH_ENTROPY_SECRET}": [
            ("access", ["secret"]),
            ("random", ["identifier"]),
        ],
        f"{ACCESS_KEY}\n\n{HIGH_ENTROPY_SECRET}": [("access", [])],
        "[one]\nuser = alice\n[two]\npwd = hunter22": [],
        f"{HIGH_ENTROPY_SECRET}{' ' * 250}{ACCESS_KEY}": [
            ("random", ["identifier"]),
            ("access", ["secret"]),
        ],
        f"{HIGH_ENTROPY_SECRET}{' ' * 251}{ACCESS_KEY}": [
            ("random", ["identifier"]),
            ("access", ["secret"]),
        ],
        f"client_id = {HIGH_ENTROPY_SECRET[:32]}": [],
        "DB_HOST=db.example.org:5432 DB_PASS=hunter22": [
            ("host", ["secret"]),
            ("short_key", ["endpoint"]),
        ],
        "postgres://alice:hunter22@db.example.org/x": [
            ("url_user", ["secret"]),
            ("url_password", ["endpoint", "identifier"]),
            ("url_host", ["secret"]),
        ],
    }
    rows = sorted(scan_credentials(make_numbered_documents(spark, cases)).collect())
    assert [
        [(span.kind, span.linked_to) for span in row.spans] for row in rows
    ] == list(cases.values())


def test_distant_low_confidence_secret_is_redacted_only_in_same_section_as_identifier(
    spark,
):
    # Synthetic configuration file.
    comments = "# rotate this every month\n" * 200
    text = f"[one]\n{ACCESS_KEY}\n{comments}aws_secret_access_key = {HIGH_ENTROPY_SECRET}\n[two]\nchecksum {HIGH_ENTROPY_SECRET}"
    redacted_text = (
        redact_credentials(make_numbered_documents(spark, [text]), placeholder="?")
        .first()
        .text
    )
    assert (
        redacted_text
        == f"[one]\n?\n{comments}aws_secret_access_key = ?\n[two]\nchecksum {HIGH_ENTROPY_SECRET}"
    )


def test_links_and_redacts_all_matches_in_credential_dense_text(spark):
    redacted_df = redact_credentials(
        make_numbered_documents(spark, ["é user=alice pwd=hunter22 " * 5000]),
        placeholder="?",
    )
    assert redacted_df.first().text == "é user=? pwd=? " * 5000


def test_scans_repeated_keys_in_linear_time(spark):
    """A quadratic-time scan would take several minutes on this input."""
    start_time = time.monotonic()
    result_df = scan_credentials(
        make_numbered_documents(
            spark, ["url:" * 250_000 + " url=jdbc:mysql://db.example.org pwd=hunter22"]
        )
    )
    assert listed(result_df.first().spans) == [
        "host:1000005:1000032",
        "short_key:1000037:1000045",
    ]
    assert time.monotonic() - start_time < 60


def test_scans_edge_case_rows(awkward_docs, awkward_rows):
    actual = [
        (row.doc_id, listed(row.spans))
        for row in scan_credentials(awkward_docs).collect()
    ]
    assert_same_rows(
        actual, [(doc_id, certain_secrets(text)) for doc_id, text in awkward_rows]
    )


def test_redaction_changes_only_secrets_and_char_count(awkward_docs, awkward_rows):
    redacted_df = redact_credentials(awkward_docs.union(awkward_docs))
    texts = [
        (doc_id, text and text.replace(HEX_SECRET, "[REDACTED]"))
        for doc_id, text in awkward_rows * 2
    ]
    assert redacted_df.dtypes == awkward_docs.dtypes
    expected = [
        (doc_id, text, None if text is None else len(text)) for doc_id, text in texts
    ]
    assert_same_rows(redacted_df.select("doc_id", "text", "n_chars"), expected)


@pytest.mark.parametrize("session", ["spark", "cramped_spark"])
def test_redaction_merges_overlapping_spans(request, session):
    docs_df = make_numbered_documents(
        request.getfixturevalue(session),
        [
            f"{HEX_SECRET}\ufeff token=x{HEX_SECRET}x{ACCESS_KEY} {HEX_SECRET}",
            f"\ufeff{HEX_SECRET}.",
        ],
    )
    assert_same_rows(
        redact_credentials(docs_df, placeholder="?").select("text"),
        [("?\ufeff token=? ?",), ("\ufeff?.",)],
    )


def test_credential_spans_match_brute_force_on_sample(spark, sample_dir, sample_texts):
    expected = [
        (
            doc_id,
            *map(spans.count, ("assign", "access", "hex")),
            hashlib.sha256(spans.encode()).hexdigest(),
            spans,
        )
        for doc_id, text in sample_texts.items()
        for spans in [",".join(certain_secrets(text))]
    ]
    assert any(row[-1] for row in expected)
    assert_same_rows(credential_spans(spark, sample_dir), expected)
