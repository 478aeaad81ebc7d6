"""Tests for secret detection and redaction. All credentials are fake."""

import hashlib
import random
import string

from pyspark.sql.functions import lit

from skyledger.llm.secret_scan import redacted_text, scan_for_secrets
from tests.llm.corpora import documents, validate_and_collect, with_edge_case_rows

DIGEST = hashlib.sha1(b"made up").hexdigest()
KEY = "q8Zr2LxV0mKp7TnB4wYc9HdS"

EXPECTED_FINDINGS = {
    f'😀é TOKEN = "{DIGEST}"': [("assign", DIGEST), ("hex", DIGEST)],
    "Api_Key':'12345678' passwd=1234567 token:secret: abcdefghi": [
        ("assign", "12345678")
    ],
    "toKen=abcdefghi": [],
    "AKIAMADEUP123456 AKIAMADEUP12345": [("access", "AKIAMADEUP123456")],
    f"{DIGEST[:31]} {DIGEST.upper()}": [("random", DIGEST[:31])],
    f"Bearer {KEY}, password={KEY}": [("random", KEY), ("assign", KEY)],
    "123e4567-e89b-12d3-a456-426614174000 sha256-q8Zr2LxV0mKp7TnB4wYc9HdS= 12345678901234567890123": [],
    "getElementsByClassName XMLHttpRequestUploadHandler MAX_TCP_RX_BUF_SZ_V2 /usr/lib/x86_64-linux-gnu/libz": [],
    "Donaudampfschifffahrtsgesellschaftskapitän ------------------------": [],
    "filler " * 200_000 + KEY: [("random", KEY)],
}


def test_detects_secrets_without_false_positives(spark):
    rows = with_edge_case_rows(EXPECTED_FINDINGS)
    scanned_df = scan_for_secrets(
        documents(spark, rows).withColumn("secrets", lit("replaced"))
    )
    results = validate_and_collect(
        scanned_df.withColumn("redacted", redacted_text()), rows
    )

    for row in results:
        assert [
            (kind, row.text[start:end]) for kind, start, end in row.secrets
        ] == EXPECTED_FINDINGS.get(row.text, [])
        assert row.secrets or row.redacted == row.text
    assert results[0].redacted == f'😀é TOKEN = "{"*" * 40}"'


def test_detects_random_keys_with_high_recall(spark):
    rng = random.Random(0)
    alphabets = [
        string.ascii_letters + string.digits + extra for extra in ("", "+/", "-_")
    ]
    keys = [
        "".join(rng.choices(rng.choice(alphabets), k=rng.randint(24, 64)))
        for _ in range(500)
    ]
    scanned_df = scan_for_secrets(
        documents(spark, [(n, f"use {key} here") for n, key in enumerate(keys)])
    )
    assert (
        scanned_df.where("get(secrets, 0).start = 4 AND size(secrets) = 1").count()
        > 490
    )


def test_empty_input_returns_no_rows(spark):
    assert scan_for_secrets(documents(spark, [])).select("secrets").collect() == []
