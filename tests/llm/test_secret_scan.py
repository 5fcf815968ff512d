"""All credentials in this module are synthetic test data."""

import hashlib
import random
import re

from pyspark.sql import functions as F

from doorstep.llm.reports import secret_spans
from doorstep.llm.secret_scan import find_secrets, redact_secrets
from tests.llm.support import DOCUMENT_SCHEMA, documents, with_conflicting_columns
from tests.support import make_dataframe, collect_sorted

HEX = "0123456789abcdef"
HIGH_ENTROPY_TOKEN = "Zq3xT7bLm9Pw2Rk5Vn8Yc4Hd"
ASSIGNMENT_PATTERN = (
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
)


def base_spans(text: str) -> list[tuple]:
    matches_by_kind = [
        (
            "assign",
            [
                m
                for m in re.finditer(ASSIGNMENT_PATTERN, text, re.I | re.A)
                if len(m[2]) >= 12
            ],
        ),
        ("access", [m for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]),
        ("hex", [m for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16]),
    ]
    spans = [
        (kind, m.start(), m.end()) for kind, matches in matches_by_kind for m in matches
    ]
    return sorted(spans, key=lambda span: span[1])


def test_report_matches_regex_reference(cluster, tmp_path):
    fragments = [
        "token",
        "API_KEY",
        "Secret",
        "ſecret",
        "=",
        ": ",
        '"',
        " ",
        "\n",
        "😀é",
        "AKIA",
    ]
    fragments += ["ABCDEFG", HEX[:8], HEX, "x", "passwd='", "token=secret:"]
    rng = random.Random(1)
    texts = ["".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(300)]
    texts += [None, "", f"😀 {HEX} " * 20_000]
    documents(cluster, texts).write.parquet(str(tmp_path / "documents.parquet"))

    expected = []
    for doc_id, text in enumerate(texts):
        spans = base_spans(text or "")
        counts = [
            sum(s[0] == kind for s in spans) for kind in ("assign", "access", "hex")
        ]
        serialized = ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
        expected.append(
            (
                doc_id,
                *counts,
                hashlib.sha256(serialized.encode()).hexdigest(),
                serialized,
            )
        )
    actual = [
        (*row[:5], ",".join(span for span in row[5].split(",") if "opaque" not in span))
        for row in collect_sorted(secret_spans(cluster, str(tmp_path)))
    ]
    assert actual == expected


def test_example_verdict_depends_on_owner_count_not_occurrences(cluster):
    rows = [
        (n, f"see {HEX} and A{HIGH_ENTROPY_TOKEN}", f"owner{n}/repo") for n in range(5)
    ]
    rows += [
        (10 + n, f"ff{HEX} {HIGH_ENTROPY_TOKEN}", f"one/repo{n % 7}") for n in range(50)
    ]
    rows += [
        (90, "password = your_password_here", None),
        (91, "A_Long_Ordinary_Identifier_2", "x"),
    ]
    secrets_df = find_secrets(make_dataframe(cluster, rows, DOCUMENT_SCHEMA))
    assert collect_sorted(
        secrets_df.groupBy("kind", "verdict", "n_repositories", "n_owners").count()
    ) == [
        ("assign", "weak", 1, 1, 1),
        ("hex", "example", 5, 5, 5),
        ("hex", "live", 7, 1, 50),
        ("opaque", "live", 7, 1, 50),
    ]


def test_redaction_masks_only_secret_values(cluster):
    rows = [
        (1, f'\ufeffé😀 token = "a{HEX}" then b{HEX}\ufeff.', "a"),
        (2, f"c{HEX}", "a"),
        (2, f"c{HEX}", "a"),
        (2, "another text under the same id", "a"),
        (3, None, None),
        (4, "", "a"),
        (5, f"d{HEX} " * 20_000, "a"),
        (None, f"e{HEX}", "a"),
        *((10 + n, HEX, f"owner{n}") for n in range(5)),
    ]
    docs = with_conflicting_columns(make_dataframe(cluster, rows, DOCUMENT_SCHEMA))
    docs = docs.withColumn("n_chars", F.length("text").cast("long"))
    redacted = redact_secrets(docs, mask="#")
    assert redacted.dtypes == docs.dtypes
    expected = [
        (1, '\ufeffé😀 token = "#" then #\ufeff.'),
        *[(2, "#"), (2, "#"), (2, "another text under the same id")],
        *[(3, None), (4, ""), (5, "# " * 20_000)],
        *((10 + n, HEX) for n in range(5)),
    ]
    assert collect_sorted(redacted, "doc_id", "text", "n_chars") == [
        (doc_id, text, None if text is None else len(text)) for doc_id, text in expected
    ]
