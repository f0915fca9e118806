import random
import re
from hashlib import sha256

from claimlake.llm.credentials import find_secrets, redact_secrets
from claimlake.llm.queries import secret_findings
from tests.llm.corpus import ODD_DOCUMENTS, make_df, with_conflicting_columns
from tests.results import sort_rows, rows

# All keys, passwords and hosts in this file are fake test values.
ACCESS_KEY = "AKIA" + "EXAMPLE0" * 2
RANDOM_SECRET = "Made/Up+0nly" * 3

LINKED_SECRET_CASES = {
    f"{ACCESS_KEY} {RANDOM_SECRET}": [
        ("access", ACCESS_KEY),
        ("random", RANDOM_SECRET),
    ],
    f"{RANDOM_SECRET}{' ' * 256}{ACCESS_KEY}": [
        ("random", RANDOM_SECRET),
        ("access", ACCESS_KEY),
    ],
    f"{RANDOM_SECRET}{' ' * 257}{ACCESS_KEY}": [("access", ACCESS_KEY)],
    f"{ACCESS_KEY}\n\n{RANDOM_SECRET}": [("access", ACCESS_KEY)],
    "[one]\nuser=ann\n[two]\npwd=tiny": [],
    "😀 user: ann\npwd: tiny\nhost: db.example": [
        ("account", "ann"),
        ("password", "tiny"),
        ("host", "db.example"),
    ],
    "db://ann:tiny@db.example:5432/x": [
        ("url_password", "tiny"),
        ("url", "db.example:5432"),
    ],
    "login=ann password=longenough": [("account", "ann"), ("assign", "longenough")],
    RANDOM_SECRET: [],
    f"pwd=tiny {RANDOM_SECRET}": [],
    "user=ann https://www.example.com/": [],
}


def base_spans(text):
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    spans = [
        ("assign", *m.span())
        for m in re.finditer(assignment_pattern, text, re.I | re.A)
        if len(m[2]) >= 8
    ]
    spans += [
        ("access", *m.span())
        for m in re.finditer("AKIA[A-Z0-9]+", text)
        if len(m[0]) >= 16
    ]
    spans += [
        ("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32
    ]
    return sorted(spans, key=lambda span: span[1])


def test_high_confidence_secrets_match_reference_regex_scan(spark, tmp_path):
    rng = random.Random(2)
    fragments = [
        "token",
        "API_KEY'",
        "ſecret",
        " = ",
        ":",
        '"',
        "AKIA",
        "EXAMPLE0",
        "0123abcd" * 2,
        "f",
        "😀",
        "\n",
    ]
    docs = [
        (n, "".join(rng.choices(fragments, k=40)), None, None) for n in range(600)
    ] + ODD_DOCUMENTS
    make_df(spark, docs).write.parquet(str(tmp_path / "documents.parquet"))
    expected = []
    for doc_id, text, *_ in docs:
        spans = base_spans(text or "")
        counts = (
            sum(span[0] == kind for span in spans)
            for kind in ("assign", "access", "hex")
        )
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        expected.append(
            (doc_id, *counts, sha256(serialized_spans.encode()).hexdigest())
        )
    assert rows(secret_findings(spark, str(tmp_path)).drop("spans")) == sort_rows(
        expected
    )
    assert all(sum(row[index] for row in expected) > 20 for index in (1, 2, 3))


def test_assignment_span_starts_at_key_name(spark, tmp_path):
    texts = [f'😀 token = "{"0123abcd" * 4}"', f"user=ann Secret:{ACCESS_KEY}"]
    docs = make_df(
        spark, [(doc_id, text, None, None) for doc_id, text in enumerate(texts)]
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    first_spans = "assign:2:43,hex:11:43"
    second_spans = "assign:9:36,access:16:36"
    assert rows(secret_findings(spark, str(tmp_path))) == [
        (0, 1, 0, 1, sha256(first_spans.encode()).hexdigest(), first_spans),
        (
            1,
            1,
            1,
            0,
            sha256(second_spans.encode()).hexdigest(),
            f"account:5:8,{second_spans}",
        ),
    ]


def test_low_confidence_matches_require_nearby_complementary_match(spark):
    docs = with_conflicting_columns(
        make_df(spark, [(text,) for text in LINKED_SECRET_CASES] * 2, "text string"),
        "secrets",
        "digest",
    )
    result = find_secrets(docs).collect()
    assert len(result) == 2 * len(LINKED_SECRET_CASES) and {
        row.digest for row in result
    } == {"mine"}
    for row in result:
        assert [
            (secret.kind, row.text[secret.start : secret.end]) for secret in row.secrets
        ] == LINKED_SECRET_CASES[row.text]


def test_redacts_all_parts_of_common_credential_formats(spark):
    header = "-----BEGIN RSA PRIVATE KEY-----"
    footer = "-----END RSA PRIVATE KEY-----"
    body = [RANDOM_SECRET, RANDOM_SECRET, "made"]
    expected = {
        **{
            sep.join([header, *body, footer]): f"-----BEGIN #-----#{sep}{footer}"
            for sep in ("\n", "\r\n  ", "\\n")
        },
        f"{header}\nProc-Type: 4,ENCRYPTED\n\n{RANDOM_SECRET} {RANDOM_SECRET} up== and so on": "-----BEGIN #-----# and so on",
        f"AccountName=store;AccountKey={RANDOM_SECRET}==;": "AccountName=#;AccountKey=#;",
        "Data Source=db.example;User Id=ann;Password=tiny;": "Data Source=#;User Id=#;Password=#;",
        "client-id: shop\napi-key: tiny": "client-id: #\napi-key: #",
        "https://api.example/ Authorization: Bearer made.up": "https://#/ Authorization: Bearer #",
        "machine db.example login ann password tiny": "machine # login # password #",
    }
    clean_texts = [
        f"A key file opens with {header}\nand goes on for many more lines.",
        "the login and password are asked for",
    ]
    expected |= {text: text for text in clean_texts}
    docs = make_df(
        spark, [(text, text) for text in expected], "original string, text string"
    )
    assert dict(rows(redact_secrets(docs, mask="#"))) == expected


def test_redaction_merges_overlapping_findings_and_preserves_other_text(spark):
    raw_text = f'é token = "{"0123abcd" * 5}" and {ACCESS_KEY}.'
    expected_text = 'é token = "[REDACTED]" and [REDACTED].'
    docs = with_conflicting_columns(
        make_df(spark, [(1, raw_text * 2000, None, None), *ODD_DOCUMENTS]),
        "secrets",
        "redacted",
    )
    redacted = redact_secrets(docs)
    assert redacted.columns == docs.columns
    assert rows(redacted, "doc_id", "text") == sort_rows(
        [(1, expected_text * 2000), *(row[:2] for row in ODD_DOCUMENTS)]
    )
    assert rows(redact_secrets(make_df(spark, []))) == []
