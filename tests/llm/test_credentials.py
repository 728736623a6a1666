import random
import re
from hashlib import sha256

from appvitals.llm.credentials import find_credentials
from appvitals.llm.queries import secret_report
from tests.comparing import collect_sorted
from tests.llm.corpus import make_documents_df, random_text, read_table_rows

# All credentials in this file are fake test values.
ACCESS_ID = "AKIA" + "MADEUP12" * 2
RANDOM_KEY = "madeUp0Key/" * 3
HEX_KEY = "0123456789abcdef"
FRAGMENTS = [
    *(
        "password",
        "API_key",
        "apikey",
        "toKen",
        "\u017fecret",
        "to\u212aen",
        "=",
        ":",
        " = ",
        '"',
        "'",
        " ",
        "\n",
        "😀",
    ),
    *(
        "elevenchars",
        "twelve.chars",
        ACCESS_ID,
        ACCESS_ID[:17],
        ACCESS_ID[:18],
        HEX_KEY,
        HEX_KEY[:15],
        "token=",
    ),
]
REFERENCE_PATTERNS = (
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 18),
    ("hex", "[0-9a-f]+", 0, 16),
)


def reference_spans(text: str | None) -> list[str]:
    matches = [
        (match.start(), pattern_index, f"{kind}:{match.start()}:{match.end()}")
        for pattern_index, (kind, pattern, group, min_length) in enumerate(
            REFERENCE_PATTERNS
        )
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [span for *_, span in sorted(matches)]


def test_strong_findings_match_brute_force(spark, sample_dir, tmp_path):
    rng = random.Random(0)
    texts = [text for (text,) in read_table_rows(sample_dir, "documents", "text")]
    texts += [
        None,
        "",
        f"{random_text(1, 100_000)} {HEX_KEY}",
        *("".join(rng.choices(FRAGMENTS, k=25)) for _ in range(500)),
    ]
    make_documents_df(spark, enumerate(texts)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    report = collect_sorted(secret_report(spark, str(tmp_path)))
    assert len(report) == len(texts)
    for doc_id, *counts, digest, spans in report:
        expected = reference_spans(texts[doc_id])
        assert counts == [
            sum(span.startswith(kind) for span in expected)
            for kind, *_ in REFERENCE_PATTERNS
        ]
        assert digest == sha256(",".join(expected).encode()).hexdigest()
        assert [
            span
            for span in spans.split(",")
            if span.split(":")[0] in ("assign", "access", "hex")
        ] == expected


def test_weak_candidates_require_nearby_supporting_match_in_same_scope(spark):
    cases = {
        f"{RANDOM_KEY} password=hunter": [],
        "user=alice host=db.test": [],
        f"{ACCESS_ID} {RANDOM_KEY}": ["access", "random"],
        f"{ACCESS_ID}{' ' * 200}{RANDOM_KEY}": ["access", "random"],
        f"{RANDOM_KEY}{' ' * 201}{ACCESS_ID}": ["access"],
        f"{ACCESS_ID}\n\n{RANDOM_KEY}": ["access"],
        "db_user: alice\npassword=hunter\npg://db.test:5432": [
            "account",
            "short_secret",
            "address",
        ],
        "[one]\nuser=alice\n[two]\npassword=hunter": [],
        f"server=db.test {HEX_KEY * 99}": ["server", "hex"],
        f"user={HEX_KEY}": ["hex"],
    }
    findings = collect_sorted(
        find_credentials(make_documents_df(spark, enumerate(cases))),
        "doc_id",
        "start",
        "kind",
    )
    assert [
        [kind for doc_id, _, kind in findings if doc_id == n] for n in range(len(cases))
    ] == list(cases.values())


def test_edge_case_rows_and_empty_input(spark):
    rows = [
        (1, ACCESS_ID),
        (1, ACCESS_ID),
        (1, f"{' ' * 30}{RANDOM_KEY}"),
        (None, f"é😀{HEX_KEY}"),
        (2, None),
    ]
    findings = collect_sorted(
        find_credentials(make_documents_df(spark, rows)),
        "doc_id",
        "kind",
        "start",
        "end",
    )
    assert findings == [(None, "hex", 2, 18), (1, "access", 0, 20)]
    assert find_credentials(make_documents_df(spark, [])).count() == 0
