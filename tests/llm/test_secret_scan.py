"""Test secret scanning against a brute-force reference. All credentials here are fake and grant no access."""

import hashlib
import math
import random
import re
from collections import Counter
from string import ascii_letters, digits

import pytest

from ratingshift.llm.queries import secret_spans
from ratingshift.llm.secret_scan import (
    CHARACTER_CLASSES,
    find_secrets,
    max_window_entropy,
    redact_secrets,
)
from tests.compare import assert_same_rows, run_sql, to_tuples
from tests.llm.tables import (
    assert_clashing_columns_preserved,
    assert_no_python_operators,
    collect_column,
    make_documents,
    get_plan_operators,
    with_clashing_columns,
)

RANDOM_KEY = "q7Zp2LxV9kTb4NwR1mYc8HdJ"
REFERENCE_PATTERNS = [
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
]


def find_reference_spans(text: str, whole_matches: bool = False) -> list[tuple]:
    spans = [
        (kind, *match.span(0 if whole_matches else group))
        for kind, pattern, group, min_length in REFERENCE_PATTERNS
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def highest_entropy(text: str, width: int) -> float:
    windows = (
        Counter(text[start : start + width]) for start in range(len(text) - width + 1)
    )
    return max(
        -sum(n / width * math.log2(n / width) for n in window.values())
        for window in windows
    )


@pytest.mark.parametrize(
    "characters", CHARACTER_CLASSES, ids=lambda char_class: char_class.kind
)
def test_incremental_entropy_matches_brute_force(spark, characters):
    rng = random.Random(2)
    alphabets = (
        rng.sample(characters.alphabet, rng.randint(1, len(characters.alphabet)))
        for _ in range(60)
    )
    texts = [
        "".join(rng.choices(alphabet, k=characters.window + rng.choice([0, 1, 300])))
        for alphabet in alphabets
    ]
    entropy_df = make_documents(spark, texts).selectExpr(
        "doc_id", f"{max_window_entropy('text', characters)} AS peak"
    )
    expected = [highest_entropy(text, characters.window) for text in texts]
    assert collect_column(entropy_df, "peak") == pytest.approx(expected, abs=1e-9)


def test_detected_spans_match_brute_force(spark):
    rng = random.Random(3)
    fragments = [
        "token",
        "API_Key",
        "ſecret",
        "=",
        ": '",
        " ",
        "\n",
        "🙂",
        "AKIA",
        "X1Y2Z3W4",
        "0a1b2c3d4e5f",
        RANDOM_KEY,
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(300)
    ] + ["token=token:abcdefgh"]

    def find_expected_spans(text: str) -> list[tuple]:
        high_entropy_spans = [
            (char_class.kind, *match.span())
            for char_class in CHARACTER_CLASSES
            for match in re.finditer(
                f"[{re.escape(char_class.alphabet)}]{{{char_class.window},}}", text
            )
            if highest_entropy(match[0], char_class.window) >= char_class.bits
        ]
        return sorted(
            find_reference_spans(text) + high_entropy_spans, key=lambda span: span[1]
        )

    assert collect_column(
        find_secrets(make_documents(spark, texts), allowed=()), "secrets"
    ) == list(map(find_expected_spans, texts))


def test_detects_random_keys_and_ignores_benign_strings(spark):
    rng = random.Random(4)
    keys = ["".join(rng.choices(ascii_letters + digits, k=32)) for _ in range(300)]
    benign = [
        "Donaudampfschifffahrtsgesellschaft",
        "thequickbrownfoxjumpsoverthelazydog",
        "getQuickBrownFoxJumpsByLazyDog",
        "XMLQuickBrownFoxJumps2024",
        "docs/2024/QUICK_brown-fox/jumping",
        "3f2b8c1e-9d47-4a60-b5e3-7c08d1f6a92b",
        "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdef",
    ]
    padded_key = "A" * 500 + RANDOM_KEY + "A" * 500
    detected = list(
        map(
            bool,
            collect_column(
                find_secrets(make_documents(spark, [*benign, padded_key, *keys])),
                "secrets",
            ),
        )
    )
    assert detected[: len(benign) + 1] == [False] * len(benign) + [True]
    assert sum(detected[-len(keys) :]) >= 0.99 * len(keys)


def test_allowlist_does_not_suppress_pattern_matches(spark):
    result_df = find_secrets(
        make_documents(spark, [f"{RANDOM_KEY} token={RANDOM_KEY}"]),
        allowed=[RANDOM_KEY],
    )
    assert collect_column(result_df, "secrets") == [[("assign", 31, 55)]]


def test_redaction_merges_overlapping_spans_and_preserves_other_content(spark):
    cases = {
        f"🙂 token = '{RANDOM_KEY}.tail' é {'0a' * 12}": "🙂 token = '[REDACTED]' é [REDACTED]",
        f"{RANDOM_KEY}\n": "[REDACTED]\n",
        "password=short": "password=short",
        "": "",
        None: None,
    }
    docs = with_clashing_columns(make_documents(spark, list(cases) * 2))
    assert collect_column(redact_secrets(docs), "text") == list(cases.values()) * 2
    assert redact_secrets(docs).columns == docs.columns
    assert_clashing_columns_preserved(
        find_secrets(redact_secrets(docs)).filter("size(secrets) = 0")
    )
    assert (
        redact_secrets(make_documents(spark, [])).isEmpty()
        and find_secrets(make_documents(spark, [])).isEmpty()
    )


def test_finds_and_redacts_all_secrets_in_long_text(spark):
    text = ("é" * 80 + " secret=made.up ") * 20_000
    docs = make_documents(spark, [text]).selectExpr("*", "1 AS secrets")
    assert collect_column(find_secrets(docs), "secrets") == [find_reference_spans(text)]
    assert collect_column(redact_secrets(docs), "text") == [
        text.replace("made.up", "[REDACTED]")
    ]


def test_reported_assignment_span_includes_keyword_and_min_length_applies_to_value(
    spark, tmp_path
):
    cases = {
        "🙂 my_Token = 'made.up'": "assign:5:21",
        f"API_KEY:{'0' * 24}": "assign:0:32,hex:8:32",
        f"AKIA{'A' * 11}TOKEN=made.up": "access:0:20,assign:15:28",
        "password = short": "",
        None: "",
    }
    make_documents(spark, cases).write.parquet(f"{tmp_path}/documents.parquet")
    result_df = secret_spans(spark, str(tmp_path))
    assert collect_column(result_df, "spans") == list(cases.values())
    assert collect_column(result_df, "base_sha256") == [
        hashlib.sha256(spans.encode()).hexdigest() for spans in cases.values()
    ]


def test_secret_spans_reports_pattern_matches_without_python_udfs_or_shuffle(
    spark, data_dir
):
    expected = []
    for doc_id, text in to_tuples(
        run_sql(data_dir, "SELECT doc_id, coalesce(text, '') FROM documents")
    ):
        spans = find_reference_spans(text, whole_matches=True)
        counts = (
            sum(span[0] == pattern[0] for span in spans)
            for pattern in REFERENCE_PATTERNS
        )
        formatted_spans = ",".join(":".join(map(str, span)) for span in spans)
        expected.append(
            (doc_id, *counts, hashlib.sha256(formatted_spans.encode()).hexdigest())
        )
    result_df = secret_spans(spark, data_dir)
    assert_same_rows(result_df.drop("spans"), expected)
    assert_no_python_operators(result_df)
    assert "Exchange" not in get_plan_operators(result_df)
