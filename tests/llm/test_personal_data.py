"""Tests for PII detection: base spans against reference regexes, and bootstrapping. All personal data is synthetic."""

import hashlib
import random
import re

from claimloom.llm import jobs
from claimloom.llm.personal_data import KINDS, BootstrapConfig, find_personal_data
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    read_sample_rows,
    table,
    with_conflicting_columns,
)
from tests.support import assert_rows, sample_folder

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def is_valid(kind: str, value: str) -> bool:
    digits = [int(digit) for digit in re.findall("[0-9]", value)][::-1]
    if kind == "ip":
        return all(int(octet) <= 255 for octet in value.split("."))
    if kind == "card":
        luhn_sum = sum(digits[::2]) + sum(
            sum(divmod(2 * digit, 10)) for digit in digits[1::2]
        )
        return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0
    return kind == "email" or 10 <= len(digits) <= 15


def reference_spans(text: str) -> list[tuple]:
    matches = (
        (kind, match)
        for kind, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
    )
    spans = [
        (kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def discovered(spark, texts: list[str], **options) -> set[tuple]:
    spans_df = find_personal_data(table(spark, enumerate(texts)), **options).spans(
        "text"
    )
    text_spans = ((text, span) for text, spans in spans_df.collect() for span in spans)
    return {
        (span.kind, text[span.start : span.end])
        for text, span in text_spans
        if span.discovered
    }


def test_base_spans_match_reference_patterns(spark):
    fragments = [
        *" -.@+(_é𝔘\na07",
        "b.c",
        "256",
        "1.2",
        "00000000001.2.3.4",
        "4111 1111 1111 1111",
        "+1 555",
        "x@y.z",
    ]
    rng = random.Random(0)
    texts = [
        "a@b.c_d@e.f",
        "1.2.3.4@x.y",
        *("".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(3000)),
    ]
    documents = table(spark, enumerate(texts))
    spans_by_id = dict(
        find_personal_data(documents, bootstrap=BootstrapConfig(passes=1))
        .spans("doc_id")
        .collect()
    )
    for doc_id, text in enumerate(texts):
        assert [
            (span.kind, span.start, span.end)
            for span in spans_by_id[doc_id]
            if not span.discovered
        ] == reference_spans(text)
        discovered_spans = [span for span in spans_by_id[doc_id] if span.discovered]
        assert not any(
            span.start < end and start < span.end
            for span in discovered_spans
            for _, start, end in reference_spans(text)
        )


def test_bootstrapping_learns_new_patterns_from_discovered_values(spark, any_scale):
    local_numbers = [f"020 7946 09{number:02d}" for number in range(24)]
    texts = [
        f"Please call me on +44 20 7946 0{number:03d} today" for number in range(200)
    ]
    texts += [
        f"{prefix} {number} today"
        for number in local_numbers
        for prefix in ("Please call me on", "Desk line:")
    ]
    texts += [
        "Desk line: 555-0100 today",
        "We sold 1000000 units",
        *["Please call me on Monday"] * 50,
    ]
    assert discovered(spark, texts) == {
        ("phone", number) for number in [*local_numbers, "555-0100"]
    }
    assert discovered(spark, texts, bootstrap=BootstrapConfig(passes=1)) == {
        ("phone", number) for number in local_numbers
    }


def test_bootstrapping_discovers_all_values_in_long_pattern_chain(spark):
    # Synthetic member ids. Each context contains all 30 ids from one group and 5 from the next.
    id_groups = [
        [f"MBR-{group_index}{number:04d}" for number in range(30)]
        for group_index in range(7)
    ]
    texts = []
    for prefix, known_ids, next_ids in zip("abcdef", id_groups, id_groups[1:]):
        for offset, word in enumerate(prefix + letter for letter in "klmnop"):
            texts += [
                f"{word} {word} {value} {word}"
                for value in known_ids + next_ids[offset::6]
            ]
    seeds = table(
        spark,
        [("member", value) for value in id_groups[0]],
        "kind string, value string",
    )
    assert discovered(spark, texts, seeds=seeds) == {
        ("member", value) for group in id_groups for value in group
    }


def test_bootstrapping_learns_from_custom_seeds_but_not_duplicate_mentions(spark):
    member_ids = [f"MBR-{number:05d}" for number in range(21)]
    texts = [
        *(f"member number {member_id}" for member_id in member_ids),
        *["the host 10.0.0.1"] * 99,
        "the host 123456",
    ]
    seeds = table(
        spark,
        [("member", member_id) for member_id in member_ids[:20]],
        "kind string, value string",
    )
    assert discovered(spark, texts, seeds=seeds) == {
        ("member", member_id) for member_id in member_ids
    }


def test_redaction_handles_edge_cases_and_adversarial_input(spark):
    adversarial_texts = [
        "a" * 200_000 + " @",
        "1" * 200_000,
        "1 " * 100_000,
        "+1" + " " * 200_000,
        "a at " * 40_000,
    ]
    redactions = {
        "𝔘 1.2.3.4@x.y, 10.0.0.1!": "𝔘 [email], [ip]!",
        "x@y" + ".z" * 100_000: "[email]",
    }
    unchanged_rows = [*EDGE_CASE_DOCUMENTS, *enumerate(adversarial_texts)]
    documents = with_conflicting_columns(
        table(
            spark,
            [*unchanged_rows, *((6, text) for text in [*redactions, *redactions])],
        )
    )
    assert_rows(
        find_personal_data(documents).redacted(),
        unchanged_rows + [(6, text) for text in redactions.values()] * 2,
    )


def test_empty_input_returns_no_spans(no_documents):
    assert find_personal_data(no_documents).spans("doc_id").isEmpty()


def test_job_counts_and_hashes_base_spans_in_sample_data(spark):
    expected = []
    for doc_id, text in read_sample_rows("documents", "doc_id", "text"):
        serialized = ",".join(
            ":".join(map(str, span)) for span in reference_spans(text)
        )
        expected.append(
            (
                doc_id,
                *map(serialized.count, KINDS),
                hashlib.sha256(serialized.encode()).hexdigest(),
                serialized,
            )
        )
    assert_rows(jobs.personal_data_spans(spark, sample_folder("sf0.01")), expected)
