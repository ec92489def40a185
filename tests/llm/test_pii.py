"""Test PII detection and redaction. All PII values are synthetic or published examples."""

import random
import re
from hashlib import sha256

from pyspark.sql.functions import length, size

from packflow.llm.pii import find_pii, redact_pii
from packflow.llm.pii_kinds import BASE_KINDS, PiiKind
from packflow.llm.queries import personal_data_spans
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    read_table_rows,
    with_conflicting_columns,
)

CARD = "4111 1111 1111 1111"
BASE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}


def is_valid(kind: str, match: str) -> bool:
    digits = [int(digit) for digit in re.findall("[0-9]", match)]
    if kind == "ip":
        return all(int(octet) <= 255 for octet in match.split("."))
    if kind == "card":
        luhn_sum = sum(digits[-1::-2]) + sum(
            sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
        )
        return 12 <= len(digits) <= 19 and luhn_sum % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def reference_spans(text: str | None) -> list[tuple]:
    spans = [
        (kind, *match.span())
        for kind, pattern in BASE_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(kind, match.group())
    ]
    return sorted(spans, key=lambda span: span[1])


def test_base_spans_match_reference_patterns(documents):
    rng = random.Random(0)
    fragments = [
        *"@@..  --+()_%a0019😀é\n٣",
        "\ufeff",
        "a@b.c",
        "1.2.3",
        "255",
        "256",
        "0000",
        "+49 30",
    ]
    fragments += [CARD, "000000", "5555-5555", " version ", " order "]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(3000)]
    texts += [
        *EDGE_CASE_TEXTS,
        "a@b.c_d@e.f",
        "999.1.2.3.4",
        "1.2.3.4.5.6.7.8",
        "0" * 30 + "1.0.0.0255",
    ]
    rows = collect_by_id(find_pii(documents(texts)))
    actual = [
        [span[:3] for span in rows[n].spans if span.kind in BASE_PATTERNS]
        for n in range(len(texts))
    ]
    assert actual == [reference_spans(text) for text in texts]
    assert {span[0] for spans in actual for span in spans} == set(BASE_PATTERNS)


def test_redaction_validates_checksums_and_context(documents):
    cases = {
        "to GB82 WEST 1234 5698 7654 32 OK": "to [iban] OK",
        "BE68539007547034 DE89370400440532013000": "[iban] [iban]",
        "DNI 12345678Z": "DNI [dni]",
        "Sécu: 2 55 08 14 168 100 60": "Sécu: [nir]",
        "born 078-05-1120": "born [ssn]",
        "ROUTING 011000015": "ROUTING [routing]",
        "call (202) 555-0143 now": "call [local_phone] now",
        "call +1 (202) 555-0143 now": "call [phone] now",
        "from 2001:db8::8a2e:370:7334.": "from [ipv6].",
        'api_key = "0a1b2c3d4e5f0a1b2c3d4e5f"': 'api_key = "[secret]"',
    }
    non_pii_texts = [
        "to GB83 WEST 1234 5698 7654 32",
        "DNI 12345678A",
        "Sécu: 2 55 08 14 168 025 39",
        "ssn 666-05-1120",
        "invoice 078-05-1120",
        "routing 011000016",
        "about 011000015 grains",
        "recalled 202 555 0143",
        f"hotel{' ' * 37}202 555 0143",
        "at 12:30:45 in std::vector",
        "commit 0a1b2c3d4e5f0a1b2c3d4e5f",
        "card 4111 1111 1111 1112",
    ]
    cases |= dict(zip(non_pii_texts, non_pii_texts))
    rows = redact_pii(documents(list(cases))).collect()
    assert {row.text: row.redacted for row in rows} == cases
    assert all(len(row.spans) == row.redacted.count("[") for row in rows)


def test_context_words_adjust_score(documents):
    texts = ["Server 1.2.3.4", "1.2.3.4", "1.2.3.4 release", f"server{' ' * 41}1.2.3.4"]
    rows = collect_by_id(find_pii(documents(texts)))
    assert [rows[n].spans[0].score for n in range(4)] == [1.0, 0.75, 0.5, 0.75]
    strict_rows = collect_by_id(find_pii(documents(texts), min_score=0.6))
    assert [len(strict_rows[n].spans) for n in range(4)] == [1, 1, 0, 1]


def test_handles_overlapping_spans_edge_case_rows_and_conflicting_columns(documents):
    nested_text = "😀 x1.2.3.4y5.6.7.8@example.org\ufeff é 9.9.9.9!"
    docs = documents([(1, nested_text), (1, nested_text), (None, None), (2, "")])
    redacted = redact_pii(with_conflicting_columns(docs, "spans", "redacted", "start"))
    assert [
        (row.redacted, len(row.spans), row.start) for row in redacted.collect()
    ] == [
        *[("😀 [email]\ufeff é [ip]!", 4, "mine")] * 2,
        (None, 0, "mine"),
        ("", 0, "mine"),
    ]
    plan = redacted._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Exchange", plan)
    assert redact_pii(docs.limit(0)).collect() == []


def test_handles_long_repetitive_texts_and_many_spans(documents):
    repetitive_texts = [
        fragment * 300_000 for fragment in ("a", "1", "1 ", "a-", "+1", "f:", "(1")
    ]
    texts = [*repetitive_texts, "a@b" + ".c" * 300_000, "é 10.0.0.1 " * 50_000]
    result = redact_pii(documents(texts)).select(
        "doc_id", size("spans"), length("redacted")
    )
    actual = [tuple(row[1:]) for row in sorted(result.collect())]
    assert actual == [
        *((0, len(text)) for text in repetitive_texts),
        (1, 7),
        (50_000, 7 * 50_000),
    ]


def test_supports_custom_pii_kind(documents):
    badge = PiiKind("badge", "B-[0-9]{4}", 0.3, support="staff")
    docs = documents(["staff B-1234", "room B-1234"])
    rows = redact_pii(docs, kinds=(*BASE_KINDS, badge)).collect()
    assert [row.redacted for row in rows] == ["staff [badge]", "room B-1234"]


def test_pii_query_matches_reference(spark, small_dir):
    rows = collect_by_id(personal_data_spans(spark, small_dir))
    for doc in read_table_rows(small_dir):
        spans, row = reference_spans(doc["text"]), rows.pop(doc["doc_id"])
        serialized = [":".join(map(str, span)) for span in spans]
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in spans) for kind in BASE_PATTERNS
        )
        assert row.base_sha256 == sha256(",".join(serialized).encode()).hexdigest()
        assert [
            span for span in row.spans.split(",") if span.split(":")[0] in BASE_PATTERNS
        ] == serialized
    assert not rows
