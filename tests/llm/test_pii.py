"""Tests for PII detection and redaction. All names, addresses and numbers are synthetic."""

import hashlib
import math
import random
import re
from collections import Counter
from itertools import product

import pytest

from offertrail.llm import jobs, pii
from offertrail.operators.joins import BROADCAST_BYTES_CONF_KEY
from tests.llm.support import (
    documents,
    make_edge_case_rows,
    read_table_rows,
    write_documents,
)
from tests.support import to_multiset, get_physical_plan


def extract_digits(value):
    return [int(digit) for digit in re.sub("[^0-9]", "", value)]


def is_card(value):
    reversed_digits = extract_digits(value)[::-1]
    luhn_sum = sum(reversed_digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in reversed_digits[1::2]
    )
    return 13 <= len(reversed_digits) <= 19 and luhn_sum % 10 == 0


# Reference regex for each PII type, and the validator that a match must pass.
REFERENCE_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def reference_report(doc_id, text):
    spans_by_kind = [
        [
            f"{kind}:{m.start()}:{m.end()}"
            for m in re.finditer(pattern, text or "")
            if is_valid(m[0])
        ]
        for kind, (pattern, is_valid) in REFERENCE_DETECTORS.items()
    ]
    serialized = ",".join(span for spans in spans_by_kind for span in spans)
    return (
        doc_id,
        *map(len, spans_by_kind),
        hashlib.sha256(serialized.encode()).hexdigest(),
        serialized,
    )


def assert_matches_reference_spans(report, rows):
    actual = [(*row[:6], row.spans.partition(",term:")[0]) for row in report.collect()]
    assert to_multiset(actual) == to_multiset(reference_report(*row) for row in rows)


def test_sample_matches_reference_spans_without_python_udfs(spark, sample_dir):
    report = jobs.personal_data_report(spark, sample_dir)
    rows = [(row["doc_id"], row["text"]) for row in read_table_rows(sample_dir)]
    assert_matches_reference_spans(report, rows)
    assert not re.search("Python|Pandas|Arrow", get_physical_plan(report))


def test_edge_cases_and_random_fragments_match_reference_spans(
    spark, settings, tmp_path
):
    settings(BROADCAST_BYTES_CONF_KEY, 0)
    rng = random.Random(1)
    fragments = [
        *" .-+@_()🎁é\n\ufeff7",
        "a@b.example",
        "10.0.0.1",
        "256",
        "007",
        "x.y",
    ]
    fragments += ["4111 1111 1111 1111", "4111-1111-1111-1112", "+1 (202) 555-0100"]
    rows = [
        (n, "".join(rng.choices(fragments, k=rng.randrange(16)))) for n in range(1500)
    ]
    rows += make_edge_case_rows()
    report = jobs.personal_data_report(spark, write_documents(tmp_path, rows))
    assert_matches_reference_spans(report, rows)


def test_long_repetitive_texts_and_many_spans_do_not_overflow_or_hang(spark):
    contact_list = "".join(
        f"né{number}x a{number}@b.example " for number in range(20_000)
    )
    texts = ["1 " * 300_000, "a" * 500_000 + "@", "x@y" + ".z" * 100_000, contact_list]
    result = pii.sanitise(documents(spark, enumerate(texts))).orderBy("doc_id")
    actual = result.selectExpr(
        "size(filter(spans, one -> one.kind != 'term'))", "sanitised_text"
    )
    assert actual.collect() == [
        (0, texts[0]),
        (0, texts[1]),
        (1, "[EMAIL]"),
        (20_000, " [EMAIL] " * 20_000),
    ]


def test_terms_are_removed_generalised_or_kept_by_disclosure_score(spark):
    filler = " and" * 30
    pii_text = f"🎁 Write to Zorblat in Quillhaven, zb@mail.example{filler} zorblat loves quibs"
    texts = [pii_text, "Quillhaven is a town", *["write to us in time and"] * 98]
    result = {
        row.doc_id: row
        for row in pii.sanitise(documents(spark, enumerate(texts))).collect()
    }
    assert result[0].sanitised_text == f"🎁 Write to  in [NAME], [EMAIL]{filler}   "
    assert [
        (pii_text[span.start : span.end], span.disclosure) for span in result[0].spans
    ] == [
        ("zb@mail.example", None),
        ("Zorblat", 1),
        ("Quillhaven", pytest.approx(math.log(100 / 2) / math.log(100))),
        ("zorblat", 1),
        ("loves", 1),
        ("quibs", 1),
    ]
    assert all(row.sanitised_text == row.text for row in result.values() if row.doc_id)
    assert {row.own_text for row in result.values()} == {"theirs"}


def test_term_is_redacted_regardless_of_distance_from_entity(spark):
    # These messages are synthetic test data.
    body = " and" * 500
    texts = [
        f"Zorblat{body} zb@mail.example",
        "Quib q@mail.example",
        f"Quib{body} q@mail.example",
    ]
    texts += ["Vexhost10.0.0.1", *["and"] * 96]
    result = pii.sanitise(documents(spark, enumerate(texts))).select("sanitised_text")
    assert to_multiset(result) == {
        (f"{body} [EMAIL]",): 2,
        (" [EMAIL]",): 1,
        ("[IP]",): 1,
        ("and",): 96,
    }


def test_disclosure_scores_match_brute_force(spark):
    # These words and addresses are synthetic test data.
    rng = random.Random(2)
    texts = []
    for _ in range(300):
        words = [f"w{int(rng.paretovariate(0.5))}" for _ in range(60)]
        people = rng.sample(range(40), rng.choice([0, 0, 1, 3]))
        names = [f"n{person}" for person in people if rng.random() < 0.7]
        addresses = [f"n{person}@{host}.example" for person in people for host in "ab"]
        texts.append(" ".join(names + words + addresses))
    texts += texts[:40]
    entities = [set(re.findall(r"\S+@\S+", text)) for text in texts]
    terms = [set(re.findall(r"\w+", text)) for text in texts]
    doc_freq = Counter(token for tokens in entities + terms for token in tokens)
    doc_freq.update(
        pair for token_sets in zip(entities, terms) for pair in product(*token_sets)
    )

    def compute_disclosure(entity, term):
        information = math.log(len(texts) / doc_freq[entity])
        return (
            information + math.log(doc_freq[entity, term] / doc_freq[term])
        ) / information

    expected = {}
    for doc_id, text in enumerate(texts):
        for word in re.finditer(r"(?<!\S)\w+(?!\S)", text):
            max_score = max(
                (compute_disclosure(entity, word[0]) for entity in entities[doc_id]),
                default=0,
            )
            if max_score >= pii.RedactionPolicy().generalise_from:
                expected[doc_id, word.start()] = max_score
    spans = pii.sanitise(documents(spark, enumerate(texts))).selectExpr(
        "doc_id", "inline(spans)"
    )
    actual = {
        (s.doc_id, s.start): s.disclosure
        for s in spans.where("kind = 'term'").collect()
    }
    assert min(expected.values()) < max(expected.values())
    assert actual == pytest.approx(expected)


def test_duplicate_rows_do_not_prevent_term_redaction(spark):
    docs = documents(
        spark, [(1, "Zorblat: zb@mail.example")] * 30 + [(2, "other")] * 70
    )
    result = pii.sanitise(docs).select("sanitised_text")
    assert to_multiset(result) == {(": [EMAIL]",): 30, ("other",): 70}


def test_overlapping_spans_are_fully_redacted(spark):
    docs = documents(
        spark, [(1, "\ufeffto 10.0.0.1@b.example or +1 202.55.50.100 9 \ufeff")] * 2
    )
    result = pii.sanitise(docs).select("sanitised_text").collect()
    assert result == [("\ufeffto [IP][EMAIL] or [PHONE] \ufeff",)] * 2
