"""Detect and redact PII and the terms that disclose it, using only built-in Spark functions.

Regexes detect the protected entities: e-mail addresses, IP addresses, card and phone numbers.
Redacting those is not enough when another term, such as a rare name, identifies the same person.
Following Sanchez and Batet's C-sanitisation (2016), a term ``t`` discloses the fraction

    PMI(c; t) / IC(c) = log(p(c, t) / (p(c) p(t))) / -log(p(c))

of the information content of an entity ``c``. Probabilities are relative document frequencies, and
co-occurrence is counted per document, regardless of distance. A term that only ever occurs with one
entity discloses it fully, while a common word scores close to zero.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_except,
    bit_xor,
    col,
    collect_list,
    concat,
    count,
    explode,
    forall,
    format_string,
    inline,
    least,
    length,
    lit,
    log,
    lower,
    map_from_entries,
    monotonically_increasing_id,
    pmod,
    regexp_extract_all,
    regexp_replace,
    repeat,
    reverse,
    size,
    split,
    struct,
    transform,
    translate,
    try_divide,
    upper,
    when,
    xxhash64,
)

from offertrail.llm.columns import (
    bind,
    evaluate_once,
    salted_join,
    text_or_empty,
    unique_column_name,
)
from offertrail.llm.spans import find_matches, replace_spans
from offertrail.operators.joins import lookup_join
from offertrail.storage import materialize

TERM_KIND = "term"

_TERM_CHAR_PATTERN = r"[\p{L}\p{M}\p{N}]"
_TERM_PATTERN = f"{_TERM_CHAR_PATTERN}+"
_TERM_BUCKETS = 256
_SPANS_TYPE = "array<struct<start: int, end: int, kind: string, value: string, disclosure: double>>"


@dataclass(frozen=True)
class RedactionPolicy:
    """Disclosure score thresholds at which a term is generalised or removed."""

    generalise_from: float = 0.8
    remove_from: float = 0.95


class Detector(NamedTuple):
    """A PII detector: a required substring used as a prefilter, a regex, and a match validator."""

    hint: str
    pattern: str
    is_valid: Callable[[Column], Column]


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_ipv4_address(value: Column) -> Column:
    octet_pattern = r"^0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])$"
    return forall(split(value, r"\."), lambda part: part.rlike(octet_pattern))


def _is_card_number(value: Column) -> Column:
    def luhn_addend(digit: Column, index: Column) -> Column:
        doubled = translate(digit, "0123456789", "0246813579")
        return when(index % 2 == 1, doubled).otherwise(digit).cast("int")

    addends = transform(
        reverse(regexp_extract_all(value, lit("[0-9]"), 0)), luhn_addend
    )
    passes_luhn = aggregate(addends, lit(0), lambda acc, x: acc + x) % 10 == 0
    return length(_extract_digits(value)).between(13, 19) & passes_luhn


def _is_phone_number(value: Column) -> Column:
    return length(_extract_digits(value)).between(9, 15)


# Possessive quantifiers stop Java's regex engine from recursing on long matches, and lookbehinds
# stop it from retrying at every position of a long run. Neither changes what is matched.
DETECTORS = {
    "email": Detector(
        "@",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: lit(True),
    ),
    "ip": Detector(
        ".", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", _is_ipv4_address
    ),
    "card": Detector("", r"[0-9](?:[ -]?[0-9])++", _is_card_number),
    "phone": Detector("+", r"\+[0-9][ ().0-9-]+[0-9]", _is_phone_number),
}


def sanitise(docs: DataFrame, policy: RedactionPolicy = RedactionPolicy()) -> DataFrame:
    """Redact PII in each document, adding or replacing ``spans`` and ``sanitised_text``.

    A span has ``start`` and ``end`` offsets in code points, a ``kind``, a ``value`` and, for terms,
    a ``disclosure`` score. Spans are ordered by kind as in ``DETECTORS``, terms last, then by
    start. Entities are replaced with placeholders such as ``[EMAIL]``. A disclosive term is
    redacted throughout any document that also contains its entity: it is generalised to
    ``[NUMBER]``, ``[CODE]``, ``[NAME]`` or ``[WORD]``, or removed if its score reaches
    ``policy.remove_from``.

    Documents without entities are unchanged, and null text is treated as empty. Duplicate rows are
    all counted and get the same result. Ids may be null, and empty input returns no rows.
    """
    temp_names = ("own_text", "own_key", "own_terms", "own_spans")
    text_col, key_col, terms_col, spans_col = (
        unique_column_name(docs, name) for name in temp_names
    )
    keyed = docs.withColumn(text_col, evaluate_once(text_or_empty()))
    keyed = keyed.withColumn(key_col, xxhash64("doc_id", text_col))
    term_scores = _find_disclosive_terms(
        keyed.select(key_col, text_col).toDF("document", "text"), policy
    )
    result = lookup_join(keyed, term_scores.toDF(key_col, terms_col), [key_col], "left")
    result = result.withColumn(
        spans_col, evaluate_once(_find_sensitive_spans(col(text_col), col(terms_col)))
    )
    sanitised = replace_spans(
        col(text_col), col(spans_col), lambda span, _: _replacement_text(span, policy)
    )
    result = result.withColumns({"spans": col(spans_col), "sanitised_text": sanitised})
    return result.drop(text_col, key_col, terms_col, spans_col)


def find_entity_spans(text: Column) -> Column:
    """Return the spans of all protected entities. Spans from different detectors may overlap."""

    def detect(kind: str, detector: Detector) -> Column:
        matches = find_matches(text, detector.pattern)
        valid = F.filter(matches, lambda match: detector.is_valid(match["value"]))
        spans = transform(valid, lambda match: _build_span(match, kind, lit(None)))
        return when(text.contains(detector.hint), spans).otherwise(_empty_spans())

    spans = concat(*[detect(kind, detector) for kind, detector in DETECTORS.items()])
    return when(text.rlike("[0-9@]"), spans).otherwise(_empty_spans())


def _find_disclosive_terms(texts: DataFrame, policy: RedactionPolicy) -> DataFrame:
    """Return a bucket -> term -> score map for each ``document`` that has disclosive terms."""
    n_rows = texts.count()
    # Duplicate rows share a ``document`` key, so count them by a materialized row id.
    numbered = texts.withColumn("row_no", monotonically_increasing_id())
    extracted = materialize(
        numbered.select(
            "document", "row_no", inline(_extract_entities_and_terms(col("text")))
        )
    )
    mentions = extracted.select("row_no", explode("entities").alias("entity"))
    entities = salted_join(
        mentions, _select_representative_entities(mentions), ["entity"], "row_no"
    )

    corpus_terms = texts.select(
        explode(_distinct_term_hashes(col("text"))).alias("term")
    )
    term_counts = corpus_terms.union(extracted.select(explode("attached"))).groupBy(
        "term"
    )
    term_counts = term_counts.agg(count("*").alias("n_term"))
    terms = extracted.withColumn("term", explode(concat("terms", "attached")))
    terms = terms.select("document", "row_no", "term")
    terms = materialize(salted_join(terms, term_counts, ["term"], "row_no"))

    # Co-occurrence is at most min(n_entity, n_term), so prune pairs that cannot meet the threshold.
    is_candidate = (
        _disclosure_score(least("n_entity", "n_term"), n_rows) >= policy.generalise_from
    )
    pairs = salted_join(terms, entities, ["row_no"], "term").where(is_candidate)
    pairs = materialize(pairs.drop("row_no"))
    scored = pairs.groupBy("entity", "term", "n_entity", "n_term")
    scored = scored.agg(_disclosure_score(count("*"), n_rows).alias("disclosure"))
    disclosive = scored.where(col("disclosure") >= policy.generalise_from).drop(
        "n_entity", "n_term"
    )

    per_term = salted_join(pairs, disclosive, ["entity", "term"], "document").groupBy(
        "document", "term"
    )
    return (
        per_term.agg(F.max("disclosure").alias("disclosure"))
        .repartition("document")
        .groupBy("document", _term_bucket(col("term")).alias("bucket"))
        .agg(
            map_from_entries(collect_list(struct("term", "disclosure"))).alias("terms")
        )
        .groupBy("document")
        .agg(map_from_entries(collect_list(struct("bucket", "terms"))))
    )


def _select_representative_entities(mentions: DataFrame) -> DataFrame:
    """Keep one ``entity`` per distinct set of rows, with its row count as ``n_entity``.

    Entities that occur in exactly the same rows have identical disclosure scores. Deduplicating
    them avoids pairing every term with every address in documents such as contact directories.
    Row sets are compared by a 128-bit fingerprint.
    """
    hashes = {half: bit_xor(xxhash64(lit(half), "row_no")) for half in ("high", "low")}
    fingerprint = [value.alias(half) for half, value in hashes.items()]
    counts = mentions.groupBy("entity").agg(count("*").alias("n_entity"), *fingerprint)
    return (
        counts.groupBy("n_entity", *hashes)
        .agg(F.min("entity").alias("entity"))
        .drop(*hashes)
    )


def _disclosure_score(n_cooccurrences: Column, n_rows: int) -> Column:
    """Return PMI / IC for a term and entity that share ``n_cooccurrences`` of ``n_rows`` rows."""
    entity_ic = log(n_rows / col("n_entity"))
    # An entity present in every document has zero information content, so its score is null.
    return try_divide(entity_ic + log(n_cooccurrences / col("n_term")), entity_ic)


def _term_bucket(term: Column) -> Column:
    """Return a term's hash bucket. Spark map lookups are linear, so large maps need two levels."""
    return pmod(F.hash(term), lit(_TERM_BUCKETS))


def _extract_entities_and_terms(text: Column) -> Column:
    """Return a one-struct array of distinct ``entities`` and ``terms``, or null without entities.

    ``attached`` holds terms that only appear after masking entities, as in ``host10.0.0.1``.
    """

    def hash_entity(span: Column) -> Column:
        is_number = span["kind"].isin("card", "phone")
        value = when(is_number, _extract_digits(span["value"])).otherwise(
            lower(span["value"])
        )
        return xxhash64(span["kind"], value)

    def build_record(spans: Column, terms: Column) -> Column:
        return struct(
            array_distinct(transform(spans, hash_entity)).alias("entities"),
            terms.alias("terms"),
            array_except(_distinct_term_hashes(_mask_spans(text, spans)), terms).alias(
                "attached"
            ),
        )

    def build_record_array(spans: Column) -> Column:
        record = bind(
            _distinct_term_hashes(text), lambda terms: build_record(spans, terms)
        )
        return when(size(spans) > 0, array(record))

    return bind(find_entity_spans(text), build_record_array)


def _distinct_term_hashes(text: Column) -> Column:
    """Return the distinct terms, hashed so that no PII fragments reach intermediate tables."""
    terms = regexp_extract_all(lower(text), lit(_TERM_PATTERN), 0)
    return array_distinct(transform(terms, lambda term: xxhash64(term)))


def _find_sensitive_spans(text: Column, term_scores: Column) -> Column:
    def to_term_span(match: Column) -> Column:
        term_hash = xxhash64(lower(match["value"]))
        return _build_span(
            match, TERM_KIND, term_scores[_term_bucket(term_hash)][term_hash]
        )

    def append_term_spans(entities: Column) -> Column:
        terms = transform(
            find_matches(_mask_spans(text, entities), _TERM_PATTERN), to_term_span
        )
        terms = F.filter(terms, lambda span: span["disclosure"].isNotNull())
        return when(term_scores.isNull(), entities).otherwise(concat(entities, terms))

    return bind(find_entity_spans(text), append_term_spans)


def _replacement_text(span: Column, policy: RedactionPolicy) -> Column:
    value = span["value"]
    return (
        when(span["kind"] != TERM_KIND, format_string("[%s]", upper(span["kind"])))
        .when(span["disclosure"] >= policy.remove_from, "")
        .when(value.rlike(r"^\p{N}+$"), "[NUMBER]")
        .when(value.rlike(r"\p{N}"), "[CODE]")
        .when(value.rlike(r"^\p{Lu}"), "[NAME]")
        .otherwise("[WORD]")
    )


def _mask_spans(text: Column, spans: Column) -> Column:
    return replace_spans(text, spans, lambda _, n_chars: repeat(lit(" "), n_chars))


def _build_span(match: Column, kind: str, disclosure: Column) -> Column:
    return struct(
        match["start"].alias("start"),
        match["end"].alias("end"),
        lit(kind).alias("kind"),
        match["value"].alias("value"),
        disclosure.cast("double").alias("disclosure"),
    )


def _empty_spans() -> Column:
    return array().cast(_SPANS_TYPE)
