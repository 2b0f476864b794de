"""Redact PII and the terms that disclose it (the C-sanitised model of Sánchez and Batet, 2016).

The protected entities are the identifiers found in the corpus, plus any user-specified terms. An entity ``c`` has
``IC(c) = -log p(c)`` bits of information, of which a term ``t`` discloses ``PMI(c, t) = log p(c, t) / (p(c) p(t))``.
Probabilities are relative document frequencies, and ``c`` and ``t`` co-occur if they appear within a few words of each
other. A term that discloses too much about any entity, such as a name that always appears with an address, is replaced
wherever it occurs: by its generalisation if that passes the same test, and otherwise by a redaction placeholder.
"""

import re
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain
from operator import attrgetter, itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_set,
    explode_outer,
    isnotnull,
    isnull,
    log2,
)
from pyspark.sql.pandas.types import from_arrow_schema
from xxhash import xxh64_intdigest

from roadbook.llm.corpus import identity, text_or_empty
from roadbook.llm.identifiers import Identifier, find_identifiers
from roadbook.operators.lookup import lookup_join
from roadbook.workspace import materialize

REDACTION_PLACEHOLDER = "[REMOVED]"

_WORD_PATTERN = re.compile(r"\w+")
# Maximum size of the broadcast set of frequent safe terms, which lets most words skip the lookup join.
_MAX_SAFE_TERMS = 1_000_000
# Limits on how much a task buffers as Python objects before emitting a batch.
_COUNTS_PER_BATCH = 300_000
_TEXTS_PER_BATCH = 128

_COUNTS_SCHEMA = pa.schema({"entity": pa.int64(), "term": pa.string(), "n": pa.int64()})
_SPAN_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int32(),
        "end": pa.int32(),
        "replacement": pa.string(),
    }
)
_SANITISED_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "text": pa.string(), "spans": pa.list_(_SPAN_TYPE)}
)


def first_letters(term: str) -> str:
    """Generalise a term by masking all but its first two characters, as is common for names and postcodes."""
    return term[:2] + "*"


@dataclass(frozen=True)
class DisclosurePolicy:
    """Settings that determine when a term discloses a protected entity.

    A term must disclose less than the fraction ``max_disclosure`` of an entity's information. It is tested against
    every entity it co-occurs with, within ``context_words`` on either side, in at least ``min_documents`` documents.
    Most identifiers occur only once, so any minimum above 1 leaves their context words untested. Terms are lower-cased
    runs of letters, digits and underscores. ``generalise`` maps a term to a broader class and runs on the executors.
    """

    max_disclosure: float = 0.97
    min_documents: int = 1
    context_words: int = 10
    protected_terms: frozenset[str] = frozenset()
    generalise: Callable[[str], str] = first_letters


def sanitise(
    docs: DataFrame, policy: DisclosurePolicy = DisclosurePolicy()
) -> DataFrame:
    """Return ``doc_id``, sanitised ``text`` and redacted ``spans`` for each row of ``docs`` (``doc_id``, ``text``).

    A span has ``kind``, ``start``, ``end`` (code point offsets in the original, end exclusive) and ``replacement``.
    Spans are ordered by kind (email, ip, card, phone, term) and start. Overlapping spans are fully redacted, and each
    inserts its replacement. Null text is treated as empty. Duplicate rows and rows with a null id each count as a
    document and produce an output row. Other columns are ignored.
    """
    texts = docs.select(identity(), text_or_empty().alias("text"))
    counts = count_terms(docs, policy)
    sensitive_terms = materialize(
        find_disclosures(counts, policy).select("term").distinct()
    )
    safe_terms = docs.sparkSession.sparkContext.broadcast(
        _collect_frequent_safe_terms(counts, sensitive_terms)
    )

    @arrow_udf("array<string>")
    def extract_candidate_terms(batch: pa.Array) -> pa.Array:
        term_sets = (
            _extract_terms(_extract_words_and_entities(text.as_py(), policy)[0], policy)
            - safe_terms.value
            for text in batch
        )
        return pa.concat_arrays(
            [pa.array([list(terms)], pa.list_(pa.string())) for terms in term_sets]
        )

    # Use explode_outer: with explode, Spark infers a filter that would process the texts a second time.
    candidates = texts.select(
        "identity", explode_outer(extract_candidate_terms("text")).alias("term")
    )
    matches = lookup_join(
        candidates, sensitive_terms, ["term"], "semi", spread_by=["identity"]
    )
    terms_by_document = matches.groupBy("identity").agg(
        collect_set("term").alias("terms")
    )
    annotated = lookup_join(texts, terms_by_document, ["identity"], "left")
    annotated = annotated.select(
        col("identity.doc_id").cast("bigint").alias("doc_id"), "text", "terms"
    )
    return annotated.mapInArrow(
        partial(_sanitise_batches, policy=policy), from_arrow_schema(_SANITISED_SCHEMA)
    )


def count_terms(
    docs: DataFrame, policy: DisclosurePolicy = DisclosurePolicy()
) -> DataFrame:
    """Return the document frequency ``n`` of each ``term``, each hashed ``entity`` and each co-occurring pair.

    Null acts as a wildcard, so the row with both columns null counts all documents. Generalisations count as terms.
    """
    texts = docs.select(text_or_empty().alias("text"))
    partial_counts = texts.mapInArrow(
        partial(_count_batches, policy=policy), from_arrow_schema(_COUNTS_SCHEMA)
    )
    return materialize(
        partial_counts.groupBy("entity", "term").agg(F.sum("n").alias("n"))
    )


def find_disclosures(
    counts: DataFrame, policy: DisclosurePolicy = DisclosurePolicy()
) -> DataFrame:
    """Return ``term``, ``entity``, ``disclosed_bits`` and ``entity_bits`` for the pairs that violate ``policy``.

    A protected term always discloses itself.
    """
    n_docs = counts.agg(F.max("n")).first()[0] or 1
    is_protected = col("term").isin(sorted(policy.protected_terms))
    with_entity = counts.where(isnotnull("entity"))
    pairs = with_entity.where(
        isnotnull("term") & ((col("n") >= policy.min_documents) | is_protected)
    )
    entity_counts = with_entity.where(isnull("term")).select(
        "entity", col("n").alias("n_entity")
    )
    term_counts = lookup_join(
        _select_term_counts(counts), pairs.select("term").distinct(), ["term"], "semi"
    )
    pairs = lookup_join(
        lookup_join(pairs, entity_counts, ["entity"], spread_by=["term"]),
        term_counts,
        ["term"],
        spread_by=["entity"],
    )

    entity_bits = log2(n_docs / col("n_entity"))
    disclosed_bits = entity_bits + log2(col("n") / col("n_term"))
    violations = pairs.where(
        is_protected
        | (disclosed_bits > 0) & (disclosed_bits >= policy.max_disclosure * entity_bits)
    )
    return violations.select(
        "term",
        "entity",
        disclosed_bits.alias("disclosed_bits"),
        entity_bits.alias("entity_bits"),
    )


def _select_term_counts(counts: DataFrame) -> DataFrame:
    return counts.where(isnull("entity") & isnotnull("term")).select(
        "term", col("n").alias("n_term")
    )


def _collect_frequent_safe_terms(
    counts: DataFrame, sensitive_terms: DataFrame
) -> frozenset[str]:
    """Collect frequent safe terms. At most n terms can each exceed 1/n of the total, bounding the size without a sort."""
    term_counts = _select_term_counts(counts)
    total = term_counts.agg(F.sum("n_term")).first()[0] or 0
    frequent_terms = term_counts.where(col("n_term") > total / _MAX_SAFE_TERMS)
    return frozenset(
        frequent_terms.join(sensitive_terms, "term", "anti")
        .toArrow()["term"]
        .to_pylist()
    )


def _split_around_identifiers(
    text: str, identifiers: list[Identifier]
) -> Iterator[tuple[int, int, Identifier | None]]:
    """Yield the start and end of each text segment outside the identifiers, and the next identifier, if any."""
    start = 0
    for identifier in sorted(identifiers, key=attrgetter("start")):
        yield start, max(start, identifier.start), identifier
        start = max(start, identifier.end)
    yield start, len(text), None


def _extract_words_and_entities(
    text: str, policy: DisclosurePolicy
) -> tuple[list[str], list[tuple[str, int, int]]]:
    """Return the words outside identifiers, and each entity with its index range in that word list."""
    words, entities = [], []
    for start, end, identifier in _split_around_identifiers(
        text, find_identifiers(text)
    ):
        words += _WORD_PATTERN.findall(text, start, end)
        if identifier:
            entities.append(
                (f"{identifier.kind}:{identifier.value}", len(words), len(words))
            )
    if policy.protected_terms:
        indexed_terms = enumerate(map(str.lower, words))
        entities += [
            (term, index, index + 1)
            for index, term in indexed_terms
            if term in policy.protected_terms
        ]
    return words, entities


def _extract_terms(words: list[str], policy: DisclosurePolicy) -> set[str]:
    terms = set(map(str.lower, set(words)))
    return terms.union(map(policy.generalise, terms))


def _count_batches(
    batches: Iterator[pa.RecordBatch], policy: DisclosurePolicy
) -> Iterator[pa.RecordBatch]:
    texts = (text.as_py() for batch in batches for text in batch["text"])
    for first_text in texts:
        term_counts, pair_counts = Counter(), Counter()
        for text in chain([first_text], texts):
            words, entities = _extract_words_and_entities(text, policy)
            term_counts.update([None, *_extract_terms(words, policy)])
            pair_counts.update(set(_find_co_occurrences(words, entities, policy)))
            if len(term_counts) + len(pair_counts) >= _COUNTS_PER_BATCH:
                break
        yield pa.record_batch(
            [[None] * len(term_counts), list(term_counts), list(term_counts.values())],
            schema=_COUNTS_SCHEMA,
        )
        if pair_counts:
            yield pa.record_batch(
                [*zip(*pair_counts), list(pair_counts.values())], schema=_COUNTS_SCHEMA
            )


def _find_co_occurrences(
    words: list[str], entities: list[tuple], policy: DisclosurePolicy
) -> Iterator[tuple[int, str | None]]:
    for name, start, end in entities:
        entity_hash = xxh64_intdigest(name.encode()) - 2**63
        context = words[
            max(start - policy.context_words, 0) : end + policy.context_words
        ]
        yield from (
            (entity_hash, term) for term in (None, *_extract_terms(context, policy))
        )


def _sanitise_batches(
    batches: Iterator[pa.RecordBatch], policy: DisclosurePolicy
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, _TEXTS_PER_BATCH):
            rows = batch.slice(start, _TEXTS_PER_BATCH).to_pylist()
            sanitised_rows = [
                row | _sanitise_text(row["text"], set(row["terms"] or ()), policy)
                for row in rows
            ]
            yield pa.RecordBatch.from_pylist(sanitised_rows, _SANITISED_SCHEMA)


def _sanitise_text(
    text: str, sensitive_terms: set[str], policy: DisclosurePolicy
) -> dict:
    identifiers = find_identifiers(text)
    spans = [
        (kind, start, end, f"[{kind.upper()}]") for kind, start, end, _ in identifiers
    ]
    for start, end, _ in (
        _split_around_identifiers(text, identifiers) if sensitive_terms else ()
    ):
        for word in _WORD_PATTERN.finditer(text, start, end):
            if (term := word[0].lower()) in sensitive_terms:
                generalised = policy.generalise(term)
                spans.append(
                    (
                        "term",
                        *word.span(),
                        (
                            REDACTION_PLACEHOLDER
                            if generalised in sensitive_terms
                            else generalised
                        ),
                    )
                )

    parts, offset = [], 0
    for _, start, end, replacement in sorted(spans, key=itemgetter(1)):
        parts += text[offset:start], replacement
        offset = max(offset, end)
    return {"text": "".join(parts) + text[offset:], "spans": spans}
