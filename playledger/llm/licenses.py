"""License detection using a positional inverted index of each template's rarest words.

The first pass over the corpus computes the IDF of every template word, and the rarest words of each
template are indexed with their positions. The second pass looks up each document's words in that
index. Each hit implies a start offset for its template, and hits with consistent offsets form a
candidate, which is accepted only if its key phrases match exactly. Document text is never shuffled.
"""

from __future__ import annotations

import json
import math
import re
import string
from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_distinct,
    exists,
    explode,
    flatten,
    forall,
    from_json,
    greatest,
    lit,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    translate,
    when,
)

from playledger.llm.documents import text_or_empty
from playledger.llm.license_templates import TEMPLATES, LicenseTemplate

# Matches runs of a-z, digits and non-ASCII characters. Assumes A-Z have already been lowercased.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

_POSTINGS_SCHEMA = """map<string,
    array<struct<template: int, position: int, weight: double, leads: boolean>>>"""
_RULES_SCHEMA = """array<struct<name: string, label: string,
    phrases: array<struct<position: int, words: array<string>, drift: int>>>>"""


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_score: float = 0.7,
    max_postings: int = 16,
    max_drift: int = 4,
) -> DataFrame:
    """Add ``license_scan``: ``n_words``, and ``matches`` of ``(word, template, label, score)``.

    Up to ``max_postings`` words per template are indexed. A match's ``score`` is the IDF-weighted
    fraction of them found within ``max_drift`` words of their expected position, and must be at
    least ``min_score``. ``word`` is the zero-based offset of its first key phrase. All occurrences
    are reported, in text order. A template that consists of a single key phrase matches exactly
    where its words appear consecutively.

    Rows are scanned independently, regardless of id. Null or empty texts have no words or matches.
    """
    parsed = [_parse_template(template, max_drift) for template in templates]
    idf = compute_idf(docs, {word for words, _ in parsed for word in words})
    index = defaultdict(list)
    for template_id, (words, phrases) in enumerate(parsed):
        for word, posting in _build_postings(words, phrases[0], idf, max_postings):
            index[word].append({"template": template_id, **posting})
    rules = _nested_literal(
        [
            {"name": template.name, "label": template.label, "phrases": phrases}
            for template, (_, phrases) in zip(templates, parsed)
        ],
        _RULES_SCHEMA,
    )

    def scan_words(words: Column) -> Column:
        candidates = _let(
            _lookup_postings(words, index),
            lambda hits: _score_candidates(hits, max_postings, max_drift),
        )
        verified = F.filter(
            candidates,
            lambda candidate: (candidate.score >= min_score)
            & _has_key_phrases(words, candidate, rules),
        )
        matches = sort_array(
            transform(verified, lambda match: _format_match(match, rules))
        )
        return struct(
            size(words).cast("bigint").alias("n_words"), matches.alias("matches")
        )

    return docs.withColumn("license_scan", _let(_words(), scan_words))


def compute_idf(docs: DataFrame, vocabulary: Iterable[str]) -> dict[str, float]:
    """Compute the smoothed IDF of each ``vocabulary`` word over ``docs``. It is always positive."""
    vocabulary = sorted(vocabulary)
    matched_words = array_distinct(
        F.filter(_words(), lambda word: word.isin(vocabulary))
    )
    # Words are never empty, so the empty string is a safe sentinel for counting documents.
    words_df = docs.select(explode(array_append(matched_words, "")).alias("word"))
    doc_freqs = dict(words_df.groupBy("word").count().collect())
    num_docs = doc_freqs.get("", 0)
    return {
        word: math.log((num_docs + 1) / (doc_freqs.get(word, 0) + 0.5))
        for word in vocabulary
    }


def _words() -> Column:
    lowercased = translate(
        text_or_empty(), string.ascii_uppercase, string.ascii_lowercase
    )
    return regexp_extract_all(lowercased, lit(WORD_PATTERN), 0)


def _parse_template(
    template: LicenseTemplate, max_drift: int
) -> tuple[list[str], list[dict]]:
    """Return a template's words and key phrases. The first phrase is the anchor and cannot drift."""
    words, phrases = [], []
    for i, segment in enumerate(
        re.split("[{}]", template.text.encode().lower().decode())
    ):
        segment_words = re.findall(WORD_PATTERN, segment)
        if i % 2 and segment_words:
            drift = max_drift if phrases else 0
            phrases.append(
                {"position": len(words), "words": segment_words, "drift": drift}
            )
        words += segment_words
    if not phrases:
        raise ValueError(f"The template {template.name} has no key phrase.")
    return words, phrases


def _build_postings(
    words: list[str], first_phrase: dict, idf: Mapping[str, float], max_postings: int
) -> Iterable[tuple[str, dict]]:
    """Yield postings for a template's rarest words, with a cutoff at half of its maximum IDF.

    The rarest word of the first key phrase is always included as the anchor (``leads``). Every
    match contains it, so no match is missed.
    """
    word_idfs = [idf[word] for word in words]
    start = first_phrase["position"]
    anchor = max(
        range(start, start + len(first_phrase["words"])), key=word_idfs.__getitem__
    )
    ranked = sorted(
        range(len(words)), key=lambda pos: (pos != anchor, -word_idfs[pos])
    )[:max_postings]
    selected = [
        pos for pos in ranked if pos == anchor or 2 * word_idfs[pos] >= max(word_idfs)
    ]
    total_idf = sum(word_idfs[pos] for pos in selected)
    for pos in selected:
        yield words[pos], {
            "position": pos,
            "weight": word_idfs[pos] / total_idf,
            "leads": pos == anchor,
        }


def _lookup_postings(words: Column, index: Mapping[str, list[dict]]) -> Column:
    """Return the index hits for a document's words, sorted by template and implied start offset."""
    postings = _nested_literal(index, _POSTINGS_SCHEMA)
    positions = transform(words, lambda word, pos: when(word.isin(list(index)), pos))

    def get_hits(pos: Column) -> Column:
        return transform(
            postings[words[pos]],
            lambda posting: struct(
                posting.template.alias("template"),
                (pos - posting.position).alias("start"),
                posting.alias("posting"),
            ),
        )

    return sort_array(flatten(transform(array_compact(positions), get_hits)))


def _score_candidates(
    hits: Column, postings_per_template: int, max_drift: int
) -> Column:
    """Return ``(template, start, score)`` for each anchor hit, scored from the hits aligned with it.

    Aligned hits fall within a fixed window of the sorted array, so the cost is linear in its size.
    """
    window_radius = postings_per_template * (max_drift + 1)

    def score_candidate(anchor: Column, idx: Column) -> Column:
        aligned_hits = F.filter(
            F.slice(
                hits, greatest(lit(1), idx + 1 - window_radius), 2 * window_radius + 1
            ),
            lambda hit: (hit.template == anchor.template)
            & (F.abs(hit.start - anchor.start) <= max_drift),
        )
        postings = array_distinct(aligned_hits.posting)
        score = F.round(aggregate(postings.weight, lit(0.0), lambda acc, x: acc + x), 9)
        return when(
            anchor.posting.leads, anchor.dropFields("posting").withField("score", score)
        )

    return array_compact(transform(hits, score_candidate))


def _has_key_phrases(words: Column, candidate: Column, rules: Column) -> Column:
    def is_present(phrase: Column) -> Column:
        expected_pos = candidate.start + phrase.position
        return exists(
            sequence(expected_pos - phrase.drift, expected_pos + phrase.drift),
            lambda pos: (pos >= 0)
            & (F.slice(words, pos + 1, size(phrase.words)) == phrase.words),
        )

    return forall(rules[candidate.template].phrases, is_present)


def _format_match(match: Column, rules: Column) -> Column:
    return _let(
        rules[match.template],
        lambda rule: struct(
            (match.start + rule.phrases[0].position).cast("bigint").alias("word"),
            rule["name"].alias("template"),
            rule.label.alias("label"),
            match.score.alias("score"),
        ),
    )


def _nested_literal(value: object, schema: str) -> Column:
    """Build a nested literal column via JSON. Its size depends only on the templates."""
    return from_json(lit(json.dumps(value)), schema)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` references it repeatedly."""
    return transform(array(value), body)[0]
