"""Detect and redact PII and the terms that disclose it, using only built-in Spark functions.

Regular expressions detect the protected *entities*: e-mail addresses, IP addresses, card numbers
and phone numbers. Masking an entity is not enough if a nearby word occurs nowhere else in the
corpus. As in C-sanitisation (Sanchez and Batet, 2016), a term's *disclosure* of an entity is the
fraction of the entity's information content that the term carries::

    disclosure = PMI(entity; term) / IC(entity)
               = log(p(entity, term) / (p(entity) p(term))) / -log p(entity)

Disclosure is 1 for a term that never occurs without the entity. Probabilities are computed over
distinct texts, so exact duplicates add no evidence. A term at or above the threshold is generalised
to its prefix if that prefix is safe, and redacted otherwise.

Most entities occur in only one text, so counts alone would flag every rare word in that text. A
term that co-occurs with an entity in a single text must therefore also be near a mention of it, or
be part of one. A term that co-occurs with it in multiple texts has no proximity requirement.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwise.llm.corpus import require_positive, text_digest, unique_column_name
from tillwise.operators.joins import lookup_join, union_by_name
from tillwise.storage import materialize, tidy

MAX_DISCLOSURE = 0.9
MIN_TEXTS = 1
CONTEXT_CHARS = 50
TERM_KIND = "term"
REDACTION_PLACEHOLDER = "[REMOVED]"

_STEM_LETTERS = 3
_SPANS_PER_CHUNK = 256
_WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"
_SPAN_TYPE = "array<struct<start: int, end: int, kind: string, replacement: string>>"


def _extract_digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _is_ip_address(match: Column) -> Column:
    octet = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
    return match.rlike(rf"^{octet}(?:\.{octet}){{3}}$")


def _is_card(match: Column) -> Column:
    """Check that the match has 13 to 19 digits and passes the Luhn check."""

    def luhn_value(digit: Column, position: Column) -> Column:
        doubled = F.translate(digit, "0123456789", "0246813579")
        return F.when(position % 2 == 0, digit).otherwise(doubled).cast("int")

    digits = _extract_digits(match)
    values = F.transform(
        F.regexp_extract_all(F.reverse(digits), F.lit("."), 0), luhn_value
    )
    passes_luhn = F.aggregate(values, F.lit(0), lambda acc, x: acc + x) % 10 == 0
    return F.when(F.length(digits).between(13, 19), passes_luhn).otherwise(False)


def _is_phone(match: Column) -> Column:
    return F.length(_extract_digits(match)).between(9, 15)


class PiiDetector(NamedTuple):
    """Rules for one PII kind. ``clue`` is a cheap prefilter; ``entity`` normalises a match."""

    pattern: str
    clue: str
    is_valid: Callable[[Column], Column]
    entity: Callable[[Column], Column]


# The lookbehinds and possessive quantifiers do not change what matches. They prevent quadratic
# runtime and stack overflows on long runs of letters or digits.
PII_DETECTORS = {
    "email": PiiDetector(
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "@",
        lambda match: F.lit(True),
        F.lower,
    ),
    "ip": PiiDetector(
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        r"\.[0-9]",
        _is_ip_address,
        lambda match: match,
    ),
    "card": PiiDetector(
        r"[0-9](?:[ -]?[0-9])++", r"[0-9](?:[ -]?[0-9]){12}", _is_card, _extract_digits
    ),
    "phone": PiiDetector(
        r"\+[0-9][ ().0-9-]+[0-9]", r"\+[0-9]", _is_phone, _extract_digits
    ),
}


@tidy
def find_personal_data(
    docs: DataFrame,
    max_disclosure: float = MAX_DISCLOSURE,
    min_texts: int = MIN_TEXTS,
    context_chars: int = CONTEXT_CHARS,
) -> DataFrame:
    """Add or replace ``spans``, an array of ``start, end, kind, replacement`` sorted by start.

    Offsets are zero-based code point positions with exclusive ends. ``kind`` is either a key of
    ``PII_DETECTORS``, whose spans may overlap, or ``term``: a word whose disclosure of an entity in
    the same text is at least ``max_disclosure`` and that co-occurs with it in at least
    ``min_texts`` texts. If they co-occur in only one text, the word must appear within
    ``context_chars`` of the entity at least once. Null texts and texts without entities have no
    spans. Detection uses only the text, so duplicates get the same spans. All other columns pass
    through.
    """
    require_positive(
        max_disclosure=max_disclosure, min_texts=min_texts, context_chars=context_chars
    )
    distinct_texts = docs.filter(F.col("text") != "").select("text").distinct()
    texts = materialize(
        distinct_texts.withColumn("id", F.monotonically_increasing_id())
    )
    entities = materialize(find_pattern_spans(texts))
    pii_texts = texts.filter(F.col("text").rlike("[@0-9]")).join(
        entities, "id", "left_semi"
    )
    pii_texts = materialize(pii_texts)

    risky_terms = find_disclosing_terms(
        texts, pii_texts, entities, max_disclosure, min_texts, context_chars
    )
    spans = union_by_name(
        entities.drop("entity"), _find_term_spans(pii_texts, materialize(risky_terms))
    )
    is_term = F.col("kind") == TERM_KIND
    span_window = Window.partitionBy("id").orderBy("start", F.desc("end"), is_term)
    max_prev_end = F.max("end").over(
        span_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    span = F.struct("start", "end", "kind", "replacement")
    spans_by_id = (
        spans.withColumn("reach", F.coalesce(max_prev_end, F.lit(0)))
        .filter(~is_term | (F.col("end") > F.col("reach")))
        .groupBy("id")
        .agg(F.sort_array(F.collect_list(span)).alias("spans"))
    )
    digest_col = unique_column_name(docs, "digest")
    spans_by_digest = (
        pii_texts.select("id", text_digest().alias(digest_col))
        .join(spans_by_id, "id")
        .drop("id")
    )
    joined = lookup_join(
        docs.drop("spans").withColumn(digest_col, text_digest()),
        spans_by_digest,
        [digest_col],
    )
    return joined.drop(digest_col).withColumn(
        "spans", F.coalesce("spans", F.array().cast(_SPAN_TYPE))
    )


def sanitize(
    docs: DataFrame,
    max_disclosure: float = MAX_DISCLOSURE,
    min_texts: int = MIN_TEXTS,
    context_chars: int = CONTEXT_CHARS,
) -> DataFrame:
    """Run ``find_personal_data`` and redact each span in ``text``. Other texts are unchanged."""
    annotated = find_personal_data(docs, max_disclosure, min_texts, context_chars)
    return annotated.withColumn("text", _replace_spans(F.col("text"), F.col("spans")))


def find_pattern_spans(texts: DataFrame) -> DataFrame:
    """Return ``id, start, end, kind, replacement, entity`` for each valid match in ``id, text``.

    Matches of each kind are leftmost and non-overlapping. Invalid matches are dropped, not retried.
    """
    text = F.col("text")
    match = F.col("match")
    kind = F.col("kind")
    match_exprs = [
        F.struct(
            F.lit(name).alias("kind"),
            F.when(
                text.rlike(detector.clue), _extract_matches(text, detector.pattern)
            ).alias("matches"),
        )
        for name, detector in PII_DETECTORS.items()
    ]
    entity = F.coalesce(
        *(
            F.when(
                kind == name, F.when(detector.is_valid(match), detector.entity(match))
            )
            for name, detector in PII_DETECTORS.items()
        )
    )
    matches_by_kind = texts.filter(text.rlike("[@0-9]")).select(
        "id", F.inline(F.array(*match_exprs))
    )
    return (
        _explode_match_spans(matches_by_kind)
        .withColumn("entity", F.concat(kind, F.lit(":"), entity))
        .withColumn("replacement", F.concat(F.lit("["), F.upper(kind), F.lit("]")))
        .dropna(subset="entity")
        .select("id", "start", "end", "kind", "replacement", "entity")
    )


def find_disclosing_terms(
    texts: DataFrame,
    pii_texts: DataFrame,
    entities: DataFrame,
    threshold: float,
    min_texts: int,
    context_chars: int,
) -> DataFrame:
    """Return ``id, term, disclosure`` for words and stems at or above the threshold in PII texts.

    ``texts`` is the whole corpus, and ``pii_texts`` is the subset that contains ``entities``.
    Two exact optimisations avoid a cross join of each text's entities and terms. Entities that
    occur in the same set of texts are scored once, as a single *profile*. Terms too frequent to
    disclose even the most frequent entity in a text are pruned before the join.
    """
    total_texts = F.lit(float(texts.count()))
    mentions = entities.select("id", "entity").distinct()
    signature = F.struct(
        *(F.bit_xor(F.xxhash64("id", F.lit(seed))) for seed in range(2))
    )
    profiles = (
        mentions.groupBy("entity")
        .agg(F.count("*").alias("entity_texts"), signature.alias("profile"))
        .filter(
            (F.col("entity_texts") >= min_texts) & (F.col("entity_texts") < total_texts)
        )
    )
    text_profiles = materialize(
        lookup_join(mentions, profiles, ["entity"], "inner").drop("entity").distinct()
    )

    def compute_disclosure(cooccurrences: Column, entity_texts: Column) -> Column:
        lift = (
            cooccurrences
            * total_texts
            / (entity_texts.cast("double") * F.col("term_texts"))
        )
        return F.try_divide(F.log(lift), F.log(total_texts / entity_texts))

    # Allow for floating-point error when a disclosure equals the threshold.
    cutoff = threshold - 1e-12
    term_counts = (
        _extract_terms(texts).groupBy("term").agg(F.count("*").alias("term_texts"))
    )
    max_entity_counts = text_profiles.groupBy("id").agg(
        F.max("entity_texts").alias("commonest")
    )
    terms = _extract_terms(pii_texts.join(max_entity_counts, "id"))
    candidates = lookup_join(
        terms, term_counts.filter(F.col("term_texts") >= min_texts), ["term"], "inner"
    )
    candidates = candidates.filter(
        compute_disclosure(F.col("commonest"), F.col("commonest")) >= cutoff
    )
    candidates = materialize(candidates)
    min_cooccurrences = max(min_texts, 2)
    pairs = candidates.filter(F.col("term_texts") >= min_cooccurrences).join(
        text_profiles.filter(F.col("entity_texts") >= min_cooccurrences), "id"
    )
    risky_pairs = (
        pairs.groupBy("term", "term_texts", "profile", "entity_texts")
        .count()
        .withColumn(
            "disclosure", compute_disclosure(F.col("count"), F.col("entity_texts"))
        )
        .filter((F.col("count") >= min_cooccurrences) & (F.col("disclosure") >= cutoff))
        .select("term", "profile", "disclosure")
    )
    risky_terms = lookup_join(pairs, risky_pairs, ["term", "profile"], "inner")
    if min_texts < min_cooccurrences:
        entity_spans = lookup_join(entities, profiles, ["entity"], "inner")
        # Assume one co-occurrence. Pairs with more already get their higher disclosure above.
        nearby_terms = _find_context_terms(pii_texts, entity_spans, context_chars).join(
            candidates, ["id", "term"]
        )
        nearby_terms = nearby_terms.withColumn(
            "disclosure", compute_disclosure(F.lit(1), F.col("entity_texts"))
        )
        risky_terms = union_by_name(
            risky_terms, nearby_terms.filter(F.col("disclosure") >= cutoff)
        )
    return risky_terms.groupBy("id", "term").agg(
        F.max("disclosure").alias("disclosure")
    )


def _find_context_terms(
    pii_texts: DataFrame, entity_spans: DataFrame, context_chars: int
) -> DataFrame:
    """Return ``id, term, entity_texts`` for words within ``context_chars`` of an entity mention.

    Their stems are included. A binned range join avoids pairing every word with every mention.
    """

    def explode_bins(start_col: str, end_col: str) -> Column:
        first_bin, last_bin = (
            F.floor(F.col(name) / (2 * context_chars)) for name in (start_col, end_col)
        )
        return F.explode(F.sequence(first_bin, last_bin)).alias("stretch")

    contexts = entity_spans.withColumns(
        {"low": F.col("start") - context_chars, "high": F.col("end") + context_chars}
    )
    contexts = contexts.select(
        "id", "entity_texts", "low", "high", explode_bins("low", "high")
    )
    words = _explode_match_spans(
        pii_texts.select(
            "id", _extract_matches(F.col("text"), _WORD_PATTERN).alias("matches")
        )
    )
    word = F.lower("match")
    return (
        words.select("*", explode_bins("start", "end"))
        .join(contexts, ["id", "stretch"])
        .filter((F.col("end") > F.col("low")) & (F.col("start") < F.col("high")))
        .select(
            "id", F.explode(F.array(word, _stem(word))).alias("term"), "entity_texts"
        )
    )


def _stem(term: Column) -> Column:
    """Generalise a word to its prefix followed by ``*``."""
    return F.concat(F.substring(term, 1, _STEM_LETTERS), F.lit("*"))


def _extract_terms(texts: DataFrame) -> DataFrame:
    """Return one row per distinct lowercase word and per distinct stem in each text."""
    words = F.array_distinct(F.regexp_extract_all("text", F.lit(_WORD_PATTERN), 0))
    lowercase_words = F.array_distinct(F.transform(words, lambda word: F.lower(word)))
    terms = F.concat("words", F.array_distinct(F.transform("words", _stem)))
    return (
        texts.withColumn("words", lowercase_words)
        .withColumn("term", F.explode(terms))
        .drop("text", "words")
    )


def _find_term_spans(pii_texts: DataFrame, risky_terms: DataFrame) -> DataFrame:
    """Return a span per occurrence of a risky word, with its stem as the replacement if safe."""
    risky_terms = risky_terms.select("id", "term")
    risky_stems = risky_terms.select(
        "id", F.col("term").alias("stem"), F.lit(True).alias("stem_is_risky")
    )
    is_stem_safe = F.col("stem_is_risky").isNull() & (F.length("term") > _STEM_LETTERS)
    replacements = (
        risky_terms.withColumn("stem", _stem(F.col("term")))
        .join(risky_stems, ["id", "stem"], "left")
        .withColumn(
            "replacement",
            F.when(is_stem_safe, F.col("stem")).otherwise(REDACTION_PLACEHOLDER),
        )
    )
    flagged_texts = pii_texts.join(risky_terms, "id", "left_semi")
    words = _explode_match_spans(
        flagged_texts.select(
            "id", _extract_matches(F.col("text"), _WORD_PATTERN).alias("matches")
        )
    )
    return (
        words.withColumn("term", F.lower("match"))
        .join(replacements, ["id", "term"])
        .select("id", "start", "end", F.lit(TERM_KIND).alias("kind"), "replacement")
    )


def _extract_matches(text: Column, pattern: str) -> Column:
    """Return each regex ``match`` in order, with the length of the preceding ``gap``."""
    gap_lengths = F.transform(F.split(text, pattern), lambda gap: F.length(gap))
    matches = F.regexp_extract_all(text, F.lit(pattern), 0)
    return F.zip_with(
        gap_lengths,
        matches,
        lambda gap, match: F.struct(gap.alias("gap"), match.alias("match")),
    )


def _explode_match_spans(df: DataFrame) -> DataFrame:
    """Explode ``matches`` into one row per match, with its ``start`` and ``end`` offsets."""
    key_cols = [name for name in df.columns if name != "matches"]
    exploded = df.select(*key_cols, F.posexplode("matches")).select(
        *key_cols, "pos", "col.*"
    )
    running_window = (
        Window.partitionBy(*key_cols)
        .orderBy("pos")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    end = F.sum(F.col("gap") + F.length("match")).over(running_window).cast("int")
    spans = exploded.dropna(subset="match").withColumn("end", end)
    return spans.withColumn("start", F.col("end") - F.length("match"))


def _replace_spans(text: Column, spans: Column) -> Column:
    """Remove every character of ``text`` covered by a span and insert each span's replacement."""

    def build_redacted_text(gap_starts: Column) -> Column:
        def redact_chunk(first_index: Column) -> Column:
            last_index = F.least(first_index + _SPANS_PER_CHUNK, F.size(spans)) - 1

            def redact_span(chunk: Column, index: Column) -> Column:
                gap_length = spans[index]["start"] - gap_starts[index]
                gap_text = F.substring(
                    chunk, gap_starts[index] - gap_starts[first_index] + 1, gap_length
                )
                return F.concat(gap_text, spans[index]["replacement"])

            # Locating a code point requires a scan, so slice the text once per chunk of spans.
            return _let(
                F.substring(
                    text,
                    gap_starts[first_index] + 1,
                    spans[last_index]["start"] - gap_starts[first_index],
                ),
                lambda chunk: F.transform(
                    F.sequence(first_index, last_index), lambda i: redact_span(chunk, i)
                ),
            )

        chunk_starts = F.sequence(F.lit(0), F.size(spans) - 1, F.lit(_SPANS_PER_CHUNK))
        suffix = F.substring(text, F.array_max(spans["end"]) + 1, F.length(text))
        return F.concat(
            F.array_join(F.flatten(F.transform(chunk_starts, redact_chunk)), ""), suffix
        )

    # Gaps between spans run exactly from the n-th smallest end to the (n+1)-th smallest start.
    gap_starts = F.concat(F.array(F.lit(0)), F.sort_array(spans["end"]))
    return F.when(F.size(spans) > 0, _let(gap_starts, build_redacted_text)).otherwise(
        text
    )


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once, regardless of how often ``body`` references it."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]
