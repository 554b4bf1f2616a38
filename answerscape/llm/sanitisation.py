"""Mask personal data and the co-occurring terms that could re-identify it.

Masking an address is of little use if a rare name that always appears with it remains. Following
Sánchez and Batet (2016), the disclosure risk of a term ``t`` for an entity ``c`` is the fraction of
the entity's information content that it reveals: ``PMI(c; t) / IC(c)``, with probabilities
estimated over all documents. The risk is 1 if the term never occurs without the entity, and 0 if
the two are independent.

This module uses only built-in DataFrame functions; no Python runs on the executors.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    array_distinct,
    bit_xor,
    bool_and,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    exp,
    explode,
    explode_outer,
    format_string,
    greatest,
    lit,
    log,
    lower,
    regexp_extract_all,
    repeat,
    size,
    sort_array,
    struct,
    substring,
    transform,
    upper,
    when,
    xxhash64,
)

from answerscape.bounded import broadcast_if_small, estimate_size
from answerscape.llm.expressions import text_digest, as_valid_text
from answerscape.llm.spans import (
    PERSONAL_DATA,
    SpanType,
    find_spans,
    may_hold_personal_data,
    personal_data,
    replace_spans,
)
from answerscape.session import checkpoint

TERM = SpanType("term", r"[\p{L}\p{N}\p{M}]++")
REMOVED = "[REMOVED]"

_STEM_CHARS = 3


@dataclass(frozen=True)
class DisclosureLimits:
    """Thresholds for redacting a term that discloses an entity in the same document.

    Attributes:
        generalise_from: At or above this risk, the term is replaced by its stem (its first few
            characters) and ``*`` if the stem's risk is below this value. Otherwise it is removed.
        remove_from: At or above this risk, the term is always removed.
        min_texts: Minimum number of distinct texts in which the term and entity must co-occur.
            Duplicate texts count once.
        max_chance: Maximum probability that an unrelated term would recur with the entity that
            often by chance. Very common entities therefore need more evidence.
    """

    generalise_from: float = 0.9
    remove_from: float = 0.99
    min_texts: int = 2
    max_chance: float = 0.01


def sanitise(
    docs: DataFrame, limits: DisclosureLimits = DisclosureLimits()
) -> DataFrame:
    """Add ``spans`` and ``sanitised``, the text with those spans replaced.

    Protected entities are email addresses, IP addresses, card numbers and phone numbers. They are
    replaced with ``[EMAIL]``, ``[IP]``, ``[CARD]`` and ``[PHONE]``. Spans of kind ``term`` are
    words that disclose an entity in the same document, so documents without entities are never
    changed. Spans are sorted and have ``kind, start, end``, with offsets in code points.

    A null text has no spans and stays null. IDs are ignored, and duplicate rows get the same
    result. Only texts containing ``@`` or a long number are shuffled.
    """
    may_have_pii = may_hold_personal_data(as_valid_text())
    pii_spans = personal_data(as_valid_text())
    pii_texts = checkpoint(
        # The explode blocks predicate pushdown, which would run the search a second time.
        docs.filter(may_have_pii)
        .select("text", explode(array(pii_spans)).alias("base"))
        .filter(size("base") > 0)
        .groupBy(text_digest().alias("digest"))
        .agg(
            count("*").alias("copies"),
            any_value(as_valid_text()).alias("text"),
            any_value("base").alias("base"),
        )
    )
    contexts = checkpoint(_recurring_entity_contexts(pii_texts, limits))
    redacted = _apply_redactions(
        pii_texts, contexts, checkpoint(_build_replacements(docs, contexts, limits))
    )

    candidates = docs.filter(may_have_pii).select(
        struct("*").alias("row"), text_digest().alias("digest")
    )
    row = (
        col("row")
        .withField("spans", coalesce("spans", array()))
        .withField("sanitised", coalesce("sanitised", "row.text"))
    )
    joined = candidates.join(checkpoint(redacted), "digest", "left").select(
        row.alias("row")
    )
    unchanged = docs.filter(~may_have_pii).withColumns(
        {"spans": array(), "sanitised": col("text")}
    )
    return joined.select("row.*").union(unchanged)


def sanitise_in_place(
    docs: DataFrame, limits: DisclosureLimits = DisclosureLimits()
) -> DataFrame:
    """Replace ``text`` with its sanitised version and update ``n_chars`` if that column exists."""
    row_without_text = struct("*").withField("text", lit(""))
    sanitised = sanitise(docs.select(row_without_text.alias("row"), "text"), limits)
    row = col("row").withField("text", col("sanitised"))
    if "n_chars" in docs.columns:
        length = F.length("sanitised").cast(docs.schema["n_chars"].dataType)
        is_redacted = size("spans") > 0
        row = row.withField(
            "n_chars", when(is_redacted, length).otherwise(row["n_chars"])
        )
    return sanitised.select(row.alias("row")).select("row.*")


def _recurring_entity_contexts(
    pii_texts: DataFrame, limits: DisclosureLimits
) -> DataFrame:
    """Return the texts that have recurring ``entities``, with personal data blanked in ``rest``.

    Entities that occur in the same set of texts have identical statistics and are treated as one,
    so a list of a thousand addresses costs no more than a single address.
    """
    values = array_distinct(transform("base", lambda span: lower(span["value"])))
    mentions = pii_texts.select("digest", "copies", explode(values).alias("value"))
    recurring = (
        mentions.groupBy("value")
        .agg(
            count("*").alias("texts"),
            bit_xor(xxhash64("digest")).alias("company"),
            F.sum("copies").alias("documents"),
        )
        .filter(col("texts") >= limits.min_texts)
    )
    entities = (
        mentions.join(checkpoint(recurring), "value")
        .groupBy("digest")
        .agg(collect_set(struct("company", "documents")).alias("entities"))
    )
    blanked = replace_spans(col("text"), col("base"), lambda _, n: repeat(lit(" "), n))
    return pii_texts.join(entities, "digest").select(
        "digest", "copies", "entities", blanked.alias("rest")
    )


def _build_replacements(
    docs: DataFrame, contexts: DataFrame, limits: DisclosureLimits
) -> DataFrame:
    """Return ``digest, term, replacement`` for each term that discloses an entity in its text."""
    cooccurrences = contexts.withColumn(
        "term", explode_outer(_distinct_terms(col("rest")))
    ).select("digest", "copies", "term", explode("entities").alias("entity"))
    pair_counts = (
        cooccurrences.groupBy("entity", "term")
        .agg(count("term").alias("texts"), F.sum("copies").alias("together"))
        .filter(col("texts") >= limits.min_texts)
    )
    risky_terms = checkpoint(_find_risky_terms(docs, pair_counts, limits))
    replacement = when(bool_and("mild"), concat(_stem(), lit("*"))).otherwise(REMOVED)
    return (
        cooccurrences.join(
            broadcast_if_small(risky_terms, *estimate_size(risky_terms)),
            ["entity", "term"],
        )
        .groupBy("digest", "term")
        .agg(replacement.alias("replacement"))
    )


def _find_risky_terms(
    docs: DataFrame, pair_counts: DataFrame, limits: DisclosureLimits
) -> DataFrame:
    """Return risky ``entity, term`` pairs; ``mild`` flags those safe to generalise to a stem."""
    # Add one so that an entity present in every document still has positive information content.
    information_content = log((docs.count() + 1) / col("entity.documents"))

    def compute_risk(joint_count_col: str, term_count_col: str) -> Column:
        return (
            1
            + log(col(joint_count_col) / greatest(term_count_col, joint_count_col))
            / information_content
        )

    term_counts = checkpoint(_document_frequencies(docs, limits.min_texts))
    # A stem is at least as frequent as its most frequent term, and at worst occurs in all of the
    # entity's documents. These bounds overestimate the stem's risk, which errs towards removal.
    stem_counts = term_counts.groupBy(_stem().alias("stem")).agg(
        F.max("with_term").alias("with_stem")
    )
    term_risk = compute_risk("together", "with_term")
    stem_risk = compute_risk("entity.documents", "with_stem")
    can_generalise = (term_risk < limits.remove_from) & (
        stem_risk < limits.generalise_from
    )
    return (
        pair_counts.filter(
            exp((1 - col("texts")) * information_content) <= limits.max_chance
        )
        .join(term_counts, "term", "left")
        .filter(term_risk >= limits.generalise_from)
        .join(stem_counts, _stem() == col("stem"), "left")
        .select("entity", "term", can_generalise.alias("mild"))
    )


def _distinct_terms(text: Column) -> Column:
    return array_distinct(regexp_extract_all(lower(text), lit(TERM.pattern), 0))


def _document_frequencies(docs: DataFrame, min_count: int) -> DataFrame:
    counts = (
        docs.select(explode_outer(_distinct_terms(as_valid_text())).alias("term"))
        .groupBy("term")
        .count()
    )
    return counts.toDF("term", "with_term").filter(col("with_term") >= min_count)


def _stem() -> Column:
    return substring("term", 1, _STEM_CHARS)


def _apply_redactions(
    pii_texts: DataFrame, contexts: DataFrame, replacements: DataFrame
) -> DataFrame:
    """Return ``digest, spans, sanitised`` for each text that contains personal data."""
    term_spans = (
        contexts.join(replacements.select("digest").distinct(), "digest")
        .withColumn(
            "span", explode_outer(find_spans(col("rest"), TERM, len(PERSONAL_DATA)))
        )
        .withColumn("term", lower("span.value"))
        .join(replacements, ["digest", "term"])
        .groupBy("digest")
        .agg(
            collect_list(col("span").withField("value", col("replacement"))).alias(
                "terms"
            )
        )
    )
    masks = transform(
        "base",
        lambda span: span.withField(
            "value", format_string("[%s]", upper(span["kind"]))
        ),
    )
    fields = ("kind", "start", "end")
    output_spans = transform(
        "edits", lambda edit: struct(*(edit[name].alias(name) for name in fields))
    )
    text = replace_spans(col("text"), col("edits"), lambda span, _: span["value"])
    return (
        pii_texts.join(term_spans, "digest", "left")
        .withColumn("edits", sort_array(concat(masks, coalesce("terms", array()))))
        .select("digest", output_spans.alias("spans"), text.alias("sanitised"))
    )
