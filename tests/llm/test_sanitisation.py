"""Test PII masking against reference regexes, and term disclosure on a hand-built corpus.

All addresses and numbers here are synthetic test data.
"""

import random
import re

from answerscape.llm.sanitisation import DisclosureLimits, sanitise, sanitise_in_place
from answerscape.session import checkpoint
from tests.llm.helpers import documents, sort_rows, get_physical_plan, make_text

CARD = "4111 1111 1111 1111"


def extract_digits(match):
    return [int(char) for char in match if char.isdigit()]


def is_valid_card_number(digits):
    luhn_checksum = sum(
        sum(divmod(d * (1 + i % 2), 10)) for i, d in enumerate(digits[::-1])
    )
    return 14 <= len(digits) <= 19 and luhn_checksum % 10 == 0


PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda m: all(int(octet) <= 255 for octet in m.split(".")),
    ),
    "card": (r"[0-9]([ -]?[0-9])+", lambda m: is_valid_card_number(extract_digits(m))),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda m: 10 <= len(extract_digits(m)) <= 15),
}


def find_base_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in PII_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def mask_pii(text):
    parts, masked_end = [], 0
    for kind, start, end in find_base_spans(text):
        parts += [text[masked_end:start], f"[{kind.upper()}]" * (end > masked_end)]
        masked_end = max(masked_end, end)
    return text and "".join(parts) + text[masked_end:]


def test_pii_spans_and_masks_match_reference_regexes(spark):
    fragments = [
        *"@@..--+ ()_\n😀é\ufeff0159",
        "a",
        "b.c",
        "x@y.z",
        "1.2.3.4",
        "256",
        "0007",
        CARD,
    ]
    fragments += ["+1 (555) 010-2345", "+41111111111114", "4111111111111112"]
    rng = random.Random(0)
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 25))) for _ in range(1500)]
    texts += [None, "", "a@b.c_d@e.f", "999.1.2.3.4", "1.2.3.4@5.6.7.8", f"{CARD} 1"]
    pii_only_limits = DisclosureLimits(generalise_from=2)
    actual = sanitise(
        documents(spark, [(1, text) for text in texts]), pii_only_limits
    ).collect()
    assert len(actual) == len(texts)
    for row in actual:
        assert list(map(tuple, row.spans)) == find_base_spans(row.text)
        assert row.sanitised == mask_pii(row.text)


def test_handles_long_character_runs_and_many_spans(spark):
    emails = "".join(f"é user{n}@example.org " for n in range(20_000))
    texts = [
        "7" * 300_000 + ".1",
        "a" * 300_000 + " @",
        "x@y" + ".z" * 100_000,
        emails,
        emails + "!",
    ]
    relaxed_limits = DisclosureLimits(max_chance=1)
    result_df = sanitise(documents(spark, enumerate(texts)), relaxed_limits).selectExpr(
        "doc_id",
        "size(filter(spans, span -> span.kind = 'email'))",
        "sanitised like '%example%'",
    )
    assert sorted(map(tuple, result_df.collect())) == [
        (n, email_count, False)
        for n, email_count in enumerate([0, 0, 1, 20_000, 20_000])
    ]


def test_terms_are_removed_or_generalised_by_disclosure_risk(spark):
    # "Quillfeather" always co-occurs with the email address and "marigold" usually does;
    # "write" is common throughout the corpus.
    sensitive = [
        f"Write to Quillfeather, marigold{end} at q@example.org" for end in ".!?:"
    ]
    coincidental = ["write about zebrafinch from 10.0.0.1"] * 3
    clean = [
        "marigold seeds",
        *(f"write to the market at {make_text(n, 5)}" for n in range(200)),
    ]
    actual = sanitise(
        documents(spark, enumerate(sensitive + coincidental + clean))
    ).collect()
    texts = [row.sanitised for row in sorted(actual)]
    assert texts[:4] == [f"Write to [REMOVED], mar*{end} at [EMAIL]" for end in ".!?:"]
    assert texts[4:] == ["write about zebrafinch from [IP]"] * 3 + clean
    assert min(actual).spans == [("term", 9, 21), ("term", 23, 31), ("email", 36, 49)]


def test_term_cooccurring_twice_with_frequent_email_is_not_masked(spark):
    texts = [
        f"word{n // 2} page{n}" + " help@example.org" * (n < 30) for n in range(90)
    ]
    actual = sanitise(documents(spark, enumerate(texts))).collect()
    assert {span.kind for row in actual for span in row.spans} == {"email"}


def test_sanitise_in_place_preserves_columns_and_updates_length(spark):
    schema = "doc_id long, text string, n_chars long"
    rows = [
        (1, f"pay {CARD}", 23),
        (1, f"pay {CARD}", 23),
        (None, None, None),
        (2, "clean", 99),
    ]
    expected = [(1, "pay [CARD]", 10), (1, "pay [CARD]", 10), *rows[2:]]
    actual = sanitise_in_place(documents(spark, rows, schema)).collect()
    assert sort_rows(actual) == sort_rows(documents(spark, expected, schema).collect())


def test_no_step_runs_python_on_the_executors(spark, monkeypatch):
    plans = []

    def record_plan_and_checkpoint(df):
        plans.append(get_physical_plan(df))
        return checkpoint(df)

    monkeypatch.setattr(
        "answerscape.llm.sanitisation.checkpoint", record_plan_and_checkpoint
    )
    record_plan_and_checkpoint(sanitise(documents(spark, [(1, "a@b.c")])))
    assert len(plans) > 1
    assert not re.search("Python|Pandas|InArrow", "".join(plans))


def test_empty_input(spark):
    assert sanitise(documents(spark, [])).count() == 0
