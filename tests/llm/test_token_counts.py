import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.llm.support import DOCS_SCHEMA, frame, generate_text, get_physical_plan
from tests.support import collect_rows
from tickweave.llm import token_counts
from tickweave.llm.token_counts import (
    RULES,
    SENTENCE_END,
    OffsetEncoder,
    Vocabulary,
    attribute_tokens,
    count_tokens_per_field,
    count_tokens_per_section,
    count_tokens_per_span,
)


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.load()


@pytest.mark.parametrize("matcher_chars", [0, 10_000])
def test_spans_match_reference_tokenizer(vocabulary, monkeypatch, matcher_chars):
    monkeypatch.setattr(token_counts, "_MATCHER_CHARS", matcher_chars)
    text = f"It's  𓀀 梦\n\n\tnaïve 12345 <|endoftext|> {generate_text(1, 50, 'xx')} "
    reference = Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")
    reference.encode_special_tokens, reference.post_processor = True, None
    starts, ends = OffsetEncoder(vocabulary.ranks, vocabulary.pattern).spans(text)
    assert (
        list(zip(starts, ends, strict=True))
        == reference.encode(text, add_special_tokens=False).offsets
    )


@pytest.mark.parametrize("rule", RULES)
def test_attribution_matches_brute_force(rule):
    rng = random.Random(5)
    score_overlap = {"first": lambda overlap: -min(overlap), "last": max, "most": len}[
        rule
    ]
    for _ in range(200):
        boundaries = np.array(sorted({0, 40, *rng.sample(range(40), 10)}))
        sections = [
            (rng.randint(-3, 45), rng.randint(-3, 45)) for _ in range(rng.randint(0, 6))
        ]
        expected_tokens = [0] * len(sections)
        expected_crossings = [0] * len(sections)
        for token in map(set, map(range, boundaries[:-1], boundaries[1:])):
            overlaps = {
                n: overlap
                for n, section in enumerate(sections)
                if (overlap := token & set(range(*section)))
            }
            if overlaps:
                best_section = max(
                    overlaps.items(), key=lambda item: score_overlap(item[1])
                )[0]
                expected_tokens[best_section] += 1
                expected_crossings[best_section] += overlaps[best_section] != token
        actual = attribute_tokens(
            boundaries[:-1],
            boundaries[1:],
            np.array(sections, int).reshape(-1, 2),
            rule,
        )
        assert [counts.tolist() for counts in actual] == [
            expected_tokens,
            expected_crossings,
        ]


@pytest.mark.parametrize(
    ("rule", "counts"), [("most", [(3, 0), (3, 1)]), ("first", [(4, 1), (2, 0)])]
)
def test_token_crossing_sentence_boundary_is_attributed_by_rule(
    spark, vocabulary, rule, counts
):
    counts_df = count_tokens_per_section(
        frame(spark, [(1, "Hello world. Good day.")]),
        vocabulary,
        SENTENCE_END,
        rule=rule,
    )
    assert collect_rows(counts_df) == [
        (1, 0, 0, 13, *counts[0], 6),
        (1, 1, 13, 22, *counts[1], 6),
    ]
    assert "Exchange" not in get_physical_plan(counts_df)


def test_field_and_separator_counts_sum_to_document_total(spark, vocabulary):
    docs_df = frame(
        spark,
        [(1, "Hello world", None, "Good")],
        "doc_id long, title string, tokens string, body string",
    )
    counts_df = count_tokens_per_field(
        docs_df, ["title", "tokens", "body"], vocabulary, separator=" |"
    )
    expected = [(None, 2, 5), ("body", 1, 5), ("title", 2, 5), ("tokens", 0, 5)]
    assert collect_rows(counts_df, "field", "tokens", "doc_tokens") == expected


def test_handles_null_and_reversed_spans(spark, vocabulary):
    rows = [(1, "Hello world", [None, (None, 4), (9, 2), (5, 99)]), (2, "Hello", None)]
    docs_df = frame(
        spark, rows, f"{DOCS_SCHEMA}, spans array<struct<start: int, end: int>>"
    )
    actual = collect_rows(
        count_tokens_per_span(docs_df, F.col("spans"), vocabulary),
        "doc_id",
        "section",
        "tokens",
    )
    assert actual == [
        (1, None, 1),
        (1, 0, 0),
        (1, 1, 0),
        (1, 2, 0),
        (1, 3, 1),
        (2, None, 1),
    ]


def test_handles_edge_case_rows_and_very_long_text(spark, vocabulary):
    rows = [
        (1, None),
        (2, ""),
        (None, "a"),
        (None, "a"),
        (3, "a\nb" + " " * 1_200_000 + "c"),
    ]
    counts_df = count_tokens_per_section(
        frame(spark, rows, f"{DOCS_SCHEMA}, tokens string, section string"), vocabulary
    )
    expected = [
        (None, 0, 1),
        (None, 0, 1),
        (1, None, 0),
        (2, None, 0),
        (3, 0, 2),
        (3, 1, 1_200_001),
    ]
    assert collect_rows(counts_df, "doc_id", "section", "tokens") == expected
    assert collect_rows(count_tokens_per_section(frame(spark, []), vocabulary)) == []
