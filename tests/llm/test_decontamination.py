import random
from itertools import combinations

import pytest

from tests.llm.support import DOCS_SCHEMA, frame, generate_text, generate_words
from tests.support import collect_rows
from tickweave.llm import decontamination
from tickweave.llm.decontamination import (
    SpacedSeeds,
    drop_contaminated,
    mark_contamination,
)

BENCHMARK_SCHEMA = "item_id long, text string"
OVERLAP_COLUMNS = ("doc_id", "item_id", "substitutions", "first_word", "end_word")


def replace_words(words, positions):
    return " ".join(
        "other" if position in positions else word
        for position, word in enumerate(words)
    )


def test_matches_with_up_to_two_substitutions(spark):
    words = generate_words(1, 13)
    substitutions = [
        positions for count in range(4) for positions in combinations(range(13), count)
    ]
    docs = frame(
        spark,
        [
            (doc_id, f"a b {replace_words(words, positions)} c")
            for doc_id, positions in enumerate(substitutions)
        ],
    )
    actual = collect_rows(
        mark_contamination(
            docs, frame(spark, [(7, " ".join(words))], BENCHMARK_SCHEMA)
        ),
        *OVERLAP_COLUMNS,
    )
    assert [row[1:] for row in actual] == [
        (7, len(p), 2, 15) if len(p) <= 2 else (None,) * 4 for p in substitutions
    ]


@pytest.mark.parametrize("filter_cells", [1, 2**20])
def test_overlaps_match_brute_force_sliding_window(spark, monkeypatch, filter_cells):
    monkeypatch.setattr(decontamination, "MAX_FILTER_CELLS", filter_cells)
    rng = random.Random(4)
    items = [rng.choices("abc", k=rng.randint(13, 40)) for _ in range(8)]
    texts = [rng.choices("abc", k=rng.randint(0, 80)) for _ in range(60)]
    expected = []
    for doc_id, text in enumerate(texts):
        windows = [
            (
                sum(
                    a != b
                    for a, b in zip(
                        text[offset : offset + 13], item[start:], strict=False
                    )
                ),
                item_id,
                offset,
            )
            for item_id, item in enumerate(items)
            for offset in range(len(text) - 12)
            for start in range(len(item) - 12)
        ]
        matches = [window for window in windows if window[0] <= 2]
        offsets = [offset for *_, offset in matches]
        expected.append(
            (doc_id, min(matches)[1], min(matches)[0], min(offsets), max(offsets) + 13)
            if matches
            else (doc_id, *[None] * 4)
        )
    docs, benchmark = (
        list(enumerate(map(" ".join, word_lists))) for word_lists in (texts, items)
    )
    assert 10 < sum(row[1] is not None for row in expected) < 50
    assert (
        collect_rows(
            mark_contamination(
                frame(spark, docs), frame(spark, benchmark, BENCHMARK_SCHEMA)
            ),
            *OVERLAP_COLUMNS,
        )
        == expected
    )


def test_short_items_require_full_length_match(spark):
    nine_words = generate_words(9, 9)
    five_word_text = generate_text(5, 5)
    docs = [
        (1, f"x {' '.join(nine_words)} y"),
        (2, replace_words(nine_words, [8])),
        (3, " ".join(nine_words[1:])),
        (4, f"{five_word_text} {five_word_text}"),
    ]
    marked_df = mark_contamination(
        frame(spark, docs),
        frame(
            spark, [(1, " ".join(nine_words)), (2, five_word_text)], BENCHMARK_SCHEMA
        ),
    )
    assert collect_rows(marked_df.filter("contaminated"), *OVERLAP_COLUMNS) == [
        (1, 1, 0, 1, 10),
        (2, 1, 1, 0, 9),
        (4, 2, 0, 0, 10),
    ]


def test_short_items_match_at_any_length_and_allow_one_substitution_from_seven_words(
    spark,
):
    items = {
        length: [f"w{length}x{position}" for position in range(length)]
        for length in range(1, 13)
    }
    cases = [
        (size, positions)
        for size in items
        for count in range(3)
        for positions in combinations(range(size), count)
    ]
    docs = frame(
        spark,
        [
            (doc_id, replace_words(items[size], positions))
            for doc_id, (size, positions) in enumerate(cases)
        ],
    )
    benchmark = frame(
        spark,
        [(size, " ".join(words)) for size, words in items.items()],
        BENCHMARK_SCHEMA,
    )
    overlaps = {
        doc_id: (doc_id, size, len(p), 0, size)
        for doc_id, (size, p) in enumerate(cases)
        if len(p) <= (1 if size >= 7 else 0)
    }
    assert collect_rows(
        mark_contamination(docs, benchmark).filter("contaminated"), *OVERLAP_COLUMNS
    ) == list(overlaps.values())
    assert collect_rows(drop_contaminated(docs, benchmark), "doc_id") == [
        (doc_id,) for doc_id in range(len(cases)) if doc_id not in overlaps
    ]


@pytest.mark.parametrize("seeds", [SpacedSeeds(), SpacedSeeds(12, 3, ("111",))])
def test_mixed_length_items_match_brute_force_sliding_window(spark, seeds):
    rng = random.Random(5)
    items = [
        rng.choices("abcd", k=length) for length in range(16, 4, -1) for _ in range(2)
    ]
    texts = [rng.choices("abcd", k=rng.randint(0, 30)) for _ in range(150)]
    for text in texts:
        offset = rng.randint(0, len(text))
        text[offset:offset] = [
            word if rng.random() < 0.8 else "other" for word in rng.choice(items)
        ]
    expected = []
    for doc_id, text in enumerate(texts):
        windows = [
            (
                sum(
                    a != b
                    for a, b in zip(
                        text[offset : offset + size], item[start:], strict=False
                    )
                ),
                item_id,
                offset,
                size,
            )
            for item_id, item in enumerate(items)
            for size in [min(len(item), seeds.window)]
            for offset in range(len(text) - size + 1)
            for start in range(len(item) - size + 1)
        ]
        if matches := [
            window
            for window in windows
            if window[0] <= window[3] * seeds.substitutions // seeds.window
        ]:
            first_word = min(offset for *_, offset, _ in matches)
            end_word = max(offset + size for *_, offset, size in matches)
            expected.append(
                (doc_id, min(matches)[1], min(matches)[0], first_word, end_word)
            )
    docs, benchmark = (
        list(enumerate(map(" ".join, word_lists))) for word_lists in (texts, items)
    )
    marked_df = mark_contamination(
        frame(spark, docs), frame(spark, benchmark, BENCHMARK_SCHEMA), seeds=seeds
    )
    assert 40 < len(expected) < 140
    assert collect_rows(marked_df.filter("contaminated"), *OVERLAP_COLUMNS) == expected


def test_handles_edge_case_rows_and_overlap_at_end_of_long_text(spark):
    words = generate_words("item", 20, "fr")
    item = " ".join(words)
    uppercase_item = ",\n".join(words).upper()
    benchmark = frame(
        spark,
        [(4, item), (3, item), (5, None), (6, ""), (None, None)],
        BENCHMARK_SCHEMA,
    )
    clean_rows = [
        (None, "harmless"),
        (1, None),
        (2, ""),
        (3, "harmless"),
        (3, "harmless"),
    ]
    contaminated_rows = [
        (None, uppercase_item),
        (3, item),
        (4, f"{generate_text(0, 200_000)} {item}"),
        *[(5, item)] * 300,
    ]
    docs = frame(
        spark,
        clean_rows + contaminated_rows,
        f"{DOCS_SCHEMA}, item_id string, key string, _key string",
    )
    actual = collect_rows(
        mark_contamination(docs, benchmark).filter("contaminated"), *OVERLAP_COLUMNS
    )
    assert actual == [
        (None, 3, 0, 0, 20),
        (3, 3, 0, 0, 20),
        (4, 3, 0, 200_000, 200_020),
        *[(5, 3, 0, 0, 20)] * 300,
    ]
    assert collect_rows(drop_contaminated(docs, benchmark)) == [
        (*row, None, None, None) for row in clean_rows
    ]


def test_handles_empty_tables(spark):
    rows = [(1, generate_text(1, 30))]
    assert (
        collect_rows(
            drop_contaminated(frame(spark, rows), frame(spark, [], BENCHMARK_SCHEMA))
        )
        == rows
    )
    assert (
        collect_rows(
            mark_contamination(frame(spark, []), frame(spark, rows, BENCHMARK_SCHEMA))
        )
        == []
    )


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="miss an overlap"):
        SpacedSeeds(substitutions=3)
