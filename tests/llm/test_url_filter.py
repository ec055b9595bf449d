import random

import pyarrow as pa
import pytest

from tests.llm.support import frame, get_physical_plan
from tests.support import collect_rows
from tickweave.llm import url_filter
from tickweave.llm.queries import URL_RULES
from tickweave.llm.url_filter import (
    DigestArrays,
    UrlIndex,
    build_url_index,
    classify_urls,
)

RULES_SCHEMA = "host string, path string, verdict string"
URLS_SCHEMA = "id long, url string"


@pytest.fixture(scope="module")
def index(spark):
    return build_url_index(frame(spark, list(URL_RULES), RULES_SCHEMA))


def test_classifies_example_urls_without_shuffle(spark, index):
    cases = {
        "https://A.Example.NET/en/x?q=/de/": (
            "a.example.net",
            "/en/x",
            "example.net/en/",
            "allow",
        ),
        "https://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "https://badexample.net/en/": ("badexample.net", "/en/", "net/", "block"),
        "https://example.net": ("example.net", "", None, "allow"),
        "https://example.net?x=/en/": ("example.net", "", None, "allow"),
        "https://example.net:80/": ("example.net:80", "/", None, "allow"),
        "http://É.example.com/de/a\nb#://c.org/fr/": (
            "É.example.com",
            "/de/a\nb",
            "example.com/de/",
            "block",
        ),
        "http://"
        + "a." * 100_000
        + "org/fr/": ("a." * 100_000 + "org", "/fr/", "org/fr/", "allow"),
        "example.net/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    classified_df = classify_urls(
        frame(spark, list(enumerate(cases)), URLS_SCHEMA), index
    )
    assert [
        row[1:]
        for row in collect_rows(classified_df, "id", "host", "path", "rule", "verdict")
    ] == list(cases.values())
    assert "Exchange" not in get_physical_plan(classified_df)


def test_multi_file_index_matches_brute_force(spark):
    rng = random.Random(2)

    def generate_host_and_path(num_labels):
        return ".".join(rng.choices("abc", k=num_labels)), "/" + "".join(
            rng.choices("xé/", k=rng.randint(0, 4))
        )

    rules = {
        generate_host_and_path(rng.randint(2, 4)): rng.choice(["allow", "block"])
        for _ in range(300)
    }
    urls = [generate_host_and_path(rng.randint(1, 5)) for _ in range(500)]
    expected = []
    for n, (host, path) in enumerate(urls):
        matching_rules = [
            rule
            for rule in rules
            if f".{host}".endswith(f".{rule[0]}") and path.startswith(rule[1])
        ]
        longest_match = max(
            matching_rules,
            key=lambda rule: (len("".join(rule)), len(rule[0])),
            default=None,
        )
        expected.append(
            (
                n,
                longest_match and "".join(longest_match),
                rules.get(longest_match, "block"),
            )
        )
    index = build_url_index(
        frame(
            spark, [(*rule, verdict) for rule, verdict in rules.items()], RULES_SCHEMA
        ),
        part_entries=90,
    )
    pages_df = frame(
        spark,
        [(n, f"http://{host}{path}") for n, (host, path) in enumerate(urls)],
        URLS_SCHEMA,
    )
    assert len(index.files) > 2
    assert (
        collect_rows(
            classify_urls(pages_df, index, default="block"), "id", "rule", "verdict"
        )
        == expected
    )


def test_lookup_resolves_hash_collisions(tmp_path, monkeypatch):
    monkeypatch.setattr(url_filter, "xxh64_intdigest", lambda key, seed: len(key))
    table = pa.table({"digest": [1, 2, 2, 2], "key": ["a", "bb", "cc", "dd"]})
    with pa.ipc.new_file(tmp_path / "part", table.schema) as writer:
        writer.write_table(table)
    matches = DigestArrays([str(tmp_path / "part")]).find(
        ["dd", "zz", "a", "b", "bb", "long"]
    )
    assert {position: entry["key"] for position, entry in matches} == {
        0: "dd",
        2: "a",
        4: "bb",
    }


def test_handles_unnormalised_conflicting_and_invalid_rules(spark):
    rules = [
        ("A.org", None, "block"),
        ("b.org", "/", "allow"),
        ("b.org", "/", "block"),
        ("b.org", "/", "allow"),
    ]
    invalid_rules = [(None, "/", "block"), ("c.org", "/", None), ("c.or", "g", "block")]
    pages_df = frame(
        spark,
        [(1, "http://a.org"), (2, "http://b.org/"), (3, "http://c.org/")],
        URLS_SCHEMA,
    )
    classified_df = classify_urls(
        pages_df, build_url_index(frame(spark, rules + invalid_rules, RULES_SCHEMA))
    )
    expected = [(1, "a.org", "block"), (2, "b.org/", "block"), (3, None, "allow")]
    assert collect_rows(classified_df, "id", "rule", "verdict") == expected


def test_handles_empty_rules_and_empty_input(spark, index):
    pages_df = frame(spark, [(1, "http://a.net/")], URLS_SCHEMA)
    assert collect_rows(
        classify_urls(pages_df, build_url_index(frame(spark, [], RULES_SCHEMA))),
        "rule",
        "verdict",
    ) == [(None, "allow")]
    assert collect_rows(classify_urls(frame(spark, [], URLS_SCHEMA), index)) == []


def test_preserves_duplicate_rows_and_overwrites_output_columns(spark, index):
    pages_df = frame(
        spark,
        [(1, "http://a.net/", 7, 8, 9)] * 2,
        f"{URLS_SCHEMA}, host int, rule int, verdict int",
    )
    assert (
        collect_rows(classify_urls(pages_df, index))
        == [(1, "http://a.net/", "a.net", "net/", "block", "/")] * 2
    )


def test_rejects_index_exceeding_size_limit(spark):
    with pytest.raises(ValueError, match="too large"):
        classify_urls(
            frame(spark, [], URLS_SCHEMA), UrlIndex((), url_filter.MAX_INDEX_BYTES + 1)
        )
