"""Tests that every keyword matching strategy agrees with a brute-force search."""

import random

import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_same_rows
from tests.odd_rows import NAMES
from tests.tables import make_category_entry, make_input_df
from tillroll.operators import joins, keywords
from tillroll.operators.keywords import KeywordDictionary


def random_texts(seed: int, count: int, max_length: int) -> list[str]:
    """Generate random strings from a small alphabet so that they overlap heavily."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices("aAbŻż .(\\", k=rng.randint(1, max_length)))
        for _ in range(count)
    ]


WORDS = random_texts(1, 90, 6)
ITEM_NAMES = [*random_texts(2, 150, 14), *NAMES, *["ab żA"] * 80]
DICTIONARIES = {
    "overlapping": [
        make_category_entry(30 - i, f"c{i}" if i % 5 else None, *WORDS[i::30], None)
        for i in range(30)
    ],
    "with an empty keyword": [
        make_category_entry(1, "All", ""),
        make_category_entry(2, "Dairy", "milk", "MILK", "mil"),
        make_category_entry(3, "None"),
    ],
    "without keywords": [],
}


def find_expected_matches(name: str | None, entries: list[dict]) -> list[tuple]:
    matches = [
        (-len(keyword), entry["entry_no"], keyword_no, entry["category"] or "Other")
        for entry in entries
        for keyword_no, keyword in enumerate(entry["keywords"])
        if None not in (name, keyword) and keyword.lower() in name.lower()
    ]
    return [match[1:] for match in sorted(matches)]


@pytest.mark.parametrize("entries", DICTIONARIES.values(), ids=DICTIONARIES)
@pytest.mark.parametrize("way", ["on each row", "frequent names first", "by join"])
def test_matches_are_sorted_longest_first_then_by_dictionary_order(
    spark, monkeypatch, way, entries
):
    items_df = spark.createDataFrame(
        [(name,) for name in ITEM_NAMES], "item_name string"
    )
    if way == "by join":
        monkeypatch.setattr(keywords, "INLINE_KEYWORDS", 0)
        monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
        monkeypatch.setattr(joins, "TILE_PAIRS", 10)
    dictionary = KeywordDictionary(make_input_df(spark, "category_map", entries))
    if way == "frequent names first":
        dictionary = dictionary.expecting(items_df)

    expected = {name: find_expected_matches(name, entries) for name in ITEM_NAMES}
    matches_df = dictionary.with_matches(items_df).select(
        "item_name", "matches.entry_no", "matches.keyword_no"
    )
    assert_same_rows(
        matches_df,
        [
            (name, *([match[i] for match in expected[name]] for i in (0, 1)))
            for name in ITEM_NAMES
        ],
    )
    for every_match, max_matches in ((True, None), (False, 1)):
        assert_same_rows(
            dictionary.classify(items_df, every_match).select("item_name", "category"),
            [
                (name, match[-1])
                for name in ITEM_NAMES
                for match in expected[name][:max_matches] or [("Other",)]
            ],
        )


def test_keyword_join_is_scoped_by_owner_for_small_and_large_keyword_sets(
    spark, monkeypatch
):
    monkeypatch.setattr(keywords, "FEW_KEYWORDS", 10)
    owner_keywords = {(1, keyword) for keyword in ["", *WORDS[:5]]} | {
        (2, keyword) for keyword in ["", *WORDS[5:]]
    }
    owner_items = {(owner, name) for owner in (1, 2, 3) for name in ITEM_NAMES}
    matches_df = keywords.join_keywords_by_owner(
        spark.createDataFrame(owner_items, "owner int, item_name string"),
        spark.createDataFrame(owner_keywords, "owner int, keyword string"),
        "owner",
    )
    pairs = [
        (owner, name, keyword)
        for owner, name in owner_items
        for keyword_owner, keyword in owner_keywords
        if owner == keyword_owner
    ]
    assert_same_rows(
        matches_df,
        [
            pair
            for pair in pairs
            if pair[1] is not None and pair[2].lower() in pair[1].lower()
        ],
    )


def test_keyword_is_found_at_end_of_very_long_name(spark):
    items_df = spark.range(1).select(
        F.concat(F.repeat(F.lit("mi"), 200_000), F.lit("lk")).alias("item_name")
    )
    dictionary = KeywordDictionary(
        make_input_df(spark, "category_map", [make_category_entry(1, "Dairy", "Milk")])
    ).expecting(items_df)
    assert dictionary.classify(items_df).first().category == "Dairy"


def test_unmatched_excludes_matches_with_null_labels(spark):
    items_df = spark.createDataFrame([("milk",), ("tea",), (None,)], "item_name string")
    dictionary = KeywordDictionary(
        make_input_df(
            spark, "category_map", [make_category_entry(1, None, "milk", type=None)]
        )
    )
    assert dictionary.unmatched(items_df).collect() == [("tea",)]
