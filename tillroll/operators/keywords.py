"""Keyword-based classification of item names.

A keyword matches if it is a literal substring of the name after both are lower-cased. A null keyword matches
nothing; an empty one matches every non-null name. The best match is the longest keyword before lower-casing, with
ties broken by dictionary order.
"""

import copy
import json
import re
from collections.abc import Sequence
from functools import reduce
from itertools import groupby
from os.path import commonprefix
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tillroll.functions.constants import nested_literal
from tillroll.functions.text import character_ngrams
from tillroll.operators.joins import lookup_join
from tillroll.schemas import UNCLASSIFIED
from tillroll.storage.scratch import materialize

# Size limits for inlining a dictionary into the query plan.
INLINE_KEYWORDS = 2_000
MAX_INLINE_KEYWORD_CHARS = 10_000
MAX_INLINE_TOTAL_CHARS = 500_000
# Size limits for the broadcast table of precomputed matches for frequent names.
MAX_FREQUENT_NAMES = 200_000
MAX_FREQUENT_NAME_LENGTH = 100
# Maximum keywords per owner for brute-force substring matching.
FEW_KEYWORDS = 100

_ANCHOR_LENGTH = 4


def explode_keywords(entries: DataFrame) -> DataFrame:
    """Return one row per non-null keyword, with its position ``keyword_no`` and its entry's other columns."""
    exploded = entries.select(
        "*", F.posexplode("keywords").alias("keyword_no", "keyword")
    )
    return exploded.drop("keywords").filter(F.col("keyword").isNotNull())


def labels(match: Column) -> dict[str, Column]:
    """Return a match's ``category`` and ``type``, each defaulting to 'Other' if the field or the match is null."""
    return {
        name: F.coalesce(match[name], F.lit(UNCLASSIFIED))
        for name in ("category", "type")
    }


class KeywordDictionary:
    """A keyword dictionary (``entry_no``, ``category``, ``type``, ``keywords``), applied to the ``item_name`` column.

    A dictionary within the inline limits compiles to one expression, so classification needs no shuffle, is
    unaffected by skew and works on streams. A larger one is joined to the distinct names instead, which gives the
    same results but requires batch input.
    """

    def __init__(self, entries: DataFrame):
        self.keywords = explode_keywords(entries)
        self._inline = _collect_if_small(self.keywords)
        self._expected_names: DataFrame | None = None

    def expecting(self, names: DataFrame) -> Self:
        """Return a copy that is several times faster on rows that repeat the ``item_name`` values in ``names``.

        Matches for the most frequent names are precomputed and broadcast. Other names are still matched per row.
        """
        dictionary = copy.copy(self)
        dictionary._expected_names = names
        return dictionary

    def with_matches(self, rows: DataFrame) -> DataFrame:
        """Add ``matches``: an array of the matching ``explode_keywords`` rows, best first; empty if there are none."""
        matches = F.transform("_found", self._keyword)
        return self._search(rows).withColumn("matches", matches).drop("_found")

    def with_each_match(self, rows: DataFrame) -> DataFrame:
        """Explode to one row per ``match``, best first, with ``match_no`` from 0. Both are null for unmatched rows."""
        return self._exploded(rows, F.col("_found"))

    def with_best_match(self, rows: DataFrame) -> DataFrame:
        """Add ``match``: the best match, or null if there is none."""
        # The generator blocks predicate pushdown of later filters, which would match each name again.
        return self._exploded(rows, F.slice("_found", 1, 1)).drop("match_no")

    def classify(self, rows: DataFrame, every_match: bool = False) -> DataFrame:
        """Add ``category`` and ``type`` from the best match; with ``every_match``, return one row per match."""
        matched = (
            self.with_each_match(rows) if every_match else self.with_best_match(rows)
        )
        return matched.withColumns(labels(F.col("match"))).drop("match_no", "match")

    def unmatched(self, rows: DataFrame) -> DataFrame:
        """Return the rows with a non-null name that no keyword matches."""
        non_null_df = rows.filter(F.col("item_name").isNotNull())
        return (
            self.with_best_match(non_null_df)
            .filter(F.col("match").isNull())
            .drop("match")
        )

    def _exploded(self, rows: DataFrame, found: Column) -> DataFrame:
        exploded = self._search(rows).select(
            *rows.columns, F.posexplode_outer(found).alias("match_no", "match")
        )
        return exploded.withColumn("match", self._keyword(F.col("match")))

    def _search(self, rows: DataFrame) -> DataFrame:
        """Add ``_found``, with one element per match: its rank if the dictionary is inlined, otherwise its full row."""
        if self._inline is None:
            return self._search_by_join(rows)
        ranks = _matching_ranks(
            F.lower("item_name"), [term for term, _ in self._inline]
        )
        if self._expected_names is None:
            return rows.withColumn("_found", ranks)
        joined = rows.join(
            F.broadcast(_get_frequent_names(self._expected_names, ranks)),
            "item_name",
            "left",
        )
        return joined.select(*rows.columns, F.coalesce("_ranks", ranks).alias("_found"))

    def _keyword(self, found: Column) -> Column:
        """Resolve an element of ``_found`` to its keyword row."""
        if self._inline is None:
            return found
        return F.get(
            nested_literal(
                [row for _, row in self._inline], ArrayType(self.keywords.schema)
            ),
            found,
        )

    def _search_by_join(self, rows: DataFrame) -> DataFrame:
        if rows.isStreaming:
            raise ValueError(
                "this dictionary is too large to apply to a stream; classify inside foreachBatch"
            )
        name_counts = rows.groupBy("item_name").agg(F.count("*").alias("_rows"))
        match = F.struct(*self.keywords.columns)
        sortable_match = F.struct(
            -F.length("keyword"), "entry_no", "keyword_no", match.alias("match")
        )
        matches = (
            join_keywords(name_counts.select("item_name"), self.keywords)
            .groupBy("item_name")
            .agg(F.sort_array(F.collect_list(sortable_match))["match"].alias("_found"))
        )
        lookup = name_counts.join(matches, "item_name", "left").withColumn(
            "_found", F.coalesce("_found", F.array())
        )
        return lookup_join(rows, lookup, ["item_name"], "_rows").drop("_rows")


def join_keywords(
    names: DataFrame, keywords: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Join distinct rows of ``names`` to the ``keywords`` they contain, with ``scope`` as additional join keys.

    Only equi-joins are used, so both tables may be large. The first join finds the positions in a name where a
    keyword prefix occurs; the second matches the substring at each position against the full keywords.
    """
    search_terms = keywords.withColumn("_needle", F.lower("keyword"))
    anchors = search_terms.select(
        *scope,
        F.col("_needle").substr(1, _ANCHOR_LENGTH).alias("_anchor"),
        F.length("_needle").alias("_length"),
    ).distinct()
    anchor_width = F.least(F.length("_needle"), F.lit(_ANCHOR_LENGTH))
    widths = [
        width for (width,) in search_terms.select(anchor_width).distinct().collect()
    ]

    text = F.lower("item_name")
    non_null_df = names.filter(F.col("item_name").isNotNull())

    def explode_ngrams(width: int) -> DataFrame:
        ngrams = character_ngrams(text, width) if width else F.array(F.lit(""))
        return non_null_df.select("*", F.posexplode(ngrams).alias("_at", "_anchor"))

    return (
        reduce(DataFrame.union, map(explode_ngrams, widths or [_ANCHOR_LENGTH]))
        .join(anchors, [*scope, "_anchor"])
        .select(
            *names.columns,
            text.substr(F.col("_at") + 1, F.col("_length")).alias("_needle"),
        )
        .distinct()
        .join(search_terms, [*scope, "_needle"])
        .drop("_needle")
    )


def join_keywords_by_owner(
    names: DataFrame, keywords: DataFrame, owner_col: str
) -> DataFrame:
    """Like ``join_keywords``, with one dictionary per ``owner_col`` value, most of them small or empty.

    Small dictionaries use a plain join and a substring filter. Only the other owners' names are split into n-grams.
    """
    keywords = materialize(keywords)
    large_dict_owners = materialize(
        keywords.groupBy(owner_col).count().filter(F.col("count") > FEW_KEYWORDS)
    )
    # Materialize to force a new shuffle. Otherwise Spark could not split a skewed owner's names across tasks.
    small_dicts = materialize(
        keywords.join(large_dict_owners, owner_col, "left_anti").withColumn(
            "_needle", F.lower("keyword")
        )
    )
    small_dict_matches = (
        names.withColumn("_text", F.lower("item_name"))
        .join(small_dicts, owner_col)
        .filter(F.col("_text").contains(F.col("_needle")))
        .drop("_text", "_needle")
    )
    large_dict_names, large_dicts = (
        side.join(large_dict_owners, owner_col, "left_semi")
        for side in (names, keywords)
    )
    return small_dict_matches.unionByName(
        join_keywords(large_dict_names, large_dicts, [owner_col])
    )


def _collect_if_small(keywords: DataFrame) -> list[tuple[str, dict]] | None:
    """Collect (lower-cased keyword, row) pairs, best first, or return None if the inline limits are exceeded."""
    record = F.to_json(
        F.struct(F.lower("keyword").alias("needle"), F.struct("*").alias("row"))
    )
    bounded = keywords.select(
        F.when(F.length(record) <= MAX_INLINE_KEYWORD_CHARS, record)
    )
    json_rows = [text for (text,) in bounded.take(INLINE_KEYWORDS + 1)]
    if (
        len(json_rows) > INLINE_KEYWORDS
        or None in json_rows
        or sum(map(len, json_rows)) > MAX_INLINE_TOTAL_CHARS
    ):
        return None
    pairs = [(parsed["needle"], parsed["row"]) for parsed in map(json.loads, json_rows)]
    return sorted(
        pairs,
        key=lambda pair: (
            -len(pair[1]["keyword"]),
            pair[1]["entry_no"],
            pair[1]["keyword_no"],
        ),
    )


def _matching_ranks(text: Column, search_terms: list[str]) -> Column:
    """Return the indices of the ``search_terms`` that ``text`` contains, in ascending order.

    One regex pass finds the longest term starting at each position. Any other terms starting there are its prefixes.
    """
    ranks: dict[str, list[int]] = {}
    for rank, term in enumerate(search_terms):
        ranks.setdefault(term, []).append(rank)
    prefix_ranks = {
        term: [
            rank for end in range(len(term) + 1) for rank in ranks.get(term[:end], ())
        ]
        for term in ranks
    }
    empty_array = F.array().cast("array<int>")
    if not search_terms:
        return empty_array
    hits = F.array_distinct(
        F.regexp_extract_all(
            text, F.lit(f"(?=({_build_trie_regex(sorted(ranks))}))"), 1
        )
    )
    rank_lookup = nested_literal(prefix_ranks, "map<string, array<int>>")
    matched_ranks = F.flatten(
        F.transform(hits, lambda hit: F.try_element_at(rank_lookup, hit))
    )
    return F.coalesce(F.sort_array(F.array_distinct(matched_ranks)), empty_array)


def _build_trie_regex(words: list[str]) -> str:
    """Build a longest-match regex for the sorted ``words``, with shared prefixes factored out so that it fails fast."""
    branches = []
    for _, group in groupby(filter(None, words), key=lambda word: word[0]):
        group_words = list(group)
        prefix = commonprefix(group_words)
        branches.append(
            re.escape(prefix)
            + _build_trie_regex([word[len(prefix) :] for word in group_words])
        )
    if not branches:
        return ""
    return f"(?:{'|'.join(branches)}{'|' if '' in words else ''})"


def _get_frequent_names(names: DataFrame, ranks: Column) -> DataFrame:
    name_counts = (
        names.filter(F.length("item_name") <= MAX_FREQUENT_NAME_LENGTH)
        .groupBy("item_name")
        .count()
    )
    matched = name_counts.filter(F.col("count") > 2).withColumn("_ranks", ranks)
    return matched.orderBy(F.desc("count")).limit(MAX_FREQUENT_NAMES).drop("count")
