"""A trigram index for finding the candidate documents that may match a regular expression.

Based on Cox, Regular Expression Matching with a Trigram Index (2012). Only lowercased ASCII trigrams are used.
"""

import re
from collections.abc import Collection, Iterable, Mapping
from functools import reduce
from itertools import product
from re import _parser as syntax
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    call_function,
    coalesce,
    col,
    collect_list,
    explode,
    getbit,
    length,
    lit,
    lower,
    map_from_entries,
    octet_length,
    pmod,
    sequence,
    shiftright,
    size,
    struct,
    substring,
    try_element_at,
)

# A subpattern that expands to more strings than this is treated as matching anything.
_MAX_EXPANSIONS = 32


class Query(NamedTuple):
    """A boolean query: the AND of its terms if `needs_all`, otherwise the OR. A term is a trigram or a subquery."""

    needs_all: bool
    terms: tuple["Query | str", ...]

    def trigrams(self) -> set[str]:
        """Return all trigrams in the query and its subqueries."""
        return set().union(
            *(
                {term} if isinstance(term, str) else term.trigrams()
                for term in self.terms
            )
        )


def build_trigram_query(pattern: str) -> Query | None:
    """Build a query satisfied by every text that contains a match of `pattern`, or None if no trigram is required.

    Patterns with Java-specific syntax, such as property or nested classes, are not analysed and also return None.
    """
    if re.search(r"&&|\[[^\]]*\[|\(\?[a-zA-Z]*[uU]|\\[v0]", pattern):
        return None
    try:
        return _sequence_query(syntax.parse(pattern))
    except re.error:
        return None


def build_trigram_index(texts: DataFrame, trigrams: Collection[str]) -> DataFrame:
    """Build bitmap posting lists for `trigrams` from a DataFrame with an integer `id` and a `text` column.

    Returns `trigram`, `block` and the bitmap `members`, in which bit `b` represents the id `64 * block + b`.
    """
    case_variants = {
        "".join(chars)
        for trigram in trigrams
        for chars in product(*zip(trigram, trigram.upper()))
    }
    # Cast to binary because bytes, unlike UTF-8 characters, can be sliced at any position in constant time.
    binary_texts = texts.where(octet_length("text") >= 3).select(
        "id", col("text").cast("binary").alias("bytes")
    )
    positions = binary_texts.select(
        "id", "bytes", explode(sequence(lit(1), length("bytes") - 2)).alias("position")
    )
    occurrences = positions.select(
        "id", substring("bytes", col("position"), 3).cast("string").alias("trigram")
    )
    bitmask = call_function(
        "shiftleft", lit(1).cast("bigint"), pmod("id", 64).cast("int")
    )
    group_keys = lower("trigram").alias("trigram"), shiftright("id", 6).alias("block")
    return (
        occurrences.where(col("trigram").isin(sorted(case_variants)))
        .groupBy(*group_keys)
        .agg(bit_or(bitmask).alias("members"))
    )


def search(index: DataFrame, queries: Mapping[str, Query]) -> DataFrame:
    """Return each `id` that satisfies at least one query, with the `names` of the queries it satisfies."""
    postings = map_from_entries(collect_list(struct("trigram", "members"))).alias(
        "postings"
    )
    query_results = [
        struct(lit(name).alias("name"), _match_bitmap(query).alias("members"))
        for name, query in queries.items()
    ]
    blocks = (
        index.groupBy("block")
        .agg(postings)
        .select("block", array(*query_results).alias("answers"))
    )
    bits = blocks.withColumn("bit", explode(sequence(lit(0), lit(63))))
    names = F.filter(
        "answers", lambda result: getbit(result["members"], col("bit")) == 1
    )["name"]
    matches = bits.select(
        (col("block") * 64 + col("bit")).alias("id"), names.alias("names")
    )
    return matches.where(size("names") > 0)


def _match_bitmap(term: Query | str) -> Column:
    if isinstance(term, str):
        return coalesce(try_element_at("postings", lit(term)), lit(0))
    return reduce(
        lambda a, b: a.bitwiseAND(b) if term.needs_all else a.bitwiseOR(b),
        map(_match_bitmap, term.terms),
    )


def _and_query(terms: Iterable[Query | str | None]) -> Query | None:
    required_terms = tuple(dict.fromkeys(term for term in terms if term is not None))
    return Query(True, required_terms) if required_terms else None


def _or_query(terms: Iterable[Query | None]) -> Query | None:
    alternatives = tuple(terms)
    return None if None in alternatives else Query(False, alternatives)


def _sequence_query(nodes: Iterable[tuple]) -> Query | None:
    """Build a query requiring one expansion of each run of expandable nodes, plus the inner query of any other node."""
    terms, run_expansions = [], {""}
    for node in nodes:
        node_expansions = _spellings(node)
        if extended := _concat_expansions(run_expansions, node_expansions):
            run_expansions = extended
        elif node_expansions:
            terms.append(_expansion_query(run_expansions))
            run_expansions = node_expansions
        else:
            affixes = _expand_repeat(node) or {""}
            terms += [
                _expansion_query(
                    _concat_expansions(run_expansions, affixes) or run_expansions
                ),
                _inner_query(node),
            ]
            run_expansions = affixes
    return _and_query([*terms, _expansion_query(run_expansions)])


def _expansion_query(expansions: set[str]) -> Query | None:
    minimal = sorted(
        text
        for text in expansions
        if not any(other != text and other in text for other in expansions)
    )
    return _or_query(
        _and_query(text[start : start + 3] for start in range(len(text) - 2))
        for text in minimal
    )


def _inner_query(node: tuple) -> Query | None:
    match node:
        case syntax.SUBPATTERN, (*_, inner):
            return _sequence_query(inner)
        case syntax.BRANCH, (_, branches):
            return _or_query(map(_sequence_query, branches))
        case syntax.MAX_REPEAT | syntax.MIN_REPEAT | syntax.POSSESSIVE_REPEAT, (
            min_count,
            _,
            inner,
        ):
            return _sequence_query(list(inner) * min(min_count, 3))
    return None


def _expand_repeat(node: tuple) -> set[str] | None:
    """Return the possible prefixes and suffixes of a node that repeats at least once, or None if unknown."""
    match node:
        case syntax.MAX_REPEAT | syntax.MIN_REPEAT | syntax.POSSESSIVE_REPEAT, (
            min_count,
            _,
            inner,
        ) if min_count:
            return _expand_sequence(inner)
    return None


def _spellings(node: tuple) -> set[str] | None:
    """Return all strings a regex node can match, lowercased, or None if there are too many or any is non-ASCII."""
    match node:
        case syntax.AT | syntax.ASSERT | syntax.ASSERT_NOT, _:
            return {""}
        case syntax.LITERAL, code if code < 128:
            return {chr(code).lower()}
        case syntax.RANGE, (first, last) if last < 128:
            return _union_expansions(
                {chr(code).lower()} for code in range(first, last + 1)
            )
        case syntax.IN, members:
            return _union_expansions(map(_spellings, members))
        case syntax.SUBPATTERN, (*_, inner):
            return _expand_sequence(inner)
        case syntax.BRANCH, (_, branches):
            return _union_expansions(map(_expand_sequence, branches))
        case syntax.MAX_REPEAT | syntax.MIN_REPEAT, (min_count, max_count, inner) if (
            max_count <= _MAX_EXPANSIONS
        ):
            return _union_expansions(
                _expand_sequence(list(inner) * count)
                for count in range(min_count, max_count + 1)
            )
    return None


def _expand_sequence(nodes: Iterable[tuple]) -> set[str] | None:
    return reduce(_concat_expansions, map(_spellings, nodes), {""})


def _concat_expansions(
    heads: set[str] | None, tails: set[str] | None
) -> set[str] | None:
    return (
        _union_expansions([{head + tail for head in heads for tail in tails}])
        if heads and tails
        else None
    )


def _union_expansions(alternatives: Iterable[set[str] | None]) -> set[str] | None:
    expansion_sets = list(alternatives)
    union = set() if None in expansion_sets else set().union(*expansion_sets)
    return union if 0 < len(union) <= _MAX_EXPANSIONS else None
