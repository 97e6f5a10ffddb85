"""Group spelling variants in a corpus using an edit-distance similarity join on asymmetric signatures (Qin et al.,
"Efficient exact edit similarity query processing with the asymmetric signature scheme", 2011).

Two words are *neighbours* if they differ by exactly one inserted, deleted or substituted code point. The shorter
word is split into two disjoint *chunks*. A single edit affects at most one of them, so the other is a positional
*gram* of the longer word, shifted by at most one position. Joining chunks to grams yields candidate pairs, which
are then verified.

The join key can be skewed, for example by a common suffix. Words that share a chunk differ only in their remainder,
so when pairing them would cost much more than scanning them, the remainder is split again. This preserves every
match, avoids a quadratic join on hot keys, and runs entirely in SQL.

Null or empty texts contain no words. Texts and words are never truncated, and duplicate rows are counted each time.
When choosing the canonical form, ties between equally frequent neighbours are broken by code-point order. Extra
columns are ignored, and empty input produces empty output.
"""

from functools import reduce

from pyspark.sql import DataFrame

from ledgerloom.functions.sql import aliased, literal, named, struct
from ledgerloom.llm.frames import MaterializeFn, stored, working_tables
from ledgerloom.scale.joins import salted_join

# A word is a sequence of ASCII letters and characters from the upper range of Latin-1.
DEFAULT_WORD_PATTERN = r"[A-Za-zÀ-ÿ]+"
DEFAULT_MIN_LENGTH = 5
DEFAULT_MIN_COUNT = 3
DEFAULT_DOMINANCE_RATIO = 2

_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# Join key for candidate pairs: the shorter word's length, and its prefix and suffix around the remainder (``rest``).
_SIGNATURE_COLUMNS = ["size", "head", "tail"]
# A signature that exceeds this chunk count or remainder length is split further before its words are paired.
_MAX_CHUNKS = 8
_MAX_REMAINDER_LENGTH = 32


def find_spelling_variants(
    documents: DataFrame, pattern: str = DEFAULT_WORD_PATTERN, **thresholds: int
) -> DataFrame:
    """Extract all words from the documents and group them with ``group_variants``."""
    return group_variants(extract_word_occurrences(documents, pattern), **thresholds)


def extract_word_occurrences(
    documents: DataFrame, pattern: str = DEFAULT_WORD_PATTERN
) -> DataFrame:
    """Return one (``doc_id``, ``word``) row per pattern match, lowercasing ASCII letters only."""
    hits = documents.selectExpr(
        "doc_id",
        f"explode(regexp_extract_all(string(text), {literal(pattern)}, 0)) AS run",
    )
    ascii_lower = f"translate(run, '{_UPPER_CASE}', '{_UPPER_CASE.lower()}')"
    return hits.selectExpr(
        "doc_id",
        f"IF(octet_length(run) = length(run), lower(run), {ascii_lower}) AS word",
    )


def group_variants(
    occurrences: DataFrame,
    min_length: int = DEFAULT_MIN_LENGTH,
    min_count: int = DEFAULT_MIN_COUNT,
    dominance: int = DEFAULT_DOMINANCE_RATIO,
) -> DataFrame:
    """Return ``form``, ``root``, ``n``, ``n_near`` and ``form_n`` for each distinct ``word`` that meets the thresholds.

    ``form`` is the word's most frequent neighbour if that occurs at least ``dominance`` times as often, otherwise null.
    ``root`` is the word reached by following ``form`` transitively.
    """
    if dominance < 2:
        raise ValueError("a dominance below 2 would let forms go round in a circle")
    with working_tables(occurrences.sparkSession) as materialize:
        # Null out short words instead of filtering: predicate pushdown would evaluate the word expression twice.
        long_words = named(word=f"IF(length(word) >= {min_length}, word, NULL)")
        counts = (
            occurrences.select(*long_words).groupBy("word").agg(*named(n="count(word)"))
        )
        words = materialize(counts.filter(f"n >= {max(min_count, 1)}"))

        both_directions = (
            "stack(2, word, other, other_n, other, word, n) AS (word, near, near_n)"
        )
        aggs = named(
            n_near="count(*)", best=f"min({struct('-near_n AS rank', 'near')})"
        )
        neighbours = (
            _find_similar_word_pairs(words, materialize)
            .selectExpr(both_directions)
            .groupBy("word")
            .agg(*aggs)
        )
        is_dominant = f"-best.rank >= {dominance} * n"
        columns = aliased(
            form=f"IF({is_dominant}, best.near, NULL)",
            root=f"IF({is_dominant}, best.near, word)",
            n="n",
            n_near="coalesce(n_near, 0)",
            form_n=f"IF({is_dominant}, -best.rank, NULL)",
        )
        return stored(
            _resolve_roots(
                materialize(
                    words.join(neighbours, "word", "left").selectExpr("word", *columns)
                ),
                materialize,
            )
        )


def find_similar_word_pairs(words: DataFrame) -> DataFrame:
    """Return each pair at edit distance 1 once, as ``word`` and ``other``, ordered by length and then by code point."""
    with working_tables(words.sparkSession) as materialize:
        word_counts = materialize(
            words.filter("word IS NOT NULL").groupBy("word").agg(*named(n="count(*)"))
        )
        return stored(
            _find_similar_word_pairs(word_counts, materialize).select("word", "other")
        )


def _find_similar_word_pairs(words: DataFrame, materialize: MaterializeFn) -> DataFrame:
    """Self-join the words on their signatures, repeatedly splitting skewed signatures.

    Each word is emitted at its own length with ``shift`` 0, where its chunks and grams are identical, and with
    ``shift`` 1 to provide grams for words that are one character shorter.
    """
    shifted = words.selectExpr("word", "n", "explode(array(0, 1)) AS shift").filter(
        "length(word) >= shift"
    )
    entries = shifted.selectExpr(
        *aliased(size="length(word) - shift", head="''", tail="''", rest="word"),
        "shift",
        "n",
    )
    pair_dfs = []
    while not pair_dfs or not entries.isEmpty():
        entries = _split_entries_in_half(entries)
        counts = entries.groupBy(*_SIGNATURE_COLUMNS).agg(
            *named(chunks="count_if(shift = 0)", grams="count(*)")
        )
        remainder_length = "size - length(head) - length(tail)"
        needs_split = f"{remainder_length} > IF(chunks > {_MAX_CHUNKS}, 1, {_MAX_REMAINDER_LENGTH}) AS is_crowded"
        shared_signatures = counts.filter("chunks > 0 AND grams > 1").selectExpr(
            *_SIGNATURE_COLUMNS, needs_split
        )
        candidates = materialize(
            salted_join(
                entries,
                shared_signatures,
                _SIGNATURE_COLUMNS,
                "inner",
                spread_by=["rest"],
            )
        )
        pair_dfs.append(_verified(candidates.filter("NOT is_crowded")))
        entries = candidates.filter("is_crowded")
    # Deduplicate: an insertion into a run of the same letter can leave both chunks intact, so the pair matches twice.
    return reduce(DataFrame.union, pair_dfs).distinct()


def _split_entries_in_half(entries: DataFrame) -> DataFrame:
    """Split each entry into two, keyed on the first and the second half of the shorter word's remainder.

    Of the other word's positional grams, only the two at a feasible offset are shuffled. The edit is either after
    the first chunk, which is then unshifted, or before the second, which is shifted by the difference in length.
    """
    mid = "int((length(rest) - shift) DIV 2)"
    first = aliased(
        head=f"concat(head, left(rest, {mid}))",
        tail="tail",
        rest=f"substr(rest, {mid} + 1)",
    )
    second = aliased(
        head="head",
        tail=f"concat(substr(rest, {mid} + shift + 1), tail)",
        rest=f"left(rest, {mid} + shift)",
    )
    return entries.selectExpr(
        "size", f"inline(array({struct(*first)}, {struct(*second)}))", "shift", "n"
    )


def _verified(entries: DataFrame) -> DataFrame:
    """Join chunks to grams and return the pairs at edit distance 1.

    Words with the same signature have the same edit distance as their remainders, so only those are compared.
    """
    grams = entries.selectExpr(
        *_SIGNATURE_COLUMNS,
        *aliased(other_rest="rest", other_n="n", is_longer="shift = 1"),
    )
    pairs = entries.filter("shift = 0").join(grams.hint("merge"), _SIGNATURE_COLUMNS)
    matches = pairs.filter(
        "(is_longer OR rest < other_rest) AND levenshtein(rest, other_rest) = 1"
    )
    word_columns = aliased(
        word="concat(head, rest, tail)", other="concat(head, other_rest, tail)"
    )
    return matches.selectExpr(*word_columns, "n", "other_n")


def _resolve_roots(words: DataFrame, materialize: MaterializeFn) -> DataFrame:
    """Resolve each ``root`` by pointer jumping until convergence. Counts at least double per hop, so paths are short."""
    has_changed = True
    while has_changed:
        next_roots = words.filter("form IS NOT NULL").selectExpr(
            "word AS root", "root AS further"
        )
        joined = salted_join(words, next_roots, ["root"], "left", spread_by=["word"])
        updated = materialize(
            joined.selectExpr("* EXCEPT (root)", "coalesce(further, root) AS root")
        )
        words = updated.select(words.columns)
        has_changed = not updated.filter("further IS NOT NULL").isEmpty()
    return words
