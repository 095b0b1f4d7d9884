"""Benchmark decontamination using suffix arrays over the training texts.

Each task splits its documents into shards, builds a word-level suffix array per shard, and
binary-searches it for every suffix of every benchmark item. This yields the longest exact matches
and their positions. The corpus is never shuffled: benchmark items are sent to the tasks in
size-bounded blocks.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. They are
compared as strings, not by hash.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_distinct,
    col,
    concat_ws,
    flatten,
    get,
    greatest,
    octet_length,
    sort_array,
    transform,
    zeroifnull,
)

from cabstand.llm import batches
from cabstand.llm.columns import bind_once, pack_row, prefix_scan, total
from cabstand.llm.ordering import add_running_totals
from cabstand.llm.suffix_array import SENTINEL, SuffixArray
from cabstand.llm.words import ASCII_NON_ALPHANUMERIC, split_words
from cabstand.scratch import materialize

SHARD_BYTES = 4 * 2**20
BLOCK_BYTES = 8 * 2**20

_MATCH_RESULT_SCHEMA = "n_words long, matches array<struct<start: long, length: long>>, items array<string>"


class BenchmarkBlock:
    """A block of benchmark items, encoded as word ids for searching corpus shards."""

    def __init__(self, items: pa.Table, window: int) -> None:
        words, offsets = split_words(
            items["text"].combine_chunks(), ASCII_NON_ALPHANUMERIC
        )
        encoded = words.dictionary_encode()
        self.names = items["item_id"].combine_chunks()
        self.vocabulary = encoded.dictionary
        self.words, self.bounds = _encode_with_sentinels(encoded.indices, offsets)
        self.windows = np.minimum(np.diff(offsets), window)

    def find(self, texts: pa.Array) -> pa.StructArray:
        """Return the word count, longest matches and matching item ids of each text in a shard."""
        words, offsets = split_words(texts, ASCII_NON_ALPHANUMERIC)
        shard, text_offsets = _encode_with_sentinels(
            pc.index_in(words, self.vocabulary), offsets
        )
        index = SuffixArray(shard)
        text_ids = batches.offsets_to_segment_ids(text_offsets)

        max_lengths = np.zeros(len(shard), np.int64)
        text_item_pairs = [np.empty(0, np.int64)]
        for length, query_starts, low, high in index.search(
            self.words, np.flatnonzero(self.words)
        ):
            items = np.searchsorted(self.bounds, query_starts, "right") - 1
            is_match = self.windows[items] <= length
            # Suffixes with the same words share a range, so each position is visited only once.
            lows, first_idx = np.unique(low[is_match], return_index=True)
            max_lengths[
                index.starts[batches.ranges(lows, high[is_match][first_idx] - lows)]
            ] = length

            is_window_length = self.windows[items] == length
            item_ranges = np.unique(
                np.stack([low, high, items])[:, is_window_length], axis=1
            )
            range_sizes = item_ranges[1] - item_ranges[0]
            matched_text_ids = text_ids[
                index.starts[batches.ranges(item_ranges[0], range_sizes)]
            ]
            text_item_pairs.append(
                matched_text_ids << 32 | np.repeat(item_ranges[2], range_sizes)
            )

        starts = np.flatnonzero(max_lengths)
        starts = starts[
            batches.is_run_start(np.maximum.accumulate(starts + max_lengths[starts]))
        ]
        relative_starts = starts - text_offsets[text_ids[starts]]
        matches = batches.to_struct_array(
            start=relative_starts, length=max_lengths[starts]
        )
        pairs = batches.distinct(np.concatenate(text_item_pairs))
        pair_offsets = np.searchsorted(pairs >> 32, np.arange(len(texts) + 1))
        return batches.to_struct_array(
            n_words=np.diff(offsets),
            matches=batches.to_list_array(
                matches, np.searchsorted(starts, text_offsets)
            ),
            items=batches.to_list_array(
                self.names.take(pairs & 0xFFFFFFFF), pair_offsets
            ),
        )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    min_percent: int = 5,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add columns describing each full text's overlap with ``benchmark`` (``item_id``, ``text``).

    A match is at least ``window`` consecutive words of an item, or all words of a shorter item.

    - ``n_words``, ``n_hit``: the text's word count, and the number of words covered by a match.
    - ``matches``: ``start`` and ``length``, in words, of each match not nested in another.
    - ``items``: the distinct ids of the matching items, sorted as strings.
    - ``contaminated``: ``n_hit`` is positive and at least ``min_percent`` percent of ``n_words``.

    Items are searched ``block_bytes`` at a time. Each additional block costs another pass over
    the documents, and the result does not depend on the block size.

    Rows are evaluated independently, so ids may be null or duplicated. Null and empty texts have
    no words, in both documents and items. An item with a null id can match but is omitted from
    ``items``. An empty benchmark flags nothing, and empty ``docs`` give an empty result.
    """
    if window < 1:
        raise ValueError("A window has at least one word.")
    # Accumulate per-block results under an output column name to avoid column name collisions.
    block_results = col("matches")
    for block_idx, items in enumerate(_iter_benchmark_blocks(benchmark, block_bytes)):
        search_udf = batches.make_text_udf(
            BenchmarkBlock(items, window).find, _MATCH_RESULT_SCHEMA, SHARD_BYTES
        )
        if block_idx == 0:
            docs = docs.withColumn("matches", array(search_udf("text")))
        else:
            docs = materialize(docs, "searched")
            docs = docs.withColumn(
                "matches", array_append(block_results, search_udf("text"))
            )

    annotated = docs.withColumns(
        {
            "n_words": block_results[0]["n_words"],
            "items": sort_array(
                array_compact(array_distinct(flatten(block_results["items"])))
            ),
            "matches": sort_array(array_distinct(flatten(block_results["matches"]))),
        }
    )
    annotated = annotated.withColumn("matches", _drop_nested_matches(col("matches")))
    n_hit = col("n_hit")
    return annotated.withColumn(
        "n_hit", _count_covered_words(col("matches"))
    ).withColumn(
        "contaminated", (n_hit > 0) & (100 * n_hit >= min_percent * col("n_words"))
    )


def remove_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 13, min_percent: int = 5
) -> DataFrame:
    """Return the rows of ``docs``, unchanged, that ``find_contamination`` does not flag."""
    annotated = find_contamination(
        docs.select(pack_row(docs), "text"), benchmark, window, min_percent
    )
    return annotated.filter(~col("contaminated")).select("row.*")


def _iter_benchmark_blocks(
    benchmark: DataFrame, block_bytes: int
) -> Iterator[pa.Table]:
    """Yield one or more item tables, each at most ``block_bytes`` excluding its first item."""
    items = benchmark.select(col("item_id").cast("string"), "text")
    item_bytes = octet_length(concat_ws("", "item_id", "text")).cast("long") + 1
    total_bytes = items.agg(F.sum(item_bytes)).first()[0] or 0
    if total_bytes <= block_bytes:
        yield items.toArrow()
        return
    with_offsets = materialize(
        add_running_totals(items, [], items.columns, end=item_bytes), "benchmark"
    )
    for start in range(0, total_bytes, block_bytes):
        yield with_offsets.filter(
            col("end").between(start + 1, start + block_bytes)
        ).toArrow()


def _encode_with_sentinels(
    vocab_indices: pa.Array, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Convert ``vocab_indices`` to 1-based word ids and append a sentinel to each text."""
    word_ids = vocab_indices.fill_null(SENTINEL - 1).to_numpy() + 1
    return np.insert(word_ids, offsets[1:], SENTINEL), offsets + np.arange(len(offsets))


def _drop_nested_matches(sorted_matches: Column) -> Column:
    """Drop matches that are contained in a match from another benchmark block."""

    def filter_maximal(matches: Column, running_max_end: Column) -> Column:
        return F.filter(
            matches,
            lambda match, i: (
                _match_end(match) > zeroifnull(get(running_max_end, i - 1))
            )
            & ~match["start"].eqNullSafe(get(matches, i + 1)["start"]),
        )

    return bind_once(
        sorted_matches,
        lambda matches: bind_once(
            prefix_scan(transform(matches, _match_end), greatest),
            lambda running_max_end: filter_maximal(matches, running_max_end),
        ),
    )


def _count_covered_words(maximal_matches: Column) -> Column:
    def count_new_words(match: Column, previous: Column) -> Column:
        return _match_end(match) - greatest(match["start"], _match_end(previous))

    def sum_new_words(matches: Column) -> Column:
        return total(
            transform(
                matches, lambda match, i: count_new_words(match, get(matches, i - 1))
            )
        )

    return bind_once(maximal_matches, sum_new_words)


def _match_end(match: Column) -> Column:
    return match["start"] + match["length"]
