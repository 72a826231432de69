"""Packing tokenized documents into training sequences of a fixed length.

Only the number of pieces of each length matters to the packing, so the bins are found on that
histogram, whose size is bounded by the sequence length: a pattern of lengths is found once and
used for as many sequences as the counts allow. Spark then deals the pieces to the places.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tableguard.llm.bpe import WORD_PATTERN, byte_letters
from tableguard.llm.frames import mapped, stored, table, tokenizer_definition

SEQUENCE_TOKENS = 2048
END_ID = 0
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def ranked_encoding(definition: str, library: Tokenizer) -> tiktoken.Encoding | None:
    """The vocabulary of a ``tokenizers`` file for tiktoken, which merges several times faster; None if ids could differ.

    tiktoken joins neighbours whose bytes together are a token, lowest id first. That is the same if
    merges make tokens in the order of their ids and each token's own bytes merge into it.
    """
    parts = json.loads(definition)
    model, split, added = parts["model"], parts["pre_tokenizer"] or {}, parts["added_tokens"]
    options = [parts["normalizer"], parts["truncation"], parts["padding"], split.get("add_prefix_space"),
               *(v for k, v in model.items() if k not in ("type", "vocab", "merges")),
               *(t[k] for t in added for k in ("single_word", "lstrip", "rstrip", "normalized"))]
    if model["type"] != "BPE" or split.get("type") != "ByteLevel" or not split.get("use_regex", True) or any(options) or len(added) > 1:
        return None
    special, letters = {t["content"]: t["id"] for t in added}, byte_letters()
    vocabulary = {t: k for t, k in model["vocab"].items() if t not in special}
    made = [vocabulary.get("".join(m if isinstance(m, list) else m.split(" ")), -1) for m in model["merges"]]
    merge = library.model.tokenize
    if made != sorted(set(made)) or not letters.keys() <= vocabulary.keys() or any(len(merge(t)) != 1 for t in vocabulary):
        return None
    ranks = {bytes(letters[c] for c in t): k for t, k in vocabulary.items()}
    return tiktoken.Encoding("ranked", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens=special)


@lru_cache(maxsize=1)
def encoder_for(definition: str) -> Callable[[str], bytes]:
    """Gives a text's ids in ``tokenizers`` as little-endian unsigned 32-bit numbers; a Python worker keeps it from task to task."""
    library = Tokenizer.from_str(definition)
    ranked = ranked_encoding(definition, library)

    def encode(text: str) -> bytes:
        if ranked:
            try:
                return ranked.encode_to_numpy(text, allowed_special="all").astype("<u4", copy=False).tobytes()
            except ValueError:  # white space too long for tiktoken's pattern matching
                pass
        return np.array(library.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    return encode


def token_pieces(docs: DataFrame, definition: str, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Each document's ids and the closing id, cut into pieces of ``size``; the first may be shorter.

    (doc_id, piece, start, length, ids_crc32). A NULL text is empty: one piece, the closing id.
    """

    def cut(batch: pa.RecordBatch) -> pa.RecordBatch:
        encode, rows = encoder_for(definition), []
        for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
            ids = encode(text.as_py() or "") + END_ID.to_bytes(4, "little")
            length = len(ids) // 4
            edges = [0, *range((length - 1) % size + 1, length + 1, size)]
            rows += [(doc_id, k, a, b - a, zlib.crc32(ids[4 * a : 4 * b]))
                     for k, (a, b) in enumerate(zip(edges, edges[1:], strict=False))]
        names = [c.split()[0] for c in PIECES.split(", ")]
        kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
        return pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names)

    return mapped(docs.select(F.col("doc_id").cast("long"), "text"), cut, PIECES)


def best_two_fit(counts: np.ndarray, size: int) -> list[tuple[list[int], int]]:
    """Patterns (lengths of one sequence, how many sequences use it) that hold every piece.

    ``counts[n]``: pieces of length n. A sequence takes the longest pieces that still fit; then
    its shortest piece gives way to the two that together fill the larger gap best, if they
    fill it better.
    """
    left, patterns = counts.astype(np.int64).copy(), []
    while left.any():
        pattern, gap = [], size
        while gap and len(fits := np.flatnonzero(left[: gap + 1])):
            pattern.append(int(fits[-1]))
            left[fits[-1]] -= 1
            gap -= int(fits[-1])
        if gap and len(pattern) > 1:
            room, there = pattern[-1] + gap, np.flatnonzero(left)
            small = there[there < room]
            other = np.searchsorted(there, room - small, "right") - 1
            single = (other >= 0) & (there[other] == small) & (left[small] < 2)
            other = np.where(single, other - 1, other)
            total = np.where(other >= 0, small + there[other], 0)
            if len(total) and total.max() > pattern[-1]:
                k = int(total.argmax())
                left[pattern.pop()] += 1
                pair = [int(small[k]), int(there[other[k]])]
                left[pair[0]] -= 1
                left[pair[1]] -= 1
                pattern += pair
        lengths, uses = np.unique(pattern, return_counts=True)
        more = int((left[lengths] // uses).min())
        left[lengths] -= more * uses
        patterns.append((pattern, more + 1))
    return patterns


def _places(patterns: list[tuple[list[int], int]]) -> pd.DataFrame:
    """For each length, which of its pieces (by rank from 0) go to which sequences and offset."""
    rows, taken, first = [], {}, 0
    for pattern, times in patterns:
        offset = 0
        for length in pattern:
            rows.append((length, taken.get(length, 0), first, offset))
            taken[length] = taken.get(length, 0) + times
            offset += length
        first += times
    return pd.DataFrame(rows, columns=["length", "from_rank", "sequence", "offset"]).sort_values(["length", "from_rank"])


def pack_documents(docs: DataFrame, definition: str, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Place every piece of every document in a sequence of at most ``size`` tokens.

    Adds sequence_id and offset to the pieces of ``token_pieces``. Pieces of one length are
    interchangeable; repeated rows are packed as often as they occur. No rows, no sequences.
    """
    pieces = stored(token_pieces(docs, definition, size).withColumn("row", F.monotonically_increasing_id()))
    counts = np.zeros(size + 1, np.int64)
    for length, n in pieces.groupBy("length").count().collect():  # at most ``size`` rows
        counts[length] = n
    places = _places(best_two_fit(counts, size))
    # A piece's rank among those of its length: the pieces of the tasks before, then its own place.
    task = F.shiftright("row", 33)
    by_task = pieces.groupBy("length", task.alias("task")).agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    offsets = by_task.select("length", "task", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    own = Window.partitionBy("length", "task").orderBy("row")
    ranked = pieces.withColumn("task", task).join(offsets, ["length", "task"]).withColumn(
        "rank", F.col("before") + F.row_number().over(own) - 1).drop("task", "before", "row")
    lengths, ranks = places["length"].to_numpy(np.int64), places["from_rank"].to_numpy(np.int64)
    sequences, starts = places["sequence"].to_numpy(np.int64), places["offset"].to_numpy(np.int64)

    def place(batch: pa.RecordBatch) -> pa.RecordBatch:
        rank, length = batch["rank"].to_numpy(), batch["length"].to_numpy()
        at = np.zeros(len(rank), np.int64)
        for n in np.unique(length):
            a, b = np.searchsorted(lengths, [n, n + 1])
            at[length == n] = a + np.searchsorted(ranks[a:b], rank[length == n], "right") - 1
        kept = batch.drop_columns(["rank"])
        return kept.append_column("sequence_id", pa.array(sequences[at] + rank - ranks[at])).append_column(
            "offset", pa.array(starts[at]))

    columns = [c.split()[0] for c in PIECES.split(", ")]
    return mapped(ranked.select(*columns, "rank"), place, PIECES + ", sequence_id long, offset long")


def packing_report(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into sequences of 2,048 tokens."""
    return pack_documents(table(spark, root, "documents"), tokenizer_definition())
