"""Byte-level BPE as queries: DuckDB encodes the words of each batch of texts inside the tasks and decodes them again.

A word is one row for each of its tokens, bytes at first. A recursive query joins neighbouring tokens to the
table of merges and contracts, word by word, the leftmost pair of lowest rank until no pair is left.
Each distinct word is encoded once; ordered aggregation puts words and texts together again.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableguard.llm.bpe import WORD_PATTERN
from tableguard.llm.frames import mapped, table, tokenizer_definition

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
SLICE_PARTS = 1 << 18
SEEN_PARTS = 1 << 21
BLOCK_BYTES = 1 << 19
LONG_WORD = 256
LONG_STATE = 1 << 22

TABLES = """
CREATE TABLE tokens AS
SELECT split_part(line, ' ', 2)::INT AS token, hex(from_base64(split_part(line, ' ', 1))) AS bytes
FROM (SELECT unnest(string_split(?, chr(10))) AS line) WHERE line <> '';

CREATE TABLE merges AS
SELECT a.token::BIGINT * 65536 + b.token AS pair, whole.token AS made
FROM (SELECT token, bytes, unnest(generate_series(2, length(bytes) - 2, 2)) AS cut FROM tokens WHERE length(bytes) > 2) AS whole
JOIN tokens AS a ON a.bytes = left(whole.bytes, cut) JOIN tokens AS b ON b.bytes = substr(whole.bytes, cut + 1);

CREATE TABLE seen (part VARCHAR, tokens BIGINT, ids VARCHAR, decoded VARCHAR);
"""

#: The bytes of the words of a block as tokens, for words that aren't tokens themselves.
BYTES = """
CREATE OR REPLACE TEMP TABLE letters AS
SELECT word, place, token
FROM (SELECT word, bytes, unnest(generate_series(0, length(bytes) // 2 - 1))::INT AS place FROM words
      WHERE block = ? AND bytes NOT IN (SELECT bytes FROM tokens)) AS w
JOIN tokens ON tokens.bytes = substr(w.bytes, 2 * place + 1, 2)
"""

#: One pair of each word is contracted in a step. Places are counted from the word's end, so that only
#: the tokens before the pair move up by one.
CONTRACT = """
WITH RECURSIVE state (word, place, token, following, step) AS (
  SELECT word, place, token, lead(token) OVER (PARTITION BY word ORDER BY place), 0 FROM letters
  UNION ALL
  SELECT s.word, s.place + (s.place < spot)::INT, CASE WHEN s.place = spot + 1 THEN made ELSE s.token END,
         CASE WHEN s.place = spot - 1 THEN made ELSE s.following END, step + 1
  FROM state AS s
  JOIN (SELECT word, (least_pair // 65536)::INT AS made, (least_pair % 65536)::INT AS spot
        FROM (SELECT word, min(made::BIGINT * 65536 + place) AS least_pair FROM state JOIN merges ON pair = token::BIGINT * 65536 + following GROUP BY word)
       ) AS pair ON s.word = pair.word
  WHERE s.place <> spot)
"""

#: For long words a step contracts every place where the pair of lowest rank stands, from the left. The
#: result is the same where each token of the vocabulary comes from merges of lower rank, as training
#: makes them: a pair that arises on the way then never ranks lower. Of pairs that overlap, as in 'aaa', every other one is taken.
CONTRACT_ALL = """
CREATE OR REPLACE TEMP TABLE letters AS
WITH RECURSIVE state (word, place, token, step) AS (
  SELECT word, place, token, 0 FROM letters
  UNION ALL
  SELECT word, place, CASE WHEN taken THEN made ELSE token END, step + 1
  FROM (SELECT *, lag(taken, 1, false) OVER (PARTITION BY word ORDER BY place) AS gone
        FROM (SELECT *, hit AND row_number() OVER (PARTITION BY word, hit, run ORDER BY place) % 2 = 1 AS taken
              FROM (SELECT *, row_number() OVER (PARTITION BY word ORDER BY place)
                              - row_number() OVER (PARTITION BY word, hit ORDER BY place) AS run
                    FROM (SELECT *, coalesce(made = min(made) OVER (PARTITION BY word), false) AS hit,
                                 min(made) OVER (PARTITION BY word) AS lowest
                          FROM (SELECT *, lead(token) OVER (PARTITION BY word ORDER BY place) AS following FROM state)
                          LEFT JOIN merges ON pair = token::BIGINT * 65536 + following))))
  WHERE lowest IS NOT NULL AND NOT gone AND step < ?)
SELECT word, place, token FROM state JOIN (SELECT word, max(step) AS step FROM state GROUP BY word) USING (word, step)
"""

#: Tokens of long words as they are.
CONTRACTED = "WITH state AS (SELECT word, place, token, 0 AS step FROM letters)"

#: Both sums take their rows in the order of the rows below them; DuckDB runs in one thread here.
ENCODED = """
INSERT INTO encoded
{contract}
SELECT word, count(*), string_agg(token, ','), string_agg(bytes, '')
FROM (SELECT word, token, bytes
      FROM state JOIN (SELECT word, max(step) AS step FROM state GROUP BY word) USING (word, step) JOIN tokens USING (token)
      ORDER BY word, place)
GROUP BY word
"""

WORDS = """
CREATE OR REPLACE TEMP TABLE words AS
SELECT word, hex(encode(text)) AS bytes,
       CASE WHEN strlen(text) > ? THEN -1 ELSE sum(strlen(text)) OVER (ORDER BY word) // ? END::BIGINT AS block
FROM new_words;
CREATE OR REPLACE TEMP TABLE encoded AS
SELECT word, 1::BIGINT AS tokens, token::VARCHAR AS ids, bytes FROM words JOIN tokens USING (bytes)
"""

REMEMBER = """
INSERT INTO seen
SELECT any_value(part), sum(tokens), string_agg(ids, ','), decode(unhex(string_agg(bytes, '')))
FROM (SELECT number, part, tokens, ids, bytes FROM new_places JOIN encoded USING (word) ORDER BY number, place)
GROUP BY number
"""

KNOWN = "SELECT tokens::BIGINT AS tokens, ids, decoded FROM kinds JOIN seen USING (part) ORDER BY number"


class Codec:
    """Encodes and decodes texts; built from the text of a rank file (base64 bytes and rank in each line)."""

    def __init__(self, ranks: str):
        self.db = duckdb.connect(config={"threads": 1, "memory_limit": "600MB", "temp_directory": ""})
        create, *others = TABLES.split(";")
        self.db.execute(create, [ranks])
        self.db.execute(";".join(others))
        self.words = regex.compile(WORD_PATTERN)

    def _run(self, sql: str, values: list | None = None, **tables: dict) -> list[tuple]:
        for name, columns in tables.items():
            self.db.register(name, pa.table(columns))
        rows = self.db.execute(sql, values or []).fetchall()
        for name in tables:
            self.db.unregister(name)
        return rows

    def parts(self, text: str) -> list[str]:
        """The text cut before blanks that surely begin a word; into all its words if a blank stands before other white space."""
        if re.search(r" \s", text):
            return self.words.findall(text)
        first, *others = text.split(" ")
        return [*([first] if first else []), *(" " + p for p in others)]

    def _learn(self, parts: list[str]) -> None:
        """Encode and decode the words of parts that weren't seen before."""
        found = [self.words.findall(part) for part in parts]
        number = np.repeat(np.arange(len(parts)), [len(words) for words in found])
        word = pa.array(list(chain.from_iterable(found))).dictionary_encode()
        split, encoded = WORDS.split(";")
        self._run(split, [LONG_WORD, BLOCK_BYTES], new_words={"word": range(len(word.dictionary)), "text": word.dictionary})
        self._run(encoded)
        for (block,) in self._run("SELECT DISTINCT block FROM words"):
            self._run(BYTES, [block])
            if block >= 0:
                self._run(ENCODED.format(contract=CONTRACT))
                continue
            left, before = self._run("SELECT count(*) FROM letters")[0][0], -1
            while left != before:
                self._run(CONTRACT_ALL, [max(LONG_STATE // max(left, 1), 1)])
                left, before = self._run("SELECT count(*) FROM letters")[0][0], left
            self._run(ENCODED.format(contract=CONTRACTED))
        self._run(REMEMBER, new_places={
            "number": number, "place": range(len(word)), "part": pa.array(parts).take(pa.array(number)), "word": word.indices})

    def run(self, numbered: list[tuple[int, list[str]]]) -> Iterator[tuple[int, int, str, str]]:
        """(text, tokens, ids joined by commas, decoded) for each numbered text given as its parts, which aren't none."""
        part = pa.array([p for _, parts in numbered for p in parts], pa.string()).dictionary_encode()
        if not numbered:
            return
        if self._run("SELECT count(*) FROM seen")[0][0] > SEEN_PARTS:
            self._run("TRUNCATE seen")
        self.db.register("kinds", pa.table({"number": range(len(part.dictionary)), "part": part.dictionary}))
        new = [p for (p,) in self._run("SELECT part FROM kinds ANTI JOIN seen USING (part)")]
        if new:
            self._learn(new)
        known = self.db.sql(KNOWN).to_arrow_table().take(part.indices).combine_chunks()
        edges = np.cumsum([0, *(len(parts) for _, parts in numbered)])
        tokens = np.add.reduceat(known["tokens"].to_numpy(), edges[:-1]).tolist()
        ids, decoded = (pc.binary_join(pa.ListArray.from_arrays(pa.array(edges, pa.int32()), known[c].combine_chunks()), by)
                        for c, by in (("ids", ","), ("decoded", "")))
        for (text, _), *made in zip(numbered, tokens, ids, decoded, strict=True):
            yield text, made[0], made[1].as_py(), made[2].as_py()


@lru_cache(maxsize=1)
def codec_for(ranks: str) -> Codec:
    """The codec that a Python worker keeps from task to task."""
    return Codec(ranks)


def slices(texts: list[str], codec: Codec) -> Iterator[list[tuple[int, list[str]]]]:
    """Numbered texts as parts, at most SLICE_PARTS at a time; a long text takes several slices."""
    held, size = [], 0
    for number, text in enumerate(texts):
        parts = codec.parts(text)
        for at in range(0, len(parts), SLICE_PARTS):
            piece = parts[at : at + SLICE_PARTS]
            if size + len(piece) > SLICE_PARTS:
                yield held
                held, size = [], 0
            held.append((number, piece))
            size += len(piece)
    yield held


def encoded(docs: DataFrame, ranks: str) -> DataFrame:
    """(doc_id, n_tokens, ids_sha256, decoded_sha256) of each row of ``docs`` (doc_id, text), in one pass without a shuffle.

    The first digest is that of the decimal ids joined by commas, the second that of the bytes they
    decode to. A NULL text counts as empty. Repeated rows stay repeated; other columns are ignored.
    """

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        codec = codec_for(ranks)
        tokens = [0] * batch.num_rows
        ids, decoded = ([hashlib.sha256() for _ in tokens] for _ in range(2))
        for held in slices([t.as_py() or "" for t in batch["text"]], codec):
            for text, more, more_ids, more_text in codec.run(held):
                ids[text].update((("," if tokens[text] else "") + more_ids).encode())
                decoded[text].update(more_text.encode())
                tokens[text] += more
        return pa.record_batch({
            "doc_id": batch["doc_id"], "n_tokens": pa.array(tokens, pa.int64()),
            "ids_sha256": [h.hexdigest() for h in ids], "decoded_sha256": [h.hexdigest() for h in decoded]})

    rows = docs.select(F.col("doc_id").cast("long"), "text")
    return mapped(rows, work, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def codec_report(spark: SparkSession, root: str) -> DataFrame:
    """All documents encoded with a vocabulary for many languages, and decoded again."""
    return encoded(table(spark, root, "documents"), tokenizer_definition(name=RANKS_FILE))
