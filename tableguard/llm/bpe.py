"""A byte-level BPE vocabulary compiled into a transducer that counts tokens.

The transducer reads a word's bytes from left to right. Its state is what the bytes so far
leave open: the longest ending that some token may still continue, with the last token of the
best split before each position where such a token may begin. Every transition carries how many tokens it adds to
(or takes from) the count. A BPE split is the one whose neighbours all survive merging, so the
last token at each position follows from the state alone, and states are built when first met.

Words are cut by the pattern of the vocabulary; a blank after a non-blank always begins one.
Such places cut a text into chunks whose maps (head, tokens between, tail) can be computed
apart and composed in any grouping.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from functools import lru_cache, reduce
from typing import Any

import regex

WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CHUNK_CHARS = 1 << 20
#: About 200 bytes each, which a Python worker keeps from task to task.
MEMO_WORDS = 1 << 17
MAX_STATES = 1 << 18


def byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in the vocabulary file."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(others)}


class TokenTransducer:
    """Counts a word's tokens; built from the JSON text of a ``tokenizers`` byte-level BPE file."""

    def __init__(self, definition: str):
        parts = json.loads(definition)
        letters = byte_letters()

        def as_bytes(text: str) -> bytes:
            return bytes(letters[c] for c in text)

        pairs = (m if isinstance(m, list) else m.split(" ") for m in parts["model"]["merges"])
        self.merges = {(as_bytes(a), as_bytes(b)): rank for rank, (a, b) in enumerate(pairs)}
        self.made = {a + b: (rank, a, b) for (a, b), rank in reversed(self.merges.items())}
        special = {t["content"] for t in parts["added_tokens"]}
        self.special = regex.compile("|".join(map(regex.escape, sorted(special, key=len, reverse=True))) or r"(?!)")
        vocabulary = {as_bytes(t) for t in parts["model"]["vocab"] if t not in special}
        self.tokens = {t for t in vocabulary if len(t) == 1 or self.merged(t) == [t]}
        self.open = {t[:k] for t in self.tokens for k in range(1, len(t))}
        self._forget()

    def _forget(self) -> None:
        self.states: dict[tuple, int] = {}
        self.contents: list[tuple] = []
        self.steps: dict[int, tuple[int, int]] = {}
        self.neighbours: dict[tuple[bytes, bytes], bool] = {}
        self._state((b"", ((None, 0),)))

    def _state(self, content: tuple) -> int:
        if content not in self.states:
            self.states[content] = len(self.contents)
            self.contents.append(content)
        return self.states[content]

    def merged(self, word: bytes) -> list[bytes]:
        """The word split by merging the pair of least rank until none is left."""
        parts = [word[k : k + 1] for k in range(len(word))]
        while len(parts) > 1:
            ranks = [self.merges.get(pair, len(self.merges)) for pair in zip(parts, parts[1:], strict=False)]
            if (best := min(ranks)) == len(self.merges):
                break
            at = ranks.index(best)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def _fit(self, left: bytes | None, right: bytes) -> bool:
        if left is None:
            return True
        if (left, right) not in self.neighbours:
            self.neighbours[left, right] = self._stay_apart(left, right)
        return self.neighbours[left, right]

    def _stay_apart(self, left: bytes, right: bytes) -> bool:
        """Whether no merge ever joins two neighbouring tokens, looking back from the last merge in either.

        Of merges with one rank the leftmost comes first, so a join across the border beats the
        right token's merge of the same rank, but not the left one's.
        """
        before = len(self.merges)
        while self.merges.get((left, right), before) >= before:
            made_left, made_right = self.made.get(left, (-1,)), self.made.get(right, (-1,))
            if made_left[0] < 0 and made_right[0] < 0:
                return True
            if made_left[0] > made_right[0]:
                before, left = made_left[0], made_left[2]
            else:
                before, right = made_right[0] + 1, made_right[1]
        return False

    def _step(self, state: int, byte: int) -> tuple[int, int]:
        """Build the transition: (next state, tokens added)."""
        ending, before = self.contents[state]
        ending += bytes([byte])
        last, count = next(
            (token, before[k][1] + 1)
            for k in range(len(ending))
            if before[k] and (token := ending[k:]) in self.tokens and self._fit(before[k][0], token))
        before = (*before, (last, count))
        keep = next(k for k in range(len(ending) + 1) if k == len(ending) or ending[k:] in self.open)
        going_on = (ending[k:] in self.open or k == len(ending) for k in range(keep, len(ending) + 1))
        content = (ending[keep:], tuple(b and (b[0], b[1] - count) if g else None for g, b in zip(going_on, before[keep:], strict=True)))
        self.steps[state << 8 | byte] = made = (self._state(content), count)
        return made

    def count(self, word: bytes) -> int:
        """Tokens of one word."""
        state = total = 0
        steps = self.steps
        for byte in word:
            state, more = steps.get(state << 8 | byte) or self._step(state, byte)
            total += more
        if len(self.contents) > MAX_STATES:
            self._forget()
        return total


class Ambiguous(Exception):
    """A blank whose word depends on the white space around it."""


class WordMemo(dict):
    """What ``whole`` makes of each word between two blanks, with the first blank; bounded in size."""

    def __init__(self, whole: Callable[[str], Any], special: regex.Pattern):
        super().__init__()
        self.whole, self.special = whole, special

    def __missing__(self, part: str) -> Any:
        if not part or part[0].isspace() or self.special.match(part):
            raise Ambiguous
        if len(self) >= MEMO_WORDS:
            self.clear()
        self[part] = found = self.whole(" " + part)
        return found

    def of(self, text: str) -> list:
        """One value for each part of a text that no other text adjoins; they add up to the text's."""
        first, *parts = text.split(" ")
        try:
            return [*([self.whole(first)] if first else []), *map(self.__getitem__, parts)]
        except Ambiguous:
            return [self.whole(text)]


class TokenCounter:
    """Tokens of whole texts."""

    def __init__(self, definition: str):
        self.transducer = TokenTransducer(definition)
        self.words = regex.compile(WORD_PATTERN)
        self.memo = WordMemo(self.direct, self.transducer.special)

    def direct(self, text: str) -> int:
        """Count without looking at what was seen before. A special token in the text is one token."""
        plain, found, at = [], 0, 0
        for m in self.transducer.special.finditer(text):
            plain.append(text[at : m.start()])
            at, found = m.end(), found + 1
        count = self.transducer.count
        return found + sum(count(w.encode()) for part in [*plain, text[at:]] for w in self.words.findall(part))

    def between(self, text: str) -> int:
        """Count the tokens of a text that no other text adjoins."""
        return sum(self.memo.of(text))

    def chunk_map(self, chunk: str) -> tuple[str, int | None, str]:
        """What a chunk does to any text before and after it: (head, tokens between, tail).

        None if no word surely begins in it; then the head is the whole chunk.
        """
        first = regex.search(r"(?<=\S) (?=\S)", chunk)
        if not first:
            return chunk, None, ""
        last = regex.search(r"(?r)(?<=\S) (?=\S)", chunk).start()
        return chunk[: first.start()], self.between(chunk[first.start() : last]), chunk[last:]

    def compose(self, a: tuple[str, int | None, str], b: tuple[str, int | None, str]) -> tuple[str, int | None, str]:
        """The map of two neighbouring chunks taken together; associative."""
        if a[1] is None:
            return a[0] + b[0], b[1], b[2]
        if b[1] is None:
            return a[0], a[1], a[2] + b[0]
        return a[0], a[1] + self.between(a[2] + b[0]) + b[1], b[2]

    def count(self, text: str) -> int:
        """Tokens of a whole text of any length."""
        if len(text) <= CHUNK_CHARS:
            return self.between(text)
        maps = (self.chunk_map(text[k : k + CHUNK_CHARS]) for k in range(0, len(text), CHUNK_CHARS))
        head, middle, tail = reduce(self.compose, maps)
        return self.between(head) + (middle or 0) + self.between(tail)


@lru_cache(maxsize=1)
def counter_for(definition: str) -> TokenCounter:
    """The counter that a Python worker keeps from task to task."""
    return TokenCounter(definition)
