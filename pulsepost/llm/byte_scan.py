"""Count what texts hold in one finite-state pass over their UTF-8 bytes.

The transducer has two states, between words and within a word. A table gives
the next state for each byte, and another what is counted when a state meets a
byte. A byte alone decides the next state, so numpy looks up all bytes of a block
of texts at once instead of stepping through them.

Word spans then go into a hash table that compares the words themselves: words
with equal hashes are one word only if their bytes are equal too.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pulsepost.llm.words import WHITE_SPACE, blocks, mix

SYMBOLS = b"#$%&*|"
#: Longer words are told apart by a plain dictionary.
LONG_WORD = 64
#: The most text scanned at a time; a longer text is scanned alone.
BLOCK = 1 << 20
COUNTS = ("n_chars", "n_capitals", "n_words", "n_symbols", "n_distinct")

BETWEEN, WITHIN = 0, 1
_BYTES = np.arange(256)
#: The state after each byte.
NEXT = np.where(np.isin(_BYTES, np.frombuffer(WHITE_SPACE, np.uint8)), BETWEEN, WITHIN).astype(np.uint8)


def _counted() -> tuple[np.ndarray, np.ndarray]:
    """What state s adds when it reads byte b, at 256 * s + b: characters and capitals, words and symbols.

    Each number holds two counts, the second one in its upper half.
    """
    starts_character = (_BYTES < 0x80) | (_BYTES >= 0xC0)
    capital = (_BYTES >= ord("A")) & (_BYTES <= ord("Z"))
    symbol = np.isin(_BYTES, np.frombuffer(SYMBOLS, np.uint8))
    starts_word = np.concatenate((NEXT == WITHIN, np.zeros(256, bool)))
    pair = lambda low, high: low.astype(np.uint64) + (high.astype(np.uint64) << np.uint64(32))
    return np.tile(pair(starts_character, capital), 2), pair(starts_word, np.tile(symbol, 2))


CHARACTERS, WORDS = _counted()
_FIRST_BYTES = np.array([(1 << 8 * k) - 1 for k in range(9)], np.uint64)


class Spans:
    """Words of several texts, as spans of bytes, read eight bytes at a time."""

    def __init__(self, data: np.ndarray, text: np.ndarray, begin: np.ndarray, end: np.ndarray):
        padded = np.concatenate((data, np.zeros(8, np.uint8)))
        self.eight = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
        self.text, self.begin, self.length = text, begin, end - begin
        self.number = None
        long = np.flatnonzero(self.length > LONG_WORD)
        if len(long):
            known: dict[bytes, int] = {}
            self.number = np.zeros(len(begin), np.uint64)
            for at in long:
                self.number[at] = known.setdefault(data[begin[at] : end[at]].tobytes(), len(known))
            self.length = np.where(self.length > LONG_WORD, 0, self.length)

    def piece(self, at: np.ndarray, k: int) -> np.ndarray:
        """The k-th eight bytes of the words ``at``, which must reach that far; a long word's number."""
        left = np.minimum(self.length[at] - 8 * k, 8)
        found = self.eight[self.begin[at] + 8 * k] & _FIRST_BYTES[left]
        return found if self.number is None else np.where(self.length[at] == 0, self.number[at], found)

    def hashes(self) -> np.ndarray:
        out = mix(self.text.astype(np.uint64) * np.uint64(LONG_WORD + 1) + self.length.astype(np.uint64))
        at, k = np.arange(len(out)), 0
        while len(at):
            out[at] = mix(out[at] ^ self.piece(at, k))
            k += 1
            at = at[self.length[at] > 8 * k]
        return out

    def same(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether the words a[i] and b[i] stand in one text and have the same bytes."""
        equal = (self.text[a] == self.text[b]) & (self.length[a] == self.length[b])
        at, k = np.flatnonzero(equal), 0
        while len(at):
            agree = self.piece(a[at], k) == self.piece(b[at], k)
            equal[at[~agree]] = False
            k += 1
            at = at[agree & (self.length[a[at]] > 8 * k)]
        return equal


def first_of_each(words: Spans) -> np.ndarray:
    """Mark one occurrence of each distinct word of each text.

    All words try their slot of an open hash table at once. A word that finds its
    like there is a repeat; one that finds another word moves on to the next slot.
    """
    n = len(words.begin)
    size = 1 << max(4, (2 * n).bit_length())
    table = np.full(size, -1)
    slot = (words.hashes() & np.uint64(size - 1)).astype(np.int64)
    first, waiting = np.zeros(n, bool), np.arange(n)
    while len(waiting):
        at = slot[waiting]
        free = table[at] < 0
        table[at[free]] = waiting[free]
        holder = table[at]
        first[waiting[holder == waiting]] = True
        waiting = waiting[~words.same(waiting, holder)]
        slot[waiting] = (slot[waiting] + 1) & (size - 1)
    return first


def scan(texts: pa.Array) -> dict[str, np.ndarray]:
    """The COUNTS of each text; nulls count as empty texts."""
    n = len(texts)
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + n + 1] if n else np.zeros(1, np.int64)
    raw = texts.buffers()[2] if n else None
    data = np.frombuffer(raw, np.uint8)[bounds[0] : bounds[-1]] if raw is not None and raw.size else np.zeros(0, np.uint8)
    bounds = bounds - bounds[0]
    if not len(data):
        return {name: np.zeros(n, np.int64) for name in COUNTS}

    after = NEXT[data]
    before = np.empty_like(after)
    before[0], before[1:] = BETWEEN, after[:-1]
    filled = np.flatnonzero(np.diff(bounds))
    starts = bounds[filled]
    before[starts] = BETWEEN
    met = (before.astype(np.uint16) << 8) | data

    characters, words = np.zeros(n, np.uint64), np.zeros(n, np.uint64)
    characters[filled] = np.add.reduceat(CHARACTERS[met], starts)
    words[filled] = np.add.reduceat(WORDS[met], starts)

    begin = np.flatnonzero((before == BETWEEN) & (after == WITHIN))
    last = np.append(after[1:] == BETWEEN, True)
    last[bounds[1:][filled] - 1] = True
    end = np.flatnonzero((after == WITHIN) & last) + 1
    n_words = (words & np.uint64(0xFFFFFFFF)).astype(np.int64)
    text = np.repeat(np.arange(n), n_words)
    distinct = np.bincount(text[first_of_each(Spans(data, text, begin, end))], minlength=n)
    low, high = np.uint64(0xFFFFFFFF), np.uint64(32)
    found = (characters & low, characters >> high, n_words, words >> high, distinct)
    return {name: counts.astype(np.int64) for name, counts in zip(COUNTS, found)}


def scanned(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the column ``text`` of each batch by its COUNTS."""
    for part in blocks(batches, "text", BLOCK):
        others = [name for name in part.schema.names if name != "text"]
        yield pa.record_batch({name: part.column(name) for name in others} | scan(part.column("text")))
