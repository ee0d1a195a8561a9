"""Token counts of whole texts from a tokenizer compiled to finite-state transducers.

Two deterministic transducers replace the tokenizer:

* The *splitter* reads kinds of characters and marks where the pieces begin that are tokenized on
  their own.  Texts are cut into chunks of equal length; each chunk is read once for every state it
  could begin in, which gives its state map, and the maps compose through a parallel prefix scan
  into the state in which each chunk really begins.
* The *counter* reads the bytes of a piece.  A transition carries how many tokens it adds (or takes
  back, when a merge joins earlier ones), so the sum along a path is the piece's token count.  Its
  states are compiled when first reached.
"""

from __future__ import annotations

import math
import re
import sys
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Regex, pre_tokenizers

from cohortlane.functions.shipping import ship_by_value
from cohortlane.llm.textbatch import SpanHasher, text_blocks
from cohortlane.llm.vocabulary import BytePairs, read_byte_pairs

ship_by_value(sys.modules[__name__])

CHUNK = 256
# Compiled transitions and counted pieces that a worker keeps before it starts afresh.
KEPT_TRANSITIONS = 600_000
KEPT_PIECES = 600_000
# Larger blocks repeat more of their pieces, and each distinct piece of a block is looked up once.
COUNT_BLOCK_BYTES = 1 << 21

# Kinds of characters.
LETTER, NUMBER, SIGN, SPACE, WHITE = range(5)
# Further input symbols: the last blank before a visible character, an apostrophe that one or two
# contraction letters follow, and the border between texts.
LAST_SPACE, LAST_WHITE, SHORT, LONG, BORDER = range(5, 10)
SYMBOLS = 10
# States of the splitter: what the last character was, or how much of a contraction is left.
FRESH, IN_LETTERS, IN_NUMBERS, IN_SIGNS, IN_BLANKS, JOINING, ONE_LEFT, TWO_LEFT = range(8)
STATES = 8


@lru_cache(maxsize=1)
def character_kinds() -> np.ndarray:
    """The kind of every code point, as the tokenizer library's own pattern engine sees it."""
    kinds = np.full(0x110000, SIGN, dtype=np.uint8)
    points = [*range(0xD800), *range(0xE000, 0x110000)]
    every = "".join(map(chr, points))
    order = np.array(points)
    for kind, pattern in ((LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+"), (WHITE, r"\s+")):
        split = pre_tokenizers.Split(Regex(pattern), "removed")
        inside = np.ones(len(points), dtype=bool)
        for _, (a, b) in split.pre_tokenize_str(every):
            inside[a:b] = False
        kinds[order[inside]] = kind
    kinds[32] = SPACE
    return kinds


def _splitter() -> tuple[np.ndarray, np.ndarray]:
    """Next state, and whether a piece begins, by symbol and state."""
    step = np.zeros((SYMBOLS, STATES), dtype=np.uint8)
    begins = np.ones((SYMBOLS, STATES), dtype=bool)
    runs = {LETTER: IN_LETTERS, NUMBER: IN_NUMBERS, SIGN: IN_SIGNS}
    for symbol in range(SYMBOLS):
        for state in range(STATES):
            kind = SIGN if symbol in (SHORT, LONG) else symbol
            if symbol == BORDER:
                step[symbol, state], begins[symbol, state] = FRESH, False
            elif state in (ONE_LEFT, TWO_LEFT):  # only the letters of the contraction can come
                step[symbol, state] = FRESH if state == ONE_LEFT else ONE_LEFT
                begins[symbol, state] = False
            elif kind in runs:
                goes_on = state in (runs[kind], JOINING)
                contraction = symbol in (SHORT, LONG) and not goes_on
                step[symbol, state] = ((ONE_LEFT if symbol == SHORT else TWO_LEFT) if contraction else runs[kind])
                begins[symbol, state] = not goes_on
            elif symbol in (SPACE, WHITE):
                step[symbol, state] = IN_BLANKS
                begins[symbol, state] = state != IN_BLANKS
            else:  # the last blank stands alone, or joins what follows if it is a plain space
                step[symbol, state] = JOINING if symbol == LAST_SPACE else FRESH
    return step, begins


def _symbols(points: np.ndarray, border: np.ndarray, kinds: np.ndarray) -> np.ndarray:
    symbols = kinds[points]
    symbols[border] = BORDER
    padded = np.concatenate([points, np.zeros(2, dtype=points.dtype)])
    visible = np.append(symbols[1:] < SPACE, False)
    last = visible & ((symbols == SPACE) | (symbols == WHITE))
    symbols[last] += LAST_SPACE - SPACE
    quote = np.flatnonzero(points == ord("'"))
    one, two = padded[quote + 1], padded[quote + 2]
    symbols[quote[np.isin(one, [ord(c) for c in "stmd"])]] = SHORT
    for a, b in ("re", "ve", "ll"):
        symbols[quote[(one == ord(a)) & (two == ord(b))]] = LONG
    return symbols


def piece_starts(symbols: np.ndarray) -> np.ndarray:
    """Positions at which a piece begins, the text before the first one being fresh."""
    step, begins = _splitter()
    n = len(symbols)
    chunks = -(-n // CHUNK)
    padded = np.full(chunks * CHUNK, BORDER, dtype=np.uint8)
    padded[:n] = symbols
    columns = np.ascontiguousarray(padded.reshape(chunks, CHUNK).T)
    table = step.ravel()
    maps = np.tile(np.arange(STATES, dtype=np.uint8), (chunks, 1))
    for column in columns:
        maps = table[column[:, None] * np.uint8(STATES) + maps]
    reach = 1
    while reach < chunks:  # maps[i] becomes the composition of the maps of chunks 0 to i
        maps[reach:] = np.take_along_axis(maps[reach:], maps[:-reach].astype(np.intp), axis=1)
        reach *= 2
    state = np.concatenate([[FRESH], maps[:-1, FRESH]]).astype(np.uint8)
    found = np.empty((CHUNK, chunks), dtype=bool)
    flags = begins.ravel()
    for i, column in enumerate(columns):
        at = column * np.uint8(STATES) + state
        found[i], state = flags[at], table[at]
    return np.flatnonzero(found.T.ravel()[:n])


class TokenCounter:
    """The counting transducer of a byte-pair vocabulary.

    Byte-pair encoding is local: a sequence of tokens is the encoding of its text exactly when each
    neighbouring pair encodes to itself.  So the last token of every prefix follows from the last
    tokens of the shorter prefixes at which a vocabulary entry could begin that is still going on,
    and those, with the token counts relative to the current one, are the state.
    """

    def __init__(self, pairs: BytePairs):
        self.ids, self.merges = pairs.ids, pairs.merges
        self.parts = {joined: (rank, *pair) for pair, (rank, joined) in pairs.merges.items()}
        self.open = {b[:n] for b in pairs.ids for n in range(1, len(b))}
        self.edges: tuple[dict, dict] = {}, {}
        self.clear()

    def clear(self) -> None:
        start = ((b"", None, 0),)
        self.states, self.numbers, self.steps, self.stable = [start], {start: 0}, {}, {}

    def _edge(self, token: int, side: int) -> list[tuple[int, float]]:
        """What stands at the left (0) or right (1) end of a token while it is being merged, from its
        single byte on, each with the rank of the merge that ends it."""
        if (known := self.edges[side].get(token)) is None:
            known, part = [(token, math.inf)], token
            while part in self.parts:
                rank, *pair = self.parts[part]
                part = pair[side]
                known.append((part, rank))
            known.reverse()
            self.edges[side][token] = known
        return known

    def _fits(self, before: int | None, token: int) -> bool:
        """Whether two tokens stay apart: no merge across their border comes before the merges that
        build them.  Of merges with equal rank, the left one comes first."""
        if before is None:
            return True
        if (known := self.stable.get((before, token))) is None:
            left, right = iter(self._edge(before, 1)), iter(self._edge(token, 0))
            (a, a_until), (b, b_until) = next(left), next(right)
            known = None
            while known is None:
                rank = self.merges.get((a, b), (math.inf,))[0]
                if rank < a_until and rank <= b_until and rank < math.inf:
                    known = False
                elif a_until == b_until == math.inf:
                    known = True
                elif a_until <= b_until:
                    a, a_until = next(left)
                else:
                    b, b_until = next(right)
            self.stable[before, token] = known
        return known

    def _compile(self, state: int, byte: int) -> tuple[int, int]:
        grown = [(text + bytes([byte]), last, count) for text, last, count in self.states[state]]
        token, added = next((self.ids[text], count + 1) for text, last, count in grown
                            if text in self.ids and self._fits(last, self.ids[text]))
        reached = (*((text, last, count - added) for text, last, count in grown if text in self.open), (b"", token, 0))
        if (number := self.numbers.get(reached)) is None:
            number = self.numbers[reached] = len(self.states)
            self.states.append(reached)
        self.steps[state << 8 | byte] = number, added
        return number, added

    def count(self, piece: bytes) -> int:
        if len(self.steps) > KEPT_TRANSITIONS:
            self.clear()
        state = total = 0
        steps = self.steps
        for byte in piece:
            state, added = steps.get(state << 8 | byte) or self._compile(state, byte)
            total += added
        return total


def _segments(column: pa.Array, special: list[str]) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The texts between special strings, the row of each, and the special strings per row."""
    found = np.zeros(len(column), dtype=np.int64)
    rows = np.arange(len(column))
    if special:
        pattern = re.compile("|".join(map(re.escape, sorted(special, key=len, reverse=True))))
        hits = pc.match_substring_regex(column, pattern.pattern).fill_null(False)
        if pc.any(hits).as_py():
            parts = [pattern.split(t) if t else [""] for t in column.to_pylist()]
            lengths = np.array([len(p) for p in parts])
            return pa.array([s for p in parts for s in p], pa.string()), np.repeat(rows, lengths), lengths - 1
    return column, rows, found


def count_tokens(docs: DataFrame, vocabulary: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``n_bytes`` (UTF-8) and ``n_tokens`` of every whole text.

    ``vocabulary`` is the path of a byte-level BPE ``.json`` file, read once here.  A special string
    inside a text counts as its one token.  A null or empty text has no bytes and no tokens.
    """
    pairs, kinds = read_byte_pairs(vocabulary), character_kinds()
    sc = docs.sparkSession.sparkContext
    # The value stays with the worker process, and so does what its tasks compile.
    shared = sc.broadcast((*pairs, kinds, {}))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        *parts, kinds, compiled = shared.value
        pairs = BytePairs(*parts)
        if not compiled:
            compiled.update(counter=TokenCounter(pairs), pieces={})
        counter, known = compiled["counter"], compiled["pieces"]
        for batch in batches:
            column = batch.column(1)
            segments, rows, totals = _segments(column, list(pairs.special))
            for block in text_blocks(segments, COUNT_BLOCK_BYTES):
                data, offsets = block.data, block.offsets
                if not len(data):
                    continue
                points = np.frombuffer(data.tobytes().decode("utf-8").encode("utf-32-le"), dtype=np.uint32)
                leads = np.flatnonzero((data & 0xC0) != 0x80)
                firsts = np.searchsorted(leads, offsets[:-1])
                border = firsts + np.arange(len(firsts))  # each text gets a border ahead of it
                is_border = np.zeros(len(points) + len(firsts), dtype=bool)
                is_border[border] = True
                spread = np.zeros(len(is_border), dtype=np.uint32)
                spread[~is_border] = points
                at = piece_starts(_symbols(spread, is_border, kinds))
                begin = leads[at - np.cumsum(is_border)[at]]
                doc = np.searchsorted(offsets, begin, side="right") - 1
                end = np.minimum(np.append(begin[1:], len(data)), offsets[doc + 1])
                pieces, first, which = np.unique(SpanHasher(data)(begin, end), return_index=True, return_inverse=True)
                text_bytes = data.tobytes()
                if len(known) > KEPT_PIECES:
                    known.clear()
                counts = np.empty(len(pieces), dtype=np.int64)
                for i, (piece, a, b) in enumerate(zip(pieces.tolist(), begin[first].tolist(), end[first].tolist())):
                    n = known.get(piece)
                    if n is None:
                        n = known[piece] = counter.count(text_bytes[a:b])
                    counts[i] = n
                totals += np.bincount(rows[block.first + doc], weights=counts[which],
                                      minlength=len(totals)).astype(np.int64)
            n_bytes = pc.binary_length(column).fill_null(0).cast(pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), n_bytes, pa.array(totals)],
                                             names=[key, "n_bytes", "n_tokens"])

    return docs.select(key, text).mapInArrow(
        run, f"`{key}` {docs.schema[key].dataType.simpleString()}, n_bytes long, n_tokens long")
