"""Token counts by compiled finite-state transducers, without building tokens.

Two deterministic machines replace the tokenizer:

* The splitter reads character classes and marks where a piece (word, number, signs, white space)
  begins. A block of texts is cut into chunks of equal length; each chunk gets a map from every
  entry state to its exit state, and a parallel prefix scan composes the maps, which gives every
  chunk's true entry state, so that all chunks are read side by side.
* The counter reads the bytes of a piece. Each transition carries the change in the number of
  tokens of the text read so far, so a piece's token count is the sum along its path. States and
  transitions are compiled from the vocabulary when first met and shared by all pieces.

The counter rests on a property of BPE: the tokens of a text are those of a shorter beginning
plus one last token, and a token may follow another exactly if BPE leaves that pair as it is. A
state therefore holds, for each ending of the text that could still grow into a longer token, the
token before that ending and the tokens counted since.
"""

from __future__ import annotations

import unicodedata

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linework.llm.frames import map_columns
from linework.llm.vocabulary import ByteVocabulary, read_json

CHUNK = 64
MAX_STATES = 250_000
GROWTH = 1 << 15
BLOCK_CHARS = 1 << 20

SPACE, WHITE, LETTER, NUMBER, SIGN, APOSTROPHE, ONE, FIRST, E, L, END = range(11)
# White space as the tokenizer's patterns understand it.
WHITE_SPACE = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
START, IN_LETTERS, IN_NUMBER, IN_SIGNS, ONE_SPACE, ONE_WHITE, SPACES, WHITES, QUOTE, QUOTE_FIRST, QUOTE_L, CLOSED = range(12)
HERE, BEFORE = 1, 2


def character_classes() -> np.ndarray:
    """The splitter's class of every code point; the one past the last marks a text's end."""
    table = np.full(0x110001, SIGN, np.uint8)
    for point in range(0x110000):
        kind = unicodedata.category(chr(point))[0]
        if kind in "LN":
            table[point] = LETTER if kind == "L" else NUMBER
    table[WHITE_SPACE] = WHITE
    table[0x20], table[0x27], table[0x110000] = SPACE, APOSTROPHE, END
    for letters, kind in (("stmd", ONE), ("rv", FIRST), ("e", E), ("l", L)):
        table[[ord(c) for c in letters]] = kind
    return table


def _splitter_step(state: int, kind: int) -> tuple[int, int]:
    """The next state, and whether a piece begins at this character or at the one before."""
    letter, white = kind in (LETTER, ONE, FIRST, E, L), kind in (SPACE, WHITE)
    begins = {SPACE: ONE_SPACE, WHITE: ONE_WHITE, NUMBER: IN_NUMBER, SIGN: IN_SIGNS, APOSTROPHE: QUOTE, END: START}
    fresh = IN_LETTERS if letter else begins[kind]
    inside = IN_LETTERS if letter else IN_NUMBER if kind == NUMBER else IN_SIGNS
    if state in (QUOTE_FIRST, QUOTE_L):
        if kind == (E if state == QUOTE_FIRST else L):
            return CLOSED, 0
        return (IN_LETTERS, BEFORE) if letter else (fresh, HERE | BEFORE)
    if state == QUOTE and kind in (ONE, FIRST, L):
        return {ONE: CLOSED, FIRST: QUOTE_FIRST, L: QUOTE_L}[kind], 0
    if state in (ONE_SPACE, ONE_WHITE, SPACES, WHITES) and kind != END:
        if white:
            return SPACES if kind == SPACE else WHITES, 0
        last = BEFORE if state in (SPACES, WHITES) else 0
        return (inside, last) if state in (ONE_SPACE, SPACES) else (fresh, last | HERE)
    goes_on = (state == IN_LETTERS and letter) or (state == IN_NUMBER and kind == NUMBER) or (
        state in (IN_SIGNS, QUOTE) and kind in (SIGN, APOSTROPHE))
    return (inside, 0) if goes_on else (fresh, HERE)


class Splitter:
    """Finds the pieces of texts by scanning chunks side by side."""

    def __init__(self) -> None:
        self.classes = character_classes()
        steps = [[_splitter_step(s, k) for s in range(12)] for k in range(11)]
        self.next = np.array([s for row in steps for s, _ in row], np.uint8)
        self.marks = np.array([m for row in steps for _, m in row], np.uint8)

    def starts(self, points: np.ndarray) -> np.ndarray:
        """Where pieces begin in ``points``: code points of texts, each followed by the end mark."""
        n = len(points)
        kinds = np.full(-(-n // CHUNK) * CHUNK, END, np.int64)
        kinds[:n] = self.classes[points]
        rows = np.ascontiguousarray(kinds.reshape(-1, CHUNK).T) * 12
        maps = np.tile(np.arange(12, dtype=np.uint8), (rows.shape[1], 1))
        for row in rows:
            maps = self.next[row[:, None] + maps]
        step = 1
        while step < len(maps):
            maps[step:] = np.take_along_axis(maps[step:], maps[:-step].astype(np.int64), 1)
            step *= 2
        state = np.concatenate(([START], maps[:-1, START]))
        marks = np.empty(rows.shape, np.uint8)
        for i, row in enumerate(rows):
            at = row + state
            marks[i], state = self.marks[at], self.next[at]
        flat = marks.T.reshape(-1)[:n]
        begins = (flat & HERE) > 0
        begins[:-1] |= (flat[1:] & BEFORE) > 0
        return np.flatnonzero(begins)


class Counter:
    """The transducer from the bytes of a piece to its number of tokens."""

    def __init__(self, vocabulary: ByteVocabulary) -> None:
        from tokenizers import Tokenizer, models

        self.tokens = vocabulary.ids
        self.letters = vocabulary.letters
        self.bpe = Tokenizer(models.BPE(vocab=vocabulary.vocab, merges=vocabulary.merges))
        self.open = {token[:k] for token in self.tokens for k in range(1, len(token))}
        self.pairs: dict[tuple[bytes, bytes], bool] = {}
        self._reset()

    def _reset(self) -> None:
        start = (b"", ((None, 0),))
        self.states, self.known, self.shared = [start], {start: 0}, {}
        self.columns, self.bytes = np.full(256, -1, np.int64), []
        self.edges = np.full((GROWTH, 64), -1, np.int32)

    def _may_follow(self, last: bytes | None, token: bytes) -> bool:
        if last is None:
            return True
        found = self.pairs.get((last, token))
        if found is None:
            text = "".join(self.letters[b] for b in last + token)
            ids = self.bpe.encode(text, add_special_tokens=False).ids
            found = self.pairs[last, token] = ids == [self.tokens[last], self.tokens[token]]
        return found

    def _compile(self, edge: int) -> None:
        """Add a transition: its place in the table gives the state and the byte read.

        An entry holds the next state and, in its last byte, the change in the number of tokens
        plus 128 (no token has more than 128 bytes).
        """
        number, column = divmod(edge, self.edges.shape[1])
        ending, before = self.states[number]
        text = ending + self.bytes[column]
        for k in range(len(text), 0, -1):
            token = text[-k:]
            if before[k - 1] and token in self.tokens and self._may_follow(before[k - 1][0], token):
                gain = 1 - before[k - 1][1]
                break
        after = [(token, 0)]
        for k in range(1, len(text) + 1):
            cut = before[k - 1]
            after.append((cut[0], cut[1] + gain) if cut and text[-k:] in self.open else None)
        while after[-1] is None:
            after.pop()
        state = (text[len(text) - len(after) + 1 :], tuple(self.shared.setdefault(x, x) for x in after))
        into = self.known.setdefault(state, len(self.states))
        if into == len(self.states):
            self.states.append(state)
            if into == len(self.edges):
                self.edges = np.concatenate((self.edges, np.full((GROWTH, self.edges.shape[1]), -1, np.int32)))
        self.edges[number, column] = into << 8 | gain + 128

    def _admit(self, data: np.ndarray) -> np.ndarray:
        """The table's column for each byte, with columns for bytes not met before."""
        for byte in np.flatnonzero((np.bincount(data, minlength=256) > 0) & (self.columns < 0)).tolist():
            self.columns[byte] = len(self.bytes)
            self.bytes.append(bytes([byte]))
        if len(self.bytes) > self.edges.shape[1]:
            width = -(-len(self.bytes) // 64) * 64 - self.edges.shape[1]
            self.edges = np.concatenate((self.edges, np.full((len(self.edges), width), -1, np.int32)), 1)
        return self.columns[data]

    def count(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Tokens of each piece ``data[start:end]``; pieces are read side by side, longest first."""
        if len(self.states) > MAX_STATES or len(self.pairs) > 2 * MAX_STATES:
            self._reset()
            self.pairs.clear()
        columns = self._admit(data)
        order = np.argsort(starts - ends, kind="stable")
        begin, length = starts[order], (ends - starts)[order]
        state, total = np.zeros(len(order), np.int64), np.zeros(len(order), np.int64)
        active, width = len(order), self.edges.shape[1]
        for k in range(int(length[0]) if active else 0):
            if length[active - 1] <= k:
                active = int(np.searchsorted(-length, -k))
            edge = state[:active] * width + columns[begin[:active] + k]
            into = self.edges.ravel()[edge]
            if (into < 0).any():
                for missing in np.unique(edge[into < 0]).tolist():
                    self._compile(missing)
                into = self.edges.ravel()[edge]
            total[:active] += (into & 255) - 128
            state[:active] = into >> 8
        out = np.empty(len(order), np.int64)
        out[order] = total
        return out


class TokenCounter:
    """Counts the tokens of whole texts as the tokenizer of a byte-level vocabulary does."""

    def __init__(self, tokenizer_json: str) -> None:
        self.vocabulary = ByteVocabulary(tokenizer_json)
        self.splitter, self.counter = Splitter(), Counter(self.vocabulary)

    def count(self, texts: list[str]) -> np.ndarray:
        out = np.zeros(len(texts), np.int64)
        parts, owners, size = [], [], 0
        for i, text in enumerate(texts):
            pieces = self.vocabulary.split_special(text)
            out[i] += len(pieces) // 2
            for part in pieces[::2]:
                parts.append(part)
                owners.append(i)
                size += len(part)
            if size > BLOCK_CHARS or i == len(texts) - 1:
                np.add.at(out, owners, self._count_parts(parts))
                parts, owners, size = [], [], 0
        return out

    def _count_parts(self, parts: list[str]) -> np.ndarray:
        joined = "\n".join(parts) + "\n"
        points = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32).copy()
        data = np.frombuffer(joined.encode("utf-8", "surrogatepass"), np.uint8)
        marks = np.cumsum([len(p) + 1 for p in parts]) - 1
        points[marks] = 0x110000
        at_byte = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))
        begins = self.splitter.starts(points)
        is_mark = points[begins] == 0x110000
        starts, ends = begins[:-1][~is_mark[:-1]], begins[1:][~is_mark[:-1]]
        tokens = self.counter.count(data, at_byte[starts], at_byte[ends])
        return np.bincount(np.searchsorted(marks, starts), tokens, len(parts)).astype(np.int64)


def count_tokens(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per input row: ``id_col``, ``n_bytes`` (UTF-8) and ``n_tokens`` of the whole text.

    Special strings inside a text count as one token each, no others are added. Null counts as
    an empty text, which has no tokens; repeated rows are counted each; nothing is shuffled.
    """
    source = docs.sparkSession.sparkContext.broadcast(read_json(tokenizer_path))

    def counter():
        tokens = TokenCounter(source.value)
        return lambda ids, sizes, texts: {id_col: ids, "n_bytes": sizes, "n_tokens": tokens.count(texts.to_pylist())}

    body = F.coalesce(F.col(text), F.lit(""))
    id_type = docs.schema[id_col].dataType.simpleString()
    return map_columns(docs.select(id_col, F.octet_length(body).cast("long").alias("n_bytes"), body.alias("text")),
                       counter, f"`{id_col}` {id_type}, n_bytes long, n_tokens long")
