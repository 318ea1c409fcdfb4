"""SentencePiece encoding and decoding.

An Aho-Corasick automaton over the pieces reads a text once.  At each
position its output links name every piece that ends there, and each of them
may improve the best score of that position, as in Viterbi's algorithm.

In a unigram model the best sum of piece scores wins.  A merge (BPE) model has
no such sum: its result is the outcome of merging pieces in order of their
scores.  There, a piece may only follow another if merging the two texts would
leave the border between them, which leaves one path, the merged result.

No piece reaches from one word into the next, so words are encoded apart and
frequent words only once.  Characters without a piece become byte pieces.

Defined results: NULL gives NULL, an empty text no ids.  The character that
stands for a space in the pieces (U+2581) reads as a space, as in the model's
own library; all other texts decode to what they were.
"""

from __future__ import annotations

import math
import re
from array import array
from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

SPACE = "▁"
KEPT_WORDS = 400_000
KEPT_BORDERS = 400_000


@dataclass(frozen=True)
class PieceModel:
    """The pieces of a model by id, their scores (NaN: not for text), the id of the first byte piece, and its kind."""

    pieces: tuple[str, ...]
    scores: np.ndarray
    first_byte: int
    merges: bool


def load_model(path: str) -> PieceModel:
    """Read a ``.model`` file with byte pieces."""
    import sentencepiece

    own = sentencepiece.SentencePieceProcessor(model_file=path)
    ids = range(own.get_piece_size())
    special = lambda i: own.is_control(i) or own.is_unknown(i) or own.is_byte(i) or own.is_unused(i)
    pieces = tuple(own.id_to_piece(i) for i in ids)
    probe = next((p for i, p in enumerate(pieces) if not special(i) and len(p) > 2 and own.get_score(i) != int(own.get_score(i))), None)
    return PieceModel(pieces, np.array([math.nan if special(i) else own.get_score(i) for i in ids]),
                      own.piece_to_id("<0x00>"), merges=probe is None)


class Encoder:
    """One worker's automaton, and the frequent words it has encoded."""

    def __init__(self, model: PieceModel):
        self.model = model
        self.score = {p: s for p, s in zip(model.pieces, model.scores.tolist()) if s == s}
        self.automaton = ahocorasick.Automaton()
        for i, p in enumerate(model.pieces):
            if p in self.score:
                self.automaton.add_word(p, (len(p), i, self.score[p]))
        self.automaton.make_automaton()
        self.alphabet = {p for p in self.score if len(p) == 1}
        self.words = self._word_pattern().findall
        self.borders: dict[tuple[int, int], bool] = {}
        self.edges: dict[int, tuple[list, list]] = {}
        self.seen = _Seen(self._encode)

    def _word_pattern(self) -> re.Pattern:
        """Parts of a text that no piece crosses: words with the spaces before them, without the marks after them."""
        inside = lambda pattern: {x for p in self.score for x in re.findall(pattern, p)}
        if inside(f"[^{SPACE}]{SPACE}"):
            return re.compile("(?s).+")
        gaps = re.escape("".join({*"\n\t\r"} - {c for p in self.score for c in p}))
        joined = re.escape("".join({x[0] for x in inside(r"[^\W\d_][.,;:!?*#%$&|]")}))
        letters = rf"[^\W\d_{joined}]"
        return re.compile(rf"{SPACE}*+{letters}++(?=[.,;:!?*#%$&|])|{SPACE}*[^{SPACE}{gaps}]+|{SPACE}+|[{gaps or SPACE}]")

    def encode(self, text: str) -> bytes:
        """The ids of a text as packed 32-bit integers."""
        return b"".join(map(self.seen.__getitem__, self.words(SPACE + text.replace(" ", SPACE)))) if text else b""

    def _encode(self, word: str) -> bytes:
        if self.alphabet.issuperset(word):
            return array("i", self._path(word)).tobytes()
        ids: list[int] = []
        for known in re.split("(" + "|".join(map(re.escape, {*word} - self.alphabet)) + ")", word):
            if known in self.alphabet or self.alphabet.issuperset(known):
                ids += self._path(known)
            else:
                ids += [self.model.first_byte + b for b in known.encode("utf-8", "surrogatepass")]
        return array("i", ids).tobytes()

    def _path(self, word: str) -> list[int]:
        """Relax every position by the pieces that end there, longest first, then walk back from the end."""
        n = len(word)
        last, best = [-1] + [None] * n, [0.0] + [-math.inf] * n
        borders, merges = self.borders, self.model.merges
        for at, (length, piece, score) in self.automaton.iter(word):
            end = at + 1
            left = last[end - length]
            if left is None:
                continue
            if merges:  # one piece at most can end here, whatever its score
                if last[end] is None:
                    stands = borders.get((left, piece))
                    if stands is None:
                        stands = self._stands(left, piece)
                        if len(borders) < KEPT_BORDERS:
                            borders[left, piece] = stands
                    if stands:
                        last[end] = piece
            elif best[end - length] + score > best[end]:
                best[end], last[end] = best[end - length] + score, piece
        ids = []
        while n:
            ids.append(last[n])
            n -= len(self.model.pieces[last[n]])
        return ids[::-1]

    def _stands(self, left: int, right: int) -> bool:
        leftmost = self._edges(right)[0]
        if left < 0 or leftmost is None:
            return leftmost is not None
        rightmost = self._edges(left)[1]
        i = j = 0
        while True:  # the two parts that meet at the border, from single characters on, in order of their merges
            (a, a_until), (b, b_until) = rightmost[i], leftmost[j]
            across = self.score.get(a + b, -math.inf)
            if across > a_until and across >= b_until and across > -math.inf:
                return False
            if a_until == b_until == -math.inf:
                return True
            if a_until >= b_until:
                i += 1
            else:
                j += 1

    def _edges(self, piece: int) -> tuple[list | None, list | None]:
        """The first and the last part of a piece while it is merged, each with the score of the merge that ends it."""
        if piece not in self.edges:
            parts = list(self.model.pieces[piece])
            first, last = [parts[0]], [parts[-1]]
            while len(parts) > 1:
                score, at = max((self.score.get(parts[k] + parts[k + 1], -math.inf), -k) for k in range(len(parts) - 1))
                if score == -math.inf:
                    break
                parts[-at:2 - at] = [parts[-at] + parts[1 - at]]
                first += [parts[0]] * (parts[0] != first[-1])
                last += [parts[-1]] * (parts[-1] != last[-1])
            ends = lambda run: [(p, self.score[q]) for p, q in zip(run, run[1:])] + [(run[-1], -math.inf)]
            self.edges[piece] = (ends(first), ends(last)) if len(parts) == 1 else (None, None)
        return self.edges[piece]


class _Seen(dict):
    """Encoded words; those that come first are kept, which frequent ones do."""

    def __init__(self, encode):
        super().__init__()
        self.encode = encode

    def __missing__(self, word: str) -> bytes:
        ids = self.encode(word)
        if len(self) < KEPT_WORDS:
            self[word] = ids
        return ids


class Decoder:
    """The bytes of every piece, laid out to be gathered by id; control pieces stand for nothing."""

    def __init__(self, model: PieceModel):
        text = [p.replace(SPACE, " ").encode() if s == s else b"" for p, s in zip(model.pieces, model.scores)]
        text[model.first_byte:model.first_byte + 256] = [bytes([b]) for b in range(256)]
        self.size = np.array([len(t) for t in text])
        self.start, self.letters = np.cumsum(self.size) - self.size, np.frombuffer(b"".join(text), np.uint8)

    def decode(self, ids: np.ndarray) -> str:
        n = self.size[ids]
        places = np.arange(n.sum()) + np.repeat(self.start[ids] - (np.cumsum(n) - n), n)
        return self.letters[places].tobytes().removeprefix(b" ").decode("utf-8", "replace")


def _encoded(batch: pa.Array, encoder: Encoder) -> pa.Array:
    """The ids of a batch of texts, gathered in one buffer with one text at a time beside it."""
    ids, ends = bytearray(), [0]
    for text in batch:
        ids += encoder.encode(text.as_py()) if text.is_valid else b""
        ends.append(len(ids) // 4)
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(ids, np.int32)), mask=batch.is_null())


def encode_pieces(text: Column, model: PieceModel) -> Column:
    """The piece ids of each text."""

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = Encoder(model)
        for batch in batches:
            yield _encoded(batch, encoder)

    return encode.asNondeterministic()(text)


def decode_pieces(ids: Column, model: PieceModel) -> Column:
    """The text of each list of piece ids; control pieces stand for nothing."""

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decoder = Decoder(model)
        for batch in batches:
            yield pa.array([decoder.decode(x.values.to_numpy()) if x.is_valid else None for x in batch], pa.string())

    return decode.asNondeterministic()(ids)


def round_trip(text: Column, model: PieceModel) -> Column:
    """The ``pieces`` of each text, and whether they decode to it (``exact``; true for NULL).

    Both ways run in one worker, so neither texts nor ids travel to a second one.
    """

    @F.arrow_udf("struct<pieces: array<int>, exact: boolean>")
    def both(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder, decoder = Encoder(model), Decoder(model)
        for batch in batches:
            ids = _encoded(batch, encoder)
            exact = [not t.is_valid or decoder.decode(own.values.to_numpy()) == t.as_py() for own, t in zip(ids, batch)]
            yield pa.StructArray.from_arrays([ids, pa.array(exact, pa.bool_())], ["pieces", "exact"])

    return both.asNondeterministic()(text)
