"""A SentencePiece model as a weighted transducer from text to piece ids."""

from __future__ import annotations

import re
from array import array
from functools import lru_cache
from math import inf

import ahocorasick
from sentencepiece import sentencepiece_model_pb2

#: The character that stands for a space in pieces.
BLANK = "▁"
#: Words whose ids are remembered at most before a worker starts afresh.
REMEMBERED = 400_000
#: Numbers of the format: kinds of pieces, and the model type that merges pairs.
NORMAL, UNKNOWN, USER_DEFINED, BYTE = 1, 2, 4, 6
MERGES = 2
#: What an unknown character costs more than the rarest piece, when pieces are weighed by score.
UNKNOWN_COST = 10.0


class Apart(dict):
    """For pairs of neighbouring pieces asked for so far, whether merging their characters ends with these two."""

    def __init__(self, texts: list[str], scores: dict[str, float]):
        super().__init__()
        self.texts, self.scores = texts, scores

    def __missing__(self, pair: tuple[int, int]) -> bool:
        first, second = self.texts[pair[0]], self.texts[pair[1]]
        parts, get = [*first, *second], self.scores.get
        joined = [get(a + b, -inf) for a, b in zip(parts, parts[1:], strict=False)]
        while joined and (best := max(joined)) > -inf:
            at = joined.index(best)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
            del joined[at]
            if at:
                joined[at - 1] = get(parts[at - 1] + parts[at], -inf)
            if at < len(joined):
                joined[at] = get(parts[at] + parts[at + 1], -inf)
        found = self[pair] = parts == [first, second]
        return found


class PieceTransducer:
    """Encodes and decodes text with the pieces of one model.

    Three parts are compiled. The normaliser puts a ``BLANK`` before the text and for each space.
    The pieces form an automaton; run over a text, it gives the arcs of a lattice, one for each place
    where a piece fits. Characters without a piece get an arc that writes their bytes. The ids are
    those of the lightest path (the tropical semiring: weights add up along a path, the least counts).

    In a model that scores pieces, a piece weighs its negated score. In a model that merges pairs, a
    piece weighs nothing after one that it stays apart from, and infinitely much after one that merging
    would join it with. Exactly one path is then finite: the pieces that merging ends with.
    """

    def __init__(self, model: bytes):
        proto = sentencepiece_model_pb2.ModelProto()
        proto.ParseFromString(model)
        rules = proto.normalizer_spec
        if rules.precompiled_charsmap or rules.remove_extra_whitespaces or not rules.escape_whitespaces or proto.trainer_spec.treat_whitespace_as_suffix:
            raise ValueError("only models that keep characters as they are, and mark spaces before words, can be compiled")
        self.prefix = BLANK if rules.add_dummy_prefix else ""
        self.merges = proto.trainer_spec.model_type == MERGES
        self.scores = {x.piece: x.score for x in proto.pieces if x.type in (NORMAL, USER_DEFINED)}
        self.texts = [x.piece for x in proto.pieces]
        self.arcs = ahocorasick.Automaton()
        for i, x in enumerate(proto.pieces):
            if x.type in (NORMAL, USER_DEFINED):
                self.arcs.add_word(x.piece, (i, len(x.piece), -x.score))
        self.arcs.make_automaton()
        unknown = next(i for i, x in enumerate(proto.pieces) if x.type == UNKNOWN)
        bytes_ = {int(x.piece[3:5], 16): i for i, x in enumerate(proto.pieces) if x.type == BYTE}
        self.byte_ids = [bytes_.get(b, unknown) for b in range(256)]
        self.unknown_cost = UNKNOWN_COST - min(self.scores.values(), default=0.0)
        self.written = [x.piece.replace(BLANK, " ").encode() if x.type in (NORMAL, USER_DEFINED) else b"" for x in proto.pieces]
        for b, i in bytes_.items():
            self.written[i] = bytes([b])
        #: No piece goes on after a word with a blank, or holds a line break, so words are encoded one by one.
        self.by_word = all(BLANK not in x.lstrip(BLANK) and "\n" not in x for x in self.scores)
        self.apart = Apart(self.texts, self.scores)
        self.words: dict[str, bytes] = {}

    def lightest_path(self, text: str) -> bytes:
        """The ids of a text in which spaces are blanks, as 32-bit integers."""
        n = len(text)
        start, piece = [0] * (n + 1), [-1, *[-2] * n]
        (self._merged_arcs if self.merges else self._scored_arcs)(text, start, piece)
        path: list[int] = []
        while n:
            if piece[n] >= 0:
                path.append(piece[n])
            else:
                path += [self.byte_ids[b] for b in reversed(text[start[n] : n].encode("utf-8", "replace"))]
            n = start[n]
        return array("i", reversed(path)).tobytes()

    def _merged_arcs(self, text: str, start: list[int], piece: list[int]) -> None:
        """Sets the last piece of the finite path to every place, -1 for a character written as bytes."""
        apart, known = self.apart, 0
        for last, (i, length, _) in self.arcs.iter(text):
            if piece[last + 1] != -2:
                continue
            while known < last:
                known += 1
                if piece[known] == -2:
                    start[known], piece[known] = known - 1, -1
            before = piece[last + 1 - length]
            if before < 0 or apart[before, i]:
                start[last + 1], piece[last + 1] = last + 1 - length, i
        self._fill(start, piece, known)

    def _scored_arcs(self, text: str, start: list[int], piece: list[int]) -> None:
        """Sets the last piece of the lightest path to every place, -1 for a character written as bytes."""
        cost, known = [0.0, *[inf] * len(text)], 0
        for last, (i, length, weight) in self.arcs.iter(text):
            while known < last:
                known += 1
                if piece[known] == -2:
                    start[known], piece[known], cost[known] = known - 1, -1, cost[known - 1] + self.unknown_cost
            if cost[last + 1 - length] + weight < cost[last + 1]:
                start[last + 1], piece[last + 1], cost[last + 1] = last + 1 - length, i, cost[last + 1 - length] + weight
        self._fill(start, piece, known)

    @staticmethod
    def _fill(start: list[int], piece: list[int], known: int) -> None:
        for k in range(known + 1, len(piece)):
            if piece[k] == -2:
                start[k], piece[k] = k - 1, -1

    def encode(self, text: str) -> bytes:
        """The ids of a text, as 32-bit integers in the machine's byte order; none for an empty text."""
        if not text:
            return b""
        if not self.by_word or not self.prefix:
            return self.lightest_path(self.prefix + text.replace(" ", BLANK))
        if "  " in text or " \n" in text or BLANK in text or text[0] in " \n" or text[-1] == " ":
            parts = re.findall(f"{BLANK}+[^{BLANK}]*", self.prefix + text.replace(" ", BLANK))
        else:
            parts = text.replace("\n", " \n").split(" ")
        words = self.words
        for new in {x for x in parts if x not in words}:
            if len(words) >= REMEMBERED:
                held = set(parts)
                self.words = words = {x: ids for x, ids in words.items() if x in held}
            words[new] = self.lightest_path(new if new[:1] in (BLANK, "\n") else BLANK + new)
        return b"".join(map(words.__getitem__, parts))

    def decode(self, ids: list[int]) -> str:
        """The text of piece ids; bytes that are no valid text become replacement characters."""
        text = b"".join(map(self.written.__getitem__, ids)).decode("utf-8", "replace")
        return text[1:] if self.prefix and text[:1] == " " else text


@lru_cache(maxsize=1)
def compiled(model: bytes) -> PieceTransducer:
    """The transducer of a model file's content; a worker keeps the last one."""
    return PieceTransducer(model)
