"""Encode texts into SentencePiece ids, and decode them, as paths through a transducer.

The model file is compiled into a transducer whose arcs read a piece's characters and
write its id; characters that no piece covers are read by their UTF-8 byte pieces.
Composed with a text it gives a lattice, and the ids are those of the path of least
weight (weights add up along a path).

In a unigram model an arc weighs minus the score of its piece.  In a pair-merging
model all arcs weigh the same, and a second automaton lets a piece follow another only
if merging their joint characters gives back these two.  One path then remains, the
one that merging the whole text gives.

Pieces begin with white space or hold none, so the lattice has a bottleneck before
every word and is solved word by word; frequent words are remembered.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from postlake.config import read_table

SPACE = "▁"
MODEL_NAME = "piece_bpe_32k.model"
#: Words remembered in a task, some 60 MB; beyond it only recently used ones are.
REMEMBERED_WORDS = 250_000
_UNIGRAM, _PAIRS = 1, 2
#: Weight of an arc that spells a character, worse than any piece; weight of no path at all.
_SPELLING, _UNREACHED = 1e6, float("inf")
_SPELLED = -2
_NORMAL, _UNKNOWN, _USER_DEFINED, _BYTE = 1, 2, 4, 6


class PieceTransducer:
    """A compiled model; encodes and decodes single texts."""

    def __init__(self, model: bytes):
        spec = sentencepiece_model_pb2.ModelProto.FromString(model)
        self.merging = spec.trainer_spec.model_type == _PAIRS
        if not self.merging and spec.trainer_spec.model_type != _UNIGRAM:
            raise ValueError("only unigram and pair-merging models have piece scores")
        self.rules = spec.normalizer_spec
        self.library = SentencePieceProcessor(model_proto=model) if self.rules.precompiled_charsmap or self.rules.remove_extra_whitespaces else None
        self.unknown, self.bytes = 0, {}
        self.ids: dict[str, int] = {}
        self.scores = [p.score for p in spec.pieces]
        self.written = [b""] * len(spec.pieces)
        for i, p in enumerate(spec.pieces):
            if p.type in (_NORMAL, _USER_DEFINED):
                self.ids[p.piece] = i
                self.written[i] = p.piece.replace(SPACE, " ").encode()
            elif p.type == _BYTE:
                self.bytes[int(p.piece[1:-1], 16)] = i
                self.written[i] = bytes([int(p.piece[1:-1], 16)])
            elif p.type == _UNKNOWN:
                self.unknown = i
                self.written[i] = spec.trainer_spec.unk_surface.encode()
        self.ranks = {p: -self.scores[i] for p, i in self.ids.items()}
        # For every start of a piece, the longest piece in it; for every piece, the next shorter one that begins it.
        self.longest: dict[str, int] = {}
        self.lengths, self.shorter = [0] * len(spec.pieces), [-1] * len(spec.pieces)
        for piece in sorted(self.ids):
            i, ends = self.ids[piece], -1
            for n in range(1, len(piece)):
                ends = self.longest.setdefault(piece[:n], ends)
            self.longest[piece], self.lengths[i], self.shorter[i] = i, len(piece), ends
        self.longest_piece = max(map(len, self.ids), default=1)
        self.words = self._words()
        self.follows: dict[int, bool] = {}
        self.recent: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def _words(self) -> re.Pattern:
        """Cuts a text where no piece reaches across: before white space, and mostly between letters and signs."""
        joined = {c for p in self.ids if len(p) > 1 for c in p if c in self.ids} - {SPACE}
        if not joined or any(SPACE in p.lstrip(SPACE) for p in self.ids):
            return re.compile("(?s).+")
        letters = {c for c in joined if c.isalpha()}
        mixed = any(0 < sum(c in letters for c in p.lstrip(SPACE)) < len(p.lstrip(SPACE)) for p in self.ids)
        groups = [joined] if mixed else [letters, joined - letters]
        runs = "|".join("[" + "".join(map(re.escape, sorted(group))) + "]+" for group in groups if group)
        return re.compile(f"(?s){SPACE}*(?:{runs})|{SPACE}+|.")

    def normalised(self, text: str) -> str:
        if self.library:
            return self.library.normalize(text)
        text = text.replace(" ", SPACE)
        return SPACE + text if self.rules.add_dummy_prefix and text else text

    def merge(self, text: str) -> list[str]:
        """Join the best-scored pair of neighbours, leftmost first, until none is a piece."""
        parts, ranks = list(text), self.ranks
        while True:
            pairs = [ranks.get(a + b, _UNREACHED) for a, b in zip(parts, parts[1:])]
            best = min(pairs, default=_UNREACHED)
            if best == _UNREACHED:
                return parts
            at = pairs.index(best)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]

    def may_follow(self, before: str, piece: str, key: int) -> bool:
        if len(self.follows) >= 2 * REMEMBERED_WORDS:
            self.follows.clear()
        allowed = self.follows[key] = before + piece not in self.ids and self.merge(before + piece) == [before, piece]
        return allowed

    def longest_arc(self, word: str, at: int) -> int:
        """Id of the longest piece of ``word`` that begins at ``at``; its characters all are pieces."""
        known, least, most = self.longest, at + 1, min(len(word), at + self.longest_piece)
        while least < most:  # every start of a piece is known, so halving finds the last known one
            middle = least + most + 1 >> 1
            if word[at:middle] in known:
                least = middle
            else:
                most = middle - 1
        return known[word[at:least]]

    def only_path(self, word: str) -> list[int]:
        """The one path on which every piece may follow the piece before it.

        Longer pieces are tried first.  A start of the word has one valid path at most, so
        a position from which the end was not reached is never tried again.
        """
        if word not in self.longest and len(word) == 1:
            return self.spelled(word)
        n, size, follows, lengths, shorter = len(word), len(self.scores), self.follows.get, self.lengths, self.shorter
        path, begins, dead, at, before, i = [], [], set(), 0, -1, self.longest_arc(word, 0)
        while True:
            if i < 0:  # no way on from here: shorten the piece that led here
                dead.add(at)
                at, i = begins.pop(), shorter[path.pop()]
                before = path[-1] if path else -1
                continue
            to = at + lengths[i]
            if to in dead:
                i = shorter[i]
                continue
            if before >= 0:
                allowed = follows(before * size + i)
                if allowed is None:
                    allowed = self.may_follow(word[begins[-1] : at], word[at:to], before * size + i)
                if not allowed:
                    i = shorter[i]
                    continue
            path.append(i)
            if to == n:
                return path
            begins.append(at)
            at, before, i = to, i, self.longest_arc(word, to)

    def shortest_path(self, word: str) -> list[int]:
        """Ids along the path of least weight through the lattice of ``word``."""
        best: list[tuple[float, int, int]] = [(0.0, 0, -1)] + [(_UNREACHED, 0, -1)] * len(word)  # weight, start and id of the last arc
        for at in range(len(word)):
            arcs, i = [(at + 1, _SPELLED)], self.longest_arc(word, at) if word[at] in self.longest else -1
            while i >= 0:
                arcs.append((at + self.lengths[i], i))
                i = self.shorter[i]
            for to, i in arcs:
                weight = best[at][0] + (-self.scores[i] if i >= 0 else _SPELLING)
                if weight < best[to][0]:
                    best[to] = weight, at, i
        path, to = [], len(word)
        while to:
            _, at, i = best[to]
            path.append([i] if i >= 0 else self.spelled(word[at:to]))
            to = at
        return [i for ids in reversed(path) for i in ids]

    def spelled(self, characters: str) -> list[int]:
        return [self.bytes[b] for b in characters.encode()] if self.bytes else [self.unknown]

    def _word(self, word: str) -> bytes:
        ids = self.older.get(word)
        if ids is None:
            ids = np.array(self.only_path(word) if self.merging else self.shortest_path(word), np.int32).tobytes()
        if len(self.recent) >= REMEMBERED_WORDS // 2:
            self.recent, self.older = {}, self.recent
        if len(word) < 100:
            self.recent[word] = ids
        return ids

    def encode(self, text: str) -> np.ndarray:
        out = []
        for word in self.words.findall(self.normalised(text)):
            out.append(self.recent.get(word) or self._word(word))
        return np.frombuffer(b"".join(out), np.int32)

    def decode(self, ids: np.ndarray) -> str:
        text = b"".join(map(self.written.__getitem__, ids.tolist())).decode(errors="replace")
        return text[1:] if self.rules.add_dummy_prefix and text.startswith(" ") else text


_compiled: dict[int, PieceTransducer] = {}


def _transducer(shared) -> PieceTransducer:
    """The broadcast model, compiled once in each Python worker."""
    if shared.id not in _compiled:
        _compiled.clear()
        _compiled[shared.id] = PieceTransducer(shared.value)
    return _compiled[shared.id]


class _Shared:
    """A broadcast model file with a number of its own."""

    def __init__(self, spark: SparkSession, path: str):
        with open(path, "rb") as file:
            model = file.read()
        self.id, self.broadcast = hash(model), spark.sparkContext.broadcast(model)

    @property
    def value(self) -> bytes:
        return self.broadcast.value


def encoded(docs: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, token_ids, round_trip) for every row of ``docs``.

    ``round_trip`` tells whether the ids decode to the very text.  Null and empty texts have no ids.  Repeated rows and null ids stay as they are.
    ``model_path`` is read where the job is started; tasks get the file's bytes.
    """
    shared = _Shared(docs.sparkSession, model_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        transducer = _transducer(shared)
        for batch in batches:
            for at in range(0, len(batch), 256):
                texts = [text or "" for text in batch.column(1)[at : at + 256].to_pylist()]
                ids = [transducer.encode(text) for text in texts]
                same = [transducer.decode(own) == text for own, text in zip(ids, texts)]
                lists = pa.ListArray.from_arrays(np.cumsum([0, *map(len, ids)], dtype=np.int32), np.concatenate(ids))
                yield pa.RecordBatch.from_arrays([batch.column(0)[at : at + 256], lists, pa.array(same)], ["doc_id", "token_ids", "round_trip"])

    return docs.select(docs[id_col].cast("long"), docs[text_col].cast("string")).mapInArrow(run, "doc_id long, token_ids array<int>, round_trip boolean")


def decoded(tokens: DataFrame, model_path: str, id_col: str = "doc_id", ids_col: str = "token_ids") -> DataFrame:
    """(doc_id, token_ids, text) for every row of ``tokens``; a null list gives an empty text."""
    shared = _Shared(tokens.sparkSession, model_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        transducer = _transducer(shared)
        for batch in batches:
            texts = [transducer.decode(x.values.to_numpy(zero_copy_only=False) if x.is_valid else np.empty(0, int)) for x in batch.column(1)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], ["doc_id", "token_ids", "text"])

    return tokens.select(tokens[id_col].cast("long"), tokens[ids_col].cast("array<int>")).mapInArrow(run, "doc_id long, token_ids array<int>, text string")


def encode_documents(docs: DataFrame, model_path: str | None = None) -> DataFrame:
    """Ids of every document with their number, and whether they decode to its text."""
    path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_NAME)
    return encoded(docs, path).select("doc_id", F.size("token_ids").alias("n_tokens"), "token_ids", "round_trip")


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as token ids, ready for training."""
    return encode_documents(read_table(spark, data_dir, "documents"))
