"""Encoding and decoding with a SentencePiece vocabulary by n-best segmentation.

All ways to cut a text into pieces form a lattice. A forward Viterbi pass gives
the lowest cost with which each position can be reached. From the end, an A* search
then walks back to the start; since those costs are exact, it completes the
segmentations in order of their total cost and never explores a path in vain.

The lattice falls apart wherever no piece crosses a position, which is mostly
between words. The forward pass takes one step in all these parts at a time, for
many texts at once. The search runs over a whole text: a path is followed to the
start in one go, and the cheapest ways to leave it wait for their turn.

Pieces and scores come from the model file. Characters without a piece are coded
as UTF-8 bytes, each at a price below that of any piece.

Edge cases: a null or empty text has no pieces and score 0. Decoding gives back the
exact text. Repeated rows are encoded one by one. Other columns pass through, except
that ones named like the results are replaced.
"""

from __future__ import annotations

import heapq
import os
from typing import Iterator, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import bound_batches
from .common import read_documents

BLANK = "▁"
# Stands before each text. Half a surrogate pair, which no valid text holds.
MARK = "\ud800"
# Characters of texts that are segmented together, about; a longer text is taken alone.
TOGETHER = 20_000


class Segmentation(NamedTuple):
    score: float
    ids: np.ndarray


def spellings(source) -> list[bytes]:
    """What each id of a SentencePiece model stands for."""
    spelled = []
    for i in range(source.get_piece_size()):
        piece = source.id_to_piece(i)
        if source.is_byte(i):
            spelled.append(bytes([int(piece[1:-1], 16)]))
        elif source.is_control(i) or source.is_unknown(i) or source.is_unused(i):
            spelled.append(b"")
        else:
            spelled.append(piece.replace(BLANK, " ").encode())
    return spelled


def spelled_text(spelled: list[bytes], ids: list[int]) -> str:
    """The text of a segmentation, without the blank put before it."""
    return b"".join(map(spelled.__getitem__, ids)).decode("utf-8", "replace")[1:]


class Vocabulary:
    """Pieces of a SentencePiece model, as a tree of their characters in a hash table."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        source = SentencePieceProcessor(model_proto=model)
        size = source.get_piece_size()
        pieces: dict[str, int] = {}
        self.bytes = np.zeros(256, np.int32)
        self.spelled = spellings(source)
        # After the pieces: no piece, characters of one to four bytes, and the mark.
        self.none, self.mark = size, size + 5
        self.costs = np.full(size + 6, np.inf)
        for i in range(size):
            piece = source.id_to_piece(i)
            if source.is_byte(i):
                self.bytes[int(piece[1:-1], 16)] = i
            elif not (source.is_control(i) or source.is_unknown(i) or source.is_unused(i)):
                # No piece has a blank after another character.
                if BLANK not in piece.lstrip(BLANK):
                    pieces[piece] = i
                    # Some models give rare characters an arbitrarily low score.
                    self.costs[i] = min(-source.get_score(i), size)
        # A byte costs more than the last merge.
        self.costs[size + 1:] = [2.0 * size * n for n in (1, 2, 3, 4, 0)]
        self.longest = max(map(len, pieces), default=1)

        characters = sorted({c for piece in pieces for c in piece})
        self.codes = np.zeros(0x110000, np.int32)
        self.codes[[ord(c) for c in characters]] = np.arange(1, len(characters) + 1)
        # Texts have blanks where pieces have a sign for them; where a text has that sign, it is coded as bytes.
        self.codes[ord(" ")], self.codes[ord(BLANK)] = self.codes[ord(BLANK)], 0
        self.width = len(characters) + 1
        nodes = {"": 0}
        for piece in pieces:
            for end in range(1, len(piece) + 1):
                nodes.setdefault(piece[:end], len(nodes))
        self.piece_at = np.array([pieces.get(beginning, self.none) for beginning in nodes], np.int32)
        number = {c: i for i, c in enumerate(characters, 1)}
        keys = np.array([nodes[b[:-1]] * self.width + number[b[-1]] for b in nodes if b], np.int64)
        self.bits = int(4 * len(nodes)).bit_length()
        self.keys = np.full(1 << self.bits, -1, np.int64)
        self.children = np.zeros(1 << self.bits, np.int32)
        left, slots = np.arange(len(keys)), self.slots(keys)
        while len(left):
            free = self.keys[slots] < 0
            self.keys[slots[free]] = keys[left[free]]
            placed = self.keys[slots] == keys[left]
            self.children[slots[placed]] = left[placed] + 1
            left, slots = left[~placed], (slots[~placed] + 1) & (len(self.keys) - 1)
        self.first = self.follow(np.zeros(self.width, np.int64), np.arange(self.width))

    def slots(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self.bits)).astype(np.int64)

    def follow(self, nodes: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """The nodes that one more character leads to; 0 if no piece goes on like that."""
        keys = nodes.astype(np.int64) * self.width + codes
        slots = self.slots(keys)
        there = self.keys[slots]
        astray = np.flatnonzero((there != keys) & (there >= 0))
        while len(astray):
            slots[astray] = (slots[astray] + 1) & (len(self.keys) - 1)
            there = self.keys[slots[astray]]
            astray = astray[(there != keys[astray]) & (there >= 0)]
        return np.where(self.keys[slots] == keys, self.children[slots], 0)

    def decode(self, ids) -> str:
        return spelled_text(self.spelled, ids)


class Lattice:
    """All segmentations of several texts. Positions count the characters before them."""

    def __init__(self, vocabulary: Vocabulary, texts: list[str]):
        self.vocabulary = vocabulary
        joined = "".join([f"{MARK} {text}" if text else MARK for text in texts])
        self.characters = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), "<u4")
        self.marks = np.append(np.flatnonzero(self.characters == ord(MARK)), len(self.characters))
        self.find_pieces()
        self.pass_forward()
        self.follow_best()

    def find_pieces(self) -> None:
        """``pieces``: for each position, those that end there, the longest possible length first."""
        v, n = self.vocabulary, len(self.characters)
        codes = v.codes[self.characters]
        self.pieces = np.full((n + 1, v.longest), v.none, np.int32)
        reach = np.arange(1, n + 1)
        starts, nodes = np.arange(n), None
        for length in range(1, v.longest + 1):
            nodes = v.first[codes] if length == 1 else v.follow(nodes, codes[starts + length - 1])
            known = np.flatnonzero(nodes)
            starts, nodes = starts[known], nodes[known]
            found = v.piece_at[nodes]
            self.pieces[starts + length, v.longest - length] = found
            ends = starts[found != v.none]
            reach[ends] = ends + length
            inside = starts + length < n
            if not inside.all():
                starts, nodes = starts[inside], nodes[inside]
        single = self.pieces[1:, -1]
        lengths = 1 + sum((self.characters >= limit).astype(np.int32) for limit in (0x80, 0x800, 0x10000))
        coded = np.where(self.characters == ord(MARK), v.mark, v.none + lengths)
        single[:] = np.where(single == v.none, coded, single)
        # Where no piece crosses a position, all segmentations meet.
        self.meeting = np.append(True, np.maximum.accumulate(reach) == np.arange(1, n + 1))

    def pass_forward(self) -> None:
        """``reached``: the lowest cost up to each position, from the last place before it where all meet."""
        v = self.vocabulary
        meeting = np.flatnonzero(self.meeting)
        lengths = np.diff(meeting)
        order = np.argsort(-lengths, kind="stable")
        starts, lengths = meeting[:-1][order], lengths[order]
        self.reached, self.last = np.zeros(len(self.meeting)), np.zeros(len(self.meeting), np.int64)
        # How many parts are at least, or more than, so many characters long.
        counts = np.cumsum(np.bincount(lengths, minlength=1)[::-1])[::-1] if len(lengths) else np.zeros(1, int)
        inner = np.zeros(len(self.meeting))
        for step in range(1, len(counts)):
            at, most = starts[:counts[step]] + step, min(step, v.longest)
            costs = v.costs[self.pieces[at, v.longest - most:]] + inner[at[:, None] - np.arange(most, 0, -1)]
            best = costs.argmin(axis=1)
            self.last[at] = most - best
            self.reached[at] = costs[np.arange(len(at)), best]
            # A part's end is the next one's start, from which costs count anew.
            longer = at[:counts[step + 1]] if step + 1 < len(counts) else at[:0]
            inner[longer] = self.reached[longer]
        self.inner = inner

    def follow_best(self) -> None:
        """``best``: whether the best segmentation cuts at a position; and all ways to leave it."""
        v = self.vocabulary
        self.best = self.meeting.copy()
        at = np.flatnonzero(self.meeting)[1:]
        while len(at):
            at = at - self.last[at]
            at = at[~self.meeting[at]]
            self.best[at] = True
        self.ends = np.flatnonzero(self.best)[1:]
        rows, columns = np.divmod(np.flatnonzero(self.pieces[self.ends] != v.none), v.longest)
        ends, lengths = self.ends[rows], v.longest - columns
        other = lengths != self.last[ends]
        self.left_at, self.left_to = ends[other], (ends - lengths)[other]
        self.detour = self.extra_cost(self.left_at, self.left_to)

    def extra_cost(self, ends: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """What the best segmentation with these pieces costs more than the best without."""
        v = self.vocabulary
        own = v.costs[self.pieces[ends, v.longest - (ends - starts)]]
        # Rounding keeps equally good paths equal, in whatever order their costs were added.
        return np.round(self.inner[starts] + own - self.reached[ends], 6)

    def detours(self, text: int, n: int) -> list[tuple[float, tuple]]:
        """Extra costs of the ``n`` best segmentations of a text, cheapest first, and where each leaves the best way on.

        These places are nested pairs ``(end, start), earlier ones``.
        """
        first = np.searchsorted(self.left_at, self.marks[text], "right")
        paths: list[tuple[float, int, int, tuple]] = [(0.0, int(self.marks[text + 1]), 0, ())]
        found: list[tuple[float, tuple]] = []
        serial = 0
        while paths:
            cost, at, _, places = heapq.heappop(paths)
            found.append((cost, places))
            if len(found) == n:
                break
            ways: list[tuple[float, int, int]] = []
            while not self.best[at]:
                starts = at - self.vocabulary.longest + np.flatnonzero(self.pieces[at] != self.vocabulary.none)
                starts = starts[starts != at - self.last[at]]
                ways.extend(zip(self.extra_cost(np.full(len(starts), at), starts).tolist(), [at] * len(starts), starts.tolist()))
                at = int(at - self.last[at])
            # From here on, the path is the best one.
            some = slice(first, np.searchsorted(self.left_at, at, "right"))
            extra = self.detour[some]
            cheapest = np.argpartition(extra, n - 1)[:n] if len(extra) > n else np.arange(len(extra))
            ways.extend(zip(extra[cheapest].tolist(), self.left_at[some][cheapest].tolist(), self.left_to[some][cheapest].tolist()))
            for more, end, start in ways:
                serial += 1
                heapq.heappush(paths, (cost + more, start, serial, ((end, start), places)))
        return found

    def spell(self, ends: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of pieces, and how many ids each has."""
        v = self.vocabulary
        ids = self.pieces[ends, v.longest - lengths]
        counts = np.where(ids < v.none, 1, ids - v.none) * (ids != v.mark)
        spelled = np.repeat(ids, counts)
        coded = self.characters[ends[(ids > v.none) & (ids < v.mark)] - 1]
        spelled[spelled > v.none] = v.bytes[np.frombuffer(coded.tobytes().decode("utf-32-le").encode(), np.uint8)]
        return spelled, counts

    def best_scores(self) -> np.ndarray:
        """Scores of the best segmentation of each text."""
        at = np.flatnonzero(self.meeting)[1:]
        return -np.bincount(np.searchsorted(self.marks, at, "left") - 1, self.reached[at], len(self.marks) - 1)

    def n_best(self, n: int) -> Iterator[list[Segmentation]]:
        """The ``n`` best segmentations of each text, best first; fewer, if there are no more."""
        best, counts = self.spell(self.ends, self.last[self.ends])
        # How many ids of the best segmentations come before each position at which these cut.
        before = np.append(0, np.cumsum(counts))[np.cumsum(self.best) - 1]
        texts = [self.detours(text, n) for text in range(len(self.marks) - 1)]
        ways = [[self.replaced(places) for _, places in found] for found in texts]
        steps = np.array([step for found in ways for way in found for _, _, path in way for step in path], np.int64).reshape(-1, 2)
        other, counts = self.spell(steps[:, 0], steps[:, 1])
        spelled, step = np.append(0, np.cumsum(counts)), 0
        for text, (found, score) in enumerate(zip(texts, self.best_scores().tolist())):
            result = []
            for (cost, _), way in zip(found, ways[text]):
                parts, at = [], before[self.marks[text]]
                for start, end, path in way:
                    parts += [best[at:before[start]], other[spelled[step]:spelled[step + len(path)]]]
                    at, step = before[end], step + len(path)
                parts.append(best[at:before[self.marks[text + 1]]])
                result.append(Segmentation(score - cost, np.concatenate(parts) if way else parts[0]))
            yield result

    def replaced(self, places: tuple) -> list[tuple[int, int, list[tuple[int, int]]]]:
        """Where a segmentation differs from the best: start, end, and the end and length of each piece between, in order."""
        leave = {}
        while places:
            (end, start), places = places
            leave[end] = start
        found = []
        for end in sorted(leave):
            if self.best[end]:
                at, path = end, []
                while not path or not self.best[at]:
                    to = leave[at] if at in leave else int(at - self.last[at])
                    path.append((at, at - to))
                    at = to
                found.append((at, end, path[::-1]))
        return found


def n_best(vocabulary: Vocabulary, text: str, n: int) -> list[Segmentation]:
    """The ``n`` best segmentations of a text, best first."""
    return next(encode(vocabulary, [text], n))


def encode(vocabulary: Vocabulary, texts: list[str], n: int = 3) -> Iterator[list[Segmentation]]:
    """The ``n`` best segmentations of each text, best first; fewer, if there are no more."""
    groups = np.cumsum([len(text) for text in texts]) // TOGETHER
    for part in np.split(np.arange(len(texts)), np.flatnonzero(np.diff(groups)) + 1) if texts else ():
        yield from Lattice(vocabulary, [texts[i] for i in part]).n_best(n)


def lists(values: list, items: pa.Array) -> pa.ListArray:
    """An array of lists that are as long as ``values`` and share out ``items``."""
    return pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, values)]), pa.int32()), items)


def segment(docs: DataFrame, model: bytes, text: str = "text", n: int = 3) -> DataFrame:
    """Add ``segmentations``, the ``n`` best of each text with their ``ids`` and ``score``, best first."""
    shared = docs.sparkSession.sparkContext.broadcast(Vocabulary(model))

    @F.arrow_udf("array<struct<ids:array<int>,score:double>>")
    def add(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        vocabulary = shared.value
        for column in batches:
            found = list(encode(vocabulary, [value or "" for value in column.to_pylist()], n))
            each = [s for some in found for s in some]
            ids = lists([s.ids for s in each], pa.array(np.concatenate([np.zeros(0, np.int32), *[s.ids for s in each]])))
            yield lists(found, pa.StructArray.from_arrays([ids, pa.array([s.score for s in each], pa.float64())], ["ids", "score"]))

    own = [c for c in docs.columns if c != "segmentations"]
    return docs.select(*own, add(F.col(text)).alias("segmentations"))


def decode(segmented: DataFrame, model: bytes, segmentations: str = "segmentations") -> DataFrame:
    """Add ``decoded``, the text that the ids of each segmentation stand for."""
    from sentencepiece import SentencePieceProcessor

    shared = segmented.sparkSession.sparkContext.broadcast(spellings(SentencePieceProcessor(model_proto=model)))

    @F.arrow_udf("array<string>")
    def texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in batches:
            rows, each = column.offsets.to_numpy(), column.values
            ids, ends = each.values.to_numpy(), each.offsets.to_numpy()[rows[0]:rows[-1] + 1]
            # One at a time: as Python numbers, the ids of a whole batch would take ten times their size.
            decoded = pa.array((spelled_text(shared.value, ids[a:b].tolist()) for a, b in zip(ends[:-1], ends[1:])), pa.string())
            yield pa.ListArray.from_arrays(pa.array(rows - rows[0]), decoded, mask=column.is_null())

    own = [c for c in segmented.columns if c != "decoded"]
    return segmented.select(*own, texts(F.col(f"{segmentations}.ids")).alias("decoded"))


def segmentation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment every document with the model in the folder that TOKENIZER_DIR names.

    ``ids_hash`` stands for the ids of the best segmentation and ``all_ids_hash``
    for those of all; ``restored`` tells whether all of them decode to the text.
    """
    bound_batches(spark)
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    best = F.col("segmentations")[0]["ids"]
    return decode(segment(read_documents(spark, data_dir, "doc_id", "text"), model), model).select(
        "doc_id", F.size(best).cast("long").alias("n_pieces"), F.xxhash64(best).alias("ids_hash"),
        F.xxhash64("segmentations.ids").alias("all_ids_hash"), F.col("segmentations.score").alias("scores"),
        F.forall("decoded", lambda text: text == F.coalesce("text", F.lit(""))).alias("restored"))
