"""Sample distinct SentencePiece segmentations of texts, without replacement.

The pieces of a vocabulary span a lattice over a text. A piece weighs
``1 / (rank + 1)`` to the power ``sharpness`` (its rank in the vocabulary), and
a segmentation is as likely as the product of its pieces' weights. Adding
Gumbel noise to the log-probabilities of all segmentations and taking the k
largest would draw k distinct ones with the right chances. That search runs
best first, without listing segmentations (A* sampling): a drawn path leaves,
at every piece, the region of all segmentations that part from it there. Each
region gets the largest noisy value in it, bounded by that of the path; the
highest one is entered next. The best value left at the end is the threshold
from which the chance of each sample to be included follows.

No piece reaches across the start of a word, so words are cut apart, and one
lattice holds the distinct words of a block of texts. How likely a piece is depends
only on what is left of its word, so each distinct word ending is weighed once.
All words walk through the lattice at the same time. Random numbers are hashes of the
row's key and the place in the text, so a row gets the same samples wherever it
is processed; equal texts under different keys get different ones.

A null or empty text has one segmentation, the empty one. A text with fewer
than k segmentations gives all of them. Characters that the vocabulary lacks
are spelled in bytes. An empty table gives no rows.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from recordaudit.llm.tokens import tokenizer_file
from recordaudit.sources.tables import read_table

SAMPLES = 2
SHARPNESS = 1.0
BLOCK_CHARS = 1 << 20
SPACE = "▁"
#: Gumbel noise from ``uniform`` stays below 53 times the logarithm of 2.
MOST_NOISE = 37.0
SAMPLE_SCHEMA = "doc_id long, sample int, log_probability double, log_inclusion double, ids binary"


def mixed(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit numbers."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def uniform(keys: np.ndarray, salt: int) -> np.ndarray:
    """Numbers strictly between 0 and 1 that depend on the keys and a salt."""
    return ((mixed(keys + np.uint64(salt * 0x9E3779B97F4A7C15 % (1 << 64))) >> np.uint64(12)) + 0.5) / (1 << 52)


def n_bytes(codes: np.ndarray) -> np.ndarray:
    """Lengths of characters in UTF-8."""
    return 1 + (codes > 0x7F) + (codes > 0x7FF) + (codes > 0xFFFF)


class Pieces:
    """The vocabulary as a trie: from a state and a character to the next state, and the piece that ends there."""

    def __init__(self, path: str, sharpness: float):
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.size, self.first_byte = model.get_piece_size(), model.piece_to_id("<0x00>")
        states, piece_at = {}, {}
        for piece in range(self.size):
            apart = model.get_score(piece) < -self.size and len(model.id_to_piece(piece)) > 1  # runs of spaces
            if model.is_byte(piece) or model.is_control(piece) or model.is_unknown(piece) or apart:
                continue
            state = 0
            for char in model.id_to_piece(piece):
                state = states.setdefault((state << 21) + ord(char), len(states) + 1)
            piece_at[state] = piece
        self.piece_at = np.full(len(states) + 1, -1)
        self.piece_at[list(piece_at)] = list(piece_at.values())
        self._hash(np.array([*states], np.int64), np.array([*states.values()]))
        rank = np.array([min(self.size, max(0.0, -model.get_score(p))) for p in range(self.size)])
        self.weight = -sharpness * np.log(rank + 1)
        self.byte_weight = -sharpness * np.log(self.size + 1)

    def _hash(self, keys: np.ndarray, states: np.ndarray) -> None:
        """Put each key in the first free slot from its own on, and its state beside it."""
        bits = len(keys).bit_length() + 2
        self.shift = np.uint64(64 - bits)
        self.keys, self.states = np.full((1 << bits) + len(keys), -1), np.zeros((1 << bits) + len(keys), np.int64)
        left, slot = keys, self._slot(keys)
        while len(left):
            free = self.keys[slot] < 0
            self.keys[slot[free]] = left[free]
            lost = self.keys[slot] != left
            left, slot = left[lost], slot[lost] + 1
        self.states[self._find(keys)] = states

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> self.shift).view(np.int64)

    def _find(self, keys: np.ndarray) -> np.ndarray:
        """Slots of the keys, or free ones for keys that are not there."""
        slot = self._slot(keys)
        found = self.keys[slot]
        others = np.flatnonzero((found != keys) & (found >= 0))
        while len(others):
            slot[others] += 1
            found = self.keys[slot[others]]
            others = others[(found != keys[others]) & (found >= 0)]
        return slot

    def follow(self, states: np.ndarray, chars: np.ndarray) -> np.ndarray:
        """The states that characters lead to, 0 where no piece goes on like that."""
        return self.states[self._find((states << 21) + chars)]


@functools.cache
def pieces(path: str, sharpness: float) -> Pieces:
    return Pieces(path, sharpness)


class Lattice:
    """The weighed lattices of some words. An edge is a piece from one node to another.

    A node stands for what is left of a word, so words that end alike share nodes. Those with
    most characters left come first, and behind the others is the one where all words end.
    """

    def __init__(self, words: list[str], vocabulary: Pieces):
        self.vocabulary = vocabulary
        chars = np.frombuffer("".join(words).encode("utf-32-le"), "<u4").astype(np.int64)
        sizes = np.array([len(w) for w in words], np.int64)
        past = np.cumsum(sizes)
        # Sorted by their reversals, words that end alike are neighbours.
        word = pc.sort_indices(pc.utf8_reverse(pa.array(words, pa.string()))).to_numpy().astype(np.int64)
        number, places, level, node = np.empty(len(chars), np.int64), [], [0], np.zeros(len(word), np.int64)
        while len(longer := np.flatnonzero(sizes[word] >= len(level))):
            word, node = word[longer], node[longer]
            place = past[word] - len(level)
            char = chars[place]
            new = np.append(True, (char[1:] != char[:-1]) | (node[1:] != node[:-1]))
            node = level[-1] + np.cumsum(new)
            number[place] = node
            places.append(place[new])
            level.append(int(node[-1]))
        self.end = level[-1]
        number, place = self.end - number, np.concatenate([*places, past[:0]])[::-1]
        left = np.repeat(np.arange(1, len(level)), np.diff(level))[::-1]
        self.starts = number[past - sizes]

        at, state, length, found = np.arange(self.end), np.zeros(self.end, np.int64), 0, []
        n_edges = np.zeros(self.end, np.int64)

        def add(source: np.ndarray, ids: np.ndarray) -> None:
            target = np.where(left[source] == length, self.end, number[np.minimum(place[source] + length, len(chars) - 1)])
            found.append((source, n_edges[source], target, ids))
            n_edges[source] += 1

        while len(at):
            state = vocabulary.follow(state, chars[place[at] + length])
            ids = vocabulary.piece_at[state]
            length += 1
            if length == 1:  # a character that is no piece is spelled in bytes
                ids = np.where(ids < 0, vocabulary.size + chars[place], ids)
            ends = np.flatnonzero(ids >= 0)
            add(at[ends], ids[ends])
            inside = np.flatnonzero((state > 0) & (left[at] > length))
            at, state = at[inside], state[inside]
        # Edges found in order of length go straight to their place among those of their character.
        self.first_edge = np.append(0, np.cumsum(n_edges))
        self.source = np.repeat(np.arange(self.end), n_edges)
        self.target, self.piece = np.empty_like(self.source), np.empty_like(self.source)
        for source, nth, target, ids in found:
            edge = self.first_edge[source] + nth
            self.target[edge], self.piece[edge] = target, ids
        weight = vocabulary.weight[np.minimum(self.piece, vocabulary.size - 1)]
        spelled = np.flatnonzero(self.piece >= vocabulary.size)
        weight[spelled] = n_bytes(self.piece[spelled] - vocabulary.size) * vocabulary.byte_weight

        # From the end of the words backwards: the summed weight of all ways to go on.
        onward, self.log_chance = np.zeros(self.end + 1), np.empty(len(weight))
        for a, b in ((self.end - later, self.end - sooner) for sooner, later in pairwise(level)):
            edges = slice(self.first_edge[a], self.first_edge[b])
            value = weight[edges] + onward[self.target[edges]]
            onward[a:b] = np.logaddexp.reduceat(value, self.first_edge[a:b] - self.first_edge[a])
            self.log_chance[edges] = value - np.repeat(onward[a:b], n_edges[a:b])
        # The summed chances of the pieces at a node, up to each of them.
        total = np.append(0, np.cumsum(np.exp(self.log_chance)))
        self.upto = total[1:] - np.repeat(total[self.first_edge[:-1]], n_edges)
        self.upto[self.first_edge[1:] - 1] = np.inf  # the last piece takes what rounding leaves

    def walk(self, at: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Draw a path from each ``at`` to the end of its word: (edges of all paths in order, where each path begins)."""
        at, going, steps, n_edges = at.copy(), np.flatnonzero(at < self.end), [], np.zeros(len(at), np.int64)
        while len(going):
            edge, drawn = self.first_edge[at[going]], uniform(keys[going], len(steps))
            ahead = np.flatnonzero(self.upto[edge] <= drawn)
            while len(ahead):
                edge[ahead] += 1  # few pieces begin at a character, so trying them in turn beats a search
                ahead = ahead[self.upto[edge[ahead]] <= drawn[ahead]]
            steps.append((going, edge))
            at[going] = target = self.target[edge]
            n_edges[going] += 1
            going = going[target < self.end]
        begins = np.append(0, np.cumsum(n_edges))
        edges = np.empty(begins[-1], np.int64)
        for n, (walks, edge) in enumerate(steps):
            edges[begins[walks] + n] = edge
        return edges, begins

    def ids(self, edges: np.ndarray) -> np.ndarray:
        """Piece ids of a path."""
        out = self.piece[edges]
        spelled = out >= self.vocabulary.size
        if not spelled.any():
            return out
        codes = out[spelled] - self.vocabulary.size
        size = np.ones(len(out), np.int64)
        size[spelled] = n_bytes(codes)
        text = codes.astype("<u4").tobytes().decode("utf-32-le", "surrogatepass").encode("utf-8", "surrogatepass")
        out = np.repeat(out, size)
        out[np.repeat(spelled, size)] = np.frombuffer(text, np.uint8).astype(np.int64) + self.vocabulary.first_byte
        return out


class Search:
    """The best-first search for one text: drawn paths, and the noisy value of the region beside each of their pieces."""

    def __init__(self, key: np.uint64, k: int):
        self.key, self.k = key, k
        self.paths, self.values, self.barred = [], [], {}

    def add(self, lattice: Lattice, edges: np.ndarray, value: float, kept: int) -> None:
        """Keep a drawn path whose first ``kept`` pieces belong to an earlier one, and open the regions beside the rest.

        Noise lifts a region by less than ``MOST_NOISE`` above its log-probability, which falls along the path. So
        once ``k`` regions lie higher than that, those further on can never be among the ``k`` highest.
        """
        log_chance = lattice.log_chance[edges]
        upto = np.cumsum(log_chance)
        size = int(np.searchsorted(-upto, MOST_NOISE + 10)) + 1
        values = self.regions(log_chance[:size], upto[:size], value, kept)
        if size < len(edges) and (size < self.k or np.partition(values, -self.k)[-self.k] <= upto[size - 1] + MOST_NOISE):
            values = self.regions(log_chance, upto, value, kept)
        self.paths.append((edges, value, float(log_chance.sum())))
        self.values.append(values)

    def regions(self, log_chance: np.ndarray, upto: np.ndarray, value: float, kept: int) -> np.ndarray:
        """Noisy values of the regions beside the first pieces of a path."""
        noise = uniform(self.key + np.arange(len(log_chance), dtype=np.uint64), 1000 + len(self.paths))
        with np.errstate(divide="ignore", over="ignore"):
            rest = upto - log_chance + np.log(-np.expm1(np.minimum(log_chance, 0)))
            values = -np.logaddexp(-value, np.log(-np.log(noise)) - rest)
        values[np.exp(log_chance) > 1 - 1e-12] = -np.inf
        values[:kept] = -np.inf
        return values

    def best(self) -> tuple[float, int, int]:
        """The highest open region: (value, path, piece)."""
        return max(((float(v.max()), p, int(v.argmax())) for p, v in enumerate(self.values) if len(v)), default=(-np.inf, 0, 0))

    def enter(self, lattice: Lattice, path: int, piece: int) -> int:
        """Choose another edge where a region parts from its path, and leave what remains there as a smaller region."""
        edges = self.paths[path][0]
        barred = self.barred.setdefault((path, piece), {int(edges[piece])})
        value, node = float(self.values[path][piece]), lattice.source[edges[piece]]
        choice = [e for e in range(lattice.first_edge[node], lattice.first_edge[node + 1]) if e not in barred]
        chance = np.cumsum(np.exp(lattice.log_chance[choice]))
        draw = uniform(np.array([self.key], np.uint64), 5000 + 64 * len(self.paths))[0]
        edge = choice[min(int(np.searchsorted(chance, draw * chance[-1], "right")), len(choice) - 1)]
        barred.add(edge)
        left = np.exp(lattice.log_chance[[e for e in choice if e != edge]]).sum()
        noise = uniform(np.array([self.key], np.uint64), 5001 + 64 * len(self.paths))[0]
        mass = lattice.log_chance[edges[:piece]].sum() + np.log(left) if left > 1e-300 else -np.inf
        self.values[path][piece] = -np.logaddexp(-value, np.log(-np.log(noise)) - mass)
        return edge


def sample_block(keys: list[int], texts: list[str | None], vocabulary: Pieces, k: int) -> list[list[tuple]]:
    """Per text: up to ``k`` samples (log-probability, log inclusion probability, piece ids)."""
    split = pc.split_pattern(pa.array([t or None for t in texts], pa.string()), " ")
    words = split.flatten().dictionary_encode()
    lattice = Lattice([SPACE + w for w in words.dictionary.to_numpy(zero_copy_only=False).tolist()], vocabulary)
    starts = lattice.starts[words.indices.to_numpy()]
    last = np.cumsum(split.value_lengths().fill_null(0).to_numpy())
    first = np.append(0, last[:-1])
    seeds = mixed(np.array([key % (1 << 64) for key in keys], np.uint64) + np.uint64(1))
    searches = [Search(seed, k) for seed in seeds]
    none = np.empty(0, np.int64)
    # (text, noisy value, pieces kept from an earlier path, first word to draw, where it begins)
    todo = [(n, value, none, 0, None) for n, value in enumerate(-np.log(-np.log(uniform(seeds, 77))))]
    for draw in range(k):
        if not todo:
            break
        text, skipped = (np.array([t[i] for t in todo]) for i in (0, 3))
        sizes = last[text] - first[text] - skipped
        bounds = np.append(0, np.cumsum(sizes))
        word = np.arange(bounds[-1]) + np.repeat(skipped - bounds[:-1], sizes)
        at = starts[word + np.repeat(first[text], sizes)]
        if draw:
            at[bounds[:-1]] = [t[4] for t in todo]
        edges, begins = lattice.walk(at, mixed(np.repeat(seeds[text], sizes) + word.astype(np.uint64) + np.uint64(draw << 40)))
        cuts = begins[bounds].tolist()
        entered = []
        for (n, value, kept, _, _), (a, b) in zip(todo, pairwise(cuts), strict=True):
            s = searches[n]
            s.add(lattice, np.concatenate((kept, edges[a:b])) if len(kept) else edges[a:b], value, len(kept))
            if draw + 1 < k:
                value, p, piece = s.best()
                if value > -np.inf:
                    edge = s.enter(lattice, p, piece)
                    old = s.paths[p][0][:piece]
                    ended = np.count_nonzero(lattice.target[old] == lattice.end)
                    entered.append((n, value, np.append(old, edge), ended, lattice.target[edge]))
        todo = entered
    out = []
    for s in searches:
        limit = s.best()[0]
        with np.errstate(over="ignore", divide="ignore"):
            inclusion = lambda p, limit=limit: 0.0 if limit == -np.inf else p - limit if p - limit < -30 else float(np.log(-np.expm1(-np.exp(p - limit))))
            out.append([(p, inclusion(p), lattice.ids(edges)) for edges, _, p in s.paths])
    return out


def sample_segmentations(
    docs: DataFrame, model: str, k: int = SAMPLES, sharpness: float = SHARPNESS, id_col: str = "doc_id", text_col: str = "text",
    decode: bool = False,
) -> DataFrame:
    """Up to ``k`` distinct segmentations per row: doc_id, sample (from 1, in order of noisy value), log_probability,
    log_inclusion (log of the chance to be among the samples) and ids (unsigned 32-bit, little-endian).

    With ``decode``, also the text that the ids spell (``decoded``), worked out where they are drawn.
    """
    schema = SAMPLE_SCHEMA + (", decoded string" if decode else "")

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = pieces(model, sharpness)
        for batch in batches:
            keys, texts, size = [], [], 0
            for n, (key, text) in enumerate(zip(batch.column(0), batch.column(1), strict=True), 1):
                keys.append(key.as_py())
                texts.append(text.as_py())
                size += len(texts[-1] or "")
                if size >= BLOCK_CHARS or n == len(batch):
                    found = [
                        (key, i, p, included, packed := ids.astype("<u4").tobytes(), *([spelled(packed, model)] if decode else []))
                        for key, samples in zip(keys, sample_block(keys, texts, vocabulary, k), strict=True)
                        for i, (p, included, ids) in enumerate(samples, 1)
                    ]
                    types = (pa.int64(), pa.int32(), pa.float64(), pa.float64(), pa.binary(), *([pa.string()] if decode else []))
                    names = [c.split()[0] for c in schema.split(", ")]
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found, strict=True), types, strict=True)], names)
                    keys, texts, size = [], [], 0

    return docs.select(F.col(id_col).cast("long"), text_col).mapInArrow(rows, schema)


@functools.cache
def spellings(model: str) -> pa.Array:
    """The bytes that each piece id stands for."""
    p = sentencepiece.SentencePieceProcessor(model_file=model)

    def spelling(n: int) -> bytes:
        if p.is_control(n):
            return b""
        piece = p.id_to_piece(n)
        return bytes([int(piece[1:-1], 16)]) if p.is_byte(n) else piece.replace(SPACE, " ").encode()

    return pa.array([spelling(n) for n in range(len(p))], pa.binary())


def spelled(packed: bytes | None, model: str) -> str | None:
    """The text that packed piece ids spell, without the space that opens its first word."""
    if packed is None:
        return None
    parts = spellings(model).take(pa.array(np.frombuffer(packed, "<u4")))
    return bytes(parts.buffers()[2] or b"").decode(errors="replace").removeprefix(" ")


def decoded(ids: Column, model: str) -> Column:
    """The texts of a column of packed piece ids, as ``spelled`` gives them."""

    @F.arrow_udf(T.StringType())
    def decode(packed: pa.Array) -> pa.Array:
        return pa.array([spelled(p.as_py(), model) for p in packed], pa.string())

    return decode(ids)


def segmentation_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two sampled segmentations of every document: their ids and chances, and a SHA-256 of the text that the ids decode to."""
    model = tokenizer_file("piece_bpe_32k.model")
    found = sample_segmentations(read_table(spark, tables_dir, "documents"), model, decode=True)
    n = (F.octet_length("ids") / 4).cast("long")
    return found.select(
        "doc_id", "sample", n.alias("n_pieces"), "log_probability", "log_inclusion",
        "ids", F.crc32("ids").alias("ids_crc32"), F.sha2("decoded", 256).alias("decoded_sha256"),
    )
