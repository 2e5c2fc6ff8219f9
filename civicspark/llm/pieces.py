"""Subword pieces of texts, sampled reproducibly from all ways to cut a text, and decoded without loss.

A SentencePiece vocabulary allows many cuts of the same word. Training on varied cuts makes a model
sturdier, so each text is cut at random: forward sums over the lattice of pieces give the total
weight of all cuts up to every position, and walking back from the end picks pieces by their exact
share. The random numbers depend only on the row's key and the place in the text, so a repeated run
gives the same pieces on any cluster.

No piece continues past a space or a line end, so the lattice is built once for each distinct word of
a batch and walked for all its occurrences together. Characters that the vocabulary lacks become
UTF-8 byte pieces, and so does a literal U+2581, the sign that stands for a space inside pieces:
decoding always returns the original text.

Edge cases: a null text has null pieces; an empty text has the single piece for its leading space.
Rows with equal keys and texts get equal pieces.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, functions as F

SPACE = "▁"
CHUNK = re.compile(r" *[^ \n]+| +|\n")
#: Characters cut in one go; bounds the memory of the distinct words' lattices.
BATCH_CHARS = 300_000


class PieceModel:
    """Pieces with their log weights, as a trie over character numbers.

    ``pieces`` lists (id, text, log weight); ``byte_ids`` the ids of the 256 byte pieces.
    """

    def __init__(self, pieces: list[tuple[int, str, float]], byte_ids: list[int], unknown: float = -16.0):
        self.byte_ids = np.array(byte_ids, np.int64)
        self.unknown = unknown
        self.size = max([i for i, _, _ in pieces] + byte_ids) + 1
        self.bytes = [b""] * self.size
        for byte, i in enumerate(byte_ids):
            self.bytes[i] = bytes([byte])
        alphabet = sorted({c for _, text, _ in pieces for c in text})
        self.letters = np.zeros(0x110000, np.int64)
        self.letters[[ord(c) for c in alphabet]] = np.arange(1, len(alphabet) + 1)
        self.width = len(alphabet) + 1
        nodes: dict[tuple[int, str], int] = {}
        ends: dict[int, tuple[int, float]] = {}
        for i, text, weight in pieces:
            self.bytes[i] = text.encode()
            node = 0
            for c in text:
                node = nodes.setdefault((node, c), len(nodes) + 1)
            ends[node] = (i, weight)
        steps = sorted((node * self.width + int(self.letters[ord(c)]), child) for (node, c), child in nodes.items())
        number = np.int32 if (len(nodes) + 1) * self.width < 1 << 31 else np.int64
        self.letters = self.letters.astype(number)
        self.keys = np.array([k for k, _ in steps] + [np.iinfo(number).max], number)
        self.children = np.array([c for _, c in steps] + [0], number)
        #: Node after one character, by the character's number; 0 where no piece begins with it.
        self.opening = np.zeros(self.width, number)
        self.opening[[k for k, _ in steps if k < self.width]] = [c for k, c in steps if k < self.width]
        self.piece_at = np.full(len(nodes) + 1, -1, np.int32)
        self.weight_at = np.zeros(len(nodes) + 1)
        for node, (i, weight) in ends.items():
            self.piece_at[node], self.weight_at[node] = i, weight

    @classmethod
    def load(cls, path: str, sharpness: float = 1.0) -> PieceModel:
        """Read a SentencePiece model file.

        A byte-pair model stores merge ranks instead of log probabilities; a piece of rank r then
        weighs 1 / (r + 1), as word frequencies do. ``sharpness`` above 1 favours likely pieces.
        """
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        count = model.get_piece_size()
        byte_ids = [i for i in range(count) if model.is_byte(i)]
        if len(byte_ids) != 256:
            raise ValueError(f"{path} has no byte pieces, so it cannot decode every text")
        plain = [i for i in range(count) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
        scores = np.array([model.get_score(i) for i in plain])
        if (scores == np.round(scores)).all():
            rank = np.empty(len(plain))
            rank[np.argsort(-scores, kind="stable")] = np.arange(len(plain))
            scores = -np.log(rank + 1)
        texts = [model.id_to_piece(i).replace(SPACE, " ") for i in plain]
        kept = [(i, t, float(s) * sharpness) for i, t, s in zip(plain, texts, scores) if CHUNK.fullmatch(t)]
        return cls(kept, byte_ids)

    def lattice(self, chunks: list[str]) -> Lattice:
        return Lattice(self, chunks)

    def sample(self, texts: list[str], seeds: np.ndarray) -> list[np.ndarray]:
        """Piece ids of each text, drawn with the text's own seed."""
        numbers: dict[str, int] = {}
        lengths, ids = [], []
        for text in texts:
            own = CHUNK.findall(" " + text)
            lengths.append(len(own))
            ids += [numbers.setdefault(c, len(numbers)) for c in own]
        each = np.array(ids, np.int32)
        del ids
        firsts = np.concatenate([[0], np.cumsum(lengths)])
        places = np.arange(len(each)) - np.repeat(firsts[:-1], lengths)
        keys = np.repeat(seeds.astype(np.int64).view(np.uint64), lengths) + places.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        pieces, counts = self.lattice(list(numbers)).walk(each, keys)
        bounds = np.concatenate([[0], np.cumsum(counts)])[firsts]
        return [self.spelled(pieces[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]

    def spelled(self, pieces: np.ndarray) -> np.ndarray:
        """Piece ids with every stand-in for a missing character replaced by its byte pieces."""
        missing = np.flatnonzero(pieces >= self.size)
        if not len(missing):
            return pieces
        codes, which = np.unique(pieces[missing], return_inverse=True)
        spelt = [chr(c - self.size).encode("utf-8", "surrogatepass") for c in codes]
        repeats = np.ones(len(pieces), np.int64)
        repeats[missing] = np.array([len(s) for s in spelt])[which]
        out = np.repeat(pieces, repeats)
        starts = (np.cumsum(repeats) - repeats)[missing]
        for k in range(4):
            longer = np.array([len(s) > k for s in spelt])[which]
            out[starts[longer] + k] = self.byte_ids[np.array([s[k] if len(s) > k else 0 for s in spelt])[which[longer]]]
        return out

    def decode(self, ids: np.ndarray | list[int]) -> str:
        """The text that the pieces came from."""
        return b"".join([self.bytes[i] for i in np.asarray(ids).tolist()]).decode("utf-8", "surrogatepass")[1:]


class Lattice:
    """All pieces that fit into each of a batch's distinct chunks, with their shares in the backward walk.

    Positions of all chunks are numbered on one line: a chunk of n characters has n + 1 positions.
    """

    def __init__(self, model: PieceModel, chunks: list[str]):
        sizes = np.fromiter(map(len, chunks), np.int32, len(chunks))
        self.first = (np.cumsum(sizes + 1) - sizes - 1).astype(np.int32)
        self.last = self.first + sizes
        codes = np.frombuffer("\0".join([*chunks, ""]).encode("utf-32-le", "surrogatepass"), "<i4")
        letters = model.letters[codes]
        letters[self.last] = 0
        node = model.opening[letters]
        start = np.flatnonzero(node).astype(np.int32)
        node = node[start]
        single = np.zeros(len(codes), bool)
        single[self.last] = True
        single[start] = model.piece_at[node] >= 0
        bare = np.flatnonzero(~single).astype(np.int32)
        edges = [(bare, 1, model.size + codes[bare], np.full(len(bare), model.unknown))]
        depth = 1
        while len(start):
            piece = model.piece_at[node]
            whole = piece >= 0
            edges.append((start[whole], depth, piece[whole], model.weight_at[node[whole]]))
            letter = letters[start + depth]
            going = letter > 0
            start, key = start[going], node[going] * model.width + letter[going]
            at = np.searchsorted(model.keys, key)
            going = model.keys[at] == key
            start, node = start[going], model.children[at[going]]
            depth += 1
        start = np.concatenate([e[0] for e in edges])
        end = np.concatenate([e[0] + e[1] for e in edges])
        order = np.argsort(end * np.int64(depth + 1) + (end - start))
        self.start, end = start[order], end[order]
        self.piece = np.concatenate([e[2] for e in edges])[order]
        weight = np.concatenate([e[3] for e in edges])[order]
        total = self._forward(self.start, end, weight, len(codes), sizes)
        share = np.exp(total[self.start] + weight - total[end])
        opens = np.flatnonzero(np.diff(end, prepend=-1))
        self.group = np.zeros(len(codes), np.int32)
        self.group[end[opens]] = np.arange(len(opens))
        self.opens = np.append(opens, len(end))
        #: Share of an edge and those before it at its end. Every position is added up by itself, so that a word's
        #: cuts don't depend on the rest of the batch.
        self.reach = share
        sizes = np.diff(self.opens)
        for step in range(1, sizes.max() if len(sizes) else 0):
            more = self.opens[:-1][sizes > step] + step
            self.reach[more] += self.reach[more - 1]

    def _forward(self, start: np.ndarray, end: np.ndarray, weight: np.ndarray, positions: int, sizes: np.ndarray) -> np.ndarray:
        """Log weight of all cuts up to each position, one character further at a time in all chunks."""
        total = np.zeros(positions)
        place = end - np.repeat(self.first, sizes + 1)[end]
        order = np.argsort(place.astype(np.int16) if len(sizes) and sizes.max() < 1 << 15 else place, kind="stable")
        cuts = np.searchsorted(place[order], np.arange(1, (sizes.max() if len(sizes) else 0) + 2))
        for low, high in zip(cuts[:-1], cuts[1:]):
            now = order[low:high]
            reached = end[now]
            opens = np.flatnonzero(np.diff(reached, prepend=-1))
            total[reached[opens]] = np.logaddexp.reduceat(total[start[now]] + weight[now], opens)
        return total

    def walk(self, chunks: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pieces of all occurrences in order, and how many each has; ``keys`` seed the occurrences."""
        live = np.argsort(chunks)
        at, origin, seed = self.last[chunks[live]], self.first[chunks[live]], keys[live]
        taken, counts, step = [], np.zeros(len(chunks), np.int32), 0
        while len(live):
            group = self.group[at]
            edge, last = self.opens[group], self.opens[group + 1] - 1
            drawn = uniform(seed, step) * self.reach[last]
            beyond = np.flatnonzero((self.reach[edge] <= drawn) & (edge < last))
            while len(beyond):
                edge[beyond] += 1
                beyond = beyond[(self.reach[edge[beyond]] <= drawn[beyond]) & (edge[beyond] < last[beyond])]
            taken.append((live, self.piece[edge]))
            counts[live] += 1
            at, step = self.start[edge], step + 1
            more = at > origin
            live, at, origin, seed = live[more], at[more], origin[more], seed[more]
        ends = np.cumsum(counts)
        out = np.empty(int(ends[-1]) if len(ends) else 0, np.int32)
        for back, (rows, pieces) in enumerate(taken):
            out[ends[rows] - 1 - back] = pieces
        return out, counts


def uniform(seeds: np.ndarray, step: int) -> np.ndarray:
    """Numbers from 0 to 1 that depend on seed and step only."""
    x = seeds + np.uint64((step + 1) * 0xD1B54A32D192ED03 & 0xFFFFFFFFFFFFFFFF)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return ((x ^ (x >> np.uint64(31))) >> np.uint64(11)) / float(1 << 53)


def default_model() -> str:
    """Path of the 32,000-piece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def sampled_pieces(path: str, text: str | Column = "text", row_id: str | Column = "doc_id", sharpness: float = 1.0) -> Column:
    """Struct ``pieces, restored`` of a text column; ``restored`` tells whether decoding gives the text back.

    ``path`` names the SentencePiece model file, which every executor must be able to read.
    """
    @F.pandas_udf("pieces array<int>, restored boolean")
    def cut(parts: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        model = PieceModel.load(path, sharpness)
        for texts, seeds in parts:
            held = [t if isinstance(t, str) else None for t in texts]
            sizes = np.cumsum([len(t or "") + 1 for t in held])
            start = 0
            while start < len(held):
                pieces, restored = [], []
                stop = max(start + 1, int(np.searchsorted(sizes, (sizes[start - 1] if start else 0) + BATCH_CHARS)))
                part = held[start:stop]
                for t, own in zip(part, model.sample([t or "" for t in part], seeds.to_numpy()[start:stop])):
                    pieces.append(None if t is None else own)
                    restored.append(None if t is None else model.decode(own) == t)
                start = stop
                # sent on at once, as the pieces of a whole batch take more memory than its texts
                yield pd.DataFrame({"pieces": pd.Series(pieces, dtype=object), "restored": pd.Series(restored, dtype=object)})

    return cut(F.col(text) if isinstance(text, str) else text, F.xxhash64(row_id))
