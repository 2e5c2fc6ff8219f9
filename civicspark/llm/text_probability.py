"""How likely every text is: under a self-attention model of subwords, and by plain word frequencies.

Words are runs without white space, with A to Z in lower case; every text ends with an end sign. The words
of all learning texts are counted first. From the counts come the plain scores, and the frequencies of
subwords from which the attention model starts; it then learns from every learning text, in rounds of
parallel tasks whose weights are averaged.

One more pass over the texts does the rest. At most ``FREQUENT`` words can each make up more than their part
of all tokens; every task holds their counts. The other words of a text are sent to the counts by a join,
whose keys are therefore never common ones, and are added up per text.

Edge cases: a null text is an empty one, which still has its end sign. Repeated rows are scored one by
one. Rows without an id are scored but never learnt from. An empty table gives an empty result, and
without any learning text all words count as unseen. Other columns of the documents play no part.
"""

from __future__ import annotations

import base64
import os
from collections import Counter
from collections.abc import Iterator
from copy import deepcopy
from functools import partial
from itertools import chain
from math import ceil, log10

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, functions as F

from civicspark.llm.language_model import STRIDE, AttentionModel
from civicspark.session import checkpoint_root

#: Split pattern that belongs to the rank files of byte-pair vocabularies.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Most words that tasks hold in memory, and counted words that a task holds before it sends them on.
FREQUENT, HELD_WORDS = 200_000, 400_000
#: Longest part of a word that is cut into subwords at once, and bytes of text that are scored at once.
PART, BATCH_BYTES = 256, 2_000_000
#: Texts that a round of learning ends at, as a multiple of those before it; windows in a step; weights that travel together.
GROWTH, BATCH, PIECE = 4, 128, 4096
#: Rates of learning in the first round and in later ones.
FIRST_RATE, LATER_RATE = 0.01, 0.004
#: Stands for the end sign among the words; no word is empty.
END = ""


def words(text: str | None) -> list[bytes]:
    """Words of a text as UTF-8, with A to Z in lower case."""
    return text.encode("utf-8", "surrogatepass").lower().split() if isinstance(text, str) else []


def shown(word: bytes) -> str:
    return word.decode("utf-8", "replace")


def listed(counts: Counter[bytes]) -> pd.DataFrame:
    """Words and their counts as columns ``word, n``."""
    return pd.DataFrame({"word": pd.Series(list(map(shown, counts)), dtype=object), "n": list(counts.values())})


class Subwords:
    """Cuts words into subword ids; ``path`` names a rank file. No subword reaches past a space."""

    def __init__(self, path: str):
        import tiktoken

        with open(path, "rb") as lines:
            ranks = {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, lines)}
        self.coder = tiktoken.Encoding("subwords", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.end = max(ranks.values()) + 1

    def cut(self, text: list[bytes]) -> list[int]:
        """Ids of a text's words; words longer than ``PART`` are cut part by part, as merging takes long in them."""
        if not text:
            return []
        if max(map(len, text)) <= PART:
            return self.coder.encode_ordinary(" " + shown(b" ".join(text)))
        parts = (" " + shown(word) for word in text)
        return list(chain.from_iterable(self.coder.encode_ordinary(w[i : i + PART]) for w in parts for i in range(0, len(w), PART)))

    def sequences(self, texts: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts end to end, and where each text starts."""
        cut = [self.cut(text) for text in texts]
        starts = np.cumsum([0, *map(len, cut)])
        return np.fromiter(chain.from_iterable(cut), np.int64, starts[-1]), starts


def word_counts(texts: DataFrame) -> DataFrame:
    """``word, n`` over all texts; the empty word counts the texts."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: Counter[bytes] = Counter()
        for batch in batches:
            held[b""] += len(batch)
            for text in batch["text"]:
                held.update(words(text))
                if len(held) > HELD_WORDS:
                    yield listed(held)
                    held.clear()
        yield listed(held)

    return texts.mapInPandas(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def subword_counts(counts: DataFrame, ranks: str, size: int) -> np.ndarray:
    """Frequency of every subword in the counted texts, with the end sign last."""
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        coder, total = Subwords(ranks), np.zeros(size, np.int64)
        for batch in batches:
            own = [coder.cut([w.encode()]) if w else [coder.end] for w in batch["word"]]
            total += np.bincount(list(chain.from_iterable(own)), np.repeat(batch["n"].to_numpy(), list(map(len, own))), size).astype(np.int64)
        held = np.flatnonzero(total)
        yield pd.DataFrame({"id": held, "n": total[held]})

    found = np.zeros(size, np.int64)
    for row in counts.mapInPandas(cut, "id int, n long").groupBy("id").agg(F.sum("n").alias("n")).collect():
        found[row.id] = row.n
    return found


def window_sets(model: AttentionModel, coder: Subwords, batches: Iterator[pd.DataFrame], size: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All windows of the texts, what they see and what they score, in sets of about ``size``."""
    held, count = [], 0
    for text in chain.from_iterable(batch["text"] for batch in batches):
        seen, scored, _ = model.windows(*coder.sequences([words(text)]))
        held.append((seen, scored))
        count += len(seen)
        if count >= size:
            yield tuple(map(np.concatenate, zip(*held)))
            held, count = [], 0
    if held:
        yield tuple(map(np.concatenate, zip(*held)))


def learning_rounds(texts: DataFrame, tokens: int, windows: int) -> list[tuple[DataFrame, int]]:
    """Parts of the texts, each with the tasks that learn from it; every text is in exactly one part.

    The first part holds about ``windows`` windows. Each later one takes the texts up to ``GROWTH`` times all before it,
    and has a task for every ``windows`` windows. Texts go to parts and tasks by a hash, and tasks read them in a fixed order.
    """
    share = min(1.0, windows * STRIDE / max(1, tokens))
    ends = [0.0, share]
    while ends[-1] < 1:
        ends.append(min(1.0, ends[-1] * GROWTH))
    keyed = texts.select(F.xxhash64("doc_id", "text").alias("key"), "text")
    place = F.pmod(F.xxhash64("key", F.lit("round")), F.lit(1 << 30))
    rounds = []
    for low, high in zip(ends, ends[1:]):
        part = keyed.filter((place >= int(low * (1 << 30))) & (place < int(high * (1 << 30))))
        tasks = ceil((high - low) / share - 0.01) if low else 1
        dealt = part.repartition(tasks, "key") if low else part.repartition(1)
        rounds.append((dealt.sortWithinPartitions("key"), tasks))
    return rounds


def trained_model(texts: DataFrame, frequency: np.ndarray, ranks: str, windows: int, steps: int) -> AttentionModel:
    """Attention model that starts from ``frequency`` and learns from every window of the texts.

    One task learns from the first part of the texts, in ``steps`` steps at least. In each later round many tasks go on from
    the same model, each over texts of its own, and the mean of their weights is the next model. Without any text the
    frequencies decide.
    """
    model, learnt = AttentionModel(frequency), False

    def learn(batches: Iterator[pd.DataFrame], least: int, rate: float) -> Iterator[pd.DataFrame]:
        own, coder, done = deepcopy(model), Subwords(ranks), 0
        for seen, scored in window_sets(own, coder, batches, windows):
            own.train(seen, scored, max(0 if done else least, ceil(len(seen) / BATCH)), BATCH, rate)
            done += len(seen)
        for name, weight in own.weights.items() if done else ():
            parts = [weight.ravel()[i : i + PIECE].tobytes() for i in range(0, weight.size, PIECE)]
            yield pd.DataFrame({"name": name, "part": range(len(parts)), "task": TaskContext.get().partitionId(), "windows": done, "data": parts})

    def mean(found: pd.DataFrame) -> pd.DataFrame:
        found = found.sort_values("task")
        data = sum(n * np.frombuffer(d, np.float32).astype(float) for n, d in zip(found["windows"], found["data"])) / found["windows"].sum()
        return pd.DataFrame({"name": found["name"].iloc[:1], "part": found["part"].iloc[:1], "data": [data.astype(np.float32).tobytes()]})

    for part, _ in learning_rounds(texts, int(frequency.sum()), windows):
        least, rate = (0, LATER_RATE) if learnt else (steps, FIRST_RATE)
        weights = part.select("text").mapInPandas(partial(learn, least=least, rate=rate), "name string, part int, task int, windows long, data binary")
        pieces: dict[str, dict[int, bytes]] = {}
        for row in weights.groupBy("name", "part").applyInPandas(mean, "name string, part int, data binary").collect():
            pieces.setdefault(row.name, {})[row.part] = row.data
        for name, found in pieces.items():
            model.weights[name] = np.frombuffer(b"".join(found[i] for i in range(len(found))), np.float32).reshape(model.weights[name].shape)
        learnt = learnt or bool(pieces)
    return model


def default_ranks() -> str:
    """Path of the many-language vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def text_probabilities(docs: DataFrame, learnt: Column, ranks: str | None = None, windows: int = 40_000, steps: int = 400,
                       row_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, n_tokens, n_known, train_tokens, base_score, score``, the scores as log10 of the probability.

    ``learnt`` tells the rows to learn from. ``n_known`` counts the tokens that occur in them, ``train_tokens``
    all their tokens. The attention model learns from all of them, ``windows`` windows to a task, the first task in ``steps`` steps at least.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    ranks = ranks or default_ranks()
    rows = docs.select(F.col(row_id).alias("doc_id"), F.col(text).alias("text"), learnt.alias("_learnt"))
    known = rows.filter("_learnt").select("doc_id", "text")
    counts = word_counts(known.select("text")).checkpoint()
    whole = counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("tokens"), F.count("*").alias("types")).first()
    tokens, smooth = whole.tokens, log10(whole.tokens + 0.1 * (whole.types + 1))
    common = F.col("n") > tokens / FREQUENT
    frequent = spark.sparkContext.broadcast({r.word.encode(): r.n for r in counts.filter(common).collect()})
    end = counts.filter(F.col("word") == END).agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n")).first().n
    frequency = subword_counts(counts, ranks, Subwords(ranks).end + 1)
    model = trained_model(known, frequency, ranks, windows, steps)

    def scored(texts: list[list[bytes]], numbers: np.ndarray, ids: pd.Series, coder: Subwords) -> pd.DataFrame:
        """One row for each text, and one for each of its words whose count is elsewhere."""
        likely = model.score(*coder.sequences(texts)) / np.log(10)
        rare, sizes, found, base = [], [], [], []
        for text in texts:
            own = Counter(text)
            held = [(n, frequent.value[w]) for w, n in own.items() if w in frequent.value]
            found.append(sum(n for n, _ in held) + (end > 0))
            base.append(sum(n * (log10(c + 0.1) - smooth) for n, c in held) + log10(end + 0.1) - smooth)
            rest = [(shown(w), n) for w, n in own.items() if w not in frequent.value]
            sizes.append(len(rest))
            rare += rest
        heads = pd.DataFrame({"row": numbers, "doc_id": ids, "n_tokens": [len(t) + 1 for t in texts], "known": found, "base": base,
                              "score": likely})
        return pd.concat([heads, pd.DataFrame({"row": np.repeat(numbers, sizes), "word": pd.Series([w for w, _ in rare], dtype=object), "times": [n for _, n in rare]})])

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        coder = Subwords(ranks)
        for batch in batches:
            sizes = np.cumsum([len(t) + 1 if isinstance(t, str) else 1 for t in batch["text"]])
            for _, part in batch.groupby(sizes // BATCH_BYTES):
                found = scored([words(t) for t in part["text"]], part["row"].to_numpy(), part["doc_id"].to_numpy(), coder)
                yield found.astype({c: "Int64" for c in ("doc_id", "n_tokens", "known", "times")})

    numbered = rows.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"), "text")
    parts = numbered.mapInPandas(score, "row long, word string, times long, doc_id long, n_tokens long, known long, base double, score double")
    met = parts.join(counts.filter(~common), "word", "left")
    plain = F.col("times") * (F.log10(F.coalesce("n", F.lit(0)) + 0.1) - smooth)
    return met.groupBy("row").agg(
        F.max("doc_id").alias("doc_id"), F.max("n_tokens").alias("n_tokens"),
        F.sum(F.coalesce("known", F.when(F.col("n").isNotNull(), F.col("times")), F.lit(0))).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"), F.sum(F.coalesce("base", plain)).alias("base_score"),
        F.max("score").alias("score")).drop("row")
