"""Log-likelihood of whole documents under a gated recurrent language model.

The network reads a text word by word. It predicts each next word in two steps, first the
word's class, then the word within its class, so a step costs about the root of the
vocabulary. Training goes back through ``STEPS`` words at a time; between such windows the
state is carried on, so that a document is judged as a whole. In training it is carried through
stretches of up to ``STRETCH`` words, so that one long text doesn't hold up all others.

The network learns from all training texts. In each round every task trains a copy of the
shared weights on its own texts, and the copies are averaged. A pass over the texts takes
several rounds, so that copies don't drift far apart.

The vocabulary grows with the texts: a word is in it if it occurs often enough for the
root of their length (``least_count``). Any other word is predicted as *rare* and then by
its share of the rare words in the training texts.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator
from copy import copy

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sigscan.llm.tables import bucket_of, documents, stored
from sigscan.llm.text import Words, pieces

HIDDEN = 24
STEPS = 32
LANES = 256
STRETCH = 1 << 10
EPOCHS = 2
ROUNDS = 4  # in each epoch
RATE = 0.01
END = 0  # hash of the token that ends every text
RARE = 0  # place of rare words in the vocabulary
CHUNK = 1 << 18  # numbers in a row of weights
CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def least_count(total: int) -> float:
    """How often a word occurs among ``total`` tokens if it is in the vocabulary.

    At most ``100 * sqrt(total)`` words can, so the weights fit in memory for long. Words
    seen less than five times teach the network what a rare word looks like.
    """
    return max(5.0, total**0.5 / 100)


def tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of each text in lower case, an end after each, and where texts start."""
    words = Words(texts, lower=True)
    first = words.first + np.arange(len(words.first))
    out = np.full(first[-1], END, np.int64)
    out[np.arange(len(words.hash)) + words.row] = words.hash.view(np.int64)
    return out, first


def softmax(x: np.ndarray, target: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Log-probability of each row's target, and all probabilities, which take the place of ``x``."""
    x -= x.max(axis=1, keepdims=True)
    chosen = x[np.arange(len(x)), target]
    np.exp(x, out=x)
    total = x.sum(axis=1)
    x *= (1 / total)[:, None]
    return chosen - np.log(total), x


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


def lanes(first: np.ndarray, count: int) -> np.ndarray:
    """Places of tokens by step and lane, texts one after another in each; -1 where none is."""
    length = np.diff(first)
    loads = [(0, k) for k in range(count)]
    spots = []
    for i in np.argsort(-length, kind="stable").tolist():
        load, lane = heapq.heappop(loads)
        spots.append((i, lane, load))
        heapq.heappush(loads, (load + int(length[i]), lane))
    out = np.full((max(load for load, _ in loads), count), -1)
    for i, lane, load in spots:
        out[load : load + length[i], lane] = np.arange(first[i], first[i + 1])
    return out


class GatedNetwork:
    def __init__(self, counts: np.ndarray):
        rng = np.random.default_rng(3)
        share = (counts + 0.5) / (counts + 0.5).sum()
        # Classes of frequent words are small, which makes the mean step cheapest.
        root = np.sqrt(share)
        self.kind = np.floor(np.cumsum(root) - root).astype(np.int64)
        self.edge = np.searchsorted(self.kind, np.arange(self.kind[-1] + 2))
        mass = np.add.reduceat(share, self.edge[:-1])

        def normal(*shape: int) -> np.ndarray:
            return rng.normal(0, 0.1, shape).astype(np.float32)

        self.p = {
            "embed": normal(len(counts), 3 * HIDDEN),
            "gates": normal(HIDDEN, 2 * HIDDEN),
            "state": normal(HIDDEN, HIDDEN),
            "classes": normal(HIDDEN, len(mass)),
            "class_bias": np.log(mass).astype(np.float32),
            "words": normal(len(counts), HIDDEN),
            "word_bias": np.log(share / mass[self.kind]).astype(np.float32),
        }

    def states(self, inputs: np.ndarray, starts: np.ndarray, h: np.ndarray) -> tuple[np.ndarray, list]:
        """State after each step, and what going back needs."""
        p, out, trace = self.p, np.empty((*inputs.shape, HIDDEN), np.float32), []
        going = (~starts).astype(np.float32)[:, :, None]
        for t in range(len(inputs)):
            h = h * going[t]
            x = p["embed"][inputs[t]]
            g = sigmoid(x[:, : 2 * HIDDEN] + h @ p["gates"])
            keep, reset = g[:, :HIDDEN], g[:, HIDDEN:]
            new = np.tanh(x[:, 2 * HIDDEN :] + (reset * h) @ p["state"])
            trace.append((h, keep, reset, new))
            h = out[t] = new + keep * (h - new)
        return out, trace

    def likelihood(self, h: np.ndarray, target: np.ndarray, grad: dict | None = None) -> tuple[np.ndarray, np.ndarray | None]:
        """Natural log-probability of each target; with ``grad``, also the slopes for states."""
        p, n, kind = self.p, np.arange(len(target)), self.kind[target]
        part = np.float32(1 / (STEPS * LANES))
        out, slope = softmax(h @ p["classes"] + p["class_bias"], kind)
        back = None
        if grad is not None:
            # By the size of a full window, so that the few texts of a last one weigh little.
            slope[n, kind] -= 1
            slope *= part
            grad["classes"], grad["class_bias"], back = h.T @ slope, slope.sum(axis=0), slope @ p["classes"].T
            grad["words"], grad["word_bias"] = [], []
        order = np.argsort(kind, kind="stable")
        cuts = np.searchsorted(kind[order], np.arange(len(self.edge)))
        sorted_h, sorted_target = h[order], target[order]
        more, sorted_back = np.zeros(len(order), np.float32), np.zeros_like(h)
        for k in np.flatnonzero((np.diff(cuts) > 0) & (np.diff(self.edge) > 1)).tolist():
            own, a, b = slice(cuts[k], cuts[k + 1]), self.edge[k], self.edge[k + 1]
            mine, at = sorted_h[own], sorted_target[own] - a
            more[own], slope = softmax(mine @ p["words"][a:b].T + p["word_bias"][a:b], at)
            if grad is not None:
                slope[n[: len(at)], at] -= 1
                slope *= part
                grad["words"].append((slice(a, b), slope.T @ mine))
                grad["word_bias"].append((slice(a, b), slope.sum(axis=0)))
                sorted_back[own] = slope @ p["words"][a:b]
        out[order] += more
        if grad is not None:
            back[order] += sorted_back
        return out, back

    def windows(self, ids: np.ndarray, first: np.ndarray, end: int) -> Iterator[tuple]:
        """Places, inputs, starts of texts and targets, ``STEPS`` at a time; only lanes that go on."""
        before = np.concatenate([[end], ids[:-1]])
        starting = np.zeros(len(ids), bool)
        starting[first[:-1]] = True
        before[first[:-1]] = end
        place = lanes(first, LANES)
        for t in range(0, len(place), STEPS):
            at = place[t : t + STEPS]
            live = at[0] >= 0  # lanes fill from the start, so an ended one stays so
            at = at[:, live]
            yield live, at, before[at], starting[at], ids[at]

    def score(self, ids: np.ndarray, first: np.ndarray, end: int) -> np.ndarray:
        """Log-probability, base 10, of every token."""
        out, h = np.zeros(len(ids)), np.zeros((LANES, HIDDEN), np.float32)
        for live, at, inputs, starts, target in self.windows(ids, first, end):
            states, _ = self.states(inputs, starts, h[live])
            h[live] = states[-1]
            some = at >= 0
            out[at[some]] = self.likelihood(states[some], target[some])[0]
        return out / np.log(10)


class Training:
    """Truncated back-propagation with Adam on a copy of a network's weights."""

    def __init__(self, network: GatedNetwork, rate: float):
        self.network, self.rate, self.step = copy(network), rate, 0
        self.network.p = {k: v.copy() for k, v in network.p.items()}
        self.mean, self.square = ({k: np.zeros_like(v) for k, v in network.p.items()} for _ in range(2))
        self.seen = np.zeros(len(network.kind))

    def fit(self, ids: np.ndarray, first: np.ndarray, end: int) -> None:
        h = np.zeros((LANES, HIDDEN), np.float32)
        self.seen += np.bincount(ids, minlength=len(self.seen))
        length = np.diff(first)
        # Long texts go on in other lanes, each stretch from a state of its own.
        stretches = -(-length // STRETCH)
        start = np.arange(stretches.sum()) - np.repeat(np.cumsum(stretches) - stretches, stretches)
        first = np.append(np.repeat(first[:-1], stretches) + STRETCH * start, first[-1])
        for live, at, inputs, starts, target in self.network.windows(ids, first, end):
            self.step += 1
            grad: dict = {}
            states, trace = self.network.states(inputs, starts, h[live])
            h[live], some = states[-1], at >= 0
            slopes = np.zeros_like(states)
            slopes[some] = self.network.likelihood(states[some], target[some], grad)[1]
            grad["embed"] = [self._back(inputs, starts, trace, slopes, grad)]
            for k, g in grad.items():
                for at, new in g if isinstance(g, list) else [(slice(None), g)]:
                    self._adjust(k, at, new)

    def _adjust(self, k: str, at: slice | np.ndarray, new: np.ndarray) -> None:
        """Change the rows ``at`` of some weights, those of words and classes that were seen."""
        mean, square = self.mean[k][at], self.square[k][at]
        mean *= np.float32(0.9)
        mean += np.float32(0.1) * new
        square *= np.float32(0.99)
        new *= new
        new *= np.float32(0.01)
        square += new
        root = np.sqrt(square, out=new)
        root += np.float32(1e-6)
        np.divide(mean, root, out=root)
        root *= np.float32(self.rate * (1 - 0.99**self.step) ** 0.5 / (1 - 0.9**self.step))
        if not isinstance(at, slice):
            self.mean[k][at], self.square[k][at] = mean, square
        self.network.p[k][at] -= root

    def _back(self, inputs: np.ndarray, starts: np.ndarray, trace: list, slopes: np.ndarray, grad: dict) -> tuple[np.ndarray, np.ndarray]:
        """Adds the slopes of the recurrent weights to ``grad``; returns input words and theirs."""
        p, later = self.network.p, np.zeros_like(slopes[0])
        going = (~starts).astype(np.float32)[:, :, None]
        down = np.empty((*inputs.shape, 3 * HIDDEN), np.float32)
        for t in range(len(trace) - 1, -1, -1):
            h, keep, reset, new = trace[t]
            d = slopes[t] + later
            d_new = d * (1 - keep) * (1 - new * new)
            d_gated = d_new @ p["state"].T
            d_gates = np.hstack([d * (h - new) * keep * (1 - keep), d_gated * h * reset * (1 - reset)])
            down[t, :, : 2 * HIDDEN], down[t, :, 2 * HIDDEN :] = d_gates, d_new
            later = (d * keep + d_gated * reset + d_gates @ p["gates"].T) * going[t]
        down = down.reshape(-1, 3 * HIDDEN)
        grad["gates"] = np.concatenate([h for h, *_ in trace]).T @ down[:, : 2 * HIDDEN]
        grad["state"] = np.concatenate([reset * h for h, _, reset, _ in trace]).T @ down[:, 2 * HIDDEN :]
        order = np.argsort(inputs, axis=None, kind="stable")
        rows, at = np.unique(inputs.ravel()[order], return_index=True)
        return rows, np.add.reduceat(down[order], at, axis=0)

    def weights(self) -> dict[str, np.ndarray]:
        """How many tokens each row of the weights was trained on."""
        in_class = np.add.reduceat(self.seen, self.network.edge[:-1])[self.network.kind]
        own = {"embed": self.seen, "words": in_class, "word_bias": in_class}
        return {k: own.get(k, np.full(len(v), self.seen.sum())) for k, v in self.network.p.items()}


def train(network: GatedNetwork, texts: DataFrame, end: int) -> None:
    """Fit ``network`` to all ``texts`` (``row_no, places``), in tasks whose weights are averaged."""
    for turn in range(EPOCHS * ROUNDS):
        shared = texts.sparkSession.sparkContext.broadcast(network)
        rate = RATE * (1 - 0.9 * turn / (EPOCHS * ROUNDS))

        def trained(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            own = None
            for batch in pieces(batches, "places", 1 << 24):
                own = own or Training(shared.value, rate)
                own.fit(*unpacked(batch.column("places")), end)
            if own:
                for k, weight in own.weights().items():
                    change = (own.network.p[k] - shared.value.p[k]).reshape(len(weight), -1).astype(np.float16)
                    rows = max(1, CHUNK // change.shape[1])
                    for i in range(0, len(weight), rows):
                        part = {"change": [change[i : i + rows].tobytes()], "weight": [weight[i : i + rows].tobytes()]}
                        yield pa.RecordBatch.from_pydict({"name": [k], "start": [i], **part})

        def averaged(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums: dict = {}
            for r in (r for batch in batches for r in batch.to_pylist()):
                weight = np.frombuffer(r["weight"])
                change = np.frombuffer(r["change"], np.float16).reshape(len(weight), -1) * weight[:, None]
                before = sums.get((r["name"], r["start"]), (0, 0))
                sums[r["name"], r["start"]] = before[0] + change, before[1] + weight
            for (name, start), (change, weight) in sums.items():
                mean = (change / np.maximum(weight, 1)[:, None]).astype(np.float32)
                yield pa.RecordBatch.from_pydict({"name": [name], "start": [start], "change": [mean.tobytes()]})

        mine = texts.where(F.col("row_no") % ROUNDS == turn % ROUNDS).select("places")
        parts = mine.mapInArrow(trained, "name string, start bigint, change binary, weight binary")
        before = texts.sparkSession.conf.get(CLEANUP)
        # Each round shuffles a copy of the weights from every task; none is read again.
        texts.sparkSession.conf.set(CLEANUP, "true")
        try:
            means = stored(parts.repartition("name", "start").mapInArrow(averaged, "name string, start bigint, change binary"))
        finally:
            texts.sparkSession.conf.set(CLEANUP, before)
        # Else the weights of every round stay in the driver's memory.
        shared.destroy()
        # A part at a time, so that the driver never holds a second copy of the weights.
        for r in means.toLocalIterator():
            rows = network.p[r.name].reshape(len(network.p[r.name]), -1)[r.start :]
            change = np.frombuffer(r.change, np.float32).reshape(-1, rows.shape[1])
            rows[: len(change)] += change


def unpacked(places: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Places of the tokens of texts, and where each text starts."""
    texts = [np.frombuffer(x.as_buffer(), np.int32) for x in places]
    return np.concatenate(texts).astype(np.int64), np.cumsum([0, *map(len, texts)])


class Lexicon:
    """The words of the vocabulary with their counts and places."""

    def __init__(self, word: np.ndarray, count: np.ndarray, total: int, distinct: int):
        order = np.argsort(word)
        self.word, self.count = word[order], count[order]
        top = np.lexsort((self.word, -self.count))
        self.place = np.empty(len(word), np.int64)
        self.place[top] = np.arange(1, len(top) + 1)
        #: Counts by place.
        self.counts = np.concatenate([[total - self.count.sum()], self.count[top]]).astype(float)
        #: What the shares of rare words add up to, with one for words never seen.
        self.rare_mass = self.counts[RARE] + distinct - len(top) + 1

    def find(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Whether each word is in the vocabulary, its count if so, and its place."""
        if not len(self.word):
            return np.zeros(len(words), bool), np.zeros(len(words)), np.zeros(len(words), np.int64)
        at = np.minimum(np.searchsorted(self.word, words), len(self.word) - 1)
        known = self.word[at] == words
        return known, np.where(known, self.count[at], 0), np.where(known, self.place[at], RARE)

    @property
    def end(self) -> int:
        return int(self.find(np.array([END]))[2][0])


def word_counts(texts: DataFrame) -> DataFrame:
    """How often each token occurs in ``texts`` (``text``): ``word, n``."""

    def counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text", 1 << 24):
            word, n = np.unique(tokens(batch.column("text"))[0], return_counts=True)
            yield pa.RecordBatch.from_pydict({"word": word, "n": n})

    return texts.mapInArrow(counted, "word bigint, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def log_likelihoods(df: DataFrame, may_learn: Column, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per row of ``df``: ``id, n_tokens, n_known, train_tokens, base_score, score``.

    ``base_score`` is the log-probability (base 10) under word frequencies alone, with one
    added to each count, ``score`` that of the network. A null text counts as empty: its
    only token is the end. Without any row to learn from all words are unseen ones.
    """
    rows = df.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"), F.coalesce(may_learn, F.lit(False)).alias("learn"))
    counts = stored(word_counts(rows.where("learn").select("text")))
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    often = F.col("n") >= least_count(total)
    frequent = counts.where(often).toPandas()
    lexicon = Lexicon(frequent["word"].to_numpy(np.int64), frequent["n"].to_numpy(np.int64), total, distinct)
    context = df.sparkSession.sparkContext
    words_known = context.broadcast(lexicon)

    def looked_up(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text", 1 << 23):
            words, first = tokens(batch.column("text"))
            known, count, place = words_known.value.find(words)
            other, packed = np.concatenate([[0], np.cumsum(~known)])[first], place.astype(np.int32).tobytes()
            yield pa.RecordBatch.from_pydict(
                {
                    "id": batch.column("id"),
                    "learn": batch.column("learn"),
                    "n_tokens": np.diff(first),
                    "n_frequent": np.add.reduceat(known.astype(np.int64), first[:-1]),
                    "weight": np.add.reduceat(np.log10(count + 1), first[:-1]),
                    "places": pa.array([packed[4 * a : 4 * b] for a, b in zip(first[:-1], first[1:])], pa.binary()),
                    "others": pa.ListArray.from_arrays(pa.array(other, pa.int32()), pa.array(words[~known])),
                }
            )

    kind = rows.schema["id"].dataType.simpleString()
    parts = rows.select("id", "learn", "text").mapInArrow(
        looked_up, f"id {kind}, learn boolean, n_tokens bigint, n_frequent bigint, weight double, places binary, others array<bigint>"
    )
    parts = stored(parts.withColumn("row_no", F.monotonically_increasing_id()))
    network = GatedNetwork(lexicon.counts)
    train(network, parts.where("learn").select("row_no", "places"), lexicon.end)
    shared, end = context.broadcast(network), lexicon.end

    def scored(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "places", 1 << 23):
            ids, first = unpacked(batch.column("places"))
            network = np.add.reduceat(shared.value.score(ids, first, end), first[:-1])
            columns = [c for c in batch.schema.names if c != "places"]
            yield batch.select(columns).append_column("network", pa.array(network))

    columns = f"row_no bigint, id {kind}, n_tokens bigint, n_frequent bigint, weight double"
    by_network = parts.select("row_no", "id", "n_tokens", "n_frequent", "weight", "places").mapInArrow(scored, f"{columns}, network double")
    others = parts.select("row_no", F.explode("others").alias("word")).join(counts.where(~often), "word")
    others = others.groupBy("row_no").agg(F.count("*").alias("n_seldom"), F.sum(F.log10(F.col("n") + 1)).alias("more"))
    more = F.coalesce("more", F.lit(0.0))
    n_rare = F.col("n_tokens") - F.col("n_frequent")
    return by_network.join(others, "row_no", "left").select(
        "id",
        "n_tokens",
        (F.col("n_frequent") + F.coalesce("n_seldom", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("weight") + more - F.col("n_tokens") * float(np.log10(total + distinct + 1))).alias("base_score"),
        (F.col("network") + more - n_rare * float(np.log10(lexicon.rare_mass))).alias("score"),
    )


def document_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Likelihood of every document, by a model that never saw the held-out seventh."""
    held_out = bucket_of("doc_id", 7) == 2
    found = log_likelihoods(documents(spark, tables_dir), ~held_out).withColumnRenamed("id", "doc_id")
    return found.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
