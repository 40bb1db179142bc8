"""Log-likelihood of whole texts under a gated recurrent network and under word counts.

Words are counted over all training texts. The most frequent ones form classes,
and the network predicts first a word's class, then the word within it; all rarer
words share one last class, within which a word is as likely as its count says.
The network starts as the plain frequency model. Every task then trains a copy on
its own texts by truncated backpropagation, and Spark averages the copies.
Scoring carries the hidden state from window to window through each document.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagatlas.llm.rows import SLICE_ROWS, hash_fold, map_texts, read_texts, sliced
from tagatlas.session import new_run_dir

CLASSES, PER_CLASS, HIDDEN = 40, 50, 24
REST = CLASSES * PER_CLASS  # the id of every word outside the classes
END = b"\n"  # no word can contain white space
LISTED = 200_000  # most frequent words sent to every task; the counts of the others are joined
WINDOW, STREAMS = 16, 64
_FLUSH = 500_000
BLOCK = 16_384  # weights adjusted at once, few enough to stay in the processor's cache
TOGETHER = 256  # texts scored at once
ROWS = 16  # states of one class multiplied at once
# The last row of "wc" and "ww" is added whatever the state.
_SHAPES = {"x": (REST + 1, 3 * HIDDEN), "u": (HIDDEN, 3 * HIDDEN), "wc": (HIDDEN + 1, CLASSES + 1),
           "ww": (CLASSES, HIDDEN + 1, PER_CLASS)}
_SIZE = sum(int(np.prod(shape)) for shape in _SHAPES.values())


def tokens(text: str) -> list[bytes]:
    """The words of a text, lower-cased in ASCII and cut at ASCII white space, and one end."""
    return [*text.encode().lower().split(), END]


def distinct_tokens(texts: list[str]) -> tuple[list[bytes], list[np.ndarray]]:
    """The distinct ``tokens`` of all texts, and each text's tokens as places among these; END is the first.

    So a word is looked up once for many texts, and only distinct words become Python objects.
    """
    lower = pc.ascii_trim_whitespace(pc.ascii_lower(pa.array(texts, pa.string())))
    split = pc.ascii_split_whitespace(lower.filter(pc.not_equal(lower, "")))
    coded = split.flatten().dictionary_encode()
    sizes = np.zeros(len(texts), np.int64)
    sizes[pc.not_equal(lower, "").to_numpy(zero_copy_only=False)] = split.value_lengths().to_numpy()
    ends = np.cumsum(sizes)
    places = np.insert(coded.indices.to_numpy() + 1, ends, 0)
    words = coded.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False).tolist()
    return [END, *words], np.split(places, (ends + np.arange(1, len(ends) + 1))[:-1])


def word_key(word: bytes) -> int:
    return xxhash.xxh3_64_intdigest(word) - 2**63


def count_words(docs: DataFrame) -> DataFrame:
    """key (64-bit hash of a token) and n over all texts; tasks add up their own counts first."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()

        def out() -> pa.RecordBatch:
            rows = pa.RecordBatch.from_pydict({"key": pa.array([word_key(w) for w in counts], pa.int64()),
                                               "n": pa.array(list(counts.values()), pa.int64())})
            counts.clear()
            return rows

        for batch in batches:
            for part in sliced(batch):
                if part.num_rows:
                    words, places = distinct_tokens([t or "" for t in part.column(0).to_pylist()])
                    for word, n in zip(words, np.bincount(np.concatenate(places), minlength=len(words)).tolist()):
                        counts[word] += n
                if len(counts) >= _FLUSH:
                    yield out()
        yield out()

    return docs.select("text").mapInArrow(run, "key bigint, n bigint").groupBy("key").agg(F.sum("n").alias("n"))


def _named(flat: np.ndarray) -> dict[str, np.ndarray]:
    """Views of the single matrices within a row of all weights."""
    views, at = {}, 0
    for name, shape in _SHAPES.items():
        size = int(np.prod(shape))
        views[name], at = flat[at:at + size].reshape(shape), at + size
    return views


def _sums(keys: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys and the sum of the rows of each."""
    order = np.argsort(keys, kind="stable")
    keys, rows = keys[order], rows.take(order, 0)
    starts = np.concatenate(([0], np.flatnonzero(keys[1:] != keys[:-1]) + 1))
    sizes = np.append(starts[1:], len(keys)) - starts
    sums, several = rows.take(starts, 0), sizes > 1
    if several.any():
        ends = np.cumsum(sizes[several])
        pairs = rows[np.repeat(several, sizes)].view(np.complex64)  # two columns are added as one number
        sums[several] = np.add.reduceat(pairs, ends - sizes[several], axis=0).view(np.float32)
    return keys[starts], sums


def with_one(states: np.ndarray) -> np.ndarray:
    """States (time, unit, batch) as (time, batch, unit), with a 1 after the last unit."""
    steps, k, n = states.shape
    rows = np.ones((steps, n, k + 1), np.float32)
    rows[:, :, :k] = states.transpose(0, 2, 1)
    return rows


class _Adam:
    """Adam steps on a row of weights, in place; slopes count ``scale`` times.

    The running means are held as growing sums in which later slopes weigh more, so that
    a step changes them only where there is a slope. They are brought back to size now and then.
    """

    KEEP, KEEP_SQUARE, RESIZE = 0.9, 0.99, 64

    def __init__(self, weights: np.ndarray, rate: float, scale: float):
        self.rate, self.scale, self.steps = rate, scale, 0
        self.sums, self.squares = np.zeros_like(weights), np.zeros_like(weights)
        self.named = _named(self.sums), _named(self.squares)
        self.blocks = [[row[at:at + BLOCK] for row in (weights, self.sums, self.squares)]
                       for at in range(0, len(weights), BLOCK)]
        self.room = np.empty(BLOCK, np.float32)

    def step(self, grads: dict[str, np.ndarray], inputs: np.ndarray, input_grads: np.ndarray) -> None:
        """Follow the slopes of whole matrices, and those of the ``inputs``' rows of "x"."""
        if self.steps and self.steps % self.RESIZE == 0:
            self.sums *= self.KEEP**self.RESIZE
            self.squares *= self.KEEP_SQUARE**self.RESIZE
        age = self.steps % self.RESIZE
        self.steps += 1
        now, now_square = self.KEEP**-age, self.KEEP_SQUARE**-age
        sums, squares = self.named
        for name, g in grads.items():
            sums[name] += g * now
            squares[name] += np.square(g, out=g) * now_square
        sums["x"][inputs] += input_grads * now
        squares["x"][inputs] += np.square(input_grads) * now_square
        pace = self.rate / (1 - self.KEEP**self.steps) / now
        by, plus = ((1 - self.KEEP_SQUARE**self.steps) * now_square)**-0.5 / pace, 1e-4 / (self.scale * pace)
        for w, m, v in self.blocks:
            change = np.sqrt(v, out=self.room[:len(v)])
            change *= by
            change += plus
            w -= np.divide(m, change, out=change)


class RecurrentModel:
    """A gated recurrent network over word ids; ids are frequency ranks, END has rank 0."""

    def __init__(self, weights: np.ndarray):
        self.weights, self.p = weights, _named(weights)

    @classmethod
    def from_counts(cls, counts: np.ndarray, rest: int) -> RecurrentModel:
        """The frequency model: ``counts`` of the ranked words, ``rest`` for all others together."""
        rng, model = np.random.default_rng(3), cls(np.zeros(_SIZE, np.float32))
        for name in ("x", "u"):
            model.p[name][:] = rng.standard_normal(_SHAPES[name]) * 0.1
        n = np.zeros(REST)
        n[:len(counts)] = counts[:REST]
        table = (n + 0.01).reshape(CLASSES, PER_CLASS)
        model.p["ww"][:, -1] = np.log(table / table.sum(1, keepdims=True))
        mass = np.append(table.sum(1), rest + 1)
        model.p["wc"][-1] = np.log(mass / mass.sum())
        return model

    def run(self, ids: np.ndarray, h: np.ndarray) -> tuple[np.ndarray, ...]:
        """States before the first and after each input of ids (batch, time).

        Also returns what led to them: the gates, the proposed states and the products with the states before.
        All are laid out as (time, unit, batch), so that the values of a gate lie together.
        """
        k, (n, steps) = HIDDEN, ids.shape
        half = np.repeat(np.array([0.5, 1], np.float32), (2 * k, k))[:, None]  # the logistic function, by way of tanh
        u = self.p["u"].T * half
        inputs = np.ascontiguousarray(self.p["x"].take(ids.T, 0).transpose(0, 2, 1))
        inputs *= half
        states, products = np.empty((steps + 1, k, n), np.float32), np.empty((steps, 3 * k, n), np.float32)
        gates, proposed = np.empty((steps, 2 * k, n), np.float32), np.empty((steps, k, n), np.float32)
        states[0] = h
        for a, g, gate, new, h, after in zip(inputs, products, gates, proposed, states, states[1:]):
            np.matmul(u, h, out=g)
            np.add(a[:2 * k], g[:2 * k], out=gate)
            np.tanh(gate, out=gate)
            gate *= 0.5
            gate += 0.5
            np.multiply(gate[k:], g[2 * k:], out=new)
            new += a[2 * k:]
            np.tanh(new, out=new)
            np.subtract(h, new, out=after)
            after *= gate[:k]
            after += new
        return states, gates, proposed, products

    def log_likelihood(self, states: np.ndarray, targets: np.ndarray, grads: dict | None = None,
                       real: np.ndarray | None = None) -> tuple:
        """Natural log probability of each target after its state; with ``grads``, also the slope by state.

        States are rows of ``with_one``. Targets that are not ``real`` are padding and have no slope.
        """
        wc, group, every = self.p["wc"], np.minimum(targets // PER_CLASS, CLASSES), np.arange(len(targets))
        prob = wc.T @ states.T
        prob -= prob.max(0)
        out = prob[group, every]
        np.exp(prob, out=prob)
        total = prob.sum(0)
        out -= np.log(total)
        # Words in order of their class, each class filled up to whole blocks, so that one call multiplies all blocks.
        order = np.argsort(group, kind="stable")
        sizes = np.bincount(group, minlength=CLASSES + 1)[:CLASSES]
        order, blocks = order[:sizes.sum()], -(-sizes // ROWS)
        ends = np.cumsum(blocks)
        place = np.arange(len(order)) + np.repeat((ends - blocks) * ROWS - np.cumsum(sizes) + sizes, sizes)
        ww = self.p["ww"].take(np.repeat(np.arange(CLASSES), blocks), 0)
        ordered = np.zeros((len(ww) * ROWS, HIDDEN + 1), np.float32)
        ordered[place] = states.take(order, 0)
        ordered = ordered.reshape(len(ww), ROWS, HIDDEN + 1)
        inner = (ordered @ ww).reshape(-1, PER_CLASS)
        inner -= inner.max(1, keepdims=True)
        own = place, targets[order] % PER_CLASS
        found = inner[own]
        np.exp(inner, out=inner)
        inner_total = inner @ np.ones(PER_CLASS, np.float32)
        out[order] += found - np.log(inner_total[place])
        slope = None
        if grads is not None:
            prob *= real / total
            prob[group, every] -= real
            weight = np.zeros(len(inner), np.float32)
            weight[place] = real[order]
            inner *= (weight / inner_total)[:, None]
            inner[own] -= real[order]
            inner = inner.reshape(len(ww), ROWS, PER_CLASS)
            grads["wc"] = states.T @ prob.T
            parts, grads["ww"] = ordered.transpose(0, 2, 1) @ inner, np.zeros_like(self.p["ww"])
            grads["ww"][blocks > 0] = parts[(ends - blocks)[blocks > 0]]
            for c in np.flatnonzero(blocks > 1).tolist():
                parts[ends[c] - blocks[c]:ends[c]].sum(0, out=grads["ww"][c])
            slope = prob.T @ wc[:-1].T
            slope[order] += (inner @ ww[:, :-1].transpose(0, 2, 1)).reshape(-1, HIDDEN).take(place, 0)
        return out, slope

    def train(self, ids: np.ndarray, rate: float = 0.01) -> None:
        """One pass of truncated backpropagation over a row of ids, cut into parallel streams.

        Every id is predicted once, from the one before it. Streams are filled up to whole windows.
        """
        if not len(ids):
            return
        streams = max(1, min(STREAMS, len(ids) // WINDOW))
        length = -(-len(ids) // streams)

        def in_windows(row: np.ndarray) -> np.ndarray:
            rows = np.pad(row, (0, streams * length - len(row))).reshape(streams, length)
            return np.pad(rows, ((0, 0), (0, -length % WINDOW)))

        ids = ids.astype(np.int16)
        previous, targets = in_windows(np.append(ids[:1] * 0, ids[:-1])), in_windows(ids)
        real = in_windows(np.ones(len(ids), np.float32))
        h, k = np.zeros((HIDDEN, streams), np.float32), HIDDEN
        adam = _Adam(self.weights, rate, 0.1 / (WINDOW * streams))
        for at in range(0, targets.shape[1], WINDOW):
            now, grads = slice(at, at + WINDOW), {}
            x = previous[:, now]
            states, gates, new, products = self.run(x, h)
            rows = with_one(states)
            _, slope = self.log_likelihood(rows[1:].reshape(-1, k + 1), targets[:, now].T.ravel(), grads,
                                           real[:, now].T.ravel())
            slope = np.ascontiguousarray(slope.reshape(WINDOW, streams, k).transpose(0, 2, 1))
            z, r = gates[:, :k], gates[:, k:]
            rest = 1 - z
            to_new = rest - rest * new * new
            factors = np.empty((WINDOW, 3, k, streams), np.float32)  # from a state's slope to those of its products
            np.multiply(states[1:] - new, rest, out=factors[:, 0])
            np.multiply(to_new, r, out=factors[:, 2])
            np.multiply(factors[:, 2] * products[:, 2 * k:], 1 - r, out=factors[:, 1])
            dg, carry = np.empty_like(factors), np.zeros_like(h)
            for d, factor, out, keep in zip(slope[::-1], factors[::-1], dg[::-1], z[::-1]):
                d += carry
                np.multiply(d, factor, out=out)
                np.matmul(self.p["u"], out.reshape(3 * k, streams), out=carry)
                carry += d * keep
            flat = dg.reshape(WINDOW, 3 * k, streams)
            grads["u"] = (states[:-1] @ flat.transpose(0, 2, 1)).sum(0)
            np.multiply(slope, to_new, out=dg[:, 2])
            adam.step(grads, *_sums(x.T.ravel(), np.ascontiguousarray(flat.transpose(0, 2, 1)).reshape(-1, 3 * k)))
            h = states[-1]

    def score(self, texts: list[np.ndarray]) -> np.ndarray:
        """Natural log probability of each text, given as ids that end with END."""
        out = np.zeros(len(texts))
        order = np.argsort([-len(t) for t in texts], kind="stable")
        for some in np.split(order, range(TOGETHER, len(order), TOGETHER)):
            out[some] = self._score([texts[i] for i in some])
        return out

    def _score(self, texts: list[np.ndarray]) -> np.ndarray:
        """``score`` for texts that are ordered by falling length."""
        sizes, first = np.array([len(t) for t in texts], np.int64), np.zeros(1, np.int16)
        flat = np.concatenate([first, *(x for text in texts for x in (text, first))])
        starts = np.concatenate(([0], np.cumsum(sizes + 1)[:-1]))
        total, h = np.zeros(len(texts)), np.zeros((HIDDEN, len(texts)), np.float32)
        for at in range(0, int(sizes[0]) if len(texts) else 0, WINDOW):
            live = int(np.searchsorted(-sizes, -at, side="left"))  # texts longer than at
            place = at + np.arange(WINDOW)
            inside = place < sizes[:live, None]
            index = starts[:live, None] + np.where(inside, place, 0)
            states = self.run(flat[index], h[:, :live])[0]
            h, mask = states[-1], inside.T.ravel()
            rows = with_one(states[1:]).reshape(-1, HIDDEN + 1)
            found, _ = self.log_likelihood(rows[mask], flat[index + 1].T.ravel()[mask])
            part = np.zeros(mask.shape)
            part[mask] = found
            total[:live] += part.reshape(WINDOW, live).sum(0)
        return total


class _Words(dict):
    """Rank of a word among the listed ones, or -1."""

    def __init__(self, keys: np.ndarray):
        self.ranks = {k: i for i, k in enumerate(keys.tolist())}

    def __missing__(self, word: bytes) -> int:
        rank = self.ranks.get(word_key(word), -1)
        if len(self) < _FLUSH:
            self[word] = rank
        return rank

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.int32, len(words))

    def network_ids(self, texts: pa.RecordBatch) -> np.ndarray:
        """All texts of a batch in a row, as the network knows them."""
        distinct, places = distinct_tokens([t or "" for t in texts.column(0).to_pylist()])
        return _network_ids(self.of(distinct))[np.concatenate(places)]


def _network_ids(ranks: np.ndarray) -> np.ndarray:
    """Ranks as the network knows them; 16 bits each, because a task holds them for thousands of texts."""
    return np.where((ranks < 0) | (ranks > REST), REST, ranks).astype(np.int16)


def _average(copies: DataFrame) -> np.ndarray | None:
    """The element-wise mean of the tasks' networks, weighted by the tokens each has seen."""
    means = (copies.select("n", F.posexplode("weights").alias("at", "w")).groupBy("at")
             .agg((F.sum(F.col("w") * F.col("n")) / F.sum("n")).alias("w")).orderBy("at").collect())
    return np.array([r["w"] for r in means], np.float32) if means else None


def measure_texts(texts: list[str], words: _Words, logs: np.ndarray, model: RecurrentModel) -> dict:
    """Columns of numbers about each text; ``logs`` holds log10(n + 1) of the listed words.

    Only the distinct words of a few texts are held as words, which take far more memory than their ranks.
    """
    ids, sums, others = [], [], []
    for at in range(0, len(texts), SLICE_ROWS):
        distinct, places = distinct_tokens(texts[at:at + SLICE_ROWS])
        ranks = words.of(distinct)
        if not len(logs):
            ranks[0] = 0  # nothing was learned: the end is still the first word
        keys = np.array([word_key(w) if r < 0 else 0 for w, r in zip(distinct, ranks.tolist())], np.int64)
        for place in places:
            r = ranks[place]
            listed = r[r >= 0]
            sums.append((len(r), len(listed) if len(logs) else 0, len(r) - np.count_nonzero((r >= 0) & (r < REST)),
                         logs[listed].sum() if len(logs) else 0, logs[listed[listed >= REST]].sum()))
            others.append(keys[place[r < 0]])
            ids.append(_network_ids(r))
    n_tokens, n_listed, outside, listed_log, outside_log = zip(*sums) if sums else [()] * 5
    return {
        "n_tokens": np.array(n_tokens, np.int64), "listed": np.array(n_listed, np.int64),
        "listed_log": np.array(listed_log, np.float64), "outside_log": np.array(outside_log, np.float64),
        "outside": np.array(outside, np.int64), "network": model.score(ids) / np.log(10),
        "others": pa.array(others, pa.list_(pa.int64()))}


def score_texts(docs: DataFrame, training: Column) -> DataFrame:
    """Per document: n_tokens, n_known, train_tokens, base_score and score.

    ``training`` says which doc_ids may be learned from. ``base_score`` is the
    log10 probability by add-one smoothed counts, ``score`` the network's.
    Null texts count as empty and consist of the end alone; every row is returned.
    """
    spark = docs.sparkSession
    learn = docs.where(training)
    path = new_run_dir(spark, "word-counts")
    count_words(learn).write.parquet(path)
    counts = spark.read.parquet(path)
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    # Stored first: a collected limit would send as many rows from every task to the driver.
    top_path = new_run_dir(spark, "frequent-words")
    counts.orderBy(F.col("key") != word_key(END), F.desc("n"), "key").limit(LISTED).write.parquet(top_path)
    top = sorted(spark.read.parquet(top_path).collect(), key=lambda r: (r["key"] != word_key(END), -r["n"], r["key"]))
    keys, n = np.array([r["key"] for r in top], np.int64), np.array([r["n"] for r in top], np.int64)
    rest_tokens, rest_words = total - int(n[:REST].sum()), distinct - min(REST, len(n))
    shared = spark.sparkContext.broadcast((keys, n))
    start = RecurrentModel.from_counts(n[:REST], rest_tokens)
    first = spark.sparkContext.broadcast(start.weights)

    def teach(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, model, seen = _Words(shared.value[0]), RecurrentModel(first.value.copy()), 0
        for batch in batches:
            ids = np.concatenate([np.empty(0, np.int16), *(words.network_ids(part) for part in sliced(batch))])
            model.train(ids)
            seen += len(ids)
        if seen:
            yield pa.RecordBatch.from_pydict({
                "n": pa.array([seen], pa.int64()),
                "weights": pa.array([model.weights], pa.list_(pa.float32()))})

    copies = learn.select("text").mapInArrow(teach, "n bigint, weights array<float>")
    mean = _average(copies)
    params = spark.sparkContext.broadcast(start.weights if mean is None else mean)

    def measure():
        (keys, n), model = shared.value, RecurrentModel(params.value)
        words, logs = _Words(keys), np.log10(n + 1.0)

        return lambda texts: measure_texts(texts, words, logs, model)

    fields = ("n_tokens bigint, listed bigint, listed_log double, outside_log double, outside bigint, network double, "
              "others array<bigint>")
    scored_path = new_run_dir(spark, "scored-texts")
    map_texts(docs.withColumn("row", F.monotonically_increasing_id()), measure, fields, ["doc_id", "row"],
              slice_rows=8192).write.parquet(scored_path)
    scored = spark.read.parquet(scored_path)
    # The rare words left over: their counts come by a join, and each text gets the sums back.
    rare = (scored.select("row", F.explode("others").alias("key")).groupBy("row", "key").agg(F.count("*").alias("times"))
            .join(counts, "key").groupBy("row")
            .agg(F.sum("times").alias("known"), F.sum(F.col("times") * F.log10(F.col("n") + 1.0)).alias("log")))
    more = F.coalesce("log", F.lit(0.0))
    return scored.join(rare, "row", "left").select(
        "doc_id", "n_tokens", (F.col("listed") + F.coalesce("known", F.lit(0))).alias("n_known"),
        F.lit(total).cast("bigint").alias("train_tokens"),
        (F.col("listed_log") + more - F.col("n_tokens") * float(np.log10(total + distinct + 1))).alias("base_score"),
        (F.col("network") + F.col("outside_log") + more
         - F.col("outside") * float(np.log10(rest_tokens + rest_words + 1))).alias("score"))


def likelihood_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document; fold 2 of 7 by id is held out from learning."""
    held_out = F.coalesce(hash_fold("doc_id", 7) == 2, F.lit(False))
    return score_texts(read_texts(spark, tables_dir), ~held_out).withColumn("held_out", held_out)
