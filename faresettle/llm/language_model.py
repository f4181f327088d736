"""Language-model scores of whole texts from a hashed maximum-entropy model.

The probability of a token is that of its class, given the tokens before it, times that of the token
within its class, given the same tokens. A class with many tokens is a tree of groups of ``CLASSES``, frequent
tokens near the top, so a token is found by a few choices. Each choice is a softmax over hashed features of
the context: the last token, the one before it (skipping the last), their pair, and the pair of their
classes. Choices start from the shares in the training corpus, and the features move them. All tokens
too rare for the tree are one member of their class; among them a token has its add-one share, so no
token is without probability.

Weights are trained over all training texts: each task follows the gradient through its own texts, and
each context's weights are averaged over the tasks by how often they met it. There are more of them in a larger
corpus, up to ``MOST_CONTEXTS``. Token counts are exact and cover the whole corpus. Tokens that make up
``HEAD_SHARE`` of it or more, at most 1 / ``HEAD_SHARE`` of them, are looked up in the tasks;
all rarer ones are joined.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faresettle.llm.sums import tree_sum
from faresettle.llm.words import chunks, find_words, mix, powers, sums_by_text
from faresettle.session import checkpointed

CLASSES, TOP_WORDS = 16, 7
#: Rows of weights that hashed contexts share: about one for each distinct token, within these bounds.
FEWEST_CONTEXTS, MOST_CONTEXTS = 1 << 13, 1 << 18
BATCH = 1 << 12
#: Weight rows that are updated together, so that they stay in the processor's cache.
UPDATED = 1 << 11
#: Training tokens for each task's pass, where the corpus has enough of them to occupy all cores.
PASS_TOKENS = 1 << 23
#: How fast weights follow the gradient, and how much of it a context must have met to move at that rate.
RATE, INERTIA = 0.1, 1.0
HEAD_SHARE = 1e-6
#: Distinct tokens that a task counts before it passes them on.
COUNTED = 1 << 20
CACHE_LINE = 64
END = np.uint64(0x0E4D)
GROUP_FACTOR = np.uint64(0x9E3779B97F4A7C15)

_LOWER = np.arange(256, dtype=np.int64)
_LOWER[65:91] += 32


@dataclass
class Tokens:
    """Tokens of a chunk: hashes and classes by ending; the last token of each text is its end."""

    hashes: np.ndarray
    classes: np.ndarray
    first: np.ndarray


def find_tokens(data: np.ndarray, bounds: np.ndarray) -> Tokens:
    """Words, hashed with A-Z as a-z, and one end for each text. Words that end alike share a class."""
    words = find_words(data, bounds, lower=True)
    last = _LOWER[data[words.ends - 1]]
    second = np.where(words.ends - words.starts > 1, _LOWER[data[words.ends - 2]], 0)
    endings = mix((last * 256 + second).astype(np.uint64)) % np.uint64(CLASSES - TOP_WORDS - 1)
    first = words.first + np.arange(len(words.first))
    hashes = np.insert(words.hashes, words.first[1:], END)
    classes = np.insert(endings.astype(np.int64) + TOP_WORDS, words.first[1:], CLASSES - 1)
    return Tokens(hashes, classes, first)


def _signed(hashes: np.ndarray) -> pa.Array:
    return pa.array(hashes.view(np.int64))


def _merged(parts: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    hashes, classes, counts = (np.concatenate(x) for x in zip(*parts))
    own, sample, back = np.unique(hashes, return_index=True, return_inverse=True)
    return own, classes[sample], np.bincount(back, weights=counts).astype(np.int64)


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: list = []
    size = 0

    def out() -> pa.RecordBatch:
        hashes, classes, counts = held[0]
        return pa.RecordBatch.from_arrays([_signed(hashes), pa.array(classes, pa.int32()), pa.array(counts)], ["token", "class", "n"])

    for batch in batches:
        for _, _, data, bounds in chunks(batch.column(1)):
            tokens = find_tokens(data, bounds)
            held.append((tokens.hashes, tokens.classes, np.ones(len(tokens.hashes), dtype=np.int64)))
            size += len(tokens.hashes)
            if size > COUNTED:
                held = [_merged(held)]
                size = len(held[0][0])
                if size > COUNTED // 2:
                    yield out()
                    held, size = [], 0
    if held:
        held = [_merged(held)]
        yield out()


def count_tokens(docs: DataFrame) -> DataFrame:
    """Exact corpus counts of ``docs`` (id, text): token hash, class by ending, and n."""
    counted = docs.mapInArrow(_counted, "token long, class int, n long")
    return counted.groupBy("token").agg(F.min("class").alias("class"), F.sum("n").alias("n"))


@dataclass
class Tree:
    """Choices that lead to each item: frequent tokens, then the rare ones of each class, then the groups.

    The first group is that of all classes; its own parent is never looked at.
    """

    parents: np.ndarray  # the group that an item is in
    choices: np.ndarray  # its place there
    shares: np.ndarray  # log shares of the members of each group

    @classmethod
    def grow(cls, classes: np.ndarray, masses: np.ndarray) -> Tree:
        """Groups for items of the given classes and masses; those without any are left out."""
        n = len(masses)
        parents, choices, groups = [0] * (n + 1), [0] * (n + 1), [[0.0] * CLASSES]
        for kind in range(CLASSES):
            own = np.flatnonzero((classes == kind) & (masses > 0))
            heap = list(zip(masses[own].tolist(), own.tolist()))
            heapify(heap)
            size = (len(heap) - 2) % (CLASSES - 1) + 2  # then all other groups are full
            while len(heap) > 1:
                members = [heappop(heap) for _ in range(size)]
                for i, (_, item) in enumerate(members):
                    parents[item], choices[item] = len(groups), i
                heappush(heap, (sum(m for m, _ in members), n + len(groups)))
                groups.append([m for m, _ in members] + [0.0] * (CLASSES - size))
                parents.append(0)
                choices.append(0)
                size = CLASSES
            for mass, item in heap:
                parents[item], choices[item], groups[0][kind] = 0, kind, mass
        shares = np.array(groups)
        shares = np.log(np.maximum(shares / shares.sum(axis=1, keepdims=True), 1e-17)).astype(np.float32)
        return cls(np.array(parents), np.array(choices), shares)

    def paths(self, items: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All choices on the way to ``items``: the item's position, the group, and the place in it."""
        at, found = np.arange(len(items)), []
        while len(at):
            groups = self.parents[items]
            found.append((at, groups, self.choices[items]))
            deeper = groups > 0
            at, items = at[deeper], groups[deeper] + len(self.parents) - len(self.shares)
        return tuple(np.concatenate(x) for x in zip(*found)) if found else (at, at, at)


@dataclass
class Model:
    """What every task needs: frequent tokens with their counts, the tree of choices, and context weights."""

    head: np.ndarray  # sorted hashes
    counts: np.ndarray
    top: np.ndarray  # hashes of the tokens that are a class each, sorted
    rare_sizes: np.ndarray  # add-one totals of each class's rare tokens
    n_tokens: int
    n_distinct: int
    tree: Tree
    weights: np.ndarray

    def classes(self, tokens: Tokens) -> np.ndarray:
        at = np.searchsorted(self.top, tokens.hashes)
        at[at == len(self.top)] = 0
        return np.where(self.top[at] == tokens.hashes, at, tokens.classes) if len(self.top) else tokens.classes

    def contexts(self, tokens: Tokens, classes: np.ndarray) -> np.ndarray:
        """Hashed features of each token's context; the text's beginning counts as a context of its own."""
        n = len(tokens.hashes)
        last = np.zeros(n + 2, dtype=np.uint64)
        kind = np.zeros(n + 2, dtype=np.uint64)
        last[2:], kind[2:] = tokens.hashes, classes + 1
        one, two, one_kind, two_kind = last[1:-1].copy(), last[:-2].copy(), kind[1:-1].copy(), kind[:-2].copy()
        opens = tokens.first[:-1]
        for begin in (one, one_kind, two, two_kind):
            begin[opens] = 0
        seconds = opens[np.diff(tokens.first) > 1] + 1
        two[seconds], two_kind[seconds] = 0, 0
        rows = [one, two * np.uint64(3) + np.uint64(1), one * np.uint64(5) + two * np.uint64(7) + np.uint64(2)]
        rows.append((one_kind * np.uint64(CLASSES + 1) + two_kind) * np.uint64(11) + np.uint64(3))
        return mix(np.stack(rows) + np.uint64(9))

    def known(self, tokens: Tokens) -> tuple[np.ndarray, np.ndarray]:
        """Whether each token is a frequent one, and its place among them if so."""
        if not len(self.head):
            return np.zeros(len(tokens.hashes), dtype=bool), np.zeros(len(tokens.hashes), dtype=np.int64)
        at = np.minimum(np.searchsorted(self.head, tokens.hashes), len(self.head) - 1)
        return self.head[at] == tokens.hashes, at

    def choices(self, tokens: Tokens) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """In batches, all choices that lead to the tokens: token, place chosen, group, and weight rows."""
        classes = self.classes(tokens)
        known, at = self.known(tokens)
        contexts = self.contexts(tokens, classes)
        token, group, place = self.tree.paths(np.where(known, at, len(self.head) + classes))
        last_row = np.uint64(len(self.weights) - 1)  # their number is a power of two
        for i in range(0, len(token), BATCH):
            own, groups = token[i : i + BATCH], group[i : i + BATCH]
            rows = mix(contexts.take(own, axis=1) + groups.astype(np.uint64) * GROUP_FACTOR) & last_row
            yield own, place[i : i + BATCH], groups, rows.view(np.int64)

    def chances(self, groups: np.ndarray, rows: np.ndarray, weights: np.ndarray | None = None) -> np.ndarray:
        """Probabilities of all places in each group, given a context's rows of ``weights`` (those of the model)."""
        weights = self.weights if weights is None else weights
        x = np.take(self.tree.shares, groups, axis=0)
        for r in rows:
            x += np.take(weights, r, axis=0)
        np.clip(x, -40, 40, out=x)
        np.exp(x, out=x)
        x /= (x @ np.ones(CLASSES, dtype=np.float32))[:, None]
        return x

    def log_chances(self, tokens: Tokens) -> np.ndarray:
        """log10 probability of each token, or of all rare ones of its class, given the tokens before it."""
        total = np.zeros(len(tokens.hashes))
        for token, place, groups, rows in self.choices(tokens):
            chosen = self.chances(groups, rows)[np.arange(len(token)), place].astype(np.float64)
            total += np.bincount(token, np.log10(np.maximum(chosen, 1e-30)), len(total))
        return total


def aligned(rows: np.ndarray) -> np.ndarray:
    """A copy in which each row of 16 floats fills one cache line, so that scattered rows are read in less than half the time."""
    space = np.empty(rows.size + CACHE_LINE // 4, dtype=np.float32)
    begin = -space.ctypes.data % CACHE_LINE // 4
    copy = space[begin : begin + rows.size].reshape(rows.shape)
    copy[:] = rows
    return copy


class Visits:
    """The distinct weight rows among those of a batch of choices (features by choices), in ascending order."""

    def __init__(self, rows: np.ndarray):
        n = rows.size
        bits = n.bit_length()
        # Each row number carries its place, as plain numbers sort much faster than an index of them.
        keys = np.sort((rows.ravel() << bits) | np.arange(n))
        order, ordered = keys & ((1 << bits) - 1), keys >> bits
        self.new = np.ones(n, dtype=bool)
        np.not_equal(ordered[1:], ordered[:-1], out=self.new[1:])
        first = np.flatnonzero(self.new)
        self.rows, self.times = ordered.take(first), np.diff(first, append=n)
        self.number = np.cumsum(self.new) - 1
        self.choice = np.tile(np.arange(rows.shape[1]), len(rows)).take(order)
        back = np.empty(n, dtype=np.int64)
        back[order] = self.number
        self.back = back.reshape(rows.shape)

    def sums(self, values: np.ndarray) -> np.ndarray:
        """For each distinct row the sum of the ``values`` (one vector for each choice) of all choices that use it."""
        total = values.take(self.choice[self.new], axis=0)
        again = np.flatnonzero(~self.new)
        if len(again):
            owner = self.number.take(again)
            first = np.flatnonzero(np.diff(owner, prepend=-1))
            owner = owner.take(first)
            more = values.take(self.choice.take(again), axis=0).astype(np.float64)
            total[owner] = total.take(owner, axis=0) + np.add.reduceat(more, first, axis=0)
        return total


def _followed(model) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """One task's pass of gradient updates; gives its weights times the visits of their rows, and the visits."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = replace(model.value, weights=aligned(model.value.weights))
        energy = aligned(np.full(own.weights.shape, INERTIA, dtype=np.float32))
        visits = np.zeros(len(own.weights), dtype=np.float32)
        for batch in batches:
            for _, _, data, bounds in chunks(batch.column(1)):
                for token, place, groups, rows in own.choices(find_tokens(data, bounds)):
                    met = Visits(rows)
                    weights = own.weights.take(met.rows, axis=0)
                    slope = own.chances(groups, met.back, weights)
                    slope[np.arange(len(token)), place] -= 1
                    total = met.sums(slope)
                    visits[met.rows] += met.times
                    for i in range(0, len(total), UPDATED):
                        at, step = met.rows[i : i + UPDATED], total[i : i + UPDATED]
                        moved = energy.take(at, axis=0)
                        moved += step * step
                        energy[at] = moved
                        step *= np.float32(RATE)
                        step /= np.sqrt(moved, out=moved)
                        own.weights[at] = np.subtract(weights[i : i + UPDATED], step, out=step)
        if visits.any():
            packed = np.append((own.weights * visits[:, None]).ravel(), visits).astype("<f4")
            yield pa.RecordBatch.from_arrays([pa.array([packed.tobytes()], pa.binary())], ["part"])

    return run


def train(docs: DataFrame, counts: DataFrame) -> Model:
    """A model of the texts of ``docs`` (id, text), whose token counts are given."""
    n_tokens, n_distinct = (x or 0 for x in counts.agg(F.sum("n"), F.count("*")).first())
    head = counts.where(F.col("n") >= n_tokens * HEAD_SHARE).toPandas()
    hashes = head["token"].to_numpy(dtype=np.int64).view(np.uint64)
    order = np.argsort(hashes)
    frequent = head[hashes != END].sort_values(["n", "token"], ascending=False)["token"][:TOP_WORDS]
    top = np.sort(frequent.to_numpy(dtype=np.int64).view(np.uint64))
    single = F.lit(None).cast("int")
    for i, token in enumerate(top.view(np.int64).tolist()):
        single = F.when(F.col("token") == token, i).otherwise(single)
    rare = counts.where(F.col("n") < n_tokens * HEAD_SHARE)
    sizes = np.ones(CLASSES)
    for kind, n, distinct in rare.groupBy(F.coalesce(single, "class").alias("class")).agg(F.sum("n"), F.count("*")).collect():
        sizes[kind] += n + distinct
    hashes, own = hashes[order], head["n"].to_numpy(dtype=np.int64)[order]
    n_contexts = min(max(FEWEST_CONTEXTS, 1 << int(n_distinct).bit_length()), MOST_CONTEXTS)
    weights = np.zeros((n_contexts, CLASSES), dtype=np.float32)
    model = Model(hashes, own, top, sizes, n_tokens, n_distinct, None, weights)
    classes = model.classes(Tokens(hashes, head["class"].to_numpy(dtype=np.int64)[order], None))
    # A class that is a single token has no rare ones.
    single_class = np.isin(np.arange(CLASSES), classes[np.isin(hashes, np.append(top, END))])
    masses = np.append(own + 1.0, np.where(single_class | (np.arange(CLASSES) < TOP_WORDS), 0.0, sizes))
    model.tree = Tree.grow(np.append(classes, np.arange(CLASSES)), masses)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    # Every pass gives a whole set of weights, so their number follows the tokens and not the partitions.
    n_passes = max(docs.sparkSession.sparkContext.defaultParallelism, n_tokens // PASS_TOKENS)
    total = tree_sum(docs.coalesce(n_passes).mapInArrow(_followed(shared), "part binary"), "<f4")
    if total is not None:
        visits = total[-n_contexts:, None]
        model.weights = (total[:-n_contexts].reshape(weights.shape) / np.maximum(visits, 1)).astype(np.float32)
    return model


ROW = "row_key long, token long, n long, is_text int, n_tokens long, n_known long, log_counts double, log_classes double"


def _scored(model) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """For each text a row with the sums over frequent tokens, and a row for each of its rarer tokens."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = replace(model.value, weights=aligned(model.value.weights))
        log_sizes = np.log10(own.rare_sizes)
        log_counts = np.log10(own.counts + 1.0)
        for batch in batches:
            for row, end, data, bounds in chunks(batch.column(1)):
                tokens = find_tokens(data, bounds)
                classes = own.classes(tokens)
                n = len(classes)
                text = np.repeat(np.arange(end - row), np.diff(tokens.first))
                known, at = own.known(tokens)
                sums = np.where(known, log_counts[at], 0.0) if len(own.head) else np.zeros(n)
                # Counts are added to these for all tokens, but matter to the model among rare ones only.
                log_classes = own.log_chances(tokens) - np.where(known, sums, log_sizes[classes])
                up, _ = powers(n + 1)
                order = np.arange(n) - tokens.first[text]
                total = np.zeros(n + 1, dtype=np.uint64)
                np.cumsum(tokens.hashes * up[order], out=total[1:])
                keys = mix(total[tokens.first[1:]] - total[tokens.first[:-1]])
                rare = np.flatnonzero(~known)
                rare = rare[np.lexsort((tokens.hashes[rare], text[rare]))]
                new = np.ones(len(rare), dtype=bool)
                new[1:] = (tokens.hashes[rare[1:]] != tokens.hashes[rare[:-1]]) | (text[rare[1:]] != text[rare[:-1]])
                begins = np.flatnonzero(new)
                times = np.diff(np.append(begins, len(rare)))
                rare = rare[begins]
                n_texts, zeros = end - row, np.zeros(len(rare))
                owner = np.concatenate([np.arange(n_texts), text[rare]])
                ids = batch.column(0).slice(row, n_texts)
                join = lambda a, b, kind: pa.array(np.concatenate([a, b]).astype(kind))
                yield pa.RecordBatch.from_arrays(
                    [
                        ids.take(pa.array(owner)),
                        _signed(keys[owner]),
                        _signed(np.concatenate([keys, tokens.hashes[rare]])),  # a text's row spreads by its own key
                        join(np.zeros(n_texts), times, np.int64),
                        join(np.ones(n_texts), zeros, np.int32),
                        join(np.diff(tokens.first), zeros, np.int64),
                        join(sums_by_text(known.astype(np.int64), tokens.first), zeros, np.int64),
                        join(sums_by_text(sums, tokens.first), zeros, np.float64),
                        join(sums_by_text(log_classes, tokens.first), zeros, np.float64),
                    ],
                    ["id", *[field.split()[0] for field in ROW.split(", ")]],
                )

    return run


def score_texts(docs: DataFrame, learn_from: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: token counts, ``base_score`` and ``score``, both log10 probabilities of the text.

    ``base_score`` is that of add-one single-token frequencies, ``score`` that of the model; both learn
    from ``learn_from``, a table with the same columns. A null or empty text is its end token alone.
    Repeated rows and null ids are kept; other columns take no part. With nothing to learn from, all
    tokens are unknown and classes equally likely.
    """
    pick = lambda df: df.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    source, known = pick(docs), pick(learn_from)
    counts = checkpointed(count_tokens(known))
    model = train(known, counts)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    rows = source.mapInArrow(_scored(shared), f"id {source.schema['id'].dataType.simpleString()}, {ROW}")
    rare = counts.where(F.col("n") < model.n_tokens * HEAD_SHARE).select("token", F.col("n").alias("c"))
    found = F.when(F.col("c").isNotNull(), F.col("n"))
    sums = (
        rows.join(rare, "token", "left")
        .groupBy("id", "row_key")
        .agg(
            F.sum("is_text").alias("copies"),
            F.sum("n_tokens").alias("n_tokens"),
            (F.sum("n_known") + F.coalesce(F.sum(found), F.lit(0))).alias("n_known"),
            (F.sum("log_counts") + F.coalesce(F.sum(found * F.log10(F.col("c") + 1.0)), F.lit(0.0))).alias("log_counts"),
            F.sum("log_classes").alias("log_classes"),
        )
    )
    # Equal rows were summed together; each gets its share, as often as it came.
    share = lambda name: F.col(name) / F.col("copies")
    total = float(np.log10(model.n_tokens + model.n_distinct + 1.0))
    return sums.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select(
        F.col("id").alias(id_col),
        share("n_tokens").cast("long").alias("n_tokens"),
        share("n_known").cast("long").alias("n_known"),
        F.lit(model.n_tokens).cast("long").alias("train_tokens"),
        (share("log_counts") - share("n_tokens") * total).alias("base_score"),
        (share("log_counts") + share("log_classes")).alias("score"),
    )
