"""Words that differ by one letter, and the frequent form that a rare spelling belongs to.

Each word is described by how often it has letters of each letter group. One inserted, deleted or
replaced letter changes these counts by one surplus and one deficit at most. The words of a
task form a trie over successive counts; all words walk down it at once, each spending a surplus and a
deficit of one along its path, and the words at the leaves that they reach are compared letter by letter.

The trie's upper levels deal the words out to tasks: a word lives in the
part of its own counts and also visits the parts that one surplus and one deficit lead to.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from faresettle.session import checkpointed

LETTERS = re.compile(rb"[a-z\xc0-\xff]+")
MIN_LETTERS = 6
MIN_COUNT = 5
#: A word is a form of a rarer near one if it occurs this many times as often.
FORM_FACTOR = 5
#: The trie's upper levels count wide groups of frequent letters, whose counts vary most, and deal out the words.
UPPER = ("eiéèêë", "nrs", "atàáâä")
#: Each level below counts the letters whose code point leaves the same rest when divided by this.
GROUPS = 20
#: Letters up to which words are compared as rows of a table, rather than one by one.
WIDTH = 40
#: Letters at either end; one changed letter leaves the words' first or last ones equal.
END = MIN_LETTERS // 2
#: Residents of one task; a part with more is dealt into blocks, each visited by all who visit the part.
BLOCK_WORDS = 20_000
#: Different words that a task counts before it hands them on, and pairs that are compared at once.
HELD_WORDS = 100_000
COMPARED = 1 << 18


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def handed_on() -> pa.RecordBatch:
        words = pa.array([w.decode("latin-1") for w in held], pa.string())
        return pa.RecordBatch.from_arrays([words, pa.array(held.values(), pa.int64())], ["word", "n"])

    held: Counter = Counter()
    for batch in batches:
        for text in batch.column(0):
            # One byte for each code point; those beyond Latin-1 are no letters here.
            held.update(LETTERS.findall((text.as_py() or "").encode("latin-1", "replace").lower()))
            if len(held) > HELD_WORDS:
                yield handed_on()
                held.clear()
    yield handed_on()


def count_words(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """(word, n) over all texts: runs of Latin letters (A-Z and U+00C0 to U+00FF), with A-Z in lower case."""
    texts = docs.select(F.col(text_col).cast("string"))
    return texts.mapInArrow(_counted, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


class Letters:
    """Words as Latin-1 bytes: their letter counts, and comparisons of many pairs at once."""

    def __init__(self, words: list[str]):
        self.words = [w.encode("latin-1") for w in words]
        self.lengths = np.array([len(w) for w in self.words], dtype=np.int64)
        every = np.frombuffer(b"".join(self.words), dtype=np.uint8) % GROUPS
        places = np.repeat(np.arange(len(words)) * GROUPS, self.lengths) + every
        self.counts = np.bincount(places, minlength=len(words) * GROUPS).reshape(-1, GROUPS)
        self.ahead = self._table(w[:WIDTH] for w in self.words)
        self.back = self._table(w[: -WIDTH - 1 : -1] for w in self.words)
        self.first, self.last = (self._table((w[:END] for w in ws), 4).view(np.uint32)[:, 0] for ws in (self.words, [w[::-1] for w in self.words]))

    @staticmethod
    def _table(words, width: int = WIDTH) -> np.ndarray:
        return np.frombuffer(b"".join(w.ljust(width, b"\0") for w in words), dtype=np.uint8).reshape(-1, width)

    def one_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Places where one inserted, deleted or replaced letter turns ``left`` into ``right``.

        The words differ, and their lengths by one at most.
        """
        likely = np.flatnonzero((self.first[left] == self.first[right]) | (self.last[left] == self.last[right]))
        left, right = left[likely], right[likely]
        longest = np.maximum(self.lengths[left], self.lengths[right])
        same = np.zeros(len(left), dtype=np.int64)
        for table in (self.ahead, self.back):
            same += (table[left] != table[right]).argmax(axis=1)
        near = same >= longest - 1
        for i in np.flatnonzero(longest > WIDTH):
            near[i] = _one_apart(self.words[left[i]], self.words[right[i]])
        return likely[near]


def _one_apart(a: bytes, b: bytes) -> bool:
    a, b = sorted((a, b), key=len)
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[i:] == b[i + 1 :] or a[i + 1 :] == b[i + 1 :]


def trie_neighbours(residents: np.ndarray, visitors: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs (resident, visitor) of rows whose counts differ by a surplus and a deficit of one at most.

    The trie's nodes on a level are runs of sorted residents with equal counts up to there. All visitors go
    down together: each step multiplies their places by the children that are still within their budgets.
    """
    order = np.lexsort(residents.T[::-1])
    counts = residents[order]
    node = np.zeros(len(counts), dtype=np.int64)
    who = np.arange(len(visitors))
    at, surplus, deficit = (np.zeros(len(visitors), dtype=np.int64) for _ in range(3))
    for level in range(counts.shape[1]):
        # Children in order of node and count; a key names each one.
        key = node * 512 + counts[:, level]
        children, node = np.unique(key, return_inverse=True)
        own = at * 512 + visitors[who, level]
        found = []
        for step, allowed in ((0, None), (1, surplus == 0), (-1, deficit == 0)):
            tried = np.arange(len(who)) if allowed is None else np.flatnonzero(allowed)
            wanted = own[tried] + step
            child = np.minimum(np.searchsorted(children, wanted), len(children) - 1)
            there = (children[child] == wanted) & (visitors[who[tried], level] + step >= 0)
            tried = tried[there]
            found.append((who[tried], child[there], surplus[tried] + (step > 0), deficit[tried] + (step < 0)))
        who, at, surplus, deficit = (np.concatenate(x) for x in zip(*found))
    begins = np.searchsorted(node, np.arange(int(node.max(initial=-1)) + 2))
    sizes = (begins[1:] - begins[:-1])[at] if len(at) else at
    done = np.cumsum(sizes)
    first = 0
    while first < len(at):
        last = max(first + 1, int(np.searchsorted(done, (done[first - 1] if first else 0) + COMPARED, side="right")))
        n = sizes[first:last]
        inside = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        yield order[np.repeat(begins[at[first:last]], n) + inside], np.repeat(who[first:last], n)
        first = last


def _near(part: pa.Table) -> pa.Table:
    """Near words of one part, each pair in both directions: (word, near, near_n)."""
    words, n = part["word"].combine_chunks(), part["n"].to_numpy()
    letters = Letters(words.to_pylist())
    home = part["home"].to_numpy().astype(bool)
    live, pairs = np.flatnonzero(home), []
    for resident, visitor in trie_neighbours(letters.counts[live], letters.counts) if len(live) else ():
        resident = live[resident]
        # Two residents meet twice.
        once = ~home[visitor] | (resident < visitor)
        resident, visitor = resident[once], visitor[once]
        near = letters.one_apart(resident, visitor)
        pairs.append((resident[near], visitor[near]))
    a, b = (np.concatenate([p[i] for p in pairs]) if pairs else np.zeros(0, dtype=np.int64) for i in (0, 1))
    word, near = np.concatenate([a, b]), np.concatenate([b, a])
    return pa.table({"word": words.take(pa.array(word)), "near": words.take(pa.array(near)), "near_n": pa.array(n[near])})


def _moves() -> list[list[int]]:
    """Changes of the upper counts within the budgets that point up; the others are found from the other side."""
    unit = np.eye(len(UPPER), dtype=int)
    moves = [u for u in unit] + [unit[i] - unit[j] for i in range(len(UPPER)) for j in range(i + 1, len(UPPER))]
    return [m.tolist() for m in moves]


def near_words(words: DataFrame) -> DataFrame:
    """(word, near, near_n) for all words of ``words`` (word, n) that are one letter apart, in both directions."""
    upper = [F.length("word") - F.length(F.translate("word", letters, "")) for letters in UPPER]
    placed = words.select("word", "n", F.array(*upper).alias("counts"))
    sizes = placed.groupBy("counts").agg(F.ceil(F.count(F.lit(1)) / BLOCK_WORDS).cast("int").alias("blocks"))
    visits = [F.struct(F.array(*[F.col("counts")[i] + m[i] for i in range(len(UPPER))]).alias("part"), F.lit(False).alias("home")) for m in _moves()]
    own = F.struct(F.col("counts").alias("part"), F.lit(True).alias("home"))
    dealt = placed.select("word", "n", F.inline(F.array(own, *visits))).join(sizes.withColumnRenamed("counts", "part"), "part")
    # A word lives in one block of its part and visits the others.
    block = F.pmod(F.xxhash64("word"), F.col("blocks")).cast("int")
    dealt = dealt.select("word", "n", "part", "home", block.alias("own_block"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"))
    # Residents of two blocks meet in the higher one only.
    dealt = dealt.where(~F.col("home") | (F.col("block") >= F.col("own_block")))
    dealt = dealt.select("word", "n", (F.col("home") & (F.col("block") == F.col("own_block"))).alias("home"), "part", "block")
    return dealt.groupBy("part", "block").applyInArrow(_near, "word string, near string, near_n long")


def last_forms(forms: DataFrame) -> DataFrame:
    """(word, root) for ``forms`` (word, form): where each word ends when forms are followed to the last.

    Every round doubles the steps taken. A form is ``FORM_FACTOR`` times as frequent, so chains are short.
    """
    steps = checkpointed(forms.select("word", F.col("form").alias("root")))
    while True:
        onward = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = checkpointed(steps.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        steps = moved.select("word", "root")
        if not moved.where("moved").head(1):
            return steps


def spelling_variants(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """One row for each word of ``docs`` with ``MIN_LETTERS`` letters and ``MIN_COUNT`` occurrences or more.

    ``n`` counts the word, ``n_near`` the words one letter apart. ``form`` is the most frequent of those
    (the first in order, if several are), if it occurs ``FORM_FACTOR`` times as often; ``root`` is where
    forms lead in the end. Null and empty texts have no words, repeated rows count each time, and other
    columns take no part.
    """
    words = count_words(docs, text_col).where((F.length("word") >= MIN_LETTERS) & (F.col("n") >= MIN_COUNT))
    words = checkpointed(words)
    best = F.min(F.struct((-F.col("near_n")).alias("rank"), "near"))
    near = near_words(words).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    named = words.join(near, "word", "left").select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), "best")
    is_form = -F.col("best.rank") >= FORM_FACTOR * F.col("n")
    named = checkpointed(named.select("word", "n", "n_near", F.when(is_form, F.col("best.near")).alias("form"), F.when(is_form, -F.col("best.rank")).alias("form_n")))
    roots = last_forms(named.where("form IS NOT NULL"))
    return named.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
