"""Find passages of test items in training texts with a generalised suffix automaton.

The automaton holds every run of words of all test items. Training words stream through it, and after each word
it knows the longest run ending there that occurs in some item. A run of ``window`` words or more (or a whole
item that is shorter) is a leak. Items that are too many for one automaton are searched in parts.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.words import Words, mix, pieces, spare_name

# a span has its code points and the numbers of its words
FOUND = "n_words long, n_hit long, items array<string>, spans array<struct<start:int,end:int,first:int,last:int>>"
MOST_WORDS = 500_000  # of one automaton, which takes about 0.9 KB a word in every task


class ItemAutomaton:
    """Suffix automaton over the word sequences of several items."""

    def __init__(self, items: Iterable[tuple[str | None, list[bytes]]], window: int = 13):
        self.window = window
        self.next: list[dict[bytes, int]] = [{}]
        self.link, self.length = [-1], [0]
        self.shortest = window
        items = [(name, words) for name, words in items if words]
        for _, words in items:
            last = 0
            for word in words:
                last = self._extend(last, word)
        # items by state: those with a whole window (or, if shorter, the whole item) ending there
        self.ends: list[set | None] = [None] * len(self.next)
        self.short: dict[int, int] = {}
        for name, words in items:
            need = min(window, len(words))
            self.shortest = min(self.shortest, need)
            state = 0
            for i, word in enumerate(words):
                state = self.next[state][word]
                # the shortest state whose runs include the last `need` words
                while self.length[self.link[state]] >= need if state else False:
                    state = self.link[state]
                if i + 1 >= need:
                    self.ends[state] = (self.ends[state] or set()) | {name}
                    if need < window:
                        self.short[state] = need
        self.above = [self._leaks_above(s) for s in range(len(self.next))]
        pairs = [w for _, words in items for w in zip(words, words[1:])]
        hashes = lambda ws: Words(pa.array([w.decode() for w in ws], pa.string())).hash
        self.vocabulary = np.unique(hashes({w for _, words in items for w in words})) if items else np.zeros(0, np.uint64)
        self.pairs = np.unique(pair_hash(hashes([a for a, _ in pairs]), hashes([b for _, b in pairs]))) if pairs else np.zeros(0, np.uint64)

    def _add(self, length: int, follow: dict, link: int) -> int:
        self.next.append(follow)
        self.length.append(length)
        self.link.append(link)
        return len(self.next) - 1

    def _split(self, state: int, word: bytes, target: int) -> int:
        """A copy of ``target`` for the runs no longer than those of ``state`` plus ``word``."""
        copy = self._add(self.length[state] + 1, dict(self.next[target]), self.link[target])
        self.link[target] = copy
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = copy
            state = self.link[state]
        return copy

    def _extend(self, last: int, word: bytes) -> int:
        known = self.next[last].get(word)
        if known is not None:
            return known if self.length[known] == self.length[last] + 1 else self._split(last, word, known)
        new, state = self._add(self.length[last] + 1, {}, 0), last
        while state >= 0 and word not in self.next[state]:
            self.next[state][word] = new
            state = self.link[state]
        if state >= 0:
            target = self.next[state][word]
            self.link[new] = target if self.length[target] == self.length[state] + 1 else self._split(state, word, target)
        return new

    def _leaks_above(self, state: int) -> list[int]:
        """States on the way to the root, from ``state`` on, that mark a window or a short item."""
        found = []
        while state > 0:
            if self.ends[state]:
                found.append(state)
            state = self.link[state]
        return found

    def leaks(self, words: list[bytes]) -> tuple[np.ndarray, set]:
        """Which words stand in an occurrence of a window, and the items with such windows."""
        hit, found = np.zeros(len(words), bool), set()
        state = length = 0
        for i, word in enumerate(words):
            while state and word not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            if word in self.next[state]:
                state, length = self.next[state][word], length + 1
            for s in self.above[state]:
                need = self.short.get(s, self.window)
                if length >= need:
                    hit[i + 1 - need : i + 1] = True
                    found |= self.ends[s]
        return hit, found


def pair_hash(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return mix(first * np.uint64(3) + second)


def among(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which values occur in the sorted array ``known``."""
    if not len(known):
        return np.zeros(len(values), bool)
    return known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values


def _search(automaton: ItemAutomaton, texts: pa.Array) -> pa.StructArray:
    words = Words(texts)
    n_words = np.diff(words.first)
    n_hit = np.zeros(len(texts), np.int64)
    items: list[set] = [set() for _ in range(len(texts))]
    spans: list[list] = [[] for _ in range(len(texts))]
    # a leak lies in a stretch of words, of one text, whose neighbouring pairs all occur in the items
    joined = np.zeros(len(words.hash), bool)
    if len(joined) > 1:
        same = words.text[1:] == words.text[:-1]
        joined[1:] = same & among(pair_hash(words.hash[:-1], words.hash[1:]), automaton.pairs)
    opens = np.flatnonzero(~joined)
    closes = np.append(opens[1:], len(joined)) if len(opens) else opens
    long = closes - opens >= automaton.shortest
    if automaton.shortest == 1:
        long &= (closes - opens > 1) | among(words.hash[opens], automaton.vocabulary)
    for a, b in zip(opens[long].tolist(), closes[long].tolist()):
        hit, found = automaton.leaks([words.word(i) for i in range(a, b)])
        if not found:
            continue
        t = int(words.text[a])
        n_hit[t] += int(hit.sum())
        items[t] |= found
        edge = np.flatnonzero(np.diff(np.concatenate([[0], hit, [0]])))
        base, nth = words.edges[t], a - int(words.first[t])
        at = lambda byte: len(words.bytes[base:byte].tobytes().decode())  # code points before a byte
        for i, j in zip(edge[::2].tolist(), edge[1::2].tolist()):
            spans[t].append({"start": at(words.start[a + i]), "end": at(words.end[a + j - 1]), "first": nth + i, "last": nth + j})
    return pa.StructArray.from_arrays(
        [
            pa.array(n_words, pa.int64()),
            pa.array(n_hit, pa.int64()),
            pa.array([sorted(i for i in s if i is not None) for s in items], pa.list_(pa.string())),
            pa.array(spans, pa.list_(pa.struct([(name, pa.int32()) for name in ("start", "end", "first", "last")]))),
        ],
        ["n_words", "n_hit", "items", "spans"],
    )


def item_parts(items: Iterable[tuple[str | None, str | None]], window: int, most_words: int) -> Iterator[list[tuple[str | None, list[bytes]]]]:
    """Names and words of the items in parts of at most ``most_words`` words, at least one part.

    A longer item is cut into pieces that overlap by a word less than a window, so each window is whole in one.
    """
    most_words = max(most_words, window)
    part, size = [], 0
    for name, body in items:
        words = Words(pa.array([body or ""], pa.string()))
        n, at = len(words.start), 0
        while at == 0 or n - at >= window:
            piece = [words.word(i) for i in range(at, min(n, at + most_words))]
            if size + len(piece) > most_words:
                yield part
                part, size = [], 0
            part.append((name, piece))
            size += len(piece)
            at += most_words - window + 1
    yield part


def _automata(items: DataFrame, key: str, text: str, window: int, most_words: int) -> list[Broadcast]:
    rows = items.select(F.col(key).cast("string"), F.col(text)).distinct().toLocalIterator()
    share = items.sparkSession.sparkContext.broadcast
    return [share(ItemAutomaton(part, window)) for part in item_parts(rows, window, most_words)]


def _finder(shared: Broadcast) -> Callable[[Column], Column]:
    @F.arrow_udf(FOUND)
    def search(texts: pa.Array) -> pa.Array:
        found = [_search(shared.value, part) for _, part in pieces(texts)]
        return pa.concat_arrays(found) if found else _search(shared.value, texts)

    return search


def leak_finder(items: DataFrame, key: str = "item_id", text: str = "text", window: int = 13) -> Callable[[Column], Column]:
    """A function that maps a text column to ``n_words, n_hit, items, spans``, as :func:`find_leaks` describes them.

    All items go into one automaton, which every task holds; :func:`find_leaks` takes items of any number.
    """
    return _finder(_automata(items, key, text, window, sys.maxsize)[0])


def _leaking(shared: Broadcast):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in pieces(batch.column(1)):
                found = _search(shared.value, texts)
                rows = pa.RecordBatch.from_arrays([batch.column(0).slice(at, len(texts)), found], ["node", "found"])
                yield rows.filter(pc.greater(found.field("n_hit"), 0))

    return search


def joined_finds(finds: list[dict]) -> dict:
    """What searches of one text for several parts of the items found, as one search for all would."""
    spans: list[dict] = []
    for span in sorted((s for f in finds for s in f["spans"]), key=lambda s: s["first"]):
        if spans and span["first"] <= spans[-1]["last"]:
            if span["last"] > spans[-1]["last"]:
                spans[-1] |= {"end": span["end"], "last": span["last"]}
        else:
            spans.append(dict(span))
    names = sorted({i for f in finds for i in f["items"]})
    return {"n_words": finds[0]["n_words"], "n_hit": sum(s["last"] - s["first"] for s in spans), "items": names, "spans": spans}


def find_leaks(
    docs: DataFrame, items: DataFrame, into: str = "_found", text: str = "text",
    item_key: str = "item_id", item_text: str = "text", window: int = 13, most_words: int = MOST_WORDS,
) -> DataFrame:
    """The documents with a column ``into`` of ``n_words, n_hit, items, spans``.

    ``n_hit`` counts the words inside any occurrence of a window of ``window`` consecutive item words (an item of
    fewer words is one window), ``items`` lists the items concerned, and ``spans`` the code-point ranges to cut.
    A column that is already called ``into`` is replaced; all others stay.
    Null and wordless items are never found, null texts have no words, repeated items count once, and an item
    without an id is found but not listed.

    An automaton travels to every task, so it holds ``most_words`` words at most. More items make several, and each
    is a further pass over the documents, of which only those with leaks are kept and looked up by their text.
    """
    first, *others = _automata(items, item_key, item_text, window, most_words)
    found = docs.withColumn(into, _finder(first)(F.col(text)))
    if not others:
        return found
    own = F.unhex(F.md5(F.col(text)))
    texts = docs.filter(F.col(text).isNotNull()).select(own.alias("node"), text)
    more = reduce(DataFrame.unionAll, [texts.mapInArrow(_leaking(part), f"node binary, found struct<{FOUND}>") for part in others])
    node, rest = spare_name(found, "_node"), spare_name(found, "_more")
    more = more.groupBy(F.col("node").alias(node)).agg(F.collect_set("found").alias(rest))

    @F.arrow_udf(FOUND)
    def together(one: pa.Array, more: pa.Array) -> pa.Array:
        rows = [joined_finds([a, *b]) if b else a for a, b in zip(one.to_pylist(), more.to_pylist())]
        return pa.array(rows, one.type)

    return found.join(more, own == F.col(node), "left").withColumn(into, together(F.col(into), F.col(rest))).drop(node, rest)


def is_contaminated(found: Column, one_in: int = 20) -> Column:
    """Whether leaked words make up at least one in ``one_in`` of a text."""
    return (found["n_hit"] > 0) & (one_in * found["n_hit"] >= found["n_words"])


def cut_spans(text: Column, spans: Column) -> Column:
    """The text without the given code-point ranges (ascending, not overlapping)."""
    ends = F.concat(F.array(F.lit(0)), F.transform(spans, lambda s: s["end"]))
    starts = F.concat(F.transform(spans, lambda s: s["start"]), F.array(F.length(text)))
    return F.array_join(F.zip_with(ends, starts, lambda a, b: F.substring(text, a + 1, b - a)), "")


def decontaminate(docs: DataFrame, items: DataFrame, text: str = "text", one_in: int = 20) -> DataFrame:
    """Drop the documents that leaked words fill to the limit, and cut shorter leaks out of the others."""
    into = spare_name(docs, "found")
    searched = find_leaks(docs, items, into, text).filter(~is_contaminated(F.col(into), one_in))
    spans = F.col(into)["spans"]
    return searched.withColumn(text, F.when(F.size(spans) > 0, cut_spans(F.col(text), spans)).otherwise(F.col(text))).drop(into)
