"""Exact token counts of texts and of all their prefixes, without encoding again.

Byte-pair encoding has a useful property: whether two tokens may stand side by side depends on these two alone.
So the last token of the encoding of every prefix follows from the prefixes before it, and

    count(prefix) = count(prefix without its last token) + 1.

One pass over a stretch of text gives the count at each of its prefixes. Where no vocabulary entry spans two
neighbouring characters (before a blank, around a line break) the text falls apart into independent stretches;
equal stretches share their counts.
"""

from __future__ import annotations

import os
import re
from bisect import bisect_right
from collections.abc import Callable, Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

MODEL = "piece_bpe_32k.model"
BLANK = "▁"  # stands for a space in the vocabulary
MOST_CACHED = 1_000_000


TAIL = 4


class Endings(dict):
    """Lengths of the vocabulary entries that a text may end with, longest first, by its last ``TAIL`` characters.

    Lengths up to ``TAIL`` are certain; longer entries only share these characters. A single character always counts.
    """

    def __init__(self, vocabulary: dict[str, float]):
        super().__init__()
        self.vocabulary = vocabulary
        self.longer: dict[str, set[int]] = {}
        for piece in vocabulary:
            if len(piece) > TAIL:
                self.longer.setdefault(piece[-TAIL:], set()).add(len(piece))

    def __missing__(self, tail: str) -> tuple[int, ...]:
        if len(self) >= MOST_CACHED:
            self.clear()
        short = (n for n in range(TAIL, 1, -1) if tail[-n:] in self.vocabulary)
        found = self[tail] = (*sorted(self.longer.get(tail, ()), reverse=True), *short, 1)
        return found


class PrefixCounts(dict):
    """Token count of a stretch of normalised text, by stretch; computed when first asked for."""

    def __init__(self, model_file: str):
        import sentencepiece

        super().__init__()
        self.model = model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        ids = [i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
        self.rank = {model.id_to_piece(i): model.get_score(i) for i in ids}
        self.endings = Endings(self.rank)
        inner = {pair for piece in self.rank for pair in zip(piece, piece[1:])}
        if any(b == BLANK != a for a, b in inner) or any("\n" in pair for pair in inner):
            raise ValueError("this vocabulary has entries that span words; texts cannot be cut into stretches")
        self.pairs: dict[tuple[str, str], bool] = {}

    def merged(self, text: str) -> list[str]:
        """Byte-pair encoding by its definition: join the neighbours with the best score, leftmost first."""
        parts = list(text)
        while True:
            best = max(((self.rank[a + b], -i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.rank), default=None)
            if best is None:
                return parts
            i = -best[1]
            parts[i : i + 2] = [parts[i] + parts[i + 1]]

    def may_follow(self, a: str, b: str) -> bool:
        """Whether the encoding of two tokens' text is these two; an empty ``a`` stands for the start."""
        known = self.pairs.get((a, b))
        if known is None:
            if len(self.pairs) >= MOST_CACHED:
                self.pairs.clear()
            known = self.pairs[a, b] = self.merged(a + b) == ([a, b] if a else [b])
        return known

    def prefixes(self, stretch: str) -> list[int]:
        """Token counts of ``stretch[:1], stretch[:2], ..``; a character outside the vocabulary counts its bytes."""
        counts, last = [0], [""]
        rank, pairs, endings = self.rank, self.pairs, self.endings
        padded = "\0" * (TAIL - 1) + stretch
        for end in range(1, len(stretch) + 1):
            for length in endings[padded[end - 1 : end - 1 + TAIL]]:
                start = end - length
                if start < 0:
                    continue
                token = stretch[start:end]
                if length > TAIL and token not in rank:
                    continue
                before = last[start]
                follows = pairs.get((before, token))
                if follows or follows is None and self.may_follow(before, token):
                    counts.append(counts[start] + (1 if length > 1 or token in rank else len(token.encode())))
                    last.append(token)
                    break
        return counts[1:]

    def __missing__(self, stretch: str) -> int:
        if len(self) >= MOST_CACHED:
            self.clear()
        count = self[stretch] = self.prefixes(stretch)[-1] if stretch else 0
        return count

    def stretches(self, text: str) -> list[str]:
        """The normalised text, cut where no vocabulary entry can lie across."""
        text = self.model.normalize(text)
        if BLANK * 2 in text:
            return re.findall(f"{BLANK}+[^{BLANK}\n]*|[^{BLANK}\n]+|\n", text)
        return text.replace(BLANK, " " + BLANK).replace("\n", " \n ").split(" ")

    def at_every_prefix(self, text: str) -> list[int]:
        """Token counts of all prefixes of the normalised text, from one character on."""
        counts, before = [], 0
        for stretch in self.stretches(text):
            inner = self.prefixes(stretch)
            counts += [before + n for n in inner]
            before = counts[-1] if counts else 0
        return counts

    def fitting(self, stretches: Sequence[str], upto: Sequence[int], limit: int) -> int:
        """Characters of the longest normalised prefix with at most ``limit`` tokens, from the running counts."""
        whole = bisect_right(upto, limit)
        kept = sum(map(len, stretches[:whole]))
        if whole < len(stretches):
            left = limit - (upto[whole - 1] if whole else 0)
            kept += max((i + 1 for i, n in enumerate(self.prefixes(stretches[whole])) if n <= left), default=0)
        return kept


_models: dict[str, PrefixCounts] = {}  # per Python process, so that tasks share what they have counted


def prefix_counts(model_file: str) -> PrefixCounts:
    if model_file not in _models:
        _models[model_file] = PrefixCounts(model_file)
    return _models[model_file]


def token_counter(model_file: str | None = None, limit: int = 4096) -> Callable[[Column], Column]:
    """A function that maps a text column to ``n_tokens`` and ``n_fitting``.

    ``n_tokens`` is the length of the text's encoding without begin or end tokens, ``n_fitting`` the characters of
    its longest prefix, in normalised form, that has at most ``limit`` tokens. Null counts as empty, which has no
    tokens. The model file must be readable on every executor; it defaults to a file in ``TOKENIZER_DIR``.
    """
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], MODEL)

    @F.arrow_udf("n_tokens long, n_fitting long")
    def count(texts: pa.Array) -> pa.Array:
        counts = prefix_counts(model_file)
        tokens, fitting = [], []
        for value in texts:
            stretches = counts.stretches(value.as_py() or "")
            total = sum(map(counts.__getitem__, stretches))
            tokens.append(total)
            if total <= limit:
                fitting.append(sum(map(len, stretches)))
            else:
                fitting.append(counts.fitting(stretches, list(accumulate(map(counts.__getitem__, stretches))), limit))
        return pa.StructArray.from_arrays([pa.array(tokens, pa.int64()), pa.array(fitting, pa.int64())], ["n_tokens", "n_fitting"])

    return count
