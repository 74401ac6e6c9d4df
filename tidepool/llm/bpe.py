"""Byte-pair encoding of whole texts and decoding, as the tokenizers library does it.

Text splits at white space without changing its tokens.  A long stretch without any is encoded by
tree concatenation: its halves are encoded on their own, then a growing window around the join is
encoded again until its first and last tokens are tokens of the halves too.  Whether two tokens may
stand side by side depends on these two only, so halves, window and halves then fit exactly.
"""

from __future__ import annotations

import os
import re
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField
from tokenizers import Tokenizer

from tidepool.llm.common import map_texts, table

WORD = re.compile(r"[^ \t\n\r]+")
UNSPLIT_CHARS = 24
# Words whose tokens a Python process remembers, about 100 MB.
MOST_WORDS = 400_000
# Stands between words that are encoded in one call; always a token of its own there.
MARK = "\x01"

Tokens = list[tuple[int, int, int]]


class TreeEncoder:
    """Encodes texts with one tokenizer; texts of any length and content are allowed."""

    def __init__(self, tokenizer: Tokenizer, unsplit_chars: int = UNSPLIT_CHARS):
        self.tokenizer, self.unsplit_chars = tokenizer, unsplit_chars
        self.added = [x.content for x in tokenizer.get_added_tokens_decoder().values()]
        self.known: dict[str, list[int]] = {}
        self.mark = tokenizer.encode(MARK, add_special_tokens=False).ids[0]

    def _direct(self, texts: list[str]) -> list[Tokens]:
        """Id, start and end of each token."""
        found = self.tokenizer.encode_batch(texts, add_special_tokens=False)
        return [[(i, *span) for i, span in zip(x.ids, x.offsets)] for x in found]

    def _middle(self, text: str) -> int:
        """A place near the middle where no character composes with the one before it; 0 if none."""
        for at in range(len(text) // 2, len(text)):
            a, b = text[at - 1], text[at]
            if not unicodedata.combining(b) and unicodedata.normalize("NFC", a + b) == unicodedata.normalize("NFC", a) + unicodedata.normalize("NFC", b):
                return at
        return 0

    def join(self, text: str, left: Tokens, right: Tokens) -> Tokens:
        """The tokens of ``text`` from those of its two parts (spans within ``text``)."""
        reach = 4
        while left and right and reach < max(len(left), len(right)):
            first = max(0, len(left) - reach)
            last = min(len(right), reach) - 1
            begin, end = left[first][1], right[last][2]
            window = [(i, a + begin, b + begin) for i, a, b in self._direct([text[begin:end]])[0]]
            places = {x: k for k, x in enumerate(right[:last + 1])}
            alone = lambda row, k: (k == 0 or row[k - 1][2] <= row[k][1]) and (k + 1 == len(row) or row[k][2] <= row[k + 1][1])
            back = next((k for k in range(len(window) - 1, -1, -1) if window[k] in places and alone(window, k)), None)
            # The window's edge is a word's edge only where the text's is, so the first token counts, too.
            if back and (first == 0 or window[0] == left[first] and alone(left, first)):
                return left[:first] + window[:back] + right[places[window[back]]:]
            reach *= 2
        return self._direct([text])[0]

    def _tree(self, text: str) -> Tokens:
        at = self._middle(text) if len(text) > self.unsplit_chars else 0
        if not at:
            return self._direct([text])[0]
        parts = text[:at], text[at:]
        left, right = self._direct(list(parts)) if max(map(len, parts)) <= self.unsplit_chars else map(self._tree, parts)
        return self.join(text, left, [(i, a + at, b + at) for i, a, b in right])

    def _each(self, words: list[str]) -> Iterator[list[int]]:
        """The ids of each word; none of the words holds the mark."""
        ids = self.tokenizer.encode_batch_fast([f" {MARK} ".join(words)], add_special_tokens=False)[0].ids
        start = 0
        for end in [k for k, i in enumerate(ids) if i == self.mark]:
            yield ids[start:end]
            start = end + 1
        yield ids[start:]

    def encode(self, text: str) -> list[int]:
        words = WORD.findall(text)
        known = self.known
        new = list({x for x in words if x not in known})
        if new:
            if len(known) > MOST_WORDS:
                known.clear()
                new = list(set(words))
            long = [x for x in new if MARK in x or len(x) > self.unsplit_chars]
            if long:
                apart = set(long)
                new = [x for x in new if x not in apart]
                known.update((x, [i for i, *_ in (self._direct([x])[0] if any(a in x for a in self.added) else self._tree(x))]) for x in long)
            known.update(zip(new, self._each(new)))
        return [i for word in words for i in known[word]]


@lru_cache(maxsize=1)
def text_encoder(tokenizer_file: str) -> TreeEncoder:
    """The encoder of a tokenizer file; tasks that run in the same Python process share it."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark already runs a task on each core
    tokenizer = Tokenizer.from_file(tokenizer_file)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return TreeEncoder(tokenizer)


def encode_texts(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token ``ids`` of each text and ``decoded``, the text that they decode to.

    Null and empty texts have no tokens.  Special tokens written out in a text are encoded as such.
    The tokenizer file must be readable on every executor.
    """
    def start():
        encoder = text_encoder(tokenizer_file)

        def both(text: str) -> tuple:
            ids = encoder.encode(text)
            return ids, encoder.tokenizer.decode(ids, skip_special_tokens=False)

        return both

    return map_texts(docs, start, [StructField("ids", ArrayType(IntegerType())), StructField("decoded", StringType())], id_col, text_col)


def token_digests(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Token count and digests of ids and decoded text, to compare encodings of a corpus."""
    return encode_texts(docs, tokenizer_file).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def word_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document with the word tokenizer in the folder that TOKENIZER_DIR names."""
    return token_digests(table(spark, folder, "documents"), word_tokenizer())
