"""Token counts by greedy longest match, in time linear in a text's length.

A vocabulary of byte strings is a trie with two roots: pieces that start a
word begin with a space, all others continue one.  Each node knows where to go
on when no child fits: a failure link to the longest continuation that the
bytes read so far still allow, and the number of pieces finished on the way.
One pass over a word thus adds up its pieces without ever building them.
"""

from __future__ import annotations

import base64
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationflow.llm.common import small_batches
from stationflow.llm.token_records import tokenizer_file
from stationflow.session import read_table

#: Distinct words whose counts a task remembers before it starts anew.
_REMEMBERED = 1_000_000
_STUCK = -1


class PieceCounter:
    """The automaton of a vocabulary."""

    def __init__(self, vocabulary: Iterable[bytes]):
        #: Node 0 starts words, node 1 continues them; keys are node * 256 + byte.
        self.next: dict[int, int] = {}
        ends = [False, False]
        for piece in sorted(set(vocabulary)):
            node = 0 if piece[:1] == b" " else 1
            for byte in piece:
                edge = node << 8 | byte
                if edge not in self.next:
                    self.next[edge] = len(ends)
                    ends.append(False)
                node = self.next[edge]
            if piece:
                ends[node] = True
        self.link, self.popped = [_STUCK] * len(ends), [0] * len(ends)
        level = [0, 1]
        while level:
            below = []
            for node in level:
                for byte in range(256):
                    child = self.next.get(node << 8 | byte)
                    if child is None:
                        continue
                    below.append(child)
                    if ends[child]:
                        self.link[child], self.popped[child] = 1, 1
                        continue
                    at, count = self.link[node], self.popped[node]
                    while at != _STUCK and at << 8 | byte not in self.next:
                        count += self.popped[at]
                        at = self.link[at]
                    if at != _STUCK:
                        self.link[child], self.popped[child] = self.next[at << 8 | byte], count
            level = below

    def count(self, word: bytes) -> int:
        """Pieces of ``word``, which must start with a space to start a word;
        1, for one unknown token, if no pieces make it up."""
        following, link, popped = self.next, self.link, self.popped
        node, pieces = 0 if word[:1] == b" " else 1, 0
        for byte in word:
            while (child := following.get(node << 8 | byte)) is None:
                if link[node] == _STUCK:
                    return 1
                pieces += popped[node]
                node = link[node]
            node = child
        while node > 1:
            if link[node] == _STUCK:
                return 1
            pieces += popped[node]
            node = link[node]
        return pieces


class WordCounts(dict):
    """Pieces of each distinct word, counted once."""

    def __init__(self, counter: PieceCounter):
        self.counter = counter

    def __missing__(self, word: bytes) -> int:
        if len(self) >= _REMEMBERED:
            self.clear()
        count = self[word] = self.counter.count(b" " + word)
        return count


def read_vocabulary(path: str) -> list[bytes]:
    """The pieces of a rank file: a base64 piece and its rank on each line."""
    with open(path, "rb") as file:
        return [base64.b64decode(line.split()[0]) for line in file if line.strip()]


def count_tokens(docs: DataFrame, vocabulary: list[bytes], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """doc_id, n_words and n_tokens of every row's whole text.

    Words are what white space separates; a null or empty text has none.
    """
    small_batches(docs.sparkSession)
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    shared = docs.sparkSession.sparkContext.broadcast(PieceCounter(vocabulary))  # as large as the vocabulary

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = WordCounts(shared.value)
        for batch in batches:
            words = [(text or b"").split() for text in batch["text"].cast(pa.binary()).to_pylist()]
            tokens = [sum(map(counts.__getitem__, own)) for own in words]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(map(len, words), pa.int64()), pa.array(tokens, pa.int64())],
                ["doc_id", "n_words", "n_tokens"],
            )

    return texts.mapInArrow(count, texts.select("doc_id").schema.add("n_words", "long").add("n_tokens", "long"))


def document_tokens(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How many tokens each document takes under greedy longest match."""
    vocabulary = read_vocabulary(tokenizer_file("byte_bpe_50k.tiktoken", tokenizer_dir))
    return count_tokens(read_table(spark, data_dir, "documents"), vocabulary)
