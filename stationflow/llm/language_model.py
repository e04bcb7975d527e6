"""Language-model scores from a compact n-gram trie on shared files.

The model is a smoothed bigram model of all training texts.  Its trie has two
levels.  The first holds every word with its count.  The second holds, for
each context word, the words that followed it: pointers, a rising sequence,
give each context's range, and a follower is found by its hash relative to
that range.  Beside each follower stands its smoothed probability, rounded
down to one of 65,535 steps.  Sequences are in Elias-Fano form, and tasks read
only the pages they need, through memory maps.

Both levels are cut into files of bounded size by hash.  The second is cut by
context and follower together, so a word that starts a third of all pairs
spreads over all files.  The shared folder must be mounted on every machine.

    p(word) = (count + 0.1) / (tokens + 0.1 * (distinct words + 1))
    p(word | context) = (pairs + PRIOR * p(word)) / (count of context + PRIOR)
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationflow.llm.common import mixed, mounted_path, remainder_of_id, small_batches, text_bytes, word_hashes
from stationflow.llm.compact import HashSet, MonotoneSequence, map_arrays, save_arrays, scaled
from stationflow.session import read_table, run_dir

#: Weight of a word's own probability after any context, in observations.
PRIOR = 50.0
#: Characters of training text per file of a level, and tokens a task counts at once.
FILE_CHARS, COUNTED_TOKENS = 24_000_000, 4_000_000
#: Tokens a task scores at once: each such part looks into all files.
SCORED_TOKENS = 1_000_000
#: Files of the model that a task keeps open: each takes a file descriptor, and
#: systems often allow 1,024.
MOST_OPEN = 256
#: Stand for the end of a text as a word, and for its beginning as a context.
END, BEGIN = np.uint64(0x5EED0E4D), np.uint64(0x5EED0B61)
_STEPS, _LEAST = 65_535, -12.0


def _tokenised(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[tuple[np.ndarray, list[tuple[object, int]]]]:
    """Word hashes of whole texts end to end, each followed by END, and for each
    text its id and size.  A part ends with the text that brings it to ``most``."""
    parts, texts, size = [], [], 0
    for batch in batches:
        for doc_id, text in zip(batch["doc_id"].to_pylist(), text_bytes(batch["text"])):
            parts += word_hashes(text), np.array([END])
            texts.append((doc_id, len(parts[-2]) + 1))
            size += texts[-1][1]
            if size >= most:
                yield np.concatenate(parts), texts
                parts, texts, size = [], [], 0
    if texts:
        yield np.concatenate(parts), texts


def contexts_of(tokens: np.ndarray) -> np.ndarray:
    """The token before each one; BEGIN at the start of a text."""
    before = np.concatenate([[BEGIN], tokens[:-1]]).astype(np.uint64)
    return np.where(before == END, BEGIN, before)


def pair_keys(contexts: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    return mixed(mixed(contexts) + tokens)


def _file_of(keys: np.ndarray, files: int) -> np.ndarray:
    return (scaled(keys, files) >> np.uint64(32)).astype(np.int64)


def _summed(keys: np.ndarray, counts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorted distinct keys, where one of each stands, and the sums of their
    counts (by default 1 each)."""
    order = np.argsort(keys)
    keys = keys[order]
    new = np.ones(len(keys), bool)
    np.not_equal(keys[1:], keys[:-1], out=new[1:])
    starts = np.flatnonzero(new)
    if counts is None:
        sums = np.diff(np.append(starts, len(keys)))
    else:
        sums = np.add.reduceat(counts[order], starts, dtype=np.int64)
    return keys[starts], order[starts], sums


def _counter(files: int, pairs: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Counts words, or pairs of words, within a task; one row per file of the
    level and so many tokens."""

    def counted(tokens: np.ndarray) -> pa.RecordBatch:
        contexts = contexts_of(tokens) if pairs else tokens[:0]
        keys, first, counts = _summed(pair_keys(contexts, tokens) if pairs else mixed(tokens))
        cuts = np.searchsorted(_file_of(keys, files), np.arange(files + 1))
        slices = [(k, slice(a, b)) for k, (a, b) in enumerate(zip(cuts, cuts[1:])) if b > a]
        column = lambda values: pa.array([values[part].tobytes() for _, part in slices], pa.binary())
        return pa.RecordBatch.from_arrays(
            [pa.array([k for k, _ in slices], pa.int32()), column(contexts[first] if pairs else first[:0]), column(tokens[first]), column(counts.astype(np.uint32))],
            ["file", "contexts", "words", "counts"],
        )

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tokens, _ in _tokenised(batches, COUNTED_TOKENS):
            yield counted(tokens)

    return count


def _gathered(table: pa.Table, name: str, dtype: type) -> np.ndarray:
    """The arrays in a column of bytes, end to end, copied once."""
    parts = [np.frombuffer(value.as_buffer(), dtype) for value in table[name]]
    return np.concatenate(parts) if parts else np.zeros(0, dtype)


def _by_file(keys: np.ndarray, files: int) -> Iterator[tuple[int, np.ndarray]]:
    """(file, indices of its keys) for every file that some key falls in."""
    if not len(keys):
        return
    file = _file_of(keys, files)
    order = np.argsort(file, kind="stable")
    present, starts = np.unique(file[order], return_index=True)
    yield from zip(present.tolist(), np.split(order, starts[1:]))


class Trie:
    """The two levels of the model, over the files of a folder."""

    def __init__(self, folder: str, files: int):
        self.folder, self.files, self.opened = folder, files, {}

    def _open(self, name: str) -> dict[str, np.ndarray] | None:
        if name not in self.opened:
            if len(self.opened) >= MOST_OPEN:
                del self.opened[next(iter(self.opened))]  # closes once no lookup uses it
            path = f"{self.folder}/{name}"
            self.opened[name] = map_arrays(path) if os.path.exists(path) else None
        return self.opened[name]

    def write_words(self, table: pa.Table) -> pa.Table:
        """Write one file of the first level from the partial counts of its words."""
        keys, _, counts = _summed(mixed(_gathered(table, "words", np.uint64)), _gathered(table, "counts", np.uint32))
        # Within its file a key's place is what follows the file's number.
        places = scaled(keys * np.uint64(self.files), len(keys))
        save_arrays(f"{self.folder}/words-{table['file'][0]}", {**HashSet.arrays(places, "words"), "counts": counts})
        return pa.table({"distinct": pa.array([len(keys)], pa.int64()), "total": pa.array([int(counts.sum())], pa.int64())})

    def counts(self, words: np.ndarray) -> np.ndarray:
        """How often the training texts hold each of ``words``."""
        keys, result = mixed(words), np.zeros(len(words), np.int64)
        for file, chosen in _by_file(keys, self.files):
            if arrays := self._open(f"words-{file}"):
                at = HashSet.of(arrays, "words").find(scaled(keys[chosen] * np.uint64(self.files), len(arrays["counts"])))
                result[chosen] = np.where(at < 0, 0, arrays["counts"][at])
        return result

    def context_counts(self, contexts: np.ndarray) -> np.ndarray:
        """How many words followed each context: BEGIN stands before each text."""
        return self.counts(np.where(contexts == BEGIN, END, contexts))

    def write_pairs(self, table: pa.Table) -> pa.Table:
        """Write one file of the second level from the partial counts of its pairs."""
        contexts, words = _gathered(table, "contexts", np.uint64), _gathered(table, "words", np.uint64)
        _, first, counts = _summed(pair_keys(contexts, words), _gathered(table, "counts", np.uint32))
        contexts, words = contexts[first], mixed(words[first])
        order = np.lexsort((words, mixed(contexts)))
        contexts, words, counts = contexts[order], words[order], counts[order]
        starts = np.flatnonzero(np.append(True, contexts[1:] != contexts[:-1]))
        followers = np.diff(np.append(starts, len(contexts)))
        share = counts / (np.repeat(self.context_counts(contexts[starts]), followers) + PRIOR)
        places = (np.repeat(starts, followers).astype(np.uint64) << np.uint64(32)) + scaled(words, np.repeat(followers, followers))
        save_arrays(
            f"{self.folder}/pairs-{table['file'][0]}",
            {
                **HashSet.arrays(scaled(mixed(contexts[starts]), len(starts)), "contexts"),
                **MonotoneSequence.arrays(np.append(starts, len(contexts)), "pointers"),
                **HashSet.arrays(places, "followers"),
                "steps": np.floor((np.log10(share) - _LEAST) / -_LEAST * _STEPS).astype(np.uint16),
            },
        )
        return pa.table({"pairs": pa.array([len(contexts)], pa.int64())})

    def shares(self, contexts: np.ndarray, words: np.ndarray) -> np.ndarray:
        """The observed part of each word's probability after its context."""
        result = np.zeros(len(words))
        for file, chosen in _by_file(pair_keys(contexts, words), self.files):
            if not (arrays := self._open(f"pairs-{file}")):
                continue
            pointers = MonotoneSequence.of(arrays, "pointers")
            known = HashSet.of(arrays, "contexts")
            node = known.find(scaled(mixed(contexts[chosen]), len(known.rest)))
            chosen, node = chosen[node >= 0], node[node >= 0]
            start, end = pointers.get(node), pointers.get(node + 1)
            places = (start.astype(np.uint64) << np.uint64(32)) + scaled(mixed(words[chosen]), end - start)
            at = HashSet.of(arrays, "followers").find(places)
            result[chosen[at >= 0]] = 10 ** (_LEAST - _LEAST * arrays["steps"][at[at >= 0]] / _STEPS)
        return result


def build_model(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> tuple[Trie, int, int]:
    """Count all of ``docs`` and write the trie: (trie, tokens, distinct words).

    A null text counts as empty, which is an end alone.
    """
    spark = docs.sparkSession
    small_batches(spark)
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    chars = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    trie = Trie(mounted_path(run_dir(spark, "language_model")), chars // FILE_CHARS + 1)
    os.makedirs(trie.folder)

    def level(pairs: bool, write: Callable[[pa.Table], pa.Table], schema: str) -> DataFrame:
        partial = texts.mapInArrow(_counter(trie.files, pairs), "file int, contexts binary, words binary, counts binary")
        return partial.groupBy("file").applyInArrow(lambda table: write(table), schema)

    words = level(False, trie.write_words, "distinct long, total long").agg(F.sum("total"), F.sum("distinct")).first()
    level(True, trie.write_pairs, "pairs long").agg(F.sum("pairs")).first()
    return trie, words[0] or 0, words[1] or 0


def score_texts(docs: DataFrame, trie: Trie, tokens: int, distinct: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """doc_id, n_tokens, n_known, base_score and score of every row's whole text.

    Words ignore case for A-Z, and a text's end is a token too.  ``n_known``
    counts tokens that the training texts hold.  ``base_score`` and ``score``
    are base-10 log probabilities, by words alone and after their contexts.
    """
    small_batches(docs.sparkSession)
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = Trie(trie.folder, trie.files)
        at_begin = model.counts(np.array([END]))[0]
        for words, parts in _tokenised(batches, SCORED_TOKENS):
            distinct_words, inverse = np.unique(words, return_inverse=True)
            counts = model.counts(distinct_words)[inverse]
            alone = (counts + 0.1) / (tokens + 0.1 * (distinct + 1))
            contexts = contexts_of(words)
            before = np.where(contexts == BEGIN, at_begin, np.concatenate([[0], counts[:-1]]))
            _, first, inverse = np.unique(pair_keys(contexts, words), return_index=True, return_inverse=True)
            observed = model.shares(contexts[first], words[first])[inverse]
            ids, sizes = zip(*parts)
            starts = np.cumsum(sizes) - sizes
            total = lambda values: pa.array(np.add.reduceat(values, starts))
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(ids, id_type), pa.array(sizes, pa.int64()), total((counts > 0).astype(np.int64)), total(np.log10(alone)),
                    total(np.log10(observed + PRIOR / (before + PRIOR) * alone)),
                ],
                ["doc_id", "n_tokens", "n_known", "base_score", "score"],
            )

    id_type = texts.select("doc_id").limit(0).toArrow().schema.field(0).type
    schema = texts.select("doc_id").schema
    for name, kind in (("n_tokens", "long"), ("n_known", "long"), ("base_score", "double"), ("score", "double")):
        schema = schema.add(name, kind)
    return texts.mapInArrow(score, schema)


def text_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How probable every document is under a model of nine tenths of them; the
    rest are marked ``held_out``."""
    docs = read_table(spark, data_dir, "documents")
    held_out = remainder_of_id("doc_id", 10) == 0
    trie, tokens, distinct = build_model(docs.where(~held_out))
    scores = score_texts(docs, trie, tokens, distinct)
    return scores.select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(tokens).cast("long").alias("train_tokens"), "base_score", "score"
    )
