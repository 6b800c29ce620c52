"""Phrases whose words stand together more often than apart, counted by tries of word ids.

A task counts phrases in a trie: a shallow tree over word ids with hash
containers below it. A container holds phrases of many first words; one that
outgrows its limit bursts into containers of fewer words. When a task holds too
many phrases, its largest subtrees leave whole, as sorted runs, and Spark
merges the runs of all tasks, partitioned by the first two words.

Phrases are counted from short to long. A phrase is no more frequent than its
parts, so only phrases of frequent parts are counted; a bit table of bounded
size names these parts. It may let a rare part through, never hold a frequent
one back, and the merged counts decide.

Words are told apart by 64-bit hashes of their language and letters.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from payscope.llm.frames import map_batches, read, stored
from payscope.llm.words import mix, span_hashes

LEAST_COUNT = 10
COVERED = 50  # per cent of a phrase's places that lie in one longer phrase and make it redundant
REPORTED = 2000
UNKNOWN = "und"

_ID_BITS = 21
_BURST = 4096  # phrases in one container
_HELD = 1_000_000  # phrases in one task's trie
_FILTER_BITS = 1 << 26

_LETTER, _SPACE, _BREAK = 0, 1, 2
_KINDS = np.zeros(256, np.uint8)
_KINDS[list(b" \t")] = _SPACE
_KINDS[list(b".,;:!?\n\x0b\x0c\r")] = _BREAK
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32


class Words:
    """The words of a batch of texts in order: ids that differ by language, and the number of each one's piece."""

    def __init__(self, langs: list[str], texts: list[str | None]):
        encoded = [(text or "").encode("utf-8", "replace") for text in texts]
        self._data = _LOWER[np.frombuffer(b"\n".join([*encoded, b""]), np.uint8)]
        kinds = _KINDS[self._data]
        edges = np.flatnonzero(np.diff(kinds == _LETTER, prepend=False, append=False))
        self._edges, starts = edges, edges[::2]
        self.document = np.repeat(np.arange(len(encoded)), self._counts(starts, encoded))
        codes = {lang: int.from_bytes(hashlib.blake2b(lang.encode(), digest_size=8).digest(), "big") for lang in set(langs)}
        language = np.array([codes[lang] for lang in langs], np.uint64)
        self.ids = mix(span_hashes(self._data, starts, edges[1::2]) ^ language[self.document])
        self.pieces = np.cumsum(kinds == _BREAK)[starts]

    @staticmethod
    def _counts(starts: np.ndarray, encoded: list[bytes]) -> np.ndarray:
        ends = np.cumsum([len(text) + 1 for text in encoded], dtype=np.int64)
        return np.diff(np.searchsorted(starts, ends), prepend=0)

    def texts(self, at: np.ndarray) -> pa.Array:
        """The lower-cased words at some places."""
        # Words and the gaps between them, as one array without a copy of the bytes.
        both = pa.Array.from_buffers(pa.utf8(), len(self._edges) - 1, [None, pa.py_buffer(self._edges.astype(np.int32)), pa.py_buffer(self._data)])
        return both.take(pa.array(2 * at))


class _Node(dict):
    """Children by prefix: further nodes, or plain dicts, the hash containers of whole phrases."""


class PhraseTrie:
    """Counts of phrases of `length` words, given as packed numbers of the words."""

    def __init__(self, length: int):
        words = [_ID_BITS * rest for rest in range(length - 1, 0, -1)]
        # Prefixes grow from 64 neighbouring word numbers to one word, then on to the next word.
        self._shifts = [shift + more for shift in words for more in (6, 0)]
        self._root = _Node()
        self._sizes: dict[int, int] = {}

    def add(self, phrases: np.ndarray, counts: np.ndarray) -> None:
        """Add counts of sorted distinct phrases."""
        self._add(self._root, 0, phrases, counts)

    def _add(self, node: _Node, depth: int, phrases: np.ndarray, counts: np.ndarray) -> int:
        prefixes = phrases >> self._shifts[depth]
        starts = np.flatnonzero(np.diff(prefixes, prepend=-1))
        added = 0
        for prefix, start, end in zip(prefixes[starts].tolist(), starts.tolist(), [*starts[1:].tolist(), len(phrases)]):
            child = node.setdefault(prefix, {})
            if isinstance(child, _Node):
                new = self._add(child, depth + 1, phrases[start:end], counts[start:end])
            else:
                new = -len(child)
                for phrase, count in zip(phrases[start:end].tolist(), counts[start:end].tolist()):
                    child[phrase] = child.get(phrase, 0) + count
                new += len(child)
                if len(child) > _BURST and depth + 1 < len(self._shifts):
                    node[prefix] = _Node()
                    self._add(node[prefix], depth + 1, *_run(child))
            if depth == 0:
                self._sizes[prefix] = self._sizes.get(prefix, 0) + new
            added += new
        return added

    def spill(self, keep: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Take out the largest subtrees, each as a sorted run, until no more than `keep` phrases are left."""
        held = sum(self._sizes.values())
        for prefix in sorted(self._sizes, key=self._sizes.get, reverse=True):
            if held <= keep:
                break
            held -= self._sizes.pop(prefix)
            yield _run(self._root.pop(prefix))

    def __len__(self) -> int:
        return sum(self._sizes.values())


def _run(tree: dict) -> tuple[np.ndarray, np.ndarray]:
    """All phrases of a subtree in order, with their counts."""
    if isinstance(tree, _Node):
        parts = [_run(tree[prefix]) for prefix in sorted(tree)]
        return np.concatenate([p for p, _ in parts]), np.concatenate([c for _, c in parts])
    phrases = np.fromiter(tree, np.int64, len(tree))
    order = np.argsort(phrases)
    return phrases[order], np.fromiter(tree.values(), np.int64, len(tree))[order]


def _places(words: list[np.ndarray]) -> np.ndarray:
    """The place of each phrase in the bit table, from the ids of its words."""
    place = words[0]
    for word in words[1:]:
        place = mix(place * np.uint64(3) + word)
    return place % np.uint64(_FILTER_BITS)


def _frequent_bits(phrases: DataFrame, length: int) -> np.ndarray:
    """The bit table of a table of phrases; its size does not depend on theirs."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        table = np.zeros(_FILTER_BITS // 64, np.int64)
        for batch in batches:
            places = _places([batch.column(i).to_numpy().view(np.uint64) for i in range(length)])
            np.bitwise_or.at(table, (places >> np.uint64(6)).astype(np.int64), (np.uint64(1) << (places & np.uint64(63))).view(np.int64))
        at = np.flatnonzero(table)
        yield {"at": at, "bits": table[at]}

    names = [f"w{i}" for i in range(length)]
    found = map_batches(phrases.select(*names), "at int, bits bigint", rows).groupBy("at").agg(F.bit_or("bits").alias("bits")).toPandas()
    table = np.zeros(_FILTER_BITS // 64, np.int64)
    table[found["at"].to_numpy(np.int64)] = found["bits"].to_numpy(np.int64)
    return table.view(np.uint8)


def count_words(texts: DataFrame) -> DataFrame:
    """How often each word occurs in each language: `w0` (its id), `lang`, `word`, `n`."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            langs = batch.column("lang").to_pylist()
            words = Words(langs, batch.column("text").to_pylist())
            if len(words.ids):
                ids, at, counts = np.unique(words.ids, return_index=True, return_counts=True)
                lang = pa.array(langs).take(pa.array(words.document[at]))
                yield {"w0": ids.view(np.int64), "lang": lang, "word": words.texts(at), "n": counts}

    return map_batches(texts, "w0 bigint, lang string, word string, n bigint", rows).groupBy("w0", "lang", "word").agg(F.sum("n").alias("n"))


def count_phrases(texts: DataFrame, length: int, parts: DataFrame) -> DataFrame:
    """How often each phrase of `length` words occurs within pieces: ids `w0`, `w1`, ... and `n`.

    `parts` holds the frequent phrases that are one word shorter. Phrases with
    other parts may be missing or not; all others are there with full counts.
    """
    context = texts.sparkSession.sparkContext
    shared = context.broadcast(_frequent_bits(parts, length - 1))
    names = [f"w{i}" for i in range(length)]

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        bits = shared.value
        trie, numbers = PhraseTrie(length), {}

        def runs(keep: int) -> Iterator[dict]:
            ids = np.fromiter(numbers, np.uint64, len(numbers)).view(np.int64)
            for phrases, counts in _joined(trie.spill(keep)):
                words = [ids[phrases >> _ID_BITS * rest & (1 << _ID_BITS) - 1] for rest in range(length - 1, -1, -1)]
                yield dict(zip(names, words)) | {"n": counts}

        for batch in batches:
            words = Words(batch.column("lang").to_pylist(), batch.column("text").to_pylist())
            count = len(words.ids) - length + 1
            if count <= 0:
                continue
            place = _places([words.ids[i : len(words.ids) - length + 2 + i] for i in range(length - 1)]).astype(np.int64)
            known = (bits[place >> 3] >> (place & 7).astype(np.uint8) & 1).astype(bool)
            starts = np.flatnonzero(known[:-1] & known[1:] & (words.pieces[length - 1 :] == words.pieces[:count]))
            ids, number = np.unique(np.stack([words.ids[starts + i] for i in range(length)]), return_inverse=True)
            if len(numbers) + len(ids) >= 1 << _ID_BITS:
                yield from runs(0)
                numbers.clear()
            numbered = np.array([numbers.setdefault(word, len(numbers)) for word in ids.tolist()], np.int64)
            phrases = np.zeros(len(starts), np.int64)
            for column in number.reshape(length, -1):
                phrases = phrases << _ID_BITS | numbered[column]
            trie.add(*np.unique(phrases, return_counts=True))
            if len(trie) > _HELD:
                yield from runs(_HELD // 2)
        yield from runs(0)

    counted = map_batches(texts, ", ".join(f"{name} bigint" for name in [*names, "n"]), rows)
    return counted.repartition("w0", "w1").groupBy(*names).agg(F.sum("n").alias("n"))


def _joined(runs: Iterator[tuple[np.ndarray, np.ndarray]], least: int = 50_000) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Runs one after the other, several small ones in one piece."""
    waiting: list[tuple[np.ndarray, np.ndarray]] = []
    for run in runs:
        waiting.append(run)
        if sum(len(phrases) for phrases, _ in waiting) >= least:
            yield tuple(map(np.concatenate, zip(*waiting)))
            waiting = []
    if waiting:
        yield tuple(map(np.concatenate, zip(*waiting)))


def collocations(documents: DataFrame, least: int = LEAST_COUNT, reported: int = REPORTED) -> DataFrame:
    """The best phrases of two and three words of each language.

    Texts (`text`, `lang`) are lower-cased (A-Z) and split at ``.,;:!?`` and
    line ends into pieces, these at spaces and tabs into words. A phrase that
    occurs `a` times, `least` or more, is cut where its parts, which occur `l`
    and `r` times, fit worst: ``score = floor(1000000 * a * a / (l * r))``. A
    phrase of which half the places lie inside one longer phrase is left out.

    Returns the `reported` best of each language: `lang`, `rank`, `phrase`,
    `a`, `l`, `r`, `n` (words of the language) and `score`; ties go to the more
    frequent phrase, then to the first in byte order. Texts without a language
    count as `und`, null texts as empty; repeated rows count again.
    """
    # Tasks pass on their own best phrases only; Spark does so up to a limit.
    documents.sparkSession.conf.set("spark.sql.optimizer.windowGroupLimitThreshold", str(max(reported, 1000)))
    texts = documents.select(F.coalesce("lang", F.lit(UNKNOWN)).alias("lang"), "text")
    words = stored(count_words(texts), "words")
    frequent = words.where(F.col("n") >= least)
    pairs = stored(count_phrases(texts, 2, frequent).where(F.col("n") >= least), "pairs")
    triples = stored(count_phrases(texts, 3, pairs).where(F.col("n") >= least), "triples")

    first, last = (_renamed(frequent, w0=word, n=f"{name}_n", lang="lang", word=f"{name}_word") for word, name in (("w0", "first"), ("w1", "last")))
    two = pairs.join(first, "w0").join(last.drop("lang"), "w1").withColumn("phrase", F.concat_ws(" ", "first_word", "last_word"))
    two = two.withColumns({"l": F.col("first_n"), "r": F.col("last_n"), "score": _score("first_n", "last_n")})
    two = stored(two.select("w0", "w1", "lang", "phrase", "n", "l", "r", "score"), "scored-pairs")

    last = _renamed(frequent, w0="w2", n="last_n", word="last_word")
    start = _renamed(two, w0="w0", w1="w1", n="start_n", lang="lang", phrase="start")
    end = _renamed(two, w0="w1", w1="w2", n="end_n")
    three = triples.join(start, ["w0", "w1"]).join(end, ["w1", "w2"]).join(first.select("w0", "first_n"), "w0").join(last, "w2")
    three = three.withColumns({"early": _score("first_n", "end_n"), "late": _score("start_n", "last_n")})
    early = F.col("early") <= F.col("late")
    three = three.select(
        "lang",
        F.concat_ws(" ", "start", "last_word").alias("phrase"),
        "n",
        F.when(early, F.col("first_n")).otherwise(F.col("start_n")).alias("l"),
        F.when(early, F.col("end_n")).otherwise(F.col("last_n")).alias("r"),
        F.least("early", "late").alias("score"),
    )
    longer = triples.select("w0", "w1", "n").union(triples.select("w1", "w2", "n")).groupBy("w0", "w1").agg(F.max("n").alias("longer"))
    alone = two.join(longer, ["w0", "w1"], "left").where(F.coalesce(100 * F.col("longer") < COVERED * F.col("n"), F.lit(True)))
    totals = words.groupBy("lang").agg(F.sum("n").alias("total"))
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("n"), "phrase")
    ranked = alone.select(*three.columns).union(three).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= reported)
    return ranked.join(totals, "lang").select(
        "lang", F.col("rank").cast("bigint").alias("rank"), "phrase", F.col("n").alias("a"), "l", "r", F.col("total").alias("n"), "score"
    )


def _renamed(table: DataFrame, **names: str) -> DataFrame:
    return table.select(*(F.col(old).alias(new) for old, new in names.items()))


def _score(left: str, right: str):
    """floor(1000000 * n * n / (left * right)), exact: the products need up to 38 digits."""
    whole = "cast({} AS decimal(16, 0))"
    return F.expr(f"(1000000 * ({whole.format('n')} * {whole.format('n')})) div ({whole.format(left)} * {whole.format(right)})")


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best phrases of two and three words in the documents of each language."""
    return collocations(read(spark, data_dir, "documents"))
