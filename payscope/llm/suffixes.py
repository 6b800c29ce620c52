"""Repeated passages by sparse suffix arrays.

A passage of 50 words or more that stands in two places is found through the
suffixes at content-selected positions: among any 26 neighbouring positions,
the one whose next 25 words have the least hash. Equal passages select equal
positions, so about one position in fourteen is enough. The selected suffixes
are sorted and compared with their neighbours. Those that agree over 25 words
and go on alike to both sides lie inside a longer match, so only a match's two
ends are passed on. Around it, 50-word runs that stand elsewhere too give the
passage to the word. The first place of a passage stays; later ones can be cut.

Documents with equal word sequences are reduced to one before anything is
sorted, and sorting also splits suffixes that are equal, by document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payscope.llm.frames import add_columns, map_batches, read, stored
from payscope.llm.words import WordRuns, word_spans

PASSAGE_WORDS = 50
_PREFIX = 25
_WINDOW = PASSAGE_WORDS - _PREFIX + 1


def selected_positions(prefixes: np.ndarray) -> np.ndarray:
    """Positions with the least hash of some window, the leftmost where hashes tie."""
    if len(prefixes) < _WINDOW:
        return np.zeros(0, np.int64)
    windows = np.lib.stride_tricks.sliding_window_view(prefixes, _WINDOW)
    return np.unique(windows.argmin(1) + np.arange(len(windows)))


def _outline(documents: DataFrame) -> DataFrame:
    """Per document: a key of its word sequence, its length and its selected suffixes."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            out: dict[str, list] = {"text_key": [], "n_words": [], "prefixes": [], "positions": []}
            for text in batch.column("text").to_pylist():
                words = WordRuns(text)
                prefixes = words.hashes(_PREFIX)
                positions = selected_positions(prefixes)
                out["text_key"].append(_text_key(words))
                out["n_words"].append(words.count)
                out["prefixes"].append(prefixes[positions].view(np.int64))
                out["positions"].append(positions.astype(np.int32))
            yield {"doc_id": batch.column("doc_id")} | out

    schema = "doc_id bigint, text_key bigint, n_words int, prefixes array<bigint>, positions array<int>"
    return map_batches(documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text"), schema, rows)


def _text_key(words: WordRuns) -> int:
    return int(words.hashes(words.count)[0].view(np.int64)) if words.count else 0


def _ends_of_matches(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """From rows sorted by prefix, following and previous prefix, the first and last suffix of each match.

    A suffix matches if the row before or after has its prefix. If such a row
    also has the same prefixes on both sides, these match as well, and the
    suffix lies inside the match. `goes_on` tells whether the match reaches the
    next suffix passed on from the same text. The first and last row of a
    partition also stay, as if they went on: their neighbours may be in the
    next partition, and the 50-word runs decide exactly.
    """
    names = ("prefix", "following", "previous", "text_key", "position")
    held = None
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = np.stack([batch.column(name).to_numpy() for name in names])
        # `before` tells how many leading keys the held row shares with the row before it; -1 where that is unknown.
        if held is None:
            before = np.zeros(0, np.int64)
        else:
            rows, before = np.concatenate([held[0], rows], axis=1), held[1]
        equal = np.cumprod(rows[:3, 1:] == rows[:3, :-1], axis=0).sum(0)
        shared = np.concatenate([before if held else [-1], equal])
        yield _passed_on(rows[:, :-1], shared[:-1], equal)
        held = rows[:, -1:], shared[-1:]
    if held is not None:
        yield _passed_on(held[0], held[1], np.array([-1]))


def _passed_on(rows: np.ndarray, before: np.ndarray, after: np.ndarray) -> dict:
    """Rows that end a match, from the number of keys that each shares with the row before and after."""
    shared, unknown = np.maximum(before, after), np.minimum(before, after) < 0
    inside = (shared == 3) & (rows[1] != 0) & (rows[2] != 0)
    stays = unknown | (shared > 0) & ~inside
    return {"text_key": rows[3][stays], "position": rows[4][stays], "goes_on": ((shared > 1) | unknown)[stays]}


def _runs_around(documents: DataFrame, hints: DataFrame) -> DataFrame:
    """Every 50-word run that covers the prefix of a matching suffix, with its place."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            for doc_id, text, key, hinted in zip(*(batch.column(name).to_pylist() for name in ("doc_id", "text", "text_key", "hints"))):
                words = WordRuns(text)
                if _text_key(words) != key:  # another text of this id
                    continue
                runs = words.hashes(PASSAGE_WORDS)
                first = np.array([hint["position"] for hint in hinted], np.int64)
                last = np.where([hint["goes_on"] for hint in hinted], np.append(first[1:], words.count), first)
                covered = np.zeros(words.count + 2, np.int64)
                np.add.at(covered, np.maximum(first - _WINDOW + 1, 0), 1)
                np.add.at(covered, last + 1, -1)
                starts = np.flatnonzero(np.cumsum(covered)[: len(runs)])
                if len(starts):
                    yield {
                        "run": runs[starts].view(np.int64),
                        "doc_id": np.full(len(starts), doc_id),
                        "text_key": np.full(len(starts), key),
                        "position": starts.astype(np.int32),
                    }

    grouped = hints.groupBy("doc_id", "text_key").agg(F.sort_array(F.collect_list(F.struct("position", "goes_on"))).alias("hints"))
    texts = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").join(grouped, "doc_id")
    return map_batches(texts, "run bigint, doc_id bigint, text_key bigint, position int", rows)


def repeated_passages(documents: DataFrame) -> DataFrame:
    """Passages of 50 words or more that also stand earlier: in a document of smaller id, or before in the same one.

    Returns one row per affected document: `doc_id`, `text_key` (of its word
    sequence), `first_ids` (documents where the passages stand first) and
    `passages`, an array of (first word, end word) in order, neither touching
    nor overlapping. Words are compared without regard to A-Z case and white
    space. Null and short texts have no passages; rows without an id take no
    part; rows that repeat an id are told apart by their text.
    """
    outline = stored(_outline(documents).where(f"doc_id is not null and n_words >= {PASSAGE_WORDS}"), "suffixes")
    owners = outline.groupBy("text_key").agg(F.min("doc_id").alias("owner"))
    copies = (
        outline.select("doc_id", "text_key", "n_words")
        .join(owners, "text_key")
        .where("doc_id > owner")
        .select("doc_id", "text_key", F.lit(0).alias("start"), F.col("n_words").alias("end"), F.col("owner").alias("first_id"))
    )

    # One text of each word sequence; the prefixes before and after each one tell how far a match goes on.
    alone = outline.join(owners.select("text_key", F.col("owner").alias("doc_id")), ["text_key", "doc_id"], "left_semi").dropDuplicates(["text_key"])
    none, others = F.array(F.lit(0).cast("bigint")), F.size("prefixes") - 1
    previous = F.concat(none, F.slice("prefixes", F.lit(1), others)).alias("previous")
    following = F.concat(F.slice("prefixes", F.lit(2), others), none).alias("following")
    suffixes = alone.where("size(prefixes) > 0").select("text_key", "prefixes", "positions", previous, following).select(
        "text_key", F.inline(F.arrays_zip("prefixes", "positions", "previous", "following")).alias("prefix", "position", "previous", "following")
    )
    order = ["prefix", "following", "previous", "text_key", "position"]
    suffixes = suffixes.repartitionByRange(*order).sortWithinPartitions(*order)
    hints = map_batches(suffixes, "text_key bigint, position int, goes_on boolean", _ends_of_matches)
    hints = hints.join(owners.withColumnRenamed("owner", "doc_id"), "text_key")

    runs = stored(_runs_around(documents, hints), "runs")
    first = F.min(F.struct("doc_id", "text_key", "position"))
    firsts = runs.groupBy("run").agg(first.alias("first"), F.count("*").alias("places")).where("places > 1").drop("places")
    firsts = stored(firsts, "firsts")  # read again, so that the join below can split a run that stands everywhere
    later = (
        runs.join(firsts, "run")
        .where(F.struct("doc_id", "text_key", "position") > F.col("first"))
        .select("doc_id", "text_key", F.col("position").alias("start"), (F.col("position") + PASSAGE_WORDS).alias("end"), F.col("first.doc_id").alias("first_id"))
    )
    # A document's runs are as many as its words at most.
    found = later.union(copies).groupBy("doc_id", "text_key").agg(
        F.collect_set("first_id").alias("first_ids"), F.sort_array(F.collect_set(F.struct("start", "end"))).alias("runs")
    )

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            passages = [_merged([(run["start"], run["end"]) for run in row]) for row in batch.column("runs").to_pylist()]
            yield {name: batch.column(name) for name in ("doc_id", "text_key", "first_ids")} | {"passages": passages}

    return map_batches(found, "doc_id bigint, text_key bigint, first_ids array<bigint>, passages array<struct<start:int,end:int>>", merge)


def _merged(runs: list[tuple[int, int]]) -> list[dict]:
    """Sorted runs joined where they touch or overlap."""
    out: list[dict] = []
    for start, end in runs:
        if out and start <= out[-1]["end"]:
            out[-1]["end"] = max(out[-1]["end"], end)
        else:
            out.append({"start": start, "end": end})
    return out


def cut_words(text: str, passages: list[dict]) -> str:
    """The text without the words of the given passages; everything else stays as it was."""
    data, spans = text.encode("utf-8", "replace"), word_spans(text)
    parts, at = [], 0
    for passage in passages:
        parts.append(data[at : spans[passage["start"], 0]])
        at = spans[passage["end"] - 1, 1]
    return b"".join([*parts, data[at:]]).decode("utf-8", "replace")


def drop_repeated_passages(documents: DataFrame) -> DataFrame:
    """All documents, with passages that stand earlier cut from `text`, and `n_chars`, if there, set to the new length."""
    columns = documents.columns
    found = repeated_passages(documents).select(F.col("doc_id").alias("cut_id"), "text_key", "passages")
    found = found.groupBy("cut_id").agg(F.collect_list(F.struct("text_key", "passages")).alias("cuts"))
    renamed = documents.select(*(F.col(f"`{name}`").alias(f"document {name}") for name in columns))
    renamed = renamed.join(found, F.col("document doc_id") == F.col("cut_id"), "left").drop("cut_id")

    def compute(batch: pa.RecordBatch) -> dict:
        texts = []
        for text, cuts in zip(batch.column("document text").to_pylist(), batch.column("cuts").to_pylist()):
            if cuts and text:
                key = _text_key(WordRuns(text))
                text = next((cut_words(text, cut["passages"]) for cut in cuts if cut["text_key"] == key), text)
            texts.append(text)
        return {"document text": texts}

    changed = add_columns(renamed, "`document text` string", compute)
    out = changed.select(*(F.col(f"document {name}").alias(name) for name in columns))
    if "n_chars" in columns:
        cut = F.when(F.col("text").isNotNull(), F.length("text")).otherwise(F.col("n_chars"))
        out = out.withColumn("n_chars", cut.cast(documents.schema["n_chars"].dataType))
    return out


def document_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents with passages of 50 words or more that stand earlier in the table."""
    return repeated_passages(read(spark, data_dir, "documents")).drop("text_key")
