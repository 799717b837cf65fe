"""Finding benchmark passages in documents.

Every run of ``window`` words of a benchmark item goes into one Aho-Corasick
automaton. It scans each normalised document once, whatever the number of items,
and word numbers lead from each hit back to the original text.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescope.llm.staging import stored

# ASCII letters become lower case; all other ASCII characters but digits separate words.
_WORD_BYTES = bytes(
    c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256)
)


def word_bytes(text: str) -> list[bytes]:
    """The normalised words of a text, as UTF-8."""
    return text.encode().translate(_WORD_BYTES).split(b" ") if text else []


def normalised(text: str | None) -> tuple[str, int]:
    """The words with single spaces between and around them, and their number.

    Each character of the result is one UTF-8 byte, which is what the automaton
    compares. Words start and end at spaces, so hits never split a character.
    """
    words = [w for w in word_bytes(text or "") if w]
    return (" " + " ".join(w.decode("latin-1") for w in words) + " " if words else ""), len(words)


def item_windows(text: str | None, window: int) -> list[str]:
    """The runs of ``window`` words of an item; all its words if it has fewer."""
    words = [w for w in normalised(text)[0].split(" ") if w]
    return [f" {' '.join(words[i : i + window])} " for i in range(max(1, len(words) - window + 1))] if words else []


def window_table(items: DataFrame, window: int, key: str, text: str) -> DataFrame:
    """The distinct windows of all items: ``pattern`` and the sorted ``items`` that hold it."""
    source = items.select(items[key].cast("string").alias("item"), items[text].alias("text"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, patterns = [], []
            for row, value in enumerate(batch.column("text")):
                found = set(item_windows(value.as_py(), window))
                rows += [row] * len(found)
                patterns += sorted(found)
            yield pa.RecordBatch.from_arrays(
                [batch.column("item").take(pa.array(rows, pa.int64())), pa.array(patterns, pa.string())],
                ["item", "pattern"],
            )

    windows = source.where("item IS NOT NULL").mapInArrow(cut, "item string, pattern string")
    return windows.groupBy("pattern").agg(F.sort_array(F.collect_set("item")).alias("items"))


_AUTOMATA: dict[str, object] = {}


def automaton(name: str, shipped) -> object:
    """The automaton over a broadcast list of patterns, built once per process."""
    if name not in _AUTOMATA:
        import ahocorasick

        _AUTOMATA.clear()
        built = ahocorasick.Automaton()
        for pattern, items in shipped.value:
            built.add_word(pattern, (pattern.count(" ") - 1, items))
        built.make_automaton()
        _AUTOMATA[name] = built
    return _AUTOMATA[name]


def _scan(docs: DataFrame, patterns: list[tuple[str, list[str]]]) -> DataFrame:
    """Add the runs and items that ``patterns`` find to the columns ``runs`` and ``items``."""
    shipped, name = docs.sparkSession.sparkContext.broadcast(patterns), uuid.uuid4().hex

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = automaton(name, shipped) if shipped.value else None
        run_type = pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64())]))
        for batch in batches:
            counts, runs, items = [], [], []
            for value, before, named in zip(batch.column("text"), batch.column("runs"), batch.column("items")):
                text, n = normalised(value.as_py())
                spans, names, starts = [(r["first"], r["last"]) for r in before.as_py()], set(named.as_py()), None
                for end, (length, holders) in found.iter(text) if found and text else ():
                    if starts is None:
                        starts = np.flatnonzero(np.frombuffer(text.encode("latin-1"), np.uint8) == 32)
                    last = int(np.searchsorted(starts, end)) - 1
                    spans.append((last - length + 1, last))
                    names.update(holders)
                merged: list[list[int]] = []
                for first, last in sorted(spans):
                    if merged and first <= merged[-1][1] + 1:
                        merged[-1][1] = max(last, merged[-1][1])
                    else:
                        merged.append([first, last])
                counts.append(n)
                runs.append([{"first": a, "last": b} for a, b in merged])
                items.append(sorted(names))
            new = {"n_words": pa.array(counts, pa.int64()), "runs": pa.array(runs, run_type)}
            new["items"] = pa.array(items, pa.list_(pa.string()))
            yield pa.RecordBatch.from_arrays(
                [new.get(c, batch.column(c)) for c in ("key", "text", "n_words", "runs", "items")],
                ["key", "text", "n_words", "runs", "items"],
            )

    return docs.mapInArrow(scan, docs.schema)


def find_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    key: str = "doc_id",
    text: str = "text",
    item_key: str = "item_id",
    item_text: str = "text",
    block_chars: int = 20_000_000,
) -> DataFrame:
    """The benchmark passages in each document.

    Returns one row for each row of ``docs``, repeated rows included: ``key``,
    ``n_words``, ``runs`` (maximal runs of hit words as ``first, last`` word
    numbers from 0) and ``items`` (the items they come from, as sorted strings).
    ``original_span`` turns a run into a span of the text. Null texts have no
    words; items without words or without a key match nothing.

    One automaton holds at most ``block_chars`` characters of patterns, which
    bounds what is broadcast. A larger benchmark takes several scans, one after
    the other, each with its own part of the patterns.
    """
    windows = stored(window_table(benchmark, window, item_key, item_text), "windows")
    size = F.length("pattern") + F.length(F.array_join("items", ","))
    total = windows.agg(F.sum(size)).first()[0] or 0
    blocks = -(-2 * total // block_chars) if total > block_chars else 1
    part = F.pmod(F.xxhash64("pattern"), F.lit(blocks))
    found = docs.select(
        docs[key].alias("key"),
        docs[text].alias("text"),
        F.lit(0).cast("bigint").alias("n_words"),
        F.expr("CAST(array() AS array<struct<first: bigint, last: bigint>>)").alias("runs"),
        F.expr("CAST(array() AS array<string>)").alias("items"),
    )
    for block in range(blocks):
        patterns = [(r.pattern, r["items"]) for r in windows.where(part == block).collect()]
        found = _scan(found, patterns)
        if block < blocks - 1:
            found = stored(found, "scanned")  # so that a task holds one automaton at a time
    return found.drop("text").withColumnRenamed("key", key)


def original_span(text: str, first: int, last: int) -> tuple[int, int]:
    """The characters of ``text`` from word ``first`` to word ``last``, end exclusive."""
    kept = np.frombuffer(text.encode().translate(_WORD_BYTES), np.uint8) != 32
    edges = np.flatnonzero(np.diff(np.concatenate(([0], kept, [0]))))
    raw = text.encode()
    return len(raw[: edges[2 * first]].decode()), len(raw[: edges[2 * last + 1]].decode())


def contamination(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """Per document, the words and items hit, with a digest of the items' ids."""
    found = find_passages(docs, benchmark, window)
    hit = F.aggregate("runs", F.lit(0).cast("bigint"), lambda n, r: n + r["last"] - r["first"] + 1)
    return found.select(
        "doc_id",
        "n_words",
        hit.alias("n_hit"),
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("runs") > 0).alias("contaminated"),
        "runs",
    )


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents held against all benchmark items."""
    docs, benchmark = (spark.read.parquet(f"{data_dir}/{t}.parquet") for t in ("documents", "benchmark"))
    return contamination(docs, benchmark)
