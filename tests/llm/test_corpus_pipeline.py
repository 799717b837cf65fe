"""The stages one after the other on a made-up corpus."""

from __future__ import annotations

import os
import random

import corpus_pipeline
from salescope.llm.quality import COMMON_WORDS


def prose(rng, words):
    """Lines of made-up words among common ones."""
    text = [rng.choice(COMMON_WORDS["en"]) if rng.random() < 0.4 else "".join(rng.choices("aeinrstlo", k=7)) for _ in range(words)]
    return "\n".join(" ".join(text[i : i + 20]) for i in range(0, words, 20))


def test_each_stage_decides_on_what_is_left(spark, workdir):
    rng = random.Random(21)
    clean = [prose(rng, 200) for _ in range(30)]
    passage, near = prose(rng, 60), clean[1].split()
    near[100] = "changed"
    texts = dict(enumerate(clean))
    texts[100] = clean[0]  # a copy
    texts[101] = " ".join(near)  # a near copy, in other lines
    texts[102] = f"{prose(rng, 100)}\n{passage}"
    texts[103] = f"{passage}\n{prose(rng, 100)}"  # loses the passage
    texts[104] = "@@@ ### " * 100
    texts[105] = f"{prose(rng, 100)} what is the airspeed of an unladen swallow in metric units please {prose(rng, 50)}"
    texts[106] = None
    docs = spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in texts.items()], "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(os.path.join(workdir, "documents.parquet"))
    item = "What is the airspeed of an unladen swallow, in metric units, please?"
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(os.path.join(workdir, "benchmark.parquet"))

    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, workdir)
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        kept[name] = {r.doc_id: r for r in docs.collect()}
        docs = spark.createDataFrame(list(kept[name].values()), docs.schema)
    quality, lines, copies, benchmark = kept.values()
    assert set(texts) - set(quality) == {104, 106}
    assert set(quality) - set(lines) == {100}
    assert passage in lines[102].text and passage.split("\n")[0] not in lines[103].text
    assert all(r.n_chars == len(r.text) for r in lines.values())
    assert set(lines) - set(copies) == {101}
    assert set(copies) - set(benchmark) == {105}
    packed = corpus_pipeline.run(spark, workdir)
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} == set(benchmark)


def test_near_copies_from_80_per_cent_on_go(spark):
    words = [f"w{i}" for i in range(400)]
    edited = lambda n: " ".join(f"x{n}-{i}" if i % 40 == 20 and i < 40 * n else w for i, w in enumerate(words))
    # 8 edits leave 82 % of the shingles in common, 10 leave 78 %.
    for edits, kept in ((8, [1]), (10, [1, 2])):
        docs = spark.createDataFrame([(1, " ".join(words)), (2, edited(edits))], "doc_id long, text string")
        got = corpus_pipeline.keep_one_of_near_copies(spark, docs, "")
        assert sorted(r.doc_id for r in got.collect()) == kept
