"""Rejecting text that does not look like its language.

Two histograms describe a document: how its characters spread over classes, and how
often the most common words of its language occur. The Jensen-Shannon distance to the
language's own histograms, measured over all documents, is near 0 for prose and large
for tables, symbol noise, shouting or another language. Plain counts reject texts that
are too short or repeat themselves.

All counts are DataFrame expressions over one row. They are taken in one pass over the
texts and stored without them, so no text is shuffled or read twice.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salescope.llm.staging import stored

# The most frequent words of ordinary prose, most frequent first.
COMMON_WORDS = {
    "en": "the of and to a in is that it for was on with as be by this at are from".split(),
    "fr": "de la le et les des en un du que une est pour qui par dans sur au pas avec".split(),
    "de": "der die und in den von zu das des mit sich für auf ist im ein nicht dem eine als".split(),
    "es": "de la que el en y los del se las un por no con una su es para al lo".split(),
}
# Each class counts what those before it leave; what is left at the end is a class as well.
CHARACTER_CLASSES = (r"\p{Ll}", r"\s", r"\p{Lu}", r"""[.,;:!?'"()-]""", r"\p{Nd}")

MIN_WORDS = 50
# A language is described by its own documents if it has so many, and such a share of all.
# The share also bounds how many languages there can be.
MIN_DOCUMENTS, MIN_SHARE = 20, 1e-4
# A distance may be at most this, plus so much over the root of the number of words:
# histograms of short texts are further from the language's by chance.
CLASS_LIMIT, CLASS_SLACK = 0.15, 1.0
WORD_LIMIT, WORD_SLACK = 0.15, 2.0

_SPACE = r"[\x20\x09-\x0D]+"

MEASURES = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "class_distance",
    "word_distance",
    "base_failed",
    "kept",
)
_HISTOGRAMS = ("class_counts", "common_counts")


def _removed(text: str, pattern: str) -> Column:
    """Characters of column ``text`` that match ``pattern``."""
    return (F.length(text) - F.length(F.regexp_replace(text, f"(?:{pattern})+", ""))).cast("bigint")


def _with_class_counts(rows: DataFrame) -> DataFrame:
    """Add ``class_counts``, ``word_chars`` and ``n_symbols`` of ``_text``.

    Most characters are lower-case letters, so all other counts are taken on what is left
    without them.
    """
    steps = ["_text", *(f"_left{i}" for i in range(len(CHARACTER_CLASSES)))]
    for before, after, pattern in zip(steps, steps[1:], CHARACTER_CLASSES):
        rows = rows.withColumn(after, F.regexp_replace(before, f"(?:{pattern})+", ""))
    lengths = [F.length(step).cast("bigint") for step in steps]
    counts = [before - after for before, after in zip(lengths, lengths[1:])]
    return rows.withColumns(
        {
            "class_counts": F.array(*counts, lengths[-1]),
            "word_chars": lengths[0] - _removed("_left0", r"[\x20\x09-\x0D]"),
            "n_symbols": _removed("_left0", r"[#*$%&|<>]"),
        }
    ).drop(*steps[1:])


def _label(lang: str) -> Column:
    """A row's language without case and region, ``en`` for ``EN-us``; null if it tells none."""
    label = F.split(F.lower(F.trim(lang)), "[-_]")[0]
    return F.when(label != "", label)


def _all_words(common: Mapping[str, Sequence[str]]) -> list[str]:
    """The common words of all languages, each once."""
    return list(dict.fromkeys(word for words in common.values() for word in words))


def _common_words(lang: str, common: Mapping[str, Sequence[str]]) -> Column:
    """The common words of a row's language, or of all languages if it has no list."""
    lists = F.array(*map(F.lit, _all_words(common))).cast("array<string>")
    for code, words in common.items():
        lists = F.when(_label(lang) == code, F.array(*map(F.lit, words))).otherwise(lists)
    return lists


def _with_common_counts(rows: DataFrame, lang: str, common: Mapping[str, Sequence[str]]) -> DataFrame:
    """Add ``common_counts`` of ``_text``: each word of ``_common_words``, then all other words."""
    rows = rows.withColumns(
        {"_list": _common_words(lang, common), "_terms": F.split(F.lower("_text"), r"\P{L}+")}
    )
    # Common words are short; the length is a quicker test than the list.
    longest = max((len(w) for words in common.values() for w in words), default=0)
    listed = F.filter("_terms", lambda w: (F.octet_length(w) <= 2 * longest) & F.array_contains("_list", w))
    rows = rows.withColumn("_listed", listed)
    counts = F.transform("_list", lambda w: (F.size("_listed") - F.size(F.array_remove("_listed", w))).cast("bigint"))
    rest = (F.size("_terms") - F.size("_listed")).cast("bigint")
    return rows.withColumn("common_counts", F.concat(counts, F.array(rest))).drop("_list", "_terms", "_listed")


def _with_repeated_words(rows: DataFrame) -> DataFrame:
    """Add ``n_repeat_words``: the ``_words`` in 3-word windows that occur twice or more."""
    starts = F.slice("_words", 1, F.greatest(F.size("_words") - 2, F.lit(0)))
    windows = F.transform(starts, lambda w, i: F.xxhash64(w, F.get("_words", i + 1), F.get("_words", i + 2)))
    rows = rows.withColumn("_windows", windows)
    placed = F.transform("_windows", lambda w, i: F.struct(w.alias("window"), i.alias("at")))
    repeats = F.size(F.array_distinct("_windows")) < F.size("_windows")
    rows = rows.withColumn("_sorted", F.when(repeats, F.sort_array(placed)))

    def same(x: Column, i: Column) -> Column:
        return F.coalesce(F.get("_sorted", i)["window"] == x["window"], F.lit(False))

    twice = F.filter("_sorted", lambda x, i: same(x, i + 1) | same(x, i - 1))
    places = F.sort_array(F.transform(twice, lambda x: x["at"]))
    covered = F.aggregate(
        places,
        F.struct(F.lit(0).alias("end"), F.lit(0).alias("words")),
        lambda seen, at: F.struct(
            (at + 3).alias("end"), (seen["words"] + at + 3 - F.greatest(at, seen["end"])).alias("words")
        ),
    )
    return rows.withColumn("n_repeat_words", F.coalesce(covered["words"], F.lit(0)).cast("bigint")).drop(
        "_windows", "_sorted"
    )


def measured(
    docs: DataFrame, text: str = "text", lang: str = "lang", common: Mapping[str, Sequence[str]] = COMMON_WORDS
) -> DataFrame:
    """Replace ``text`` by its counts and histograms, one row for each row of ``docs``.

    Words are runs of characters other than ASCII white space. A null text counts as
    empty. Columns named like a measure are replaced; all others stay.
    """
    rows = docs.drop(*MEASURES, *_HISTOGRAMS).withColumn("_text", F.coalesce(text, F.lit(""))).drop(text)
    names = [c for c in rows.columns if c != "_text"]
    rows = _with_common_counts(_with_class_counts(rows), lang, common)
    lines = F.filter(F.split("_text", "\n", -1), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    rows = rows.withColumns({"_words": F.array_remove(F.split("_text", _SPACE, -1), ""), "_lines": lines})
    return _with_repeated_words(rows).select(
        *names,
        F.size("_words").cast("bigint").alias("n_words"),
        "word_chars",
        "n_symbols",
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("bigint").alias("n_dup_lines"),
        "n_repeat_words",
        *_HISTOGRAMS,
    )


def _shares(counts: Column) -> Column:
    total = F.aggregate(counts, F.lit(0.0), lambda a, b: a + b)
    return F.transform(counts, lambda c: F.when(total > 0, c / total).otherwise(0.0))


def js_distance(p: Column, q: Column) -> Column:
    """Jensen-Shannon distance of two arrays of shares, from 0 (equal) to 1 (disjoint)."""

    def part(a: Column, b: Column) -> Column:
        return F.when(a > 0, a * F.log2(2 * a / (a + b))).otherwise(0.0)

    terms = F.zip_with(p, q, lambda a, b: part(a, b) + part(b, a))
    return F.sqrt(F.greatest(F.aggregate(terms, F.lit(0.0), lambda a, b: a + b) / 2, F.lit(0.0)))


def language_references(
    rows: DataFrame, lang: str = "lang", common: Mapping[str, Sequence[str]] = COMMON_WORDS
) -> DataFrame:
    """What the ``measured`` documents of each language look like: ``lang, classes, words``.

    Class shares are medians, which the noise that is to be found does not move;
    word shares are means. All documents of at least ``MIN_WORDS`` words count. Those
    without a language, or with one of under ``MIN_DOCUMENTS`` documents or ``MIN_SHARE`` of
    all, are described together, by their classes only, under null.
    """
    found = rows.where(F.col("n_words") >= MIN_WORDS).withColumn("_label", _label(lang))
    least = max(MIN_DOCUMENTS, MIN_SHARE * found.count())
    frequent = found.groupBy("_label").count().where(F.col("count") >= least).select(F.col("_label").alias("lang"))
    known = F.col("lang").isin(*common)
    found = found.drop("lang").join(F.broadcast(frequent), F.col("_label") == F.col("lang"), "left").select(
        "lang",
        _shares(F.col("class_counts")).alias("c"),
        F.when(known, _shares(F.col("common_counts"))).alias("w"),
    )
    classes = [F.percentile_approx(F.col("c")[i], 0.5, 1000) for i in range(len(CHARACTER_CLASSES) + 1)]
    words = [F.avg(F.get("w", F.lit(i))) for i in range(1 + max(map(len, common.values())))]
    medians = found.groupBy("lang").agg(F.array(*classes).alias("classes"), F.array(*words).alias("words"))
    return medians.select(
        "lang", _shares(F.col("classes")).alias("classes"), F.filter("words", lambda w: w.isNotNull()).alias("words")
    )


def _counts_for(code: Column, common: Mapping[str, Sequence[str]]) -> Column:
    """``common_counts`` of a row with those of all languages, as they would be in language ``code``."""
    places = {word: i for i, word in enumerate(_all_words(common))}
    lists = F.lit(None).cast("array<int>")
    for known, words in common.items():
        lists = F.when(code == known, F.array(*(F.lit(places[w]) for w in words)).cast("array<int>")).otherwise(lists)
    lists = F.when(F.size("common_counts") == len(places) + 1, lists)
    counts = F.transform(lists, lambda i: F.get("common_counts", i))

    def total(values: Column) -> Column:
        return F.aggregate(values, F.lit(0).cast("bigint"), lambda a, b: a + b)

    return F.concat(counts, F.array(total(F.col("common_counts")) - total(counts)))


def _closest(references: Column, common: Mapping[str, Sequence[str]]) -> Column:
    """The distances of a row to the language of ``references`` that it is closest to.

    A language without a word list counts as just within the limit on words.
    """

    def with_counts(reference: Column) -> Column:
        counts = _counts_for(reference["lang"], common)
        return F.struct(reference["classes"].alias("classes"), reference["words"].alias("words"), counts.alias("counts"))

    def distances(reference: Column) -> Column:
        classes = js_distance(_shares(F.col("class_counts")), reference["classes"])
        words = js_distance(_shares(reference["counts"]), reference["words"])
        return F.struct(classes.alias("classes"), words.alias("words"))

    def ranked(d: Column) -> Column:
        far = d["classes"] + F.coalesce(d["words"], F.lit(WORD_LIMIT))
        return F.struct(far.alias("far"), d["classes"].alias("classes"), d["words"].alias("words"))

    return F.array_min(F.transform(F.transform(F.transform(references, with_counts), distances), ranked))


def judge(
    rows: DataFrame, references: DataFrame, lang: str = "lang", common: Mapping[str, Sequence[str]] = COMMON_WORDS
) -> DataFrame:
    """Turn the histograms of ``measured`` rows into distances and the verdict ``kept``.

    ``base_failed`` rows have under 50 words, or more than half of their words in 3-word
    windows that occur twice. Others are kept unless a distance exceeds its limit. A
    distance is null, and judges nothing, without any reference or word list to compare with.

    Rows without a language, or with one that has no reference, are compared with every
    language and judged by the closest one. If no language has a reference, they are compared
    with each other.
    """
    every = references.agg(F.collect_list(F.struct("lang", "classes", "words")).alias("_every"))
    told = F.filter("_every", lambda r: r["lang"].isNotNull())
    every = every.select(F.when(F.size(told) > 0, told).otherwise(F.col("_every")).alias("_every"))
    references = references.select(
        F.col("lang").alias("_lang"), F.col("classes").alias("_classes"), F.col("words").alias("_common")
    )
    names = [c for c in rows.columns if c not in _HISTOGRAMS]
    joined = rows.join(references, _label(lang) == F.col("_lang"), "left").crossJoin(F.broadcast(every))
    alone = F.col("_lang").isNull()
    joined = joined.withColumn("_closest", F.when(alone, _closest(F.col("_every"), common)))
    by_class = js_distance(_shares(F.col("class_counts")), F.col("_classes"))
    by_word = js_distance(_shares(F.col("common_counts")), F.col("_common"))
    compared = joined.select(
        *names,
        F.when(alone, F.col("_closest.classes")).otherwise(by_class).alias("class_distance"),
        F.when(alone, F.col("_closest.words")).otherwise(by_word).alias("word_distance"),
    )
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    root = F.sqrt(F.greatest(F.col("n_words"), F.lit(1)))
    unlike = F.coalesce(F.col("class_distance") > CLASS_LIMIT + CLASS_SLACK / root, F.lit(False)) | F.coalesce(
        F.col("word_distance") > WORD_LIMIT + WORD_SLACK / root, F.lit(False)
    )
    return compared.withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & ~unlike)


def judge_by_own_languages(docs: DataFrame) -> DataFrame:
    """The measures and verdict of each document, against references measured on ``docs`` themselves.

    Returns all columns of ``docs`` but the text, and ``MEASURES``.
    """
    rows = stored(measured(docs), "measures")
    return judge(rows, stored(language_references(rows), "languages"))


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """The measures and verdict of every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return judge_by_own_languages(docs.select("doc_id", "text", "lang")).select("doc_id", *MEASURES)
