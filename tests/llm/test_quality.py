"""Quality measures against plain counting."""

from __future__ import annotations

import math
import random
import re
import statistics
import unicodedata
from collections import Counter

import pytest

from salescope.llm.quality import COMMON_WORDS, MEASURES, judge, judge_by_own_languages, language_references, measured

SCHEMA = "doc_id bigint, text string, lang string"


def counted(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = Counter(zip(words, words[1:], words[2:]))
    repeated = {p + i for p in range(len(words) - 2) if windows[tuple(words[p : p + 3])] > 1 for i in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
    symbols = len(re.findall(r"[#*$%&|<>]", text))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated), failed


def prose(rng, lang, words):
    """Made-up text with the common words of a language."""
    common = COMMON_WORDS[lang]
    return " ".join(
        rng.choices(common, [1 / (i + 1) for i in range(len(common))])[0]
        if rng.random() < 0.4
        else "".join(rng.choices("aeinrstlo", k=6))
        for _ in range(words)
    )


def test_counts_equal_plain_counting(table):
    rng = random.Random(1)
    texts = ["".join(rng.choices(["a", "b", "é", "🙂", "#", "|", " ", "\n", "\t", "\x0b", "\x85", " "], k=n)) for n in range(150)]
    texts += [None, "", "   ", "x " * 49, "x " * 50, "a b c a b c", "\n\n", "word " * 60_000]
    got = judge_by_own_languages(table([(i, t, "en") for i, t in enumerate(texts)], SCHEMA)).collect()
    assert len(got) == len(texts)
    for r in got:
        expected = counted(texts[r.doc_id])
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) == expected
        assert not (r.base_failed and r.kept)


def test_noise_goes_and_prose_stays(table):
    rng = random.Random(2)
    clean = [(i, prose(rng, lang, rng.randrange(60, 400)), lang) for i, lang in enumerate(["en", "fr", "de", "es"] * 40)]
    noise = [
        (1000, " ".join(w + "***" for w in prose(rng, "en", 200).split()), "en"),
        (1001, prose(rng, "en", 200).upper() + "!!", "en"),
        (1002, " | ".join("".join(rng.choices("aeinrst", k=7)) for _ in range(200)), "en"),
        (1003, prose(rng, "de", 300), "en"),
    ]
    got = {r.doc_id: r.kept for r in judge_by_own_languages(table(clean + noise, SCHEMA)).collect()}
    assert got == {i: i < 1000 for i in got}


@pytest.mark.parametrize("labelled", [True, False])
def test_documents_without_a_language_are_judged(table, labelled):
    rng = random.Random(5)
    langs = ["en", "fr", "de", "es"] * 20
    rows = [(i, prose(rng, lang, 200), lang if labelled else None) for i, lang in enumerate(langs)]
    rows += [(100 + i, prose(rng, lang, 200), none) for i, (lang, none) in enumerate(zip(langs[:8], [None, "", " "] * 3))]
    # Noise made up for the test.
    rows.append((1000, " ".join(w + "***" for w in prose(rng, "en", 200).split()), None))
    rows.append((1001, " | ".join(str(rng.randrange(10**6)) for _ in range(200)), ""))
    if labelled:
        rows.append((1002, " ".join("".join(rng.choices("aeinrst", k=7)) for _ in range(300)), None))
    got = {r.doc_id: r.kept for r in judge_by_own_languages(table(rows, SCHEMA)).collect()}
    assert got == {i: i < 1000 for i in got}


def test_odd_rows(table):
    text = prose(random.Random(3), "en", 100)
    rows = [(None, None, None, "x"), (1, text, None, "x"), (1, text, None, "x"), (2, text, "xx", "x"), (3, "1 " * 60, "en", "x")]
    docs = measured(table(rows, SCHEMA + ", kept string"))
    got = judge(docs, language_references(docs.where("lang = 'none'")))
    assert got.columns == ["doc_id", "lang", *MEASURES]
    assert sorted((str(r.doc_id), r.kept) for r in got.collect()) == [
        ("1", True),
        ("1", True),
        ("2", True),
        ("3", False),
        ("None", False),
    ]
    assert judge_by_own_languages(table([], SCHEMA)).count() == 0


def test_reference_shares_sum_to_one(table):
    rng = random.Random(4)
    docs = table([(i, prose(rng, "fr", 100), "fr") for i in range(20)], SCHEMA)
    reference = language_references(measured(docs)).first()
    assert sum(reference.classes) == pytest.approx(1)
    assert sum(reference.words) == pytest.approx(1)
    assert len(reference.words) == len(COMMON_WORDS["fr"]) + 1


def test_rare_labels_do_not_excuse_noise(table):
    """Noise is judged by the frequent languages, whatever label it carries. All texts are made up."""
    rng = random.Random(8)
    rows = [(i, prose(rng, lang, 200), lang) for i, lang in enumerate(["en", "fr"] * 30)]
    rows += [(100, prose(rng, "en", 200), "EN-us"), (101, prose(rng, "fr", 200), "xx"), (102, prose(rng, "en", 200), "")]
    noise = " ".join(w + "***" for w in prose(rng, "en", 200).split())
    rows += [(1000 + i, noise, label) for i, label in enumerate(["en", "xx", "EN", "en_GB", "de", "zz", "", None])]
    got = {r.doc_id: r.kept for r in judge_by_own_languages(table(rows, SCHEMA)).collect()}
    assert got == {i: i < 1000 for i in got}


def js(p, q):
    pairs = [(x, (x + y) / 2) for a, b in ((p, q), (q, p)) for x, y in zip(a, b) if x > 0]
    return math.sqrt(max(0.0, sum(x * math.log2(x / m) for x, m in pairs) / 2))


def test_distances_and_verdicts_equal_plain_python(table):
    rng = random.Random(9)
    texts = [prose(rng, "en", rng.randrange(50, 300)) for _ in range(41)]
    texts += ["".join(w.title() if rng.random() < i / 20 else w + "; " for w in texts[i].split(" ")) for i in range(20)]
    texts += [re.sub("[aeiou]", lambda m: m[0] if rng.random() > i / 20 else "7", texts[i]) for i in range(20)]
    common = COMMON_WORDS["en"]

    def shares(counts):
        return [c / sum(counts) for c in counts]

    def histograms(text):
        kinds = [
            "l" if unicodedata.category(c) == "Ll" else " " if c.isspace() else "u" if c.isupper() else "." if c in ".,;:!?'\"()-"
            else "d" if c.isdigit() else "x" for c in text
        ]
        terms = re.split("[^a-z]+", text.lower())
        words = [terms.count(w) for w in common]
        return shares([kinds.count(k) for k in "l u.dx"]), shares([*words, len(terms) - sum(words)])

    found = list(map(histograms, texts))
    long = [f for f, t in zip(found, texts) if len(t.split()) >= 50]
    classes = shares([statistics.median_low(c) for c in zip(*(f[0] for f in long))])
    words = [statistics.fmean(c) for c in zip(*(f[1] for f in long))]
    verdicts = set()
    for r in judge_by_own_languages(table([(i, t, "en") for i, t in enumerate(texts)], SCHEMA)).collect():
        by_class, by_word = js(found[r.doc_id][0], classes), js(found[r.doc_id][1], words)
        assert (r.class_distance, r.word_distance) == pytest.approx((by_class, by_word), abs=1e-6)
        root = math.sqrt(max(r.n_words, 1))
        kept = not r.base_failed and by_class <= 0.15 + 1 / root and by_word <= 0.15 + 2 / root
        assert r.kept == kept
        verdicts.add(kept)
    assert verdicts == {True, False}
