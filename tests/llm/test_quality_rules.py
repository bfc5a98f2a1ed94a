"""Counts against plain Python, and limits on groups of documents with different habits."""

import random
import re
from collections import Counter

from edumetry.llm.quality_rules import apply_quality_rules

SCHEMA = "doc_id long, text string, lang string, source string, measure string, n_words string"


def counts(text):
    text = text or ""
    words = [w for w in re.split(r"[\x20\x09-\x0D]+", text) if w]
    windows = [tuple(words[k : k + 3]) for k in range(len(words) - 2)]
    times, again = Counter(windows), set()
    for k, window in enumerate(windows):
        if times[window] > 1:
            again |= {k, k + 1, k + 2}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(again)


def judged(spark, rows, **options):
    docs = spark.createDataFrame([(*row, "x", "y") for row in rows], SCHEMA)
    return {r.doc_id: r for r in apply_quality_rules(docs, **options).collect()}


def test_counts_of_odd_texts(spark):
    random.seed(2)
    texts = [None, "", " \n ", "a", "a b", "a b c", "a a a a", "a b c a b c", "a b c d a b c", "\n\nx\n x\nx\r\nx\n", "<|#|> é\u00a0ü \u2028z", "\x0bone\x0ctwo\x1cthree",
             *[" ".join(random.choices("abcd", k=n)) + "\n" * (n % 3) for n in range(3, 90, 4)], "tail " * 30_000]
    found = judged(spark, [(k, text, None, "s") for k, text in enumerate(texts)])
    assert len(found) == len(texts)
    for k, text in enumerate(texts):
        r, own = found[k], counts(text)
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == own
        assert r.base_failed == (own[0] < 50 or 2 * own[4] > own[0]) and not (r.base_failed and r.kept)


def test_limits_follow_the_group(spark):
    """Made-up prose: one source writes a symbol behind every word, and only elsewhere is that unusual."""
    random.seed(3)

    def prose(mark=""):
        return " ".join("".join(random.choices("abcdefgh", k=5)) + mark for _ in range(60))

    rows = [(k, prose(), "en", "plain") for k in range(60)] + [(100 + k, prose("#"), "en", "marked") for k in range(60)]
    rows += [(200, prose("#"), "en", "plain"), (201, prose(), "en", "small"), (202, prose(), None, None), (203, prose("###"), "en", "marked")]
    found = judged(spark, rows, least_documents=50)
    assert {k for k, r in found.items() if not r.kept} == {200, 203}
    assert found[200].failed_rule == "symbols"


def test_few_documents_and_none(spark):
    text = " ".join(f"word{k}" for k in range(60))
    assert judged(spark, [(1, text, "en", "s"), (1, text, "en", "s"), (None, text, "en", "s")])[1].kept
    assert judged(spark, []) == {}
