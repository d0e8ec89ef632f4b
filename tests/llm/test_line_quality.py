"""Text measures against plain Python, and removal of lines that a host repeats."""

from __future__ import annotations

import random
import re
from collections import Counter

from sparkfold.llm import line_quality


def measures(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    grams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    count, covered = Counter(grams), set()
    for i, g in enumerate(grams):
        if count[g] > 1:
            covered |= set(range(i, i + 5))
    seen, dup = set(), 0
    for line in text.split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            dup += line in seen
            seen.add(line)
    failed = len(words) < 10 or 100 * len(covered) > 20 * len(words)
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), dup, len(covered), failed


def test_measures_equal_plain_python(spark):
    rng = random.Random(3)
    texts = ["".join(rng.choice("ab é#&\n\t") for _ in range(rng.randint(0, 400))) for _ in range(150)]
    texts += [None, "", "\n", "a\n\na\n", "x y z p q " * 9, "no break", "last\nlast"]
    frame = spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], "doc_id long, text string, source string").repartition(3)
    rows = line_quality.judged(frame).collect()
    got = {r.key: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) for r in rows}
    assert got == {i: measures(t) for i, t in enumerate(texts)}


def test_lines_shared_on_a_host_go_from_all_but_the_first(spark):
    own = lambda i: " ".join(f"w{i}x{k}" for k in range(12))
    menu = "Home  About Contact"
    rows = [(i, f"{own(i)}\n{menu}\nend {i}", "a") for i in range(20)]
    rows += [(100, menu.upper() + "\n" + "x " + menu, "b"), (101, f"{own(101)}\nhome about contact", "b")]
    rows += [(200 + i, " ".join(f"shared{k}" for k in range(30)), "c") for i in range(12)] + [(300, None, "c")]
    out = {r.doc_id: r.text for r in line_quality.clean_documents(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert out[0] == rows[0][1] and out[1] == f"{own(1)}\nend 1" and out[19] == f"{own(19)}\nend 19"
    assert out[101] == rows[21][1] and 100 not in out and 300 not in out
    assert [k for k in out if 200 <= k < 300] == [200]


def test_a_rejected_document_keeps_no_line_for_the_others(spark):
    article = "\n".join(" ".join(f"word{line}x{k}" for k in range(12)) for line in range(3))
    rows = [(0, f"{article}\n{article}", "a")] + [(i, article, "a") for i in range(1, 15)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, source string")
    assert [tuple(r) for r in line_quality.clean_documents(frame).collect()] == [rows[1]]


def test_empty_table(spark):
    frame = spark.createDataFrame([], "doc_id long, text string, source string")
    assert line_quality.judged(frame).count() == 0 and line_quality.clean_documents(frame).columns == frame.columns
