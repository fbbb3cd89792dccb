"""Document counts against plain Python, and verdicts on texts made up for the test."""

from __future__ import annotations

import random
import re

from tablekit.llm.quality import RULES, quality_verdicts

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _counts(text):
    text = text or ""
    words = WORD.findall(text)
    lines = [x for x in text.split("\n") if WORD.search(x)]
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(5)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(covered))


def test_counts_match_python(spark, documents):
    rng = random.Random(3)
    texts = [None, "", " \n ", "a b c d e", "a a a a a a", "é\x0bü  x\r\ny #$", "| | |\n| | |\n \n"]
    texts += [" ".join(rng.choices("ab c\n d #e é".split(" "), k=rng.randrange(60))) for _ in range(60)]
    rows = [(i, t) for i, t in enumerate(texts)] + [(3, "a b c d e"), (None, "no id")]
    got = quality_verdicts(documents(rows)).collect()
    assert len(got) == len(rows)
    for r in got:
        want = _counts(r.text)
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want, r.text
        assert r.base_failed == (want[0] < 10 or 100 * want[4] > 20 * want[0])
        assert not (r.base_failed and r.kept)


def test_verdict_does_not_depend_on_rule_order(spark, documents):
    clean = "The committee met on Tuesday and agreed to publish its notes before the next session begins in May."
    junk = "FREE%%% MONEY%%% NOW%%% CLICK%%% HERE%%% TO%%% WIN%%% A%%% PRIZE%%% TODAY%%% ONLY%%%"
    long_text = " ".join("".join(chr(97 + i // 26**k % 26) for k in range(4)) for i in range(40000))
    rows = [(1, clean), (2, junk), (3, long_text), (4, None)]
    for rules in (RULES, dict(reversed(RULES.items()))):
        got = {r.doc_id: r.kept for r in quality_verdicts(documents(rows), rules=rules).collect()}
        assert got == {1: True, 2: False, 3: True, 4: False}
    assert quality_verdicts(documents([])).count() == 0
