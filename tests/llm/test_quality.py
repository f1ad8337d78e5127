import re
from collections import Counter
from vitrine.llm import quality


def brute(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = Counter(tuple(words[i : i + 3]) for i in range(len(words) - 2))
    again = {i + k for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for k in range(3)}
    seen, dup = set(), 0
    for line in (text or "").split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            dup += line in seen
            seen.add(line)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), dup, len(again)


def test_counts_match_a_plain_count(spark):
    texts = [None, "", " \n\t ", "a", "a b", "a b c", "a b c a b c", "a a a a a", "x\ny\nx\n \n \nx", " é ü #*$%&|<>\x1c q",
             "a b c d a b c d b c d a", "w " * 3000 + "z", " ".join(str(i % 700) for i in range(5000))]
    rows = [(i, t, "clash") for i, t in enumerate(texts)] + [(1, "", "clash")]
    got = quality.counted(spark.createDataFrame(rows, "doc_id long, text string, n_words string")).collect()
    assert len(got) == len(rows)
    for row in got:
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == brute(texts[row.doc_id])


def test_verdicts(spark):
    prose = " ".join(f"the word{i} of" for i in range(40))
    rows = [(1, prose), (2, prose.replace(" ", "%% ")), (3, " ".join(f"zz{i}" for i in range(90))), (4, "the cat"), (5, "buy it now " * 60), (6, None)]
    got = {r.doc_id: (r.base_failed, r.kept) for r in quality.judged(spark.createDataFrame(rows, "doc_id long, text string")).where("kept or not kept").collect()}
    assert got == {1: (False, True), 2: (False, False), 3: (False, False), 4: (True, False), 5: (True, False), 6: (True, False)}
    assert quality.judged(spark.createDataFrame([], "doc_id long, text string")).count() == 0
