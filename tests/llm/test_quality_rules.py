import random
import re

from grimoire.llm.quality_rules import judge_quality, language_references

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def counted(text):
    text = text or ""
    words = WORD.findall(text)
    runs = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    covered = {i + k for i, run in enumerate(runs) if runs.count(run) > 1 for k in range(3)}
    lines = text.split("\n")
    repeats = sum(bool(WORD.search(x)) and x in lines[:i] for i, x in enumerate(lines))
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), repeats, len(covered)


def prose(seed, words="the of and to in is", n=160):
    """Made-up prose: common words between invented ones, with capitals and full stops."""
    draw = random.Random(seed)
    rare = lambda: "".join(draw.choice("bdlmnrst") + draw.choice("aeiou") for _ in range(draw.randint(2, 4)))
    text = [draw.choice(words.split()) if draw.random() < 0.5 else rare() for _ in range(n)]
    return " ".join(x.capitalize() + "." if i % 9 == 0 else x for i, x in enumerate(text))


def test_counts_equal_plain_counting(corpus, texts):
    odd = [(900, "a\n a\na\n\n\na b a b a b"), (901, "x x x x"), (902, "# é € 𝄞 |\x0b<\x1c>"), (903, "w " * 30 + "\n" + "w " * 30)]
    rows = judge_quality(corpus(texts + odd), None).select("doc_id", "quality.*").collect()
    found = {r["doc_id"]: r for r in rows}
    assert len(found) == len(texts) + len(odd)
    for doc_id, text in texts + odd:
        row, n = found[doc_id], counted(text)
        assert (row["n_words"], row["word_chars"], row["n_symbols"], row["n_dup_lines"], row["n_repeat_words"]) == n
        assert row["base_failed"] == (n[0] < 50 or 100 * n[4] > 50 * n[0])
        assert row["kept"] == (not row["base_failed"])


def test_text_unlike_its_language_goes(corpus):
    good = [(i, prose(i), "en", "a") for i in range(40)] + [(i, prose(i, "der die und zu in ist"), "de", "a") for i in range(40, 80)]
    bad = [
        (100, prose(1).upper().replace(" ", "!! "), "en", "a"),
        (101, " | ".join(prose(2, "x y").split()), "en", "a"),
        (102, prose(3).replace(" ", "%%% "), None, "a"),
    ]
    docs = corpus(good + bad + [(103, prose(5), None, None), (104, None), (None, "")])
    references = language_references(docs)
    kept = {r["doc_id"] for r in judge_quality(docs, references).where("quality.kept").collect()}
    assert kept == {*range(80), 103}


def test_no_rows_and_clashing_columns(corpus):
    empty = corpus([])
    assert language_references(empty) is None
    assert judge_quality(empty, None).count() == 0
    docs = corpus([(1, "a b", "en", "s")] * 2).selectExpr("*", "1 as quality", "2 as kept", "3 as n_words")
    rows = judge_quality(docs, language_references(docs)).collect()
    assert [(r["quality"]["n_words"], r["n_words"]) for r in rows] == [(2, 3)] * 2
