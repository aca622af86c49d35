import re
import time

import pytest

from grimoire.llm.personal_data import added_spans, find_personal_data, fit_span_model, passes_luhn, strict_spans, train

CARD = "4539 1488 0343 6467"  # a made-up number with a right check digit
PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}

# All addresses and numbers are made up for the test.
TEXTS = [
    "write to ann.b@mail.example.org, or x@y@z.example!",
    "a@b.c@d.e and é@host.de and @nobody.org and me@localhost",
    "hosts 10.0.0.255, 1.2.3.4.5, 300.1.1.1 and 010.000000001.2.3",
    f"card {CARD}. Also 4539-1488-0343-6468 and 1234",
    "call +49 (30) 123-4567 or +1 2 or +123456789012345678",
    f"numbers {CARD} 77 and 5 {CARD}",
]


def check(kind, match):
    digits = re.sub("[^0-9]", "", match)
    if kind == "ip":
        return all(int(x) <= 255 for x in match.split("."))
    if kind == "card":
        return 16 <= len(digits) <= 19 and passes_luhn(digits)
    return kind == "email" or 8 <= len(digits) <= 15


@pytest.mark.parametrize("text", [*TEXTS, "", " ".join(TEXTS)])
def test_strict_spans_match_the_patterns(text):
    expected = [(k, *m.span()) for k, p in PATTERNS.items() for m in re.finditer(p, text) if check(k, m[0])]
    assert strict_spans(text) == expected


def test_very_long_numbers():
    start = time.perf_counter()
    for text in ("7" * 1_000_000, "1." * 500_000, "+1" + "(" * 1_000_000, "0" * 5000 + "1.2.3.4"):
        found = [x for x in strict_spans(text) if x[0] == "ip"]
    assert found == [("ip", 0, 5007)]
    assert time.perf_counter() - start < 5


def test_model_finds_numbers_that_run_into_others():
    learn = [f"pay {CARD} now", "call +49 30 1234567 now", "at 10.1.2.3 now", "order 12 34 56 and 1234 5678"] * 5
    weights = train(learn)
    text = f"paid with {CARD} 77 today"
    assert strict_spans(text) == []
    start = text.index(CARD)
    assert added_spans(text, [], weights) == [("card", start, start + len(CARD))]
    assert added_spans("in 1999 2000 2001 there were 1234 5678 9012 3456 of them", [], weights) == []


def test_rows(corpus):
    docs = corpus([*enumerate(TEXTS), (None, None), (7, "no data"), (7, "no data")])
    found = find_personal_data(docs, fit_span_model(docs)).collect()
    assert len(found) == len(TEXTS) + 3
    by_id = {r["doc_id"]: r for r in found}
    assert by_id[0]["n_email"] == 2 and by_id[3]["n_card"] == 1 and by_id[None]["spans"] == "" == by_id[7]["spans"]
    assert find_personal_data(corpus([]), fit_span_model(corpus([]))).count() == 0
