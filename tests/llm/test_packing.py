import numpy as np
import pytest

from grimoire.llm.packing import pack, pack_documents, sequence_cost

LENGTHS = (16, 32, 64)


def test_places_every_word_once(corpus, texts):
    rows = pack_documents(corpus([*texts, texts[0]]), LENGTHS, overhead=2, group_pieces=40).collect()
    words, sequences = {}, {}
    for r in rows:
        words.setdefault((r["doc_id"], r["copy"]), []).append((r["start_word"], r["n_words"]))
        sequences.setdefault((r["sequence_id"], r["sequence_length"]), []).append((r["offset"], r["n_words"]))
    sizes = sorted((d, len((t or "").replace("\xa0", "_").split())) for d, t in [*texts, texts[0]])
    assert sorted((d, sum(n for _, n in pieces)) for (d, _), pieces in words.items()) == [x for x in sizes if x[1]]
    for group in (*words.values(), *sequences.values()):
        at = 0
        for start, n in sorted(group):
            assert start == at
            at += n
    for (_, length), pieces in sequences.items():
        used = sum(n for _, n in pieces)
        assert length == min(x for x in LENGTHS if x >= used)


def test_fills_sequences_well():
    sizes = np.random.default_rng(1).integers(1, 400, 3000)
    sequence, _, length = pack(sizes, (128, 256, 512), overhead=8)
    assert sizes.sum() / sum(dict(zip(sequence, length, strict=True)).values()) > 0.98


def least_cost(sizes, lengths, overhead):
    """The least cost of all ways to divide the pieces among sequences."""
    best = float("inf")

    def place(at, used):
        nonlocal best
        if at == len(sizes):
            best = min(best, sum(sequence_cost(min(x for x in lengths if x >= u), overhead) for u in used))
            return
        for i, u in enumerate(used):
            if u + sizes[at] <= max(lengths):
                place(at + 1, [*used[:i], u + sizes[at], *used[i + 1 :]])
        place(at + 1, [*used, sizes[at]])

    place(0, [])
    return best


def test_costs_little_more_than_the_best_of_all_plans():
    draw, lengths, over = np.random.default_rng(5), (512, 1024, 2048, 4096), []
    for _ in range(60):
        sizes = draw.integers(1, 3000, 7)
        sequence, _, length = pack(sizes, lengths, overhead=64)
        cost = sum(sequence_cost(x, 64) for x in dict(zip(sequence.tolist(), length.tolist(), strict=True)).values())
        over.append(cost / least_cost(sizes.tolist(), lengths, 64))
    assert min(over) > 1 - 1e-9 and np.mean(over) < 1.1 and max(over) < 1.4


def test_opens_the_length_that_the_waiting_pieces_fill():
    fits_short, fits_long = pack(np.full(40, 512), (512, 1000, 1100), 8), pack(np.full(40, 500), (512, 1000, 1100), 90)
    assert set(fits_short[2].tolist()) == {512}
    assert set(fits_long[2].tolist()) == {1000}


@pytest.mark.parametrize("rows", [[], [(1, None), (2, " ")]])
def test_nothing_to_pack(corpus, rows):
    assert pack_documents(corpus(rows)).count() == 0
