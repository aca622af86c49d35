import random

import corpus_pipeline


def test_stages_keep_clean_documents(spark, corpus, texts, tmp_path):
    # Made-up documents: three languages, copies and near copies.
    draw = random.Random(8)
    words = {"en": "the tree house water think right".split(), "de": "der baum das haus wasser für".split(), "fr": "la maison arbre eau où école".split()}
    rows = []
    for i in range(90):
        lang = ("en", "de", "fr")[i % 3]
        rows.append((i, " ".join(draw.choice(words[lang]) + draw.choice(["", "s", "e"]) for _ in range(draw.randint(20, 90))), lang, "ab"[i % 2]))
    rows += [(100 + i, rows[i][1], rows[i][2], "a") for i in range(10)] + [(200, None), (201, "!!!"), (202, "")]
    docs = corpus(rows)
    sizes = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before = docs.columns
        docs = stage(spark, docs, "").checkpoint()
        assert docs.columns == before
        sizes.append((name, docs.select("doc_id").distinct().count()))
    assert sizes[:3] == [("language_id", 100), ("exact_dedup", 90), ("near_dedup", 90)]
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, "")
    assert packed.select("copy").distinct().count() == docs.count()
