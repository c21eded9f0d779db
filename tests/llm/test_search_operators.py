"""Word-piece coding, lexical search and hard negatives against plain versions of themselves."""

import collections
import hashlib
import math
import os
import re

import numpy as np
import pytest

from ticketflow.llm import hard_negatives, lexical_search, packing, sentence_pieces

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
BYTE_BPE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
# Columns beyond the needed ones carry names that the operators use inside.
SCHEMA = "doc_id long, text string, word string, rank long, score string, ids string, item_id long"
TEXTS = [
    None,
    "",
    " ",
    "  two  spaces   and ▁ markers▁ ",
    "Line\nbreaks\tand <s> names </s> <0x0A>",
    "日本語 é́ 🙂 क्ष \x00 �",
    "The cat sat on the mat. THE END",
    "a cat, a dog; 2 cats",
    "a cat, a dog; 2 cats",
    "cat " * 3000,
    "mat",
    "ähnlich wie Käse cat's",
]


def rows(spark, texts):
    return spark.createDataFrame([(k, t, "x", 1, "y", "z", 5) for k, t in enumerate(texts)], SCHEMA)


def test_pieces_equal_the_library(spark):
    import sentencepiece

    library = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    rng = np.random.default_rng(3)
    letters = [*"abct  ▁\n.,'1é本", "the", "tion", "    "]
    texts = TEXTS + ["".join(rng.choice(letters, n)) for n in rng.integers(0, 60, 400)]
    want = collections.Counter()
    for k, text in enumerate(texts):
        ids = library.encode(text or "")
        digests = [hashlib.sha256(t.encode()).hexdigest() for t in (",".join(map(str, ids)), library.decode(ids))]
        want[k, len(ids), *digests] += 1
    documents = rows(spark, texts)
    assert collections.Counter(map(tuple, sentence_pieces.encoded_documents(documents, MODEL).collect())) == want
    assert sentence_pieces.encoded_documents(documents.limit(0), MODEL).count() == 0


def test_each_distinct_word_is_segmented_once(monkeypatch):
    codec, seen = sentence_pieces.PieceCodec(MODEL), []
    segmented = codec.segmented
    monkeypatch.setattr(codec, "segmented", lambda words: seen.extend(words) or segmented(words))
    found = codec.encode(["to be or not to be", "", "not to be"])
    assert sorted(seen) == [" be", " not", " or", " to"]
    assert codec.decode(found).to_pylist() == ["to be or not to be", "", "not to be"]


def plain_search(documents, items, k):
    """Every document scored for every item, one by one."""
    word = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
    lower = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}
    counts = [(d, collections.Counter(word.findall((t or "").translate(lower)))) for d, t in documents]
    many, total = sum(bool(c) for _, c in counts), sum(sum(c.values()) for _, c in counts)
    held = collections.Counter(w for _, c in counts for w in c)
    found = []
    for item, text in items:
        scores = []
        for name, own in counts:
            score = 0
            for w in {*word.findall((text or "").translate(lower))} & {*own}:
                size = 100 - 90 + 90 * sum(own.values()) * many // total
                weight = math.floor(1000 * math.log((2 * many + 2) / (2 * held[w] + 1)))
                score += weight * (1_000_000_000 * own[w] // (1000 * own[w] + 8 * size))
            if score > 0:
                scores.append((-score, name))
        found += [(item, n, d, -s) for n, (s, d) in enumerate(sorted(scores)[:k], 1)]
    return sorted(found)


def test_search_equals_scoring_every_document(spark):
    rng = np.random.default_rng(5)
    common = [f"w{k}" for k in range(90)]
    texts = TEXTS + [" ".join(rng.choice(common, n, p=np.arange(1, 91) / 4095)) for n in rng.integers(1, 80, 500)]
    # The last item has more words than one bitmap holds.
    items = [(1, "cat"), (2, "The MAT, the dog"), (3, None), (4, "w1 w2 w3 w80"), (5, "absent"), (6, " ".join(common))]
    asked = spark.createDataFrame(items, "item_id long, text string")
    for k in (3, 10):
        found = sorted(map(tuple, lexical_search.search(rows(spark, texts).repartition(3), asked, k).collect()))
        assert found == plain_search(enumerate(texts), items, k)


def test_search_in_several_blocks_of_items(spark, monkeypatch):
    items = [(k, t) for k, t in enumerate(TEXTS)]
    asked = spark.createDataFrame([*items, (None, "cat")], "item_id long, text string")
    monkeypatch.setattr(lexical_search, "PAIRS_AT_ONCE", 8)
    found = sorted(map(tuple, lexical_search.search(rows(spark, TEXTS), asked).collect()))
    assert found == plain_search(enumerate(TEXTS), items, 10)


@pytest.mark.parametrize("texts, asked", [([], ["cat"]), (["cat"], []), ([None, ""], ["cat"]), (["cat"], [None])])
def test_search_without_words(spark, texts, asked):
    items = spark.createDataFrame(list(enumerate(asked)), "item_id long, text string")
    assert lexical_search.search(rows(spark, texts), items).count() == 0


@pytest.mark.parametrize("largest", [0, 1, 150, 2**20, 2**29, 2**40])
def test_packed_products_are_exact(largest):
    rng = np.random.default_rng(largest)
    a, b = (rng.integers(-largest, largest + 1, (n, 9)) for n in (5, 14))
    exact = np.clip(a.astype(object) @ b.T.astype(object), -(2**63), 2**63 - 1)
    assert (hard_negatives.packed_products(a, b) == exact).all()


def plain_negatives(embeddings):
    """All rows of every anchor in order, read from the top."""
    usable = []
    for name, vector, label in embeddings:
        if None not in (name, vector, label) and all(x is not None and math.isfinite(x) for x in vector):
            usable.append((name, (label + 1) % 10 if name % 7 == 0 else label, [math.floor(256 * x) for x in vector]))
    found = []
    for anchor, label, vector in usable:
        if anchor % 50:
            continue
        scored = [(-sum(map(int.__mul__, vector, v)), n, own) for n, own, v in usable if n != anchor and len(v) == len(vector)]
        scored.sort()
        for s, positive, _ in [row for row in scored if row[2] == label][:5]:
            hard = [(n, -t) for t, n, own in scored if own != label and -50 * s <= -100 * t <= -95 * s][:3]
            found += [(anchor, positive, k, n, -s, t) for k, (n, t) in enumerate(hard, 1)]
    return sorted(found)


def test_hard_negatives_equal_reading_all_rows_in_order(spark, monkeypatch):
    rng = np.random.default_rng(8)
    points = rng.normal(0.1, 0.3, (400, 6)).astype(np.float32)
    points[120:160] = points[100]  # ties: copies of one vector under different labels
    made = [(k, p.tolist(), int(rng.integers(0, 10))) for k, p in enumerate(points)]
    odd = [(450, None, 1), (500, [0.1] * 6, None), (550, [float("nan")] * 6, 1), (600, [None] * 6, 1), (None, [0.1] * 6, 1)]
    other = [(650, [0.5, 0.5], 1), (651, [0.5, 0.4], 1), (652, [0.4, 0.4], 2), (700, [], 1), (750, [0.0] * 6, 3)]
    table = [*made, *odd, *other]
    embeddings = spark.createDataFrame(table, "vec_id long, embedding array<float>, label int")
    embeddings = embeddings.selectExpr("*", "1 AS dimensions", "2 AS row", "3 AS rank")
    want = plain_negatives(table)
    assert len(want) > 50 and sorted(map(tuple, hard_negatives.negative_report(embeddings).collect())) == want
    for name, size in (("CANDIDATES", 90), ("ANCHORS", 3), ("SCORES", 200)):
        monkeypatch.setattr(hard_negatives, name, size)
    assert sorted(map(tuple, hard_negatives.negative_report(embeddings).collect())) == want
    assert hard_negatives.negative_report(embeddings.limit(0)).count() == 0


def test_a_text_of_two_million_spaces_is_packed(spark):
    text = f"start{' ' * 2_000_000}end"
    found = packing.pack_documents(rows(spark, [text, "short"]), BYTE_BPE).where("doc_id = 0")
    from tokenizers import Tokenizer

    ids = Tokenizer.from_file(BYTE_BPE).encode(text, add_special_tokens=False).ids
    assert found.agg({"length": "sum"}).first()[0] == len(ids) + 1
