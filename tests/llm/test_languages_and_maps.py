"""Texts of other languages in the quality stage, exceptions to toxic words, and kept shard maps.

All texts are made up for the tests.
"""

import numpy as np

import corpus_pipeline
from ticketflow.llm import quality, sharding, toxicity

HINDI = "यह शहर नदी के किनारे बसा है और यहाँ के लोग हर सुबह बाज़ार में मिलते हैं"
CHINESE = "这座城市位于河边人们每天早上在市场见面谈论天气和新闻然后回家做饭"


def test_good_hindi_and_chinese_texts_stay(spark):
    rng = np.random.default_rng(2)
    hindi = " ".join(rng.permutation(HINDI.split()).tolist()[k] for _ in range(6) for k in range(16))
    chinese = "，".join("".join(rng.permutation(list(CHINESE))) for _ in range(25))
    rows = [(1, hindi), (2, chinese), (3, CHINESE), (4, "too short"), (5, None), (6, "a" * 3000)]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r["doc_id"] for r in quality.keep_good_documents(documents).collect()} == {1, 2}
    verdicts = {r["doc_id"]: r["kept"] for r in quality.quality_report(documents).collect()}
    assert verdicts == {1: True, 2: False, 3: False, 4: False, 5: False, 6: False}


def test_only_shared_passages_of_over_50_words_are_cut(spark):
    short = "Администрация муниципального образования информирует " * 5  # 20 long words, 500 bytes
    long = " ".join(f"слово{k}" for k in range(51))
    rows = [(k, f"{k} начало {short} {k} середина {long} {k} конец") for k in (1, 2)]
    found = corpus_pipeline.cut_repeats(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()
    assert len(found) == 2 and all(short in r["text"] and "слово25" not in r["text"] for r in found)


def test_exceptions_and_numbers_have_no_weight():
    automaton = toxicity.Lexicon({"idiot": 3.0, "ass": 2.0}).automaton()
    for harmless in ("He is not an idiot.", "Room 455 is free", ""):
        assert toxicity.features(harmless, automaton) == (0, 0)
    for toxic in ("an idiot", "1d10t", "a55 in room 455", "not an idiot but an idiot"):
        assert toxicity.features(toxic, automaton)[0] > 0


def test_a_kept_map_moves_few_slots_for_new_documents(spark, scratch):
    rng = np.random.default_rng(6)
    rows = [(k, "x" * int(n)) for k, n in enumerate(rng.integers(10, 400, 3000))]
    first, both = (spark.createDataFrame(rows[:n], "doc_id long, text string") for n in (2500, 3000))
    sharding.write_map(spark, f"{scratch}/map", 1, np.arange(512) % 5)
    before = {r["doc_id"]: r["shard"] for r in sharding.shard_documents(first, 5, map_path=f"{scratch}/map").collect()}
    found = sharding.shard_documents(both, 5, map_path=f"{scratch}/map").collect()
    assert sharding.latest_map(spark, f"{scratch}/map")[0] == 3
    sizes = np.bincount([r["shard"] for r in found], [r["size"] for r in found])
    assert sizes.max() - sizes.min() <= 0.01 * sizes.mean()
    assert np.mean([before[r["doc_id"]] != r["shard"] for r in found if r["doc_id"] in before]) < 0.1
