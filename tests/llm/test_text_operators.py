"""The text operators against plain versions of themselves, on small made-up rows."""

import collections
import hashlib
import os
import re

import numpy as np
import pytest

import corpus_pipeline
from ticketflow.llm import bpe, components, licenses, neighbours, packing, quality, repeats, sharding, similar
from ticketflow.llm import token_counts, toxicity

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row string, node string, words long"
VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def words(seed, count):
    """Made-up prose."""
    rng = np.random.default_rng(seed)
    return " ".join("".join(rng.choice(list("abcdefgh"), int(n))) for n in rng.integers(2, 9, count))


PASSAGE = words(99, 120)
EDITED = words(1, 200).split(" ")
TEXTS = [
    None,
    "",
    " \n\t ",
    "one two",
    "one two",
    words(1, 200),
    " ".join([*EDITED[:100], "changed", *EDITED[101:]]),
    words(1, 200).upper(),
    f"{words(2, 80)} {PASSAGE} {words(3, 80)}",
    f"{words(4, 90)}\n{PASSAGE}é {words(5, 70)}",
    "na " * 900,
    "Released under the MIT License. Licensed under the Apache License, Version 2.0. CC BY-NC 4.0",
    "<|endoftext|> I'll  say\n\n 'sé 日本 12 <|endof",
    words(6, 9000),
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(k if k != 4 else None, t, "en", "s", 0, "clash", "clash", 1) for k, t in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, rows[5]], SCHEMA)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def library_ids(text):
    from tokenizers import Tokenizer

    return Tokenizer.from_file(VOCABULARY).encode(text or "", add_special_tokens=False).ids


def by_id(df, *columns):
    return collections.Counter(tuple(r[c] for c in ("doc_id", *columns)) for r in df.collect())


def test_ids_and_text_equal_the_tokenizer_library(docs, nothing):
    want = collections.Counter()
    for row in docs.collect():
        ids = library_ids(row["text"])
        digest = hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        want[row["doc_id"], len(ids), digest, hashlib.sha256((row["text"] or "").encode()).hexdigest()] += 1
    coded = bpe.encoded_documents(docs, VOCABULARY)
    assert by_id(coded, "n_tokens", "ids_sha256", "decoded_sha256") == want
    assert bpe.encoded_documents(nothing, VOCABULARY).count() == 0


def test_token_counts_and_budgets(docs):
    found = token_counts.counted_documents(docs, VOCABULARY, limit=20).collect()
    texts = dict(enumerate(TEXTS))
    for row in found:
        if row["doc_id"] is None:
            continue
        ids = library_ids(texts[row["doc_id"]])
        whole = b"".join(bpe.codec(VOCABULARY).token_bytes[i] for i in ids[:20])
        assert row["n_tokens"] == len(ids) and row["over_limit"] == (len(ids) > 20)
        assert row["fitting_bytes"] == len(whole.decode("utf-8", "ignore").encode())


def test_every_prefix_of_a_word_has_its_count():
    counter = token_counts.counter(VOCABULARY)
    for word in (" understandable", "aaaaaaaaaaaaaaaa", " ererting"):
        assert counter.prefix_counts(word) == [len(library_ids(word[:n])) for n in range(len(word) + 1)]


def test_packing_fills_sequences_without_gaps(docs, nothing):
    rows = packing.pack_documents(docs, VOCABULARY, capacity=256).toPandas()
    assert rows["length"].sum() == sum(len(library_ids(r["text"])) + 1 for r in docs.collect())
    ends = {}
    for row in rows.sort_values(["sequence_id", "offset"]).itertuples():
        assert row.offset == ends.get(row.sequence_id, 0)
        ends[row.sequence_id] = row.offset + row.length
    assert max(ends.values()) <= 256
    assert len(ends) <= rows["length"].sum() / 256 * 1.1 + 1
    assert packing.pack_documents(nothing, VOCABULARY).count() == 0


def test_plan_holds_every_length():
    histogram = np.random.default_rng(3).integers(0, 400, 257)
    histogram[0] = 0
    held = np.zeros(257, int)
    groups = packing.plan_sequences(histogram, 256)
    for many, own in groups:
        assert sum(n * c for n, c in own) <= 256
        for n, c in own:
            held[n] += many * c
    assert (held == histogram).all()
    # Lengths over half of the capacity cannot share a sequence.
    bound = max((histogram * np.arange(257)).sum() / 256, histogram[129:].sum())
    assert sum(many for many, _ in groups) <= bound * 1.01 + 1


def test_shards_are_even_and_numbered(docs, nothing):
    rows = sharding.shard_documents(docs, shards=3).toPandas()
    assert len(rows) == docs.count()
    for _, slots in rows.groupby("shard")["slot"]:
        assert sorted(slots) == list(range(len(slots)))
    assert sharding.shard_documents(nothing).count() == 0


def test_a_new_shard_moves_few_slots():
    load = np.random.default_rng(1).integers(1, 100, 2400)
    old = sharding.rebalanced(np.arange(2400) % 24, load, 24)
    new = sharding.rebalanced(old, load, 25)
    sums = np.bincount(new, load, 25)
    assert sums.max() - sums.min() <= 100
    assert (new != old).mean() < 0.08


def test_quality_measures(docs, nothing):
    want = collections.Counter()
    for row in docs.collect():
        found = re.findall("[^\x20\x09-\x0d]+", row["text"] or "")
        windows = [tuple(found[k : k + 3]) for k in range(len(found) - 2)]
        often = collections.Counter(windows)
        repeated = {k + n for k, w in enumerate(windows) if often[w] > 1 for n in range(3)}
        want[row["doc_id"], len(found), sum(map(len, found)), len(repeated)] += 1
    assert by_id(quality.quality_report(docs), "n_words", "word_chars", "n_repeat_words") == want
    kept = quality.keep_good_documents(docs)
    assert kept.columns == docs.columns and {5, 8, 9} <= {r["doc_id"] for r in kept.collect()}
    assert quality.quality_report(nothing).count() == 0


def test_licenses(docs, nothing):
    found = {r["doc_id"]: r for r in licenses.scan_licenses(docs).collect()}
    assert found[11]["base_labels"] == "apache-2,cc-by-nc,mit" == found[11]["labels"]
    assert (found[11]["n_base"], found[11]["first_word"], found[11]["last_word"]) == (3, 1, 13)
    assert found[0]["labels"] == "" and found[0]["first_word"] is None and found[0]["score"] == 0
    assert licenses.scan_licenses(nothing).count() == 0


def test_a_longer_license_name_hides_the_one_inside(spark):
    text = "This program is licensed under the GNU Lesser General Public License version 3"
    row = licenses.scan_licenses(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert row["labels"] == "lgpl-3" and row["n_base"] == 0


def test_licenses_by_identifier_and_by_their_own_sentences(spark):
    bsd = """Redistribution and use in source and binary forms, with or without modification, are permitted provided
    that the following conditions are met: 1. Redistributions of source code must retain the above copyright notice.
    2. Redistributions in binary form must reproduce the above copyright notice in the documentation and/or other
    materials provided with the distribution. """
    clause = """3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or
    promote products derived from this software without permission. """
    wanted = {
        "// SPDX-License-Identifier: MIT": "mit",
        "# SPDX-License-Identifier: ISC\nimport os": "isc",
        "SPDX-License-Identifier: MPL-2.0": "mpl-2",
        "SPDX-License-Identifier: LGPL-3.0-or-later": "lgpl-3",
        "SPDX-License-Identifier: AGPL-3.0-only": "agpl-3",
        "SPDX-License-Identifier: Apache-2.0": "apache-2",
        "/* SPDX-License-Identifier: ((GPL-2.0 WITH Linux-syscall-note) OR MIT) */": "gpl-2,mit",
        "SPDX-License-Identifier: ISC\nCopyright Harvard and MIT": "isc",
        "Distributed under the Expat License.": "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy": "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of the Font Software": "ofl-1.1",
        "Redistribution and use in source and binary forms": "bsd",
        f"{bsd}THIS SOFTWARE IS PROVIDED AS IS": "bsd-2-clause",
        f"{bsd}{clause}THIS SOFTWARE IS PROVIDED AS IS": "bsd-3-clause",
        "Permission to use, copy, modify, and/or distribute this software for any\n * purpose with or without fee is hereby granted, provided": "isc",
        "Travel mit Expat friends; permission was granted": "",
    }
    found = licenses.scan_licenses(spark.createDataFrame(list(enumerate(wanted)), "doc_id long, text string")).collect()
    assert {text: r["labels"] for r in found for text in [list(wanted)[r["doc_id"]]]} == wanted
    assert all(r["n_base"] == 0 for r in found)


def test_near_duplicates(docs, nothing):
    groups = {r["doc_id"]: r["component_id"] for r in similar.duplicate_report(docs).collect() if r["doc_id"] is not None}
    assert groups[6] == groups[7] == groups[5] == 5
    assert all(groups[k] == k for k in (0, 1, 2, 3, 8, 9, 10, 11, 12, 13))
    kept = similar.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} >= {0, 1, 2, 5, 8, 9} and kept.where("doc_id in (6, 7)").count() == 0
    assert similar.duplicate_report(nothing).count() == 0


def test_tree_connects_what_comparing_all_pairs_connects():
    rng = np.random.default_rng(2)
    bases = [rng.integers(0, 2**63, 60, dtype=np.uint64) for _ in range(6)]
    sets = [np.unique(np.r_[rng.choice(b, 54, replace=False), rng.integers(0, 2**63, int(n), dtype=np.uint64)]) for b in bases for n in rng.integers(0, 9, 30)]
    forest, plain = similar.Forest(list(range(len(sets)))), similar.Forest(list(range(len(sets))))
    similar.link_by_tree(sets, forest)
    for i in range(len(sets)):
        for j in range(i):
            if similar.alike(sets[i], sets[j]):
                a, b = plain.root(i), plain.root(j)
                plain.parent[max(a, b)] = min(a, b)
    assert len({*zip(forest.roots().tolist(), plain.roots().tolist())}) == len(set(plain.roots())) == len(set(forest.roots()))


def test_components_of_a_chain_and_a_star(spark):
    links = [(k, k + 1) for k in range(20)] + [(100, k) for k in range(101, 120)]
    found = {r["node"]: r["root"] for r in components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert all(found[k] == 0 for k in range(1, 21)) and all(found[k] == 100 for k in range(101, 120))


def test_repeated_passages(docs, nothing):
    length, texts = repeats.LENGTH, [(r["doc_id"], (r["text"] or "").encode()) for r in docs.collect()]
    often = collections.Counter(t[k : k + length] for _, t in texts for k in range(len(t) - length + 1))
    want = collections.Counter()
    for name, text in texts:
        gone = np.zeros(len(text), bool)
        for k in range(len(text) - length + 1):
            if often[text[k : k + length]] > 1:
                gone[k : k + length] = True
        left = np.frombuffer(text, np.uint8)[~gone].tobytes()
        want[name, len(text), int(gone.sum()), hashlib.sha256(left).hexdigest()] += 1
    assert by_id(repeats.repeat_report(docs), "n_bytes", "n_removed", "kept_sha256") == want
    cut = repeats.cut_repeats(docs)
    assert cut.columns == docs.columns and PASSAGE[5:-5] not in cut.where("doc_id = 8").first()["text"]
    assert repeats.repeat_report(nothing).count() == 0


@pytest.mark.parametrize("largest", [450, 3000])
def test_groups_too_large_for_one_task_are_split(spark, docs, monkeypatch, largest):
    # Beside the usual rows, one passage just below the length in many surroundings.
    common = words(97, 100)[: repeats.LENGTH - 10]
    rows = [(100 + k, f"{words(200 + k // 2, 30)} {common}{'abcd'[k % 4] * 12} {words(300 + k, 30)}") for k in range(16)]
    more = docs.select("doc_id", "text").union(spark.createDataFrame(rows, "doc_id long, text string"))
    usual = by_id(repeats.repeat_report(more), "n_removed", "n_spans", "kept_sha256")
    assert sum(n > 0 for k, n, *_ in usual if k and k >= 100) == 16
    monkeypatch.setattr(repeats, "LARGEST_GROUP", largest)
    assert by_id(repeats.repeat_report(more), "n_removed", "n_spans", "kept_sha256") == usual


def test_pipeline_cuts_a_shared_passage_of_51_words(spark):
    passage = words(98, 51)
    texts = [f"{words(k, 60)} {passage} {words(k + 1, 60)}" for k in (10, 20)]
    assert repeats.OVER_50_WORDS < len(passage) < repeats.LENGTH
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert all(r["n_removed"] == 0 for r in repeats.repeat_report(docs).collect())
    for row in corpus_pipeline.cut_repeats(spark, docs, "").collect():
        before, after = texts[row["doc_id"]].split(f" {passage} ")
        assert row["text"].startswith(before[:-1]) and row["text"].endswith(after[1:])
        assert len(row["text"]) <= len(before) + len(after)


def test_toxicity_is_learnt_and_folded(spark):
    # Made-up insult "vorbly" marks the toxic rows.
    rows = [(k, f"{words(k, 30)} {'vorbly ' * (3 if k % 4 == 0 else 0)}{words(k + 500, 30)}") for k in range(120)]
    labels = spark.createDataFrame([(k, int(k % 4 == 0)) for k, _ in rows], "doc_id long, toxic int")
    asked = [*rows, (900, words(7, 30) + " V0RBLY vоrbly! vorbly"), (901, words(8, 60)), (902, ""), (903, None)]
    found = toxicity.toxicity_report(spark.createDataFrame(asked, "doc_id long, text string"), labels).collect()
    score = {r["doc_id"]: r["score"] for r in found}
    assert score[900] > 0.7 > score[901] and max(score[902], score[903]) < 0.5
    assert all((score[k] > 0.7) == (k % 4 == 0) for k in range(120))
    none = toxicity.toxicity_report(spark.createDataFrame(asked, "doc_id long, text string"), labels.limit(0))
    assert none.agg({"score": "max"}).first()[0] < 0.01


def test_neighbours_match_brute_force(spark):
    rng = np.random.default_rng(4)
    points = rng.normal(size=(700, 16)).astype(np.float32)
    points[50:80] = points[0]  # copies of one vector
    rows = [(k, p.tolist()) for k, p in enumerate(points)]
    odd = [(1000, None), (1100, [0.0] * 16), (1200, [float("nan")] * 16), (None, points[3].tolist())]
    found = neighbours.neighbour_report(spark.createDataFrame([*rows, *odd], "vec_id long, embedding array<float>")).collect()
    hits = 0
    for query in range(0, 700, 100):
        gap = np.sqrt(((points.astype(float) - points[query].astype(float)) ** 2).sum(1))
        best = [k for k in np.lexsort((np.arange(700), gap)) if k != query][:10]
        own = [r["vec_id"] for r in sorted(found, key=lambda r: r["rank"]) if r["query_id"] == query]
        assert len(own) == 10
        hits += len({*own} & {*best})
        if query == 0:
            assert own == list(range(50, 60))
    assert hits >= 63 and {r["query_id"] for r in found} == set(range(0, 700, 100))


def test_blocks_of_queries_are_not_broadcast(spark):
    points = np.random.default_rng(5).normal(size=(300, 8)).tolist()
    rows = spark.createDataFrame(list(enumerate(points)), "vec_id long, vector array<float>")
    plan = neighbours.nearest(rows, rows)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
