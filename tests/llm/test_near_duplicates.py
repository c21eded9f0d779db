"""Near-duplicate groups of whole tables against comparing all pairs."""

import numpy as np

from ticketflow.llm import similar


def groups(documents):
    """The smallest id that each text is connected to, found by comparing every two texts."""
    sets = {}
    for name, text in documents:
        words = text.lower().split()
        sets[name] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))}
    root = {name: name for name in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and root[a] != root[b]:
                low, high = sorted((root[a], root[b]))
                root = {name: low if r == high else r for name, r in root.items()}
    return root


def edited(rng, words, edits):
    words = list(words)
    for at in rng.integers(0, len(words), edits):
        words[at] = f"x{rng.integers(0, 10**9)}"
    return " ".join(words)


def copies(seed, texts, families, length=150):
    rng = np.random.default_rng(seed)
    bases = [[f"w{n}" for n in rng.integers(0, 5000, length)] for _ in range(families)]
    return [(k, edited(rng, bases[k % families], int(rng.integers(0, 5)))) for k in range(texts)]


def test_groups_equal_comparing_all_pairs(spark, monkeypatch):
    documents = copies(1, 240, 9)
    found = similar.duplicate_report(spark.createDataFrame(documents, "doc_id long, text string"))
    want = groups(documents)
    assert {r["doc_id"]: r["component_id"] for r in found.collect()} == want
    # Families far too large for one task give the same groups.
    monkeypatch.setattr(similar, "BLOCK", 7)
    found = similar.duplicate_report(spark.createDataFrame(documents, "doc_id long, text string"))
    assert {r["doc_id"]: r["component_id"] for r in found.collect()} == want


def test_one_text_of_each_part_joins_a_large_cluster(spark, monkeypatch):
    """No key is left open then, whose texts would all be compared again."""
    monkeypatch.setattr(similar, "BLOCK", 25)
    find, seen = similar._open_keys, []

    def counted(members, roots):
        keys = find(members, roots)
        seen.append(keys.count())
        return keys

    monkeypatch.setattr(similar, "_open_keys", counted)
    documents = spark.createDataFrame(copies(4, 400, 1, 400), "doc_id long, text string")
    assert similar.duplicate_report(documents).select("component_id").distinct().count() == 1
    assert seen[0] > 100 and seen[1] == 0
