"""SimHash groups against all pairs, and benchmark passages whole, rearranged and absent."""

import random

import numpy as np
import xxhash

from ledgerline.llm import decontamination, simhash

SCHEMA = "doc_id long, text string, fingerprint string"


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(prints):
    """Smallest key reachable over links of at most four bits."""
    label = dict.fromkeys(prints)
    for start in sorted(prints):
        if label[start] is None:
            label[start], todo = start, [start]
            while todo:
                a = todo.pop()
                near = [b for b in prints if label[b] is None and (prints[a] ^ prints[b]).bit_count() <= 4]
                label.update(dict.fromkeys(near, start))
                todo += near
    return label


def test_groups_equal_all_pairs(spark):
    rng = random.Random(1)
    base = [" ".join(rng.choices("ab cd ef gh ij kl Mn é".split(), k=80)) for _ in range(12)]
    texts = [None, "", " \n", "one", "one two three", "ONE two three"]
    for text in base:
        for _ in range(12):
            words = text.split()
            words[rng.randrange(80)] = "changed"
            texts += [" ".join(words), text]
    # Keys from high to low, so that the smallest key is not the first row.
    rows = [(5000 - i, t, "old") for i, t in enumerate(texts)]
    found = simhash.near_duplicates(spark.createDataFrame(rows, SCHEMA), "doc_id", "text").collect()
    expected = {key: plain_fingerprint(t) for key, t, _ in rows}
    assert {r.doc_id: r.fingerprint % (1 << 64) for r in found} == expected
    assert {r.doc_id: r.component_id for r in found} == plain_components(expected)


def test_one_of_each_group_stays(spark):
    rows = [(3, "a b c d e", "x"), (1, "a b c d e", "y"), (2, "quite another text here", None), (4, None, None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    kept = simhash.drop_near_duplicates(docs, "doc_id", "text")
    assert sorted(r.doc_id for r in kept.collect()) == [1, 2, 4] and kept.columns == docs.columns
    assert simhash.drop_near_duplicates(docs.where("false"), "doc_id", "text").count() == 0


def test_texts_that_share_a_key_are_told_apart(spark):
    a, b = "first text of a few words", "and another one with other words"
    rows = [(5, a), (5, b), (3, b), (7, a), (7, a), (9, "a third text that comes twice"), (9, "a third text that comes twice")]
    kept = simhash.drop_near_duplicates(spark.createDataFrame(rows, "id long, text string"), "id", "text")
    assert sorted(tuple(r) for r in kept.collect()) == [(3, b), (5, a), rows[-1]]


def test_large_groups_are_compared_in_parts(spark, monkeypatch):
    """Fingerprints one bit apart form a long chain, whatever the size of a part."""
    monkeypatch.setattr(simhash, "GROUP_ROWS", 20)
    prints, value = {}, 0
    for i in range(64):
        prints[i] = value
        value |= 1 << i
    rows = [(k, int(np.uint64(v).view(np.int64))) for k, v in prints.items()]
    found = simhash.components(spark.createDataFrame(rows, "doc_id long, fingerprint long"), "doc_id")
    assert {r.component for r in found.collect()} == {0}


def test_passages_whole_and_rearranged(spark):
    rng = random.Random(2)
    word = lambda: "".join(rng.choices("abcdefgh", k=6))
    filler = lambda n: " ".join(word() for _ in range(n))
    item = [word() for _ in range(40)]
    parts = [item[i : i + 10] for i in range(0, 40, 10)]
    rearranged = " ".join(" ".join(p) for p in (parts[2], [filler(5)], parts[0], parts[3], parts[1]))
    texts = {
        1: f"{filler(300)} {' '.join(item).upper()}. {filler(50)}",
        2: f"{filler(20)}\n{rearranged}",
        3: filler(400),
        4: " ".join(item[:12]),
        5: None,
        6: "",
        7: " ".join(item * 3),
    }
    docs = spark.createDataFrame([(k, t, "x") for k, t in texts.items()], "doc_id long, text string, coverage string")
    benchmark = spark.createDataFrame([(7, " ".join(item)), (8, " ".join(item)), (9, None), (10, "too short")], "item_id int, text string")
    found = decontamination.find_passages(docs, "doc_id", "text", benchmark, "item_id", "text").collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(k, i) for k in (1, 2, 7) for i in (7, 8)]
    assert all(r.coverage == 1.0 for r in found)
    tiles = next(r.tiles for r in found if (r.doc_id, r.item_id) == (2, 7))
    assert sorted((t.item_word, t.words) for t in tiles) == [(0, 10), (10, 10), (20, 10), (30, 10)]
    clean = decontamination.drop_contaminated(docs, "text", benchmark, "item_id", "text")
    assert sorted(r.doc_id for r in clean.collect()) == [3, 4, 5, 6] and clean.columns == docs.columns
    nothing = decontamination.drop_contaminated(docs, "text", benchmark.where("false"), "item_id", "text")
    assert nothing.count() == len(texts)


def test_items_that_share_a_line_and_repeat_words(spark):
    rng = random.Random(4)
    line = "answer the question with one of these four choices"  # made up, as are all other texts
    rest = [" ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(20)) for _ in range(3000)]
    items = [(i, f"{line} {r}") for i, r in enumerate(rest)] + [(9000, "same " * 400), (9001, "日本語の文章はここにあります")]
    texts = [line, f"x {line} y {rest[7]}", "same " * 32_000, f"{rest[8][:70]} cut", "前に、日本語の文章。はここにあります。後", rest[9], rest[9]]
    docs = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    found = decontamination.find_passages(docs, "id", "text", spark.createDataFrame(items, "id long, text string"), "id", "text")
    assert found.columns[:2] == ["id", "benchmark_id"]
    assert sorted((r[0], r[1]) for r in found.collect()) == [(1, 7), (2, 9000), (4, 9001), (5, 9), (6, 9)]


def plain_tiles(a, b, least):
    """Marks the longest common run that is free on both sides, the earliest first."""
    free_a, free_b, found = [True] * len(a), [True] * len(b), []
    while True:
        best = (0, 0, 0)
        for i in range(len(a)):
            for j in range(len(b)):
                n = 0
                while i + n < len(a) and j + n < len(b) and a[i + n] == b[j + n] and free_a[i + n] and free_b[j + n]:
                    n += 1
                best = max(best, (n, -i, -j))
        n, i, j = best[0], -best[1], -best[2]
        if n < least:
            return found
        found.append((i, j, n))
        free_a[i : i + n] = free_b[j : j + n] = [False] * n


def test_tiles_equal_a_plain_tiling():
    rng = random.Random(3)
    for kinds in (1, 2, 2, 3, 5) * 20:
        a, b = (rng.choices(range(kinds), k=rng.choice([2, 20, 30])) for _ in range(2))
        seeds = [np.array([hash(tuple(x[i : i + 3])) for i in range(len(x) - 2)], np.int64) for x in (a, b)]
        assert decontamination.tiles(np.arange(len(seeds[0])), *seeds, 3) == plain_tiles(a, b, 3)


def test_every_document_that_covers_an_item_holds_a_rare_seed():
    rng = random.Random(5)
    for _ in range(300):
        counts = np.array(rng.choices([0, 1, 5, 90], k=rng.randrange(1, 40)))
        chosen = decontamination.rare_seeds(counts, 5, 0.6)
        covered = {i + k for i in np.flatnonzero(~chosen) for k in range(5)}
        assert chosen.any() and len(covered) < 0.6 * (len(counts) + 4)
