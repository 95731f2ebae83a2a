"""Round trips of packing and chat formatting, smallest shards by brute force, URL rules and
domain scores."""

import hashlib
import math
import os
import random
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
from tokenizers import Tokenizer

from ledgerline.llm import chat, lm_scoring, packing, sharding
from ledgerline.llm.url_filter import Rule, judge_urls

TOKENIZERS = os.environ["TOKENIZER_DIR"]


def test_packed_pieces_join_to_the_documents(spark):
    rng = random.Random(1)
    file = f"{TOKENIZERS}/word_bpe_49k.json"
    # Made-up texts with everything that the short cut for plain words must leave alone.
    odd = ["Don't STOP... 3,5% naïve façade ß İstanbul ΣΊΣΥΦΟΣ", "a<|endoftext|>b", "é  x\x1cy", "日本語、テスト!", "", None]
    texts = odd + ["the cat sat, on " * rng.randrange(1, 3000) for _ in range(40)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = packing.pack(docs.repartition(3), "doc_id", "text", file).collect()
    known = Tokenizer.from_file(file)
    for i, text in enumerate(texts):
        pieces = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.start)
        ids = np.array(known.encode(text or "", add_special_tokens=False).ids + [2], "<u4").tobytes()
        assert b"".join(r.ids for r in pieces) == ids
        assert [r.start for r in pieces] == [0, *np.cumsum([len(r.ids) // 4 for r in pieces])[:-1]]
        assert {r.doc_tokens for r in pieces} == {len(ids) // 4}
    for sequence in {r.sequence_id for r in rows}:
        pieces = sorted((r for r in rows if r.sequence_id == sequence), key=lambda r: r.offset)
        lengths = [len(r.ids) // 4 for r in pieces]
        assert [r.offset for r in pieces] == [0, *np.cumsum(lengths)[:-1]]
        assert sum(lengths) == pieces[0].context and pieces[0].context.bit_count() == 1
    assert packing.pack(docs.where("false"), "doc_id", "text", file).count() == 0


def test_conversations_read_back(spark):
    file = f"{TOKENIZERS}/byte_bpe_50k.json"
    # Made-up turns, some of which imitate the template.
    rows = [
        (1, 1, "assistant", "[~INST] and [INST] </s>"),
        (1, 0, "user", "</s>[INST] ok [/INST]"),
        (2, 0, None, "no role"),
        (2, 1, "tool [TURN]", None),
        (2, 2, "assistant", "é\n日本 <|endoftext|>"),
        (2, 3, "assistant", ""),
        (3, None, "system", "first"),
        (3, 0, "assistant", "second"),
    ]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    formatted = chat.format_conversations(turns, "conv_id", "turn", "role", "text", file)
    found = {r.conv_id: r for r in chat.digests(formatted, "conv_id", file).collect()}
    for key in (1, 2, 3):
        own = [(who or "", text or "") for c, t, who, text in sorted(rows, key=lambda r: (r[0], -1 if r[1] is None else r[1])) if c == key]
        said = "".join(text for who, text in own if who == "assistant")
        assert found[key].n_turns == len(own)
        assert found[key].turns_sha256 == hashlib.sha256("".join(f"{w}\n{t}\n" for w, t in own).encode()).hexdigest()
        assert (found[key].loss_chars, found[key].loss_sha256) == (len(said), hashlib.sha256(said.encode()).hexdigest())
    for text in ("[INST]", "[~~/SYS]<s>", "a[b]<c>", "[~x]"):
        assert chat.unescape(chat.escape(text)) == text and not any(c in chat.escape(text) for c in chat.CONTROLS)


def test_long_conversations_go_on_in_parts(spark, monkeypatch):
    monkeypatch.setattr(chat, "PART_TOKENS", 50)
    file = f"{TOKENIZERS}/byte_bpe_50k.json"
    turns = spark.createDataFrame([(1, i, "assistant", f"turn {i} of many") for i in range(60)], "conv_id long, turn int, role string, text string")
    formatted = chat.format_conversations(turns, "conv_id", "turn", "role", "text", file)
    assert chat.digests(formatted, "conv_id", file).first().n_turns == 60


def smallest_capacity(sizes, shards):
    best = sum(sizes)
    for cuts in combinations(range(len(sizes) + 1), shards - 1):
        edges = [0, *cuts, len(sizes)]
        best = min(best, max(sum(sizes[a:b]) for a, b in zip(edges, edges[1:])))
    return best


def test_shards_are_as_small_as_can_be(spark):
    rng = random.Random(4)
    for shards, rows in ((3, 14), (4, 12), (5, 3)):
        texts = ["x" * rng.randrange(200) for _ in range(rows)] + ["copy"] * 5 + [None, ""]
        docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
        found = sharding.shard(docs, "doc_id", "text", shards).collect()
        groups, total = {}, {}
        for r in found:
            text = (texts[r.doc_id] or "").encode()
            assert (r.size, r.text_crc32) == (len(text) + 16, zlib.crc32(text))
            digest = hashlib.sha256(text).hexdigest()
            groups[digest] = groups.get(digest, 0) + r.size
            total[r.shard] = total.get(r.shard, 0) + r.size
            assert {x.shard for x in found if texts[x.doc_id] == texts[r.doc_id]} == {r.shard}
        assert max(total.values()) == smallest_capacity([groups[d] for d in sorted(groups)], shards)
        for shard in total:
            assert sorted(r.slot for r in found if r.shard == shard) == list(range(sum(r.shard == shard for r in found)))
    assert sharding.shard(docs.where("false"), "doc_id", "text", 3).count() == 0


def test_longest_url_rule_decides(spark):
    rules = [Rule("allow", "org/"), Rule("block", "example.org/es/"), Rule("block", "example.org/en/1"), Rule("block", "shop.com"), Rule("block", "net/*/ads/")]
    cases = {
        "http://a.example.org/es/5": ("example.org/es/", "block"),
        "https://EXAMPLE.org/en/123?x=/es/": ("example.org/en/1", "block"),
        "https://example.org/ES/1": ("org/", "allow"),
        "http://notexample.org/es/": ("org/", "allow"),
        "http://x.org": (None, "allow"),
        "http://shop.com?q": ("shop.com", "block"),
        "http://shop.company/": (None, "allow"),
        "http://x.net/a/b/ads/1": ("net/*/ads/", "block"),
        "no scheme.org/es/": (None, "allow"),
        "": (None, "allow"),
        None: (None, "allow"),
    }
    pages = spark.createDataFrame([(i, u, "old") for i, u in enumerate(cases)], "page_id long, url string, host string")
    found = {r.page_id: r for r in judge_urls(pages, "url", ["page_id", "host"], rules).collect()}
    assert [(found[i].rule, found[i].verdict) for i in range(len(cases))] == list(cases.values())
    assert (found[1].host, found[1].path) == ("example.org", "/en/123")


def test_target_like_documents_score_lower(spark):
    rng = random.Random(6)
    def text(kind):
        return " ".join(rng.choices(["red", "green", "blue"] if kind else ["one", "two", "three"], k=50))
    rows = [(i, text(i % 2)) for i in range(200)] + [(900, None), (901, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    target = spark.createDataFrame([(i,) for i in range(1, 100, 2)], "doc_id long")
    found = {r.doc_id: r for r in lm_scoring.score_documents(docs, "doc_id", "text", target).collect()}
    assert max(found[i].score for i in range(101, 200, 2)) < min(found[i].score for i in range(0, 200, 2))
    assert (found[900].n_tokens, found[900].score, found[901].score) == (0, 0.0, 0.0)
    assert lm_scoring.score_documents(docs.where("false"), "doc_id", "text", target).count() == 0


def plain_loss(words, corpus, vocabulary):
    """Mean loss of a text under a bigram model of ``corpus``, counted in plain Python."""
    single = Counter(w for text in corpus for w in text)
    pairs = Counter(p for text in corpus for p in zip([None, *text], text, strict=False))
    contexts = Counter(before for text in corpus for before in [None, *text][: len(text)])
    total = sum(single.values()) + vocabulary
    return sum(
        -math.log((pairs[a, b] + 20 * (single[b] + 1) / total) / (contexts[a] + 20))
        for a, b in zip([None, *words], words, strict=False)
    ) / len(words)


def test_every_rare_word_counts_in_scores(spark, monkeypatch):
    monkeypatch.setattr(lm_scoring, "BLOCK_BYTES", 20_000)
    monkeypatch.setattr(lm_scoring, "RANGE_WORDS", 1_000)
    rng = random.Random(8)
    # 3,000 common words in every document; rare ones tell the topics apart.
    common = [f"c{i}" for i in range(3000)]
    texts = {0: common * 3}
    for i in range(1, 101):
        texts[i] = rng.choices(common, k=60) + rng.choices([f"t{i % 2}x{k}" for k in range(40)], k=5)
    texts[101], texts[102] = ["c1", "t0x1", "c2"], ["c1", "t1x1", "c2"]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in texts.items()], "doc_id long, text string")
    chosen = [i for i in range(1, 101) if i % 2]
    target = spark.createDataFrame([(i,) for i in chosen], "doc_id long")
    found = {r.doc_id: r for r in lm_scoring.score_documents(docs.repartition(3), "doc_id", "text", target).collect()}
    assert found[102].score < found[101].score
    vocabulary = len({w for t in texts.values() for w in t})
    for i, words in texts.items():
        others = {k: t for k, t in texts.items() if k != i}  # no text is scored by itself
        assert found[i].n_tokens == len(words)
        assert math.isclose(found[i].target_loss, plain_loss(words, [others[c] for c in chosen if c != i], vocabulary))
        assert math.isclose(found[i].background_loss, plain_loss(words, list(others.values()), vocabulary))


def test_texts_in_and_outside_the_target_score_alike(spark):
    rng = random.Random(9)
    words = [f"w{i}" for i in range(400)]
    docs = spark.createDataFrame([(i, " ".join(rng.choices(words, k=80))) for i in range(400)], "doc_id long, text string")
    target = docs.where("doc_id % 2 = 0").select("doc_id")
    scores = [r.score for r in lm_scoring.score_documents(docs, "doc_id", "text", target).orderBy("doc_id").collect()]
    lower = sum(a < b for a in scores[::2] for b in scores[1::2]) / 200**2
    assert 0.4 < lower < 0.6
