"""Finding benchmark passages in documents by greedy string tiling.

Documents and benchmark items are compared as words in lower case without punctuation; letters of
scripts written without spaces are words of their own. A seed is a window of a few words. The
longest run of words that a document shares with an item, overlapping no earlier one, is marked,
again and again, until none of the minimum length is left. The marked share of the item's words is
its coverage. As matches may come in any order, a passage whose sentences were rearranged is still
covered.

Neither side passes through the driver. A bit filter of the benchmark's seeds, of bounded size,
goes to the documents, which leave only the seeds that may be shared. Of each item just the seeds
that few documents hold are looked up: so many that a document without any of them can't cover
enough of the item. A line shared by very many items or documents so leads to no pairs by itself.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructType

from ledgerline.llm.grams import _P, NOT_LETTERS_OR_DIGITS, Spans, Texts, map_texts, powers, spans
from ledgerline.operators.staging import stage

MIN_MATCH = 5
MIN_COVERAGE = 0.6
#: Most bits of the filter, as a power of two: 8 MB.
FILTER_BITS = 26
#: Letters that are words of their own, and signs beyond ASCII that end a word.
SINGLE = r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}]"
SIGNS = r"[^\x00-\x7F\p{L}\p{M}\p{N}]"
SEEDS = StructType().add("seeds", ArrayType(LongType())).add("places", ArrayType(IntegerType())).add("words", "long").add("_any", "boolean")
TILES = "array<struct<doc_word:int,item_word:int,words:int>>"


def words_of(column: pa.Array) -> Spans:
    lower = pc.utf8_lower(column.cast(pa.large_string()))
    lower = pc.replace_substring_regex(lower, SIGNS, " ")
    if pc.any(pc.match_substring_regex(lower, SINGLE)).as_py():
        lower = pc.replace_substring_regex(lower, f"({SINGLE})", r" \1 ")
    return spans(Texts.of(lower), NOT_LETTERS_OR_DIGITS)


def windows(at: np.ndarray, seeds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(where it begins, hash) of each run of ``size`` seeds at neighbouring places."""
    count = max(len(seeds) - size + 1, 0)
    sums = np.zeros(len(seeds) + 1, np.uint64)
    np.cumsum(seeds.view(np.uint64) * powers(_P, len(seeds)), out=sums[1:])
    hashes = (sums[size : size + count] - sums[:count]) * powers(pow(_P, -1, 1 << 64), count)
    whole = at[size - 1 : size - 1 + count] - at[:count] == size - 1
    return at[:count][whole], hashes[whole]


def tiles(places: np.ndarray, seeds: np.ndarray, wanted: np.ndarray, least: int) -> list[tuple[int, int, int]]:
    """Greedy tiling: (start in the document, start in the item, words), longest first.

    ``seeds`` of ``least`` words begin at the document's ``places``, ``wanted`` at each word of the
    item. Of matches of equal length the earliest goes first. The greatest length left is found by
    comparing the hashes of all windows of a length, halving the range of lengths each time.
    """
    held = np.isin(seeds, wanted)
    places, seeds = places[held], seeds[held]
    targets = np.flatnonzero(np.isin(wanted, seeds))
    wanted = wanted[targets]
    found, most = [], len(wanted)
    while most := min(most, len(seeds), len(wanted)):
        least_runs, size = 0, most
        while least_runs < most:
            (starts, ours), (ends, theirs) = windows(places, seeds, size), windows(targets, wanted, size)
            shared = np.isin(ours, theirs)
            if shared.any():
                least_runs, first = size, int(shared.argmax())
                best = int(starts[first]), int(ends[(theirs == ours[first]).argmax()])
            else:
                most = size - 1
            size = (least_runs + most + 1) // 2
        if not least_runs:
            break
        words = least_runs + least - 1
        found.append((*best, words))
        # Seeds that reach into what is marked are used up.
        left = [(x <= start - least) | (x >= start + words) for x, start in zip((places, targets), best, strict=True)]
        places, seeds, targets, wanted = places[left[0]], seeds[left[0]], targets[left[1]], wanted[left[1]]
    return found


def rare_seeds(counts: np.ndarray, least: int, coverage: float) -> np.ndarray:
    """True for seeds of an item of which a document must hold one to reach ``coverage``.

    The seeds with the greatest ``counts`` are left out as long as all of them together cover less.
    """
    rank = np.empty(len(counts), np.int64)
    rank[np.argsort(-counts, kind="stable")] = np.arange(len(counts))
    reached = np.full(len(counts) + least - 1, len(counts))  # of the seeds over each word, the first
    for k in range(least):
        reached[k : k + len(counts)] = np.minimum(reached[k : k + len(counts)], rank)
    needed = max(int(np.ceil(coverage * len(reached) - 1e-9)), 1)
    return rank >= np.sort(reached)[min(needed, len(reached)) - 1]


def with_seeds(df: DataFrame, text: str, keep: list[str], least: int, filled: np.ndarray | None = None) -> DataFrame:
    """Rows that have seeds, with these and their places; with ``filled``, only those in the filter."""

    def work(texts: pa.Array) -> list:
        words = words_of(texts)
        first, seeds = words.ngrams(least)
        row = words.row[first]
        count = np.bincount(words.row, minlength=len(texts))
        place = first - (np.cumsum(count) - count)[row]
        if filled is not None:
            bit = (seeds >> np.uint64(64 - FILTER_BITS)).astype(np.int64)
            hit = np.flatnonzero(filled[bit >> 3] >> (bit & 7) & 1)
            row, place, seeds = row[hit], place[hit], seeds[hit]
        ends = np.searchsorted(row, np.arange(len(texts) + 1)).astype(np.int32)
        lists = [pa.ListArray.from_arrays(ends, pa.array(x)) for x in (seeds.view(np.int64), place.astype(np.int32))]
        return [*lists, count, np.diff(ends) > 0]

    return map_texts(df, text, keep, SEEDS, work, 3)


def seed_filter(items: DataFrame) -> np.ndarray:
    """Bytes whose bits say which first bits of a hash the benchmark's seeds have."""
    bit = F.shiftrightunsigned("seed", 64 - FILTER_BITS)
    bits = items.select(F.explode("seeds").alias("seed")).select(bit.alias("bit")).select(
        F.shiftright("bit", 3).cast("int").alias("byte"), F.expr("shiftleft(1, cast(bit % 8 AS int))").alias("one")
    )
    found = bits.groupBy("byte").agg(F.bit_or("one").alias("ones")).toArrow()  # at most 2**23 small rows
    filled = np.zeros(1 << (FILTER_BITS - 3), np.uint8)
    filled[found["byte"].to_numpy()] = found["ones"].to_numpy()
    return filled


def digest(text: str) -> Column:
    """Equal for equal texts."""
    return F.unhex(F.sha2(F.col(f"`{text.replace('`', '``')}`").cast("binary"), 256))


def matches(docs: DataFrame, items: DataFrame, least: int, coverage: float) -> DataFrame:
    """(_doc, _item, coverage, tiles) of the texts that cover an item's; both sides have each text once.

    ``docs`` and ``items`` come from :func:`with_seeds`, with the digests _doc and _item.
    """
    held = docs.select("_doc", F.explode(F.array_distinct("seeds")).alias("seed"))
    counts = held.groupBy("seed").agg(F.count("seed").alias("docs"))
    placed = items.select("_item", F.posexplode("seeds").alias("place", "seed")).join(counts, "seed", "left")
    whole = placed.groupBy("_item").agg(F.sort_array(F.collect_list(F.struct("place", "seed", "docs"))).alias("s"))

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for item, seeds, n in zip(*batch.columns, strict=True):
                known = n.values.fill_null(0).to_numpy()
                looked_up = rare_seeds(known, least, coverage) & (known > 0)
                seed = pc.unique(seeds.values.filter(pa.array(looked_up)))
                yield pa.RecordBatch.from_arrays([pa.array([item.as_py()] * len(seed), pa.binary()), seed], names=["_item", "seed"])

    index = whole.select("_item", "s.seed", "s.docs").mapInArrow(choose, "_item binary, seed long")
    pairs = index.join(held, "seed").select("_doc", "_item").distinct()
    sides = pairs.join(docs.select("_doc", "places", "seeds"), "_doc").join(items.select("_item", F.col("seeds").alias("wanted"), "words"), "_item")

    def tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc, item, places, seeds, wanted, words in zip(*batch.columns, strict=True):
                found = tiles(*(x.values.to_numpy() for x in (places, seeds, wanted)), least)
                covered = sum(n for *_, n in found) / words.as_py()
                if covered >= coverage:
                    parts = [dict(zip(("doc_word", "item_word", "words"), p, strict=True)) for p in found]
                    rows.append({"_doc": doc.as_py(), "_item": item.as_py(), "coverage": covered, "tiles": parts})
            yield pa.RecordBatch.from_pylist(rows, FOUND)

    return sides.select("_doc", "_item", "places", "seeds", "wanted", "words").mapInArrow(tile, f"_doc binary, _item binary, coverage double, tiles {TILES}")


_TILE = pa.struct([(name, pa.int32()) for name in ("doc_word", "item_word", "words")])
FOUND = pa.schema([("_doc", pa.binary()), ("_item", pa.binary()), ("coverage", pa.float64()), ("tiles", pa.list_(_TILE))])


def contaminated_texts(
    docs: DataFrame, text: str, keep: list[str], benchmark: DataFrame, item_text: str, least: int, coverage: float
) -> tuple[DataFrame, DataFrame]:
    """(documents that may hold an item, with their ``keep`` columns and _doc; what :func:`matches` finds)."""
    items = benchmark.select(digest(item_text).alias("_item"), F.col(f"`{item_text}`").alias("_words")).dropDuplicates(["_item"])
    items = stage(with_seeds(items, "_words", ["_item"], least), "benchmark-seeds")
    rows = docs.withColumn("_doc", digest(text))
    hits = stage(with_seeds(rows, text, [*keep, "_doc"], least, seed_filter(items)), "document-seeds")
    return hits, matches(hits.dropDuplicates(["_doc"]), items, least, coverage)


def find_passages(
    docs: DataFrame,
    key: str,
    text: str,
    benchmark: DataFrame,
    item: str,
    item_text: str,
    least: int = MIN_MATCH,
    coverage: float = MIN_COVERAGE,
) -> DataFrame:
    """(``key``, ``item``, coverage, tiles) of each document and benchmark item it holds.

    Tiles are (document's word, item's word, words). An item of fewer than ``least`` words is
    never found; a null text holds nothing. Items with equal texts are each reported, as are
    documents. If both sides call their key the same, the item's is named ``benchmark_<item>``.
    """
    hits, found = contaminated_texts(docs.select(F.col(f"`{key}`").alias("_key"), text), text, ["_key"], benchmark, item_text, least, coverage)
    names = benchmark.select(F.col(f"`{item}`").alias("_name"), digest(item_text).alias("_item"))
    named = f"benchmark_{item}" if item.lower() == key.lower() else item
    joined = found.join(hits.select("_key", "_doc"), "_doc").join(names, "_item")
    return joined.select(F.col("_key").alias(key), F.col("_name").alias(named), "coverage", "tiles")


def drop_contaminated(
    docs: DataFrame,
    text: str,
    benchmark: DataFrame,
    item: str,
    item_text: str,
    least: int = MIN_MATCH,
    coverage: float = MIN_COVERAGE,
) -> DataFrame:
    """The rows, with all their columns, that hold no benchmark item."""
    _, found = contaminated_texts(docs.select(text), text, [], benchmark, item_text, least, coverage)
    bad = stage(found.select("_doc").distinct(), "contaminated")
    # A null text has no digest and so stays.
    return docs.withColumn("_doc", digest(text)).join(bad, "_doc", "left_anti").select(*docs.columns)
