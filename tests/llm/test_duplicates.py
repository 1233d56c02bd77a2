import re

import numpy as np
import pyarrow as pa
import pytest
from corpus import WHITE, lower

from wattshift.llm import ngram_join
from wattshift.llm.components import connected_components
from wattshift.llm.ngram_join import CountTree, SizeBands, least_overlap, similar_documents
from wattshift.llm.repeated_spans import drop_repeated_spans
from wattshift.llm.words import in_slices


def shingles(text, n):
    words = re.findall(WHITE, lower(text))
    return {tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


@pytest.mark.parametrize(("n", "percent"), [(3, 90), (5, 80)])
def test_groups_equal_those_of_all_pairs(documents, rows, n, percent):
    sets = {doc_id: shingles(text, n) for doc_id, text in rows}
    group = {doc_id: doc_id for doc_id in sets}
    for _ in sets:
        for a, own in sets.items():
            for b, other in sets.items():
                if own and other and group[a] < group[b] and 100 * len(own & other) >= percent * len(own | other):
                    group[b] = group[a]
    found = similar_documents(documents, n, percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {d: (len(s), group[d]) for d, s in sets.items()}
    assert len(found) == len(rows)


def test_every_link_is_counted(documents, rows, monkeypatch):
    monkeypatch.setattr(ngram_join, "COMPARED_SETS", 4)
    sets = [(doc_id, shingles(text, 5)) for doc_id, text in rows]
    expected = {
        doc_id: sum(100 * len(own & other) >= 80 * len(own | other) for _, other in sets if own and other) - bool(own)
        for doc_id, own in sets
    }
    assert {r.doc_id: r.n_links for r in similar_documents(documents).collect()} == expected
    assert max(expected.values()) > 10


def test_similar_sets_share_a_key():
    random = np.random.default_rng(5)
    for percent in (80, 90):
        bands = SizeBands(percent)
        for size in (10, 19, 45, 200, 1500):
            members = random.integers(0, 2**63, size).astype(np.uint64)
            lost = size * (100 - percent) // 100
            assert np.intersect1d(bands.keys(np.unique(members)), bands.keys(np.unique(members[lost:]))).size


def test_linked_sets_share_as_many_keys_as_expected():
    random = np.random.default_rng(8)
    for percent in (80, 90):
        bands = SizeBands(percent)
        for size in (4, 10, 19, 45, 200, 1500):
            base = np.unique(random.integers(0, 2**63, size).astype(np.uint64))
            for lost in range(size * (100 - percent) // 100 + 1):
                common = np.intersect1d(bands.keys(base), bands.keys(base[lost:])).size
                assert not lost or common >= max(bands.least_shared(base), bands.least_shared(base[lost:]))


def test_texts_with_a_common_passage_are_not_compared(spark, monkeypatch):
    written = {}
    saved = ngram_join.saved
    monkeypatch.setattr(ngram_join, "saved", lambda table, name: written.setdefault(name, saved(table, name)))
    passage = " ".join(f"p{i}" for i in range(60))
    texts = [passage + " " + " ".join(f"w{k}-{i}" for i in range(300)) for k in range(40)]
    documents = spark.createDataFrame(list(enumerate([*texts, texts[0] + " more"])), "doc_id long, text string")
    found = {r.doc_id: r.component_id for r in similar_documents(documents, count_links=False).collect()}
    assert found == {k: k for k in range(40)} | {40: 0}
    assert written["members"].count() < 6


def test_tree_keeps_every_pair_that_may_overlap_enough():
    random = np.random.default_rng(6)
    points = random.integers(0, 4, (150, 128))
    points[75:] = points[:75] + (random.random((75, 128)) < 0.05)
    sizes = points.sum(1)
    found = {tuple(sorted(pair)) for pair in zip(*CountTree(points, sizes).pairs(90), strict=True)}
    expected = {
        (i, j)
        for i in range(150)
        for j in range(i + 1, 150)
        if np.minimum(points[i], points[j]).sum() >= least_overlap(sizes[i], sizes[j], 90)
    }
    assert found == expected and expected


def test_buckets_stay_small_for_a_key_of_many_classes(spark, monkeypatch):
    monkeypatch.setattr(ngram_join, "TILE", 10)
    dealt = []
    in_blocks = ngram_join._in_blocks
    monkeypatch.setattr(ngram_join, "_in_blocks", lambda *given: dealt.append(in_blocks(*given)) or dealt[-1])
    counts = ngram_join.signature(np.arange(128, dtype=np.uint64))
    classes = spark.createDataFrame(
        [(7, i, i, 128, counts) for i in range(300)], "key long, rep long, component long, size long, counts binary"
    )
    assert ngram_join._tree_pairs(classes, 90).count() == 300 * 299 // 2
    sizes = [r["count"] for r in dealt[0].groupBy("bucket").count().collect()]
    assert sum(sizes) == 300 * 31 and max(sizes) < 150
    assert ngram_join._tree_pairs(classes, 90, is_last=False).count() < 300 * 31


def test_close_pairs_miss_no_link_and_first_join_components():
    random = np.random.default_rng(9)
    base = np.unique(random.integers(0, 2**63, 400).astype(np.uint64))
    sets = [np.unique(np.append(base[random.random(len(base)) > 0.04], random.integers(0, 2**63, 4).astype(np.uint64))) for _ in range(60)]
    sets += [np.unique(random.integers(0, 2**63, n).astype(np.uint64)) for n in (390, 5000, 5000, 9)]
    components = np.append(np.zeros(20, np.int64), np.arange(20, 64))
    given = [ngram_join.signature(members) for members in sets], np.array([len(members) for members in sets]), components, 90
    found = {tuple(sorted(pair)) for pair in ngram_join.close_pairs(*given, is_last=True).tolist()}
    linked = set()
    for i in range(64):
        for j in range(i + 1, 64):
            common = len(np.intersect1d(sets[i], sets[j]))
            if components[i] != components[j] and 100 * common >= 90 * (len(sets[i]) + len(sets[j]) - common):
                linked.add((i, j))
    assert linked <= found and 100 < len(linked) and len(found) < 1.2 * len(linked) + 5
    first = ngram_join.close_pairs(*given, is_last=False).tolist()
    assert len(first) <= 44 and {tuple(sorted(pair)) for pair in first} <= found


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(90, 80), (80, 90), (7, 7)], "a long, b long")
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert found == {i: 0 for i in range(61)} | {80: 80, 90: 80}


def test_repeated_spans_go_from_later_documents(documents, rows):
    first, expected = {}, {}
    for doc_id, text in rows:
        words, gone = re.findall(WHITE, text or ""), set()
        for i in range(len(words) - 49):
            if first.setdefault(tuple(words[i : i + 50]), doc_id) < doc_id:
                gone.update(range(i, i + 50))
        expected[doc_id] = len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone)
    found = {r.doc_id: (r.n_words, r.n_removed, r.text) for r in drop_repeated_spans(documents).collect()}
    assert found == expected and any(gone for _, gone, _ in expected.values())


def test_no_documents(no_documents):
    assert similar_documents(no_documents).count() == 0
    assert drop_repeated_spans(no_documents).count() == 0


def test_keys_are_packed_for_few_documents_at_once():
    """What is held at once must not grow with the number of documents that arrive in a batch."""
    batch = pa.RecordBatch.from_pydict({"doc_id": list(range(2500)), "text": [f"text {i}" for i in range(2500)]})
    slices = list(in_slices(iter([batch]), ngram_join.DESCRIBED_AT_ONCE))
    assert [part.num_rows for part in slices] == [1000, 1000, 500]
    assert pa.Table.from_batches(slices).equals(pa.Table.from_batches([batch]))
