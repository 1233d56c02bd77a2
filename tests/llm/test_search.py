import math
import random
import re

import numpy as np
import pytest
from corpus import PLAIN, lower
from pyspark.sql import functions as F

from wattshift.llm import hard_negatives, lexical_search


def ranking(rows, text, k):
    """Scores of all documents, each computed by itself."""
    found = {doc_id: re.findall(PLAIN, lower(text)) for doc_id, text in rows}
    having, total = sum(map(bool, found.values())), sum(map(len, found.values()))
    scores = []
    for doc_id, words in found.items():
        m, score = 75 + 25 * len(words) * having // total, 0
        for term in re.findall(PLAIN, lower(text)):
            df = sum(term in other for other in found.values())
            if tf := words.count(term):
                weight = math.floor(1000 * math.log((2 * having + 2) / (2 * df + 1)))
                score += weight * (10**9 * tf // (1000 * tf + 12 * m))
        scores.append((-score, doc_id))
    return [(rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:k], 1) if score]


@pytest.mark.parametrize("item_cells", [1 << 21, 10])
def test_ranking_equals_that_of_all_documents(spark, documents, rows, item_cells, monkeypatch):
    monkeypatch.setattr(lexical_search, "ITEM_CELLS", item_cells)
    texts = [rows[0][1][:300], rows[41][1][:200].upper(), "one one two Zulu", rows[60][1][:90]]
    items = [*enumerate(texts), (2, texts[2]), (7, None), (8, " . "), (9, "nowhere"), (None, "one")]
    benchmark = spark.createDataFrame([(*item, "x") for item in items], "item_id int, text string, doc_id string")
    found = {}
    for r in lexical_search.rank_documents(documents, benchmark, k=6).orderBy("item_id", "rank").collect():
        found.setdefault(r.item_id, []).append((r.rank, r.doc_id, r.score))
    assert found == {item: ranking(rows, text, 6) for item, text in enumerate(texts)}


def test_bounds_are_never_below_scores(rows):
    texts = [(text or "").encode() for _, text in rows]
    import pyarrow as pa

    blocks = list(lexical_search._blocks(pa.array(range(len(texts))), texts))
    assert sorted(i for block in blocks for i in block["doc_ids"]) == list(range(len(texts)))
    owners, terms, repeats = lexical_search.count_terms(texts)
    known = np.unique(terms)[::7]
    queries = lexical_search.Queries([1], known, np.ones((1, len(known))), len(texts), int(repeats.sum()))
    queries.weights = np.full(len(known), 1000)
    n_close = 0
    for block in blocks:
        for doc, bound in zip(block["doc_ids"], lexical_search.upper_bounds(block, queries)[0], strict=True):
            own = (owners == doc) & np.isin(terms, known)
            factor = queries.length_factor(repeats[owners == doc].sum())
            score = 1000 * lexical_search.frequency_part(repeats[own], factor).sum()
            assert bound >= score
            n_close += bound <= 1.2 * score
    assert n_close > 0.9 * len(texts)


def test_long_texts_are_counted_in_pieces(monkeypatch):
    chosen = random.Random(2)
    texts = [" ".join(chosen.choices("ab bc é D x1 x1 , .".split(), k=n)).encode() for n in (400, 3, 0, 90, 1000)]
    whole = lexical_search.count_terms(texts)
    monkeypatch.setattr(lexical_search, "CHUNK_BYTES", 50)
    assert all(np.array_equal(a, b) for a, b in zip(whole, lexical_search.count_terms(texts), strict=True))


def test_search_without_rows(spark, documents, no_documents):
    items = spark.createDataFrame([(1, "one")], "item_id int, text string")
    assert lexical_search.rank_documents(no_documents, items).count() == 0
    assert lexical_search.rank_documents(documents, items.limit(0)).count() == 0


def negatives(rows, is_anchor):
    """Every anchor compared with every row."""
    rows = {i: (label, [math.floor(256 * x) for x in v]) for i, label, v in rows if i is not None and label is not None and v and None not in v and all(map(math.isfinite, v))}

    def score(a, b):
        return sum(x * y for x, y in zip(rows[a][1], rows[b][1], strict=False))

    found = set()
    for a in filter(is_anchor, rows):
        order = sorted((b for b in rows if b != a), key=lambda b: (-score(a, b), b))
        for p in [b for b in order if rows[b][0] == rows[a][0]][:5]:
            s = score(a, p)
            others = [b for b in order if rows[b][0] != rows[a][0] and 80 * s <= 100 * score(a, b) <= 100 * s]
            found |= {(a, p, rank, b, s, score(a, b)) for rank, b in enumerate(others[:5], 1)}
    return found


@pytest.mark.parametrize("anchor_bytes", [1 << 24, 2000])
def test_negatives_equal_those_of_all_pairs(spark, anchor_bytes, monkeypatch):
    monkeypatch.setattr(hard_negatives, "ANCHOR_BYTES", anchor_bytes)
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", 40)
    random = np.random.default_rng(4)
    centres = random.normal(size=(6, 24))
    rows = []
    for i in range(400):
        vector = centres[i % 6] + random.normal(size=24) * 0.8
        rows.append((i - 20, int(random.integers(0, 5)), (vector / np.linalg.norm(vector)).tolist()))
    rows += [(1000 + i, i % 3, rows[5][2]) for i in range(40)]  # the same vector many times
    rows += [(2000, None, rows[0][2]), (None, 1, rows[0][2]), (2010, 1, None), (2020, 1, [None] * 24), (2030, 2, [0.0] * 24)]
    rows += [(2040, 1, [math.nan] * 24), (2050, 1, [math.inf] * 24), (2060, 1, rows[7][2][:5]), (2070, 9, rows[8][2])]
    schema = "vec_id long, label int, embedding array<float>"
    given = spark.createDataFrame(rows, schema)
    rows = [(r.vec_id, r.label, r.embedding) for r in given.collect()]
    doubled = given.union(given.limit(30)).withColumn("vector", F.lit("x")).withColumn("rank", F.lit(1))
    found = hard_negatives.mine_hard_negatives(doubled, F.col("vec_id") % 10 == 0).collect()
    expected = negatives(rows, lambda i: i % 10 == 0)
    assert len(found) == len(expected) > 300 and set(map(tuple, found)) == expected
    assert hard_negatives.mine_hard_negatives(given.limit(0), F.lit(True)).count() == 0
