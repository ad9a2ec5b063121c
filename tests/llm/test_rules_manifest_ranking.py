"""Repetition rules, the hash tree and ranked search against plain versions.

All texts are made up for the tests, repeated lines and altered copies included."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from rateframe.llm import manifest, ranking, repetition

VOCABULARY = "ash birch cedar elm fir hazel larch maple oak pine rowan willow yew alder beech Ünder 𝒳 #tag".split()
BLANKS = r"[^\x20\x09-\x0D]+"


def made_up_texts() -> list[str | None]:
    chance = random.Random(7)
    texts: list[str | None] = []
    for _ in range(60):
        lines = [" ".join(chance.choices(VOCABULARY, k=chance.randint(0, 12))) for _ in range(chance.randint(1, 6))]
        texts.append("\n".join(lines + chance.choices(lines, k=chance.randint(0, 3))))
    return [*texts, texts[0], texts[0], None, "", " \n\t", "oak", "oak " * 5000, "\n".join(["same line"] * 30)]


@pytest.fixture(scope="module")
def documents(spark):
    """Documents with nulls, equal rows and columns named like the operators' own."""
    rows = [(number, text, None if number % 7 == 0 else f"s{number % 3}", None if number % 5 else "en", number % 11, "clash", -1)
            for number, text in enumerate(made_up_texts())]
    rows += [rows[3], (None, "oak elm", "s1", None, None, None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, n_chars int, score string, size int").repartition(4)


def plain_counts(text: str | None, size: int) -> tuple:
    text = text or ""
    words = re.findall(BLANKS, text)
    runs = Counter(tuple(words[at:at + size]) for at in range(len(words) - size + 1))
    inside = {place for at in range(len(words) - size + 1) if runs[tuple(words[at:at + size])] > 1 for place in range(at, at + size)}
    lines = [line for line in text.split("\n") if re.search(BLANKS, line)]
    again = [line for at, line in enumerate(lines) if line in lines[:at]]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(again),
            sum(len(word) for line in again for word in re.findall(BLANKS, line)), len(inside), sum(len(words[at]) for at in inside))


@pytest.mark.parametrize("size", [2, 5, 10])
def test_repetition_counts_match_plain_counts(spark, documents, size):
    found = repetition.measure_repetition(documents, sizes=(size,)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "dup_line_chars", f"words_{size}", f"chars_{size}")
    expected = [(row.doc_id, *plain_counts(row.text, size)) for row in documents.collect()]
    assert sorted(map(tuple, found.collect()), key=str) == sorted(expected, key=str)


def test_rules_drop_repeated_text_and_keep_other_text(spark):
    chance = random.Random(1)
    plain = " ".join("".join(chance.choices("abcdefghij", k=6)) for _ in range(200))
    tail = " ".join(plain.split()[:24])  # 12 % of the words, in one long run
    rows = spark.createDataFrame([(1, plain), (2, f"{plain} {plain}"), (3, f"{plain} {tail}"), (4, None)], "doc_id long, text string")
    kept = repetition.measure_repetition(rows).select("doc_id", repetition.little_repetition().alias("kept"))
    assert {row.doc_id: row.kept for row in kept.collect()} == {1: True, 2: False, 3: False, 4: True}


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def plain_tree(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """Root and, for every leaf, what stands before and after it on each level."""
    paths, own = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for path, at in zip(paths, own):
            start = at // 3 * 3
            path.append(("".join(nodes[start:at]), "".join(nodes[at + 1:start + 3])))
        nodes, own = [digest("".join(nodes[at:at + 3])) for at in range(0, len(nodes), 3)], [at // 3 for at in own]
    return nodes[0], paths


def test_row_digest_tells_null_empty_and_moved_text_apart(spark):
    rows = spark.createDataFrame([(None, "ab"), ("", "ab"), ("a", "b"), ("ä", None)], "a string, b string")
    found = [row[0] for row in rows.select(manifest.row_digest([rows.a, rows.b])).collect()]
    assert found == [digest(text) for text in ("-2:ab", "0:2:ab", "1:a1:b", "2:ä-")]


@pytest.mark.parametrize("sizes", [{"a": 1}, {None: 3, "a": 1, "b": 2500, "é": 730}, {str(number): 1 for number in range(800)}])
def test_hash_tree_matches_a_plain_tree(spark, sizes):
    groups = {group: [digest(f"{group}:{number}") for number in range(size)] for group, size in sizes.items()}
    rows = [(group, number, leaf, digest("changed") if number % 10 == 4 else leaf) for group, leaves in groups.items() for number, leaf in enumerate(leaves)]
    found = manifest.prove_rows(spark.createDataFrame(rows, "grp string, id long, leaf string, got string").repartition(5), "grp", "id", "leaf", "got")
    names = sorted(groups, key=lambda name: (name is not None, (name or "").encode()))
    trees = {name: plain_tree(groups[name]) for name in names}
    root, above = plain_tree([trees[name][0] for name in names])
    expected = []
    for name, upper in zip(names, above):
        subroot, paths = trees[name]
        for number, path in enumerate(paths):
            node = digest("changed") if number % 10 == 4 else groups[name][number]
            for before, after in (whole := path + upper):
                node = digest(before + node + after)
            expected.append((number, groups[name][number], subroot, root, digest("".join(a + b for a, b in whole)), node, number % 10 != 4))
    assert sorted(map(tuple, found.collect())) == sorted(expected)


def test_altered_texts_are_found(documents):
    from pyspark.sql import functions as F

    copy = documents.withColumn("copied", F.when(F.col("doc_id") == 5, "other").otherwise(F.col("text")))
    found = manifest.verify_documents(copy, "copied").collect()
    assert len(found) == documents.count()
    assert [row.doc_id for row in found if not row.verified] == [5]
    assert len({row.root for row in found}) == 1


def plain_ranking(documents: list, items: list, best: int) -> list[tuple]:
    def terms(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda found: found[0].lower(), text or ""))

    counted = [(key, Counter(terms(text))) for key, text in documents]
    filled, total = sum(bool(found) for _, found in counted), sum(found.total() for _, found in counted)
    holding = Counter(term for _, found in counted for term in found)
    rows = []
    for item, text in items:
        scores = defaultdict(int)
        for term in set(terms(text)):
            weight = math.floor(1000 * math.log((2 * filled + 2) / (2 * holding[term] + 1)))
            for place, (_, found) in enumerate(counted):
                if found[term]:
                    damping = 50 + (50 * found.total() * filled) // total
                    scores[place] += weight * ((10 ** 9 * found[term]) // (1000 * found[term] + 20 * damping))
        order = sorted((-score, counted[place][0] is not None, counted[place][0] or 0) for place, score in scores.items() if score > 0)
        rows += [(item, rank + 1, key if known else None, -score) for rank, (score, known, key) in enumerate(order[:best])]
    return rows


@pytest.mark.parametrize("best", [3, 50])
@pytest.mark.parametrize("group_terms", [4, 1000])
def test_ranked_search_matches_all_scores(spark, documents, best, group_terms):
    items = [(1, "oak Pine"), (2, "ünder 𝒳, cedar!"), (3, None), (4, ""), (5, "absent"), (6, "same line oak"), (6, "yew"), (7, " ".join(VOCABULARY))]
    found = ranking.rank_documents(documents, spark.createDataFrame(items, "item_id int, text string"), best, group_terms=group_terms)
    expected = plain_ranking([(row.doc_id, row.text) for row in documents.collect()], items, best)
    assert sorted(map(tuple, found.collect()), key=str) == sorted(expected, key=str)


def test_treap_search_opens_few_cells_where_few_documents_match(monkeypatch):
    chance = np.random.default_rng(3)
    rows, columns = np.repeat(np.arange(64), 100), chance.integers(0, 5000, 6400)
    cells = np.unique(rows * 5000 + columns)
    rows, columns = cells // 5000, cells % 5000
    values = chance.integers(1, 10, len(cells))
    values[rows == 9] *= 1000
    opened, down = [], ranking.Treap.open
    monkeypatch.setattr(ranking.Treap, "open", lambda self, level, nodes, *rest: opened.append(len(nodes)) or down(self, level, nodes, *rest))
    best = ranking.Best(5)
    ranking.search(ranking.Treap(rows, columns, values, 5000), np.arange(5000), np.array([8, 9]), np.array([1, 1]), best)
    scores = np.bincount(columns, values * np.isin(rows, (8, 9)), minlength=5000).astype(int)
    assert list(zip(best.scores, best.keys)) == sorted(((score, key) for key, score in enumerate(scores)), key=lambda row: (-row[0], row[1]))[:5]
    assert sum(opened) < 5000


def test_empty_tables(documents):
    nothing = documents.where("doc_id = -5")
    assert repetition.measure_repetition(nothing).count() == 0
    assert manifest.verify_documents(nothing.withColumn("copied", nothing.text), "copied").count() == 0
    items = documents.select(documents.doc_id.alias("item_id"), "text")
    assert ranking.rank_documents(nothing, items).count() == 0
    assert ranking.rank_documents(documents, items.where("item_id = -5")).count() == 0
