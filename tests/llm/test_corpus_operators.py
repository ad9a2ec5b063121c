"""Corpus operators against brute force, exact round trips and held-out accuracy.

All texts are made up for the tests."""

from __future__ import annotations

import itertools
import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from rateframe.llm import decontamination, language, likelihood, near_duplicates, neighbours, packing, personal, quality, repeats, toxicity
from rateframe.llm.chains import marginals
from rateframe.llm.lattice import Pieces
from rateframe.llm.patterns import formatted_spans, passes_luhn

VOCABULARY = "ash birch cedar elm fir hazel larch maple oak pine rowan willow yew alder beech".split()


def sentence(chance: random.Random, count: int) -> str:
    return " ".join(chance.choice(VOCABULARY) for _ in range(count))


@pytest.fixture(scope="module")
def texts() -> list[tuple[int, str | None]]:
    """Random texts, edited and exact copies, and odd rows."""
    chance = random.Random(4)
    rows: list[str | None] = [sentence(chance, chance.randint(8, 60)) for _ in range(40)]
    for source in rows[:12]:
        words = source.split()
        words[chance.randrange(len(words))] = "changed"
        rows.append(" ".join(words))
    rows += [rows[0], rows[0].upper(), None, "", " \n", "oak", "Oak", "oak elm", "ü ß 𝒳"]
    return list(enumerate(rows))


def frame(spark, rows, schema="doc_id long, text string"):
    return spark.createDataFrame(rows, schema).repartition(3)


def shingles(text: str | None) -> set:
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def components(sets: dict[int, set]) -> dict[int, int]:
    """The smallest key reachable from every key, from a comparison of all pairs."""
    links = [(a, b) for a, b in itertools.combinations(sets, 2)
             if sets[a] & sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    least, before = {key: key for key in sets}, None
    while least != before:
        before = dict(least)
        for a, b in links:
            least[a] = least[b] = min(least[a], least[b])
    return least


def test_near_duplicates_match_all_pairs(spark, texts):
    sets = {key: shingles(text) for key, text in texts}
    least = components(sets)
    found = near_duplicates.near_duplicate_components(frame(spark, texts + texts[:3] + [(None, "oak elm")])).collect()
    assert {(row.doc_id, row.n_shingles, row.component_id) for row in found} == {(key, len(sets[key]), least[key]) for key in sets}
    assert len(found) == len(texts)


def test_near_duplicates_among_many_copies_with_few_and_many_edits(spark):
    chance = random.Random(8)
    source = [f"{word}{i}" for i, word in enumerate(sentence(chance, 90).split())]
    rows = []
    for key in range(150):
        words = source[: chance.choice([90, 90, 80, 72, 66])]
        for _ in range(key % 6):
            words[chance.randrange(len(words))] = f"edit{chance.randrange(40)}"
        rows.append((key, " ".join(words)))
    least = components({key: shingles(text) for key, text in rows})
    assert 5 < len(set(least.values())) < 140
    found = near_duplicates.near_duplicate_components(frame(spark, rows)).collect()
    assert {row.doc_id: row.component_id for row in found} == least


def test_benchmark_passages_match_every_window(spark, texts):
    items = [(1, texts[3][1]), (2, "zzz " + texts[5][1] + " zzz"), (3, "oak elm"), (4, None), (5, "")]
    found = decontamination.find_benchmark_passages(frame(spark, texts), frame(spark, items, "item_id long, text string")).collect()
    split = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda c: c[0].lower(), text or ""))
    for row in found:
        words, hit, held = split(dict(texts)[row.doc_id]), set(), set()
        for item, text in items:
            own = split(text)
            size = min(10, len(own))
            windows = {tuple(own[i:i + size]) for i in range(len(own) - size + 1)} if own else set()
            for i in range(len(words) - size + 1 if own else 0):
                if tuple(words[i:i + size]) in windows:
                    hit |= set(range(i, i + size))
                    held.add(str(item))
        assert (row.n_words, row.n_hit, row["items"]) == (len(words), len(hit), sorted(held)), row


def test_short_benchmark_items_drop_no_documents(spark, scratch):
    item = "the oak and the elm stand here by the old gate"
    frame(spark, [(1, "yes"), (2, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    documents = frame(spark, [(1, "yes the oak stands"), (2, f"see {item} now"), (3, None)])
    kept = corpus_pipeline.drop_benchmark_copies(spark, documents, scratch).collect()
    assert sorted(row.doc_id for row in kept) == [1, 3]


def test_vector_search_matches_all_scores(spark):
    chance = np.random.default_rng(1)
    rows = [(i, [float(x) for x in chance.normal(0, 0.2, 6)]) for i in range(120)] + [(200, None), (201, [None] * 6), (202, [math.nan] * 6)]
    rows[7] = (7, rows[8][1])
    vectors = neighbours.scaled_vectors(frame(spark, rows, "vec_id long, embedding array<double>"))
    found = neighbours.nearest_vectors(vectors, vectors.where("vec_id % 50 = 0")).collect()
    whole = {key: [math.floor(256 * x) for x in vector] for key, vector in rows[:120]}
    expected = set()
    for query in (0, 50, 100):
        scores = sorted((-sum(a * b for a, b in zip(whole[query], whole[key], strict=True)), key) for key in whole if key != query)[:5]
        expected |= {(query, rank + 1, key, -score) for rank, (score, key) in enumerate(scores)}
    assert {tuple(row) for row in found} == expected


def test_packing_is_gapless_and_token_exact(spark, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER)
    encoder = packing.WordTokenizer(path)
    odd = ["A, b. <|endoftext|> it's,", "<|ENDOFTEXT|>", "ΑΣ. Éé́ ...", *(text or "" for _, text in texts)]
    ids, bounds = encoder.encode(odd)
    assert all(encoder._tokenizer.encode(text, add_special_tokens=False).ids == ids[bounds[i]:bounds[i + 1]].tolist() for i, text in enumerate(odd))
    rows = packing.pack_documents(frame(spark, [*texts, (99, "oak " * 9000)]), path).collect()
    for _, own in itertools.groupby(sorted(rows, key=lambda row: (row.sequence_id, row.offset)), key=lambda row: row.sequence_id):
        end = 0
        for row in own:
            assert row.offset == end
            end += row.length
        assert end <= packing.SEQUENCE_TOKENS
    assert sorted(row.length for row in rows if row.doc_id == 99) == [809, 4096, 4096]


def test_repeats_keep_the_first_occurrence(spark):
    line = "the oak and the elm stand here"
    documents = frame(spark, [(1, f"Once. {line}. Done"), (2, f"{line.upper()}\nmore"), (3, "short one. short one."), (4, None)])
    found = repeats.find_repeats(documents)
    assert [tuple(row) for row in found.collect()] == [(2, 0, len(line), 1)]
    clean = {row.doc_id: row.text for row in repeats.without_repeats(documents, found).collect()}
    assert clean == {1: f"Once. {line}. Done", 2: "\nmore", 3: "short one. short one.", 4: None}


def test_repeated_passages_are_found_whole_wherever_they_lie(spark):
    chance = random.Random(6)
    rows = [[f"w{chance.randrange(5000)}" for _ in range(300)] for _ in range(30)]
    for _ in range(25):  # passages inside one long sentence, with other words around them
        (source, target), size = sorted(chance.sample(range(30), 2)), chance.randint(40, 120)
        begin, at = chance.randrange(300 - size), chance.randrange(300 - size)
        rows[target][at:at + size] = rows[source][begin:begin + size]
    rows.append(["oak"] * 300)
    seen, expected = {}, {}
    for key, words in enumerate(rows):
        covered = expected[key] = set()
        for i in range(len(words) - 49):
            first = seen.setdefault(tuple(words[i:i + 50]), (key, i))
            if first[0] != key or first[1] + 50 <= i:
                covered |= set(range(i, i + 50))
    assert sum(map(len, expected.values())) > 1000
    documents = frame(spark, [(key, " ".join(["start", str(key), *words])) for key, words in enumerate(rows)])
    found = repeats.find_repeats(documents)
    clean = {row.doc_id: row.text.split()[2:] for row in repeats.without_repeats(documents, found).collect()}
    assert clean == {key: [word for i, word in enumerate(words) if i not in expected[key]] for key, words in enumerate(rows)}


def test_repeats_with_short_sentences_and_without_blanks(spark):
    passage, line = "The oak and the elm stand here. Yes. The fir and the ash stand there.", "森の中に大きな木が立っています。"
    documents = frame(spark, [(1, f"{passage} One"), (2, f"Two\n{passage} Two"), (3, f"{line}一"), (4, f"二。{line}木。"), (5, "木。")])
    clean = {row.doc_id: row.text for row in repeats.without_repeats(documents, repeats.find_repeats(documents)).collect()}
    assert "Yes" in clean[1] and "stand" not in clean[2] and clean[3] == f"{line}一" and clean[4] == "二。。木。" and clean[5] == "木。"


def test_word_baseline_matches_counts_and_lattice_matches_enumeration(spark, texts):
    documents = frame(spark, [(key, text, key % 5 != 1) for key, text in texts], "doc_id long, text string, training boolean")
    counts = Counter()
    tokens = {key: [*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda c: c[0].lower(), text or "")), None] for key, text in texts}
    for key, own in tokens.items():
        counts.update(own if key % 5 != 1 else [])
    total, distinct = sum(counts.values()), len(counts)
    pieces = ["▁", "▁oak", "o", "a", "k", "ak"]
    for row in likelihood.score_likelihood(documents, pieces, common_words=4).collect():
        base = sum(math.log10((counts[token] + 0.5) / (total + 0.5 * (distinct + 1))) for token in tokens[row.doc_id])
        assert (row.n_tokens, row.n_known) == (len(tokens[row.doc_id]), sum(counts[token] > 0 for token in tokens[row.doc_id]))
        assert row.base_score == pytest.approx(base) and row.score < 0
    model = Pieces(pieces)
    odds = {piece: math.exp(model.words([piece[1:]])[0][0]) for piece in ("▁",)}
    assert odds["▁"] > 0 and math.exp(model.words(["oak"])[0][0]) > odds["▁"] * 1e-6


def test_lattice_sums_over_pieces_of_any_length():
    pieces = ["▁", "▁ever", "ever", "green", "▁evergreens", "e", "v", "r", "g", "n", "s"]
    model = Pieces(pieces)
    model.set_counts(np.ones(len(pieces) + 2))

    def total(text: str) -> float:
        return 1.0 if not text else math.exp(model.logs[0]) * sum(total(text[len(piece):]) for piece in pieces if text.startswith(piece))

    logs, expected = model.words(["evergreens", "ever"], np.ones(2))
    assert np.exp(logs) == pytest.approx([total("▁evergreens"), total("▁ever")])
    assert expected[list(model.sizes).index(11)] == pytest.approx(math.exp(model.logs[0]) / total("▁evergreens"))


def test_chain_marginals_match_enumeration():
    chance = np.random.default_rng(0)
    emissions, transitions, first = chance.normal(size=(6, 2)), chance.normal(size=(2, 2)), np.array([1, 0, 0, 1, 0, 0], bool)
    total, states = 0.0, np.zeros((6, 2))
    for path in itertools.product((0, 1), repeat=6):
        odds = math.exp(sum(emissions[i, s] for i, s in enumerate(path)) + sum(transitions[path[i - 1], path[i]] for i in range(6) if not first[i]))
        total += odds
        states[np.arange(6), path] += odds
    assert np.allclose(marginals(emissions, transitions, first)[0], states / total)


def test_formatted_spans_match_plain_patterns():
    chance = random.Random(2)
    email = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    for _ in range(5000):
        text = "".join(chance.choice("a1b.2@-+ 3(.é@") for _ in range(30))
        assert [span[1:] for span in formatted_spans(text) if span[0] == "email"] == [match.span() for match in email.finditer(text)]
    assert formatted_spans("4539578763621486 +49 (30) 1234567 x 10.0.0.256") == [("card", 0, 16), ("phone", 17, 33)]


def test_personal_data_is_found_and_masked(spark):
    rows = [(i, f"write to user{i}@mail.example.com or password=ab12cd34ef{i % 10}5 now") for i in range(40)] + [(90, None), (91, "")]
    field = personal.fit_field(frame(spark, rows))
    masked = {row.doc_id: row.text for row in personal.mask_personal_data(frame(spark, rows), field).collect()}
    assert masked[3] == "write to <email> or password=<secret> now" and masked[90] is None and masked[91] == ""


def test_grouped_cards_and_secrets_without_digits_are_found():
    # made-up credentials and test card numbers
    chance, windows = random.Random(5), []
    for i in range(300):
        digits = "4" + "".join(str(chance.randrange(10)) for _ in range(14))
        card = next(digits + str(last) for last in range(10) if passes_luhn(digits + str(last)))
        windows += [f"paid with card {card} on day {i % 28}", f"set password=ab{i}cd34ef now", f"order {i} has {i % 7} parts"]
    field = personal.SegmentField().train(windows)
    text = "card 4111 1111 1111 1111 12/27"
    assert ("card", 5, 24) in personal.all_spans(text, field)[1]
    assert personal.all_spans("use password=correcthorse here", field)[1] == [("secret", 13, 25)]


def test_classifiers_tell_held_out_texts_apart(spark):
    chance = random.Random(3)
    rows = []
    for key in range(240):
        bad, own = key % 2, sentence(chance, 30)
        words = own.split()
        if key % 4 < 2:
            words = [word[::-1] for word in words]
        if bad:
            words[chance.randrange(30)] = chance.choice(["vilething", "vilebeing"])
        rows.append((key, " ".join(words), "aa" if key % 4 < 2 else "bb", bad))
    documents = frame(spark, [*rows, (900, None, "aa", 0), (901, "123", None, None)], "doc_id long, text string, lang string, toxic int")
    training, held = documents.where("doc_id < 160"), documents.where("doc_id >= 160")
    found = {row.doc_id: row for row in language.identify_language(held, language.fit_language_model(training)).collect()}
    assert all(found[row[0]].lang_pred == row[2] for row in rows[160:]) and found[900].lang_pred == found[901].lang_pred == "und"
    labels = training.select("doc_id", "toxic", (1 - training["toxic"]).alias("quality"))
    scores = {row.doc_id: row for row in toxicity.score_toxicity(held, toxicity.fit_toxicity_model(documents, labels)).collect()}
    assert all((scores[row[0]].score >= 0.5) == bool(row[3]) for row in rows[160:]) and scores[900].score == 0
    shouting = frame(spark, [(key, text.upper() if key % 3 == 0 else text) for key, text, _, _ in rows])
    marks = frame(spark, [(key, int(key % 3 != 0)) for key in range(160)], "doc_id long, quality int")
    good = {row.doc_id: row.score for row in quality.score_quality(shouting, quality.fit_quality_model(shouting, marks)).collect()}
    assert all((good[key] >= 0.5) == (key % 3 != 0) for key in range(160, 240))


def test_empty_tables_give_empty_results(spark):
    none = spark.createDataFrame([], "doc_id long, text string, lang string, toxic int, quality int")
    assert near_duplicates.near_duplicate_components(none).isEmpty() and repeats.find_repeats(none).isEmpty()
    assert language.identify_language(none, language.fit_language_model(none)).isEmpty()
    assert quality.score_quality(none, quality.fit_quality_model(none, none)).isEmpty()
    assert toxicity.score_toxicity(none, toxicity.fit_toxicity_model(none, none)).isEmpty()


def test_repeats_inside_periodic_texts_and_clashing_columns(spark):
    """Every run of 50 words is compared with all earlier ones, whatever repeats within a text."""
    chance = random.Random(9)
    fresh = iter(range(10 ** 6))
    parts = {period: [f"p{period}x{i}" for i in range(period)] for period in (1, 2, 26, 27, 30, 49, 50, 60)}
    rows = [[f"n{next(fresh)}" for _ in range(20)] + own * (240 // len(own)) + [f"n{next(fresh)}" for _ in range(20)] for own in parts.values()]
    rows += [rows[chance.randrange(8)][chance.randrange(60):][:chance.randint(60, 200)] for _ in range(12)] + [rows[4], rows[5]]
    seen, expected = {}, {}
    for key, words in enumerate(rows):
        covered = set()
        for i in range(len(words) - 49):
            first = seen.setdefault(tuple(words[i:i + 50]), (key, i))
            if first[0] != key or first[1] + 50 <= i:
                covered |= set(range(i, i + 50))
        expected[key] = [word for i, word in enumerate(words) if i not in covered]
    documents = frame(spark, [(key, " ".join(words), 7, "x") for key, words in enumerate(rows)], "doc_id long, text string, cuts int, spans string")
    clean = repeats.without_repeats(documents, repeats.find_repeats(documents, min_words=10 ** 6)).collect()
    assert {row.doc_id: row.text.split() for row in clean} == expected
    assert {(row.cuts, row.spans) for row in clean} == {(7, "x")}
    for row in clean:  # what stays lies at its original offsets
        whole = " ".join(rows[row.doc_id])
        stops = sorted([cut.start for cut in row.removed] + [len(whole)])
        assert "".join(whole[start:next(stop for stop in stops if stop > start)] for start in row.kept_from) == row.text


def test_vector_search_with_very_large_components(spark):
    rows = [(0, [1e7, -1.0]), (1, [1.0, 0.0]), (2, [1e7, 2.0]), (3, [-1e7, 0.5]), (4, [9e6, 0.0])]
    vectors = neighbours.scaled_vectors(frame(spark, rows, "vec_id long, embedding array<double>"))
    whole = {key: [math.floor(256 * x) for x in vector] for key, vector in rows}
    found = neighbours.nearest_vectors(vectors, vectors.where("vec_id < 2"), 3).collect()
    for query in (0, 1):
        scores = sorted((-sum(a * b for a, b in zip(whole[query], whole[key], strict=True)), key) for key in whole if key != query)[:3]
        assert sorted(tuple(row)[1:] for row in found if row.query_id == query) == [(rank + 1, key, -score) for rank, (score, key) in enumerate(scores)]


def test_likelihood_without_training_rows_is_finite(spark):
    documents = frame(spark, [(1, "oak elm", False), (2, None, False)], "doc_id long, text string, training boolean")
    for row in likelihood.score_likelihood(documents, ["▁", "o", "a", "k"]).collect():
        assert -1000 < row.score < 0 and row.n_known == row.train_tokens == 0


def test_samples_are_the_least_hashes_of_each_label(spark):
    from rateframe.llm.samples import sample_by_label

    rows = frame(spark, [(i, None if i % 50 == 0 else f"l{i % 3 if i % 4 else 0}") for i in range(3000)], "id long, label string")
    ordered = {}
    for row in rows.dropna().orderBy(F.xxhash64("id"), "id").collect():
        ordered.setdefault(row.label, []).append(row.id)
    found = {}
    for row in sample_by_label(rows, "id", "label", 700).collect():
        found.setdefault(row.sample_label, set()).add(row.sample_key)
    assert found == {label: set(ids[:700]) for label, ids in ordered.items()}


def test_cells_bound_every_score_and_spare_most_exact_vectors(spark):
    chance = np.random.default_rng(8)
    matrix = chance.integers(-300, 300, (500, 24))
    matrix[0] = 7
    matrix[1] *= 10 ** 6
    least, greatest = neighbours.score_bounds(matrix[:20], *neighbours.quantise(matrix))
    scores = matrix[:20] @ matrix.T
    assert (least <= scores).all() and (scores <= greatest).all()
    vectors = frame(spark, [(i, row) for i, row in enumerate(matrix[2:].tolist())], "vec_id long, vector array<long>")
    opened = neighbours.candidates(neighbours.approximation_file(vectors), vectors.where("vec_id < 20"), 5).count()
    assert 5 * 20 <= opened < 498 * 20 / 10


def test_vector_search_with_few_or_no_vectors(spark):
    vectors = frame(spark, [(1, [1, 2]), (2, [3]), (2, [3]), (3, [-1, 0])], "vec_id long, vector array<long>").withColumn("bound", F.lit("x"))
    assert sorted(map(tuple, neighbours.nearest_vectors(vectors, vectors.where("vec_id = 1")).collect())) == [(1, 1, 2, 3), (1, 2, 3, -1)]
    assert neighbours.nearest_vectors(vectors, vectors.where("false")).count() == 0
    assert neighbours.nearest_vectors(vectors.where("false"), vectors).count() == 0
