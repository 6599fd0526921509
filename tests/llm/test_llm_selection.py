"""Quality filter, benchmark leaks and near-duplicate vectors on small made-up data."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from corpus_rows import documents, frame, least_first
from pyspark.sql import functions as F

from clickpulse.llm import contamination, language_model, vectors, word_model
from clickpulse.llm.common import Members

LABELS = "doc_id long, quality int, toxic int"


def syllables(draw: random.Random, kinds: list[str], n: int) -> str:
    return " ".join("".join(draw.choice(kinds) for _ in range(draw.randint(1, 3))) for _ in range(n))


@pytest.fixture(scope="module")
def judged_rows() -> tuple[list[tuple], set[int]]:
    """Documents of one invented language, and a twentieth of symbols and repetition."""
    draw = random.Random(4)
    rows, junk = [], set()
    for i in range(600):
        text = syllables(draw, ["ba", "lo", "mi", "ter", "un", "san"], draw.randint(3, 120))
        if i % 20 == 0:
            junk.add(i)
            text = " ".join(w.upper() + "!#%" for w in text.split()) + " ZZ%" * 20
        rows.append((i, text, "en" if i % 3 else "fr", "s", len(text)))
    return rows, junk


def test_held_out_documents_are_told_from_junk(spark, judged_rows):
    rows, junk = judged_rows
    labels = spark.createDataFrame([(r[0], int(r[0] not in junk), 0) for r in rows if r[0] % 2 == 0], LABELS)
    docs = frame(spark, [*rows, (None, None, None, None, None), (900, "", "en", None, None), (901, None, "xx", None, None)])
    kept = {least_first(r["doc_id"]) for r in language_model.drop_low_quality(docs, labels).collect()}
    unseen = {r[0] for r in rows if r[0] % 2}
    assert len(unseen - junk - kept) <= 0.02 * len(unseen)
    assert not junk & kept
    assert {900, 901, -(2**63)} <= kept


def test_probabilities_of_a_history_add_up(spark, judged_rows):
    docs = frame(spark, judged_rows[0][:60]).select("text")
    model = language_model.train(docs, 3).toArrow()
    predictor = language_model.Predictor(model)
    letters = sorted({g for g in model["gram"].to_pylist() if len(g) == 1})
    for history in ("ba", "te", "lo", "zz"):
        texts = "".join(history + c for c in letters)
        found = predictor.log_likelihood(language_model.characters(texts), np.arange(3, len(texts) + 1, 3), 3)
        assert 0.95 < np.exp(found).sum() <= 1.001


def plain_surprise(trusted: list[str], texts: list[str]) -> list[float]:
    """Modified Kneser-Ney over pairs of words, as a loop over plain dictionaries."""

    def marked(text: str) -> list[tuple[str, str]]:
        words = text.split()
        return list(zip(["<s>", *words], [*words, "</s>"], strict=True)) if words else []

    def discounts(counts: Counter) -> list[float]:
        n = [max(sum(c == i for c in counts.values()), 1) for i in range(1, 5)]
        y = n[0] / (n[0] + 2 * n[1])
        return [0.0, *(min(max(i - (i + 1) * y * n[i] / n[i - 1], 0.1), i - 0.1) for i in (1, 2, 3))]

    pairs = Counter(pair for text in trusted for pair in marked(text))
    words = Counter(word for _, word in pairs)
    by_pair, by_word = discounts(pairs), discounts(words)
    total, free = Counter(), Counter()
    for (before, _), n in pairs.items():
        total[before] += n
        free[before] += by_pair[min(n, 3)]
    rest = sum(by_word[min(n, 3)] for n in words.values()) / words.total() / (len(words) + 1)

    def probability(before: str, word: str) -> float:
        single = rest + (words[word] - by_word[min(words[word], 3)]) / words.total()
        if before not in total:
            return single
        n = pairs[before, word]
        return (n - by_pair[min(n, 3)] + free[before] * single) / total[before]

    return [-sum(math.log(probability(*pair)) for pair in marked(text)) for text in texts]


@pytest.mark.parametrize("limits", [{}, {"FREQUENT": 0}, {"FREQUENT": 30, "WORDS": 0, "BITS": 4096}])
def test_scores_equal_a_plain_model(spark, judged_rows, monkeypatch, limits):
    """Whatever is looked up where documents are read, and however full the filter of known pairs is."""
    for name, value in limits.items():
        monkeypatch.setattr(word_model, name, value)
    texts = [r[1] for r in judged_rows[0][:160]] + ["", "ba", "new words only", "ba " * 3_000]
    trusted = texts[:100]
    docs = spark.createDataFrame([*enumerate(texts), (len(texts), None)], "row long, text string").repartition(3)
    model = word_model.WordModel(docs.where("row < 100"))
    found = word_model.score_documents(docs, model, lambda words: np.ones((2, len(words)))).collect()
    surprise = {r["row"]: r["surprise"] for r in found}
    assert [surprise[i] for i in range(len(texts))] == pytest.approx(plain_surprise(trusted, texts), rel=1e-4, abs=1e-3)
    assert surprise[len(texts)] == 0
    assert {r["row"]: (r["letters"], r["words"]) for r in found}[2] == (len(texts[2].split()),) * 2


def test_pairs_weigh_the_same_however_many_words_all_tasks_know(spark, judged_rows, monkeypatch):
    """There is one way at every size: no table of words is broadcast while there are few."""
    docs, found = frame(spark, judged_rows[0][:60]), []
    monkeypatch.setattr(F, "broadcast", lambda table: pytest.fail("a table is broadcast"))
    for words in (0, 30, 4_000_000):
        monkeypatch.setattr(word_model, "WORDS", words)
        weights = word_model.WordModel(docs).weights(F.lit(True)).collect()
        found.append({(r["before"], r["word"]): r["weight"] for r in weights})
        assert len(weights) == len(found[0]) > 100
    assert found[1] == pytest.approx(found[0], rel=1e-5)
    assert found[2] == pytest.approx(found[0], rel=1e-5)


@pytest.mark.parametrize("places", [64, 1 << 26])
def test_members_are_told_exactly(spark, monkeypatch, places):
    monkeypatch.setattr(Members, "PLACES", places)
    known = spark.createDataFrame([(i,) for i in [*range(-300, 300), 5, 7, -(2**63)]], "id long")
    members = Members(known.where("id % 3 = 0"), known)
    assert sorted(r["id"] for r in known.where(members.holds()).collect()) == list(range(-300, 300, 3))
    assert known.where(Members(known.limit(0), known).holds()).count() == 0


def test_members_are_told_without_a_python_process(spark):
    """It would stay beside the one that works on the texts, and take memory."""
    known = spark.createDataFrame([(i,) for i in range(100)], "id long")
    chosen = known.where(Members(known.where("id < 10"), known).holds())
    assert chosen.count() == 10
    assert "Python" not in chosen._jdf.queryExecution().executedPlan().toString()


def test_texts_reach_python_in_small_batches(spark, judged_rows, monkeypatch):
    sizes = spark.sparkContext.accumulator(0)

    def measured(batches):
        for batch in batches:
            sizes.add(len(batch) > 300)
            yield batch

    def recorded(trusted, held_out):
        assert trusted.select("text").mapInArrow(measured, "text string").count() > 300
        raise StopIteration

    monkeypatch.setattr(language_model, "Speller", recorded)
    monkeypatch.setattr(language_model, "PIECE", 10_000, raising=False)
    docs, labels = frame(spark, judged_rows[0]).coalesce(1), spark.createDataFrame([(i, 1, 0) for i in range(600)], LABELS)
    with pytest.raises(StopIteration):
        language_model.judge(docs, labels)
    assert sizes.value == 0


def test_trusted_texts_are_found_without_a_shuffle(spark, judged_rows, monkeypatch):
    plans = []

    def recorded(trusted, held_out):
        plans.extend(x._jdf.queryExecution().executedPlan().toString() for x in (trusted, held_out))
        raise StopIteration

    monkeypatch.setattr(language_model, "Speller", recorded)
    with pytest.raises(StopIteration):
        language_model.judge(frame(spark, judged_rows[0]), spark.createDataFrame([(1, 1, 0)], LABELS))
    assert len(plans) == 2
    assert not any("Join" in plan for plan in plans)


def test_normal_words_in_senseless_order_are_rejected(spark):
    draw = random.Random(6)
    kinds = [[a + b + c for a in "bdfgk" for b in "aeiou" for c in end] for end in ("n", "r", "s", "t")]
    after = {w: draw.sample(kinds[(k + 1) % 4], 3) for k, words in enumerate(kinds) for w in words}

    def prose(n: int) -> list[str]:
        words = [draw.choice(kinds[0])]
        while len(words) < n:
            words.append(draw.choice(after[words[-1]]))
        return words

    rows = []
    for i in range(500):
        words = prose(draw.randint(60, 120))
        if i % 20 == 1:
            draw.shuffle(words)
        rows.append((i, " ".join(words), "en", "s", None))
    labels = spark.createDataFrame([(i, 1, 0) for i in range(0, 500, 2)], LABELS)
    kept = {r["doc_id"] for r in language_model.drop_low_quality(frame(spark, rows), labels).collect()}
    assert not kept & set(range(1, 500, 20))
    assert len(kept) >= 0.98 * 475


def test_a_few_words_of_odd_spelling_are_enough(spark):
    """The odd words are made up; they stand for insults, which trusted text lacks."""
    draw = random.Random(8)
    kinds = ["ba", "lo", "mi", "ter", "un", "san", "re", "do"]
    rows = []
    for i in range(600):
        words = syllables(draw, kinds, draw.randint(150, 300)).split()
        if i % 20 == 1:
            for at in draw.sample(range(len(words)), len(words) // 40):
                words[at] = draw.choice(["kwyjig", "vexqu", "zhpofk"])
        rows.append((i, " ".join(words), "en", "s", None))
    labels = spark.createDataFrame([(i, 1, 0) for i in range(0, 600, 2)], LABELS)
    kept = {r["doc_id"] for r in language_model.drop_low_quality(frame(spark, rows), labels).collect()}
    assert not kept & set(range(1, 600, 20))
    assert len(kept) >= 0.98 * 570


def test_without_labels_everything_stays(spark):
    docs = frame(spark)
    assert language_model.drop_low_quality(docs, spark.createDataFrame([], LABELS)).count() == docs.count()
    assert language_model.quality_report(frame(spark, []), spark.createDataFrame([], LABELS)).collect() == []


def test_leaked_items_are_found(spark):
    draw = random.Random(9)
    kinds = [a + b for a in "bdfgklmnprst" for b in "aeiou"]
    items = [(i, syllables(draw, kinds, draw.randint(8, 50)).capitalize() + ".") for i in range(60)] + [(60, None), (61, ""), (None, "x")]
    docs, wanted = [], set()
    for i in range(120):
        text = syllables(draw, kinds, draw.randint(0, 400))
        if i % 4 == 0:
            item, (a, b) = items[i // 2], (text[: len(text) // 2], text[len(text) // 2 :])
            text = f"{a}, {item[1].upper()} {b}"
            wanted.add((i, item[0]))
        if i % 4 == 1:  # the question alone is no leak
            text += " " + " ".join(items[i // 2][1].split()[:-6])
        docs.append((i, text, None, None, None))
    table = spark.createDataFrame(items, "item_id long, text string")
    found = contamination.find_leaks(frame(spark, docs + [(500, None, None, None, None)]), table).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found if r["item_id"] is not None} == wanted
    left = contamination.drop_leaks(frame(spark, docs), table.where("item_id is not null"))
    assert {r["doc_id"] for r in left.collect()} == set(range(120)) - {d for d, _ in wanted}


def test_several_indexes_find_the_same(spark, monkeypatch):
    rows = [r for r in documents() if r[1] and 30 < len(r[1].split()) < 200]
    items = spark.createDataFrame([(i, " ".join(r[1].split()[5:25])) for i, r in enumerate(rows)], "item_id long, text string")
    whole = {(r["doc_id"], r["item_id"]) for r in contamination.find_leaks(frame(spark), items).collect()}
    monkeypatch.setattr(contamination, "ITEMS", 15)
    assert {(r["doc_id"], r["item_id"]) for r in contamination.find_leaks(frame(spark), items).collect()} == whole
    assert {(r[0], i) for i, r in enumerate(rows)} <= whole


def test_no_items_and_no_documents(spark):
    items = spark.createDataFrame([], "item_id long, text string")
    assert contamination.find_leaks(frame(spark), items).collect() == []
    assert contamination.find_leaks(frame(spark, []), spark.createDataFrame([(1, "a b c")], items.schema)).collect() == []


def vector_rows() -> list[tuple]:
    draw = np.random.default_rng(2)
    rows, centres = [], draw.normal(size=(12, 16))
    for i in range(500):
        centre = centres[draw.integers(12)]
        noise = draw.normal(size=16) * draw.choice([0.0, 0.08, 0.2, 1.0])
        rows.append((i, [float(np.float32(x)) for x in (centre + noise) * draw.choice([1.0, 2.5])], int(draw.integers(3))))
    odd = [None, [], [0.0] * 16, [float("nan")] + [1.0] * 15, [float("inf")] * 16, [None] + [1.0] * 15, [1.0, 2.0], [2.0, 4.0]]
    return [*rows, rows[5], rows[6], (None, rows[7][1], rows[7][2]), (600, rows[5][1], None), *((700 + i, v, 1) for i, v in enumerate(odd))]


@pytest.mark.parametrize("interval", [1_024, 20])
def test_near_vectors(spark, monkeypatch, interval):
    monkeypatch.setattr(vectors, "INTERVAL", interval)
    rows = vector_rows()
    ids = [least_first(r[0]) for r in rows]
    sound = [i for i, r in enumerate(rows) if r[2] is not None and r[1] and None not in r[1] and np.isfinite(r[1]).all() and any(r[1])]
    near = defaultdict(set)
    for i in sound:
        for j in sound:
            if i != j and rows[i][2] == rows[j][2] and len(rows[i][1]) == len(rows[j][1]):
                a, b = np.array(rows[i][1]), np.array(rows[j][1])
                if a @ b / np.sqrt((a @ a) * (b @ b)) >= 0.98:
                    near[i].add(j)
    own = dict(enumerate(ids))
    for _ in range(50):
        for i, others in near.items():
            own[i] = min([own[i], *(own[j] for j in others)])
    wanted = Counter((ids[i], len(near[i]), own[i], ids[i] == own[i]) for i in range(len(rows)))
    found = vectors.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").repartition(4)).collect()
    assert Counter((least_first(r[0]), r[1], least_first(r[2]), r[3]) for r in found) == wanted


def test_no_vectors(spark):
    assert vectors.near_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).collect() == []


def test_spelling_is_judged_by_sequences_of_one_length_however_many_there_are(spark, judged_rows, monkeypatch):
    docs, lengths, train = frame(spark, judged_rows[0][:40]), [], language_model.train

    def recorded(texts, order):
        lengths.append(order)
        return train(texts, order)

    monkeypatch.setattr(language_model, "train", recorded)
    monkeypatch.setattr(type(docs), "count", lambda self: 10**9)
    language_model.Speller(docs, docs)
    assert lengths == [language_model.ORDER]


def test_pairs_are_weighed_and_passed_on_by_one_python_process_a_task(spark, judged_rows):
    """Each further one would hold the words' probabilities once more."""
    model = word_model.WordModel(frame(spark, judged_rows[0][:60]))
    seen = model.weights(F.lit(True), lambda batches: (batch.select(["word"]) for batch in batches), "word long")
    assert seen.count() == model.pairs.count()
    plan = model.weights(F.lit(True))._jdf.queryExecution().executedPlan().toString()
    assert "ArrowEvalPython" not in plan


def test_spelling_is_judged_in_blocks_of_words(spark, judged_rows, monkeypatch):
    docs, sizes, found = frame(spark, judged_rows[0][:60]), [], language_model.Predictor.log_likelihood
    speller = language_model.Speller(docs, docs)
    words = pa.array(sorted({word for row in judged_rows[0] for word in row[1].split()}))
    whole = speller.surprise(words)

    def recorded(self, data, ends, order):
        sizes.append(len(data))
        return found(self, data, ends, order)

    monkeypatch.setattr(language_model.Predictor, "log_likelihood", recorded)
    monkeypatch.setattr(language_model, "TOGETHER", 7, raising=False)
    assert np.array_equal(speller.surprise(words), whole)
    assert max(sizes) <= 7 * (max(map(len, words.to_pylist())) + language_model.ORDER) + language_model.ORDER
    assert speller.surprise(words[:0])[0].tolist() == []
