"""Filter orders, spelling variants and shards against plain versions of their rules, on made-up rows."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import permutations

import numpy as np
import pytest

from heliocrop.llm import filter_orders, hash_ring, spelling_variants

#: Extra columns have names that the operators use themselves.
DOCS = "doc_id long, text string, lang string, part string, row string, mask int, n int, word string, shard int"


def table(spark, rows):
    return spark.createDataFrame([(i, t, lang, "x", None, 7, 7, "x", 7) for i, t, lang in rows], DOCS)


def filtered_texts() -> list[tuple]:
    draw = random.Random(2)
    texts = ["", None, "CAPITALS", "a # b", " ".join(f"w{i}" for i in range(250)), "same " * 220, "Long " * 210 + "|"]
    texts += [" ".join(draw.choices(["Ab", "c", "d$", "e", "f"] + [f"v{i}" for i in range(400)], k=n)) for n in range(150, 260, 7)]
    return [(i, t, draw.choice(["aa", "bb", None])) for i, t in enumerate(texts + texts[::2] + ["same " * 220] * 30)]


def test_every_order_of_filters_equals_running_it(spark):
    rows = filtered_texts()
    labels = [(i, draw % 2, draw // 2) for i, draw in enumerate(random.Random(4).choices(range(4), k=len(rows) // 2))]
    counts = filter_orders.failure_counts(
        table(spark, rows), spark.createDataFrame([*labels, (None, 1, 1), (3, None, None)], "doc_id long, quality int, toxic int")
    )
    found = {(r.part, r.filter_order, r.step): tuple(r)[3:] for r in filter_orders.order_totals(counts).collect()}
    known = {i: (q, t) for i, q, t in labels}
    fails, seen = {}, set()
    for i, text, _ in rows:
        text = text or ""
        words = re.findall("[^\x20\x09-\x0d]+", text)
        tests = (
            len(words) < 200,
            2 * len(set(words)) < len(words),
            100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
            re.search("[#$%&*|]", text),
            text in seen,
        )
        seen.add(text)
        fails[i] = {name for name, failed in zip("ABCDE", tests, strict=True) if failed}
    assert set(map(len, fails.values())) >= {0, 1, 2, 3}
    for part in ("aa", "bb", ""):
        ids = [i for i, _, lang in rows if (lang or "") == part]
        shapley, expected = Counter(), {}
        for order in permutations("ABCDE"):
            left = ids
            for step, name in enumerate(order, 1):
                gone = [i for i in left if name in fails[i]]
                left = [i for i in left if name not in fails[i]]
                shapley[name] += len(gone)
                marks = [known.get(i, (0, 0)) for i in gone]
                redundant = sum(name in fails[i] for i in ids) - len(gone)
                alone = sum(fails[i] == {name} for i in ids)
                totals = (len(left), len(gone), redundant, alone, sum(q for q, _ in marks), sum(t for _, t in marks))
                expected["".join(order), step] = totals
        assert {k[1:]: v for k, v in found.items() if k[0] == part} == {
            k: (*v, shapley[k[0][k[1] - 1]]) for k, v in expected.items()
        }
    assert len(found) == 3 * 600


def test_removal_ranges_cover_every_order_once():
    for filters in (1, 3, 4):
        orders = list(permutations(range(filters)))
        steps = {(m, rank): [] for m in range(1 << filters) for rank in range(len(orders))}
        for mask, step, low, high in filter_orders.removal_ranges(filters):
            for rank in range(low, high):
                steps[mask, rank].append(step)
        for (mask, rank), found in steps.items():
            assert found == [s for s, f in enumerate(orders[rank]) if mask >> f & 1][:1]


def test_words_are_long_runs_of_letters(spark):
    texts = ["Straßen STRASSEN straßen", "naïveté-naïveté naïvet", "Élevage élevage Élevage", None, "", "日本語 " + "a" * 300_000, "a" * 300_000]
    found = spelling_variants.count_words(table(spark, [(i, t, None) for i, t in enumerate(texts)]))
    assert {r.word: r.n for r in found.collect()} == {"straßen": 2, "naïveté": 2, "Élevage": 2, "a" * 300_000: 2}


def one_letter_apart(a: str, b: str) -> bool:
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def test_variants_are_the_words_one_letter_away(spark):
    draw = random.Random(11)
    # Few letters, so that words have many neighbours, runs of equal letters and common beginnings.
    words = {"".join(draw.choices("aab𝄞é", k=draw.randint(0, 7))): draw.choice([1, 2, 10, 20, 200, 2000, 20_000]) for _ in range(500)}
    words["b" * 5000] = 30
    words["b" * 5001] = 3
    form = {}
    near = {w: [x for x in words if x != w and abs(len(x) - len(w)) < 2 and one_letter_apart(w, x)] for w in words}
    for word, others in near.items():
        best = min(others, key=lambda x: (-words[x], x), default=None)
        if best is not None and words[best] >= 10 * words[word]:
            form[word] = best

    def root(word: str) -> str:
        return root(form[word]) if word in form else word

    rows = spark.createDataFrame(list(words.items()), "word string, n long")
    found = {r.word: tuple(r)[1:] for r in spelling_variants.group_variants(rows).collect()}
    assert found == {w: (form.get(w), root(w), n, len(near[w]), words.get(form.get(w))) for w, n in words.items()}
    assert any(form.get(f) in form for f in form.values())


@pytest.mark.parametrize("slack", [0.0, 0.2])
def test_rows_go_to_the_next_shard_with_room(spark, slack):
    draw = np.random.default_rng(1)
    counts = np.zeros(hash_ring.CELLS, np.int64)
    np.add.at(counts, draw.integers(0, hash_ring.CELLS, 2003), 1)
    counts[77] = 900
    ring, room = hash_ring.nodes(7), hash_ring.capacities(int(counts.sum()), 7, slack)
    expected, filled = [], [0] * 7
    for cell in range(hash_ring.CELLS):
        for rank in range(counts[cell]):
            clockwise = [s for c, s in ring if c >= cell] + [s for _, s in ring]
            shard = next(s for s in clockwise if filled[s] < room[s])
            expected.append((cell, rank, shard, filled[shard]))
            filled[shard] += 1
    ranges = hash_ring.deal_out(counts, 7, slack)
    assert expected == [(r.cell, r.low + i, r.shard, r.slot + i) for r in ranges for i in range(r.high - r.low)]


def test_shards_have_equal_rows_and_come_back_from_files(spark, tmp_path):
    rows = [(i, str(i), None) for i in range(1001)] + [(None, None, None), (5, "5", None), (5, "5", None)]
    placed = hash_ring.assign_shards(table(spark, rows), 10)
    slots: dict[int, list] = {}
    for r in placed.collect():
        slots.setdefault(r.shard, []).append(r.slot)
    assert sorted(map(len, slots.values())) == [100] * 6 + [101] * 4
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    hash_ring.write_shards(placed, str(tmp_path / "shards"), rows_per_file=40)
    back = spark.read.parquet(str(tmp_path / "shards")).select("row.*")
    assert sorted((r.doc_id or -1, r.text or "") for r in back.collect()) == sorted((i or -1, t or "") for i, t, _ in rows)


def test_one_more_shard_moves_few_rows(spark):
    docs = table(spark, [(i, None, None) for i in range(8000)])
    before, after = (
        {r.doc_id: r.shard for r in hash_ring.assign_shards(docs, n, slack=0.25).select("row.doc_id", "shard").collect()}
        for n in (20, 21)
    )
    assert sum(before[i] != after[i] for i in before) < 8000 * 0.1


def test_empty_tables_give_no_rows(spark):
    none = table(spark, []).limit(0)
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_orders.order_totals(filter_orders.failure_counts(none, labels)).count() == 0
    assert spelling_variants.group_variants(spelling_variants.count_words(none)).count() == 0
    assert hash_ring.assign_shards(none, 4).count() == 0
