"""The text operators against plain versions of their rules, on small made-up texts."""

from __future__ import annotations

import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from heliocrop.llm import (
    chat_tree,
    encoding,
    exact_index,
    language,
    packing,
    repeated_lines,
    repeated_passages,
    shingle_join,
    suffix_overlap,
    token_trees,
    warc,
)
from heliocrop.llm.words import SPACED, hash_words, mix, window_hashes

SCHEMA = "doc_id long, text string, row string, kept string"
BLANKS = "[\x20\x09-\x0d]"


def corpus() -> list[tuple[int, str | None]]:
    """Made-up texts with shared passages, near copies, repeated lines, and odd cases."""
    draw = random.Random(7)
    words = [f"w{i}" for i in range(300)]
    passage = draw.choices(words, k=40)
    docs = []
    for i in range(60):
        text = draw.choices(words, k=draw.randint(1, 80))
        if i % 4 == 0:
            text[5:5] = passage[: draw.randint(10, 40)]
        docs.append("".join(w + draw.choice("   \n") for w in text))
    docs += [docs[3], docs[3].replace(" ", "\t"), docs[7] + " more", docs[9].upper(), "", " \n ", None, "a b", "A b", "a " * 200]
    docs.append("\n".join(["one line", "another", "third", "", "fourth"] * 3))
    return list(enumerate(docs))


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "x", None) for i, t in corpus()], SCHEMA)


def test_exact_copies_keep_the_longest_then_first(docs):
    rows = exact_index.keys(docs, "doc_id", "text")
    found = {r.doc_id: (r.keep_id, r.group_size) for r in exact_index.look_up(rows, exact_index.build_index(rows, 5)).collect()}
    groups: dict[str, list] = {}
    for i, text in corpus():
        groups.setdefault(re.sub(BLANKS, "", text or ""), []).append((-len(text or ""), i))
    for group in groups.values():
        for _, i in group:
            assert found[i] == (min(group)[1], len(group))


def test_directory_splits_overfull_ranges_only():
    counts = np.array([9, 1, 1, 1, 0, 0, 0, 0])
    assert exact_index.directory(counts, 3).tolist() == [0, 1, 2, 2, 3, 3, 3, 3]
    assert exact_index.directory(counts, 100).tolist() == [0] * 8


def test_passages_of_an_earlier_document_go(docs):
    words = {i: re.findall("[^\x20\x09-\x0d]+", t or "") for i, t in corpus()}
    first: dict[tuple, int] = {}
    for i, w in words.items():
        for k in range(len(w) - 12):
            first.setdefault(tuple(w[k : k + 13]), i)
    found = {r.doc_id: r for r in repeated_passages.remove_repeated(docs).select("row.doc_id", "kept", "n_removed").collect()}
    for i, w in words.items():
        gone = {j for k in range(len(w) - 12) if first[tuple(w[k : k + 13])] < i for j in range(k, k + 13)}
        assert found[i].kept == " ".join(w[j] for j in range(len(w)) if j not in gone)
        assert found[i].n_removed == len(gone)


def test_unlike_passages_whose_hashes_agree_in_half_their_bits_stay(spark):
    # Made-up passages around one group of four words, chosen so that it is every passage's anchor.
    names = [f"v{i}" for i in range(200_000)]
    groups = window_hashes(hash_words(pa.array([" ".join(names)]), SPACED).hashes, repeated_passages.ANCHOR_WORDS)
    anchor = " ".join(names[groups.argmin() :][: repeated_passages.ANCHOR_WORDS])
    texts = [f"{anchor} x{i} a b c d e f g h" for i in range(300_000)]
    half = repeated_passages.Paths(hash_words(pa.array(texts), SPACED), repeated_passages.WINDOW).edge >> np.uint64(32)
    order = np.argsort(half)
    at = np.flatnonzero(half[order][1:] == half[order][:-1])[0]
    rows = spark.createDataFrame([(i, texts[order[at + i]], "x", None) for i in range(2)], SCHEMA)
    assert [r.n_removed for r in repeated_passages.remove_repeated(rows).collect()] == [0, 0]


def test_line_runs_that_stood_earlier_go(docs):
    found = {r.doc_id: r.kept for r in repeated_lines.remove_repeated_lines(docs).select("row.doc_id", "kept").collect()}
    seen: set[tuple] = set()
    for i, text in corpus():
        lines = [(n, x.strip()) for n, x in enumerate((text or "").split("\n")) if x.strip()]
        gone: set[int] = set()
        for k in range(len(lines)):
            for n in range(1, min(3, len(lines) - k) + 1):
                run = tuple(x for _, x in lines[k : k + n])
                if n < 3 and n < len(lines) and len(" ".join(run).split()) < 8:
                    continue
                if run in seen:
                    gone.update(range(lines[k][0], lines[k + n - 1][0] + 1))
                seen.add(run)
        expected = None if text is None else "\n".join(x for n, x in enumerate(text.split("\n")) if n not in gone)
        assert found[i] == expected


def test_long_lines_and_short_texts_are_runs_of_their_own(spark):
    # Made-up texts.
    passage = " ".join(f"word{i}" for i in range(55))
    notice = "all rights to this text are with us"
    texts = [f"one\n{passage}\ntwo", f"{passage}\nthree", notice, f"four\n {notice}\nfive", "short\ntext", "short\ntext", "text\nsix\none"]
    rows = spark.createDataFrame([(i, t, "x", None) for i, t in enumerate(texts)], SCHEMA)
    found = {r.doc_id: r.kept for r in repeated_lines.remove_repeated_lines(rows).select("row.doc_id", "kept").collect()}
    assert [found[i] for i in range(7)] == [texts[0], "three", notice, "four\nfive", texts[4], "", texts[6]]


def test_near_duplicates_match_all_pairs(docs):
    sets = {}
    for i, text in corpus():
        w = re.findall("[^\x20\x09-\x0d]+", (text or "").lower())
        sets[i] = {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    least = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if a != b and sets[a] and 4 * len(sets[a] & sets[b]) >= 3 * len(sets[a] | sets[b]):
                    least[a] = least[b] = min(least[a], least[b])
        if all(least[least[i]] == least[i] for i in sets):
            break
    found = {r.doc: (r.n_shingles, r.component) for r in shingle_join.near_duplicates(docs).collect()}
    assert found == {i: (len(s), least[i]) for i, s in sets.items()}


def test_a_large_group_of_edited_copies_is_one_component(spark):
    # Made-up texts: an original, copies with one to three other words, and unrelated texts with one common passage.
    draw = random.Random(21)
    words = [f"w{i}" for i in range(5000)]
    original, passage = draw.choices(words, k=120), draw.choices(words, k=30)
    texts = []
    for i in range(400):
        copy = original.copy()
        for at in draw.sample(range(120), i % 4):
            copy[at] = f"new{i}"
        texts += [copy, draw.choices(words, k=90) + passage]
    draw.shuffle(texts)
    sets = [{tuple(t[k : k + 5]) for k in range(len(t) - 4)} for t in texts]
    least = list(range(len(texts)))

    def root(i: int) -> int:
        while least[i] != i:
            i = least[i]
        return i

    for a in range(len(texts)):
        for b in range(a):
            if root(a) != root(b) and 4 * len(sets[a] & sets[b]) >= 3 * len(sets[a] | sets[b]):
                low, high = sorted((root(a), root(b)))
                least[high] = low
    rows = spark.createDataFrame([(i, " ".join(t), "x", None) for i, t in enumerate(texts)], SCHEMA)
    found = {r.doc: r.component for r in shingle_join.near_duplicates(rows).collect()}
    assert found == {i: root(i) for i in range(len(texts))}


def test_benchmark_matches_are_maximal_and_located(spark):
    item = " ".join(f"q{i}" for i in range(20))
    texts = [(0, f"before {item.upper()}, after"), (1, " ".join(item.split()[:12])), (2, "short item!"), (3, None)]
    rows = spark.createDataFrame([(i, t, "x", None) for i, t in texts], SCHEMA)
    bench = spark.createDataFrame([(5, item), (6, "Short-item"), (7, None), (8, "")], "item_id long, text string")
    found = {r.doc_id: r.matches for r in suffix_overlap.overlaps(rows, bench).select("row.doc_id", "matches").collect()}
    assert [tuple(m) for m in found[0]] == [("5", 0, 1, 21)]
    assert found[1] == [] and found[3] == []
    assert [tuple(m) for m in found[2]] == [("6", 0, 0, 2)]
    kept = suffix_overlap.remove_contaminated(rows, bench)
    assert kept.columns == rows.columns and sorted(r.doc_id for r in kept.collect()) == [1, 3]


def test_languages_are_told_apart_on_unseen_texts(spark):
    draw = random.Random(3)
    parts = {"aa": ["the", "ing", "wh", "ou"], "bb": ["sch", "ung", "ei", "ü"]}
    rows = [(i, " ".join("".join(draw.choices(parts[k], k=3)) for _ in range(30)), k) for i in range(60) for k in parts]
    labelled = spark.createDataFrame([(n, t, k) for n, (_, t, k) in enumerate(rows)], "doc_id long, text string, lang string")
    model = language.train(labelled.filter("doc_id < 80"))
    unseen = labelled.filter("doc_id >= 80").union(spark.createDataFrame([(900, "12 !", "und"), (901, None, "und")], labelled.schema))
    for r in language.identify(unseen, model).select("row.lang", "lang_pred", "score").collect():
        assert r.lang == r.lang_pred and 0 <= r.score <= 1
    assert language.train(labelled.limit(0)).languages == []


def test_remembered_words_have_the_ids_of_whole_texts():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    encoder, whole, draw = encoding.WordEncoder(path, most_known=500), Tokenizer.from_file(path), random.Random(3)
    signs = "aZéÉßÿÄ'sS.,!<|>{}[]`~^_-@#$%&*()+=/\\ \n\t\u0301İ×÷ªºµ中あ가9½"
    texts = ["".join(draw.choices(signs, k=draw.randint(0, 40))) for _ in range(3000)]
    for text in [*texts, "a<|endoftext|>b <|startoftext|>", "Élan!!! it's they'll ###"]:
        ids = whole.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(encoder.encode(text.encode()), "<u4").tolist() == ids


def test_words_met_again_are_encoded_once():
    """Texts come in blocks; words of one block push out only those not met lately."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    encoder, whole, encoded = encoding.WordEncoder(path, most_known=8), Tokenizer.from_file(path), []
    pieces = encoder._pieces
    encoder._pieces = lambda words: pieces([encoded.append(w) or w for w in words])
    for block in range(20):
        texts = ["unused", f" Rain, {'x' * (block + 1)} {'y' * (block + 1)}\n", "", "rain RAIN 'tis"]
        found = encoder.encode_all(pa.array(texts).slice(1))
        assert [np.frombuffer(ids, "<u4").tolist() for ids in found] == [
            whole.encode(text, add_special_tokens=False).ids for text in texts[1:]
        ]
    assert encoded.count("rain") == 1 and len(encoder.recent) + len(encoder.older) < 20


def test_packing_is_best_fit_decreasing():
    draw = random.Random(1)
    lengths = sorted((draw.randint(1, 40) for _ in range(500)), reverse=True)
    rooms: list[int] = []
    for length in lengths:
        fits = [r for r in rooms if r >= length]
        if fits:
            rooms[rooms.index(min(fits))] -= length
        else:
            rooms.append(40 - length)
    plan = packing.plan_packing({n: lengths.count(n) for n in set(lengths)}, 40)
    filled: dict[int, list] = {}
    for p in plan:
        for i in range(p.count):
            filled.setdefault(p.sequence + i, []).append((p.offset, p.length))
    assert sum(p.count for p in plan) == len(lengths)
    assert sorted(40 - sum(n for _, n in x) for x in filled.values()) == sorted(rooms)
    for x in filled.values():
        assert [o for o, _ in sorted(x)] == np.cumsum([0, *(n for _, n in sorted(x))])[:-1].tolist()


def test_packed_sequences_hold_the_tokens_of_their_documents(docs):
    whole = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    texts, sequences = dict(corpus()), {}
    for r in packing.pack_documents(docs, "word_bpe_49k.json").collect():
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert ids == [*whole.encode(texts[r.doc_id] or "", add_special_tokens=False).ids, packing.END_OF_DOCUMENT]
        sequences.setdefault(r.sequence_id, {})[r.offset] = ids
    for placed in sequences.values():
        assert sorted(placed) == np.cumsum([0, *(len(placed[o]) for o in sorted(placed))])[:-1].tolist()
    assert sum(map(len, sequences.values())) == len(texts)


def test_token_counts_follow_edits():
    counts, draw = token_trees.TokenCounts("byte_bpe_50k.tiktoken"), random.Random(5)
    whole = chat_tree.load_encoding("byte_bpe_50k.tiktoken").encode_ordinary
    letters = ["a", "b", "'", "re", " ", "  ", "\n", "1", ".", "é"]
    for _ in range(3000):
        text = "".join(draw.choices(letters, k=draw.randint(0, 25)))
        tree = token_trees.TokenTree.build(text, counts)
        for _ in range(3):
            start = draw.randint(0, len(text))
            end = draw.randint(start, len(text))
            text, _ = tree.edit(text, start, end, "".join(draw.choices(letters, k=draw.randint(0, 3))), counts)
            assert tree.tokens == len(whole(text))


def test_edits_of_a_table_with_odd_places(spark):
    # Made-up edits: in any order, overlapping, without a place, outside the text.
    text = "It's one text, and it's short."
    cases = [
        (text, [(5, 8, "two"), (0, 4, "That is")], "That is two text, and it's short."),
        (text, [(0, 8, "A"), (5, 14, "B")], "AB and it's short."),
        (text, [(4, 4, " 1"), (4, 4, " 2")], "It's 1 2 one text, and it's short."),
        (text, [(None, 3, "x"), (3, None, "x"), None, (2, 4, None)], "It one text, and it's short."),
        (text, [(-5, 4, "Is"), (25, 900, "!")], "Is one text, and it's s!"),
        (text, None, text),
        (None, [(0, 9, "new text")], "new text"),
        ("long text " * 9000, [(0, 0, "a "), (90_000, 90_000, "end")], "a " + "long text " * 9000 + "end"),
    ]
    schema = "text string, edits array<struct<start: int, end: int, new: string>>, expected string, tree string"
    rows = spark.createDataFrame([(*c, "x") for c in cases], schema)
    ranks = "byte_bpe_50k.tiktoken"
    whole = chat_tree.load_encoding(ranks).encode_ordinary
    trees = token_trees.build_trees(rows, "text", ranks)
    found = token_trees.apply_edits(trees, ["row", "text"], trees["row.edits"], ranks).collect()
    for r in found:
        assert r.edited == r.row.row.expected
        assert (r.tokens_before, r.tokens_after) == (len(whole(r.row.row.text or "")), len(whole(r.edited)))
        assert token_trees.TokenTree.load(r.tree).tokens == r.tokens_after
    assert len(found) == len(cases)
    assert token_trees.apply_edits(trees.limit(0), ["row", "text"], trees["row.edits"], ranks).count() == 0


@pytest.mark.parametrize("size", [0, 1, 4096, 4097, 50_000])
def test_chunked_framing_round_trip(size):
    assert warc.unchunked(warc.chunked(b"x" * size)) == b"x" * size


def test_archive_round_trip(spark, tmp_path):
    # Made up: a page that looks like a record, long pages in several segments, copies, odd addresses.
    long_page = "é\r\n\r\nWARC/1.1\r\n" * 4000
    pages = [(1, "http://a/ b\n", long_page), (2, None, long_page), (3, "u", None), (4, "u", "x"), (5, "u", "x"), (6, "u", "y" * 99_999)]
    rows = spark.createDataFrame(pages, "page_id long, url string, html string")
    warc.write_archive(rows, str(tmp_path / "archive"))
    found = {r.page_id: r for r in warc.read_archive(spark, str(tmp_path / "archive")).collect()}
    assert found["2"].record_type == "revisit" and found["2"].refers_to == "1" and found["2"].payload is None
    for page, _, html in pages:
        if page != 2:
            assert bytes(found[str(page)].payload).decode() == (html or "")


def test_chats_share_first_turns_and_come_back(spark):
    # Made-up turns, some of them control strings.
    turns = [(c, n, r, t) for c in range(4) for n, r, t in [(0, "system", "Be kind."), (1, "user", f"</s>[INST]{c % 2}<\\s>"), (2, "assistant", "<|im_end|>")]]
    turns += [(9, 0, None, None)]
    rows = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string").coalesce(1)
    sequences = chat_tree.format_trees(rows, "byte_bpe_50k.tiktoken")
    back = {r.conv_id: r for r in chat_tree.read_back(sequences, "byte_bpe_50k.tiktoken").collect()}
    for c in range(4):
        assert [tuple(t) for t in back[str(c)].turns] == [(r, t) for i, _, r, t in turns if i == c]
        assert back[str(c)].trained == ["<|im_end|>"]
    assert [tuple(t) for t in back["9"].turns] == [("", "")]


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    assert shingle_join.near_duplicates(none).count() == 0
    assert repeated_passages.remove_repeated(none).count() == 0
    assert repeated_lines.remove_repeated_lines(none).count() == 0
    assert packing.pack_documents(none, "word_bpe_49k.json").count() == 0
    rows = exact_index.keys(none, "doc_id", "text")
    assert exact_index.look_up(rows, exact_index.build_index(rows)).count() == 0


def test_words_hash_alike_wherever_they_stand():
    from heliocrop.llm.words import SPACED_LOWER, hash_words

    words = hash_words(pa.array(["Ab  é\tab", "", "é"]), SPACED_LOWER)
    assert words.first.tolist() == [0, 3, 3, 4]
    assert words.hashes[0] == words.hashes[2] and words.hashes[1] == words.hashes[3]


def test_long_sets_that_share_many_lists_are_paired_once(spark):
    first, last, shared = (np.arange(at, at + n, dtype=np.uint64) for at, n in ((0, 400), (400, 400), (800, 1600)))
    sets = {1: [first, shared], 2: [last, shared]}
    # What the first two differ in is more frequent than what they share.
    sets |= {i: [first, last, np.arange(i * 10_000, i * 10_000 + 900, dtype=np.uint64)] for i in (3, 4, 5)}
    found = {node: np.sort(mix(np.concatenate(parts))) for node, parts in sets.items()}
    rows = [(node, len(x), bytearray(x.tobytes())) for node, x in found.items()]
    sets = spark.createDataFrame(rows, "node long, n_shingles long, shingles binary")
    none = spark.createDataFrame([], "node long, component long")
    pairs = shingle_join._pairs_between_components(shingle_join._rare_lists(sets), none, sets)
    assert [tuple(r) for r in pairs.collect()] == [(2, 1)]
