"""Text operators against plain Python and the tokenizers library, on small made-up rows."""

from __future__ import annotations

import math
import os
import random
import tracemalloc
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from biblioflow.llm import language
from biblioflow.llm.batches import WordMemo
from biblioflow.llm.bpe import Codec, encode_and_decode
from biblioflow.llm.html_text import Tree, density, extract_main_text, main_text, measure
from biblioflow.llm.language import fit_languages, identify_language
from biblioflow.llm.merkle import edited_paragraphs, fingerprint, fingerprint_edits, likeness, segments
from biblioflow.llm.near_text import closest_partners, drop_near_duplicates, group_near_duplicates, parity_map, text_sketches
from biblioflow.llm.packing import Places, pack_documents, pack_histogram
from biblioflow.llm.quality import FEATURES, QUANTILES, binned, fit_quality, score_quality
from biblioflow.llm.token_ids import TextEncoder, encode_joined, library_encoder, word_ends, words_and_marks
from biblioflow.llm.wavelet import WaveletMatrix, read_token_shards, write_token_shards

FILES = os.environ["TOKENIZER_DIR"]
WORDS = "river stone light under the garden while seven birds sang over quiet water and old roofs of a small town".split()


def prose(seed: int, n: int) -> str:
    r = random.Random(seed)
    return " ".join(r.choice(WORDS) + str(r.randint(0, 99)) * (r.random() < 0.3) for _ in range(n))


#: Made up for the tests: null, empty, blank, very long, repeated and special texts.
ODD = [(1, None), (2, ""), (3, " \n "), (4, "a" * 5000), (5, "One  two\n\nthree"), (5, "One  two\n\nthree"),
       (None, "no number"), (7, "<|endoftext|> café ΣΑΣ 12½"), (8, prose(1, 3000))]


@pytest.fixture()
def odd(spark):
    return spark.createDataFrame([(*r, "x") for r in ODD], "doc_id long, text string, ids string")


def encoded(name: str, text: str | None) -> list[int]:
    return Tokenizer.from_file(f"{FILES}/{name}").encode(text or "", add_special_tokens=False).ids


def test_codec_agrees_with_the_library():
    r = random.Random(5)
    for name in ("word_bpe_49k.json", "byte_bpe_50k.json"):
        codec, library = Codec(f"{FILES}/{name}"), Tokenizer.from_file(f"{FILES}/{name}")
        for text in [t or "" for _, t in ODD] + ["".join(r.choice("thereinga") for _ in range(900)) for _ in range(40)]:
            ids = library.encode(text, add_special_tokens=False).ids
            assert codec.encode(text) == ids
            assert "".join(codec.decode(ids)) == library.decode(ids, skip_special_tokens=False)


def test_encode_and_decode_whole_texts(odd):
    rows = encode_and_decode(odd, f"{FILES}/word_bpe_49k.json").collect()
    assert len(rows) == len(ODD)
    for r in rows:
        assert np.frombuffer(r["ids"], "<u4").tolist() == encoded("word_bpe_49k.json", r["text"])


def test_packing_places_every_token_once(odd):
    rows = pack_documents(odd, f"{FILES}/byte_bpe_50k.json", size=64).collect()
    sequences, tokens = defaultdict(list), defaultdict(int)
    for r in rows:
        assert len(r["ids"]) == 4 * r["length"]
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
        tokens[r["doc_id"]] += r["length"]
    for pieces in sequences.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= 64
    want = defaultdict(int)
    for doc_id, text in ODD:
        want[doc_id] += len(encoded("byte_bpe_50k.json", text)) + 1
    assert tokens == want
    assert pack_documents(odd.limit(0), f"{FILES}/byte_bpe_50k.json").count() == 0


def test_packing_plan_with_many_equal_lengths():
    counts = {13: 500, 7: 20, 31: 3}
    places = Places(pack_histogram(counts, 32, least_piece=1))
    used = defaultdict(int)
    for length, n in counts.items():
        for rank in range(n):
            pieces = places.pieces(length, rank)
            assert sum(p[1] for p in pieces) == length
            for _, size, sequence, _ in pieces:
                used[sequence] += size
    total = sum(k * n for k, n in counts.items())
    assert max(used.values()) <= 32 and len(used) == -(-total // 32)


def test_wavelet_matrix_answers():
    ids = np.random.default_rng(0).integers(0, 9, 333)
    matrix = WaveletMatrix.build(ids, 4)
    assert (matrix.all() == ids).all() and [matrix.access(i) for i in range(333)] == ids.tolist()
    for value in range(10):
        places = np.flatnonzero(ids == value)
        assert matrix.rank(value, 100) == (places < 100).sum()
        assert [matrix.select(value, k) for k in range(len(places) + 1)] == [*places, -1]


def test_words_without_their_punctuation_give_the_same_ids():
    draw = random.Random(5)
    signs = ["a", "É", "e", "\u0301", "Σ", "7", "½", ".", ",", "...", "'", "'s", "_", "-", "$$$", "!", "<|endoftext|>", " ", " ", "\n", "\u00a0", "東"]
    texts = ["".join(draw.choice(signs) for _ in range(draw.randrange(30))) for _ in range(5000)]
    ids, sizes = TextEncoder(library_encoder(f"{FILES}/word_bpe_49k.json"), words_and_marks).encode(texts)
    got = np.split(ids, np.cumsum(sizes)[:-1])
    library = Tokenizer.from_file(f"{FILES}/word_bpe_49k.json")
    want = [e.ids for e in library.encode_batch(texts, add_special_tokens=False)]
    assert [g.tolist() for g in got] == want


def test_words_encoded_together_have_the_ids_of_single_words():
    draw = random.Random(6)
    letters = ["the", "ing", "É", "e", "ß", "Σ", "ς", "東", "ا", "ª"]
    words = ["".join(draw.choice(letters) for _ in range(draw.randrange(1, 6))) for _ in range(3000)]
    words[::7] = [draw.choice(["", "7", "a-b", "don't", "e\u0301", "<|endoftext|>", "10.0.0.1"]) for _ in words[::7]]
    encode, calls = library_encoder(f"{FILES}/word_bpe_49k.json"), []

    def counted(strings):
        calls.append(len(strings))
        return encode(strings)

    want = list(encode(words))
    assert list(encode_joined(words, counted, word_ends(f"{FILES}/word_bpe_49k.json"))) == want
    assert sum(calls) < len(words) / 4
    # Without marks, or with more marks than words, every word is encoded on its own.
    words[::500] = ["İİ"] * len(words[::500])  # its lower case has a mark that cuts the word
    want = list(encode(words))
    for ends in (word_ends(f"{FILES}/word_bpe_49k.json"), np.zeros(60_000, bool), np.ones(60_000, bool)):
        assert list(encode_joined(words, encode, ends)) == want
    assert list(encode_joined([], encode, np.ones(60_000, bool))) == []


def test_token_shards_round_trip(spark, odd):
    rows = read_token_shards(spark, write_token_shards(odd, f"{FILES}/word_bpe_49k.json")).orderBy("start").collect()
    assert [r["doc_id"] for r in rows] == [None, 1, 2, 3, 4, 5, 5, 7, 8]
    start, texts = 0, dict(ODD)
    for r in rows:
        want = np.array(encoded("word_bpe_49k.json", texts[r["doc_id"]]) + [2], "<u4")
        assert (r["start"], r["n_tokens"], zlib.crc32(r["ids"])) == (start, len(want), zlib.crc32(want.tobytes()))
        start += len(want)
    assert read_token_shards(spark, write_token_shards(odd.limit(0), f"{FILES}/word_bpe_49k.json")).count() == 0


def test_fingerprints_locate_edits(spark, odd):
    text = "\n".join(prose(i, 60) for i in range(20))
    lines = text.split("\n")
    lines[7] = lines[7].replace("river", "lake")
    other = "\n".join(lines)
    assert edited_paragraphs(fingerprint(text), fingerprint(other)) == [7]
    assert 0.9 < likeness(fingerprint(text), fingerprint(other)) < 1
    assert likeness(fingerprint(""), fingerprint("")) == 1 and likeness(fingerprint(text), fingerprint("")) == 0
    rows = [(i, prose(i, 40 + i)) for i in range(30)]
    got = {r["doc_id"]: r for r in fingerprint_edits(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    for i, own in rows:
        after = rows[i - 1][1]
        assert got[i]["edited"] == own[:len(own) - len(own) // 2] + after[:len(own) // 2]
    assert fingerprint_edits(odd).count() == len(ODD)
    assert fingerprint_edits(odd.limit(0)).count() == 0


def test_near_duplicates_match_pairwise_comparison(spark, odd):
    rows = []
    for group in range(12):
        base = prose(100 + group, 120).split()
        for copy in range(4):
            words = list(base)
            for i in range(copy):
                words[30 * i + 5] = f"edit{copy}{i}"
            rows.append((len(rows), " ".join(words)))
    rows += [(900, prose(100, 120)), (901, None), (902, None), (903, "few words"), (904, "few words"), (905, " ")]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, content string")
    shingles = {i: {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} for i, t in rows if (w := (t or "").split())}
    label = {i: i for i, _ in rows}
    for _ in range(4):
        for a, x in shingles.items():
            for b, y in shingles.items():
                if len(x & y) >= 0.8 * len(x | y):
                    label[a] = label[b] = min(label[a], label[b])
    assert {r["doc_id"]: r["class_id"] for r in group_near_duplicates(docs).collect()} == label
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(i for i, own in label.items() if i == own)
    assert drop_near_duplicates(odd).count() == len(ODD) - 1
    assert drop_near_duplicates(docs.limit(0)).count() == 0


def test_separately_edited_copies_stay_with_their_original(spark):
    # Made-up copies: each is similar to the original, but hardly any two are to each other.
    original = prose(7, 300).split()
    rows = [(0, " ".join(original))]
    for copy in range(1, 1001):
        words = list(original)
        for place in random.Random(copy).sample(range(5, 295, 10), 5):
            words[place] = f"edit{copy}"
        rows.append((copy, " ".join(words)))
    got = group_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(got) == 1001 and {r["class_id"] for r in got} == {0}


def test_short_texts_with_one_more_word_always_meet(spark):
    # Made-up texts of 8 to 12 words, each also with one more word.
    texts = [" ".join(f"w{i}x{k}" for k in range(8 + i % 5)) for i in range(2000)]
    rows = [(f"{i}{end}", t + end) for i, t in enumerate(texts) for end in ("", " more")]
    codes = {r["content"]: set(r["codes"]) for r in text_sketches(spark.createDataFrame(rows, "content string, text string")).collect()}
    assert all(codes[str(i)] & codes[f"{i} more"] for i in range(len(texts)))


def test_no_similar_text_is_without_a_possible_partner():
    # Made-up shingle sets of 1 to 600 shingles, each with copies that lack or add some.
    r = np.random.default_rng(5)
    sets = []
    for n in [1, 2, 5, 60, 110, 128, 140, 600] * 3:
        base = r.integers(0, 1 << 63, n).astype(np.uint64)
        for share in (0, 0.05, 0.1, 0.19, 0.4):
            sets.append(np.concatenate([base[int(n * share / 2):], r.integers(0, 1 << 63, int(n * share / 2)).astype(np.uint64)]))
            sets.append(base[int(n * share):])
    sets.sort(key=len)
    sizes, own = np.array([len(s) for s in sets]), np.arange(len(sets)) % 7
    maps = [np.frombuffer(parity_map(s), np.uint64) for s in sets]
    for side in (np.full(len(sets), 2), np.arange(len(sets)) % 2):
        found = closest_partners(own, side, sizes, maps, 0.8)
        for i, a in enumerate(sets):
            meets = [j for j in range(len(sets)) if own[j] != own[i] and (side[i] == 2 or side[j] != side[i])]
            common = [len(np.intersect1d(a, sets[j])) for j in meets]
            if any(c >= 0.8 * (len(a) + sizes[j] - c) for c, j in zip(common, meets)):
                assert found[i] in meets
    assert (found == -1).any()


def test_every_pair_of_a_bucket_is_compared(spark):
    # Made-up chains: neighbours are similar, the ends are not.
    rows = []
    for chain in range(3):
        words = prose(50 + chain, 200).split()
        for step in range(60):
            words[step * 37 % 200] = words[(step * 37 + 90) % 200] = f"step{step}"
            rows.append((len(rows), " ".join(words)))
    got = group_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["class_id"] for r in got} == {i: i // 60 * 60 for i in range(180)}


def test_languages_of_unseen_texts(spark, odd):
    # Made-up sentences from common words of two languages.
    common = {"en": "the and with house water they have been under this".split(), "de": "der und mit haus wasser sie haben gewesen unter dieses".split()}
    r = random.Random(2)
    rows = [(i, " ".join(r.choices(common[k], k=20)), k) for i, k in enumerate(["en", "de"] * 40)]
    docs = spark.createDataFrame([*rows, (99, None, "en"), (98, "text", None)], "doc_id long, text string, lang string")
    model = fit_languages(docs.where("doc_id < 40"), f"{FILES}/byte_bpe_multi_50k.tiktoken")
    for row in identify_language(docs.where("doc_id >= 40"), model).collect():
        assert row["lang_pred"] == (row["lang"] or row["lang_pred"] if row["text"] else "und") and 0 <= row["score"] <= 1
    assert {x["doc_id"] for x in identify_language(odd, model).where("lang_pred = 'und'").collect()} == {1, 2, 3}
    nothing = fit_languages(docs.limit(0), f"{FILES}/byte_bpe_multi_50k.tiktoken")
    assert {x["lang_pred"] for x in identify_language(odd, nothing).collect()} == {"und"}


def test_word_numbers_hold_the_words_of_one_text_at_a_time():
    memo, text = WordMemo(), prose(3, 2000)
    want = memo.numbers([text.split()])[0].tolist()
    tracemalloc.start()
    numbers, sizes = memo.numbers(text.split() for _ in range(100))
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert numbers.tolist() == want * 100 and sizes.tolist() == [2000] * 100 and most < 5e6


def test_language_scores_hold_the_words_of_few_texts_at_a_time(spark, odd, monkeypatch):
    pieces = [" ", *sorted(set("".join(WORDS)))]
    model = {"languages": ["de", "en"], "pieces": pieces, "probability": np.full((len(pieces) + 2, 2), 0.01)}
    monkeypatch.setattr(language, "add_columns", lambda docs, source, fields, compute: compute())
    score = identify_language(odd, model)
    texts = [prose(i % 7, 400) for i in range(2000)]
    score(texts[:7])
    tracemalloc.start()
    found, shares = score(texts)
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(found) == len(shares) == len(texts) and most < 20e6
    assert [len(column) for column in score([])] == [0, 0]


def test_a_text_takes_a_number_a_feature_however_many_bins_there_are():
    edges = np.tile(np.arange(len(QUANTILES)), (len(FEATURES), 1))
    numbers = binned(np.full((2, len(FEATURES)), 0.5), edges)
    assert numbers.shape == (2, len(FEATURES) + 1) and len(np.unique(numbers)) == len(FEATURES) + 1


def test_quality_learns_from_good_and_unlabelled(spark, odd):
    # Made-up bad texts: shouted words with marks.
    rows = [(i, prose(i, 80) if i % 5 else prose(i, 80).upper().replace(" ", "!! ")) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 5 > 0)) for i in range(0, 300, 2)] + [(1, None)], "doc_id long, quality int")
    model = fit_quality(docs.where("doc_id < 300"), labels)
    scored = score_quality(docs.where("doc_id >= 300"), model).collect()
    assert sum(r["predicted"] == int(r["doc_id"] % 5 > 0) for r in scored) >= 95
    assert score_quality(odd, model).where("score between 0 and 1").count() == len(ODD)
    assert score_quality(odd, fit_quality(docs.limit(0), labels)).count() == len(ODD)


def test_main_text_of_pages(spark):
    # A made-up page with menus, an advert, a sidebar and reader comments.
    page = """<html><head><title>T</title><script>var x = "</p>";</script></head><body><header><h1>Site</h1></header>
      <div class="menu"><a href=a>Home</a> <a href=b>News</a></div><div class="post"><h2>Birds &amp; roofs</h2>
      <p>The birds sang over the quiet   water, and the town slept on.<p>Later the <a href=c>river</a> rose, which nobody saw.
      <div class="ad">Buy now</div><form>Name</form></div><div class="sidebar"><p>Popular today</p></div>
      <div id="comments"><p>What a lovely text, I read it twice and told all my friends about it.</p></div><footer>(c)</footer>"""
    want = ("Birds & roofs\n\nThe birds sang over the quiet water, and the town slept on.\n\nLater the river rose, which nobody saw.")
    assert main_text(page) == want
    pages = spark.createDataFrame([(1, page, "old"), (2, None, "old"), (3, "", None), (4, "<p>" * 3000, "")], "page_id long, html string, text string")
    assert {r["page_id"]: (r["text"], r["n_chars"]) for r in extract_main_text(pages).collect()} == {1: (want, len(want)), 2: ("", 0), 3: ("", 0), 4: ("", 0)}


def test_paragraphs_with_links_stay_and_menus_go():
    page = """<body><article><h1>Title</h1><p>See <a>the first report</a> and <a>the second report</a>.</p>
<div>By <a>Someone</a> in <a>Science</a></div><ul><li><a>Home</a></li><li><a>News</a></li></ul>
<div><a>One</a> | <a>Two</a> | <a>Three</a></div><p>The end.</p></article></body>"""
    assert main_text(page) == "Title\n\nSee the first report and the second report.\n\nBy Someone in Science\n\nThe end."


def test_names_of_layouts_keep_the_article():
    article = "<h1>Title</h1><p>The article itself has a few words.</p><p>And a second paragraph, longer than the first.</p>"
    want = "Title\n\nThe article itself has a few words.\n\nAnd a second paragraph, longer than the first."
    rest = "<div class='sidebar'>Most read today</div><div class='cookie-notice'>We use cookies.</div>"
    for name in ("content has-sidebar", "no-sidebar", "layout sidebar-right", "page with-menu"):
        assert main_text(f"<body><div class='{name}'>{article}{rest}</div></body>") == want
    comments = "<div class='comments'>" + "<p>I liked this article very much indeed.</p>" * 20 + "</div>"
    assert main_text(f"<body><div class='sidebar-right'>{article}</div>{comments}</body>") == want
    assert main_text("<body><div class='cookie-notice'>We use cookies.</div></body>") == ""


def test_densities_match_counting_each_subtree():
    tree = Tree()
    tree.feed("<body><div><p>Some text <a>a link</a></p><p>More <b>bold</b> text</p></div><ul><li><a>x</a></li><li><a>yz</a></li></ul><p></p></body>")
    tree.close()

    def below(node):
        return [node] + [n for p in node.parts if not isinstance(p, str) for n in below(p)]

    def letters(nodes):
        return sum(len(p.replace(" ", "")) for n in nodes for p in n.parts if isinstance(p, str))

    def counted(node):
        return letters(below(node)), letters(n for n in below(node) if n.own_link), len(below(node)), sum(n.tag == "a" for n in below(node)[1:])

    of_body, link_of_body, *_ = counted(tree.body)
    for node in measure(tree.root):
        chars, in_links, tags, links = counted(node)
        assert (node.chars, node.link_chars, node.tags, node.link_tags) == (chars, in_links, tags, links)
        want = 0.0
        if chars:
            base = math.log(chars * max(1, in_links) / max(1, chars - in_links) + chars * link_of_body / of_body + math.e)
            want = chars / tags * math.log(max(1, chars * tags / max(1, in_links) / max(1, links)) + 1) / base
        assert density(node, tree.body) == pytest.approx(want)


def test_likeness_matches_comparing_all_leaves():
    draw = random.Random(3)

    def leaves(text):
        return Counter(s for line in text.splitlines(keepends=True) for s in segments(line))

    for _ in range(30):
        lines = [" ".join(draw.choice("red green blue ochre of a".split()) for _ in range(draw.randrange(12))) + "\n" for _ in range(40)]
        other = list(lines)
        for _ in range(draw.randrange(6)):
            other.insert(draw.randrange(40), "a new line\n")
            del other[draw.randrange(40)]
        a, b = "".join(lines), "".join(other)
        x, y = leaves(a), leaves(b)
        assert "".join(s for line in lines for s in segments(line)) == a
        assert likeness(fingerprint(a), fingerprint(b)) == pytest.approx(2 * (x & y).total() / (x.total() + y.total()))
    assert fingerprint("a  b") != fingerprint("a b") and likeness(fingerprint("a\n"), fingerprint("b\n")) == 0
