"""Corpus operators on small made-up rows: odd input, plain recomputation, exact round trips."""

import random
import time
import zlib
from collections import defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from pedalgrid.llm import contamination, html_text, language, licenses, near_duplicates, packing, quality, token_counts
from pedalgrid.llm.tokenizing import encode_bytes, tokenizer_path

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
ODD = [None, "", " \n\t", "a", "...", "Ünï cödé\x1c x", "foo  <|endoftext|>  bar", "long text " * 20_000]


def table(spark, texts, lang="en"):
    return spark.createDataFrame([(i, t, lang, None, None) for i, t in enumerate(texts)], SCHEMA)


def sentences(rng, n, words=600):
    return " ".join(f"w{rng.randrange(words)}" for _ in range(n))


def test_near_duplicate_groups_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "GROUP_ROWS", 100)  # so that the common block is divided further
    rng = random.Random(1)
    seeds = [rng.getrandbits(64) for _ in range(8)]
    prints = {s ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 3))) for s in seeds for _ in range(8)}
    prints = list(prints | {0xABCD << 48 | rng.getrandbits(48) for _ in range(150)})
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    nodes = spark.createDataFrame(list(zip(signed, range(len(prints)))), "fingerprint long, node long")
    found = near_duplicates.connected_components(near_duplicates.fingerprint_links(nodes, 3))
    group = list(range(len(prints)))
    for _ in prints:
        before = list(group)
        for i, a in enumerate(prints):
            group[i] = min(group[j] for j, b in enumerate(prints) if (a ^ b).bit_count() <= 3)
        if group == before:
            break
    linked = {i: g for i, g in enumerate(group) if i != g}
    assert {r.node: r.component for r in found.collect()} == linked


def test_simhash_counts_bits_of_whole_text():
    text = "One two THREE four  two three four one two three " * 7
    words = text.lower().split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 3]), seed=42) for i in range(len(words) - 2)]
    expected = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert near_duplicates.simhash(text, 3) % (1 << 64) == expected


def test_near_duplicates_of_odd_rows(spark):
    rows = {r.doc_id: r for r in near_duplicates.near_duplicate_groups(table(spark, ODD + ["a"])).collect()}
    assert {rows[i].component_id for i in (0, 1, 2)} == {0} and rows[8].component_id == rows[3].component_id == 3


def test_token_counts_equal_tokenizer(spark):
    path = tokenizer_path("word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    counted = token_counts.token_counts(table(spark, ODD), path, size=3).collect()
    assert [r.n_tokens for r in sorted(counted)] == [len(tokenizer.encode(t or "", add_special_tokens=False)) for t in ODD]


def test_fast_encoder_gives_the_ids_of_the_tokenizer():
    path = tokenizer_path("byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    odd = ["a<|endoftext|> b", "<|endoftext", "it's  'S \r\n\n x", "\x00\x7f\x85\xa0 é", "½ Ⅷ 漢字", " " * 3_000_000 + "x", "ab" * 50_000]
    for text in [t or "" for t in ODD] + odd:
        assert encode_bytes(path, text) == tokenizer.encode(text, add_special_tokens=False).ids


def test_packed_pieces_give_back_every_document(spark):
    path, size = tokenizer_path("byte_bpe_50k.json"), 64
    tokenizer, rng = Tokenizer.from_file(path), random.Random(2)
    texts = ODD + [sentences(rng, rng.randint(0, 60)) for _ in range(80)]
    pieces = packing.token_pieces(table(spark, texts), path, size).cache()
    placed = packing.pack(pieces, size).collect()
    ids, used = defaultdict(bytes), defaultdict(list)
    for r in sorted(placed, key=lambda r: (r.doc_id, r.start)):
        assert r.start == len(ids[r.doc_id]) // 4 and r.length == len(r.ids) // 4
        ids[r.doc_id] += r.ids
        used[r.sequence_id].append((r.offset, r.length))
    for i, text in enumerate(texts):
        expected = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        assert np.frombuffer(ids[i], "<u4").tolist() == expected
    for parts in used.values():
        ends = np.cumsum([n for _, n in sorted(parts)])
        assert [o for o, _ in sorted(parts)] == [0, *ends[:-1]] and ends[-1] <= size
    digest = packing.pack_documents(table(spark, ["ab"]), path).first()
    assert digest.ids_crc32 == zlib.crc32(np.array([*tokenizer.encode("ab").ids, 1], "<u4").tobytes())


def test_quality_measures_and_verdicts(spark):
    assert quality.measure_text("a b c a b c\nx# y\n\nx# y")[:5] == (10, 12, 2, 1, 6)
    rng = random.Random(3)
    clean = [sentences(rng, 80, 5000) for _ in range(40)]
    junk = [" ".join(w + "###" for w in t.split()) for t in clean[:6]] + ["SHOUT NOW!! " * 40] * 3
    rows = sorted(quality.quality_scores(table(spark, clean + junk + ODD)).select("doc_id", "quality").collect())
    assert [r.quality > 0.5 for r in rows[: len(clean) + len(junk)]] == [True] * len(clean) + [False] * len(junk)


def test_languages_of_held_out_and_odd_texts(spark):
    rng = random.Random(4)
    words = {"en": "the house is over there and with that".split(), "de": "das haus ist dort drüben und mit dem".split()}
    rows = [(i, " ".join(rng.choices(words[lang], k=12)), lang) for i in range(120) for lang in [rng.choice(["en", "de"])]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.train_language_model(docs.where(~language.held_out()))
    found = language.identify_languages(docs, model)
    assert found.where(language.held_out() & (F.col("lang") != F.col("lang_pred"))).count() == 0
    odd = sorted(language.identify_languages(table(spark, ODD), model).select("doc_id", "lang_pred", "score").collect())
    assert [r.lang_pred for r in odd[:3]] == ["und"] * 3 and odd[4].lang_pred == "und"
    assert language.identify_languages(docs, language.LanguageModel([], [])).first().lang_pred == "und"


def test_license_places_and_notices(spark):
    texts = ["All rights reserved. CC BY, cc-by", "x\nReleased under the MIT license!", "released under the license", *ODD]
    rows = sorted(licenses.scan_licenses(table(spark, texts)).collect())
    assert sorted(map(tuple, rows[0].places)) == [("cc-by", 3), ("cc-by", 5), ("reserved", 0)]
    assert [(n.label, n.start, n.length) for n in rows[1].notices] == [("mit", 1, 5)] and rows[2].notices == []
    assert rows[3].n_words == 0 and all(not r.places for r in rows[3:])


def test_license_notices_wrapped_over_lines(spark):
    wrapped = [
        "x = 1\n# Permission is hereby granted, free of charge, to any person obtaining a copy\n"
        "# of this software and associated documentation files (the \"Software\"), to deal",
        "Redistribution and use in source and binary forms, with or without\n"
        "modification, are permitted provided that the following conditions\nare met:",
        " * This Source Code Form is subject to the terms of the Mozilla Public\n * License, v. 2.0. If a copy",
        "released on Monday\n" + "other words " * 20 + "\nunder the bridge\nMIT\nlicense",
    ]
    rows = sorted(licenses.scan_licenses(table(spark, wrapped)).collect())
    assert [[n.label for n in r.notices] for r in rows] == [["mit"], ["bsd"], ["mpl"], []]
    assert [(n.start, n.length) for n in rows[0].notices] == [(2, 20)]


def test_main_text_of_page_without_end_of_head():
    page = "<html><head><title>t</title><meta charset=utf-8><style>p {}</style>%s<body><p>The whole article stands here.</p></body></html>"
    assert [html_text.main_text(page % end) for end in ("", "</head>")] == ["The whole article stands here."] * 2
    assert html_text.main_text("<head><title>t</title><p>The whole article stands here.") == "The whole article stands here."


def test_main_text_keeps_parts_of_the_article_with_marked_names():
    page = """<article><h2 id="search-results">Results of the search</h2><section id="related-work"><p>Earlier work.</p></section>
    <div class="related-posts">Read this too</div></article>"""
    assert html_text.main_text(page) == "Results of the search\n\nEarlier work."


def test_main_text_leaves_out_what_stands_around():
    page = """<html><head><title>t</title></head><body><nav><a href=x>Menu</a></nav><div class="cookie notice">We use</div>
    <article><h1>A &amp; B</h1><p>First   paragraph of the text<br>goes on.<div class=ad>Buy!</div><p>Short.</p></article>
    <section id="comments"><p>I disagree strongly with all of this.</p></section><footer>(c)</footer>"""
    assert html_text.main_text(page) == "A & B\n\nFirst paragraph of the text goes on.\n\nShort."
    assert [html_text.main_text(h) for h in (None, "", "<p>", "<script>x")] == [""] * 4


def test_main_text_keeps_linked_headings_linked_paragraphs_and_short_pages():
    page = "<nav><a>Menu</a></nav><article><h1><a href=x>Title</a></h1><p>First paragraph of the text.</p><p><a>Read on</a></p></article>"
    assert html_text.main_text(page) == "Title\n\nFirst paragraph of the text.\n\nRead on"
    assert html_text.main_text("".join(f"<p>{w}</p>" for w in "abcde")) == "a\n\nb\n\nc\n\nd\n\ne"
    assert html_text.main_text("<div><a>Home</a></div><div><a>News</a></div>") == ""


@pytest.mark.parametrize("piece", ["<a ", "<a '", "<b>", "<p><i>x</u>", "<!", "<script ", "</", "<p>x"])
def test_broken_markup_takes_time_in_proportion(piece):
    start = time.process_time()
    html_text.main_text(piece * (1_000_000 // len(piece)))
    assert time.process_time() - start < 5


def test_numbers_that_are_no_digits_are_no_letters(spark):
    model = language.LanguageModel(["en"], [("en", 0, "the", 5)])
    rows = language.identify_languages(table(spark, ["½", "² Ⅷ", "the ½"]), model).collect()
    assert [r.lang_pred for r in sorted(rows)] == ["und", "und", "en"]


def test_license_words_scattered_over_a_line_are_no_notice(spark):
    prose = "all of the people who had rights to the copyright of this song have since been reserved about its use"
    notice = "copyright 2020 somebody all rights reserved " + "and other words follow here " * 9
    rows = sorted(licenses.scan_licenses(table(spark, [prose, notice, "x " * 30 + "released under the MIT license today"])).collect())
    assert rows[0].notices == [] and "reserved" in [p.label for p in rows[1].places]
    assert [(n.label, n.start, n.length) for n in rows[2].notices] == [("mit", 30, 5)]


def test_contamination_equals_plain_search(spark):
    rng = random.Random(6)
    items = [sentences(rng, n) for n in (12, 20, 33, 33, 50)] + [None, "", "two words"]
    docs = [sentences(rng, 70) for _ in range(20)]
    for i in range(12):
        words = items[i % 5].split()
        if i % 3 == 0:
            words[-1] = "changed"
        docs[i] = " ".join([docs[i], *words, "Two, words!", *docs[i].split()[:9]])
    bench = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = contamination.contaminated_documents(table(spark, docs + ODD), bench).collect()

    def shingles(words):
        return [tuple(words[i : i + 5]) for i in range(len(words) - 4)]

    expected = {}
    for d, text in enumerate(docs):
        all_words = text.lower().replace(",", "").replace("!", "").split()
        for k, item in enumerate(items[:5]):
            words = item.split()
            wanted = shingles(words)
            for at in range(len(all_words) - len(words) + 1):
                left, window = list(wanted), shingles(all_words[at : at + len(words)])
                common = sum(s in left and not left.remove(s) for s in window)
                if common >= 0.8 * (2 * len(wanted) - common):
                    expected[d, k] = max(expected.get((d, k), 0), common / (2 * len(wanted) - common))
    assert {(r.doc_id, r.item_id): r.similarity for r in found} == pytest.approx(expected)


def test_contamination_finds_all_passages_just_similar_enough(spark):
    rng = random.Random(9)
    items = [sentences(rng, 54, 5000) for _ in range(600)]
    docs = []
    for item in items:
        words = item.split()
        words[20] = "changed"  # 45 of 50 shingles stay, a similarity of 45 / 55
        docs.append(" ".join(words))
    bench = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = contamination.contaminated_documents(table(spark, docs), bench).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(i, i) for i in range(len(items))]


def test_pipeline_stages_on_odd_rows_and_on_an_empty_table(spark, tmp_path):
    rng = random.Random(7)
    text = "\n".join(sentences(rng, 40) for _ in range(3))
    bench = spark.createDataFrame([(1, sentences(rng, 30))], "item_id long, text string")
    leak = bench.first().text
    for name, texts in (("odd", [*ODD, text, text + " end", f"{sentences(rng, 50)} {leak}"]), ("empty", [])):
        root = f"{tmp_path}/{name}"
        table(spark, texts).write.parquet(f"{root}/documents.parquet")
        bench.write.parquet(f"{root}/benchmark.parquet")
        kept = {r.doc_id for r in corpus_pipeline.run(spark, root).collect()}
        assert kept == ({3, 5, 6, 7, 8} | ({9} & kept) if texts else set())


def test_pipeline_keeps_documents_without_id_and_one_of_repeated_rows(spark, tmp_path):
    rng = random.Random(8)
    texts = ["\n".join(sentences(rng, 40) for _ in range(3)) for _ in range(6)]
    rows = [(None, t, "en", None, None) for t in texts[:4]] + [(5, texts[4], "en", None, None)] * 2 + [(6, texts[5], "en", None, None)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    bench = spark.createDataFrame([(1, sentences(rng, 30))], "item_id long, text string")
    bench.write.parquet(f"{tmp_path}/benchmark.parquet")
    packed = corpus_pipeline.run(spark, str(tmp_path)).where("start = 0").collect()
    assert sorted(r.doc_id or 0 for r in packed) == [0, 0, 0, 0, 5, 6]
    path = tokenizer_path("byte_bpe_50k.json")
    assert sorted(r.doc_tokens for r in packed) == sorted(len(encode_bytes(path, t)) + 1 for t in texts)


def test_workers_remember_few_of_many_different_words():
    scores = language.WordScores(language.LanguageModel(["de", "en"], [("de", 0, "der", 5), ("en", 0, "the", 5)]))
    letters = str.maketrans("0123456789", "abcdefghij")
    for start in range(0, 300_000, 10_000):
        # Made-up words, each of which stands in one text only.
        text = " ".join(f"{i:06}".translate(letters) for i in range(start, start + 10_000))
        assert scores.predict(f"the {text}")[0] == "en"
    assert len(scores) < 200_000
