"""The text jobs against brute force on small rows, odd ones included."""

from __future__ import annotations

import os
import zlib
from itertools import combinations

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tessella.llm import decontaminate, line_spread, near_dedup, pairwise_quality, piece_lattice, quality_rules, token_files, url_filter, warc
from tessella.llm.connected import connected_components
from tessella.llm.elias_fano import EliasFano
from tessella.session import new_work_dir

WORDS = [f"{a}{b}{c}" for a in "bdfg" for b in "aeiou" for c in ("lt", "rn", "sk")]
SCHEMA = "doc_id bigint, text string, source string, id string, n int"  # also columns the jobs use as names


def prose(seed: int, n: int = 60) -> str:
    rng = np.random.default_rng(seed)
    words = rng.choice(WORDS, n).tolist()
    return " ".join(w.capitalize() + "." if i % 9 == 8 else w for i, w in enumerate(words))


def table(spark, texts, sources=None):
    rows = [(i, t, sources[i] if sources else f"s{i % 3}", "x", i) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


ODD = [None, "", " \n\t ", "a", "é ü 漢字 ▁", "word " * 5000, prose(1), prose(1), prose(1).upper()]


def test_quality_rules(spark):
    twice = prose(2, 10)
    got = quality_rules.judge_quality(table(spark, [*ODD, f"{twice} {twice}", "a# b\na# b\n\n\nc"])).orderBy("doc_id").collect()
    rules = [r["quality_rules"] for r in got]
    assert [r["n_words"] for r in rules[:5]] == [0, 0, 0, 1, 4]
    assert rules[4]["word_chars"] == 5 and rules[5]["n_repeat_words"] == 5000
    assert rules[6] == rules[7] and not rules[6]["base_failed"]
    assert rules[9]["n_repeat_words"] == 20 and rules[9]["base_failed"]
    assert (rules[10]["n_symbols"], rules[10]["n_dup_lines"]) == (2, 1)
    assert got[0].asDict().keys() == {"doc_id", "text", "source", "id", "n", "quality_rules"}


def test_hosts_with_many_failures_are_rejected(spark):
    texts, hosts = ["short"] * 40 + [prose(i) for i in range(60)], ["bad"] * 45 + [f"h{i % 5}" for i in range(55)]
    kept = {r["doc_id"] for r in quality_rules.judge_quality(table(spark, texts, hosts)).where("quality_rules.kept").collect()}
    assert kept == set(range(45, 100))


def test_near_duplicates_equal_brute_force(spark):
    base = prose(5, 80).split()
    rng = np.random.default_rng(3)
    texts = list(ODD)
    for _ in range(60):  # copies with up to four words changed
        copy = list(base)
        for at in rng.integers(0, 80, rng.integers(0, 5)):
            copy[at] = "changed"
        texts.append(" ".join(copy))
    sets = [set(near_dedup.shingle_set(t.encode() if t is not None else None).tolist()) for t in texts]
    root = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
            low, high = sorted((root[a], root[b]))
            root = [low if r == high else r for r in root]
    got = near_dedup.near_duplicates(table(spark, texts)).orderBy("doc_id").collect()
    assert [r["component_id"] for r in got] == root
    assert [r["n_shingles"] for r in got] == [len(s) for s in sets]


def test_components_of_a_chain(spark):
    links = spark.createDataFrame([(i + 1, i) for i in range(30)] + [(50, 40)], "a bigint, b bigint")
    assert {r["node"]: r["component"] for r in connected_components(links).collect()} == {**dict.fromkeys(range(31), 0), 40: 40, 50: 40}


def test_contamination_with_changed_values(spark):
    question = "if the trader Anna buys 12 apples for 3 euros each and sells them to the baker how much does she pay"
    questions = spark.createDataFrame([(1, question), (2, None), (3, "short one")], "item_id bigint, text string")
    changed = question.replace("Anna", "Clara").replace("12", "40")
    got = decontaminate.contaminated(table(spark, [*ODD, f"x {question} y", f"x {changed}", prose(4), "short one"]), questions)
    assert {(r["doc_id"], r["item_id"], r["changed_slots"]) for r in got.collect()} == {(9, 1, 0), (10, 1, 2)}


def test_contamination_by_several_copies_with_other_values(spark):
    question = "if the trader Anna buys 12 apples for 3 euros each and sells them to the baker how much does she pay"
    twice = [question.replace("12", "40"), question.replace("12", "55")]
    story = f"{question} in the end if the baker gives back half of them on the next morning"
    shifted = [story.replace("12", n).replace("how much", "so how much") for n in ("40", "55")]  # neither part alone is enough
    questions = spark.createDataFrame([(1, question), (2, story)], "item_id bigint, text string")
    got = decontaminate.contaminated(table(spark, [" ".join(twice), f"{twice[0]}. {prose(4)} {twice[1]}", " ".join(shifted), prose(5)]), questions)
    found = {(r["doc_id"], r["item_id"], r["changed_slots"]) for r in got.collect()}
    assert found >= {(0, 1, 1), (1, 1, 1), (2, 2, 1)} and {f[0] for f in found} == {0, 1, 2}


def test_contamination_with_names_and_number_words_that_begin_sentences(spark):
    apples = "Anna sold 48 apples to her friends in April. Anna then sold half as many apples in May. How many did she sell in all?"
    cows = "Twelve cows stand on the meadow behind the barn and each of the cows gives milk to seven calves every morning"
    changed = apples.replace("Anna", "Clara").replace("48", "96"), cows.replace("Twelve", "twenty").replace("seven", "three")
    mixed = apples.replace("Anna then", "Clara then").replace("48", "96")  # one name became two
    questions = spark.createDataFrame([(1, apples), (2, cows)], "item_id bigint, text string")
    found = decontaminate.contaminated(table(spark, [*changed, f"{prose(3)} {cows}", mixed, prose(4)]), questions).collect()
    assert {(r["doc_id"], r["item_id"], r["changed_slots"]) for r in found} == {(0, 1, 2), (1, 2, 2), (2, 2, 0)}


def test_boilerplate_lines(spark):
    texts = [*ODD, *[f"{prose(i)}\nAll rights reserved.\n{prose(i + 50)}" for i in range(12)]]
    got = line_spread.remove_boilerplate_lines(table(spark, texts, [f"site{i}" for i in range(len(texts))])).orderBy("doc_id").collect()
    assert [r["text"] for r in got[:9]] == ODD
    assert all("rights" not in r["text"] and r["removed_lines"] == 1 for r in got[9:])


def test_long_lines_are_boilerplate_too_and_copies_stay_whole(spark):
    notice, copy = prose(70, 60), "\n".join([prose(71, 60), "A short line.", prose(72, 60)])
    texts = [f"{prose(i, 80)}\n{notice}" for i in range(12)] + [copy] * 12
    got = line_spread.remove_boilerplate_lines(table(spark, texts, [f"site{i}" for i in range(24)])).orderBy("doc_id").collect()
    assert len(notice) > 200 and [r["text"] for r in got] == [prose(i, 80) for i in range(12)] + [copy] * 12


def test_url_rules_and_learned_verdicts(spark):
    urls = {
        "http://WWW.Example.com/en/1?a": ("www.example.com", "/en/1", "www.example.com/en/", "allow"),
        "http://m.example.com/en/": ("m.example.com", "/en/", "example.com/en/", "block"),
        "https://a.net/fr/x#y": ("a.net", "/fr/x", "net/fr/", "block"), "x.com/a": ("", "", None, "allow"), None: ("", "", None, "allow"),
        "http://casino-bets.org/": ("casino-bets.org", "/", None, "block"), "http://www.library.org/": ("www.library.org", "/", None, "allow"),
    }
    pages = spark.createDataFrame([(u,) for u in urls], "url string")
    for row in url_filter.judge_urls(pages, url_filter.labelled_urls(spark)).collect():
        f = row["url_filter"]
        assert (f["host"], f["path"], f["rule"], f["verdict"]) == urls[row["url"]]


def test_archives_round_trip(spark):
    pages = [(1, "http://a/", "same"), (2, None, "same"), (3, "http://b/\r\nX: y", None), (4, "http://c/", "é" * 90_000)]
    path = new_work_dir(spark, "archive-test")
    warc.archive_pages(spark.createDataFrame(pages, "page_id bigint, url string, html string"), path)
    rows = {r["record_id"]: r for r in warc.read_warc(spark, path).collect()}
    assert (rows["urn:page:1"]["record_type"], rows["urn:page:1"]["refers_to"], rows["urn:page:1"]["payload_bytes"]) == ("revisit", "urn:page:2", 4)
    assert [bytes(rows[f"urn:page:{i}"]["payload"]) for i in (2, 3, 4)] == [b"same", b"", ("é" * 90_000).encode()]
    assert warc.read_warc(spark, path, ["record_id", "record_type"]).where("record_type = 'response'").count() == 3


def test_token_files_equal_whole_text_encoding(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer, start = Tokenizer.from_file(path), 0
    files = token_files.write_token_files(table(spark, ODD), path, new_work_dir(spark, "token-test"))
    for row, text in zip(token_files.read_token_files(files).orderBy("doc_id").collect(), ODD, strict=True):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        assert tuple(row)[1:] == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


@pytest.mark.parametrize("values", [[], [5], [-9, -9, 0, 2**40], list(range(0, 9000, 3))])
def test_elias_fano(values):
    coded = EliasFano.from_bytes(EliasFano.encode(values).to_bytes())
    assert coded.values().tolist() == values == [coded.select(i) for i in range(len(values))]


def best_pieces(text: str, pieces: dict, unknown_score: float) -> list:
    """The pieces of the whole text, without cutting it first; characters that are no piece stand for themselves."""
    best = [(0.0, 0, 0, None)] + [(-np.inf, 0, 0, None)] * len(text)
    for end in range(1, len(text) + 1):
        for start in range(max(0, end - 16), end):
            found = pieces.get(text[start:end], (text[start:end], unknown_score) if end == start + 1 else None)
            if found and best[start][0] + found[1] > best[end][0]:
                best[end] = (best[start][0] + found[1], start, 0, found[0])
    out, end = [], len(text)
    while end:
        out.append(best[end][3])
        end = best[end][1]
    return out[::-1]


def test_pieces_decode_to_the_text_and_score_best(spark, monkeypatch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    with open(path, "rb") as file:
        table_of_pieces = piece_lattice.PieceTable(file.read())
    assert table_of_pieces.longest <= 16
    reader = sentencepiece.SentencePieceProcessor(model_file=path)
    thai = "ภาษาไทยเป็นภาษาที่มีระดับเสียงของคำแน่นอน" * 3
    texts = [*ODD, thai, "internationalisation" * 60, "=" * 3000, "a,b;c... (d) 12.5% 😀😀 it's", prose(2, 300)]
    scores = {i: score for i, score in table_of_pieces.pieces.values()}
    value = lambda ids: sum(scores[i] for i in ids if i in scores)
    for block in (40, piece_lattice.BLOCK):  # small blocks reuse the units of earlier ones and forget them
        monkeypatch.setattr(piece_lattice, "BLOCK", block)
        monkeypatch.setattr(piece_lattice, "KNOWN", 30 if block == 40 else 1_000_000)
        encoded = piece_lattice.encode(table(spark, texts).coalesce(1), path)
        rows = piece_lattice.decode(encoded, path).collect()
        assert sorted(r["doc_id"] for r in rows) == list(range(len(texts)))
        for row in rows:
            text = texts[row["doc_id"]] or ""
            assert row["text"] == text.replace(piece_lattice.SPACE, " ")
            best = best_pieces(reader.normalize(text), table_of_pieces.pieces, table_of_pieces.unknown_score)
            spelled = sum(len(p.encode()) for p in best if isinstance(p, str))
            assert len([i for i in row["ids"] if i not in scores]) == spelled
            assert value(row["ids"]) == pytest.approx(value(best), abs=1e-6)


def test_quality_ranking_on_held_out_documents(spark, small):
    labels = spark.read.parquet(f"{small}/labels.parquet")
    scored = pairwise_quality.document_quality_scores(spark, small).where("held_out").join(labels, "doc_id").collect()
    assert len(scored) > 30 and np.mean([r["predicted"] == r["quality"] for r in scored]) > 0.9


def test_single_documents_are_read_through_their_codes(spark):
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = [*ODD, "a | b", "||", "x|y " * 3, "été | fin", "'s don't|won't"]
    files = token_files.write_token_files(table(spark, texts).repartition(3), tokenizer, new_work_dir(spark, "tokens")).collect()
    library = Tokenizer.from_file(tokenizer)
    seen = {}
    for row in files:
        tokens = token_files.TokenFile(row["path"])
        for i, doc_id in enumerate(tokens.doc_ids.values().tolist()):
            seen[doc_id] = tokens.document(i).tolist()
        tokens.close()
    assert seen == {i: [*library.encode(t or "", add_special_tokens=False).ids, token_files.END_ID] for i, t in enumerate(texts)}


def test_many_copies_too_different_to_link(spark):
    rng = np.random.default_rng(12)
    base = [f"w{i}" for i in range(100)]
    texts = [" ".join(base)]
    for i in range(400):  # most copies change eight words and share too little; some change the same ones
        copy = list(base)
        where = rng.choice(100, 8, replace=False) if i % 10 else np.arange(3, 90, 12) + i // 100
        for w in where:
            copy[w] = f"x{i}-{w}" if i % 10 else f"y{i // 100}-{w}"
        if i % 3 == 0:
            copy[i % 100] = f"z{i}"
        texts.append(" ".join(copy))
    sets = [set(near_dedup.shingle_set(t.encode()).tolist()) for t in texts]
    expected = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        shared = len(sets[a] & sets[b])
        if 100 * shared >= 75 * (len(sets[a]) + len(sets[b]) - shared):
            low, high = sorted((expected[a], expected[b]))
            expected = [low if e == high else e for e in expected]
    got = {r["doc_id"]: r["component_id"] for r in near_dedup.near_duplicates(table(spark, texts)).collect()}
    assert got == dict(enumerate(expected)) and 5 < len(set(expected)) < 395


def test_hosts_of_few_documents_are_not_rejected_by_chance(spark):
    rng = np.random.default_rng(13)
    rows = [(f"h{h}", bool(rng.random() < 0.2)) for h in range(8000) for _ in range(1 + h % 5)]
    judged = spark.createDataFrame(rows, "host string, base_failed boolean")
    assert quality_rules.host_verdicts(judged, "host").count() == 0
    rows = [(f"h{h}", i < (19 if h % 10 == 0 else 2)) for h in range(100) for i in range(20)]
    judged = spark.createDataFrame(rows, "host string, base_failed boolean")
    assert {r["host"] for r in quality_rules.host_verdicts(judged, "host").collect()} == {f"h{h}" for h in range(0, 100, 10)}


def test_quality_without_labels_of_both_kinds():
    for good in (np.zeros(0, bool), np.ones(3, bool), np.zeros(3, bool)):
        features = np.arange(2.0 * len(good)).reshape(-1, 2)
        model = pairwise_quality.fit_pairwise(features, good)
        assert model.score(np.array([[5.0, 1.0], [0.0, 0.0]])) == pytest.approx([pairwise_quality.CUT] * 2)


def test_pipeline_keeps_columns_of_any_name(spark):
    import corpus_pipeline

    names = ["_host", "quality_rules", "removed_lines", "_measures", "_failed", "_out", "a.b"]
    rows = [(i, prose(i), f"s{i % 2}", *range(7)) for i in range(6)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string, " + ", ".join(f"`{n}` int" for n in names))
    for stage in (corpus_pipeline.quality_rules, corpus_pipeline.line_dedup):
        assert sorted(map(tuple, stage(spark, docs, "").collect())) == rows


def test_documents_delivered_twice_stay_once(spark):
    import corpus_pipeline

    rows = [(1, prose(1), "a"), (1, prose(1), "a"), (1, prose(2), "a"), (2, prose(3), "b"), (None, prose(4), "b"), (None, prose(4), "b"), (3, None, "b"), (3, None, "b")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, `a.b` string")
    kept = sorted(map(tuple, corpus_pipeline.near_dedup(spark, docs, "").collect()), key=str)
    assert kept == sorted([*rows[1:6], rows[7]], key=str)


def test_quality_is_learned_from_all_labelled_texts(spark, monkeypatch):
    monkeypatch.setattr(pairwise_quality, "BLOCK_TEXTS", 50)
    documents = spark.range(0, 600, 1, 3).select(F.col("id").alias("doc_id"), F.expr("repeat(concat('word', id % 7, ' '), cast(1 + id * 7 % 601 as int))").alias("text"))
    labels = documents.select("doc_id", F.when(F.col("doc_id") % 100 == 99, 0).otherwise(1).alias("quality"))
    labelled = pairwise_quality.labelled_features(documents, labels)
    rows = labelled.collect()
    assert len(rows) == 600
    model = pairwise_quality.fit_blocks(labelled)
    strengths = model.strength(np.array([r["features"] for r in rows]))
    assert (strengths < model.cut).sum() == 6  # as many as are labelled bad, though most blocks would hold none of these

    monkeypatch.setattr(pairwise_quality, "BLOCK_TEXTS", 1000)
    one, plain = pairwise_quality.fit_blocks(labelled), pairwise_quality.fit_pairwise(np.array([r["features"] for r in rows]), np.array([r["quality"] == 1 for r in rows]))
    assert np.allclose(one.weights, plain.weights, atol=1e-6) and one.cut == pytest.approx(plain.cut)
