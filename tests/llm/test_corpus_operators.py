"""Corpus operators against brute force, exact round trips and held-out rows.

All texts and vectors are made up for the tests, odd rows included.
"""

from __future__ import annotations

import heapq
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from marquee.llm import bpe, embedding_dedup, language_id, line_dedup, mixing, neighbours, passages, simhash, toxicity, url_rules
from marquee.llm.shared import connected_components

DOCS = "doc_id long, text string, lang string, source string, n_chars long, print string, runs int"


def documents(spark, texts):
    """Rows with NULL in other columns and with names that the operators use inside."""
    return spark.createDataFrame([(i, t, None, None, None, "x", 1) for i, t in texts], DOCS)


def words(seed, n):
    rng = random.Random(seed)
    return [f"w{rng.randrange(5000)}" for _ in range(n)]


def odd_texts():
    base = words(1, 300)
    near = base[:150] + ["changed"] + base[151:]
    texts = [" ".join(base), " ".join(near), " ".join(words(2, 40) + base[100:180] + words(3, 20)), " ".join(base)]
    texts += [None, "", " \t", "one", "a b ZÄ", " ".join(words(4, 60)), "\n".join([" ".join(words(5, 8))] * 3)]
    return list(enumerate(texts)) + [(3, " ".join(base)), (None, " ".join(base))]


def test_components_join_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (200, 201), (201, 202), (200, 202)]
    found = {r.node: r.root for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    expected = {i: 0 for i in range(41)} | {i: 100 for i in range(100, 160)} | {i: 200 for i in (200, 201, 202)}
    assert found == expected


def test_simhash_groups_equal_brute_force(spark):
    docs = documents(spark, odd_texts())
    rows = simhash.simhash_groups(docs).collect()
    assert len(rows) == docs.count()
    prints = {r.doc_id: r.print % 2**64 for r in rows if r.doc_id is not None}
    root = {i: i for i in prints}
    for _ in prints:
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 4:
                    root[a] = min(root[a], root[b])
    assert {r.doc_id: r.component_id for r in rows if r.doc_id is not None} == root
    assert prints[4] == prints[5] == prints[6] == 0
    kept = simhash.drop_near_copies(docs)
    assert kept.columns == docs.columns and kept.where("doc_id in (0, 3)").count() == 1


def test_bit_planes_find_every_close_pair():
    rng = np.random.default_rng(3)
    prints = rng.integers(0, 2**63, 150, dtype=np.uint64)
    prints[75:] = prints[:75] ^ (np.uint64(1) << rng.integers(0, 63, 75).astype(np.uint64))
    for radius in (0, 1, 4):
        rows, near = simhash.close_rows(prints, radius)
        bits = np.unpackbits(near.view(np.uint8), axis=1, bitorder="little")[:, :150] if len(rows) else np.zeros((0, 150))
        found = {(int(r), int(c)) for r, row in zip(rows, bits) for c in np.flatnonzero(row)}
        distance = np.bitwise_count(prints[:, None] ^ prints[None, :])
        assert found == {(int(a), int(b)) for a, b in np.argwhere(distance <= radius) if a != b}


def test_repeated_passages_equal_brute_force(spark):
    docs = odd_texts()
    got = passages.without_repeats(documents(spark, docs), length=50).collect()
    first = {}
    for i, text in docs:
        tokens = (text or "").split() if i != 8 else ["a b", "ZÄ"]
        for k in range(len(tokens) - 49 if i is not None else 0):
            key = tuple(tokens[k : k + 50])
            first[key] = min(first.get(key, i), i)
    texts = dict(docs)
    for row in got:
        tokens = ["a b", "ZÄ"] if row.doc_id == 8 else (texts[row.doc_id] or "").split()
        gone = set()
        for k in range(len(tokens) - 49 if row.doc_id is not None else 0):
            if first[tuple(tokens[k : k + 50])] < row.doc_id:
                gone.update(range(k, k + 50))
        assert (row.n_words, row.n_removed) == (len(tokens), len(gone))
        assert row.kept_text == " ".join(t for k, t in enumerate(tokens) if k not in gone)
    assert sum(r.n_removed for r in got) > 300


def test_lines_one_word_apart_go_and_the_earliest_stays(spark):
    texts = [
        (1, "Page three of the long report\n\nunique words stand here alone"),
        (2, "page four of the long report \nPage three of the long report\nshort one"),
        (3, "Page three of the very long report\nother unique text of five words\nshort two"),
        (4, "three Page of the long report\nof the long report\nPage three of the long"),
        (5, None),
        (6, ""),
        (7, "short one"),
    ]
    docs = documents(spark, texts)
    got = {r.doc_id: (r.text, r.n_removed) for r in line_dedup.without_repeated_lines(docs).collect()}
    assert got == {
        1: (texts[0][1], 0), 2: ("short one", 2), 3: ("other unique text of five words\nshort two", 1),
        4: ("three Page of the long report\nof the long report", 1), 5: (None, 0), 6: ("", 0), 7: ("", 1),
    }
    twice = docs.union(docs)
    assert line_dedup.without_repeated_lines(twice).where("n_removed > 0").count() == 8


def test_tokens_equal_the_library_and_decode_to_the_text(spark):
    tiktoken = pytest.importorskip("tiktoken")
    path = bpe.default_ranks_path()
    library = tiktoken.Encoding("t", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=bpe.read_ranks(path), special_tokens={})
    texts = ["", None, "it's  a \n\n test ", "aaaaaaaaaaaaaaaaaaaaa", "über 中文 \U0001f600!", " x", "x\t y", "don't, stop.", "<|endoftext|>"]
    docs = documents(spark, list(enumerate(texts)))
    ids = bpe.tokenised(docs)
    rows = ids.select("doc_id", "token_ids", "n_tokens", bpe.decode(spark, F.col("token_ids"), path).alias("back")).collect()
    for row in rows:
        text = texts[row.doc_id] or ""
        assert np.frombuffer(row.token_ids, "<u4").tolist() == library.encode_ordinary(text)
        assert bytes(row.back) == text.encode()


def test_edits_and_appends_encode_like_the_whole():
    merges = bpe.Merges(bpe.read_ranks(bpe.default_ranks_path()))
    rng = random.Random(5)
    table = bpe.PrefixEncoding(merges, b"the weather in the north")
    for _ in range(200):
        a = rng.randrange(len(table.data) + 1)
        b = min(len(table.data), a + rng.randrange(4))
        table.replace(a, b, bytes(rng.choice(b"aehnrt ") for _ in range(rng.randrange(5))))
        table.append(b"er"[: rng.randrange(3)])
        assert table.ids() == bpe.PrefixEncoding(merges, table.data).ids()


def test_automaton_finds_every_term_within_the_bound():
    terms = {"weather": 2.0, "whether": 1.0, "feather": 1.5}
    rng = random.Random(2)

    def distance(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            row, last = [i], row
            for j, y in enumerate(b, 1):
                row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
        return row[-1]

    automaton = toxicity.SpellingAutomaton(terms, 2)
    for _ in range(500):
        word = "".join(rng.choice("weathrf") if rng.random() < 0.3 else c for c in rng.choice(sorted(terms)))[: rng.randrange(4, 9)]
        assert dict(automaton.read(word)) == {t: distance(word, t) for t in terms if distance(word, t) <= 2}


def test_toxicity_catches_misspelling_and_spares_quotation(spark):
    clean = [" ".join(words(i, 30)) for i in range(150)]
    toxic = [" ".join(words(i, 15) + ["grumblehead"] + words(i + 1, 15)) for i in range(200, 240)]
    docs = documents(spark, list(enumerate(clean + toxic)))
    labels = docs.select("doc_id", (F.col("doc_id") >= 150).cast("int").alias("toxic"))
    model = toxicity.train(docs, labels)
    asked = ["you grumblehaed", 'he said the word "grumblehead" aloud', "a fine day", None, ""]
    found = documents(spark, list(enumerate(asked))).select("doc_id", toxicity.toxicity(spark, model, F.col("text")).alias("s")).collect()
    score = {r.doc_id: r.s for r in found}
    assert score[0] > 0.5 > score[2] == score[3] == score[4] and score[1] < score[0]


@pytest.mark.parametrize("clean", [12, 60])
def test_few_labelled_texts_still_rank_toxic_ones_first(spark, clean):
    # Made-up insults in made-up texts.
    insults = ["grumblehead", "snotweasel"]
    texts = [" ".join(words(i, 30)) for i in range(clean)]
    texts += [" ".join(words(i, 15) + [insults[i % 2]] + words(i + 1, 15)) for i in range(200, 212)]
    docs = documents(spark, list(enumerate(texts)))
    model = toxicity.train(docs, docs.select("doc_id", (F.col("doc_id") >= clean).cast("int").alias("toxic")))
    asked = [" ".join(words(i, 30) + ([insults[i % 2]] if i % 4 < 2 else [])) for i in range(400, 420)]
    found = documents(spark, list(enumerate(asked))).select("doc_id", toxicity.toxicity(spark, model, F.col("text")).alias("s")).collect()
    score = {r.doc_id: r.s for r in found}
    assert min(score[i] for i in score if i % 4 < 2) > max(score[i] for i in score if i % 4 >= 2)


def test_more_terms_never_lower_the_score():
    # Strengths that, by chance, are higher in the clean texts.
    whole, thinned, _ = toxicity.fit_curve(np.array([[1.0, 0.9], [0.0, 0.0], [3.0, 2.0], [2.0, 1.9]] * 20), np.array([1.0, 1.0, 0.0, 0.0] * 20))
    assert whole > 0 and thinned > 0


def test_languages_are_told_apart_on_rows_not_learned_from(spark):
    syllables = {"aa": "ka lo mi ta re".split(), "bb": "sch ung eit pf ber".split()}
    def text(lang, seed):
        rng = random.Random(seed)
        return " ".join("".join(rng.choices(syllables[lang], k=3)) for _ in range(20))
    rows = [(i, text(lang, i), lang) for i, lang in enumerate(["aa", "bb"] * 60)] + [(500, None, "aa"), (501, "x", None)]
    model = language_id.train(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    asked = [(i, text(lang, i), lang) for i, lang in enumerate(["aa", "bb"] * 10, 1000)] + [(1, None, "und"), (2, "", "und"), (3, "123 !", "und")]
    asked = spark.createDataFrame(asked, "doc_id long, text string, lang string")
    found = asked.select("lang", language_id.predict(model, F.col("text")).alias("p")).select("lang", "p.*").collect()
    assert all(r.lang == r.lang_pred and 0 <= r.score <= 1 for r in found)


def vectors(spark):
    rng = np.random.default_rng(1)
    rows = rng.standard_normal((700, 16))
    rows[300:340] = rows[0] + rng.standard_normal((40, 16)) * 0.05
    rows[340:345] = rows[1]
    table = [(i, i % 2 if i < 300 else 0, [float(x) for x in v]) for i, v in enumerate(rows)]
    odd = [(900, 0, None), (901, 0, [0.0] * 16), (902, 0, [float("nan")] * 16), (903, None, table[5][2]), (904, 0, [None] + [1.0] * 15)]
    return spark.createDataFrame(table + odd, "id long, label int, vector array<double>"), rows, [r[1] for r in table]


def test_nearest_vectors_reach_the_recall(spark):
    table, rows, _ = vectors(spark)
    unit = np.vstack([rows, rows[5]]) / np.linalg.norm(np.vstack([rows, rows[5]]), axis=1, keepdims=True)
    ids = np.array([*range(700), 903])
    found = {}
    for r in neighbours.nearest(table, F.col("id") % 50 == 0).collect():
        found.setdefault(r.query_id, {})[r["rank"]] = r.id
    hits = 0
    for q in range(0, 700, 50):
        score = unit @ unit[q]
        score[q] = -2
        hits += len(set(ids[np.argsort(-score)[:5]]) & set(found[q].values()))
        assert sorted(found[q]) == [1, 2, 3, 4, 5]
    assert set(found) == set(range(0, 700, 50)) and hits >= 0.9 * 5 * 14
    assert neighbours.nearest(table.limit(0), F.lit(True)).count() == 0


@pytest.mark.parametrize("copies", [1, 20])
def test_leaves_come_in_the_order_of_one_queue(copies):
    rows = np.repeat(np.random.default_rng(2).standard_normal((400 // copies, 8)), copies, axis=0)
    forest = neighbours.fit_forest(rows, 3000, trees=3)
    for row in rows[::40]:
        sides, queue, expected = forest.normals @ row - forest.cuts, [(0.0, tree, 0) for tree in range(3)], []
        while queue:
            wrong, tree, node = heapq.heappop(queue)
            if node >= 2**forest.depth - 1:
                expected.append(tree * 2**forest.depth + node - (2**forest.depth - 1))
            else:
                heapq.heappush(queue, (max(wrong, sides[tree, node]), tree, 2 * node + 1))
                heapq.heappush(queue, (max(wrong, -sides[tree, node]), tree, 2 * node + 2))
        assert forest.nearest_leaves(row, 9).tolist() == expected[:9] and forest.nearest_leaves(row, 99).tolist() == expected


def test_vectors_are_stored_once_and_not_shuffled_to_learn_their_block(spark, monkeypatch):
    kept, settled = {}, neighbours.settled
    monkeypatch.setattr(neighbours, "settled", lambda df, label: kept.setdefault(label, []).append(df) or settled(df, label))
    table, rows, _ = vectors(spark)
    neighbours.nearest(table, F.col("id") % 50 == 0)
    assert kept["leaves"][0].count() == len(rows) + 1
    for search in kept["neighbours"]:
        joins = re.findall("Join Inner, .*leaf.*", search._jdf.queryExecution().optimizedPlan().toString())
        assert joins and all("strategy=broadcast" in join for join in joins)


def test_leaves_are_compared_on_arrow_tables(spark):
    rows = [(1, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [2.0, 0.0]), (3, [1.0, 1.0]), (4, [-1.0, 0.0]), (5, [3.0, 0.0])]
    base = spark.createDataFrame([(0, 0, *r) for r in rows] + [(1, 0, 6, [1.0, 0.0])], "leaf int, block int, id int, vector array<float>")
    asked = spark.createDataFrame([(1, [1.0, 0.0], [0, 2]), (3, [1.0, 1.0], [0])], "id int, vector array<float>, leaves array<int>")
    blocks = spark.createDataFrame([(0, 1), (1, 1), (2, 1)], "leaf int, blocks int")
    got = neighbours._searched(asked, base, blocks, None, 0, 2, 2)
    assert "FlatMapCoGroupsInArrow" in got._jdf.queryExecution().optimizedPlan().toString()
    assert sorted((r.query_id, r.id, round(r.score, 9)) for r in got.collect()) == [(1, 2, 1.0), (1, 5, 1.0), (3, 1, 0.707106781), (3, 2, 0.707106781)]
    found = spark.createDataFrame([(3, 2, 0.9)], "query_id long, rank int, score double")
    assert {r.query_id for r in neighbours._searched(asked, base, blocks, found, 0, 2, 2).collect()} == {1}


def test_vector_links_equal_brute_force(spark):
    table, rows, labels = vectors(spark)
    unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    linked = (unit @ unit.T >= 0.93) & (np.array(labels)[:, None] == np.array(labels)[None, :])
    np.fill_diagonal(linked, False)
    got = {r.id: r for r in embedding_dedup.near_duplicate_vectors(table).collect()}
    assert [got[i].n_links for i in range(700)] == linked.sum(axis=1).tolist()
    assert all(got[i].component_id == min([i, *np.flatnonzero(linked[i])]) for i in range(700))
    assert all(got[i].n_links == 0 and got[i].kept for i in (900, 901, 902, 903, 904))


def vector_table(spark, rows):
    return spark.createDataFrame([(i, 1, [float(x) for x in row]) for i, row in enumerate(rows)], "id long, label int, vector array<double>")


def test_a_group_larger_than_a_block_is_one_component(spark):
    rows = np.ones(8) + 1e-4 * np.random.default_rng(3).standard_normal((1500, 8))
    got = embedding_dedup.near_duplicate_vectors(vector_table(spark, rows)).collect()
    assert {(r.n_links, r.component_id) for r in got} == {(1499, 0)} and sum(r.kept for r in got) == 1


def test_one_weak_link_joins_two_dense_groups(spark):
    rng = np.random.default_rng(4)
    left, right = np.eye(8)[0], np.eye(8)[0] * 0.9 + np.eye(8)[1] * np.sqrt(1 - 0.81)
    rows = np.vstack([c + 0.02 * rng.standard_normal((30, 8)) for c in (left, right)])
    unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.93
    assert linked[:30, 30:].any() and linked[:30, :30].all() and linked[30:, 30:].all()
    got = {r.id: r for r in embedding_dedup.near_duplicate_vectors(vector_table(spark, rows)).collect()}
    assert all(got[i].component_id == 0 and got[i].n_links == linked[i].sum() - 1 for i in range(60))


def test_comparing_everything_after_failed_searches_finds_every_link(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "BLOCK", 64)
    rng = np.random.default_rng(6)
    rows = np.repeat(rng.standard_normal((100, 8)), 3, axis=0) + 0.15 * rng.standard_normal((300, 8))
    unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.93
    reached = np.linalg.matrix_power(linked.astype(float), 64) > 0
    expected = {i: (int(linked[i].sum()) - 1, int(np.flatnonzero(reached[i])[0])) for i in range(300)}
    assert len({component for _, component in expected.values()}) < 300
    got = embedding_dedup.near_duplicate_vectors(vector_table(spark, rows), searches=0).collect()
    assert {r.id: (r.n_links, r.component_id) for r in got} == expected


def test_a_large_group_does_not_hide_lost_pairs(spark):
    rng = np.random.default_rng(5)
    pairs = np.repeat(rng.standard_normal((20, 64)), 2, axis=0)
    rows = np.vstack([np.ones((200, 64)), pairs]) + 1e-3 * rng.standard_normal((240, 64))
    nodes = vector_table(spark, rows).withColumn("copies", F.lit(1).cast("long"))
    counts = spark.createDataFrame([(i, 199) for i in range(200)], "id long, links long")
    assert embedding_dedup._audited_recall(nodes, counts, 0.93) == pytest.approx(200 / 240)


def test_longest_url_rule_decides(spark):
    urls = ["http://a.com/x", "https://www.Example.com/en/1?q", "https://m.example.com/en/1", "http://com", "http://notexample.net/es/1", "http://x.org/", None, "no scheme", "http://a.com/x"]
    pages = spark.createDataFrame([(i, u, None) for i, u in enumerate(urls)], "page_id long, url string, rule string")
    rules = [("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"), ("block", "net/es/"), ("block", "unseen.org/")]
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_rules.judged_urls(pages, rules).collect()}
    assert got == {
        0: ("a.com", "/x", "com/", "allow"), 1: ("www.example.com", "/en/1", "www.example.com/en/", "allow"),
        2: ("m.example.com", "/en/1", "example.com/en/", "block"), 3: ("com", "", None, "allow"),
        4: ("notexample.net", "/es/1", "net/es/", "block"), 5: ("x.org", "/", None, "allow"),
        6: ("", "", None, "allow"), 7: ("", "", None, "allow"), 8: ("a.com", "/x", "com/", "allow"),
    }


def test_raking_meets_every_margin(spark):
    cells = spark.createDataFrame([(s, l, 10 + 7 * i * j) for i, s in enumerate("abc") for j, l in enumerate("xyz", 1)], "source string, lang string, tokens long")
    target = lambda name, values: spark.createDataFrame(values, f"{name} string, share double")
    fitted = mixing.raked(cells, {"source": target("source", [("a", 1.0), ("b", 2.0), ("c", 1.0)]), "lang": target("lang", [("x", 1.0), ("y", 1.0), ("z", 2.0)])})
    total = cells.agg(F.sum("tokens")).first()[0]
    sums = {r[0]: r[1] / total for m in ("source", "lang") for r in fitted.groupBy(m).agg(F.sum("weight")).collect()}
    assert sums == pytest.approx({"a": 0.25, "b": 0.5, "c": 0.25, "x": 0.25, "y": 0.25, "z": 0.5}, abs=2e-3)


def test_mixing_few_sources_takes_few_jobs(spark):
    cells = spark.createDataFrame([(s, l, t, 10 + 7 * i * j * (t + 1)) for i, s in enumerate("abcd") for j, l in enumerate("xyz", 1) for t in range(3)], "source string, lang string, topic int, tokens long")
    targets = {m: mixing.tempered_targets(cells, m) for m in mixing.MARGINS}
    spark.sparkContext.setJobGroup("raking", "raking")
    try:
        mixing.raked(cells, targets).collect()
        jobs = spark.sparkContext.statusTracker().getJobIdsForGroup("raking")
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert 0 < len(jobs) < 40


def test_cells_fitted_at_once_or_by_joins_weigh_the_same(spark, monkeypatch):
    rows = [(s, l, 7 * i * j) for i, s in enumerate("abc") for j, l in enumerate("xyz", 1)] + [(None, "x", 5), ("d", "x", 9)]
    cells = spark.createDataFrame(rows, "source string, lang string, tokens long")
    targets = {"source": spark.createDataFrame([("a", 1.0), ("b", 2.0), ("c", 1.0)], "source string, share double"), "lang": mixing.tempered_targets(cells, "lang")}
    weights = lambda: {(r.source, r.lang): r.weight for r in mixing.raked(cells, targets).collect()}
    at_once = weights()
    monkeypatch.setattr(mixing, "FEW_CELLS", 0)
    assert at_once == pytest.approx(weights()) and at_once["d", "x"] == 0


def test_language_means_cover_all_documents(spark):
    texts = [" ".join(words(i, 5)) for i in range(3000)]
    langs = ["rare" if i % 1500 == 7 else "common" for i in range(3000)]
    docs = spark.createDataFrame(list(zip(range(3000), langs, texts)), "doc_id long, lang string, text string")
    means, _ = mixing.fit_topics(docs.select("doc_id", "lang", mixing.measured(spark, F.col("text"), bpe.default_ranks_path()).alias("m")).select("doc_id", "lang", "m.profile"))
    counter = mixing.TokenCounter(bpe.read_ranks(bpe.default_ranks_path()))
    expected = np.array([mixing.topic_vector(counter.ids(text)) for text in texts])
    assert set(means) == {"rare", "common"}
    assert all(np.allclose(means[lang], expected[np.array(langs) == lang].mean(axis=0), atol=1e-6) for lang in means)


def test_mixing_weighs_documents_by_their_tokens(spark):
    docs = documents(spark, [(0, "one two three"), (1, "Ünïcödé 漢字"), (2, None), (3, ""), (4, " " * 1_000_000)])
    expected = {r.doc_id: r.n_tokens for r in bpe.tokenised(docs).collect()}
    assert {r.doc_id: r.tokens for r in mixing.mixed(docs).collect()} == expected


def test_the_token_stage_decodes_every_text(spark):
    import corpus_pipeline

    docs = documents(spark, odd_texts())
    got = corpus_pipeline.tokenise(spark, docs, "")
    assert got.where("decodes_to_text").count() == docs.count()


def test_every_stage_takes_odd_and_empty_tables(spark):
    import corpus_pipeline

    odd = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", "documents.parquet"))
    strange = spark.createDataFrame([(None, "some text", None, None, None), (9001, None, None, None, None), (9002, "", "en", "s", 0)], odd.schema)
    for docs in (odd.union(strange).union(strange), odd.limit(0)):
        for _, stage in corpus_pipeline.STAGES[:-1]:
            result = stage(spark, docs, "")
            assert result.columns == docs.columns and result.count() <= docs.count()
        assert corpus_pipeline.tokenise(spark, docs, "").count() == docs.count()


def test_texts_without_spaces_leave_no_words_behind():
    paragraphs = ["x " + "漢字" * 800 + str(k) for k in range(50)]
    encoder = bpe.TextEncoder(bpe.read_ranks(bpe.default_ranks_path()))
    encoder.encode_all(paragraphs)
    known = {}
    toxicity.text_strength(" ".join(paragraphs), toxicity.Lexicon({"weather": 1.0}), known)
    assert max(map(len, [*encoder.words, *known])) <= 64


def test_line_counts_do_not_clash_with_columns(spark):
    import corpus_pipeline

    rows = [(1, "same line here", 14, "a", "b", "c"), (2, "same line here\nother", 20, "a", "b", "c")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars long, n_lines string, n_removed string, _gone string")
    kept = corpus_pipeline.drop_repeated_lines(spark, docs, "")
    assert sorted(tuple(r) for r in kept.collect()) == [rows[0], (2, "other", 5, "a", "b", "c")]
    assert {(r.doc_id, r.n_lines, r.n_removed) for r in line_dedup.without_repeated_lines(docs).collect()} == {(1, 1, 0), (2, 2, 1)}
