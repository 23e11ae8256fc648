"""Document operators against plain versions of what they compute; all texts are made up for the tests."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from churnspark.llm import (chat, decontamination, languages, main_text, packing, personal_data, quality_model,
                            quality_rules, similar, token_store, tokens)
from churnspark.session import fresh_store_path

WORD = re.compile(r"[^\x20\x09-\x0D]+")
ODD = ["", None, "a   def", "  a  b\n\n c \n", "word,,;word.'s it's 12,3 , été, é! <|endoftext|> x", "\x1c a\x1d b",
       "á b ́c", " ", "ok\t\tok\r\n x", "日本語、　テスト x", "x   y", "x" * 5000, "one two three " * 900]


def documents(spark, texts):
    rows = [(i, t, "en", "s", 0, 1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, row long")


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_token_ids_equal_the_tokenizers(name):
    definition = tokens.tokenizer_json(name)
    plain = Tokenizer.from_str(definition)
    plain.encode_special_tokens = True
    found = [ids[a:b].tolist() for _, ids, at in tokens.encoded(pa.array(ODD), definition) for a, b in zip(at, at[1:])]
    assert found == [plain.encode(x or "", add_special_tokens=False).ids for x in ODD]


def test_packing_is_gapless_and_full(spark):
    placed = packing.pack_documents(documents(spark, ODD * 3)).collect()
    rows = defaultdict(list)
    for r in placed:
        rows[r.sequence_id].append((r.offset, r.length))
    for parts in rows.values():
        ends = np.cumsum([0] + [n for _, n in sorted(parts)])
        assert [a for a, _ in sorted(parts)] == ends[:-1].tolist() and ends[-1] <= packing.CAPACITY
    assert len(rows) == -(-sum(r.length for r in placed) // packing.CAPACITY)
    assert packing.pack_documents(documents(spark, ODD).limit(0)).count() == 0


@pytest.mark.parametrize("lengths", [[5, 5, 4, 3, 3], [10, 9, 1], [7]])
def test_fullest_is_the_best_sum(lengths):
    sums = {sum(x for k, x in enumerate(lengths) if mask >> k & 1) for mask in range(1 << len(lengths))}
    for room in range(12):
        chosen = packing.fullest(Counter(lengths), room)
        assert sum(x * n for x, n in chosen.items()) == max(s for s in sums if s <= room)
        assert all(n <= lengths.count(x) for x, n in chosen.items())


@pytest.mark.parametrize("bits", [False, True])
def test_token_store_round_trip(spark, bits):
    path, definition = fresh_store_path(spark, "tokens"), tokens.tokenizer_json("word_bpe_49k.json")
    token_store.write_token_store(documents(spark, ODD), path, definition, bits=bits)
    rows = {r.doc_id: r for r in token_store.read_token_store(spark, path).collect()}
    plain = Tokenizer.from_str(definition)
    plain.encode_special_tokens = True
    for i, text in enumerate(ODD):
        want = plain.encode(text or "", add_special_tokens=False).ids + [1]
        assert np.frombuffer(rows[i].ids, "<u4").tolist() == want and rows[i].n_tokens == len(want)


def test_quality_rules(spark):
    shared = "this line stands below many different pages of one host"
    body = lambda k: " ".join(f"w{k}x{i}" for i in range(60))
    texts = [f"{body(k)}\n{shared}" for k in range(25)] + [body(99)] * 40 + ["again and again " * 40, None, ""]
    texts.append("\n".join([shared] * 12))
    docs = documents(spark, texts)
    rows = {r.doc_id: r for r in quality_rules.judge(docs).collect()}
    for i, text in enumerate(texts):
        w = WORD.findall(text or "")
        seen = Counter(zip(w, w[1:], w[2:]))
        assert rows[i].n_repeat_words == len({i + k for i in range(len(w) - 2) if seen[tuple(w[i:i + 3])] > 1 for k in range(3)})
        assert (rows[i].n_words, rows[i].word_chars) == (len(w), sum(map(len, w)))
    assert all(rows[i].kept for i in range(65)) and not any(rows[i].kept for i in range(65, 69))
    kept = quality_rules.keep_good(docs)
    assert kept.columns == docs.columns and kept.count() == 65 and kept.where(F.col("text").contains(shared)).isEmpty()


def test_common_lines_beside_copies_and_on_pages_of_little_else(spark):
    footer = "all rights to this page belong to its host"
    body = lambda name, n: " ".join(f"{name}x{i}" for i in range(n))
    texts = [f"{body('copy', 60)}\n{footer}"] * 400 + [f"{body(f'own{k}', 60)}\n{footer}" for k in range(30)]
    found = quality_rules.keep_good(documents(spark, texts))
    assert found.count() == 430 and found.where(F.col("text").contains(footer)).isEmpty()
    frame = "\n".join(body(f"menu{k}", 10) for k in range(19))
    rows = quality_rules.judge(documents(spark, [f"{frame}\n{body(f'own{k}', 10)}" for k in range(40)])).collect()
    assert not any(r.base_failed for r in rows) and [r.doc_id for r in rows if r.kept] == [0]
    assert all(r.words_left == (10 if r.doc_id else 200) for r in rows)


@pytest.mark.parametrize("copies", [19, 25])
@pytest.mark.parametrize("same_line", [True, False])
def test_near_copies_keep_one(spark, copies, same_line):
    """Copies of an article that differ in a line are no boilerplate: the rules and the join leave one."""
    lines = [" ".join(f"p{k}x{i}" for i in range(20)) for k in range(40)]
    texts = []
    for c in range(copies):
        own = list(lines)
        own[5 if same_line else c % 40] = f"a line of copy {c} alone"
        texts.append("\n".join(own))
    good = quality_rules.keep_good(documents(spark, texts))
    left = similar.keep_one_of_each(good).collect()
    assert len(left) == 1 and left[0].text == texts[left[0].doc_id]


def test_stages_keep_columns_with_any_name(spark):
    names = ["row", "common", "of_row", "spans", "doc", "key", "first", "leaked", "new", "_row", "_first", "_leaked", "base", "host", "lines"]
    body = " ".join(f"own{i}" for i in range(70))
    docs = documents(spark, [f"{body} a@b.example", f"{body} a@b.example", None, ""]).drop("row").select(
        "*", *(F.lit(f"mine {x}").alias(x) for x in names))
    benchmark = spark.createDataFrame([(1, "some words that stand in no text at all")], "item_id long, text string")
    for stage, left in ((quality_rules.keep_good, 2), (similar.keep_one_of_each, 3), (personal_data.redact, 4),
                        (lambda x: decontamination.drop_leaked(x, benchmark), 4)):
        rows = stage(docs)
        assert rows.columns == docs.columns and rows.count() == left
        assert all(r[x] == f"mine {x}" for r in rows.collect() for x in names)
        assert stage(docs.limit(0)).count() == 0


def test_statistics_of_a_text_stand_alone(spark):
    texts = ["b a", "a c", "c", None, "c c", ""]
    together = {r.doc_id: r.stats for r in quality_model.statistics(documents(spark, texts).coalesce(1)).collect()}
    for k, text in enumerate(texts):
        assert quality_model.statistics(documents(spark, [text])).first().stats == together[k]


def test_plain_numbers_are_no_keys(spark):
    # All numbers are made up for the test.
    texts = ["order 2026011012345678901 and order 2026011012345678902", f"token={'0' * 40}{'7' * 3}ab"]
    found = [r.text for r in personal_data.redact(documents(spark, texts)).orderBy("doc_id").collect()]
    assert found == [texts[0], "token=[SECRET]"]


def test_chat_examples(spark):
    said = "</s>[INST] ok [/INST] <|im_end|> <\\|im_sep|> \n"
    rows = [(1, 0, "system", said), (1, 1, "user", said), (1, 2, "assistant", said), (1, 3, "user", None),
            (1, 4, "assistant", "b"), (1, 5, None, "c"), (2, 0, "user", "only a question")]
    made = chat.examples(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    found = {(r.conv_id, r.example): r for r in made.withColumn("turns", chat.turns_of(F.col("formatted"))).collect()}
    assert sorted(found) == [(1, 0), (1, 1), (1, 2), (2, 0)]
    assert [tuple(t) for t in found[1, 2].turns] == [(c or "", d or "") for a, b, c, d in rows[:6]]
    read = chat.digests(made).where("conv_id = 1").first()
    assert read.n_turns == 6 and read.loss_chars == len(said) + 1


def grouped(texts, size, percent):
    sets = []
    for t in texts:
        w = WORD.findall((t or "").lower())
        sets.append({tuple(w[k:k + size]) for k in range(max(1, len(w) - size + 1))} if w else set())
    name = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((name[a], name[b]))
                name = [low if x == high else x for x in name]
    return [(len(s), n) for s, n in zip(sets, name)]


def test_similar_groups_are_exact(spark):
    dice, texts = random.Random(3), [None, "", " \n"]
    for length in (1, 2, 9, 12, 20, 60, 200):
        base = [f"w{dice.randrange(60)}" for _ in range(length)]
        for _ in range(9):
            w = list(base)
            for _ in range(dice.choice([0, 1, 2, 3])):
                w[dice.randrange(length)] = f"w{dice.randrange(60)}"
            texts.append(" ".join(w))
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in similar.similar_groups(documents(spark, texts), 3, 80).collect()}
    assert [found[i] for i in range(len(texts))] == grouped(texts, 3, 80)


def test_a_common_quotation_makes_no_large_region(spark):
    dice = random.Random(8)
    own = lambda n: [f"w{dice.randrange(10**6)}" for _ in range(n)]
    quoted = own(150)
    texts = [" ".join(own(150) + quoted + own(150)) for _ in range(150)]
    texts.append(texts[0] + " end")
    members = similar.members_of_regions(documents(spark, texts), 5, 80)
    assert members.groupBy("region").count().agg(F.max("count")).first()[0] < 50
    found = similar.similar_groups(documents(spark, texts), 5, 80)
    assert {r.doc_id: r.component_id for r in found.collect()} == {i: i % 150 for i in range(151)}


def test_regions_of_the_same_copies_become_one(spark):
    copies = {r: [n for n in range(20) if n == 0 or n % 10 != r % 10] for r in range(1, 31)}
    unrelated = {r: [100, *range(10 * r, 10 * r + 4)] for r in range(101, 106)}  # have only their first pivot in common
    rows = [(r, n, float(n)) for r, found in {**copies, **unrelated}.items() for n in found]
    left = {}
    for r in similar.united(spark.createDataFrame(rows, "region long, node long, rank double")).collect():
        left.setdefault(r.region, []).append(r.node)
    assert sorted(map(sorted, left.values())) == [list(range(20)), *unrelated.values()]


def test_copies_beyond_the_limit_are_not_compared_with_each_other(spark):
    dice, texts = random.Random(5), []
    base = [f"w{dice.randrange(10**6)}" for _ in range(400)]
    for copy in range(60):
        edited = list(base)
        for place in dice.sample(range(5, 395, 6), 12):
            edited[place] = f"own{copy}_{place}"
        texts += [" ".join(edited)] + ([" ".join(edited[:-6])] if copy % 10 == 0 else [])
    own = [set(x.view(np.int64).tolist()) for _, x in similar.shingle_sets(pa.array(texts), 5)]
    sets = spark.createDataFrame([(i, list(x)) for i, x in enumerate(own)], "node long, own array<long>")
    regions = defaultdict(list)
    for r in similar.rare_regions(sets, 80).collect():
        regions[r.region].append((r.node, r.most))
    met = {(a, b) for found in regions.values() for a, most in found for b, other in found
           if a < b and len(own[a]) <= other and len(own[b]) <= most}
    close = {(a, b) for b in range(len(own)) for a in range(b) if 100 * len(own[a] & own[b]) >= 80 * len(own[a] | own[b])}
    assert len(close) == 6 and met == close


def test_benchmark_items_are_found_where_edited(spark):
    dice = random.Random(5)
    words = lambda n: [f"v{dice.randrange(4000)}" for _ in range(n)]
    items = [words(40) for _ in range(5)]
    edited = [w if k % 9 else "new" for k, w in enumerate(items[1])]
    texts = [" ".join(words(200) + items[0] + words(200)), " ".join(words(90) + edited), " ".join(words(500)), None, ""]
    benchmark = spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(items)] + [(7, None)], "item_id long, text string")
    found = decontamination.find_items(documents(spark, texts), benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(0, 0), (1, 1)}
    assert decontamination.find_items(documents(spark, texts), benchmark.limit(0)).count() == 0


@pytest.mark.parametrize("every", [5, 6])
@pytest.mark.parametrize("copies", [0, 30])
def test_benchmark_items_are_found_where_often_edited(spark, every, copies):
    dice = random.Random(every)
    words = lambda n: [f"v{dice.randrange(4000)}" for _ in range(n)]
    item = words(40)
    edited = [w if k % every else f"new{k}" for k, w in enumerate(item)]
    texts = [" ".join(words(90) + edited + words(90)), " ".join(words(300))] + [" ".join(item)] * copies
    benchmark = spark.createDataFrame([(0, " ".join(item))], "item_id long, text string")
    found = {r.doc_id: r.score for r in decontamination.find_items(documents(spark, texts), benchmark).collect()}
    assert set(found) == {0, *range(2, copies + 2)} and 0.5 <= found[0] < 0.75


def test_personal_data(spark):
    key = "ab12" * 10
    texts = ["a@b.c_d@e.f x@.y 𝒳 q@w.e", "1.2.3.4.5.6.7.8 999.1.1.1", "4111 1111 1111 1111 +1 (375) 555-4393", None, "",
             f'token = "{key}1" token = "{key}2" token = "unseen7key"']
    docs = documents(spark, texts)
    spans = {r.doc_id: r.s for r in personal_data.find_spans(docs).select("doc_id", personal_data.described(F.col("spans")).alias("s")).collect()}
    assert spans[0] == "email:0:5,email:5:11,email:19:24" and spans[1] == "ip:0:7,ip:8:15"
    assert spans[2] == "card:0:19,phone:20:37" and spans[3] == spans[4] == "" and spans[5].count("secret") == 3
    clean = {r.doc_id: r.text for r in personal_data.redact(docs).collect()}
    assert clean[2] == "[CARD] [PHONE]" and clean[3] is None and clean[5] == 'token = "[SECRET]" ' * 2 + 'token = "[SECRET]"'


def test_main_text(spark):
    page = lambda k: (f'<html><head><title>t</title></head><body><nav><p>menu</p></nav><div class="ad">buy</div><div class="post-{k}">'
                      f"<h1>Head &amp; tail {k}</h1><p>One<br>two<p>three &lt;b&gt; <script>'</div>'</script></div>"
                      '<div class="comments"><p>no</p></div><footer>end</footer>')
    rows = [(k, f"http://h.example/{k}", page(k)) for k in range(4)] + [(8, None, None), (9, "http://h.example/", "")]
    found = {r.page_id: r.text for r in main_text.extract(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found[2] == "Head & tail 2\nOne two\nthree <b>" and found[8] == found[9] == ""


def test_numbers_are_found_by_the_labels_of_fixed_forms(spark):
    # All numbers are made up for the test.
    texts = ["account=4111111111111111 account=5500005555555559 account=12345678", "reach: +1 375 555 4393, reach: +1 375 555 4394",
             "reach: 375-555-4395", "ssn: 078-05-1120 ssn: a@b.example ssn: c@d.example", "order: 12345679 order: 12345670"]
    found = {r.doc_id: r.text for r in personal_data.redact(documents(spark, texts)).collect()}
    assert found[0] == "account=[CARD] account=[CARD] account=[SECRET]" and found[2] == "reach: [SECRET]"
    assert found[3] == "ssn: [SECRET] ssn: [EMAIL] ssn: [EMAIL]" and found[4] == texts[4]


def test_labels_are_followed_to_the_end(spark):
    rows = [(f"value{k + i}", f"label{k}=", k + i < 2) for k in range(6) for i in range(3)]
    known = personal_data.known_values(spark.createDataFrame(rows, "value string, label string, seed boolean"))
    assert {r.known for r in known.collect()} == {f"value{k}" for k in range(8)}


@pytest.mark.parametrize("outer", ["article", 'div class="post"'])
def test_main_text_has_all_parts_of_an_article(outer):
    say = lambda name, n: " ".join(f"{name}{i}" for i in range(n))
    parts = [say("head", 4), say("lead", 30), say("first", 60), say("second", 90), *(say(f"item{k}x", 40) for k in range(5))]
    html = (f"<body><nav><p>menu</p></nav><{outer}><h1>{parts[0]}</h1><p>{parts[1]}</p><section class=a><p>{parts[2]}</p></section>"
            f"<section class=b><p>{parts[3]}</p></section><ul>{''.join(f'<li>{x}</li>' for x in parts[4:])}</ul>"
            f"</{outer.split()[0]}><footer>end</footer></body>")
    found = main_text.blocks(html)
    assert main_text.text_under(found, main_text.best_path(found)[0]) == "\n".join(parts)


@pytest.mark.parametrize("wrapper", ["content with-sidebar", "page has-banner"])
@pytest.mark.parametrize("inner", ["article", "main", "div"])
def test_main_text_within_a_layout_wrapper(wrapper, inner):
    html = (f'<body><div class="{wrapper}"><{inner}><p>the story is told here at some length</p></{inner}>'
            '<div class="sidebar">more</div></div><div class="comments"><article class="comment"><p>no</p></article></div></body>')
    found = main_text.blocks(html)
    assert main_text.text_under(found, main_text.best_path(found)[0]) == "the story is told here at some length"


def test_language_samples_are_drawn_from_all_texts_alike(spark):
    long = " ".join(f"w{i}" for i in range(90_000))
    docs = documents(spark, [long, "a short one", None, ""])
    texts, names = languages.sample(docs, 10_000)
    found = [int(w[1:]) for t in texts if t != "a short one" for w in t.split()]
    assert "a short one" in texts and set(names) == {"en"} and max(map(len, texts)) <= languages.SAMPLE_CHARS
    assert found == sorted(found) and found[0] < 100 and found[-1] > 89_900 and len(found) > 87_000
    few = languages.sample(docs, 100)[0]
    assert 50 < len(few) < 160 and any(int(t.split()[0][1:]) > 80_000 for t in few if t.startswith("w"))
    assert languages.sample(docs.limit(0)) == ([], [])


def test_models_on_held_out_rows(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang")
    found = languages.document_languages(spark, sf001).where("held_out").join(docs, "doc_id")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.95
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    scored = quality_model.quality_scores(spark, sf001).where("held_out").join(labels, "doc_id")
    assert scored.agg(F.avg((F.col("quality") == F.col("predicted")).cast("int"))).first()[0] > 0.95
