"""Corpus operators against plain computations on small texts made up for the tests."""

import os
import random
import re
import tracemalloc
import zlib
from collections import Counter, defaultdict
from unittest.mock import MagicMock

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from jobscope.llm import chat, components, fingerprints, main_text, mixing, neighbours, packing, quality, similar_sets
from jobscope.llm import suffix_tree, unigrams, url_filter, words

DOCS = "doc_id long, text string, source string, extra int"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def folded(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    vocabulary = ["the", "of", "Été", "naïve", "x", "日本", "end."] + [f"w{i}" for i in range(300)]
    base = [" ".join(rng.choices(vocabulary, k=rng.choice([1, 3, 20, 60, 200]))) for _ in range(60)]
    near = []
    for text in base[:30]:
        for _ in range(3):
            own = text.split(" ")
            own[rng.randrange(len(own))] = rng.choice(vocabulary)
            near.append(" ".join(own))
    odd = [None, "", " \t\n ", "a", "a", "A", " ", "long " * 30_000, "y" * 50_000]
    return base + near + base[:5] + odd


@pytest.fixture(scope="module")
def docs(spark, texts):
    sources = ["b", "a", None, "c"]
    rows = [(i, t, sources[i % 4 if i % 3 else 0], i) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


def test_words_are_cut_and_hashed_alike_everywhere(texts):
    found = {}
    column = pa.array(texts)
    n = 0
    for block in words.blocks(column.slice(3), lower=True):
        for i in range(block.n_texts):
            own = folded(texts[3 + block.first + i])
            hashes = block.hashes[block.offsets[i] : block.offsets[i + 1]].tolist()
            assert len(hashes) == len(own)
            for word, value in zip(own, hashes, strict=True):
                assert found.setdefault(word, value) == value
            n += 1
    assert n == len(texts) - 3 and len(set(found.values())) == len(found)


def test_hashing_many_texts_takes_little_memory():
    column = pa.array(["some words of text " * 100] * 4000)
    list(words.blocks(column.slice(0, 1)))  # makes the tables that all blocks share
    tracemalloc.start()
    for block in words.blocks(column, lower=True):
        words.shingles(block, 5)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 20e6


@pytest.mark.parametrize(("size", "percent"), [(4, 85), (5, 80), (2, 50)])
def test_similar_groups_equal_brute_force(docs, texts, size, percent):
    sets = []
    for text in texts:
        own = folded(text)
        sets.append({tuple(own[k : k + size]) for k in range(max(1, len(own) - size + 1))} if own else set())
    root = list(range(len(sets)))

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                low, high = sorted((find(i), find(j)))
                root[high] = low
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_sets.similar_groups(docs, size, percent).collect()}
    assert got == {i: (len(s), find(i)) for i, s in enumerate(sets)}


def test_shingles_are_sent_once_and_without_those_of_copies(spark):
    rows = [(1, 10, 3, [7, 8]), (2, 10, 3, [7, 8]), (3, 11, 4, [9, 7]), (4, 12, 2, [6]), (5, 13, 0, [])]
    signatures = spark.createDataFrame(rows, "doc_id long, class long, n long, first array<long>")
    matrix = similar_sets._matrix(signatures)
    assert sorted(tuple(r) for r in matrix.collect()) == [(7, 10, 3, 0), (7, 11, 4, 1)]
    plan = matrix._jdf.queryExecution().sparkPlan().toString() + matrix._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan and "Window" in plan


def test_similar_groups_of_an_empty_table(docs):
    assert similar_sets.similar_groups(docs.limit(0)).count() == 0


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(0, 40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (None, 3), (3, 2)]
    got = {r.node: r.root for r in components.components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(1, 41)} | {i: 100 for i in range(101, 130)}


def test_mix_meets_targets(spark):
    rng = random.Random(1)
    rows = [(i, rng.choice(["a", "b", "b", "b", None]), rng.randrange(0, 50), "kept") for i in range(3000)] + [(9999, "tiny", 3, "kept")]
    mixed = mixing.mix(spark.createDataFrame(rows, "doc_id long, source string, size long, note string"), (5, 2, 1)).toPandas()
    assert len(mixed) == len(rows) and set(mixed.note) == {"kept"} and mixed.repeats.between(0, 3).all()
    total = sum(r[2] for r in rows)
    per = mixed.assign(taken=mixed["size"] * mixed.repeats, source=mixed.source.fillna("-")).groupby("source")
    sums = per.agg(target=("target", "first"), taken=("taken", "sum"), size=("size", "sum"))
    assert abs(sums.target.sum() - total) < 1e-6 * total
    assert sums.target["tiny"] == 9
    assert ((sums.taken - sums.target).abs() <= 25).all()


def test_packing_round_trip(docs, texts):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    whole = Tokenizer.from_file(path)
    ids = {i: np.array([*whole.encode(t or "", add_special_tokens=False).ids, 1], "<u4") for i, t in enumerate(texts)}
    pieces = packing.cut_into_pieces(docs, packing.read_definition(path), 256, id_bytes=4)
    packed = packing.pack(pieces, 256, group_pieces=100).toPandas()
    filled = defaultdict(int)
    seen = Counter()
    for r in packed.sort_values(["sequence_id", "offset"]).itertuples():
        part = ids[r.doc_id][r.start : r.start + r.length]
        assert r.ids_crc32 == zlib.crc32(part.tobytes()) and r.doc_tokens == len(ids[r.doc_id]) and r.ids == part.tobytes()
        assert r.offset == filled[r.sequence_id]
        filled[r.sequence_id] += r.length
        seen[r.doc_id] += r.length
    assert max(filled.values()) <= 256 and seen == {i: len(x) for i, x in ids.items()}
    assert sum(filled.values()) >= 0.95 * 256 * len(filled)


def test_new_words_are_encoded_together():
    from tokenizers import Tokenizer

    class Counted:
        def __init__(self, inner):
            self.inner, self.texts = inner, 0

        def encode_batch_fast(self, texts, **options):
            self.texts += len(texts)
            return self.inner.encode_batch_fast(texts, **options)

    definition = packing.read_definition(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    whole = Tokenizer.from_str(definition)
    plain = [" ".join(f"Wörd{i}x{k}," for i in range(500)) for k in range(4)]
    # Made up for this test: control characters and a control string of the tokenizer inside words.
    odd = ["a\0b \0 \0\0 c\0", "\0", "x<|endoftext|>y <|endoftext|>", "\u0301a e\u0301 \u00a0 \u2003z", "", "Σ ΑΣ ΑΣ."]
    for texts, most in ((plain, 2000 // 50), (odd, 1000), (odd + plain, 10_000)):
        tokenizer = packing.WordTokenizer(definition)
        tokenizer.tokenizer = Counted(tokenizer.tokenizer)
        for _ in range(2):
            for block in words.blocks(pa.array(texts)):
                ids, offsets = tokenizer.encode(block)
                got = [ids[a:b].tolist() for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
                assert got == [whole.encode(t, add_special_tokens=False).ids for t in texts]
        assert tokenizer.tokenizer.texts <= most


def test_the_corpus_ends_as_token_sequences(spark, docs, texts):
    from tokenizers import Tokenizer

    whole = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    ids = {i: [*whole.encode(t or "", add_special_tokens=False).ids, 1] for i, t in enumerate(texts)}
    read = defaultdict(dict)
    for row in corpus_pipeline.pack_texts(spark, docs, "").collect():
        assert len(row.ids) == sum(p.length for p in row.pieces) <= 2048
        for p in row.pieces:
            read[p.doc_id][p.start] = row.ids[p.offset : p.offset + p.length]
    assert {i: [x for _, part in sorted(parts.items()) for x in part] for i, parts in read.items()} == ids


def test_fingerprints_and_search(spark, docs, texts):
    rows = fingerprints.add_fingerprints(docs.drop("source"), {"text": "fingerprint"}).collect()
    by_text = {}
    for r in rows:
        assert by_text.setdefault(texts[r.doc_id] or "", r.fingerprint) == r.fingerprint
    rng = random.Random(2)
    codes = [f"{rng.getrandbits(256):064x}" for _ in range(20)]
    codes += [f"{int(c, 16) ^ sum(1 << b for b in rng.sample(range(256), k)):064x}" for c in codes for k in (1, 6, 7)]
    frame = spark.createDataFrame([(c,) for c in codes], "fingerprint string")
    got = {(r.query, r.fingerprint): r.distance for r in fingerprints.within_radius(frame, frame, radius=6).collect()}
    apart = {(a, b): (int(a, 16) ^ int(b, 16)).bit_count() for a in codes for b in codes}
    assert got == {pair: d for pair, d in apart.items() if d <= 6}


def test_chat_windows_can_be_read_back(spark):
    turns, rng = [], random.Random(3)
    marks = ["\\", "### ", "</turn>", "\n", ": ", "<", "ok ", "### User: </turn>"]
    for conv in range(12):
        turns.append((conv, 0, "system", "be brief"))
        for turn in range(1, rng.choice([2, 5, 40])):
            text = "".join(rng.choices(marks, k=rng.randrange(12))) if turn % 5 else None
            turns.append((conv, turn, ("user", "assistant", "to:ol")[turn % 3], text))
    frame = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")
    read, targets = defaultdict(list), defaultdict(list)
    for w in chat.format_conversations(frame, budget=60, history=20).orderBy("conv_id", "window").collect():
        found = chat.read_turns(w.text)
        assert w.window == 1 or found[0] == ("system", "be brief")
        assert w.tokens <= 60 or len(found) - w.repeated == 1
        read[w.conv_id] += found[w.repeated :]
        targets[w.conv_id] += [chat.unescape(w.text[a:b]) for a, b in zip(w.loss_starts, w.loss_ends, strict=True)]
    for conv in range(12):
        own = [(r, t or "") for c, _, r, t in turns if c == conv]
        assert read[conv] == own and targets[conv] == [t for r, t in own if r == "assistant"]


def test_nearest_vectors_with_ties_and_odd_rows(spark):
    rng = np.random.default_rng(4)
    x = rng.normal(size=(400, 8))
    x[100:160] = x[100]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(900, None), (901, [0.0] * 8), (902, [float("nan")] * 8), (903, [None] * 8)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = neighbours.nearest(frame, frame.where("vec_id % 50 = 0")).toPandas()
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    hits = 0
    for q in range(0, 400, 50):
        score = np.round(unit @ unit[q], 12)
        score[q] = -2
        best = np.lexsort((np.arange(400), -score))[:5].tolist()
        own = got[got.query_id == q].sort_values("rank")
        assert own["rank"].tolist() == [1, 2, 3, 4, 5]
        hits += len(set(best) & set(own.vec_id))
    assert hits >= 0.9 * 40
    assert neighbours.nearest(frame.limit(0), frame).count() == 0


def test_url_rules_and_templates(spark):
    rules = (("net/", "block"), ("example.net/en/", "allow"), ("site.org/bad/", "block"), ("site.org/good/", "allow"))
    urls = ["http://A.Example.NET/en/1?x", "https://example.net/de/", "http://notnet/", "x", None, "http://net", "http://b.net/#a"]
    urls += [f"http://site.org/{kind}/{i}" for kind in ("bad", "good") for i in range(30)]
    frame = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.judge(frame, rules).collect()}
    assert len(got) == len(urls)
    assert got[0] == ("a.example.net", "/en/1", "example.net/en/", "allow")
    assert got[1] == ("example.net", "/de/", "net/", "block")
    assert got[2] == ("notnet", "/", None, "allow")
    assert got[3] == got[4] == ("", "", None, "allow")
    assert got[5] == ("net", "", None, "allow") and got[6][2:] == ("net/", "block")


def test_rare_sections_are_not_judged_by_a_rule_for_another(spark):
    urls = [f"http://big.org/news/{i}" for i in range(1000)] + [f"http://big.org/de/{i}" for i in range(6)]
    urls += [f"http://big.org/{section}/{i}" for section in ("it", "es", "pt", "sv") for i in range(15)]
    urls += [f"http://years.org/{year}/{i}" for year in range(2000, 2020) for i in range(10)]
    frame = spark.createDataFrame([(u,) for u in urls], "url string")
    rules = (("big.org/de/", "block"), ("years.org/2007/", "block"))
    blocked = {r.url for r in url_filter.judge(frame, rules).where("verdict = 'block'").collect()}
    assert blocked == {u for u in urls if "/de/" in u or "/2007/" in u}


def test_main_text_leaves_out_the_template(spark):
    page = (
        "<html><head><title>t</title><script>var a='<p>no</p>'</script></head><body><nav><a href=/>Home</a></nav>"
        "<article><h1>Head {0}</h1><p><b>One&amp;{0}<br>two<p>three  \n four</p><div class='x'>Same on all pages</div></article>"
        "<div class=comments><p>me {0}</p></div><footer>f {0}</footer>"
    )
    rows = [(i, "h", page.format(i)) for i in range(8)] + [(8, "h", None), (9, None, ""), (10, None, "plain <i>te</i>xt")]
    frame = spark.createDataFrame(rows, "page_id long, host string, html string")
    got = {r.page_id: r.text for r in main_text.extract(frame, main_text.learn_wrappers(frame)).collect()}
    assert got[3] == "Head 3\nOne&3 two\nthree four"
    assert got[8] == got[9] == "" and got[10] == "plain text" and len(got) == 11


def test_copies_and_reference_lists_are_not_template(spark):
    page = "<p class=top>Our site</p><article><h1>{0}</h1><p>Text {0}</p><ul><li><a href=/1>Source of {0}</a></ul></article>"
    rows = [(i, "h", page.format("copied" if i < 40 else f"own {i}")) for i in range(46)]
    rows += [(100 + i, "g", f"<div class=note>{'Special' if i == 7 else 'Usual'} note</div><p>Text {i}</p>") for i in range(10)]
    frame = spark.createDataFrame(rows, "page_id long, host string, html string")
    got = {r.page_id: r.text for r in main_text.extract(frame, main_text.learn_wrappers(frame)).collect()}
    assert got[3] == "copied\nText copied\nSource of copied" and got[44] == "own 44\nText own 44\nSource of own 44"
    assert got[107] == "Special note\nText 7"


@pytest.mark.parametrize(
    "page",
    [
        "<body class='no-sidebar'>{}</body>",
        "<div id=page class='has-sidebar'>{}</div>",
        "<form id=aspnetForm>{}</form>",
        "<body class='widget'><div class='banner'>{}</div></body>",
    ],
)
def test_names_and_forms_around_the_article_do_not_drop_it(page):
    inner = "<div class='entry-header'><h1>Head</h1></div><p>Some long text</p><div class='sidebar'>no</div><form>no</form>"
    assert main_text.main_text(page.format(f"<article>{inner}</article>")) == "Head\nSome long text"
    assert main_text.main_text(page.format(inner)) == "Head\nSome long text"


def test_word_scores_and_suffix_tree(docs, texts):
    counts = unigrams.word_counts(docs).cache()
    model = suffix_tree.learn(docs)
    rows = unigrams.add_word_scores(suffix_tree.add_scores(docs, model), counts).collect()
    seen = Counter(w for t in texts for w in [*folded(t), "\n"])
    below = sum(seen.values()) + len(seen) + 1
    for r in rows:
        own = [*folded(texts[r.doc_id]), "\n"]
        assert (r.n_tokens, r.n_known, r.extra) == (len(own), len(own), r.doc_id)
        assert r.base_score == pytest.approx(sum(np.log10((seen[w] + 1) / below) for w in own), rel=1e-9)
        assert r.score < 0
    # The next byte's probabilities of every context sum to one, unseen bytes included.
    unseen = 256 - (model.log10.shape[1] - 1)
    sums = (10.0 ** model.log10[:, :-1]).sum(axis=1) + unseen * 10.0 ** model.log10[:, -1]
    assert np.allclose(sums, 1, atol=1e-4)


@pytest.mark.parametrize("count", [unigrams.word_counts, suffix_tree.byte_runs])
def test_counting_many_distinct_words_takes_little_memory(spark, count):
    docs = MagicMock()
    count(docs)
    in_task = docs.select.return_value.mapInArrow.call_args.args[0]
    numbers = np.random.default_rng(3)

    def batches():
        for _ in range(250):  # made-up words of ten letters
            letters = numbers.integers(ord("a"), ord("z") + 1, (20_000, 11), dtype=np.uint8)
            letters[:, 10] = ord(" ")
            yield pa.RecordBatch.from_arrays([pa.array([letters.tobytes().decode()])], names=["text"])

    tracemalloc.start()
    n = sum(pc.sum(out["n"]).as_py() for out in in_task(batches()))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert n == 250 * (20_000 if count is unigrams.word_counts else 220_000) + 250  # the ends of the texts
    assert peak < 140e6


def test_scores_taken_in_one_pass_are_the_same(docs):
    counts = unigrams.word_counts(docs).cache()
    model = suffix_tree.learn(docs)
    apart = unigrams.add_word_scores(suffix_tree.add_scores(docs, model), counts)
    together = unigrams.add_word_scores(docs, counts, {"score": suffix_tree.scorer(docs.sparkSession, model)})
    expected = {r.doc_id: r.asDict() for r in apart.collect()}
    got = {r.doc_id: r.asDict() for r in together.collect()}
    assert got.keys() == expected.keys()
    assert all(got[i] == pytest.approx(expected[i]) for i in got)


def test_quality_learns_from_other_documents(spark):
    rng = random.Random(6)
    rows = []
    for i in range(600):
        own = [rng.choice(["the", "of", "river", "stone", "a", "walks"]) for _ in range(40)]
        rows.append((i, " ".join(own) if i % 2 else " ".join(w.upper() + "!!" for w in own), i % 2))
    frame = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    trees = quality.learn(frame.drop("quality"), frame.drop("text"))
    scored = quality.add_scores(frame, trees).where(quality.held_out(F.col("doc_id"))).toPandas()
    assert ((scored.score >= 0.5) == (scored.quality == 1)).mean() > 0.95
    empty = spark.createDataFrame([(1, None), (2, "")], "doc_id long, text string")
    assert len({r.score for r in quality.add_scores(empty, trees).collect()}) == 1


def test_whole_pipeline(spark, data_dir):
    """Every stage takes effect, and each kept document comes out whole."""
    from tokenizers import Tokenizer

    folder = f"{data_dir}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    good = corpus_pipeline.keep_good_texts(spark, docs, folder)
    roots = {r.doc_id: r.component_id for r in similar_sets.similar_groups(good).collect()}
    texts = {r.doc_id: r.text for r in good.collect()}
    assert 0 < len(texts) < docs.count()
    whole = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    ids, tokens = {}, Counter()
    for row in corpus_pipeline.run(spark, folder).collect():
        assert len(row.ids) == sum(p.length for p in row.pieces) <= 2048
        for p in row.pieces:
            assert roots[p.doc_id] == p.doc_id
            if p.doc_id not in ids:
                ids[p.doc_id] = [*whole.encode(texts[p.doc_id] or "", add_special_tokens=False).ids, 1]
            assert row.ids[p.offset : p.offset + p.length] == ids[p.doc_id][p.start : p.start + p.length]
            tokens[p.doc_id] += p.length
    repeats = {tokens[i] / len(ids[i]) for i in ids}
    assert repeats <= {1.0, 2.0, 3.0} and len(ids) > 10
