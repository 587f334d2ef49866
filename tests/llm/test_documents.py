"""Document operators against brute-force versions on rows made up here."""

from __future__ import annotations

import base64
import random
import re

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

from shelfwise.llm import contamination, language, likelihood, packing, simhash, token_files
from shelfwise.llm.components import connected_components
from shelfwise.llm.tokens import default_tokenizer, load_encoder
from shelfwise.sources.workspace import new_work_dir

WORDS = {
    "en": "the house and river was with from this green summer window walking through people never another".split(),
    "fr": "la maison et une rivière était avec pour dans cette été fenêtre toujours jamais quelques après".split(),
    "de": "das haus und der fluß war mit für diese grüne sommer fenster durch menschen niemals über zwischen".split(),
}
COLUMNS = "doc_id long, text string, id string, sequence_id string, fingerprint string, n_words string"


def made_docs() -> list[tuple]:
    """Sentences of random words, with copies, nulls, empty and long texts."""
    rng = random.Random(5)
    texts = [" ".join(rng.choices(WORDS["en"], k=rng.randint(1, 900))) for _ in range(40)]
    texts += [texts[3], texts[3] + " end", texts[30].upper(), None, "", "  \n", "one two", "é\u00a0ß 日本 \U0001f600 x"]
    texts += ["word " * 30_000, "a" * 200_000, "<|endoftext|> is text"]
    rows = [(i, t) for i, t in enumerate(texts)] + [(None, "no id"), (3, texts[3])]
    return [(i, t, "clash", "clash", "clash", "clash") for i, t in rows]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(made_docs(), COLUMNS).repartition(3)


def test_encoder_matches_tokenizers():
    encode, reference = load_encoder(default_tokenizer()), Tokenizer.from_file(default_tokenizer())
    for text in [t for _, t, *_ in made_docs() if t] + [" \t\n  x", "'s 12٣ don't", "\x00\x7f"]:
        assert encode(text).tolist() == reference.encode(text, add_special_tokens=False).ids


def test_packing_is_lossless_and_dense(spark, docs):
    encode, got = load_encoder(default_tokenizer()), {}
    rows = packing.pack_best_fit(docs, capacity=256).collect()
    for r in rows:
        got.setdefault(r.doc_id, []).append(r)
    for doc, text, *_ in made_docs():
        if doc == 3:
            continue  # there twice
        pieces = sorted(got[doc], key=lambda r: r.piece)
        ids = np.concatenate([np.frombuffer(r.ids, "<u4") for r in pieces]).tolist()
        assert ids == [*encode(text or "").tolist(), 2]
        assert len(ids) > 256 or len(pieces) == 1
        assert all(r.length == 256 for r in pieces[1:])
        assert [r.start for r in pieces] == np.cumsum([0] + [r.length for r in pieces[:-1]]).tolist()
    assert len(got[3]) % 2 == 0
    by_sequence = {}
    for r in rows:
        by_sequence.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in by_sequence.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 256
    assert len(by_sequence) <= 1.05 * sum(r.length for r in rows) / 256 + 3


def test_open_sequences_close_the_fullest():
    bins = packing.OpenSequences(10, 2)
    assert [bins.place(n) for n in (6, 7, 8)] == [(0, 0), (1, 0), (2, 0)]  # sequence 1 closes, 0 stays open
    assert bins.place(3) == (0, 6)
    assert bins.place(2) == (2, 8)


def test_token_files_round_trip(spark, docs):
    folder = new_work_dir(spark, "test-token-files")
    rows = token_files.write_token_files(docs, folder, capacity=128, block_tokens=20_000).collect()
    encode, blocks, got = load_encoder(default_tokenizer()), {}, {}
    for r in sorted(rows, key=lambda r: r.piece):
        part = []
        if r.file:
            if r.file not in blocks:
                blocks[r.file] = token_files.load_block(folder, r.file)
            block, place = blocks[r.file], slice(r.offset, r.offset + r.length)
            part = block["ids"][r.row, place].tolist()
            assert block["position_ids"][r.row, place].tolist() == list(range(r.length))
        got.setdefault(r.doc_id, []).extend(part)
    for doc, text, *_ in made_docs():
        if doc != 3:
            assert got[doc] == encode(text or "").tolist()
    for block in blocks.values():
        assert block["cu_seqlens"][-1] == block["lengths"].sum()
        assert (np.diff(block["cu_seqlens"]) > 0).all()


def test_tightest_room():
    tree = token_files.RoomTree(100)
    for room in (5, 40, 99):
        tree.add(room, 1)
    assert [tree.tightest(n) for n in (1, 5, 6, 41, 99, 100)] == [5, 5, 40, 99, 99, None]


def plain_fingerprint(text: str | None, size: int) -> int:
    words = re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + size]) for i in range(max(1, len(words) - size + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components_of(n: int, pairs) -> list[int]:
    label = list(range(n))
    for a, b in pairs:
        low, high = sorted((label[a], label[b]))
        label = [low if x == high else x for x in label]
    return label


def test_near_duplicates_match_brute_force(spark, docs):
    rows = [(i, plain_fingerprint(t, 4)) for i, t, *_ in made_docs()]
    near = [(a, b) for a in range(len(rows)) for b in range(a) if (rows[a][1] ^ rows[b][1]).bit_count() <= 4]
    label = components_of(len(rows), near)
    first = {}
    for (i, _), c in zip(rows, label, strict=True):
        first[c] = min([x for x in (first.get(c), i) if x is not None], default=None)
    expected = sorted(((i, f, first[c]) for (i, f), c in zip(rows, label, strict=True)), key=str)
    got = [(r.doc_id, r.fingerprint & (1 << 64) - 1, r.component_id) for r in simhash.near_duplicates(docs).collect()]
    assert sorted(got, key=str) == expected
    kept = simhash.keep_one_per_group(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {first[c] for c in label} | {None}


def test_one_row_stays_of_each_group_where_ids_repeat(spark):
    """Ids 5 and null stand on different texts; one row is there three times."""
    texts = [" ".join(random.Random(n).choices(WORDS["en"], k=200)) for n in range(5)]
    rows = [(3, texts[0]), (5, texts[0]), (5, texts[1]), (7, texts[1]), (None, texts[1]), (None, texts[2]), *[(8, texts[3])] * 3, (9, texts[4])]
    frame = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, head string").repartition(4)
    kept = [(r.doc_id, r.text) for r in simhash.keep_one_per_group(frame).collect()]
    assert sorted(kept, key=str) == sorted([(3, texts[0]), (5, texts[1]), (None, texts[2]), (8, texts[3]), (9, texts[4])], key=str)


@pytest.mark.parametrize("spread", [3, 64])
def test_tiles_find_every_link(spark, spread):
    """Many fingerprints around few centres (one dense group), or anywhere."""
    rng = np.random.default_rng(spread)
    prints = np.repeat(rng.integers(0, 2**63, 1500 if spread == 64 else 3, dtype=np.uint64), 1 if spread == 64 else 500)
    for _ in range(3 if spread == 3 else 0):
        prints = prints ^ (np.uint64(1) << rng.integers(0, 64, len(prints), dtype=np.uint64))
    prints = np.unique(np.concatenate([prints, prints[:100] ^ np.uint64(0b1111), prints[:100] ^ np.uint64(0b11111 << 30)]))
    near = np.bitwise_count(prints[:, None] ^ prints) <= 4
    label = np.arange(len(prints))
    while (new := np.where(near, label, len(prints)).min(axis=1)).tolist() != label.tolist():
        label = new
    frame = spark.createDataFrame([(int(p),) for p in prints.view(np.int64)], "fingerprint long")
    links = simhash.fingerprint_links(frame, 4, tile_rows=200).collect()
    at = {int(p): i for i, p in enumerate(prints.view(np.int64))}
    assert len(links) <= 20 * len(prints)  # a forest for each pair of tiles, not all pairs
    assert components_of(len(prints), [(at[r.a], at[r.b]) for r in links]) == label.tolist()


def test_components_of_a_chain_a_hub_and_odd_links(spark):
    pairs = [(i, i + 1) for i in range(0, 40)] + [(100, i) for i in range(101, 400)] + [(500, 500), (None, 7), (399, 101)]
    frame = spark.createDataFrame(pairs, "a long, b long")
    got = {r.node: r.component for r in connected_components(frame, "a", "b").collect()}
    expected = {i: 0 for i in range(1, 41)} | {i: 100 for i in range(101, 400)}
    assert {k: v for k, v in got.items() if k != v} == expected
    assert connected_components(frame.limit(0), "a", "b").count() == 0


def benchmark_rows() -> list[tuple]:
    rng = random.Random(9)
    items = [(i, " ".join(rng.choices([f"w{n}" for n in range(60)], k=30))) for i in range(20)]
    return [*items, (20, "Short, Item"), (21, items[4][1]), (22, None), (23, "...")]


def leaky_docs() -> list[tuple]:
    rng, items = random.Random(3), benchmark_rows()
    rows = [(0, None), (1, ""), (2, "only short item here"), (3, items[4][1].upper()), (4, "w1 " * 50)]
    for i in range(5, 40):
        part = items[i % 20][1].split()
        start, n = rng.randrange(15), rng.choice([9, 10, 15])
        rows.append((i, "Before it; " + ", ".join(part[start : start + n]) + "! After it. " + rng.choice(items[:20])[1][:40]))
    return rows


@pytest.mark.parametrize("block_bytes", [16_000_000, 700])
def test_contamination_matches_brute_force(spark, block_bytes):
    docs = spark.createDataFrame([(*r, "x") for r in leaky_docs()], "doc_id long, text string, items string")
    items = spark.createDataFrame(benchmark_rows(), "item_id long, text string")

    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower())

    grams = {}
    for item, text in benchmark_rows():
        w = words(text)
        for i in range(max(1, len(w) - 9) if w else 0):
            grams.setdefault(tuple(w[i : i + 10]), set()).add(str(item))
    expected, clean = {}, set()
    for doc, text in leaky_docs():
        w, hit, found = words(text), set(), set()
        for n in {len(g) for g in grams}:
            for i in range(len(w) - n + 1):
                if held := grams.get(tuple(w[i : i + n])):
                    hit |= set(range(i, i + n))
                    found |= held
        expected[doc] = (len(w), sorted(hit), sorted(found))
        clean |= {doc} if not hit else set()
    rows = contamination.find_contamination(docs, items, block_bytes=block_bytes).collect()
    assert {r.doc_id: (r.n_words, [i for a, n in r.hits for i in range(a, a + n)], r["items"]) for r in rows} == expected
    left = contamination.decontaminate(docs, items, block_bytes=block_bytes)
    assert left.columns == docs.columns and {r.doc_id for r in left.collect()} == clean
    cut = {r.doc_id: r.text for r in contamination.decontaminate(docs, items, remove="spans", block_bytes=block_bytes).collect()}
    for doc, text in leaky_docs():
        w, hit, _ = words(text), *expected[doc][1:]
        assert words(cut[doc]) == [x for i, x in enumerate(w) if i not in set(hit)]


def test_contamination_of_repeated_and_long_documents(spark):
    """A passage at the far end of a long text, in a document that stands there twice."""
    passage = " ".join(f"p{i}" for i in range(12))
    rows = [(1, "word " * 500_000 + passage), (1, "word " * 500_000 + passage), (2, "word " * 500_000), (3, passage[:20]), (3, passage)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    items = spark.createDataFrame([(7, passage), (7, passage)], "item_id long, text string")
    found = contamination.find_contamination(docs, items).collect()
    assert sorted((r.doc_id, r.n_words, sum(n for _, n in r.hits), list(r["items"])) for r in found) == [
        (1, 500_012, 12, ["7"]), (1, 500_012, 12, ["7"]), (2, 500_000, 0, []), (3, 7, 0, []), (3, 12, 12, ["7"]),
    ]
    assert sorted(len(r.text) for r in contamination.decontaminate(docs, items).collect()) == [20, 2_500_000]


def sentences(code: str, n: int, seed: int) -> list[str]:
    rng = random.Random(seed)
    return [" ".join(rng.choices(WORDS[code], k=12)) for _ in range(n)]


def test_language_by_text_host_and_declaration(spark):
    rows = [(f"{c}{i}", t, c, f"www.{c}-news.example.{c}") for c in WORDS for i, t in enumerate(sentences(c, 60, 1))]
    held_out = [(f"{c}-new{i}", t, None, None) for c in WORDS for i, t in enumerate(sentences(c, 40, 2))]
    odd = [
        ("short", "ok", None, "www.fr-news.example.fr"), ("sister", "ok", None, "blog.de-news.example.de"),
        ("told", "", "DE-at", None), ("none", None, None, None), (None, "the house and the river", "xx!", None),
    ]
    frame = spark.createDataFrame(rows + held_out + odd, "key string, text string, lang string, host string")
    found = {r.key: r for r in language.identify_languages(frame, "key", "text", frame["lang"], frame["host"]).collect()}
    right = [found[k].language == k[:2] for k, *_ in held_out]
    assert len(found) == frame.count() and sum(right) >= 0.98 * len(right)
    assert [found[k].language for k in ("short", "sister", "told", None)] == ["fr", "de", "de", "en"]
    assert found["short"].confidence > found["none"].confidence
    kept = {r.key for r in language.keep_identified(frame, "key", "text", frame["lang"], frame["host"]).collect()}
    assert set(found) - kept == {"told", "none"}


def test_rare_codes_are_slips(spark):
    rows = [(c, t) for c in ("en", "fr") for t in sentences(c, 600, 1)] + [("xx", "the house")] * 4 + [("de", t) for t in sentences("de", 5, 1)]
    frame = spark.createDataFrame(rows, "lang string, text string")
    assert language.fit_text_model(frame, "text", frame["lang"]).languages == ["de", "en", "fr"]
    small = frame.where("lang = 'xx'")
    assert language.fit_text_model(small, "text", small["lang"]).languages == ["xx"]


def test_texts_in_no_declared_language_are_rejected(spark):
    rng = random.Random(3)
    columns = "key string, text string, lang string, host string"
    known = [(f"{c}{i}", t, c, "src") for c in ("en", "fr") for i, t in enumerate(sentences(c, 1000, 1))]
    # Made up for this test: a language that no label names, and noise.
    strange = ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz    ", k=300)) for _ in range(4)]
    strange += [" ".join(sentences("de", 5, i)) for i in range(4)]
    strange += ["Все люди рождаются свободными и равными в своем достоинстве и правах", base64.b64encode(rng.randbytes(300)).decode()]
    odd = [(f"odd{i}-{code}", t, code, "src") for i, t in enumerate(strange) for code in (None, "en")]
    labelled, frame = spark.createDataFrame(known, columns), spark.createDataFrame(known + odd, columns)
    model = language.fit_text_model(labelled, "text", labelled["lang"])
    found = language.identify_languages(frame, "key", "text", frame["lang"], frame["host"], model=model).collect()
    assert {r.key: r.language for r in found} == {k: c for k, _, c, _ in known} | {k: None for k, *_ in odd}
    kept = language.keep_identified(frame, "key", "text", frame["lang"], frame["host"], model=model).collect()
    assert {r.key for r in kept} == {k for k, *_ in known}


def test_language_evidence_is_fused_as_stated(spark):
    """Votes, priors and declarations worked out one by one."""
    rng, rows = random.Random(8), []
    hosts = ["a.example.org", "b.example.org", "c.example.org", "shop.example.net", "alone", "x.y.example.com", None]
    for i in range(160):
        code = ("en", "fr", "de")[min(i % 5, 2)]
        text = " ".join(rng.choices(WORDS[code], k=rng.choice([0, 1, 4, 40])))
        rows.append((i, text or None, rng.choice([code, code.upper(), None, "fr", "zz" if i == 7 else code]), hosts[i % 7]))
    rows += [rows[40], (900, "the house and " * 60_000, None, "alone")]
    frame = spark.createDataFrame(rows, "key long, text string, lang string, host string")
    model = language.fit_text_model(frame, "text", language.language_code(frame["lang"]))
    assert model.languages == ["de", "en", "fr", "zz"]
    model = language.TextModel(model.languages[:3], model.weights[:, [0, 1, 2, 4]])
    found = {r.key: r for r in language.identify_languages(frame, "key", "text", frame["lang"], frame["host"], model=model).collect()}

    counts, said = {}, []
    for _, text, _, host in rows:
        names = (host or "").split(".")
        levels = ["all", ("suffix", names[-1]), ("domain", ".".join(names[-2:])), ("host", ".".join(names))]
        evidence = 0.3 * model.evidence(text.encode()) if text else np.zeros(4)
        said.append((levels, evidence))
        for level in levels:
            counts.setdefault(level, np.zeros(4))[evidence.argmax()] += len((text or "").replace(" ", "").encode()) >= 20
    for (key, _, declared, _), (levels, evidence) in zip(rows, said, strict=True):
        prior = (counts["all"] + 1) / (counts["all"] + 1).sum()
        for above, level in zip([None, *levels[1:]], levels[1:], strict=False):
            if above is None or counts[above].sum() != counts[level].sum():
                prior = (counts[level] + 20 * prior) / (counts[level].sum() + 20)
        fused = evidence + np.log(prior)
        if declared and declared.lower() in model.languages:
            right = [name == declared.lower() for name in model.languages]
            fused += np.log([*np.where(right, 0.9, 0.05), 1 / 3])
        chances = np.exp(fused - fused.max())
        assert found[key].language == [*model.languages, None][fused.argmax()]
        assert found[key].confidence == pytest.approx(1 / chances.sum(), rel=1e-6)


def ordered_texts(n: int, seed: int) -> list[str]:
    """Made-up sentences whose kinds of words follow each other in a fixed order."""
    rng = random.Random(seed)
    kinds = ["the a this every".split(), "green old small quiet new".split(), "house river window garden street".split(),
             "stands shines waits grows".split(), "near behind above beside".split()]
    return [" ".join(rng.choice(kind) for _ in range(rng.randint(3, 9)) for kind in kinds) for _ in range(n)]


def test_likelihood_prefers_held_out_text_to_its_words_in_random_order(spark):
    rng = random.Random(4)
    known = [(i, t) for i, t in enumerate(ordered_texts(400, 1))]
    new = ordered_texts(60, 2)
    mixed = [" ".join(rng.sample(t.split(), len(t.split()))) for t in new]
    weights = likelihood.fit(spark.createDataFrame([*known, (-1, None), (-2, "")], "doc_id long, text string"))
    rows = [(i, t, "clash", "clash") for i, t in enumerate([*new, *mixed, None, " .,! ", "word " * 500_000, new[0]])]
    table = spark.createDataFrame(rows + rows[:1], "doc_id long, text string, id string, n_words string").repartition(3)
    scored = {r.doc_id: r for r in likelihood.score(table, weights).collect()}
    assert likelihood.score(table, weights).count() == len(rows) + 1
    assert sum(scored[i].log_likelihood > scored[i + 60].log_likelihood for i in range(60)) >= 57
    assert [tuple(scored[i])[1:] for i in (120, 121)] == [(0, 0.0, None)] * 2
    assert scored[122].n_words == 500_000 and scored[122].per_word == pytest.approx(scored[122].log_likelihood / 500_000)
    assert scored[123].log_likelihood == pytest.approx(scored[0].log_likelihood, rel=1e-5)

    # One word at a time, and over all ids that could stand there.
    row, places = likelihood.laid_out([likelihood.word_ids(new[0])])
    single = [float(likelihood.predict(weights, row, places[i : i + 1])[0]) for i in range(len(places))]
    assert scored[0].log_likelihood == pytest.approx(sum(single), rel=1e-4)
    everything = np.stack([row] * likelihood.IDS)
    everything[:, places[4]] = np.arange(likelihood.IDS)
    at = np.arange(likelihood.IDS) * len(row) + places[4]
    assert np.exp(likelihood.predict(weights, everything.ravel(), at)).sum() == pytest.approx(1, rel=1e-3)


def test_words_of_any_script():
    ids = likelihood.word_ids
    assert ids("The house, the HOUSE!").tolist() == ids("the house the house").tolist()
    assert len(ids("«Été» – l’été…")) == 3 and ids("été")[0] == ids("«Été» – l’été…")[0] == ids("«Été» – l’été…")[2]
    assert len(ids("\u65e5\u672c\u8a9e")) == 3
    assert len(ids(None)) == len(ids(" .\n")) == 0


def test_slopes_match_differences():
    rng, w = np.random.default_rng(3), {k: v.astype(np.float64) for k, v in likelihood.new_weights().items()}
    row, places = likelihood.laid_out([rng.integers(0, likelihood.IDS, 40).astype(np.uint16)])
    slopes = {}
    likelihood.predict(w, row, places, slopes)
    for name, value in w.items():
        at = np.unravel_index(np.abs(slopes[name]).argmax(), value.shape)
        change = []
        for step in (1e-5, -2e-5):
            value[at] += step
            change.append(-likelihood.predict(w, row, places).sum())
        value[at] += 1e-5
        assert slopes[name][at] == pytest.approx((change[0] - change[1]) / 2e-5, rel=1e-3)


def test_training_reaches_every_word(spark, monkeypatch):
    # Each of these words stands once in the corpus, which takes several rounds and shares.
    monkeypatch.setattr(likelihood, "SHARE_WORDS", 2000)
    rare = [f"rare{i}" for i in range(40)]
    docs = spark.createDataFrame([(i, "the green house " * 300 + word) for i, word in enumerate(rare)], "doc_id long, text string")
    before, after = likelihood.new_weights()["seen"], likelihood.fit(docs)["seen"]
    ids = np.concatenate([likelihood.word_ids(word) for word in rare])
    # They stand behind other words only, which they help to predict from there.
    behind = [place > 0 for place in likelihood.PLACES]
    assert [(before[i, ids] != after[i, ids]).any(axis=1).all() for i in range(4)] == behind


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, source string")
    items = spark.createDataFrame([], "item_id long, text string")
    assert packing.pack_best_fit(docs).count() == 0
    assert token_files.write_token_files(docs, new_work_dir(spark, "test-none")).count() == 0
    assert simhash.near_duplicates(docs).count() == 0
    assert contamination.find_contamination(docs, items).count() == 0
    assert contamination.decontaminate(docs, items).count() == 0
    assert likelihood.score(docs, likelihood.fit(docs)).count() == 0
    assert language.identify_languages(docs, "doc_id", "text", docs["lang"], docs["source"]).count() == 0
    assert language.keep_identified(docs, "doc_id", "text", docs["lang"], docs["source"]).count() == 0
