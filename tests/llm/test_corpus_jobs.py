"""Corpus jobs against brute force, round trips and planted signals. All texts,
turns and vectors here are made up for the tests."""

import hashlib
import math
import os
import zlib
from collections import Counter

import numpy as np
import pandas as pd
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from tickerlens.llm import chat, mixing, near_duplicates, nearest, packing, perplexity, quality, \
    token_store, top_products, url_filter
from tickerlens.llm.gated_model import GatedModel, Lanes
from tickerlens.llm.tokens import Encoder, encoded, tokenizer_json
from tickerlens.llm.wavelet import WaveletMatrix

ODD_TEXTS = [None, "", " ", "a  b", "\n  b \n\n c", " x   y ", "a\t b,c. d", "it's <|endoftext|> ok",
             "word " * 3000, "word " * 3000, "é ü, ñ.", "x" * 9000]
DOCUMENTS = "doc_id bigint, text string, lang string, source string, n_chars bigint, score string"


def _documents(spark, texts):
    return spark.createDataFrame(
        [(i, text, None, None, len(text) if text else None, "own column")
         for i, text in enumerate(texts)], DOCUMENTS)


def _ids(texts):
    from tokenizers import Tokenizer

    whole = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return [whole.encode(text or "", add_special_tokens=False).ids + [0] for text in texts]


def _crc(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_pieces_encode_like_whole_texts():
    found = [np.frombuffer(ids, "<u4").tolist() for ids in encoded(tokenizer_json(), ODD_TEXTS, 4)]
    assert found == _ids(ODD_TEXTS)


def test_words_go_straight_to_the_merge_rules(monkeypatch):
    texts = ["A señor, Größe!\nÉté the\nend.", "the  señor\n\nGröße the. end", None, "É"]
    encoder, whole = Encoder(tokenizer_json()), []
    encode = encoder._encode
    monkeypatch.setattr(encoder, "_encode", lambda texts: whole.extend(texts) or encode(texts))
    for _ in range(2):
        found = [np.frombuffer(ids, "<u4").tolist() + [0] for ids in encoder.encode(texts)]
        assert found == _ids(texts)
    # Only first pieces, empty ones and stops take the longer way.
    assert set(whole) == {"A", "the  señor\n\nGröße", "", "É", " ", ",", "!", "."}


@pytest.mark.parametrize("values", [[], [0], [5, 1, 5, 70_000, 0, 5], list(range(700)) * 3])
def test_wavelet_matrix(values):
    values = np.array(values, np.int64)
    matrix = WaveletMatrix.from_bytes(*WaveletMatrix.build(values).to_bytes())
    assert matrix.decode().tolist() == values.tolist()
    for i in range(0, len(values), 97):
        assert matrix.access(i) == values[i]
        places = np.flatnonzero(values == values[i])
        assert matrix.count(int(values[i])) == len(places)
        assert matrix.find(int(values[i]), len(places) - 1) == places[-1]


def test_token_shards_round_trip(spark, scratch):
    token_store.write_shards(_documents(spark, ODD_TEXTS), f"{scratch}/shards", shard_tokens=100)
    found = sorted(map(tuple, token_store.read_documents(spark, f"{scratch}/shards").collect()))
    ids, start, expected = _ids(ODD_TEXTS), 0, []
    for doc_id, own in enumerate(ids):
        expected.append((doc_id, start, len(own), _crc(own)))
        start += len(own)
    assert found == expected


def test_token_shards_answer_searches(spark, scratch):
    token_store.write_shards(_documents(spark, ODD_TEXTS), f"{scratch}/shards", shard_tokens=100)
    own = _ids(ODD_TEXTS)
    ids = [(one, doc_id, offset) for doc_id, document in enumerate(own)
           for offset, one in enumerate(document)]
    often = Counter(one for one, *_ in ids)
    for token in (0, often.most_common(1)[0][0], min(often, key=often.get), 50_000):
        found = token_store.find_token(spark, f"{scratch}/shards", token).collect()
        assert sorted(map(tuple, found)) == [
            (place, *where) for place, (one, *where) in enumerate(ids) if one == token]
    counts = token_store.count_tokens(spark, f"{scratch}/shards", [*often, 50_000, 10 ** 6]).collect()
    assert dict(map(tuple, counts)) == {**often, 50_000: often[50_000], 10 ** 6: 0}
    wanted = [*range(0, len(ids), 71), len(ids) - 1, len(ids), -1, None, 0]
    positions = spark.createDataFrame([(place,) for place in wanted], "position bigint")
    found = token_store.tokens_at(spark, f"{scratch}/shards", positions).collect()
    assert sorted(map(tuple, found)) == sorted(
        {(place, ids[place][0]) for place in wanted if place is not None and 0 <= place < len(ids)})


@pytest.mark.parametrize("leaf", [3, 1000])
def test_packing(spark, leaf):
    texts = ODD_TEXTS + ["word " * n for n in range(0, 1200, 60)]
    pieces = packing.token_pieces(_documents(spark, texts))
    rows = packing.pack(pieces, leaf_pieces=leaf).collect()
    for doc_id, ids in enumerate(_ids(texts)):
        own = sorted((r for r in rows if r.doc_id == doc_id), key=lambda r: r.piece)
        assert [r.piece for r in own] == list(range(len(own)))
        assert sum(r.length for r in own) == len(ids) and (len(ids) > 2048) == (len(own) > 1)
        assert all(r.length == 2048 for r in own[1:])
        assert all(r.ids_crc32 == _crc(ids[r.start:r.start + r.length]) for r in own)
    ends = Counter()
    for r in sorted(rows, key=lambda r: r.offset):
        assert r.offset == ends[r.sequence_id]
        ends[r.sequence_id] += r.length
    assert max(ends.values()) <= 2048
    if leaf == 1000:
        assert len(ends) == math.ceil(sum(ends.values()) / 2048)
    assert packing.pack(pieces.limit(0)).isEmpty()


def _simhash(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles]
    return sum(1 << bit for bit in range(64)
               if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("longest", [2000, 3])
def test_near_duplicates(spark, longest):
    random = np.random.default_rng(1)
    long_text = [f"w{n}" for n in random.integers(0, 500, 400)]
    texts = [*ODD_TEXTS, "One two", "one TWO"]
    for _ in range(25):
        changed = list(long_text)
        changed[random.integers(0, 400)] = "other"
        texts += [" ".join(changed)]
    prints = [_simhash(text) for text in texts]
    group = list(range(len(texts)))
    for _ in texts:
        for a in range(len(texts)):
            group[a] = min(group[b] for b in range(len(texts))
                           if (prints[a] ^ prints[b]).bit_count() <= 3)
    found = near_duplicates.near_duplicates(_documents(spark, texts), longest_list=longest)
    assert sorted(map(tuple, found.collect())) == [
        (i, f"{prints[i]:016x}", group[i]) for i in range(len(texts))]
    kept = near_duplicates.without_near_duplicates(_documents(spark, texts))
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(group))


def test_near_duplicates_without_ids_or_with_one_id(spark):
    random = np.random.default_rng(8)
    long_text, other = ([f"w{n}" for n in random.integers(0, 500, 400)] for _ in range(2))
    near = next(" ".join([*long_text[:i], "changed", *long_text[i + 1:]]) for i in range(400)
                if 0 < (_simhash(" ".join(long_text)) ^ _simhash(
                    " ".join([*long_text[:i], "changed", *long_text[i + 1:]]))).bit_count() <= 3)
    texts = [(7, " ".join(long_text)), (None, near), (5, " ".join(other)), (5, "another text of this id"),
             (None, "no id either"), (None, "no id either"), (5, " ".join(other))]
    documents = spark.createDataFrame([(i, text, None, None, None, "own") for i, text in texts],
                                      DOCUMENTS.replace("score", "text_hash"))
    found = near_duplicates.near_duplicates(documents).select("doc_id", "component_id").collect()
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, [
        (7, 7), (None, 7), (5, 5), (5, 5), (None, None), (None, None), (5, 5)]))
    kept = near_duplicates.without_near_duplicates(documents)
    assert kept.columns == documents.columns
    assert sorted(str((row.doc_id, row.text)) for row in kept.collect()) == sorted(
        str(texts[i]) for i in (0, 2, 3, 4))


def test_chat_round_trip(spark):
    odd = r"<\|end|> [\INST] </s><s> [/INST]"
    turns = [(1, 0, "user", odd), (1, 1, "user", None), (1, 2, "assistant", odd),
             (1, 3, "assistant", "é"), (2, 0, None, "x"), (2, 0, None, "x"), (None, None, "end", "")]
    rows = spark.createDataFrame(turns, "conv_id int, turn int, role string, text string")
    found = {r.conv_id: r for r in chat.chat_digests(chat.format_chats(rows)).collect()}
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    for conv_id, row in found.items():
        own = [(role or "", text or "") for c, _, role, text in turns if c == conv_id]
        learned = "".join(text for role, text in own if role == "assistant")
        assert (row.n_turns, row.loss_chars) == (len(own), len(learned))
        assert row.turns_sha256 == digest("".join(f"{role}\n{text}\n" for role, text in own))
        assert row.loss_sha256 == digest(learned)
    assert len(found) == 3


def test_url_rules_and_terms(spark):
    cases = {
        None: ("", "", None, "allow"), "no scheme": ("", "", None, "allow"),
        "http://A.Example.com/en/1?x": ("a.example.com", "/en/1", "example.com/en/", "block"),
        "http://www.example.com/en/": ("www.example.com", "/en/", "www.example.com/en/", "allow"),
        "http://example.com": ("example.com", "", None, "allow"),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://casino.org/": ("casino.org", "/", None, "block"),
        "http://cheap-cheap.org/": ("cheap-cheap.org", "/", None, "allow"),
        "http://cheap-pills.org/": ("cheap-pills.org", "/", None, "block"),
        "http://casinos.org/essex": ("casinos.org", "/essex", None, "allow")}
    pages = spark.createDataFrame(list(enumerate(cases)), "page_id int, url string")
    assert [tuple(r)[1:] for r in url_filter.judge(pages).orderBy("page_id").collect()] == \
        list(cases.values())


def test_url_terms_equal_a_naive_search(spark):
    """Addresses made up for the test, judged by a vocabulary of its own."""
    terms = [("Bad", True), ("bad", False), ("ab", False), ("b", False), ("a-b", False), ("", True),
             (None, True), ("ba", None)]
    strict, soft = {"bad"}, {"ab", "b", "a-b", "ba"}
    random = np.random.default_rng(5)
    urls = ["x://" + "".join(random.choice(["a", "b", "-", "/", "bad", "B", "1", "é"], 7))
            for _ in range(400)]

    def words(url):
        edge = lambda part: not part[:1].isalnum()
        return {url[i:j] for i in range(len(url)) for j in range(i + 1, min(len(url), i + 3) + 1)
                if edge(url[i - 1:i] if i else "") and edge(url[j:])}

    pages = spark.createDataFrame(list(enumerate(urls)), "page_id int, url string")
    vocabulary = spark.createDataFrame(terms, "term string, strict boolean")
    found = url_filter.judge(pages, (), vocabulary).orderBy("page_id").collect()
    expected = ["block" if words(url.lower()) & strict or len(words(url.lower()) & soft) > 1
                else "allow" for url in urls]
    assert [row.verdict for row in found] == expected and len(set(expected)) == 2


def _embeddings(spark, count=700):
    random = np.random.default_rng(3)
    vectors = random.normal(size=(count, 8)).astype(np.float32)
    vectors[5:40] = vectors[5]
    rows = [(i, vector.tolist()) for i, vector in enumerate(vectors)]
    odd = [(1000, None), (1001, [None] * 8), (1002, [float("nan")] * 8), (1003, [float("inf")] * 8)]
    return vectors.astype(float), spark.createDataFrame(
        rows + odd, "vec_id bigint, embedding array<float>")


def _expected(scores, ids, query):
    order = [i for i in np.lexsort((ids, scores)) if i != query][:10]
    return [(rank, i) for rank, i in enumerate(order, 1)]


def test_top_products_are_exact(spark):
    vectors, rows = _embeddings(spark)
    whole = np.floor(1024 * vectors).astype(int)
    table = rows.where(top_products.usable()).select("vec_id", top_products.scaled().alias("vector"))
    found = top_products.top_products(table, table.where("vec_id % 50 = 5"), block=200, query_block=5)
    found = found.orderBy("query_id", "rank").collect()
    for query in range(5, 700, 50):
        scores = whole @ whole[query]
        own = [r for r in found if r.query_id == query]
        assert [(r["rank"], r.vec_id) for r in own] == _expected(-scores, np.arange(700), query)
        assert [r.score for r in own] == [scores[r.vec_id] for r in own]


def test_nearest_neighbours_are_mostly_found(spark):
    vectors, rows = _embeddings(spark)
    found = nearest.nearest(rows, F.col("vec_id") % 50 == 5).collect()
    hits = 0
    for query in range(5, 700, 50):
        scores = np.sqrt(((vectors - vectors[query]) ** 2).sum(axis=1))
        own = {(r["rank"], r.vec_id): r.score for r in found if r.query_id == query}
        assert len(own) == 10
        assert all(score == pytest.approx(scores[i]) for (_, i), score in own.items())
        hits += len({i for _, i in own} & {i for _, i in _expected(scores, np.arange(700), query)})
    assert hits >= 0.9 * 10 * 14


def test_nearest_neighbours_of_each_length(spark):
    vectors = [[1.0, i] for i in range(30)] + [[1.0, 2.0, i] for i in range(12)]
    rows = spark.createDataFrame([(i, [float(x) for x in vector]) for i, vector in
                                  enumerate(vectors)], "vec_id bigint, embedding array<float>")
    found = nearest.nearest(rows, F.col("vec_id").isin(0, 30), 3).collect()
    assert {(r.query_id, r["rank"], r.vec_id) for r in found} == {
        (start, place, start + place) for start in (0, 30) for place in (1, 2, 3)}


def _labelled(spark, count=900):
    """Sound texts, shouting ones and ones with an insult."""
    random = np.random.default_rng(5)
    texts, labels = [], []
    for i in range(count):
        text = " ".join(f"word{n}" for n in random.integers(0, 300, 60))
        weak, toxic = i % 6 == 0, i % 6 == 1
        texts.append(text.upper().replace(" ", "!! ") if weak else text + " idiot" * toxic)
        labels.append((i, int(not weak), int(toxic)))
    return _documents(spark, [*texts, None, ""]), spark.createDataFrame(
        labels + [(5000, None, None)], "doc_id bigint, quality int, toxic int")


def test_quality_of_held_out_documents(spark):
    documents, labels = _labelled(spark)
    scored = quality.scored_documents(documents, labels).join(labels, "doc_id", "left").toPandas()
    assert len(scored) == 902 and scored["score"].between(0, 1).all()
    held_out = scored[scored["held_out"] & scored["quality"].notna()]
    assert (held_out["predicted"] == held_out["quality"]).mean() > 0.97
    assert quality.good_documents(documents, labels).columns == documents.columns


def test_pairs_of_a_factorisation_machine():
    """The linear-time margin equals a loop over all pairs of features."""
    random = np.random.default_rng(2)
    rows = quality.document_features(pd.Series(["a b b c", None, "d a"]), pd.Series([7, None, 3]))
    size = quality.SIZE + quality.LENGTH_LEVELS
    machine = quality.FactorisationMachine(0.3, random.normal(size=size), random.normal(size=(size, 4)))
    for text, start in enumerate(rows.starts):
        end = start + rows.sizes()[text]
        own = list(zip(rows.numbers[start:end], rows.values[start:end]))
        expected = 0.3 + sum(machine.weights[i] * x for i, x in own) + sum(
            machine.vectors[i] @ machine.vectors[j] * x * y
            for place, (i, x) in enumerate(own) for j, y in own[place + 1:])
        assert machine.margins(rows)[0][text] == pytest.approx(expected, rel=1e-4)


def test_repeated_ids_stay_within_the_training_rows(spark, monkeypatch):
    """One labelled id in many rows can't send more than the stated rows to the driver."""
    documents = _documents(spark, ["good words"] * 40).withColumn("doc_id", F.lit(1).cast("bigint"))
    labels = spark.createDataFrame([(1, 1, 0)], "doc_id bigint, quality int, toxic int")
    sizes = []
    monkeypatch.setattr(quality, "fit", lambda rows, *_: sizes.append(len(rows.starts)))
    quality.train(documents, labels, training_rows=8)
    fit = mixing.fit
    monkeypatch.setattr(mixing, "fit", lambda rows, *rest: sizes.append(len(rows.starts)) or
                        fit(rows, *rest, steps=1))
    mixing.membership(documents, mixing.domains(labels), ["sound", "weak"], training_rows=8)
    assert sizes == [8, 8]


def test_rates_meet_the_targets(spark):
    random = np.random.default_rng(2)
    shares = random.dirichlet([0.05, 0.05, 0.05], 900)
    members = spark.createDataFrame(
        [(int(n), own.tolist()) for n, own in zip(random.integers(0, 2000, 900), shares)],
        "n_tokens bigint, shares array<double>")
    steps = mixing.fit_rates(members, {"a": 3, "b": 1, "c": 1})
    found = members.withColumn("rate", mixing.rate(steps)).toPandas()
    tokens = np.stack(found["shares"]).T @ (found["rate"] * found["n_tokens"])
    assert tokens / tokens.sum() == pytest.approx([0.6, 0.2, 0.2], abs=0.01)
    assert found["rate"].between(0, 1).all()


def test_mix_keeps_sound_texts(spark):
    documents, labels = _labelled(spark)
    kept = {r.doc_id for r in mixing.mix(documents, labels).collect()}
    assert len([i for i in range(900) if i % 6 > 1 and i in kept]) >= 0.97 * 600
    assert len([i for i in range(900) if i % 6 == 1 and i in kept]) <= 0.2 * 150
    # A domain that is missing doesn't shrink the rest.
    sound = documents.join(labels.where("quality = 1 AND toxic = 0"), "doc_id", "left_semi")
    assert mixing.mix(sound, labels).count() >= 0.97 * sound.count()


def test_labels_without_documents_take_no_room(spark, monkeypatch):
    learned = []
    fit = mixing.fit
    monkeypatch.setattr(mixing, "fit", lambda texts, *rest: learned.append(len(texts.starts)) or
                        fit(texts, *rest, steps=1))
    labels = spark.range(1000).select(F.col("id").alias("doc_id"), F.lit("sound").alias("domain"))
    mixing.membership(_documents(spark, ["some text"] * 20), labels, ["sound"], 20)
    assert learned == [20]


def test_language_model_scores(spark):
    random = np.random.default_rng(9)
    # Each word is followed by one of two others, which counts alone don't show.
    texts = []
    for _ in range(400):
        word, text = int(random.integers(0, 40)), []
        for _ in range(80):
            word = (2 * word + int(random.integers(0, 2))) % 40
            text.append(f"w{word}")
        texts.append(" ".join(text))
    texts += [None, "", "never seen", texts[0]]
    found = perplexity.scored_documents(_documents(spark, texts)).orderBy("doc_id").collect()
    tokens = [[*(text or "").encode().lower().split(), b""] for text in texts]
    counts = Counter(word for i, own in enumerate(tokens)
                     if zlib.crc32(str(i).encode()) % 7 != 2 for word in own)
    total = sum(counts.values())
    for row, own in zip(found, tokens):
        assert (row.n_tokens, row.train_tokens) == (len(own), total)
        assert row.n_known == sum(word in counts for word in own)
        assert row.base_score == pytest.approx(
            sum(math.log10((counts[word] + 1) / (total + len(counts) + 1)) for word in own))
    unseen = [row for row in found[:400] if row.held_out]
    assert sum(row.score for row in unseen) > sum(row.base_score for row in unseen)


def test_language_model_learns_from_every_word():
    text = np.arange(400, dtype=np.int32)
    model = GatedModel.start(np.ones(400), 1.0)
    before = model.gates.copy()
    model.train(Lanes.of([text], 399), {})
    assert (model.gates[:400] != before[:400]).any(axis=1).all()


def test_language_model_slopes_are_those_of_its_loss():
    text = np.append(np.random.default_rng(2).integers(0, 31, 25), 29).astype(np.int32)
    model, lanes = GatedModel.start(np.arange(30, 0, -1.0), 5.0), Lanes.of([text], 29)
    model.classes[:, :-1] *= 30
    model.words[:, :-1] *= 30
    weights, names = model.flat(), ("gates", "state", "classes", "words")
    squares = {name: np.full(getattr(model, name).shape, 1e-12, np.float32) for name in names}
    model.with_weights(weights).train(lanes, squares)
    for name, square in squares.items():
        place = np.unravel_index(square.argmax(), square.shape)
        losses = []
        for change in (0.01, -0.01):
            moved = model.with_weights(weights)
            getattr(moved, name)[place] += change
            losses.append(-moved.log_probabilities(lanes).astype(float).mean())
        assert abs(losses[0] - losses[1]) / 0.02 == pytest.approx(math.sqrt(square[place]), rel=0.02)


def test_language_model_finds_words_by_few_choices():
    counts = 1e6 / np.arange(1, 5001)
    model = GatedModel.start(counts, 5.0)
    choices = np.count_nonzero(model.cuts, axis=0)
    assert len(model.bounds) + choices @ counts / counts.sum() < 30 and choices.max() < 20
    # All words and the group of unknown ones share a probability of one.
    model.words[:, :-1] *= 30
    lanes = Lanes.of([np.array([word, 0], np.int32) for word in range(5001)], 0)
    first = model.log_probabilities(lanes)[lanes.begins]
    assert np.exp(first.astype(float)).sum() == pytest.approx(1, abs=1e-4)


def test_language_model_stays_finite_with_large_weights():
    text = np.arange(30, dtype=np.int32)
    model = GatedModel.start(np.ones(30), 1.0)
    model.classes[1:, -1] += 500
    model.words[::2, -1] -= 500
    model.train(Lanes.of([text], 29), {})
    assert np.isfinite(model.flat()).all()
    assert np.isfinite(model.log_probabilities(Lanes.of([text], 29))).all()


def test_vocabulary_grows_and_keeps_the_end(spark):
    counts = spark.createDataFrame([(f"w{i}".encode(), 1000) for i in range(5000)] + [(b"", 1)],
                                   "word binary, n bigint")
    common = perplexity.common_words(counts, 5000)
    assert common.vocabulary == 5001 and common.places[b""] < common.vocabulary


def test_language_model_where_ends_are_rare(spark):
    text = " ".join(f"w{i} w{i}" for i in range(2000))
    found = perplexity.scored_documents(_documents(spark, [text, text])).collect()
    assert len(found) == 2 and all(math.isfinite(row.score) for row in found)


def test_pipeline_keeps_different_documents(spark, scratch):
    """Sound documents that share an id, or have none, come out of all stages."""
    documents, labels = _labelled(spark)
    random = np.random.default_rng(9)
    texts = [" ".join(f"word{n}" for n in random.integers(0, 300, 80)) for _ in range(3)]
    more = spark.createDataFrame([(8000, texts[0], None, None, 500, None), (8000, texts[1], None, None, 500, None),
                                  (None, texts[2], None, None, 500, None), (None, texts[2], None, None, 500, None)],
                                 documents.schema)
    documents.unionByName(more).write.parquet(os.path.join(scratch, "documents.parquet"))
    labels.write.parquet(os.path.join(scratch, "labels.parquet"))
    pieces = corpus_pipeline.run(spark, scratch)
    lengths = sorted(row.length for row in pieces.where("doc_id IS NULL OR doc_id = 8000").collect())
    assert lengths == sorted(len(ids) for ids in _ids(texts))
