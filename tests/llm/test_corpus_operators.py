"""Corpus operators against plain Python, on small made-up texts with odd rows."""

import base64
import hashlib
import math
import os
import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from sigscan.llm import (
    byte_bpe,
    components,
    credentials,
    exact_dedup,
    fingerprints,
    jaccard_join,
    language_id,
    language_model,
    packing,
    quality,
    substring_dedup,
)

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id bigint, text string, row string, kept string"  # two columns whose names clash


def lowered(text):
    """``text`` with A to Z in lower case and all else as it is."""
    return "".join(c.lower() if c < "\x80" else c for c in text or "")


def texts():
    """Invented texts: copies, edited copies, shared passages, and odd ones."""
    pick = random.Random(4)
    vocabulary = ["".join(pick.choice("abcdeé") for _ in range(pick.randint(2, 6))) for _ in range(900)]
    passage = " ".join(pick.choice(vocabulary) for _ in range(40))
    out = [None, "", " \n ", "one", "one two", "漢字 😀", "a  b", "a b", "x" * 3000, "und " * 400]
    for _ in range(25):
        words = [pick.choice(vocabulary) for _ in range(pick.randint(8, 200))]
        out += [" ".join(words), "  ".join(words)]
        for share in (0.01, 0.03, 0.1):
            out.append(" ".join(pick.choice(vocabulary) if pick.random() < share else w for w in words).title())
        out.append(" ".join(words[:20]) + " " + passage + "\n" + " ".join(words[-5:]))
    return out


@pytest.fixture(scope="module")
def rows():
    return list(enumerate(texts()))


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame([(i, t, "x", "y") for i, t in rows], SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def tokenizer_file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def reference_tokenizer():
    with open(tokenizer_file("byte_bpe_50k.tiktoken"), "rb") as file:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
    return tiktoken.Encoding("test", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_token_ids_and_round_trip(docs, rows, empty, reference_tokenizer):
    spec = byte_bpe.spec_from_ranks(tokenizer_file("byte_bpe_50k.tiktoken"))
    got = {r.id: r for r in byte_bpe.decode(byte_bpe.encode(docs, spec), spec).collect()}
    for i, text in rows:
        assert np.frombuffer(got[i].ids, "<u4").tolist() == reference_tokenizer.encode_ordinary(text or "")
        assert got[i].bytes.decode() == (text or "")
    together = {r.id: (r.ids, r.bytes) for r in byte_bpe.encode(docs, spec, decoded=True).collect()}
    assert together == {i: (r.ids, r.bytes) for i, r in got.items()}
    assert byte_bpe.encode(empty, spec).count() == 0


def test_both_engines_agree_on_odd_white_space(reference_tokenizer):
    spec = byte_bpe.spec_from_json(tokenizer_file("byte_bpe_50k.json"))
    pick = random.Random(1)
    for _ in range(3000):
        text = "".join(pick.choice(" \n\t ab'sR9.,é漢😀 \x1c​") for _ in range(pick.randint(0, 40)))
        expected = np.array(reference_tokenizer.encode_ordinary(text), "<u4").tobytes()
        assert byte_bpe.codec(spec).encode(text) == expected == byte_bpe.codec(spec, quick=True).encode(text)


def test_offsets_cover_characters_split_between_tokens():
    codec = byte_bpe.codec(byte_bpe.spec_from_json(tokenizer_file("byte_bpe_50k.json")))
    text = "é漢x 😀y"
    starts, ends = codec.offsets(text, codec.encode(text))
    assert starts[0] == 0 and ends[-1] == len(text)
    assert all(a < b for a, b in zip(starts, ends)) and all(b >= a for a, b in zip(starts[1:], ends))


def test_packing_covers_every_token_once(docs, rows, empty, reference_tokenizer):
    spec = byte_bpe.spec_from_json(tokenizer_file("byte_bpe_50k.json"))
    got = packing.pack_documents(docs.coalesce(1), spec).collect()
    joined, sequences = {}, {}
    for r in sorted(got, key=lambda r: r.start):
        assert len(joined.setdefault(r.id, b"")) == 4 * r.start
        joined[r.id] += r.ids
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for i, text in rows:
        assert np.frombuffer(joined[i], "<u4").tolist() == [*reference_tokenizer.encode_ordinary(text or ""), packing.END]
    for spans in sequences.values():
        spans.sort()
        assert [a for a, _ in spans] == [sum(n for _, n in spans[:k]) for k in range(len(spans))]
        assert sum(n for _, n in spans) <= packing.SEQUENCE
    assert len(sequences) == -(-sum(len(t) // 4 for t in joined.values()) // packing.SEQUENCE)
    assert packing.pack_documents(empty, spec).count() == 0


def test_exact_copies(spark, docs, rows, empty):
    groups = {}
    for i, text in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", text or ""), []).append(i)
    got = {r.id: r for r in exact_dedup.mark_copies(docs).collect()}
    for text, ids in groups.items():
        for i in ids:
            assert (got[i].keep_id, got[i].group_size, got[i].kept) == (min(ids), len(ids), i == min(ids))
            assert got[i].text_sha256 == hashlib.sha256(text.encode()).hexdigest()
    assert sorted(r.doc_id for r in exact_dedup.drop_copies(docs).collect()) == sorted(map(min, groups.values()))
    assert exact_dedup.mark_copies(empty).count() == 0
    repeated = spark.createDataFrame([(1, "a", "", ""), (1, "a", "", ""), (None, "a", "", ""), (None, "b", "", "")], SCHEMA)
    assert exact_dedup.drop_copies(repeated).count() == 2


def test_secret_scan_links_weak_parts(spark, empty):
    # All credentials here are made up for the test.
    key = "AKIA" + "Q" * 16
    blob = "Zx9" * 12
    given = [
        (1, f"é password = 'abc123' then {key}"),
        (2, f"{blob} alone says nothing"),
        (3, f"{key} {blob}"),
        (4, f"{key} " + "word " * 100 + blob),
        (5, "token: abc secret=short1 " + "0f" * 12),
        (6, None),
    ]
    docs = spark.createDataFrame([(i, t, "", "") for i, t in given], SCHEMA)
    got = {r.id: [(s.kind, s.start, s.end) for s in r.spans] for r in credentials.find_secrets(docs).collect()}
    assert got[1] == [("assign", 2, 20), ("access", 27, 47)]
    assert got[2] == got[6] == []
    assert got[3] == [("access", 0, 20), ("opaque", 21, 57)]
    assert got[4] == [("access", 0, 20)]
    assert got[5] == [("assign", 11, 24), ("hex", 25, 49)]
    masked = {r.doc_id: r.text for r in credentials.redact(docs).collect()}
    assert masked[3] == "[secret] [secret]" and masked[2] == given[1][1] and masked[6] is None
    assert credentials.find_secrets(empty).count() == 0


def test_address_and_opaque_secret_beside_it_are_reported(spark):
    # The addresses, the account and the key are made up for the test.
    address, blob = "https://db.example.com/v1", "Zx9" * 12
    page = "https://www.example.com/News/Archive/2024/Some-long-title-of-a-page"
    given = [f"{address} {blob}", f"see {address}", f"{page} and {page}", f"user: someone, {address}"]
    docs = spark.createDataFrame([(i, t, "", "") for i, t in enumerate(given)], SCHEMA)
    got = {r.id: [(s.kind, s.start, s.end) for s in r.spans] for r in credentials.find_secrets(docs).collect()}
    assert got == {0: [("endpoint", 0, 25), ("opaque", 26, 62)], 1: [], 2: [], 3: [("endpoint", 15, 40)]}
    assert {r.doc_id: r.text for r in credentials.redact(docs).collect()}[0] == "[secret] [secret]"


def test_strong_secrets_equal_plain_search(spark):
    # Invented texts, dense with made-up credentials and with strings that only resemble them.
    pick = random.Random(6)
    parts = ["password", "Secret", "api_key", "apiKEY", "token", '"', "'", ": ", " = ", ":=", "é", "😀", " ", "\n", "AKIA", "abc123", "x.y/z+w=="]
    parts += ["AKIA" + "Z9" * 8, "akia" + "Z9" * 8, "0a" * 12, "f" * 23, "F" * 24, "0123456789abcdef" * 3]
    given = ["".join(pick.choice(parts) for _ in range(pick.randint(1, 80))) for _ in range(400)]
    assign = re.compile("""((?i:password|passwd|secret|token|api_?key))["']?\\x20*[:=]\\x20*["']?([A-Za-z0-9+/_.=-]+)""")

    def plain(text):
        spans = [(m.start(), 0, m.end(), "assign") for m in assign.finditer(text) if len(m[2]) >= 6]
        spans += [(m.start(), 1, m.end(), "access") for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
        return sorted(spans + [(m.start(), 2, m.end(), "hex") for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24])

    docs = spark.createDataFrame([(i, t, "", "") for i, t in enumerate(given)], SCHEMA)
    got = {r.id: [tuple(s) for s in r.spans if s.kind in credentials.STRONG] for r in credentials.find_secrets(docs).collect()}
    assert sum(map(len, got.values())) > 1000
    assert got == {i: plain(t) for i, t in enumerate(given)}


def test_long_secret_is_linked_to_what_touches_it(spark):
    # The keys and the account are made up for the test.
    blob, name = "Zx9" * 300, "user=alice"
    given = [(1, f"{blob} {name}"), (2, f"{name} {blob}"), (3, blob + " " * 201 + name), (4, blob + " " * 200 + name)]
    docs = spark.createDataFrame([(i, t, "", "") for i, t in given], SCHEMA)
    got = {r.id: [(s.kind, s.start, s.end) for s in r.spans] for r in credentials.find_secrets(docs).collect()}
    assert got[1] == [("opaque", 0, 900), ("account", 901, 911)]
    assert got[2] == [("account", 0, 10), ("opaque", 11, 911)]
    assert got[3] == [] and got[4] == [("opaque", 0, 900), ("account", 1100, 1110)]


def test_repeated_passages_go(docs, rows, empty):
    words = {i: WORD.findall(t or "") for i, t in rows}
    first = {}
    for i, w in words.items():
        for p in range(len(w) - 12):
            first.setdefault(tuple(w[p : p + 13]), i)
    got = {r.id: r for r in substring_dedup.drop_repeats(docs).collect()}
    for i, w in words.items():
        gone = {q for p in range(len(w) - 12) if first[tuple(w[p : p + 13])] < i for q in range(p, p + 13)}
        assert (got[i].n_words, got[i].n_removed) == (len(w), len(gone))
        assert got[i].kept == " ".join(x for q, x in enumerate(w) if q not in gone)
    assert substring_dedup.drop_repeats(empty).count() == 0


def test_near_duplicates_lose_no_link(docs, rows, empty):
    sets = {}
    for i, text in rows:
        w = WORD.findall(lowered(text))
        sets[i] = {tuple(w[p : p + 5]) for p in range(len(w) - 4)} if len(w) > 4 else {tuple(w)} if w else set()
    lowest = {i: i for i in sets}
    changed = True
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    while changed:
        changed = False
        for a, b in links:
            low = min(lowest[a], lowest[b])
            changed |= lowest[a] != lowest[b]
            lowest[a] = lowest[b] = low
    got = {r.id: r for r in jaccard_join.near_duplicates(docs).collect()}
    assert links and {i: (len(s), lowest[i]) for i, s in sets.items()} == {i: (r.n_shingles, r.component_id) for i, r in got.items()}
    assert jaccard_join.near_duplicates(empty).count() == 0


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(1, 60)] + [(100, 90)], "a bigint, b bigint")
    got = {r.node: r.component for r in components.components(links).collect()}
    assert got == {**{i: 1 for i in range(2, 61)}, 100: 90}


def test_language_on_held_out_documents(spark, data_dir, empty):
    found = language_id.document_languages(spark, f"{data_dir}/sf0.01").where("held_out")
    truth = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").select("doc_id", "lang")
    right, total = found.join(truth, "doc_id").agg(F.count_if(F.col("lang") == F.col("lang_pred")), F.count("*")).first()
    assert right >= 0.98 * total
    model = language_id.train(empty.withColumn("lang", F.lit("x")), F.lit(True))
    assert model.predict([None, "", "12", "abc"])[0] == [language_id.UNDETERMINED] * 4


def test_quality_on_held_out_documents(spark, data_dir):
    found = quality.document_quality(spark, f"{data_dir}/sf0.01").where("held_out")
    truth = spark.read.parquet(f"{data_dir}/sf0.01/labels.parquet").select("doc_id", "quality")
    right, total = found.join(truth, "doc_id").agg(F.count_if(F.col("quality") == F.col("predicted")), F.count("*")).first()
    assert right >= 0.93 * total


def test_groups_of_terms_hold_no_other_columns(spark):
    """Made-up texts, with a repeated row, null columns and texts without words."""
    rows = [(i, i % 3, f"note {i}" if i % 4 else None, f"word{i % 7} word{i % 11} word{i}") for i in range(60)]
    rows += [rows[5], (60, None, "empty", ""), (None, 1, None, None)]
    df = spark.createDataFrame(rows, "id bigint, part int, note string, text string")
    terms = fingerprints.lexicon(df)
    found = fingerprints.fingerprints(df.repartition(4, "part"), terms, {"text": "marks"}, dealt_by="part")
    keys = re.findall(r"keys=\[([^\]]*)\]", found._jdf.queryExecution().executedPlan().toString())
    assert len(keys) == 4 and all({re.sub("#.*", "", k) for k in x.split(", ")} <= {"row_no", "c1", "rest", "subset"} for x in keys)
    assert Counter((r.id, r.part, r.note) for r in found.collect()) == Counter(r[:3] for r in rows)
    plain = fingerprints.fingerprints(df, terms, {"text": "marks"})
    assert found.exceptAll(plain).isEmpty() and plain.exceptAll(found).isEmpty()


def test_fingerprints(spark, data_dir):
    rows = fingerprints.edited_fingerprints(spark, f"{data_dir}/sf0.001").collect()
    docs = {r.doc_id: r.text for r in spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").collect()}
    order = sorted(docs, reverse=True)
    following = dict(zip(order, [*order[1:], order[0]]))
    prints = {}
    for r in rows:
        text, half = docs[r.doc_id], len(docs[r.doc_id]) // 2
        edited = text[: len(text) - half] + docs[following[r.doc_id]][:half]
        assert r.edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert prints.setdefault(text, r.fingerprint) == r.fingerprint
    assert sum(r.near_edited for r in rows) > 2 * sum(r.near_next for r in rows)


def test_a_value_is_computed_once_a_row(spark):
    three = F.sequence(F.lit(1), F.lit(3))
    drawn = fingerprints.once(F.rand(1), lambda x: F.transform(three, lambda k: x))
    assert [len(set(r.drawn)) for r in spark.range(5).select(drawn.alias("drawn")).collect()] == [1] * 5


def test_one_common_term_is_no_fingerprint(spark):
    """Made-up texts: each has a common mark and else words that few others have."""
    rows = [(i, " ".join(["|"] * (i % 3 == 0) + [f"w{i // 2 * 9 + k}" for k in range(9)])) for i in range(300)]
    df = spark.createDataFrame([*rows, (300, None)], "id bigint, text string")
    got = {r.id: r.marks for r in fingerprints.fingerprints(df, fingerprints.lexicon(df), {"text": "marks"}).collect()}
    assert len({tuple(got[i]) for i in range(0, 300, 6)}) == 50
    assert len(got) == 301 and not any(got[300])


def test_fingerprints_of_long_texts_with_half_their_words_replaced(spark):
    """Made-up texts of 40 to 6,000 words from one vocabulary; columns named like the operator's own."""
    pick = random.Random(3)
    rows = []
    for i in range(60):
        words = [f"w{pick.randint(0, 40_000)}" for _ in range((40, 600, 6000)[i % 3])]
        new = [f"w{pick.randint(0, 40_000)}" for _ in words[::2]]
        rows.append((i, i, i, " ".join(words), " ".join(words[: len(words) // 2] + new)))
    df = spark.createDataFrame([*rows, rows[0]], "term int, x int, subset int, text string, edited string")
    found = fingerprints.fingerprints(df, fingerprints.lexicon(df), {"text": "marks", "edited": "edited_marks"})
    assert found.columns == ["term", "x", "subset", "marks", "edited_marks"]
    other = found.select((F.col("term") - 3).alias("term"), F.col("marks").alias("others"))
    near = found.select("*", fingerprints.likeness(F.col("marks"), F.col("edited_marks")).alias("near"))
    got = near.join(other, "term", "left").select("term", "near", fingerprints.likeness(F.col("marks"), F.col("others")).alias("far")).collect()
    assert len(got) == 61 and sum(r.term == 0 for r in got) == 2
    for size in range(3):
        mine = [r for r in got if r.term % 3 == size and r.term < 57]
        assert sum(r.near > r.far for r in mine) > 0.9 * len(mine)


def test_likelihoods(docs, rows):
    learn = F.col("doc_id") % 3 != 0
    tokens = {i: [*WORD.findall(lowered(t)), None] for i, t in rows}
    counts = Counter(w for i, ws in tokens.items() if i % 3 for w in ws)
    total = sum(counts.values())
    for r in language_model.log_likelihoods(docs, learn).collect():
        own = tokens[r.id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(counts[w] > 0 for w in own), total)
        assert math.isclose(r.base_score, sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in own), abs_tol=1e-6)
        assert r.score <= 0


def test_network_learns_from_every_text(spark):
    """Each of 3,000 texts has a word of its own, in more tasks than one."""
    size = 3000
    lexicon = language_model.Lexicon(np.arange(1, size + 1), np.full(size, 6), 6 * size, size)
    network = language_model.GatedNetwork(lexicon.counts)
    before = network.p["embed"].copy()
    texts = [(i, bytearray(np.full(6, i + 1, np.int32).tobytes())) for i in range(size)]
    language_model.train(network, spark.createDataFrame(texts, "row_no bigint, places binary").repartition(3), 0)
    changed = (network.p["embed"] != before).any(axis=1)
    assert changed[1:].all() and np.isfinite(network.p["embed"]).all()


def test_training_leaves_no_weights_in_memory(spark, monkeypatch):
    made, broadcast = [], spark.sparkContext.broadcast

    def noted(value):
        made.append(broadcast(value))
        return made[-1]

    monkeypatch.setattr(spark.sparkContext, "broadcast", noted)
    places = [(i, bytearray(np.full(6, 1, np.int32).tobytes())) for i in range(8)]
    language_model.train(language_model.GatedNetwork(np.ones(3)), spark.createDataFrame(places, "row_no bigint, places binary"), 0)
    assert made
    for weights in made:
        with pytest.raises(Exception, match="destroyed"):
            weights.unpersist()


def test_training_brings_weights_back_in_parts(spark):
    network = language_model.GatedNetwork(np.ones(60_000))
    size = sum(v.nbytes for v in network.p.values())
    texts = spark.createDataFrame([(i, bytearray(np.full(6, i, np.int32).tobytes())) for i in range(8)], "row_no bigint, places binary")
    tracemalloc.start()
    try:
        language_model.train(network, texts, 0)
        assert tracemalloc.get_traced_memory()[1] < 0.75 * size
    finally:
        tracemalloc.stop()
