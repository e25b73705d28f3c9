"""Operators on documents, against brute force on small made-up rows.

``ODD`` holds nulls, empty and long texts, repeated rows and columns whose names
the operators use themselves.
"""

from __future__ import annotations

import collections
import hashlib
import os
import random

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from isobar.llm import byte_pairs, exact_copies, mixing, queries, sharding, simhash, winnowing
from isobar.llm.columns import stored

SCHEMA = "doc_id long, text string, source string, kept string, row string, score string, slot string, ids string"
LONG = " ".join(f"word{i % 977}" for i in range(30_000))


def odd_rows():
    texts = ["a b c d e", "a b c d e", None, "", "  \t\n", LONG, LONG, "ünï 漢字 🙂 's 12", "x" * 500, "One two three four."]
    rows = [(i, t, None if i % 4 == 0 else f"s{i % 3}") for i, t in enumerate(texts)]
    rows += [rows[0], rows[0], (None, "no id", "s1"), (None, None, None)]
    return [(*r, "x", "y", None, "z", "w") for r in rows]


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame(odd_rows(), SCHEMA)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def rank_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@pytest.mark.parametrize("digest", [exact_copies.sha256_digest, lambda text: F.substring(F.sha2(text, 256), 1, 1)])
def test_one_row_of_each_text_stays(odd, digest):
    """The second digest is so short that unequal texts share it."""
    _, found = exact_copies.find_copies(odd, digest)
    groups = collections.defaultdict(list)
    for doc_id, text, *_ in odd_rows():
        groups[text or ""].append(-1 if doc_id is None else doc_id)
    expected = sorted((i, max(ids), len(ids)) for ids in groups.values() for i in ids)
    rows = found.fillna(-1, ["doc_id", "keep_id"]).collect()
    assert sorted((r["doc_id"], r["keep_id"], r["group_size"]) for r in rows) == expected
    assert sum(r["kept"] for r in rows) == len(groups)


def test_without_copies_keeps_all_columns(odd, nothing):
    left = exact_copies.without_copies(odd)
    assert left.columns == odd.columns
    assert left.count() == len({r[1] or "" for r in odd_rows()})
    assert exact_copies.without_copies(nothing).count() == 0


def test_copies_of_a_common_text_are_spread_over_tasks(spark):
    rows = spark.range(0, 40_000, 1, 16).selectExpr("id AS doc_id", "if(id % 4 = 0, string(id), 'common') AS text")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "50000")
    try:
        _, found = exact_copies.find_copies(rows)
        tasks = found.where("group_size = 30000").groupBy(F.spark_partition_id().alias("task")).count()
        held = [r["count"] for r in tasks.collect()]
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert sum(held) == 30_000 and max(held) <= 10_000
    assert found.where("kept").count() == 10_001


def test_later_arrivals_meet_earlier_texts(spark, tmp_path):
    landing, state = str(tmp_path / "landing"), str(tmp_path / "state")
    exact_copies.land(spark.createDataFrame([(1, "a"), (2, "b")], "doc_id long, text string"), landing)
    exact_copies.follow(spark, landing, state)
    exact_copies.land(spark.createDataFrame([(3, "a")], "doc_id long, text string"), landing)
    groups = exact_copies.follow(spark, landing, state)
    assert sorted((r["keep"]["doc_id"], r["group_size"]) for r in groups.collect()) == [(2, 1), (3, 2)]


def test_token_ids_equal_those_of_the_library(spark, odd, nothing):
    ranks = byte_pairs.parse_ranks(byte_pairs.read_rank_file(rank_file()))
    library = tiktoken.Encoding("own", pat_str=byte_pairs.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    both = byte_pairs.encoded(odd, rank_file())
    rows = byte_pairs.decoded(both, rank_file(), "back").select("text", "ids", "back").collect()
    assert len(rows) == len(odd_rows())
    for r in rows:
        assert r["ids"] == library.encode_ordinary(r["text"] or "")
        assert r["back"] == (r["text"] or "")
    assert byte_pairs.encoded(nothing, rank_file()).count() == 0


def test_a_worker_forgets_what_it_learned_once_it_is_idle(monkeypatch):
    monkeypatch.setattr(byte_pairs, "IDLE_SECONDS", 0.2)
    byte_pairs.forget()
    for _ in range(2):
        with byte_pairs.learned():
            byte_pairs._tokens(b"YQ== 0")
    assert byte_pairs._tokens.cache_info().hits == 1  # the second task found what the first had learned
    byte_pairs._forgetting.join()
    assert byte_pairs._tokens.cache_info().currsize == 0


def test_last_stage_tells_whether_ids_give_back_the_text(spark, odd):
    rows = corpus_pipeline.tokenise(spark, odd, "").collect()
    digests = [hashlib.sha256((text or "").encode()).hexdigest() for _, text, *_ in odd_rows()]
    assert sorted(r["decoded_sha256"] for r in rows) == sorted(digests)
    assert all(r["restored"] and r["n_tokens"] == len(r["ids"]) for r in rows)


def test_transducer_encodes_random_pieces_like_the_library():
    ranks = byte_pairs.parse_ranks(byte_pairs.read_rank_file(rank_file()))
    library = tiktoken.Encoding("own", pat_str=byte_pairs.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    machine, draw, tokens = byte_pairs.Transducer(ranks), random.Random(1), list(ranks)
    for _ in range(5000):
        piece = b"".join(draw.choices(tokens, k=draw.randint(1, 4)))
        assert machine.encode(piece) == library._core_bpe.encode_single_piece(piece)


def test_transducer_keeps_few_states_and_encodes_other_pieces_without_them(monkeypatch):
    monkeypatch.setattr(byte_pairs, "MOST_STATES", 300)
    ranks = byte_pairs.parse_ranks(byte_pairs.read_rank_file(rank_file()))
    library = tiktoken.Encoding("own", pat_str=byte_pairs.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    machine, draw, tokens = byte_pairs.Transducer(ranks), random.Random(3), list(ranks)
    for count in [1, 2, 3, 4, 8, 30, 150] * 150:
        piece = b"".join(draw.choices(tokens, k=count))
        assert machine.encode(piece) == library._core_bpe.encode_single_piece(piece)
        assert len(machine.states) <= 300


def test_batches_are_encoded_in_portions_of_their_text(monkeypatch):
    monkeypatch.setattr(byte_pairs, "ENCODED_AT_ONCE", 100)
    texts = ["a" * 40, None, "b" * 70, "", "c" * 500, "d" * 30, "e" * 30]
    batch = pa.RecordBatch.from_pydict({"text": pa.array(texts), "doc_id": pa.array(range(7))})
    parts = list(byte_pairs.portions(batch, "text"))
    assert [row for part in parts for row in part.to_pylist()] == batch.to_pylist()
    assert len(parts) == 3
    assert [part.num_rows for part in byte_pairs.portions(batch.slice(0, 0), "text")] == [0]


def test_decoding_joins_characters_across_tokens_and_replaces_broken_ones():
    tokens = [b"\xe6", b"\xbc\xa2", b"a"]
    assert byte_pairs.decode_ids([0, 1, 2], tokens) == "漢a"
    assert byte_pairs.decode_ids([0, 2], tokens) == "�a"


def test_mix_meets_its_targets(spark, nothing):
    draw = random.Random(2)
    rows = [(i, " ".join("w" * draw.randint(1, 60)), draw.choice(["a", "a", "a", "b", "c", None])) for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    sized = mixing.measured(docs)
    taken = mixing.times_taken(sized, mixing.mix_plan(sized)).collect()
    total, got, size, target = sum(r["_size"] for r in taken), collections.Counter(), collections.Counter(), {}
    for r in taken:
        assert 0 <= r["_times"] <= 2
        got[r["source"]] += r["_times"] * r["_size"]
        size[r["source"]] += r["_size"]
        target[r["source"]] = r["_target"]
    weight, spent, capped = {"a": 3, "b": 1, "c": 2, None: 3}, 1.5 * total, set()
    while over := {s for s in set(size) - capped if 2 * size[s] < weight[s] * spent / sum(weight[x] for x in set(size) - capped)}:
        capped |= over
        spent = 1.5 * total - sum(2 * size[s] for s in capped)
    level = spent / sum(weight[s] for s in set(size) - capped)
    assert capped and target == pytest.approx({s: 2 * size[s] if s in capped else level * weight[s] for s in size})
    assert all(abs(got[s] - target[s]) <= 60 for s in target)
    assert mixing.mixed(nothing).count() == 0


def test_mix_takes_what_precedes_a_long_document_with_a_large_key(spark):
    rows = [("a", 10, i / 50) for i in range(84)] + [("a", 160, 40.0)]
    sized = spark.createDataFrame(rows, "source string, _size long, _key double")
    taken = mixing.times_taken(sized, mixing.mix_plan(sized, weights=(1,), share=0.85)).collect()
    assert taken[0]["_target"] == pytest.approx(850)
    assert sum(r["_times"] * r["_size"] for r in taken) == 840


def test_mix_of_odd_rows_repeats_whole_rows(odd):
    mixed = mixing.mixed(odd)
    assert mixed.columns == odd.columns
    known = {(r[0], r[1], r[2]) for r in odd_rows()}
    assert all((r["doc_id"], r["text"], r["source"]) in known for r in mixed.collect())


def test_mix_limits_empty_documents_too_and_keeps_columns_of_its_own_names(spark):
    rows = [(i, None if i % 2 else "one two three", "small", i, "t", "s") for i in range(200)]
    rows += [(i, "word " * 50, "large", i, "t", "s") for i in range(200, 400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, _size int, _times string, _source string")
    mixed = mixing.mixed(docs, weights=(1, 3))
    assert mixed.columns == docs.columns
    times = collections.Counter(tuple(r) for r in mixed.collect())
    assert set(times) <= set(rows)
    assert {times[r] for r in rows if r[2] == "small"} == {2}


def test_shards_share_slots_evenly_and_keep_most_when_one_goes(odd, nothing):
    names = [f"n{i}" for i in range(10)]
    table = sharding.lookup_table(names, 10_007)
    assert np.bincount(table).max() - np.bincount(table).min() <= 1
    fewer = sharding.lookup_table(names[:-1], 10_007)
    assert (table[table < 9] == fewer[table < 9]).mean() > 0.85
    placed = sharding.placed(odd, names).collect()
    assert len(placed) == len(odd_rows()) and all(r["shard"] in names for r in placed)
    assert sharding.placed(nothing, names).count() == 0
    with pytest.raises(ValueError):
        sharding.lookup_table(["a", "a"])


def test_shards_hold_whole_documents(spark, odd, tmp_path):
    names = ["n0", "n1", "n2"]
    table = sharding.written(odd, names)
    assert sorted(table.columns) == sorted(set(odd.columns) - {"slot"} | {"shard"})
    assert all("/shard=n" in name for name in table.inputFiles())
    expected = sharding.placed(odd, names).select("doc_id", "text", "source", "shard")
    assert collections.Counter(table.select(expected.columns).collect()) == collections.Counter(expected.collect())
    odd.write.parquet(str(tmp_path / "documents.parquet"))
    found = queries.shard_placement(spark, str(tmp_path))
    assert found.count() == len(odd_rows()) and all("/shard=shard-" in name for name in found.inputFiles())


def brute_fingerprint(text):
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    runs = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(r, seed=42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_and_groups_by_brute_force(odd, nothing):
    rows = simhash.near_groups(simhash.fingerprinted(odd.where("doc_id is not null"))).collect()
    for r in rows:
        assert r["fingerprint"] % 2**64 == brute_fingerprint(r["text"])
        near = [x["component_id"] for x in rows if bin((x["fingerprint"] ^ r["fingerprint"]) % 2**64).count("1") <= 3]
        assert set(near) == {r["component_id"]}
    left = simhash.without_near_copies(odd)
    assert left.columns == odd.columns
    assert left.where("doc_id is not null").count() == len({r["component_id"] for r in rows})
    assert simhash.without_near_copies(nothing).count() == 0


def test_every_group_of_near_copies_keeps_a_row_whatever_its_ids(spark):
    texts = [f"{name} " * 3 + LONG[i * 900 : i * 900 + 400] for i, name in enumerate(["north", "south", "east", "west"])]
    rows = [(None, texts[0]), (None, texts[0]), (None, texts[1]), (7, texts[2]), (7, texts[3]), (8, texts[3]), (None, texts[3])]
    left = simhash.without_near_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["text"], r["doc_id"] or 0) for r in left) == sorted(zip(texts, [0, 0, 7, 7], strict=True))


@pytest.mark.parametrize(("most", "agree"), [(20_000, 1), (40, 1), (20_000, 2), (20, 3)])
def test_trees_find_every_link_also_in_split_shards(spark, most, agree):
    draw = random.Random(4)
    centres = [draw.getrandbits(63) for _ in range(6)]
    bits = [*range(56), *[63] * 30]  # the sign bit differs often
    unsigned = {draw.choice(centres) ^ sum({1 << b for b in draw.sample(bits, draw.randint(0, 4))}) for _ in range(300)}
    prints = sorted(p - (p >> 63 << 64) for p in unsigned)
    top = list(range(len(prints)))

    def find(i):
        while top[i] != i:
            i = top[i]
        return i

    for i, a in enumerate(prints):
        for j in range(i):
            if bin((a ^ prints[j]) % 2**64).count("1") <= 3:
                top[find(i)] = find(j)
    table = spark.createDataFrame([(p,) for p in prints], "fingerprint long")
    component = {r["node"]: r["component"] for r in simhash.connected(simhash.shard_stars(table, 3, most, agree)).collect()}
    groups, expected = collections.defaultdict(set), collections.defaultdict(set)
    for i, p in enumerate(prints):
        groups[component.get(p, p)].add(p)
        expected[find(i)].add(p)
    assert sorted(map(sorted, groups.values())) == sorted(map(sorted, expected.values()))


def test_shards_stay_small_as_the_corpus_grows():
    for count in (0, 10**6, 10**8, 10**10):
        agree = simhash.blocks_to_agree(count, 3)
        masks = {m % 2**64 for m in simhash.shard_masks(3, agree)}
        assert all(count / 2 ** bin(m).count("1") <= simhash.CROWDED for m in masks)
        differing = sum(1 << b for b in random.Random(count).sample(range(64), 3))
        assert any(m & differing == 0 for m in masks)


def test_portions_hold_whole_tasks(monkeypatch):
    monkeypatch.setattr(simhash, "SEARCHED_AT_ONCE", 10)
    tasks = sorted(random.Random(7).choices(range(12), k=100))
    batches = pa.table({"fingerprint": range(100), "task": tasks}).to_batches(max_chunksize=7)
    portions = list(simhash.whole_tasks(iter(batches)))
    assert np.concatenate([v for v, _ in portions]).tolist() == list(range(100))
    assert len(portions) > 3 and sum(len(set(t.tolist())) for _, t in portions) == len(set(tasks))
    assert list(simhash.whole_tasks(iter([]))) == []


def test_long_chains_are_joined_in_few_rounds(spark, monkeypatch):
    rounds = []
    monkeypatch.setattr(simhash, "stored", lambda df, purpose: rounds.append(purpose) or stored(df, purpose))
    links = spark.createDataFrame([(i, i + 1) for i in range(64)] + [(100, 101)], "a long, b long")
    names = {r["node"]: r["component"] for r in simhash.connected(links).collect()}
    assert len(names) == 67 and len({names[i] for i in range(65)}) == 1
    assert names[100] == names[101] != names[0]
    assert rounds.count("lowest-neighbours") <= 12


def test_winnowing_chooses_the_rightmost_smallest_hash():
    draw = random.Random(5)
    for _ in range(200):
        text, gram, window = "".join(draw.choices("ab", k=draw.randint(0, 60))), draw.randint(1, 6), draw.randint(1, 8)
        hashes = winnowing.gram_hashes(text, gram).tolist()
        width, expected = min(window, len(hashes)), []
        for i in range(len(hashes) - width + 1 if hashes else 0):
            low = min(hashes[i : i + width])
            at = max(j for j in range(i, i + width) if hashes[j] == low)
            if expected[-1:] != [(low, at)]:
                expected.append((low, at))
        found, positions = winnowing.winnow(text, gram, window)
        assert list(zip(found.tolist(), positions.tolist(), strict=True)) == expected


def test_shared_passages_share_fingerprints(spark, odd, nothing):
    passage = "this passage of fifty characters is in both texts.."
    a, b = winnowing.winnow(LONG[:500] + passage)[0], winnowing.winnow("other " + passage + " end")[0]
    assert len(np.intersect1d(a, b)) > 0
    assert winnowing.fingerprinted(odd).where("text is null and size(prints) > 0").count() == 0
    assert winnowing.fingerprinted(nothing).count() == 0
    pairs = spark.createDataFrame([("a" * 40, "a" * 40), (None, ""), (LONG, "short")], "text string, other string")
    likes = [r["like_other"] for r in winnowing.compared(pairs, "text", ["other"]).collect()]
    assert likes[:2] == [1.0, 1.0] and likes[2] == 0.0


def test_compared_replaces_columns_of_its_own_names(spark):
    row = spark.createDataFrame([("a" * 40, None, "old", 5)], "text string, other string, like_other string, kept int")
    found = winnowing.compared(row, "text", ["other"])
    assert len(set(found.columns)) == len(found.columns)
    assert found.select("kept", "like_other").first() == (5, 0.0)


def test_compared_texts_tell_where_a_shared_passage_lies(spark):
    passage = "this passage of fifty characters is in both texts.."
    pair = spark.createDataFrame([(LONG[:500] + passage, "other " + passage + " end")], "text string, other string")
    row = winnowing.compared(pair, "text", ["other"]).first()
    a, b = ({row[f"{c}_fingerprint"][8 * i : 8 * i + 8]: at for i, at in enumerate(row[f"{c}_positions"])} for c in ("text", "other"))
    assert {a[h] - b[h] for h in a.keys() & b.keys()} == {500 - len("other ")}


def test_digest_is_that_of_the_text(spark):
    found = exact_copies.find_copies(spark.createDataFrame([(1, "é")], "doc_id long, text string"))[1].first()
    assert found["digest"] == hashlib.sha256("é".encode()).hexdigest()
