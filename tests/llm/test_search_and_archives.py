import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.llm.conftest import sentence
from wxarchive.llm.jobs import tokenizer_content
from wxarchive.llm.near_duplicates import connected_components, joined, near_duplicates, shingle_sets
from wxarchive.llm.neighbours import nearest_neighbours
from wxarchive.llm.packing import byte_level_encoding, encoded_pieces, pack_documents, pack_lengths
from wxarchive.llm.warc import payload_digest, read_archives, records_in_range, write_archives
from wxarchive.session import new_output_folder

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def shingles(text):
    words = WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def expected_groups(texts):
    """The smallest id that each document reaches by links, from all pairs."""
    sets = {i: shingles(t) for i, t in texts.items()}
    group = {i: i for i in texts}
    changed = True
    while changed:
        changed = False
        for a in texts:
            for b in texts:
                if group[a] < group[b] and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    group[b], changed = group[a], True
    return group


def test_near_duplicates_match_all_pairs(spark, docs, nothing):
    rng = np.random.default_rng(3)
    words = [f"w{k}" for k in range(500)]
    rows = [(r.doc_id, r.text) for r in docs.where("doc_id >= 290 and doc_id <> 305").select("doc_id", "text").collect()]
    for group in range(12):
        text = rng.choice(words, 150)
        for copy in range(1 + group % 4 * 8):
            own = text.copy()
            own[rng.integers(0, 150, copy % 6)] = "edited"
            rows.append((1000 + group * 100 + copy, " ".join(own).upper() if copy % 2 else "\t".join(own)))
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    expected = expected_groups(dict(rows))
    assert {r.doc_id: r.component_id for r in found} == expected
    assert all(r.kept == (r.component_id == r.doc_id) and r.n_shingles == len(shingles(dict(rows)[r.doc_id])) for r in found)
    assert len(set(expected.values())) < len(expected) - 50
    assert near_duplicates(nothing).count() == 0


def test_near_duplicates_within_a_large_shared_template(spark):
    """All documents are alike to 70 %, and each to one other to 76 %: only these are linked."""
    template = [f"shared{k}" for k in range(168)]
    texts = {}
    for i in range(800):
        own = [f"pair{i // 2}-{k}" for k in range(8)] + [f"own{i}-{k}" for k in range(27)]
        texts[i] = " ".join(template + own)
    a, b, c = (shingles(texts[i]) for i in range(3))
    assert len(a & b) / len(a | b) >= 0.75 > len(a & c) / len(a | c) >= 0.69
    found = near_duplicates(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in found} == {i: i - i % 2 for i in texts}


def test_shingles_do_not_depend_on_neighbouring_rows(docs):
    texts = [r.text for r in docs.select("text").collect()]
    together = shingle_sets(pa.array(texts), 5)
    for text, own in zip(texts, together, strict=True):
        assert len(own) == len(shingles(text)) and (own == shingle_sets(pa.array([text]), 5)[0]).all()


def test_components_of_a_chain(spark):
    chain = spark.range(40).select((F.col("id") * 7 % 41).alias("a"), ((F.col("id") + 1) * 7 % 41).alias("b"))
    assert {(r.id, r.root) for r in connected_components(chain).collect()} == {(i, 0) for i in range(1, 41)}


def test_groups_that_new_links_join(spark):
    groups = spark.createDataFrame([(2, 1), (3, 1), (6, 5), (9, 8)], "id long, root long")
    links = spark.createDataFrame([(3, 6), (12, 6), (20, 21), (6, 3)], "a long, b long")
    found = {(r.id, r.root) for r in joined(groups, links).collect()}
    assert found == {(2, 1), (3, 1), (5, 1), (6, 1), (12, 1), (9, 8), (21, 20)}


def test_neighbours_against_brute_force(spark):
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(900, 24)).astype(np.float32)
    vectors[100:400] = vectors[100]  # one vector that a third of all rows hold
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(1000, None), (1100, [0.0] * 24), (1200, [float("nan")] * 24), (1300, [None] * 24), (1400, []), (1500, [1.0, 2.0])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found: dict[int, list] = {}
    for r in nearest_neighbours(df, F.col("vec_id") % 20 == 0).orderBy("query_id", "rank").collect():
        assert r.rank == len(found.setdefault(r.query_id, [])) + 1
        found[r.query_id].append((r.score, r.vec_id))
    exact = vectors.astype(np.float64)
    hits = []
    for i in range(0, 900, 20):
        distance = np.sqrt(((exact - exact[i]) ** 2).sum(1))
        best = [j for j in np.lexsort([np.arange(900), distance]) if j != i][:10]
        assert found[i] == sorted(found[i]) and all(s == pytest.approx(distance[j], abs=1e-12) for s, j in found[i])
        hits.append(len({j for _, j in found[i]} & set(best)) / 10)
    assert np.mean(hits) >= 0.9 and len(found) == 45 and found[200] == [(0.0, j) for j in range(100, 110)]


def test_neighbours_of_few_rows_are_all_rows(spark):
    df = spark.createDataFrame([(i, [float(i + 1), 1.0, 0.5]) for i in range(5)], "vec_id long, embedding array<double>")
    rows = nearest_neighbours(df, F.col("vec_id") == 0).orderBy("rank").collect()
    assert [r.vec_id for r in rows] == [1, 2, 3, 4]
    assert nearest_neighbours(df.where("vec_id > 9"), F.lit(True)).count() == 0


def test_archives_round_trip_in_small_ranges(spark):
    pages = [(i, f"http://x.test/{i}", f"<p>{sentence('en', i % 30, 300)}</p>") for i in range(90)]
    pages += [(500, None, None), (501, "http://x.test/é y", ""), (502, "u", "\r\n\r\nWARC/1.1\r\n" * 50), (503, "u", "漢字" * 40_000)]
    df = spark.createDataFrame(pages, "id long, url string, payload string").repartition(3)
    archives = write_archives(df, new_output_folder(spark, "test-warc")).cache()
    rows = {r.record_id: r for r in read_archives(archives, split_bytes=1500).collect()}
    assert len(rows) == len(pages) == read_archives(archives, split_bytes=1500).count()
    assert read_archives(archives, split_bytes=1500).select(F.spark_partition_id()).distinct().count() > 8
    last = {(p or "").encode(): i for i, _, p in pages}
    for i, _, payload in pages:
        data, row = (payload or "").encode(), rows[f"<urn:page:{i}>"]
        assert (row.payload_bytes, row.payload_digest) == (len(data), payload_digest(data))
        assert row.refers_to == (None if last[data] == i else f"<urn:page:{last[data]}>")
        assert row.record_type == ("response" if last[data] == i else "revisit")
        assert bytes(row.payload) == (data if last[data] == i else b"")


def test_reading_goes_on_after_a_damaged_record(scratch):
    from wxarchive.llm.warc import encode_record

    parts = [encode_record(f"urn:page:{i}", "u", b"x" * 50 + bytes([i]), "d", 51, None) for i in range(4)]
    parts[1] = parts[1][:40] + b"damaged for the test" + parts[1][60:]
    path = f"{scratch}/a.warc.gz"
    with open(path, "wb") as file:
        file.write(b"".join(parts))
    found = [r.fields["warc-record-id"] for r in records_in_range(path, 0, sum(map(len, parts)))]
    assert found == ["<urn:page:0>", "<urn:page:2>", "<urn:page:3>"]


def test_packing_holds_every_token_once(spark, docs, nothing):
    content = tokenizer_content()
    plain = Tokenizer.from_str(content)
    own = docs.dropDuplicates(["doc_id"]).where("doc_id <> 305")
    own = own.union(own.where("doc_id = 1").withColumn("doc_id", F.lit(900)).withColumn("text", F.lit("a <|endoftext|> b  \n\n c" * 90)))
    rows = pack_documents(own, content, room=128, with_ids=True).collect()
    sequences: dict[int, list] = {}
    pieces: dict[int, list] = {}
    for r in rows:
        assert len(r.ids) == r.length and zlib.crc32(np.array(r.ids, "<u4").tobytes()) == r.ids_crc32
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
        pieces.setdefault(r.doc_id, []).append((r.piece, r.start, r.ids))
    for r in own.collect():
        ids = [*plain.encode(r.text or "", add_special_tokens=False).ids, 0]
        parts = sorted(pieces[r.doc_id])
        assert [x for _, _, part in parts for x in part] == ids and len(parts) == -(-len(ids) // 128)
        assert [s for _, s, _ in parts] == list(np.cumsum([0, *(len(p) for _, _, p in parts[:-1])]))
    for parts in sequences.values():
        assert [o for o, _ in sorted(parts)] == list(np.cumsum([0, *(n for _, n in sorted(parts)[:-1])]))
        assert sum(n for _, n in parts) <= 128
    assert pack_documents(nothing, content).count() == 0


def test_a_large_batch_is_encoded_in_parts():
    texts = [sentence("en", i, 20_000) for i in range(120)]
    batch = pa.RecordBatch.from_pydict({"id": list(range(120)), "text": texts})
    parts = list(encoded_pieces(iter([batch]), byte_level_encoding(tokenizer_content()), 2048, with_ids=True))
    assert len(parts) > 2 and max(part.nbytes for part in parts) < 6 << 20
    assert list(dict.fromkeys(i for part in parts for i in part.column("id").to_pylist())) == list(range(120))


@pytest.mark.parametrize("n", [40, 100_000])
def test_plan_is_close_to_full_sequences(n):
    lengths = np.minimum(np.random.default_rng(n).gamma(2, 300, n).astype(int) + 1, 2048)
    counts = np.bincount(lengths, minlength=2049)
    plan = pack_lengths(counts)
    used = np.zeros(2049, int)
    for pattern, times in plan:
        assert sum(pattern) <= 2048 and times > 0
        np.add.at(used, list(pattern), times)
    assert (used == counts).all()
    full = -(-lengths.sum() // 2048)
    assert sum(times for _, times in plan) <= full * 1.01 + 2
