"""Vectors and pages without ids and with repeated ones, made up for the test."""

from __future__ import annotations

from bizreg.llm import embeddings, warc


def test_vectors_link_whatever_their_ids(spark):
    east, north, up = [1.0, 0.0, 0.0], [0.0, 1.0, 0.0], [0.0, 0.0, 1.0]
    nearly = lambda v: [x + 0.1 for x in v]
    rows = [(None, east), (7, nearly(east)), (7, [2.0, 0.01, 0.0]), (None, north), (None, north), (3, up), (9, nearly(up)), (None, None)]
    table = spark.createDataFrame([(i, v, 1) for i, v in rows], "vec_id long, embedding array<double>, label int")
    got = sorted(map(tuple, embeddings.link_embeddings(table).collect()), key=str)
    assert got == sorted([(None, 2, 7), (7, 2, 7), (7, 2, 7), (None, 1, None), (None, 1, None), (3, 1, 3), (9, 1, 3), (None, 0, None)], key=str)


def test_pages_without_an_id_are_written_in_full(spark, tmp_path):
    rows = [(None, "http://a", "same"), (None, "http://a", "same"), (2, "http://b", "same"), (5, None, "same"), (None, None, None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    names = set()
    for shards in (1, 3):
        folder = str(tmp_path / str(shards))
        warc.write_warc(pages.repartition(shards), folder, shard_bytes=1200, file_bytes=300)
        found = warc.read_warc(spark, folder).select("page_id", "record_type", "refers_to", "payload_bytes").collect()
        assert sorted(map(tuple, found), key=str) == sorted(
            [(None, "response", None, 4), (None, "response", None, 4), (2, "response", None, 4), (5, "revisit", 2, 4), (None, "response", None, 0)], key=str)
        names.add(tuple(sorted((p.name, p.read_bytes()) for p in (tmp_path / str(shards) / "data").glob("pages-*"))))
    assert len(names) == 1
