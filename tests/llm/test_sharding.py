"""Laws of the shards: every row once, counts level, slots without gaps, the same each time."""

import uuid
from collections import Counter

from pyspark.sql import functions as F

from scorecraft.llm.sharding import write_shards
from scorecraft.storage import storage_root


def written(docs, shards, **settings):
    path = f"{storage_root(docs.sparkSession)}/{uuid.uuid4().hex}"
    return write_shards(docs, path, shards, **settings)


def test_every_row_once_in_level_shards(corpus):
    docs = corpus.unionByName(corpus.where("doc_id < 20")).withColumn("slot", F.lit("own")).withColumn("shard", F.lit(None).cast("string"))
    rows = written(docs, 7, bucket_bytes=20_000).collect()
    assert Counter(r.row for r in rows) == Counter(docs.collect())
    counts = Counter(r.shard for r in rows)
    assert len(counts) == 7 and max(counts.values()) - min(counts.values()) <= 1
    for shard in counts:
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(counts[shard]))


def test_same_seed_same_order(corpus):
    place = lambda seed: {r.row.doc_id: (r.shard, r.slot) for r in written(corpus, 4, seed=seed, bucket_bytes=20_000).collect()}
    assert place(1) == place(1) != place(2)


def test_fewer_rows_than_shards_and_none(corpus):
    assert len(written(corpus.where("doc_id < 15"), 40).collect()) == 3
    assert written(corpus.where(F.lit(False)), 40).collect() == []
