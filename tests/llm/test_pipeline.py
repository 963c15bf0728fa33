"""The corpus pipeline as a whole. Documents and the key in them are made up
for the test."""

import random

import corpus_pipeline


def test_pipeline_packs_what_it_keeps(spark, scratch_dir):
    rng = random.Random(8)

    def words(n):
        return " ".join("".join(rng.choice("abcdefghijklmnop") for _ in range(rng.randint(2, 8))) for _ in range(n))

    passage, texts = words(30), [words(60) for _ in range(6)]
    texts += [texts[0], "too short", None, "same words again " * 40, f"{words(60)} {passage} {words(60)}", f"{words(40)} AKIA{'ABCD1234' * 3} {words(20)}"]
    rows = [(i, t, "en", "made up", len(t or "")) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars int").write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([("item", passage)], "item_id string, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    packed = corpus_pipeline.run(spark, scratch_dir).collect()
    assert {r.doc_id for r in packed} == {0, 1, 2, 3, 4, 5, 10, 11}
    assert len({r.sequence_id for r in packed}) == -(-sum(r.length for r in packed) // 2048)
