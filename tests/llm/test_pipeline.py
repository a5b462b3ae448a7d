import random

import corpus_pipeline

EXTRA = "n_removed int, size int, copies int, target int, toxicity int, _source int"


def test_all_stages_on_small_tables_with_extra_columns(spark, tmp_path):
    """Invented texts: plain ones, toxic ones, an exact copy, an edited copy and a passage of 60 words in three texts."""
    draw = random.Random(6)

    def words(n):
        return ["".join(draw.choices("abcdefgh", k=6)) for _ in range(n)]

    plain = [" ".join(words(120)) + "." for _ in range(40)]
    toxic = [" ".join([*words(30), "grobnik", "grobnik"]) for _ in range(20)]
    edited = plain[0].split()
    edited[50] = "changed"
    passage = " ".join(words(60)) + ". "
    sharing = [passage + " ".join(words(80)) + "." for _ in range(3)]
    texts = [*plain, *toxic, plain[0], " ".join(edited), *sharing, None, ""]
    rows = [(i, t, "en", f"s{i % 2}" if i % 9 else None, len(t or ""), *[7] * 6) for i, t in enumerate(texts)]
    schema = "doc_id long, text string, lang string, source string, n_chars int, " + EXTRA
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, 0, int(i >= 40)) for i in range(60)], "doc_id long, quality int, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    kept = {}
    for number, (name, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/{number}")
        docs = spark.read.parquet(f"{tmp_path}/{number}")
        kept[name] = docs.collect()
        if number < len(corpus_pipeline.STAGES) - 1:
            assert docs.schema.simpleString() == spark.read.parquet(f"{tmp_path}/documents.parquet").schema.simpleString()
            assert all(r[-6:] == (7,) * 6 for r in kept[name])
    clean = {i for i, t in enumerate(texts) if t not in toxic}
    assert {r.doc_id for r in kept["toxicity"]} == clean
    single = {r.doc_id for r in kept["near duplicates"]}
    assert len(single & {0, 60, 61}) == 1 and len(single & {65, 66}) == 1 and len(single) == len(clean) - 3
    after = {r.doc_id: r for r in kept["repeated passages"]}
    assert set(after) == single and sum(passage[:300] in (r.text or "") for r in after.values()) == 1
    assert all(r.n_chars == len(r.text or "") for r in after.values())
    mixed = [r.doc_id for r in kept["mixing"]]
    assert set(mixed) <= single and max(map(mixed.count, mixed)) <= 2
    assert {r.doc_id for r in kept["packing"]} == set(mixed)
