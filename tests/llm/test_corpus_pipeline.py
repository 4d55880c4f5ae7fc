from pyspark.sql import functions as F

import corpus_pipeline
from cartvec.llm.common import stored
from cartvec.llm.mixing import mix_sources


def test_mixed_order_outlasts_files_read_in_another_order(spark):
    docs = spark.range(300).selectExpr("id as doc_id", "repeat('word ', int(id % 7)) as text", "'en' as lang", "if(id % 5 = 0, 'a', 'b') as source")
    mixed = stored(corpus_pipeline.mix_by_source(spark, docs, ""), "mixed").repartition(5, F.rand(1))
    rows = corpus_pipeline.encode(spark, mixed, "").collect()
    places = [(r.slot, r.offset) for r in rows]
    assert places == sorted(set(places)) and len(places) == 300
    assert [r.doc_id for r in rows] == [r.doc_id for r in mix_sources(docs).orderBy("_slot", "_offset").collect()]
