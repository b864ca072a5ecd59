import os

from pyspark.sql import functions as F

from radarlake.llm.toxicity import ToxicityModel, document_toxicity


def test_repetition_tells_toxic_documents_apart(spark):
    # Made-up texts: every document has the marked word, the toxic ones have it four times.
    texts = [" ".join("marked" if k in ((3, 8, 13, 18) if i % 2 else (3 + i % 16,)) else f"{(i * 7 + k * k) % 97}plain"
                      for k in range(24)) for i in range(400)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(300)], "doc_id long, label int")
    scores = {row.doc_id: row.score for row in ToxicityModel(docs, labels).score(docs).collect()}
    assert all((scores[i] > 0.5) == bool(i % 2) for i in range(300, 400))


def test_toxic_documents_are_found_in_every_language(spark):
    data = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels, docs = (spark.read.parquet(f"{data}/{name}.parquet") for name in ("labels", "documents"))
    toxic = labels.where("toxic = 1").select("doc_id").join(docs.select("doc_id", "lang"), "doc_id")
    found = document_toxicity(spark, data).where("held_out").join(toxic, "doc_id").groupBy("lang").agg(F.avg("predicted"))
    recall = dict(found.collect())
    assert set(recall) == {"de", "en", "es", "fr"} and min(recall.values()) > 0.7
