from radarlake.llm.quality_rules import keep_good_documents


def test_languages_without_reference_are_not_held_against_others(spark, prose):
    # Made-up words stand for a text in a language that has no list of common words.
    other = " ".join(f"sana{i}" for i in range(120))
    docs = spark.createDataFrame([(i, prose * 2 + f"{i} " + " ".join(f"w{i}x{k}" for k in range(90)), "en")
                                  for i in range(9)] + [(10, other, "fi"), (11, other, None)],
                                 "doc_id long, text string, lang string")
    kept = {row.doc_id for row in keep_good_documents(docs).collect()}
    assert 10 in kept and 11 not in kept
