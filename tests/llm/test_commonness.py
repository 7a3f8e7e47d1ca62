from ticklake.llm.near_dedup import commonness


def test_shingles_of_every_document_are_counted(spark):
    docs = spark.createDataFrame([(i, "one two three four five") for i in range(64)]
                                 + [(i, "six seven eight nine ten") for i in range(64, 80)], "doc_id long, text string")
    levels = commonness(docs.selectExpr("doc_id", "CAST(text AS BINARY) AS text").repartition(3))
    # Four times the logarithms of 16 and of 64.
    assert sorted(levels[levels > 0]) == [16, 24]
