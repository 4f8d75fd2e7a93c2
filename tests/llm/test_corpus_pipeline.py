from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from linkrank.llm.queries import tokenizer_file


def test_stages_take_effect(spark, documents, scratch):
    item = "A farmer named Anna sells 12 eggs each morning and keeps 3 for breakfast, so how much does Anna earn"
    words = [f"word{i} and the other {i * i}" for i in range(60)]
    near = " ".join(words)
    rows = [
        (1, "plain text about a walk"), (2, "Plain text about a walk"), (3, "1 2 3"), (4, near), (5, near + " end"),
        (6, f"Once upon a time. {item}?"), (7, None),
    ]
    documents(rows).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    packed = corpus_pipeline.run(spark, scratch)
    assert {r["doc_id"] for r in packed.collect()} == {2, 4}


def test_documents_without_labels_become_readable_sequences(spark, documents, scratch):
    docs = documents([(1, "plain text about a walk"), (2, "1 2 3"), (3, None)]).withColumn("lang", F.lit(None).cast("string"))
    docs.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    packed = corpus_pipeline.run(spark, scratch).collect()
    assert [r["doc_id"] for r in packed] == [1]
    text = Tokenizer.from_file(tokenizer_file()).encode("plain text about a walk", add_special_tokens=False).ids
    assert packed[0]["ids"][: len(text)] == text
