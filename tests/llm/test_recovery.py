"""Tasks that are rerun after an executor and its shuffle files are lost must produce the same rows."""

import pytest

from claimlake.llm.chat import format_conversations, text_parts
from claimlake.llm.jaccard import drop_near_duplicates
from claimlake.llm.mixing import mix_sources
from tests.llm.corpus import make_df, generate_prose


def format_as_chats(docs):
    messages = docs.selectExpr(
        "doc_id % 7 AS conv_id", "doc_id % 3 AS turn", "'user' AS role", "text"
    )
    return format_conversations(messages.withColumn("parts", text_parts("text")))


@pytest.mark.parametrize(
    "operator", [mix_sources, drop_near_duplicates, format_as_chats]
)
def test_result_is_unchanged_after_shuffle_file_loss(spark, operator):
    # Synthetic documents, also used as chat turns.
    docs = make_df(
        spark,
        [
            (n % 150, generate_prose(n % 100, 60), "aa", f"source{n % 3}")
            for n in range(200)
        ],
    )
    result_df = operator(docs.repartition(3))
    original_rows = result_df.collect()
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert original_rows and sorted(result_df.collect()) == sorted(original_rows)
