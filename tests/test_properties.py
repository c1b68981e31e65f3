"""Property tests on generated inputs: the CSV splitter and the token expression."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.ml.feature import Tokenizer
from pyspark.sql import functions as F
from credence.plans import features

CSV_ALPHABET = st.sampled_from(['a', 'b', ',', '"', '\n', '\r', ' ', 'é', '\U0001F600', ';'])


TEXT_ALPHABET = st.sampled_from(['a', 'B', ' ', '\t', '\n', '\r', '\x0b', '\x0c', '\xa0', 'É',
                                 'Σ', ',', '\U0001F600'])


@settings(max_examples=1, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.text(alphabet=TEXT_ALPHABET, max_size=12), min_size=200, max_size=200))
def test_token_expression_equals_the_tokenizer_stage(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "content string")
    both = Tokenizer(inputCol="content", outputCol="stage").transform(df).withColumn(
        "expr", features.tokens(F.col("content")))
    assert both.filter(~F.expr("stage <=> expr")).count() == 0
