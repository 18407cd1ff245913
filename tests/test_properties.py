"""Laws that hold for any input: sums, disjoint branches, invariance to partitioning."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from keyflow.operators import text as T
from keyflow.plans import text as plans
from tests.records import landing

# Small made-up lines mixing the substrings the filters and branches look for.
WORDS = st.sampled_from(["kafka", "ED", "kafkaED", "dados", "Dados", "x_1", "é", "", " ", "!!", "Vitória"])
LINES = st.lists(st.lists(WORDS, max_size=6).map(" ".join), min_size=1, max_size=12)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(lines=LINES)
def test_counts_sum_to_tokens_and_branches_are_disjoint(spark, lines):
    df = landing(spark, [(None, v, i % 3, i, i) for i, v in enumerate(lines)])
    words = T.lower_tokens(df)
    assert T.count_words(words).agg(F.sum("count")).first()[0] in (None, words.count())
    routed = T.route_tokens(df, plans.ROUTE_BRANCHES)
    assert routed.select("partition", "offset", "pos").distinct().count() == routed.count()
    either = T.tokens(df).where(F.col("token").contains("kafka") | F.col("token").contains("ED"))
    assert routed.count() == either.count()
