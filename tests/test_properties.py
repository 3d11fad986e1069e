"""Property checks: random markup, partition independence, map-side combine."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from entiloom.functions import markup
from entiloom.operators import tokens
from entiloom.plans import scoring
from tests import brute
from tests.test_plans import plan

PIECES = st.sampled_from(list("{}:：ab 中\n　") + ["{{", "}}", "{{a:", "}}{{"])
TEXTS = st.lists(st.lists(PIECES, max_size=15).map("".join), min_size=1, max_size=60)


@settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))
@given(TEXTS)
def test_markup_parsing_matches_python_re(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, s string")
    got = {r.i: (r.loose, [(m.type, m.text) for m in r.m], tuple(r.h))
           for r in df.select("i", markup.loose_labels("s").alias("loose"), markup.clean_mentions("s").alias("m"),
                              markup.markup_health("s").alias("h")).collect()}
    for i, t in enumerate(texts):
        assert got[i] == (brute.LOOSE.findall(t), brute.clean_mentions(t), brute.markup_health(t))


def test_latest_answer_and_gold_combine_map_side(spark, data_root):
    p = plan(scoring.sample_scores(spark, str(data_root / "sf0.01")))
    assert "partial_max_by" in p and "partial_min_by" in p
