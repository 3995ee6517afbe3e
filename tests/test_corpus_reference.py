"""Corpus queries against the reference SQL, on the sf0.01 and odd tables."""

import os

import pytest

from pulsepost.plans import corpus
from pulsepost.plans.sql import CORPUS_QUERIES, FEATURE_QUERIES, reference_sql
from tests.conftest import data_root
from tests.oracle import assert_same

SAMPLE_FREE = sorted(CORPUS_QUERIES - {"sampled_rows"})


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", SAMPLE_FREE)
def test_matches_reference(spark, folder, name):
    path = os.path.join(data_root(), folder)
    assert_same(getattr(corpus, name)(spark, path), path, reference_sql(name))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_sample_matches_reference_below_cap(spark, folder):
    path = os.path.join(data_root(), folder)
    assert_same(corpus.sampled_rows(spark, path), path, reference_sql("sampled_rows"))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(FEATURE_QUERIES))
def test_features_match_reference(spark, folder, name):
    path = os.path.join(data_root(), folder)
    assert_same(getattr(corpus, name)(spark, path), path, reference_sql(name))


def test_stop_list_is_sparks(spark):
    from pulsepost.operators.features import english_stop_words as from_spark
    from pulsepost.plans.sql import english_stop_words as from_jar

    assert from_jar() == from_spark()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stage_counts_match_reference(spark, folder):
    from pulsepost.plans import jobs

    path = os.path.join(data_root(), folder)
    assert_same(jobs.stage_counts_query(spark, path), path, reference_sql("stage_counts"))
