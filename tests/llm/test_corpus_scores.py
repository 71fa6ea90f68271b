"""The registered classifiers on documents that they have not learned from."""

import os
import tracemalloc

import numpy as np

from dugout.llm.language import train_languages
from dugout.llm.queries import toxicity_scores


def test_toxicity_of_held_out_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    scores = toxicity_scores(spark, folder).filter("held_out").toPandas()
    known = scores.merge(spark.read.parquet(f"{folder}/labels.parquet").toPandas(), on="doc_id")
    toxic, clean = known[known.toxic == 1], known[known.toxic == 0]
    assert len(toxic) > 50 and toxic.predicted.mean() >= 0.75 and clean.predicted.mean() <= 0.01
    assert scores.score.between(0, 1).all() and (scores.predicted == (scores.score >= 0.5)).all()


def test_languages_are_learned_without_copies_of_the_profiles():
    languages = np.array(["en", "de", "fr", "ja"] * 100)
    profiles = np.random.default_rng(1).random((len(languages), 4096), np.float32)
    tracemalloc.start()
    model = train_languages(profiles, languages)
    _, most = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert model.families == ["germanic", "ja", "romance"] and list(model.pairs) == [("de", "en")]
    assert most < profiles.nbytes / 2
