"""Tests for the toxicity and quality models, evaluated on held-out documents."""

import random
import shutil
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from cinetally.llm import queries
from cinetally.llm.quality import score_quality, train_quality
from cinetally.llm.tables import read_corpus_table
from cinetally.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity
from cinetally.llm.training import Sample, SampleLimits, draw_sample, is_held_out
from tests.llm.corpora import documents, generate_text, with_conflicting_columns, words
from tests.support.compare import assert_rows_equal
from tests.support.data import create_df

# Synthetic stems: the tests treat any word with one of these stems as toxic.
TOXIC_WORDS = ["grubnak", "zorblet"]


def labels(spark, label_col, rows):
    return with_conflicting_columns(
        create_df(spark, f"doc_id long, {label_col} int", rows)
    )


def generate_toxic_sentence(rng):
    return f"{generate_text(rng, 4)} {rng.choice(TOXIC_WORDS)}{generate_text(rng, 1)} {generate_text(rng, 3)}"


def generate_graded_text(rng, grade):
    """Generate text whose fraction of junk words increases as the grade drops from 5 to 1."""
    return " ".join(
        "$$$" if rng.random() < (5 - grade) / 6 else word for word in words(rng, 300)
    )


@pytest.fixture(scope="module")
def toxicity_model(spark):
    rng, rows = random.Random(0), []
    for doc_id in range(400):
        sentences = [generate_text(rng, 8) for _ in range(rng.randint(1, 20))]
        sentences += [generate_toxic_sentence(rng)] * (doc_id % 5 == 0)
        rows.append((doc_id, ". ".join(rng.sample(sentences, len(sentences)))))
    label_rows = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(402)] + [
        (None, 1),
        (1, None),
    ]
    docs = documents(spark, [*rows, (400, None), (401, ""), (None, "no id"), rows[0]])
    return train_toxicity(docs, labels(spark, "toxic", label_rows))


@pytest.fixture(scope="module")
def quality_model(spark):
    rng = random.Random(0)
    grades = [(doc_id, 1 + doc_id % 5) for doc_id in range(500)]
    docs = documents(
        spark, [(doc_id, generate_graded_text(rng, grade)) for doc_id, grade in grades]
    )
    return train_quality(
        docs, labels(spark, "stars", [*grades, (None, 3), (1, None)]), "stars"
    )


def test_learns_toxic_sentences_from_document_labels(spark, toxicity_model):
    rng = random.Random(1)
    toxic_texts = [generate_toxic_sentence(rng).upper() for _ in range(30)]
    texts = [
        f"{generate_text(rng, 9)}! “{toxic_text}”\n{generate_text(rng, 9)}."
        for toxic_text in toxic_texts
    ]
    texts += [". ".join(generate_text(rng, 8) for _ in range(30)) for _ in range(30)]
    for row in score_toxicity(
        documents(spark, enumerate(texts)), toxicity_model
    ).collect():
        assert row.predicted == (row.doc_id < 30)
        assert [sentence.text for sentence in row.offending_sentences] == toxic_texts[
            row.doc_id :
        ][:1]
        for sentence in row.offending_sentences:
            assert row.text.encode()[sentence.start :].startswith(
                sentence.text.encode()
            )


def test_detects_toxic_word_that_only_cooccurs_with_others_in_training():
    rng = random.Random(3)
    common, rare = TOXIC_WORDS
    suffixes = [
        f"{common}. {common}. {rare if n < 10 else common}" for n in range(30)
    ] + [""] * 270
    texts = [f"{generate_text(rng, 30)}. {suffix}".encode() for suffix in suffixes]
    targets = np.array([bool(suffix) for suffix in suffixes], int)
    model = ToxicityModel.fit(Sample(texts, targets, np.full(300, 1 / 300)))
    rare_result, clean_result = model.judge(
        [rare.encode(), generate_text(rng, 300).encode()], 0.5
    )
    assert rare_result["score"] >= 0.7 > clean_result["score"]


def test_document_score_is_noisy_or_of_sentence_scores(spark, toxicity_model):
    docs = documents(spark, [(1, "Ka lo. Mi grubnak ne? Su ta\nro.pi")])
    row = score_toxicity(docs, toxicity_model, sentence_threshold=0).first()
    assert len(row.offending_sentences) == 4
    assert row.score == pytest.approx(
        1 - np.prod([1 - s.score for s in row.offending_sentences])
    )


def test_score_toxicity_handles_edge_cases(spark, toxicity_model):
    long_toxic_text = generate_text(random.Random(2), 300_000) + ". zorblet"
    rows = [
        (1, None),
        (2, ""),
        (3, "?!"),
        (None, "grubnak"),
        (4, long_toxic_text),
        (4, long_toxic_text),
    ]
    result = score_toxicity(documents(spark, rows), toxicity_model)
    expected = [
        (1, True, 0),
        (2, True, 0),
        (3, True, 0),
        (None, False, 1),
        *[(4, False, 1)] * 2,
    ]
    assert_rows_equal(
        result.select("doc_id", F.col("score") == 0, "predicted"), expected
    )
    assert score_toxicity(documents(spark, []), toxicity_model).collect() == []


def test_expected_grades_match_held_out_labels(spark, quality_model):
    rng = random.Random(1)
    docs = documents(
        spark, [(n, generate_graded_text(rng, 1 + n % 5)) for n in range(200)]
    )
    rows = score_quality(docs, quality_model, min_grade=4).collect()
    assert (
        quality_model.grades == [1, 2, 3, 4, 5]
        and (np.diff(quality_model.thresholds) > 0).all()
    )
    assert (
        np.mean([abs(row.expected_grade - (1 + row.doc_id % 5)) for row in rows]) < 0.2
    )
    assert np.mean([row.selected == (row.doc_id % 5 >= 3) for row in rows]) > 0.95


def test_expected_grade_is_sum_of_tail_probabilities(spark, quality_model):
    docs = documents(spark, [(1, generate_graded_text(random.Random(2), 3))])
    rows = [
        score_quality(docs, quality_model, min_grade=grade).first()
        for grade in range(1, 7)
    ]
    tail_probs = [row.tail_probability for row in rows]
    assert tail_probs == sorted(tail_probs, reverse=True) and (
        tail_probs[0],
        tail_probs[-1],
    ) == (1, 0)
    assert rows[0].expected_grade == pytest.approx(sum(tail_probs))


def test_score_quality_handles_edge_cases(spark, quality_model):
    rows = [(1, None), (None, " "), (2, "$$$ " * 400_000), (2, "$$$ " * 400_000)]
    result = score_quality(documents(spark, rows), quality_model)
    expected = [(doc_id, 1.0, False) for doc_id, _ in rows]
    assert_rows_equal(
        result.select("doc_id", "expected_grade", "selected"), expected, tolerance=0.01
    )
    assert score_quality(documents(spark, []), quality_model).collect() == []


@pytest.mark.parametrize("known", [[], [(1, 0)], [(1, 1)], [(1, 0), (2, 1)]])
def test_training_handles_few_or_no_labels(spark, known):
    docs = documents(spark, [(1, "some text"), (2, None)])
    labels_df = labels(spark, "mark", known)
    for row in score_toxicity(docs, train_toxicity(docs, labels_df, "mark")).collect():
        assert 0 <= row.score <= 1
    for row in score_quality(docs, train_quality(docs, labels_df, "mark")).collect():
        assert 0 <= row.expected_grade <= 1


def test_sample_respects_limits_and_preserves_weighted_label_distribution(spark):
    docs = documents(
        spark, [(0, "x" * 500), *((n, f"text {n:05}") for n in range(1, 1001))]
    )
    labels_df = labels(spark, "mark", [(n, int(n > 900)) for n in range(1001)])
    sample = draw_sample(
        docs, labels_df, F.col("mark"), SampleLimits(documents=2000, text_bytes=400)
    )
    rows = sample.toPandas()
    assert len(rows) == 40 and 19 <= rows.label.sum() <= 21
    assert rows.weight @ rows.label / rows.weight.sum() == pytest.approx(100 / 1001)
    assert (
        draw_sample(docs, labels_df, F.col("mark"), SampleLimits(documents=6)).count()
        == 6
    )


@pytest.mark.parametrize(
    ("query", "label", "verdict", "least"),
    [
        (queries.toxicity_scores, "toxic", "predicted", 0.92),
        (queries.quality_grades, "quality", "selected", 0.97),
    ],
)
def test_queries_predict_held_out_labels_without_leakage(
    spark, medium_dir, tmp_path, query, label, verdict, least
):
    labels_df = read_corpus_table(spark, medium_dir, "labels")
    predictions = {row.doc_id: row for row in query(spark, medium_dir).collect()}
    assert all(
        row.held_out == (zlib.crc32(b"%d" % n) % 3 == 1)
        for n, row in predictions.items()
    )
    held_out = labels_df.where(is_held_out()).collect()
    assert (
        np.mean([predictions[row.doc_id][verdict] == row[label] for row in held_out])
        >= least
    )

    shutil.copy(f"{medium_dir}/documents.parquet", tmp_path)
    flipped = F.when(is_held_out(), 1 - F.col(label)).otherwise(F.col(label))
    labels_df.withColumn(label, flipped).write.parquet(str(tmp_path / "labels.parquet"))
    assert_rows_equal(query(spark, str(tmp_path)), predictions.values())
