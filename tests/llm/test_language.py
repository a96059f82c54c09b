"""Test character models against a Kneser-Ney reference, and language identification on held-out texts."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from placewise.llm.kneser_ney import CODE_POINTS, CharacterModel, NGrams
from placewise.llm.language import fit_language_identifier, identify_language
from tests.llm.corpus import fetch, make_df, make_edge_case_rows, generate_text

SYLLABLES = {
    "aa": "ka lo mi nu re sa ti vo é ß an or",
    "bb": "the ing er st ou ka lo",
    "cc": "ch ei ung au ka mi sch",
}


def make_labelled_df(spark, rows):
    return make_df(spark, rows, doc_id=pa.int64(), text=pa.string(), lang=pa.string())


def identify_languages(spark, identifier, texts):
    predictions_df = make_df(spark, enumerate(texts)).withColumn(
        "found", identify_language(spark, identifier)
    )
    return [row for (row,) in fetch(predictions_df.orderBy("doc_id"), "found")]


def make_ngrams(strings):
    return NGrams(
        np.array([[ord(character) for character in string] for string in strings])
    )


def kneser_ney(counts, ngram):
    if not ngram:
        return 1 / CODE_POINTS
    lower_order_prob = kneser_ney(
        Counter(observed[1:] for observed in counts), ngram[1:]
    )
    successor_counts = [
        count for observed, count in counts.items() if observed[:-1] == ngram[:-1]
    ]
    n1, n2 = (list(counts.values()).count(count) + 1 for count in (1, 2))
    discount = n1 / (n1 + 2 * n2)
    if not successor_counts:
        return lower_order_prob
    return (
        max(counts[ngram] - discount, 0)
        + discount * len(successor_counts) * lower_order_prob
    ) / sum(successor_counts)


def test_probabilities_match_reference_and_sum_to_one():
    text = generate_text(0, 300)
    counts = Counter(text[i : i + 3] for i in range(len(text) - 2))
    model = CharacterModel.fit(make_ngrams(counts), np.array(list(counts.values())))
    for context in ("ka", "zo", "zz"):
        query_ngrams = [context + character for character in [*sorted(set(text)), "日"]]
        probabilities = model.probabilities(make_ngrams(query_ngrams))
        assert probabilities == pytest.approx(
            [kneser_ney(counts, ngram) for ngram in query_ngrams]
        )
        assert probabilities[:-1].sum() + probabilities[-1] * (
            CODE_POINTS - len(query_ngrams) + 1
        ) == pytest.approx(1)


@pytest.fixture(scope="module")
def identifier(spark):
    rows = [
        (seed, generate_text(seed, 20 + seed, syllables), lang)
        for lang, syllables in SYLLABLES.items()
        for seed in range(80)
    ]
    rows += (
        [(*row, None) for row in make_edge_case_rows()]
        + [(1, None, "dd"), (2, "123", "dd")]
        + [rows[0]] * 500
    )
    return fit_language_identifier(make_labelled_df(spark, rows), sample_chars=30_000)


def test_identifies_language_of_held_out_texts(spark, identifier):
    examples = [
        (lang, generate_text(1000 + seed, 8 + seed, syllables))
        for lang, syllables in SYLLABLES.items()
        for seed in range(50)
    ]
    predictions = identify_languages(
        spark,
        identifier,
        [text for _, text in examples] + [examples[60][1].upper().replace(" ", "!!\n")],
    )
    assert identifier.languages == list(SYLLABLES)
    assert [(row["lang"], row["rejected"]) for row in predictions[:-1]] == [
        (lang, False) for lang, _ in examples
    ]
    assert all(0.9 < row["score"] <= 1 for row in predictions)
    assert predictions[-1] == pytest.approx(predictions[60])


def test_unknown_languages_and_texts_without_letters_are_rejected(spark, identifier):
    texts = [
        generate_text(1, 40, "при вет мир да"),
        generate_text(2, 40, "xq zw py jf"),
        *(text for _, text in make_edge_case_rows()),
    ]
    predictions = identify_languages(spark, identifier, texts)
    assert [row["rejected"] for row in predictions[:2]] == [True, True]
    for text, row in zip(texts, predictions, strict=True):
        if any(map(str.isalpha, text or "")):
            assert row["lang"] in SYLLABLES and 0 < row["score"] <= 1
        else:
            assert row == {
                "lang": "und",
                "score": 0.0,
                "cross_entropy": None,
                "rejected": True,
            }


def test_long_text_is_scored_without_truncation(spark, identifier):
    text = f"{generate_text(1, 20_000, SYLLABLES['bb'])} {generate_text(2, 90_000, SYLLABLES['cc'])}"
    assert identify_languages(spark, identifier, [text])[0]["lang"] == "cc"


def test_empty_training_set(spark):
    untrained = fit_language_identifier(make_labelled_df(spark, []))
    predictions = identify_languages(spark, untrained, ["word", None])
    assert [(row["lang"], row["rejected"]) for row in predictions] == [
        ("und", False),
        ("und", True),
    ]
    assert identify_languages(spark, untrained, []) == []


def test_tied_languages_with_too_few_texts_to_calibrate(spark):
    tied_identifier = fit_language_identifier(
        make_labelled_df(spark, [(1, "same text", "yy"), (2, "same text", "xx")])
    )
    [prediction] = identify_languages(spark, tied_identifier, ["other text"])
    assert (prediction["lang"], prediction["score"], prediction["rejected"]) == (
        "xx",
        0.5,
        False,
    )
