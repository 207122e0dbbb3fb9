import random
import string
import zlib

import pytest

from cellworks.llm import queries
from cellworks.llm.language_id import (
    identify_languages,
    filter_by_language_score,
    learn_languages,
)
from tests.llm.support import documents, add_conflicting_columns
from tests.support import rows, read_table_rows

SAMPLES = {
    "en": "the weather was fine and they walked through the town with their children",
    "de": "das Wetter war schön und sie gingen mit ihren Kindern durch die größere Stadt",
    "ru": "погода была хорошая и они гуляли по городу со своими детьми",
    "zh": "天气很好他们带着孩子在城里散步",
    "hi": "मौसम अच्छा था और वे अपने बच्चों के साथ शहर में घूमे",
}


@pytest.fixture(scope="module")
def model(spark):
    labelled = [(0, text, lang) for lang, text in SAMPLES.items()] + [
        (0, SAMPLES["en"], "en")
    ]
    return learn_languages(
        documents(spark, labelled + [(1, None, "xx"), (2, "text", None)])
    )


def get_language_spans(model, text, **options):
    spans = model.label([text], **options)[0]["spans"].as_py()
    return [(span["lang"], text[span["start"] : span["end"]]) for span in spans]


def test_segments_mixed_text_at_language_boundaries(model):
    assert get_language_spans(model, "😀 " + ". 12, ".join(SAMPLES.values())) == list(
        SAMPLES.items()
    )


def test_switch_penalty_suppresses_loanwords_but_not_script_changes(model):
    text = "they walked through the Stadt with their children"
    assert get_language_spans(model, text) == [("en", text)]
    assert ("de", "Stadt") in get_language_spans(model, text, switch_penalty=0.1)
    assert ("ru", "юг") in get_language_spans(model, text.replace("Stadt", "юг"))


def test_handles_edge_case_rows(spark, model):
    long_text = f"{SAMPLES['de']} " * 1000 + f"{SAMPLES['en']} " * 3000
    texts = [None, "", "12 ?! ² ́", "ΚΑΛΗΜΕΡΑ", SAMPLES["de"].upper(), long_text]
    records = [(doc_id, text, "fr") for doc_id, text in enumerate(texts)] + [
        (None, "孩子")
    ] * 2
    docs = add_conflicting_columns(documents(spark, records), "score", "spans", "row")
    result = identify_languages(docs, model)
    assert result.columns == [*docs.columns[:5], "row", "lang_pred", "score", "spans"]
    assert rows(
        result.selectExpr("doc_id", "lang_pred", "round(score, 1)", "size(spans)")
    ) == [
        *[(None, "zh", 1.0, 1)] * 2,
        *((doc_id, "und", 0.0, 0) for doc_id in range(3)),
        (3, "en", 0.0, 1),
        (4, "de", 1.0, 1),
        (5, "en", 0.7, 2),
    ]
    assert rows(filter_by_language_score(docs, model)) == rows(
        docs.where("coalesce(doc_id, 9) > 3")
    )


def test_handles_unlabelled_training_data_and_empty_input(spark, model):
    docs = documents(spark, ["words", "123"])
    untrained = learn_languages(docs)
    assert (
        rows(identify_languages(docs, untrained).select("lang_pred", "score"))
        == [("und", 0.0)] * 2
    )
    assert [
        row.text for row in filter_by_language_score(docs, untrained).collect()
    ] == ["words"]
    assert rows(identify_languages(documents(spark, []), model)) == []


def test_filter_keeps_texts_matching_any_trained_language(spark, medium_dir):
    corpus_model = learn_languages(queries.read_documents(spark, medium_dir))
    corpus = read_table_rows(medium_dir, "documents")
    samples = {
        doc["lang"]: doc["text"][:400] for doc in corpus if len(doc["text"]) >= 400
    }
    # The gibberish, the Polish sentence and the hex token are synthetic test data.
    rng = random.Random(0)
    gibberish = " ".join(
        "".join(rng.choices(string.ascii_lowercase, k=6)) for _ in range(60)
    )
    polish = "wczoraj wieczorem poszliśmy z dziećmi na długi spacer przez szczególnie piękny rynek"
    valid_texts = [
        *samples.values(),
        " ".join(samples.values()),
        f"{samples['en']} {gibberish}",
    ]
    valid_texts.append(f"{samples['de'][:12]} {rng.randbytes(100).hex()}")
    filtered = filter_by_language_score(
        documents(spark, [*valid_texts, gibberish, polish]), corpus_model
    )
    assert sorted(row.text for row in filtered.collect()) == sorted(valid_texts)


def test_known_share_is_one_for_mixed_languages_and_zero_without_letters(model):
    assert model.known_share([" ".join(SAMPLES.values())]).to_pylist() == [1]
    assert model.known_share(["", "123"]).to_pylist() == [0, 0]


def test_query_is_accurate_on_held_out_documents(spark, medium_dir):
    labels = {
        doc["doc_id"]: doc["lang"] for doc in read_table_rows(medium_dir, "documents")
    }
    predictions = queries.document_languages(spark, medium_dir).collect()
    assert sorted(row.doc_id for row in predictions) == sorted(labels)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in predictions
    )
    assert all(0 <= row.score <= 1 for row in predictions)
    is_correct = [
        row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out
    ]
    assert sum(is_correct) >= 0.97 * len(is_correct)
