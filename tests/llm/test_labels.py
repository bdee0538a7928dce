"""Quality, languages, licenses, personal data and the mixture on small rows."""

from __future__ import annotations

from cinemetrics.llm.languages import LanguageModel, count_features, label_languages
from cinemetrics.llm.licenses import KEYS, WORDINGS, license_places, license_summary
from cinemetrics.llm.mixing import draw_mixture, mix_to_targets
from cinemetrics.llm.personal_data import find_personal_data, listed, train_field, written_in_full
from cinemetrics.llm.quality import keep_good, quality_scorer, train_quality
from tests.llm.conftest import sentence


def test_quality_on_held_out_rows(spark, odd_docs, no_docs):
    texts = [sentence(i) if i % 3 else sentence(i).replace(" ", "$$ ") for i in range(300)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(200)] + [(5000, None), (None, 1)],
                                   "doc_id long, quality int")
    score = quality_scorer(train_quality(docs, labels))
    held_out = docs.filter("doc_id >= 200").select("doc_id", score("text").alias("score")).collect()
    assert all((r.score >= 0.5) == (r.doc_id % 3 > 0) for r in held_out)
    assert {r.doc_id for r in keep_good(docs, labels).collect()} == {i for i in range(300) if i % 3}
    assert all(0 <= r.score <= 1 for r in odd_docs.select(score("text").alias("score")).collect())
    untrained = quality_scorer(train_quality(no_docs, labels))
    assert {r[0] for r in odd_docs.select(untrained("text")).collect()} == {0.5}


def test_languages_and_spans(spark, odd_docs, no_docs):
    english, russian = "the of and that with from this were ", "это как для что они так был про "
    german = "und der nicht auch wird einer über schon "
    rows = [(t * 5, lang) for t, lang in ((english, "en"), (russian, "ru"), (german, "de")) for _ in range(3)]
    model = LanguageModel(count_features(spark.createDataFrame([*rows, (None, "en"), ("x", None)],
                                                               "text string, lang string")))
    texts = [english * 4, russian, german * 9 + english * 4, "12 !", None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r for r in label_languages(docs, model, penalty=3.0).collect()}
    assert [found[i].lang_pred for i in range(6)] == ["en", "ru", "de", "und", "und", "und"]
    assert [(s.lang, s.start) for s in found[2].spans] == [("de", 0), ("en", len(german * 9))]
    assert label_languages(odd_docs, model).count() == odd_docs.count()
    nothing = LanguageModel(count_features(no_docs))
    assert {r.lang_pred for r in label_languages(odd_docs, nothing).collect()} == {"und"}


def test_licenses(spark, odd_docs, no_docs):
    texts = [".mit license mit-license gnu General public License.", "general public license", None, "", "xmit license",
             "Licensed under the new Apache License, Version 2.0", "cc\nBY"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: tuple(r)[1:7] for r in license_summary(docs).collect()}
    assert found == {
        0: (8, 3, 0, 4, "gpl,mit", "gpl,mit"), 1: (3, 0, None, None, "", ""), 2: (0, 0, None, None, "", ""),
        3: (0, 0, None, None, "", ""), 4: (2, 0, None, None, "", ""), 5: (9, 1, 4, 4, "apache", "apache,apache-2.0"),
        6: (2, 1, 0, 0, "cc-by", "cc-by")}
    # The repeated row has the id of another and counts once.
    assert license_summary(odd_docs).count() == odd_docs.count() - 1
    assert license_summary(no_docs).count() == 0


def fuzzy_labels(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return {r.doc_id: {p.label for p in r.places if not p.exact} for r in license_places(docs).collect()}


def test_licenses_with_one_word_more_or_changed(spark):
    texts, expected = [], []
    for wording, label in WORDINGS.items():
        words = wording.split()
        for at, word in enumerate(words):
            texts.append(" ".join([*words[:at], "extra", *words[at:]]))
            expected.append({label})
            if word not in KEYS.get(label, {}):
                texts.append(" ".join([*words[:at], "other", *words[at + 1:]]))
                expected.append({label})
    found = fuzzy_labels(spark, texts)
    assert {text: found[i] for i, text in enumerate(texts)} == dict(zip(texts, expected))


def test_similar_licenses_are_not_confused(spark):
    cases = {
        "under the terms of the GNU General Public License as published by the Free Software Foundation, "
        "either version 3 of the License, or (at your option) any later version": {"gpl-3.0"},
        "licensed under the GNU Lesser General Public License version 3": set(),
        "licensed under the GNU General Public License version 1": set(),
        "licensed under the GNU General Public License version 2, section 3": {"gpl-2.0"},
        "licensed under the Mozilla Public License version 2.0": set(),
        "licensed under CC BY-ND 4.0": set(), "licensed under CC BY-NC-SA 4.0": set(), "licensed under CC BY 3.0": set(),
        "licensed under CC BY 4.0 and CC BY-NC 4.0": {"cc-by-4.0", "cc-by-nc-4.0"},
        "released under the Apache license": set(),
        "1 2 3 4 licensed under CC BY-SA 4.0 1 2 3 4": {"cc-by-sa-4.0"},
        "licensed under licensed under licensed under 4 cc": set(),
    }
    found = fuzzy_labels(spark, list(cases))
    assert {text: found[i] for i, text in enumerate(cases)} == cases


def test_patterns_of_personal_data():
    # Made-up addresses and numbers.
    cases = {
        "a@b.com_x@y.com@z.de": "email:0:7,email:7:15", "@a.b x@": "", "a@b@c.d": "email:2:7",
        "1.2.3.4.5 999.1.1.1": "ip:0:7", "4111 1111 1111 1111, 4111 1111 1111 1112": "card:0:19",
        "+1 (017) 555-7713": "phone:0:17", "+1 23": "",
    }
    assert {text: listed(written_in_full(text)) for text in cases} == cases


def test_parts_of_any_length():
    assert listed(written_in_full("1.2.3." + "0" * 5000 + "4")) == "ip:0:5007"
    assert not written_in_full("1.2.3." + "4" * 5000) and not written_in_full("1.2.3.256")


def test_field_finds_a_repeated_number(spark, odd_docs, no_docs):
    # Made-up telephone numbers.
    texts = [f"call +1 ({i:03}) 555-{7000 + i} or see version {i}.0 of it" for i in range(100, 200)]
    field = train_field(spark.createDataFrame([(t,) for t in texts], "text string"))
    found = {r.doc_id: r for r in find_personal_data(odd_docs, field).collect()}
    assert (found[14].n_email, found[14].n_phone) == (1, 1)
    assert found[14].spans.count("phone") == 2
    assert found[6].spans == found[7].spans == found[5].spans == ""
    assert find_personal_data(odd_docs, train_field(no_docs)).count() == odd_docs.count()


def test_mixture_meets_its_targets(spark, odd_docs, no_docs):
    rows = [(i, "some words here", "en" if i % 5 else "de", "a" if i % 4 else "b") for i in range(4000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    found = mix_to_targets(docs, keep=0.15, temperature=0.0)
    for margin in ("source", "lang"):
        wanted = {r[0]: r[1] for r in found.selectExpr(margin, "tokens * probability AS t").groupBy(margin).sum("t").collect()}
        assert all(abs(t - 0.15 * 12_000 / 2) < 1 for t in wanted.values())
    drawn = found.filter("drawn").count()
    assert abs(drawn - 600) < 100 and draw_mixture(docs, keep=0.15, temperature=0.0).count() == drawn
    assert mix_to_targets(odd_docs).filter("probability BETWEEN 0 AND 1").count() == odd_docs.count()
    assert draw_mixture(odd_docs).columns == odd_docs.columns
    assert mix_to_targets(no_docs).count() == 0
