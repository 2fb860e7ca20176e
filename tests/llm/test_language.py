from folio.llm.language import identify_languages, language_shares, trigram_table

# Sentences made up for the tests.
TEXTS = {"en": "the weather was fine and they walked along the river with their old dog while the others were sleeping ",
         "de": "das wetter war schön und sie gingen mit ihrem alten hund am ufer entlang während die anderen schliefen ",
         "fr": "il faisait beau et ils marchaient le long de la rivière avec leur vieux chien pendant que les autres dormaient "}


def learned(spark):
    return trigram_table(spark.createDataFrame([(t * 3, lang) for lang, t in TEXTS.items()], "text string, lang string"))


def test_single_and_mixed_texts(spark):
    langs, table = learned(spark)
    assert langs == ["de", "en", "fr"]
    for lang, text in TEXTS.items():
        assert list(language_shares(text[20:70], langs, table)) [:1] == [lang]
    shares = language_shares(TEXTS["en"] * 2 + TEXTS["de"], langs, table)
    assert list(shares) == ["en", "de"] and 0.55 < shares["en"] < 0.78


def test_odd_rows(spark, docs, no_docs):
    langs, table = learned(spark)
    got = {r["doc_id"]: r for r in identify_languages(docs, langs, table).collect()}
    assert [got[i]["lang_pred"] for i in (1, 3, 4, 5, 6)] == ["en", "und", "und", "und", "de"]
    assert all(0 <= r["score"] <= 1 for r in got.values())
    langs, table = trigram_table(no_docs)
    assert {r["lang_pred"] for r in identify_languages(docs, langs, table).collect()} == {"und"}
