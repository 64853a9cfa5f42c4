import random

from ordermill.llm.language import fit_languages, predict_languages

#: Syllables of two invented languages.
SOUNDS = {"aa": ["ka", "to", "mi", "ru", "sen"], "bb": ["gla", "vør", "eth", "uln", "ist"]}


def texts(n, seed):
    rng = random.Random(seed)
    for i in range(n):
        lang = "aa" if i % 2 else "bb"
        yield i, " ".join("".join(rng.choices(SOUNDS[lang], k=rng.randrange(1, 4))) for _ in range(rng.randrange(4, 60))), lang


def test_held_out_texts(spark):
    model = fit_languages(spark.createDataFrame([*texts(200, 1), (900, None, "aa"), (901, "ka", None)], "doc_id long, text string, lang string"))
    assert model.languages == ["aa", "bb"]
    rows = [*texts(200, 2), (900, None, None), (901, "", None), (902, "12 34 !?", None), (903, "KATO " * 100_000, "aa")]
    got = {r.doc_id: r for r in predict_languages(spark.createDataFrame(rows, "doc_id long, text string, lang_pred string"), model).collect()}
    assert len(got) == len(rows)
    assert sum(got[i].lang_pred == lang for i, _, lang in rows[:200]) >= 198
    assert [got[i].lang_pred for i in (900, 901, 902, 903)] == ["und", "und", "und", "aa"]
    assert all(0 <= r.score <= 1 for r in got.values())


def test_nothing_learned(spark):
    model = fit_languages(spark.createDataFrame([], "doc_id long, text string, lang string"))
    assert [r.lang_pred for r in predict_languages(spark.createDataFrame([(1, "words")], "doc_id long, text string"), model).collect()] == ["und"]
