import random

import pytest

from tillcast.llm.languages import identify_languages

WORDS = {"en": "the river and this stone with which they walk through morning light".split(),
         "de": "der fluss und dieser stein mit dem sie durch das morgenlicht gehen".split(),
         "fr": "la rivière et cette pierre avec laquelle ils marchent dans la lumière".split()}


def page(rng, language, words=30, declared=None, host="a.example.com"):
    """An invented page; its navigation is always English."""
    text = " ".join(rng.choices(WORDS[language], k=words))
    attribute = f' lang="{declared}"' if declared else ""
    return f"https://{host}/{rng.randrange(999)}", (
        f"<!DOCTYPE html><html{attribute}><nav>{' '.join(WORDS['en'] * 5)}</nav><article><p>{text}</p></article></html>")


def identify(spark, pages, texts):
    pages = spark.createDataFrame([(i, u, h, "x") for i, (u, h) in enumerate(pages)],
                                  "page_id long, url string, html string, lang string").repartition(3)
    texts = spark.createDataFrame(texts, "text string, lang string")
    return {r["page_id"]: r for r in identify_languages(pages, texts).collect()}


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(1)
    return [(" ".join(rng.choices(w, k=40)), k) for k, w in WORDS.items() for _ in range(30)]


def test_text_declaration_and_host_count_together(spark, texts):
    rng = random.Random(2)
    pages, truth = [], []
    for language, host in (("de", "www.a.de"), ("fr", "b.fr"), ("en", "c.com")):
        pages += [page(rng, language, 30, language, host) for _ in range(60)]
        truth += [language] * 60
    pages += [page(rng, "de", 40, "en", "c.com"),  # declared wrongly on a host of another language
              page(rng, "fr", 0, "fr", "b.fr"), page(rng, "de", 0, None, "new.a.de")]
    truth += ["de", "fr", "de"]
    out = identify(spark, pages, texts)
    assert [out[i]["lang"] for i in range(len(truth))] == truth
    assert all(0.33 < r["probability"] <= 1 for r in out.values())


def test_odd_rows(spark, texts):
    rng = random.Random(3)
    pages = [(None, None), ("", ""), ("no address", "<html lang=>"), page(rng, "fr", 100_000), ("x://y.zz", "<p>" * 50)]
    out = identify(spark, pages * 2, texts + [(None, "en"), ("text", None), ("", "de")])
    assert len(out) == 10 and out[3]["lang"] == "fr" and all(r["lang"] for r in out.values())
    assert identify(spark, [], texts) == {}
    assert [r["lang"] for r in identify(spark, [(None, None), page(rng, "de")], []).values()] == [None, None]


def test_all_articles_count(spark, texts):
    german = " ".join(WORDS["de"] * 3)
    english = f"<p>{' '.join(WORDS['en'])}</p>"
    pages = [f"{english}<article><img/></article><article>{german}</article>",
             f"{english}<main>{english}<article>a</article>{german} {german}</main>",
             f"<article><img/></article><p>{german}</p>"]
    out = identify(spark, [("http://x.y/1", f"<html>{p}</html>") for p in pages], texts)
    assert [out[i]["by_text"] for i in range(3)] == ["de"] * 3
